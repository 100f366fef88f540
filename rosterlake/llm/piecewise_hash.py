"""Document fingerprinting with context-triggered piecewise hashing (CTPH).

A chunk ends wherever the rolling hash of the last seven bytes is one less than a multiple of the
block size, and each chunk contributes one signature symbol. Boundaries are content-defined, so an
edit changes only nearby symbols (Kornblum, "Identifying almost identical files using context
triggered piecewise hashing", 2006). Fingerprints have the format ``size:signature:signature``. The
second signature uses twice the block size, so texts of somewhat different lengths stay comparable.
"""

import string
from functools import cache, partial
from itertools import pairwise

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession

from rosterlake.llm.arrays import to_object_array
from rosterlake.llm.workers import map_texts

WINDOW_BYTES = 7
MIN_BLOCK_SIZE = 3
SIGNATURE_SYMBOLS = 64
# Without a common substring of this length, any similarity between signatures is coincidental.
MIN_COMMON_SUBSTRING_LENGTH = 3

_SYMBOLS = string.ascii_uppercase + string.ascii_lowercase + string.digits + "+/"
_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


def fingerprint_documents(docs: DataFrame) -> DataFrame:
    """Add a ``fingerprint`` column computed from ``text``, replacing any existing one."""
    return docs.withColumn("fingerprint", fingerprint(docs.sparkSession))


def fingerprint(spark: SparkSession, text_column: str = "text") -> Column:
    """Return a deterministic fingerprint of the full text, or ``3::`` if it is null or empty."""
    return map_texts(spark, _fingerprints, "string", text_column)


def fingerprint_similarity(left: str, right: str) -> str:
    """Build a SQL expression for the similarity of two fingerprints, from 0 to 1.

    Similarity is one minus the normalised edit distance, at the best-scoring shared block size.
    Identical fingerprints score 1, and those with no shared block size score 0. The result is null
    if either fingerprint is null.
    """
    left_size, left_fine, left_coarse = (
        f"split_part({left}, ':', {n})" for n in (1, 2, 3)
    )
    right_size, right_fine, right_coarse = (
        f"split_part({right}, ':', {n})" for n in (1, 2, 3)
    )
    return f"""CASE
        WHEN {left} IS NULL OR {right} IS NULL THEN NULL
        WHEN {left} = {right} THEN 1D
        WHEN {left_size} = {right_size}
            THEN greatest({_signature_similarity(left_fine, right_fine)}, {_signature_similarity(left_coarse, right_coarse)})
        WHEN 2 * bigint({left_size}) = bigint({right_size}) THEN {_signature_similarity(left_coarse, right_fine)}
        WHEN bigint({left_size}) = 2 * bigint({right_size}) THEN {_signature_similarity(left_fine, right_coarse)}
        ELSE 0D END"""


def _signature_similarity(a: str, b: str) -> str:
    has_common_substring = f"concat({a}, ':', {b}) RLIKE '([^:]{{{MIN_COMMON_SUBSTRING_LENGTH}}})[^:]*+:.*\\\\1'"
    return f"if({has_common_substring}, 1 - levenshtein({a}, {b}) / greatest(length({a}), length({b})), 0D)"


def _fingerprints(texts: pa.Array) -> pa.Array:
    return pa.array(
        map(fingerprint_bytes, to_object_array(texts.cast(pa.large_binary()))),
        pa.string(),
    )


def fingerprint_bytes(data: bytes) -> str:
    """Fingerprint ``data`` at the smallest block size whose chunks all fit in the signature."""
    rolling = _rolling_hashes(data)
    size = MIN_BLOCK_SIZE
    while size * SIGNATURE_SYMBOLS < len(data):
        size *= 2
    get_boundaries = cache(partial(_find_chunk_boundaries, rolling))
    while len(get_boundaries(size)) >= SIGNATURE_SYMBOLS:
        size *= 2
    while size > MIN_BLOCK_SIZE and len(get_boundaries(size // 2)) < SIGNATURE_SYMBOLS:
        size //= 2
    return f"{size}:{_compute_signature(data, get_boundaries(size))}:{_compute_signature(data, get_boundaries(2 * size))}"


def _rolling_hashes(data: bytes) -> np.ndarray:
    """Hash the sliding window ending at each byte, using a strided integer view of the data."""
    windows = np.ndarray(len(data), "<u8", bytes(7) + data, strides=1)
    mixed = (windows >> np.uint64(64 - 8 * WINDOW_BYTES)) * _HASH_MULTIPLIER
    return (
        (mixed ^ (mixed >> np.uint64(32))) * _HASH_MULTIPLIER >> np.uint64(32)
    ).astype(np.uint32)


def _find_chunk_boundaries(rolling: np.ndarray, size: int) -> np.ndarray:
    """Return chunk end offsets, skipping consecutive equal trigger hashes so runs are not split."""
    if size > np.iinfo(rolling.dtype).max:
        return np.empty(0, np.intp)
    ends = np.flatnonzero(rolling - rolling // size * size == size - 1)
    trigger_hashes = rolling[ends]
    is_new = np.ones(len(ends), bool)
    is_new[1:] = trigger_hashes[1:] != trigger_hashes[:-1]
    return ends[is_new] + 1


def _compute_signature(data: bytes, boundaries: np.ndarray) -> str:
    chunk_spans = pairwise([0, *boundaries.tolist(), len(data)])
    hashes = (
        xxhash.xxh32_intdigest(data[start:end])
        for start, end in chunk_spans
        if start < end
    )
    return "".join([_SYMBOLS[value % len(_SYMBOLS)] for value in hashes])
