"""Tokenization that encodes each distinct word only once.

Token ids are packed into ``binary`` values as little-endian unsigned 32-bit integers. Training
loaders read this format, and Spark can shuffle, slice and hash it without decoding individual ids.
"""

import json
import os
import string
from collections.abc import Callable, Iterable, Sequence
from functools import lru_cache, reduce
from itertools import chain
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from tokenizers import Tokenizer

from rosterlake.llm.arrays import (
    to_object_array,
    to_bytes_and_offsets,
    from_bytes_and_offsets,
    lengths_to_offsets,
)
from rosterlake.llm.workers import map_texts

TOKEN_ID = np.dtype("<u4")
CACHE_BYTES = 48 * 2**20

_SEGMENTS_PER_CALL = 4096
_PUNCTUATION = ".,;:!?"
_PROBE_TEXT = "It's  2 words,\n\n  then.More! 12 34\t(é; x:y   z?) - - \r\n"
# UTF-8 bytes: the last byte of × and ÷, and the second-to-last byte of any non-ASCII whitespace.
_LATIN_SYMBOL_END_BYTES = b"\x97\xb7"
_UNICODE_SPACE_BYTES = b"\x80\x81\x9a\xc2"


def tokenize(docs: DataFrame, tokenizer_path: str) -> DataFrame:
    """Return ``doc_id`` and ``token_ids`` for each row, encoded with the tokenizers library.

    Null or empty texts produce no ids. No special tokens, truncation or padding are applied.
    """
    definition = read_tokenizer_definition(tokenizer_path)
    token_ids = map_texts(
        docs.sparkSession,
        lambda texts: _build_segment_cache(definition).encode(texts),
        "binary",
    )
    return docs.select("doc_id", token_ids.alias("token_ids"))


def read_tokenizer_definition(tokenizer_path: str) -> str:
    """Read and validate a ``tokenizer.json`` file, which only needs to exist on the driver.

    Texts are split at whitespace and punctuation, so tokenizers whose words extend across those
    boundaries are rejected.
    """
    config = json.loads(Path(tokenizer_path).read_text(encoding="utf-8"))
    split_words = build_word_splitter(config)
    segments, _ = _split_into_segments(pa.array([_PROBE_TEXT]))
    segment_words = [
        word
        for segment in to_object_array(segments)
        for word in split_words(segment.decode())
    ]
    added_tokens_supported = all(
        set(token["content"]).isdisjoint(string.whitespace + _PUNCTUATION)
        and not (
            token["lstrip"]
            or token["rstrip"]
            or token["single_word"]
            or token["normalized"]
        )
        for token in config["added_tokens"]
    )
    if segment_words != split_words(_PROBE_TEXT) or not added_tokens_supported:
        raise ValueError(
            f"{tokenizer_path} does not encode words independently of each other"
        )
    return json.dumps(config | {"truncation": None, "padding": None})


def build_word_splitter(config: dict) -> Callable[[str], list[str]]:
    """Combine a tokenizer's normalizer and pre-tokenizer into one word-splitting function."""
    empty_model = {
        "model": {"type": "BPE", "vocab": {}, "merges": []},
        "added_tokens": [],
    }
    tokenizer = Tokenizer.from_str(json.dumps(config | empty_model))
    normalize = tokenizer.normalizer.normalize_str if tokenizer.normalizer else str
    if tokenizer.pre_tokenizer is None:
        return lambda text: [normalize(text)]
    pre_tokenize = tokenizer.pre_tokenizer.pre_tokenize_str
    return lambda text: [word for word, _ in pre_tokenize(normalize(text))]


class SegmentCache:
    """Encodes texts using cached token ids per segment (a word with its leading whitespace).

    Only cache misses are passed to ``encode_segments``. When the cache exceeds ``max_bytes``, the
    newer half is evicted, since frequent words tend to be in the older half.
    """

    def __init__(
        self,
        encode_segments: Callable[[list[str]], Iterable[Sequence[int]]],
        max_bytes: int = CACHE_BYTES,
    ):
        self._encode_segments = encode_segments
        self._max_bytes = max_bytes
        self._segments = self._ids = pa.array([], pa.large_binary())

    def encode(self, texts: pa.Array) -> pa.Array:
        """Return the packed token ids for each text."""
        segments, text_offsets = _split_into_segments(texts)
        dict_encoded = segments.dictionary_encode()
        slots = self._slots_of(dict_encoded.dictionary)
        data, offsets = to_bytes_and_offsets(
            self._ids.take(slots).take(dict_encoded.indices)
        )

        while (
            len(self._ids)
            and self._segments.nbytes + self._ids.nbytes > self._max_bytes
        ):
            half = len(self._ids) // 2
            self._segments, self._ids = self._segments[:half], self._ids[:half]
        return from_bytes_and_offsets(data, offsets[text_offsets])

    def _slots_of(self, unique_segments: pa.Array) -> np.ndarray:
        """Return each segment's cache slot, adding misses. Builds a hash table of the input only."""
        input_indices = pc.index_in(self._segments, unique_segments)
        slots = np.full(len(unique_segments), -1)
        slots[input_indices.drop_null()] = np.flatnonzero(input_indices.is_valid())
        misses = unique_segments.filter(slots < 0)
        slots[slots < 0] = len(self._segments) + np.arange(len(misses))
        new_ids = (
            self._encode_new(misses[start : start + _SEGMENTS_PER_CALL])
            for start in range(0, len(misses), _SEGMENTS_PER_CALL)
        )
        self._ids = pa.concat_arrays([self._ids, *new_ids])
        self._segments = pa.concat_arrays([self._segments, misses])
        return slots

    def _encode_new(self, segments: pa.Array) -> pa.Array:
        token_ids = list(
            self._encode_segments(
                to_object_array(segments.cast(pa.large_string())).tolist()
            )
        )
        packed = np.fromiter(chain.from_iterable(token_ids), TOKEN_ID)
        return from_bytes_and_offsets(
            packed, lengths_to_offsets(list(map(len, token_ids))) * TOKEN_ID.itemsize
        )


def _split_into_segments(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """Split texts before each run of whitespace and before punctuation that follows a letter.

    If two bytes are not enough to classify the preceding character, the split is skipped, which is
    always safe.
    """
    data, offsets = to_bytes_and_offsets(texts)
    prev2 = data[:-2]
    prev1 = data[1:-1]
    current = data[2:]
    is_space = (current == 0x20) | ((current >= 0x09) & (current <= 0x0D))
    after_non_space = (prev1 > 0x20) & (
        (prev1 < 0x80) | ~_is_in(prev2, _UNICODE_SPACE_BYTES)
    )
    after_ascii_letter = ((prev1 | 0x20) >= ord("a")) & ((prev1 | 0x20) <= ord("z"))
    after_accented_letter = (prev2 == 0xC3) & ~_is_in(prev1, _LATIN_SYMBOL_END_BYTES)
    ends_word = _is_in(current, _PUNCTUATION.encode()) & (
        after_ascii_letter | after_accented_letter
    )
    is_boundary = np.zeros(len(data) + 1, bool)
    is_boundary[2:-1] = (is_space & after_non_space) | ends_word
    is_boundary[offsets] = True
    boundaries = np.flatnonzero(is_boundary)
    return from_bytes_and_offsets(data, boundaries), np.searchsorted(
        boundaries, offsets
    )


def _is_in(data: np.ndarray, values: bytes) -> np.ndarray:
    return reduce(np.logical_or, (data == value for value in values))


@lru_cache(maxsize=1)
def _build_segment_cache(definition: str) -> SegmentCache:
    # Spark already runs one worker per core.
    os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
    encode = Tokenizer.from_str(definition).encode_batch_fast
    return SegmentCache(
        lambda segments: [
            encoding.ids for encoding in encode(segments, add_special_tokens=False)
        ]
    )
