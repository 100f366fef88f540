"""Byte-pair encoding and decoding of documents, for byte-level ``tokenizer.json`` files.

The file's normaliser and pre-tokeniser split the text into words, which the backtracking encoder
converts to token ids. The ids match those of the tokenizers library when it adds no special tokens.
"""

import json
import re
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rosterlake.llm.arrays import (
    to_object_array,
    to_bytes_and_offsets,
    from_bytes_and_offsets,
    lengths_to_offsets,
)
from rosterlake.llm.backtracking import BacktrackingEncoder
from rosterlake.llm.tokenizing import (
    TOKEN_ID,
    SegmentCache,
    read_tokenizer_definition,
    build_word_splitter,
)
from rosterlake.llm.workers import map_texts, prepare_workers

# A byte-level vocabulary maps these bytes to their own code points, and the rest to U+0100 onwards.
_PRINTABLE_BYTES = (*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100))


def encode(docs: DataFrame, tokenizer_path: str) -> DataFrame:
    """Encode the full text of each row, returning ``doc_id`` and packed ``token_ids``.

    A null or empty text produces no ids. A special token's string in a text encodes to that token.
    Duplicate rows are each encoded, and other columns are ignored.
    """
    definition = read_tokenizer_definition(tokenizer_path)
    ids = map_texts(
        docs.sparkSession,
        lambda texts: _load_encoder(definition).encode(texts),
        "binary",
    )
    return docs.select("doc_id", ids.alias("token_ids"))


def decode(encoded: DataFrame, tokenizer_path: str) -> DataFrame:
    """Decode packed ``token_ids``, including special tokens, returning ``doc_id`` and ``text``.

    Null or empty ids decode to an empty string, and out-of-vocabulary ids are skipped. If the file
    defines no decoder, the token strings are joined with spaces.
    """
    prepare_workers(encoded.sparkSession)
    definition = read_tokenizer_definition(tokenizer_path)

    @F.arrow_udf("string")
    def decode_batch(token_ids: pa.Array) -> pa.Array:
        return _load_decoder(definition).decode(token_ids)

    return encoded.select(
        "doc_id", decode_batch(F.expr("coalesce(token_ids, X'')")).alias("text")
    )


def round_trip(docs: DataFrame, tokenizer_path: str) -> DataFrame:
    """Run :func:`encode` and :func:`decode` in one pass.

    Returns ``doc_id``, ``token_ids`` and ``decoded``.
    """
    definition = read_tokenizer_definition(tokenizer_path)

    def encode_and_decode(texts: pa.Array) -> pa.Array:
        ids = _load_encoder(definition).encode(texts)
        decoded = _load_decoder(definition).decode(ids)
        return pa.StructArray.from_arrays([ids, decoded], ["token_ids", "decoded"])

    result_col = map_texts(
        docs.sparkSession, encode_and_decode, "token_ids binary, decoded string"
    )
    return docs.select("doc_id", result_col.alias("both")).select("doc_id", "both.*")


class TextEncoder:
    """Splits texts into special tokens and words, and encodes them as token ids."""

    def __init__(self, config: dict):
        if "ByteLevel" not in json.dumps(config["pre_tokenizer"]):
            raise ValueError("Only byte-level tokenizers are supported")
        self._words = build_word_splitter(config)
        self._encode_word = BacktrackingEncoder(config["model"]).encode
        self._special_ids = {
            token["content"]: token["id"] for token in config["added_tokens"]
        }
        longest_first = sorted(self._special_ids, key=len, reverse=True)
        self._special = re.compile(
            f"({'|'.join(map(re.escape, longest_first)) or '(?!)'})"
        )
        self._cache = SegmentCache(lambda segments: map(self._encode_segment, segments))

    def encode(self, texts: pa.Array) -> pa.Array:
        """Return the packed token ids of each text."""
        return self._cache.encode(texts)

    def _encode_segment(self, segment: str) -> list[int]:
        ids = []
        for part in self._special.split(segment):
            if part in self._special_ids:
                ids.append(self._special_ids[part])
            else:
                for word in self._words(part):
                    ids += self._encode_word(word)
        return ids


class OffsetTable:
    """Stores token bytes contiguously with an offset per id, so decoding is a gather operation."""

    def __init__(self, config: dict):
        self._is_byte_level = config["decoder"] is not None
        if self._is_byte_level and config["decoder"]["type"] != "ByteLevel":
            raise ValueError("Only the byte-level decoder, or none, is supported")
        id_to_token = {
            token_id: token for token, token_id in config["model"]["vocab"].items()
        }
        id_to_token |= {
            token["id"]: token["content"] for token in config["added_tokens"]
        }
        to_bytes = _token_to_bytes if self._is_byte_level else str.encode
        # Out-of-range ids map to an empty sentinel entry after the last id.
        entries = [
            to_bytes(id_to_token.get(token_id, ""))
            for token_id in range(max(id_to_token) + 2)
        ]
        offsets = lengths_to_offsets(list(map(len, entries)))
        self._is_token = np.diff(offsets) > 0
        self._entries = from_bytes_and_offsets(
            np.frombuffer(b"".join(entries), np.uint8), offsets
        )

    def decode(self, token_ids: pa.Array) -> pa.Array:
        """Decode each row of packed token ids to text."""
        data, offsets = to_bytes_and_offsets(token_ids)
        ids = np.minimum(data.view(TOKEN_ID), len(self._entries) - 1)
        offsets //= TOKEN_ID.itemsize
        if not (is_known := self._is_token[ids]).all():
            ids = ids[is_known]
            offsets = lengths_to_offsets(is_known)[offsets]
        tokens = pa.LargeListArray.from_arrays(offsets, self._entries.take(ids))
        separator = pa.scalar(b"" if self._is_byte_level else b" ", pa.large_binary())
        joined = pc.binary_join(tokens, separator)
        if self._is_byte_level:
            return pa.array(
                [raw.decode(errors="replace") for raw in to_object_array(joined)],
                "string",
            )
        return joined.cast(pa.string())


def _token_to_bytes(token: str) -> bytes:
    byte_map = _char_to_byte_map()
    return (
        bytes(map(byte_map.get, token))
        if byte_map.keys() >= set(token)
        else token.encode()
    )


@lru_cache(maxsize=1)
def _char_to_byte_map() -> dict[str, int]:
    non_printable = (byte for byte in range(0x100) if byte not in _PRINTABLE_BYTES)
    remapped = {chr(code): byte for code, byte in enumerate(non_printable, start=0x100)}
    return {chr(byte): byte for byte in _PRINTABLE_BYTES} | remapped


@lru_cache(maxsize=1)
def _load_encoder(definition: str) -> TextEncoder:
    return TextEncoder(json.loads(definition))


@lru_cache(maxsize=1)
def _load_decoder(definition: str) -> OffsetTable:
    return OffsetTable(json.loads(definition))
