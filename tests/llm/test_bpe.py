"""Tests for BPE encoding and decoding against the tokenizers library and naive pair merging."""

import hashlib
import json
import os
import struct
from collections import Counter
from functools import cache
from itertools import pairwise

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from rosterlake.llm import bpe, queries
from rosterlake.llm.backtracking import BacktrackingEncoder
from rosterlake.llm.tokenizing import SegmentCache, read_tokenizer_definition, tokenize
from tests.builders import columns, count_values
from tests.llm.texts import EDGE_CASE_ROWS, make_documents_df, prose, read_rows

TOKENIZER_FILES = ["word_bpe_49k.json", "byte_bpe_50k.json"]
FRAGMENTS = [*" \t\n\r.,!?'aZé×7\u00a0\u2003\u0301\x85\x1cΣİ😀"]
FRAGMENTS += ["'s", "the", "<|endoftext|>", "</w>"]


def get_tokenizer_path(name: str) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


@cache
def library(name: str) -> Tokenizer:
    return Tokenizer.from_file(get_tokenizer_path(name))


@cache
def codec(name: str) -> tuple[bpe.TextEncoder, bpe.OffsetTable]:
    definition = json.loads(read_tokenizer_definition(get_tokenizer_path(name)))
    return bpe.TextEncoder(definition), bpe.OffsetTable(definition)


def pack_token_ids(ids: list[int]) -> bytes:
    return struct.pack(f"<{len(ids)}I", *ids)


def reference_round_trip(name: str, text: str | None) -> tuple[bytes, str]:
    ids = library(name).encode(text or "", add_special_tokens=False).ids
    return pack_token_ids(ids), library(name).decode(ids, skip_special_tokens=False)


@pytest.mark.parametrize("name", TOKENIZER_FILES)
@settings(deadline=None, max_examples=300, database=None)
@given(
    st.lists(st.text() | st.lists(st.sampled_from(FRAGMENTS)).map("".join), min_size=1)
)
def test_encode_and_decode_match_reference_tokenizer(name, texts):
    encoder, offset_table = codec(name)
    ids = encoder.encode(pa.array(texts))
    actual = zip(ids.to_pylist(), offset_table.decode(ids).to_pylist())
    assert list(actual) == [reference_round_trip(name, text) for text in texts]


@settings(deadline=None, max_examples=300, database=None)
@given(st.randoms(use_true_random=True), st.text("ab", min_size=1, max_size=60))
def test_backtracking_matches_naive_bpe_with_unreachable_tokens(rng, word):
    tokens, merges = ["a", "b"], []
    for _ in range(25):
        pair = rng.choice(tokens), rng.choice(tokens[:6])
        pair = pair[:: rng.choice([1, -1])]
        if "".join(pair) not in tokens:
            tokens.append("".join(pair))
            merges.append(pair)
    parts = list(word)
    while candidates := [
        (merges.index(p), n) for n, p in enumerate(pairwise(parts)) if p in merges
    ]:
        _, pos = min(candidates)
        parts[pos : pos + 2] = [parts[pos] + parts[pos + 1]]

    model = {
        "type": "BPE",
        "vocab": {t: n for n, t in enumerate(tokens)},
        "merges": merges,
    }
    assert [tokens[n] for n in BacktrackingEncoder(model).encode(word)] == parts


@pytest.mark.parametrize("name", TOKENIZER_FILES)
def test_edge_case_rows(spark, name):
    docs_df = make_documents_df(spark, EDGE_CASE_ROWS).coalesce(2)
    path = get_tokenizer_path(name)
    expected = [
        (doc_id, *reference_round_trip(name, text)) for doc_id, text in EDGE_CASE_ROWS
    ]
    assert count_values(bpe.round_trip(docs_df, path)) == Counter(expected)
    assert count_values(tokenize(docs_df, path)) == Counter(row[:2] for row in expected)
    assert count_values(bpe.decode(bpe.encode(docs_df, path), path)) == Counter(
        row[::2] for row in expected
    )
    assert bpe.round_trip(make_documents_df(spark, []), path).collect() == []


def test_byte_level_round_trip_is_lossless():
    encoder, offset_table = codec("byte_bpe_50k.json")
    texts = [text or "" for _, text in EDGE_CASE_ROWS]
    assert offset_table.decode(encoder.encode(pa.array(texts))).to_pylist() == texts


@pytest.mark.parametrize("name", TOKENIZER_FILES)
def test_decode_matches_reference_for_null_unknown_and_partial_ids(spark, name):
    ids = [5, 999_999, 170, 7]
    encoded_df = columns(spark, doc_id=[1, 2], token_ids=[None, pack_token_ids(ids)])
    decoded = dict(bpe.decode(encoded_df, get_tokenizer_path(name)).collect())
    assert decoded == {1: "", 2: library(name).decode(ids)}


def test_cache_eviction_does_not_change_token_ids():
    cache = SegmentCache(
        lambda segments: [list(s.encode()) for s in segments], max_bytes=2000
    )
    for text in map(prose, range(5)):
        assert cache.encode(pa.array([text])).to_pylist() == [
            pack_token_ids(list(text.encode()))
        ]


def test_rejects_tokenizer_without_word_splitting(tmp_path):
    definition = json.loads(
        read_tokenizer_definition(get_tokenizer_path(TOKENIZER_FILES[1]))
    )
    definition["pre_tokenizer"]["use_regex"] = False
    (tmp_path / "whole.json").write_text(json.dumps(definition))
    with pytest.raises(ValueError, match="independently"):
        read_tokenizer_definition(str(tmp_path / "whole.json"))


def test_sample_data_digests_match_reference(spark, sample_dir):
    def compute_digests(text: str) -> tuple:
        ids, decoded = reference_round_trip(queries.TOKENIZER_FILE, text)
        return len(ids) // 4, *(
            hashlib.sha256(v).hexdigest() for v in (ids, decoded.encode())
        )

    expected = Counter(
        (doc_id, *compute_digests(text)) for doc_id, text in read_rows(sample_dir)
    )
    assert count_values(queries.token_digests(spark, sample_dir)) == expected
