"""Tests for document splitting and best-fit sequence packing against a linear-search reference."""

import math
import struct
import zlib
from collections import Counter, defaultdict

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from rosterlake.llm import packing, queries
from tests.builders import columns, count_values
from tests.llm.texts import (
    EDGE_CASE_ROWS,
    make_documents_df,
    get_physical_plan,
    read_rows,
)

PIECE_COLUMNS = ("doc_id", "piece", "start", "length", "ids_crc32")


def pack_token_ids(ids) -> bytes:
    return struct.pack(f"<{len(ids)}I", *ids)


def expected_pieces(rows: list[tuple]) -> Counter:
    tokenizer = Tokenizer.from_file(queries.default_tokenizer())
    pieces = Counter()
    for doc_id, text in rows:
        ids = [*tokenizer.encode(text or "", add_special_tokens=False).ids, 1]
        for piece_index, start in enumerate(range(0, len(ids), 4096)):
            piece_tokens = ids[start : start + 4096]
            pieces[
                doc_id,
                piece_index,
                start,
                len(piece_tokens),
                zlib.crc32(pack_token_ids(piece_tokens)),
            ] += 1
    return pieces


def get_sequence_lengths(packed_rows: list, capacity: int) -> list[int]:
    """Return sorted sequence lengths, asserting that pieces are contiguous and fit ``capacity``."""
    sequence_lengths = defaultdict(int)
    for row in sorted(packed_rows, key=lambda row: row.offset):
        assert row.offset == sequence_lengths[row.sequence_id]
        sequence_lengths[row.sequence_id] += row.length
    assert max(sequence_lengths.values()) <= capacity
    return sorted(sequence_lengths.values())


@settings(deadline=None, database=None)
@given(
    st.integers(1, 70).flatmap(
        lambda c: st.tuples(st.just(c), st.lists(st.integers(1, c)))
    )
)
def test_place_selects_best_fit_sequence(case):
    capacity, lengths = case
    sequences = packing.OpenSequences(capacity)
    sequence_lengths = Counter()
    for length in lengths:
        best_fit_offset = max(
            (n for n in sequence_lengths.values() if n + length <= capacity), default=0
        )
        sequence_id, offset = sequences.place(length)
        assert offset == sequence_lengths[sequence_id] == best_fit_offset
        sequence_lengths[sequence_id] += length


@pytest.mark.parametrize("length", [None, 0, -1, 11])
def test_place_rejects_invalid_piece_length(length):
    with pytest.raises(ValueError):
        packing.OpenSequences(10).place(length)


def test_packs_longest_first_and_preserves_extra_columns(spark):
    lengths = [3, 4, 3, 6, 7, 7]
    pieces_df = columns(
        spark, doc_id=range(6), piece=[0] * 6, length=lengths, shard="abcdef"
    )
    packed_rows = packing.pack_pieces(
        pieces_df.selectExpr("*", "'stale' AS offset"), 6, capacity=10
    ).collect()
    assert get_sequence_lengths(packed_rows, 10) == [10, 10, 10]
    assert {row.shard for row in packed_rows} == set("abcdef")


def test_sharded_packing_is_near_optimal_and_independent_of_partitioning(spark):
    pieces_df = spark.range(6000).selectExpr(
        "id doc_id", "0 piece", "1 + pmod(hash(id), 60) length"
    )
    layouts = [
        sorted(
            packing.pack_pieces(
                df, 6000, capacity=128, documents_per_shard=1000
            ).collect()
        )
        for df in (pieces_df, pieces_df.repartition(3))
    ]
    sequence_lengths = get_sequence_lengths(layouts[0], 128)
    assert (
        layouts[0] == layouts[1]
        and len(sequence_lengths) <= sum(sequence_lengths) / 128 + 6
    )


def test_assemble_sequences_concatenates_piece_token_ids(spark):
    ids = [pack_token_ids(range(10, 16)), None, pack_token_ids([7, 7, 7])]
    encoded_df = columns(spark, doc_id=[1, 2, 3], token_ids=ids)
    packed_df = packing.pack_pieces(
        packing.split_into_pieces(encoded_df, end_id=1, capacity=4), 3, capacity=4
    )
    sequences = {
        bytes(r.token_ids): r.pieces
        for r in packing.assemble_sequences(packed_df).collect()
    }
    assert sequences == {
        pack_token_ids([10, 11, 12, 13]): [(1, 0, 4)],
        pack_token_ids([14, 15, 1, 1]): [(1, 0, 3), (2, 3, 1)],
        pack_token_ids([7, 7, 7, 1]): [(3, 0, 4)],
    }


def test_edge_case_rows(spark):
    packed_rows = queries.packing_layout(
        make_documents_df(spark, EDGE_CASE_ROWS).coalesce(2)
    ).collect()
    assert Counter(tuple(row[:5]) for row in packed_rows) == expected_pieces(
        EDGE_CASE_ROWS
    )
    assert get_sequence_lengths(packed_rows, 4096)
    assert queries.packing_layout(make_documents_df(spark, [])).collect() == []


def test_sample_data_sequence_count_is_near_optimal(spark, sample_dir):
    layout_df = queries.packed_pieces(spark, sample_dir)
    assert get_physical_plan(layout_df).count("ArrowEvalPython") == 1
    assert count_values(layout_df, *PIECE_COLUMNS) == expected_pieces(
        read_rows(sample_dir)
    )
    sequence_lengths = get_sequence_lengths(layout_df.collect(), 4096)
    assert len(sequence_lengths) <= math.ceil(sum(sequence_lengths) / 4096) + 1
