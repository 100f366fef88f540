"""Tests for exact deduplication by tree-merging digests, against grouping by the full text."""

from collections import Counter

import pytest

from rosterlake.llm import queries, statements
from rosterlake.llm.exact_dedup import drop_duplicates, find_duplicates
from rosterlake.operators import joins
from tests.builders import count_values
from tests.llm.texts import (
    DOCUMENT_SCHEMA,
    EDGE_CASE_ROWS,
    query_duckdb,
    make_documents_df,
    write_rows,
)

WEAK_DIGEST = "repeat(left(md5(text), 1), 16)"


def expected_duplicates(data_dir) -> Counter:
    return Counter(
        query_duckdb(statements.EXACT_DUPLICATES, str(data_dir), "documents")
    )


def test_sample_data_matches_reference_sql(spark, data_root):
    data_dir = data_root / "sf0.01"
    assert count_values(
        queries.exact_copies(spark, str(data_dir))
    ) == expected_duplicates(data_dir)


def test_edge_case_rows(spark, tmp_path):
    expected = expected_duplicates(
        write_rows(tmp_path, "documents", DOCUMENT_SCHEMA, EDGE_CASE_ROWS)
    )
    assert (
        count_values(
            find_duplicates(make_documents_df(spark, EDGE_CASE_ROWS), keep="largest")
        )
        == expected
    )


def test_hot_key_across_multiple_merge_rounds_and_slices(spark):
    docs_df = spark.range(3000, numPartitions=11).selectExpr(
        "id AS doc_id", "if(id % 3 = 1, 'hot', string(id % 900)) AS text"
    )
    result_df = find_duplicates(docs_df, fan_in=2, entries_per_slice=50)
    assert count_values(
        result_df, "doc_id", "keep_id", "group_size", "kept"
    ) == Counter(
        (
            (n, 1, 1000, n == 1)
            if n % 3 == 1
            else (n, n % 900, 3 + (n % 900 < 300), n < 900)
        )
        for n in range(3000)
    )


def test_hash_collisions_do_not_merge_distinct_texts(spark):
    docs_df = spark.range(80, numPartitions=2).selectExpr(
        "id doc_id", "string(10 + id % 40) text"
    )
    result_df = find_duplicates(docs_df, digests=[WEAK_DIGEST, "md5(text)"])
    assert count_values(result_df, "keep_id") == dict.fromkeys(range(40), 2)
    with pytest.raises(RuntimeError, match="collide"):
        find_duplicates(docs_df, digests=[WEAK_DIGEST])


@pytest.mark.parametrize("broadcast_limit", [0, joins.MAX_BROADCAST_BYTES])
def test_drop_duplicates_keeps_one_row_per_text(spark, monkeypatch, broadcast_limit):
    monkeypatch.setattr(joins, "MAX_BROADCAST_BYTES", broadcast_limit)
    docs_df = make_documents_df(spark, EDGE_CASE_ROWS)
    rows_by_id_desc = sorted(
        EDGE_CASE_ROWS, key=lambda row: (row[0] is None, row[0] or 0), reverse=True
    )
    deduplicated_df = drop_duplicates(docs_df)
    assert deduplicated_df.dtypes == docs_df.dtypes
    assert count_values(deduplicated_df, "doc_id", "text") == Counter(
        {r[1] or "": r for r in rows_by_id_desc}.values()
    )


def test_empty_input(spark):
    assert find_duplicates(make_documents_df(spark, [])).collect() == []
