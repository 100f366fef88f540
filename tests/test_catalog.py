"""Tests for table discovery and catalog synchronization."""

import shutil

import pytest

from rosterlake.jobs.crawl import crawl
from rosterlake.sources import catalog
from tests.builders import columns, count_values


@pytest.fixture
def write(spark, lake):
    def write_silver_table(name, *partition_by, **values):
        df = columns(spark, **values)
        df.write.partitionBy(*partition_by).parquet(
            f"{lake.silver}/{name}", "overwrite"
        )

    return write_silver_table


@pytest.fixture
def recrawl(spark, lake):
    """Return a function that crawls the silver layer and summarizes each table.

    A summary holds the status and counts of partitions, new columns, added and dropped partitions.
    """
    return lambda: {
        result.table.name: result[1:]
        for result in crawl(spark, lake.silver, lake.database("silver"))
    }


@pytest.fixture
def table(spark, lake):
    return lambda name: spark.table(f"{lake.database('silver')}.{name}")


def test_partition_values_remain_case_sensitive_strings(write, recrawl, table):
    write("digits", "code", code=["01", "1"], v=[1, 2])
    write(
        "nested", "state", "month", state=["QV", "qv", None], month="aab", v=[1, 2, 3]
    )
    assert recrawl() == {
        "digits": ("ACTIVE", 2, 2, 2, 0),
        "nested": ("ACTIVE", 3, 3, 3, 0),
    }
    assert recrawl() == {
        "digits": ("ACTIVE", 2, 0, 0, 0),
        "nested": ("ACTIVE", 3, 0, 0, 0),
    }
    assert set(count_values(table("digits"), "code")) == {"01", "1"}
    assert set(count_values(table("nested"), "state")) == {"QV", "qv", None}


def test_syncs_schema_and_partition_changes(write, recrawl, table):
    write("t", "state", state=["A", "B"], v=[1, 2])
    recrawl()
    assert table("t").count() == 2
    write("t", "state", state=["B", "C", "D"], v=[1, 2, 3], added="xyz")
    assert recrawl() == {"t": ("ACTIVE", 3, 1, 2, 1)}
    assert set(count_values(table("t"), "state", "added")) == {
        ("B", "x"),
        ("C", "y"),
        ("D", "z"),
    }
    write("t", v=["now text"])
    assert recrawl() == {"t": ("ACTIVE", 0, 0, 0, 3)}
    assert count_values(table("t")) == {("now text",): 1}


def test_missing_table_is_deprecated_until_recreated(
    spark, lake, write, recrawl, table
):
    table_name = f"{lake.database('silver')}.gone"
    write("Gone", v=[1])
    recrawl()
    shutil.rmtree(f"{lake.silver}/Gone")
    assert recrawl() == recrawl() == {"gone": ("DEPRECATED", 0, 0, 0, 0)}
    assert catalog.status(spark, table_name) == "DEPRECATED"
    write("Gone", v=[1, 2])
    recrawl()
    assert (catalog.status(spark, table_name), table("gone").count()) == ("ACTIVE", 2)


def test_empty_overwrite_preserves_schema(spark, lake, write, recrawl, table):
    write("t", "state", state=["A"], v=[1])
    recrawl()
    empty_df = columns(spark, state=["A"], v=[1]).filter("v > 1")
    empty_df.write.partitionBy("state").parquet(f"{lake.silver}/t", "overwrite")
    assert recrawl() == {"t": ("ACTIVE", 0, 0, 0, 1)}
    assert (table("t").columns, table("t").count()) == (["v", "state"], 0)


def test_does_not_modify_managed_tables(spark, lake, write, recrawl, table):
    recrawl()
    columns(spark, v=[1]).write.saveAsTable(f"{lake.database('silver')}.managed")
    assert recrawl() == {}
    write("managed", other=[1])
    with pytest.raises(ValueError, match="not an external table"):
        recrawl()
    assert count_values(table("managed"), "v") == {1: 1}
