"""Tests that compare the generic operators with brute-force reference implementations."""

import random
import statistics
from collections import Counter, defaultdict

import numpy as np
import pytest

from rosterlake.operators import joins
from rosterlake.operators.cleaning import strip_quotes
from rosterlake.operators.components import connected_components
from rosterlake.operators.dedupe import deduplicate_by_key
from rosterlake.operators.distribution import cumulative_distribution
from rosterlake.operators.joins import as_of_join
from rosterlake.operators.multiset import find_missing_rows
from rosterlake.operators.proximity import cluster_by_distance, add_neighbour_sums
from rosterlake.operators.validation import (
    Rule,
    filter_invalid,
    filter_valid,
    count_failures_by_rule,
)
from rosterlake.session import overriding
from tests.builders import columns, count_values

RULES = [Rule("NEGATIVE", "v < 0"), Rule("ODD", "v % 2 <> 0")]


def group_by_label(labels) -> set[frozenset]:
    members = defaultdict(set)
    for item, label in labels:
        members[label].add(item)
    return set(map(frozenset, members.values()))


def reference_components(edges) -> set[frozenset]:
    components = {}
    for a, b in edges:
        component_a = components.setdefault(a, {a})
        component_b = components.setdefault(b, {b})
        if component_a is not component_b:
            component_a |= component_b
            components.update(dict.fromkeys(component_b, component_a))
    return set(map(frozenset, components.values()))


def test_validation_splits_rows_and_reports_first_failed_rule(spark):
    df = columns(spark, v=[-3, -2, 1, 1, 2, None])
    assert count_values(filter_valid(df, RULES), "v") == {2: 1, None: 1}
    assert count_values(filter_invalid(df, RULES)) == {
        (-3, "NEGATIVE"): 1,
        (-2, "NEGATIVE"): 1,
        (1, "ODD"): 2,
    }


def test_rule_report_distinguishes_first_and_sole_failures(spark):
    report = count_failures_by_rule(columns(spark, v=[-3, -2, 1, None]), RULES)
    assert list(map(tuple, report.collect())) == [
        ("NEGATIVE", 2, 2, 1, 50),
        ("ODD", 2, 1, 1, 50),
    ]


def test_strip_quotes_changes_only_string_columns(spark):
    df = columns(spark, **{"City/Town (a.b)": [' "Ash" '], "beds": [3]})
    assert strip_quotes(df).first().asDict() == {"City/Town (a.b)": "Ash", "beds": 3}


def test_deduplicate_by_key_keeps_whole_rows_and_breaks_ties(spark):
    df = columns(
        spark, key="aaabb", rank=[1, 2, 2, None, 0], note=["z", "x", "y", "z", None]
    )
    assert set(count_values(deduplicate_by_key(df, ["key"], ["rank"]))) == {
        ("a", 2, "y"),
        ("b", 0, None),
    }


def test_find_missing_rows_counts_duplicates_across_chunks(spark):
    source_counts = Counter({"hot": 1003, "even": 20, None: 3, "same": 2, "fewer": 1})
    target_counts = Counter({"hot": 2, None: 1, "same": 2, "fewer": 4, "other": 1})
    dfs = (
        columns(spark, v=counts.elements()) for counts in (source_counts, target_counts)
    )
    assert (
        count_values(find_missing_rows(*dfs, chunk_size=10), "v")
        == source_counts - target_counts
    )


def test_join_key_prefilter_keeps_all_matching_rows(spark, monkeypatch):
    monkeypatch.setattr(joins, "MAX_LISTED_KEYS", 2)
    df = columns(spark, key="aabcd")
    for join_keys, expected_keys in {"ab": "aab", "abc": "aabcd"}.items():
        filtered_df = joins.prefilter_by_join_keys(
            df, columns(spark, key=join_keys), "key"
        )
        assert count_values(filtered_df, "key") == Counter(expected_keys)


def test_as_of_join_uses_effective_version_even_if_value_is_null(spark):
    df = columns(spark, key="aaaab", at=[0, 1, 4, 9, 5])
    versions_df = columns(spark, key="aa", since=[1, 5], value=["first", None])
    joined_df = as_of_join(df, versions_df, ["key"], "at", "since")
    actual = {(row.key, row.at): row.value for row in joined_df.collect()}
    assert actual == {("a", 1): "first", ("a", 4): "first"} | dict.fromkeys(
        [("a", 0), ("a", 9), ("b", 5)]
    )


def test_cumulative_distribution_returns_exact_ranks_and_medians(spark):
    rng = random.Random(3)
    values = {
        size: [rng.randint(-5, 9) / 4 for _ in range(size)]
        for size in (1, 2, 3, 4, 50, 51)
    }
    group, value = zip(
        *((size, v) for size, members in values.items() for v in members)
    )
    distribution_df = cumulative_distribution(
        columns(spark, g=group, v=value), ["g"], "v"
    )
    assert set(count_values(distribution_df)) == {
        (
            size,
            v,
            sum(other <= v for other in members),
            size,
            statistics.median(members),
        )
        for size, members in values.items()
        for v in members
    }


def test_salted_join_matches_left_join_and_distributes_hot_key(spark):
    df = spark.range(900).selectExpr("id", "if(id < 600, 1, nullif(id % 5, 0)) AS key")
    lookup_df = columns(spark, key=[1, 2, 9], name="abc")
    joined_df = joins.salted_left_join(df, lookup_df, "key", spread_by="id")
    assert count_values(joined_df) == count_values(df.join(lookup_df, "key", "left"))
    with overriding(spark, {"spark.sql.adaptive.enabled": "false"}):
        hot_key_df = joined_df.selectExpr("key", "spark_partition_id() AS task").filter(
            "key = 1"
        )
        assert len(count_values(hot_key_df, "task")) > 1


@pytest.mark.parametrize("broadcast_limit", [0, joins.MAX_BROADCAST_BYTES])
def test_connected_components_on_path_star_and_sparse_graphs(
    spark, monkeypatch, broadcast_limit
):
    monkeypatch.setattr(joins, "MAX_BROADCAST_BYTES", broadcast_limit)
    rng = random.Random(4)
    edges = [(n, n + 1) for n in range(400)] + [(1000, n) for n in range(1000, 1300)]
    edges += [
        (rng.randrange(2000, 2400), rng.randrange(2000, 2400)) for _ in range(200)
    ]
    a, b = zip(*edges)
    labels = (
        connected_components(columns(spark, a=a, b=b))
        .select("node", "component")
        .collect()
    )
    assert len(labels) == len({*a, *b})
    assert group_by_label(labels) == reference_components(edges)


@pytest.fixture(scope="module")
def places():
    """Return coordinates covering dense and sparse areas, duplicates, the poles and the antimeridian."""
    rng = np.random.default_rng(5)
    return np.concatenate(
        [
            rng.normal((45, 7), 0.03, (400, 2)),
            rng.normal((45.2, 7), 0.2, (400, 2)),
            np.tile((45.1, 7.1), (50, 1)),
            rng.uniform((89.7, -180), (90, 180), (100, 2)),
            (rng.normal((0, 180), 0.1, (100, 2)) + 180) % 360 - 180,
            [(-90, 0), (-90, 50), (-30, 20)],
        ]
    )


def within_distance(coords, radius_km):
    lat, lon = np.radians(coords).T
    haversine = np.sin((lat[:, None] - lat) / 2) ** 2
    haversine += (
        np.outer(np.cos(lat), np.cos(lat)) * np.sin((lon[:, None] - lon) / 2) ** 2
    )
    return 2 * 6371 * np.arcsin(np.sqrt(haversine.clip(0, 1))) <= radius_km


def make_points_df(spark, coords):
    return columns(
        spark, id=range(len(coords)), latitude=coords[:, 0], longitude=coords[:, 1]
    )


@pytest.mark.parametrize("block", [64, 10**6])
def test_neighbour_sums_match_brute_force(spark, places, block):
    adjacency = within_distance(places, 25) & ~np.eye(len(places), dtype=bool)
    rows = sorted(
        add_neighbour_sums(make_points_df(spark, places), 25, ["id"], block).collect()
    )
    assert [row.neighbours for row in rows] == adjacency.sum(axis=1).tolist()
    assert [row.neighbour_id for row in rows] == (
        adjacency @ np.arange(len(places))
    ).tolist()


@pytest.mark.parametrize("block", [2, 10**6])
def test_cluster_by_distance_matches_brute_force(spark, places, block):
    labels = (
        cluster_by_distance(make_points_df(spark, places), 3, block)
        .select("id", "chain")
        .collect()
    )
    assert len(labels) == len(places)
    assert group_by_label(labels) == reference_components(
        np.argwhere(within_distance(places, 3)).tolist()
    )
