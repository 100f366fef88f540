"""Tests for URL classification against brute-force rule matching. All URLs are synthetic."""

import random
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest

from rosterlake.llm import queries, statements
from rosterlake.llm.arrays import serialize_table
from rosterlake.llm.url_filter import DigestArray, index_rules, classify_urls
from rosterlake.sources.frames import literal_frame
from tests.builders import columns, count_values
from tests.llm.texts import query_duckdb, get_physical_plan, write_rows

PAGE_SCHEMA = pa.schema({"page_id": pa.int64(), "url": pa.string(), "rule": pa.int64()})
EDGE_CASE_URLS = {
    None: ("", "", None, "allow"),
    "": ("", "", None, "allow"),
    "example.org/es/": ("", "", None, "allow"),
    "http://example.org": ("example.org", "", None, "allow"),
    "http://A.ÉXAMPLE.Org/Es/?a=/b#c": ("a.Éxample.org", "/Es/", "org/", "allow"),
    "x://EXAMPLE.org/en/17#?": ("example.org", "/en/17", "example.org/en/1", "block"),
    "://notexample.org/es/": ("notexample.org", "/es/", "org/", "allow"),
    "http://a.com?u=http://b.com/de/": ("a.com", "", None, "allow"),
    "http://a.com:80/de/": ("a.com:80", "/de/", None, "allow"),
    "http://.com/de/\nx": (".com", "/de/\nx", "com/de/", "block"),
    f"http://{'a.' * 50_000}com/de/": (
        f"{'a.' * 50_000}com",
        "/de/",
        "com/de/",
        "block",
    ),
}


def make_rules_df(spark, rules):
    return literal_frame(spark, rules, "host string, path string, verdict string")


def test_handles_edge_case_urls(spark, tmp_path):
    pages = [(i or None, url, 1) for i, url in enumerate(EDGE_CASE_URLS)] * 2
    data_dir = write_rows(tmp_path, "pages", PAGE_SCHEMA, pages)
    expected = Counter((page_id, *EDGE_CASE_URLS[url]) for page_id, url, _ in pages)
    assert count_values(queries.url_verdicts(spark, data_dir)) == expected
    assert Counter(query_duckdb(statements.URL_VERDICTS, data_dir, "pages")) == expected


def test_handles_empty_input(spark, tmp_path):
    assert (
        queries.url_verdicts(
            spark, write_rows(tmp_path, "pages", PAGE_SCHEMA, [])
        ).collect()
        == []
    )


def test_classifies_sample_in_one_pass_without_shuffle(spark, data_root):
    data_dir = str(data_root / "sf0.01")
    classified_df = queries.url_verdicts(spark, data_dir)
    plan = get_physical_plan(classified_df)
    assert (
        plan.count("ArrowEvalPython") == 1
        and "Exchange" not in plan
        and "html" not in plan
    )
    assert count_values(classified_df) == Counter(
        query_duckdb(statements.URL_VERDICTS, data_dir, "pages")
    )


def test_multi_file_index_matches_brute_force(spark):
    rng = random.Random(3)

    def generate_host_and_path() -> tuple[str, str]:
        host = ".".join(rng.choices("abc", k=rng.randint(1, 4)))
        return host, "/" + "".join(rng.choices("xé/", k=rng.randrange(5)))

    def match_longest_rule(host: str, path: str) -> tuple:
        matches = [
            (h, p)
            for h, p in rules
            if f".{host}".endswith(f".{h}") and path.startswith(p)
        ]
        best_match = max(
            matches, key=lambda rule: (len("".join(rule)), len(rule[0])), default=None
        )
        return (
            host,
            path,
            best_match and "".join(best_match),
            rules.get(best_match, "block"),
        )

    rules = {
        generate_host_and_path(): rng.choice(["allow", "block"]) for _ in range(150)
    }
    pages = [generate_host_and_path() for _ in range(1000)]
    index = index_rules(
        make_rules_df(spark, [(*key, v) for key, v in rules.items()]), file_bytes=5000
    )
    classified_df = classify_urls(
        columns(spark, url=[f"s://{h}{p}" for h, p in pages]), index, "block"
    )
    assert len(index.file_names) > 1
    assert count_values(classified_df.drop("url")) == Counter(
        match_longest_rule(*page) for page in pages
    )


def test_handles_edge_case_rules(spark):
    rules = [("A.net", None, "allow"), ("a.net", "", "block"), ("b.net", "x", "block")]
    pages_df = columns(spark, url=["s://a.net", "s://b.net/xy", "s://b.netx", "s:///"])
    index = index_rules(make_rules_df(spark, [*rules, *rules, (None, "/", "block")]))
    verdicts = [row.verdict for row in classify_urls(pages_df, index).collect()]
    assert verdicts == ["block", "block", "allow", "allow"]
    assert count_values(
        classify_urls(pages_df, index_rules(make_rules_df(spark, []))), "rule"
    ) == {None: 4}
    with pytest.raises(Exception, match="Unknown verdict"):
        index_rules(make_rules_df(spark, [("a.net", "/", None)]))
    with pytest.raises(ValueError, match="on every executor"):
        index_rules(make_rules_df(spark, rules), max_bytes=10)


def test_bare_hosts_strips_userinfo_port_and_trailing_dot(spark):
    expected = {
        "s://A.net:443/x": ("a.net", "block"),
        "s://me:word@you@www.a.net.:/": ("www.a.net", "block"),
        "s://a.net./": ("a.net", "block"),
        "s://a.net@b.net/@a.net": ("b.net", "allow"),
        "s://[::1]:80/": ("[::1]", "allow"),
        None: ("", "allow"),
    }
    index = index_rules(make_rules_df(spark, [("a.net", "/", "block")]))
    classified_df = classify_urls(columns(spark, url=expected), index, bare_hosts=True)
    assert {
        row.url: (row.host, row.verdict) for row in classified_df.collect()
    } == expected


def test_lookup_resolves_hash_collisions_by_key(tmp_path):
    table = pa.table({"digest": [5, 5, 9], "key": list("abc")})
    (tmp_path / "rules").write_bytes(serialize_table(table))
    array = DigestArray(str(tmp_path / "rules"))
    matched_indices, entries = array.find(
        pa.array(list("bxacz")), np.array([5, 5, 5, 9, 10])
    )
    assert matched_indices.tolist() == [0, 2, 3] and entries["key"].to_pylist() == list(
        "bac"
    )
