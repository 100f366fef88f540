"""URL allow/block filtering by host and path, backed by a memory-mapped sorted array of digests.

Spark hashes and sorts the rules into Arrow files. Each executor fetches the files once and
memory-maps them, so its workers share one copy that the OS pages in on demand, and URLs are
classified without a shuffle. Binary search hits are checked against the stored key to rule out hash
collisions.
"""

import math
import uuid
from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import SparkFiles
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rosterlake.functions.sql import aliased_columns
from rosterlake.llm.arrays import to_object_array, hash_strings, serialize_table
from rosterlake.llm.workers import prepare_workers, to_valid_utf8
from rosterlake.operators.joins import estimate_size_in_memory
from rosterlake.sources import files, scratch

FILE_BYTES = 64 * 2**20
MAX_INDEX_BYTES = 16 * 2**30

_VERDICTS = ("allow", "block")
_URL_PARTS_PATTERN = "'://([^/?#]*)([^?#]*)'"
# Matches userinfo before the hostname, and a trailing dot or port after it.
_USERINFO_AND_PORT_PATTERN = r"r'(?s)^.*@|\.?(?::[0-9]*+)?\z'"


@dataclass(frozen=True)
class RuleIndex:
    """A rule index available to the application's executors, sharded by digest modulo file count."""

    file_names: tuple[str | None, ...]
    longest_host: int


def index_rules(
    rules: DataFrame, file_bytes: int = FILE_BYTES, max_bytes: int = MAX_INDEX_BYTES
) -> RuleIndex:
    """Build an index from rules with ``host``, ``path`` and ``verdict`` (allow or block) columns.

    Hosts are lowercased. A null or empty path matches every path; other paths get a leading slash
    if they lack one. Rules without a host are ignored, and block takes precedence among rules with
    the same host and path. Raises an error on an unknown verdict, or if the index would exceed
    ``max_bytes``, the disk limit per executor.
    """
    spark = rules.sparkSession
    prepare_workers(spark)
    entries = scratch.materialize(_entries(rules))
    size_bytes, max_host_length = entries.selectExpr(
        estimate_size_in_memory(entries),
        "coalesce(max(length(key)) FILTER (WHERE verdict IS NULL), 0)",
    ).first()
    if size_bytes > max_bytes:
        raise ValueError(f"The rules would take {size_bytes} bytes on every executor")

    file_names = [None] * max(1, math.ceil(size_bytes / file_bytes))
    shards_df = (
        entries.selectExpr("*", f"pmod(digest, {len(file_names)}) AS file")
        .groupBy("file")
        .applyInArrow(_build_index_file, "file long, content binary")
    )
    scratch_dir = scratch.create_scratch_folder(spark)
    for shard_id, content in shards_df.repartition(
        len(file_names), "file"
    ).toLocalIterator():
        file_names[shard_id] = f"url-rules-{uuid.uuid4().hex}.arrow"
        path = files.qualify_path(spark, files.join(scratch_dir, file_names[shard_id]))
        files.write_bytes(spark, path, content)
        spark.sparkContext.addFile(path)
    return RuleIndex(tuple(file_names), max_host_length)


def classify_urls(
    pages: DataFrame, index: RuleIndex, default: str = "allow", bare_hosts: bool = False
) -> DataFrame:
    """Add ``host``, ``path``, ``rule`` and ``verdict`` columns based on each row's ``url``.

    The host runs from the first ``://`` to the next ``/``, ``?`` or ``#``, with A-Z lowercased,
    and the path from there to ``?`` or ``#``. A rule matches its host and all subdomains when its
    path is a prefix of the URL's path. The longest match is used, with ties broken by the longer
    host. If no rule matches, ``rule`` is null and ``verdict`` is ``default``.

    With ``bare_hosts``, the userinfo, port and trailing dot are stripped from the host, so that
    ``me@example.org.:443`` cannot bypass a rule for ``example.org``.

    A null URL, or one without ``://``, has an empty host and path. Duplicate rows are preserved.
    Existing columns are kept, except that any named like the four output columns are overwritten.
    """
    if default not in _VERDICTS:
        raise ValueError(f"The default must be one of {_VERDICTS}")

    @F.arrow_udf("rule string, verdict string")
    def match_rule(batches: Iterator[tuple[pa.Array, pa.Array]]) -> Iterator[pa.Array]:
        shards = [
            name and DigestArray(SparkFiles.get(name)) for name in index.file_names
        ]
        for hosts, paths in batches:
            yield _find_best_rules(
                shards,
                index.longest_host,
                to_object_array(hosts),
                to_object_array(paths),
            )

    url = to_valid_utf8("url")
    host, path = (
        f"regexp_extract({url}, {_URL_PARTS_PATTERN}, {group})" for group in (1, 2)
    )
    if bare_hosts:
        host = f"regexp_replace({host}, {_USERINFO_AND_PORT_PATTERN}, '')"
    parsed_df = pages.withColumns(
        {"host": F.expr(_ascii_lower(host)), "path": F.expr(path)}
    )
    return parsed_df.withColumn("rule", match_rule("host", "path")).withColumns(
        {
            "rule": F.col("rule.rule"),
            "verdict": F.coalesce("rule.verdict", F.lit(default)),
        }
    )


class DigestArray:
    """A memory-mapped index file with entries sorted by ``digest``."""

    def __init__(self, path: str):
        self._entries = pa.ipc.open_file(pa.memory_map(path)).get_batch(0)
        self._digests = self._entries["digest"].to_numpy()

    def find(
        self, keys: pa.Array, digests: np.ndarray
    ) -> tuple[np.ndarray, pa.RecordBatch]:
        """Return the indices of the ``keys`` found in this file, and their entries."""
        starts = np.searchsorted(self._digests, digests, side="left")
        counts = np.searchsorted(self._digests, digests, side="right") - starts
        key_indices = np.repeat(np.arange(len(keys)), counts)
        slots = (
            starts[key_indices]
            + np.arange(len(key_indices))
            - (np.cumsum(counts) - counts)[key_indices]
        )
        is_match = np.asarray(
            pc.equal(self._entries["key"].take(slots), keys.take(key_indices))
        )
        return key_indices[is_match], self._entries.take(slots[is_match])


def _ascii_lower(expr: str) -> str:
    return (
        f"translate({expr}, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz')"
    )


def _entries(rules: DataFrame) -> DataFrame:
    """Build one index entry per rule, plus one per host listing the path lengths to look up.

    Host keys end in ``#``, which cannot appear in a URL's host or path.
    """
    verdict_expr = "if(verdict IN ('allow', 'block'), verdict, raise_error('Unknown verdict in a rule'))"
    cleaned_df = rules.selectExpr(
        f"{_ascii_lower('host')} AS host",
        "regexp_replace(coalesce(path, ''), '^(?=[^/])', '/') AS path",
        f"{verdict_expr} AS verdict",
    ).filter("host <> '' AND host NOT RLIKE '[/?#]' AND path NOT RLIKE '[?#]'")
    rule_entries = cleaned_df.groupBy(*aliased_columns(key="host || path")).agg(
        *aliased_columns(verdict="max(verdict)")
    )
    host_entries = cleaned_df.groupBy(*aliased_columns(key="host || '#'")).agg(
        *aliased_columns(path_lengths="collect_set(length(path))")
    )
    entries = rule_entries.unionByName(host_entries, allowMissingColumns=True)
    return entries.selectExpr("xxhash64(key) AS digest", "*")


def _build_index_file(entries: pa.Table) -> pa.Table:
    content = serialize_table(
        entries.drop_columns("file").sort_by("digest").combine_chunks()
    )
    return pa.table({"file": entries["file"][:1], "content": [content]})


def _look_up(
    shards: Sequence[DigestArray | None], keys: list[str], column: str
) -> Iterator[tuple]:
    """Yield the position and ``column`` value of each key found in the index."""
    key_array = pa.array(keys, pa.string())
    digests = hash_strings(key_array).view(np.int64)
    for shard_id, shard in enumerate(shards):
        if shard:
            key_indices = np.flatnonzero(digests % len(shards) == shard_id)
            matches, entries = shard.find(
                key_array.take(key_indices), digests[key_indices]
            )
            yield from zip(key_indices[matches].tolist(), entries[column].to_pylist())


def _iter_domain_suffixes(host: str, max_length: int) -> Iterator[str]:
    """Yield the host and its parent domains, skipping any longer than ``max_length``."""
    labels = host[-max_length - 1 :].split(".")
    return (".".join(labels[n:]) for n in range(len(host) > max_length, len(labels)))


def _find_best_rules(
    shards: Sequence[DigestArray | None],
    max_host_length: int,
    hosts: np.ndarray,
    paths: np.ndarray,
) -> pa.Array:
    domains = [
        (row, domain)
        for row, host in enumerate(hosts)
        for domain in _iter_domain_suffixes(host, max_host_length)
    ]
    candidates = []
    for key_index, lengths in _look_up(
        shards, [domain + "#" for _, domain in domains], "path_lengths"
    ):
        row, domain = domains[key_index]
        path = paths[row]
        candidates += [
            (row, domain + path[:n], len(domain)) for n in lengths if n <= len(path)
        ]

    # Sort by ascending precedence so that each row's best match is assigned last.
    candidates.sort(key=lambda candidate: (len(candidate[1]), candidate[2]))
    rules = [None] * len(hosts)
    verdicts = [None] * len(hosts)
    for key_index, verdict in sorted(
        _look_up(shards, [rule for _, rule, _ in candidates], "verdict")
    ):
        row, rule, _ = candidates[key_index]
        rules[row], verdicts[row] = rule, verdict
    columns = [pa.array(values, pa.string()) for values in (rules, verdicts)]
    return pa.StructArray.from_arrays(columns, ["rule", "verdict"])
