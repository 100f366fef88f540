"""Merge-on-read log of the changes to a table since its partitions were last written.

Each change is a single Parquet write to a versioned folder inside the table, hidden from regular
Parquet readers. It commits when Spark writes the success marker, so it is atomic even if the job is
interrupted. Each change record inserts a row, deletes all earlier rows for a key, or both (upsert).
"""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from rosterlake.functions.sql import identifier
from rosterlake.operators.joins import IN_BLOOM_FILTER, BLOOM_FILTER_BITS, SIEVE_WORD
from rosterlake.sources import files

VERSION = "change_version"
REPLACES = "_replaces"
IS_ROW = "_is_row"
# Maximum total change log size at which Spark reliably broadcasts the replaced keys.
SMALL_CHANGES_BYTES = 2 * 2**20

_FOLDER, _STARTED = "_changes", "_STARTED"


@dataclass(frozen=True)
class Changes:
    """The committed changes in a table's current generation. Compaction starts a new generation."""

    table_path: str
    generation: int = 0
    count: int = 0

    @classmethod
    def of(cls, spark: SparkSession, table_path: str) -> "Changes":
        """Discover the current generation and its committed changes from the table's folder."""
        generations = files.list_marked_folders(
            spark, files.join(table_path, _FOLDER), _STARTED
        )
        current = cls(table_path, max(map(int, generations), default=0))
        return cls(
            table_path,
            current.generation,
            len(files.list_marked_folders(spark, current.path)),
        )

    @property
    def path(self) -> str:
        """The folder of this generation, partitioned by version."""
        return files.join(self.table_path, _FOLDER, str(self.generation))

    @property
    def following(self) -> "Changes":
        """The next generation, which is not visible to readers until it is started."""
        return Changes(self.table_path, self.generation + 1)

    def is_large(self, spark: SparkSession) -> bool:
        """Return whether the log is so large that joining its keys may shuffle the whole table."""
        return files.total_bytes(spark, self.path) > SMALL_CHANGES_BYTES

    def read(self, spark: SparkSession, schema: str | None = None) -> DataFrame:
        """Read all committed records, inferring the schema from Parquet footers if omitted."""
        reader = spark.read.option("basePath", self.path)
        reader = reader.schema(schema) if schema else reader.option("mergeSchema", True)
        return reader.parquet(*map(self._folder, range(1, self.count + 1)))

    def add(self, records: DataFrame) -> None:
        """Commit the next change, overwriting any partial output from an interrupted attempt."""
        spark = records.sparkSession
        folder = self._folder(self.count + 1)
        records.write.parquet(folder, "overwrite", compression="snappy")
        files.write_marker(spark, folder)
        files.write_marker(spark, folder, _own_marker(spark))

    def latest(self, spark: SparkSession) -> tuple[DataFrame, int]:
        """Return the records of the latest change and their size in bytes."""
        folder = self._folder(self.count)
        return spark.read.parquet(folder), files.total_bytes(spark, folder)

    def start(self, spark: SparkSession) -> None:
        """Mark this generation as current."""
        files.write_marker(spark, self.path, _STARTED)

    def discard_own(self, spark: SparkSession) -> None:
        """Delete the changes this application wrote to an already compacted generation."""
        for name in files.list_marked_folders(spark, self.path, _own_marker(spark)):
            fs, hadoop_path = files.resolve_hadoop_path(
                spark, files.join(self.path, name)
            )
            fs.delete(hadoop_path, True)

    def obsolete(self, spark: SparkSession) -> list[str]:
        """Return the folders of earlier generations that hold changes but are no longer read."""
        root = files.join(self.table_path, _FOLDER)
        nonempty = {
            int(generation)
            for generation, _ in files.list_descendants(spark, root, depth=2)
        }
        return [
            files.join(root, str(n)) for n in sorted(nonempty) if n < self.generation
        ]

    def _folder(self, version: int) -> str:
        return files.join(self.path, f"{VERSION}={version}")


def _own_marker(spark: SparkSession) -> str:
    return f"_by-{spark.sparkContext.applicationId}"


def key_struct(key: Sequence[str]) -> str:
    """Build the SQL struct of key columns that identifies the rows a change record replaces."""
    return f"struct({', '.join(map(identifier, key))})"


def build_merge_on_read_query(
    stored: str,
    records: str,
    columns: Sequence[str],
    key: Sequence[str],
    is_large: bool = False,
) -> str:
    """Build a query that applies the changes in ``records`` to the base relation ``stored``.

    Filters and projections are pushed down to both scans, and only replaced keys are joined. For
    large change logs, a Bloom filter on those keys lets most rows skip the join and its shuffle.
    """
    select_list = ", ".join(map(identifier, columns))
    all_rows_sql = f"""(
        SELECT {select_list}, 0 AS _added_in FROM {stored}
        UNION ALL SELECT {select_list}, {VERSION} FROM {records} WHERE {IS_ROW})"""
    anti_join_sql = f"""
        ANTI JOIN (SELECT {REPLACES}, {VERSION} AS _replaced_in FROM {records})
            ON {key_struct(key)} = {REPLACES} AND _added_in < _replaced_in"""
    if not is_large:
        return f"SELECT {select_list} FROM {all_rows_sql} {anti_join_sql}"
    bloom_probe_sql = f"""(
        SELECT /*+ BROADCAST(sieve) */ {select_list}, _added_in, {IN_BLOOM_FILTER} AS _is_candidate
        FROM (SELECT *, xxhash64({key_struct(key)}) AS _hash FROM {all_rows_sql})
        LEFT JOIN (
            SELECT {SIEVE_WORD} AS _word, bit_or({BLOOM_FILTER_BITS}) AS _bits
            FROM (SELECT xxhash64({REPLACES}) AS _hash FROM {records})
            GROUP BY {SIEVE_WORD}) AS sieve
        ON {SIEVE_WORD} = _word)"""
    return f"""
        SELECT {select_list} FROM {bloom_probe_sql} WHERE NOT _is_candidate
        UNION ALL
        SELECT {select_list} FROM (SELECT * FROM {bloom_probe_sql} WHERE _is_candidate) {anti_join_sql}"""
