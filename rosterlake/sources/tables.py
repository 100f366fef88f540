"""Parquet tables: reads, writes with a controlled file layout, and upserts by key."""

import logging
import math
import uuid
from collections.abc import Callable, Collection, Sequence
from dataclasses import dataclass
from itertools import accumulate

from pyspark.sql import DataFrame, DataFrameWriter, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from rosterlake.functions.sql import ddl, identifier, is_in, literal, aliased_columns
from rosterlake.operators.joins import broadcast_if_small
from rosterlake.operators.narrowing import shuffle_bit_packed
from rosterlake.session import estimate_task_count
from rosterlake.sources import files
from rosterlake.sources.changes import (
    IS_ROW,
    REPLACES,
    VERSION,
    Changes,
    build_merge_on_read_query,
    key_struct,
)
from rosterlake.sources.frames import empty_frame, literal_frame
from rosterlake.sources.lookup import MONTH_COLUMN

TARGET_FILE_BYTES = 128 * 2**20
# Auto-compaction runs when the change count exceeds MAX_CHANGES, or when the changes are larger
# than both the target file size and MAX_CHANGED_FRACTION of the table.
MAX_CHANGES = 32
MAX_CHANGED_FRACTION = 0.2
TASK_COLUMN = "_task"

# Folder names are limited to 255 bytes, and escaping can triple a value's length.
_MAX_PARTITION_VALUE_LENGTH = 72
# Each split of a group goes to a single task, which may exceed its target size by up to one split.
_SPLITS_PER_TASK = 4

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class Table:
    """A Parquet table stored at ``root/name``, and its name in the catalog.

    ``schema`` lists the required columns; stored files may have more. Partition columns are
    strings. Files are sorted by ``cluster_by``, which should be close to unique.

    A table with a ``key`` supports upserts. These write only the new rows and the outdated keys,
    as :mod:`~rosterlake.sources.changes` that are merged on read until :meth:`compact` applies
    them to the base files. Rows whose partition value can't be used as a folder name stay in the
    change log permanently. Concurrent writers are not supported.
    """

    root: str
    database: str
    name: str
    schema: str
    partition_by: tuple[str, ...] = ()
    cluster_by: tuple[str, ...] = ()
    key: tuple[str, ...] = ()

    @property
    def path(self) -> str:
        """The table's folder."""
        return files.join(self.root, self.name)

    @property
    def catalog_name(self) -> str:
        """The quoted, database-qualified table name for use in SQL."""
        return f"{identifier(self.database)}.{identifier(self.name)}"

    @property
    def file_order(self) -> list[str]:
        """The columns by which rows are sorted for writing."""
        return list(dict.fromkeys([*self.partition_by, *self.cluster_by]))

    def changes(self, spark: SparkSession) -> Changes:
        """Return the changes that have not yet been compacted into the partitions."""
        return Changes.of(spark, self.path)

    def is_stored(self, spark: SparkSession) -> bool:
        """Return whether the table's folder contains any data files, partitions or changes."""
        return bool(self._folders(spark) or self.changes(spark).count)

    def read(self, spark: SparkSession, extras: bool = False) -> DataFrame:
        """Read the table, which is empty if never written. ``extras`` adds undeclared columns."""
        return self._changed(self._scan(spark, self._folders(spark), extras), extras)

    def read_months(
        self, spark: SparkSession, months: Collection[str], extras: bool = False
    ) -> DataFrame:
        """Read the given months, pruning other months' partitions before listing their files."""
        folders = self._folders(spark)
        if self.partition_by == (MONTH_COLUMN,):
            entries = set(files.list_entries(spark, self.path))
            names = sorted(
                entries.intersection(f"{MONTH_COLUMN}={month}" for month in months)
            )
            folders = [files.join(self.path, name) for name in names]
        rows = self._changed(self._scan(spark, folders, extras), extras)
        return rows.filter(is_in(MONTH_COLUMN, months))

    def deal(
        self,
        rows: DataFrame,
        counts: DataFrame,
        spread_by: str,
        figures: Sequence[str] = (),
    ) -> DataFrame:
        """Repartition rows into tasks of bounded size, each covering a range of the sort order.

        ``counts`` has one row per group of the table's leading sort columns, with an approximate
        row count as its last column. Large groups are split by a hash of ``spread_by``. Unlike
        range partitioning, this needs no sampling, which would compute the rows twice. The result
        includes :data:`TASK_COLUMN`, and a grouping that includes it needs no further shuffle. The
        double columns listed in ``figures`` are bit-packed for the shuffle.
        """
        spark = rows.sparkSession
        group_columns = counts.columns[:-1]
        groups = sorted(
            counts.collect(), key=lambda group: [value or "" for value in group[:-1]]
        )
        *offsets, total_rows = accumulate((group[-1] for group in groups), initial=0)
        num_tasks = estimate_task_count(spark, total_rows)
        rows_per_task = total_rows // num_tasks + 1
        plan_columns = {f"_of_{column}": "STRING" for column in group_columns}
        plan_columns |= {"_count": "BIGINT", "_start": "BIGINT"}
        plan = literal_frame(
            spark,
            ((*group, offset) for group, offset in zip(groups, offsets)),
            ddl(plan_columns),
        )

        join_condition = F.expr(
            " AND ".join(f"{column} <=> _of_{column}" for column in group_columns)
        )
        num_splits = f"ceil(_count * {_SPLITS_PER_TASK} / {rows_per_task})"
        split_offset = f"_start + pmod(xxhash64({spread_by}), {num_splits}) * _count div {num_splits}"
        assigned = rows.join(broadcast_if_small(plan), join_condition).selectExpr(
            f"* EXCEPT ({', '.join(plan_columns)})",
            f"int(({split_offset}) div {rows_per_task}) AS {TASK_COLUMN}",
        )
        return shuffle_bit_packed(
            assigned,
            figures,
            lambda packed: packed.repartitionById(num_tasks, TASK_COLUMN),
        )

    def overwrite(self, rows: DataFrame, is_arranged: bool = False) -> None:
        """Overwrite the whole table. Set ``is_arranged`` to skip repartitioning.

        Overwrites produce most of a lake's bytes, so they use stronger compression than appends.
        """

        def write(partitionable: DataFrame) -> None:
            distributed = partitionable if is_arranged else self._spread(partitionable)
            self._writer(distributed, "static").parquet(
                self.path, "overwrite", compression="zstd"
            )

        if self.key:
            self._write_all(rows, write)
        else:
            write(rows)

    def overwrite_in_loads(
        self, rows: DataFrame, load_column: str, is_arranged: bool = False
    ) -> None:
        """Overwrite the table, writing files as if each ``load_column`` value were its own load."""

        def write(partitionable: DataFrame) -> None:
            loads = partitionable.selectExpr("*", f"{load_column} AS load")
            distributed = (
                loads
                if is_arranged
                else loads.hint("rebalance", *self.partition_by, "load")
            )
            self._add_files(distributed, apart_by=["load"])

        self.overwrite(empty_frame(rows.sparkSession, self.schema))
        self._write_all(rows, write)

    def append(self, rows: DataFrame) -> None:
        """Append rows without modifying existing files."""
        if self.key:
            self.replace_rows(rows.filter("false"), rows)
        else:
            self.prepare_change(rows.sparkSession)
            self._add_files(self._spread(rows))

    def replace_rows(
        self, outdated: DataFrame, rows: DataFrame, is_arranged: bool = False
    ) -> None:
        """Atomically delete the stored rows whose keys are in ``outdated`` and insert ``rows``.

        Existing files are not read or rewritten until the changes reach a compaction threshold.
        Set ``is_arranged`` to skip the shuffle and sort.
        """
        spark = rows.sparkSession
        self.prepare_change(spark)
        if not self.is_stored(spark):
            self.overwrite(rows)
            return
        deletes = outdated.select(
            *aliased_columns(**{REPLACES: key_struct(self.key), IS_ROW: "false"})
        )
        inserts = rows.selectExpr("*", f"true AS {IS_ROW}")
        records = inserts.unionByName(deletes, allowMissingColumns=True)
        if not is_arranged:
            records = records.hint("rebalance").sortWithinPartitions(
                IS_ROW, *self.file_order
            )
        changes = self.changes(spark)
        changes.add(records)

        change_bytes = files.total_bytes(spark, changes.path)
        if changes.count >= MAX_CHANGES or (
            change_bytes > TARGET_FILE_BYTES
            and change_bytes
            > MAX_CHANGED_FRACTION * files.total_bytes(spark, self.path)
        ):
            self.compact(spark)

    def delete(self, spark: SparkSession, condition: str) -> None:
        """Delete the rows matching ``condition`` by rewriting the affected partitions."""
        self.prepare_change(spark)
        rows = self.read(spark, extras=True)
        partitions = self._partitions_of(
            rows.filter(condition)
        ) | self._changed_partitions(spark)
        self._rewrite(
            partitions, rows.filter(f"({condition}) IS NOT TRUE"), TARGET_FILE_BYTES
        )

    def compact(
        self, spark: SparkSession, target_bytes: int = TARGET_FILE_BYTES
    ) -> list[str | None]:
        """Apply pending changes, resize files toward the target, and return rewritten partitions.

        An unchanged partition is skipped if its files average at least half the target size and
        none exceeds twice the target. :meth:`read` returns the same rows even if the job is
        interrupted at any point.

        Compacted changes are deleted only if this application wrote them. Those from other runs are
        no longer part of the table, and a warning lists their folders for the lake owner to remove.
        """
        self.prepare_change(spark)
        partitions = self._changed_partitions(spark) | self._ill_sized(
            spark, target_bytes
        )
        self._rewrite(partitions, self.read(spark, extras=True), target_bytes)
        for folder in self.changes(spark).obsolete(spark):
            log.warning("%s is folded in, and can be deleted", folder)
        return sorted(partitions, key=lambda value: value or "")

    def file_sizes(self, spark: SparkSession) -> DataFrame:
        """Return each partition's number of ``files``, total ``bytes`` and ``largest`` size."""
        (column,) = self.partition_by
        listing = empty_frame(
            spark, f"{column} STRING, file_path STRING, file_size BIGINT"
        )
        if folders := self._folders(spark):
            stored = self._scan(spark, folders, extras=False)
            listing = stored.select(
                column, "_metadata.file_path", "_metadata.file_size"
            ).distinct()
        aggregates = aliased_columns(
            files="count(*)", bytes="sum(file_size)", largest="max(file_size)"
        )
        return listing.groupBy(column).agg(*aggregates)

    def prepare_change(self, spark: SparkSession) -> None:
        """Validate the partition layout and recover from an interrupted rewrite before writing."""
        stored_partition_by = files.discover_partition_columns(spark, self.path)
        if stored_partition_by != self.partition_by and self._folders(spark):
            raise ValueError(
                f"{self.path} is partitioned by {stored_partition_by}, not by {self.partition_by}"
            )
        if not self.key and self.changes(spark).count:
            # A table without a key only has pending changes if a rewrite was interrupted.
            rows = self.read(spark, extras=True)
            self._rewrite(self._changed_partitions(spark), rows, TARGET_FILE_BYTES)

    @property
    def _change_key(self) -> tuple[str, ...]:
        return self.key or self.partition_by

    @property
    def _fits_a_folder(self) -> str:
        (column,) = self.partition_by
        is_too_long = f"octet_length({column}) > {_MAX_PARTITION_VALUE_LENGTH}"
        return f"({is_too_long} OR {column} = '__HIVE_DEFAULT_PARTITION__') IS NOT TRUE"

    def _write_all(self, rows: DataFrame, write: Callable[[DataFrame], None]) -> None:
        """Pass rows with valid partition values to ``write``, and add the rest to the change log.

        An observed metric avoids recomputing the rows when all partition values are valid.
        """
        observation = Observation()
        observed = rows.observe(
            observation, *aliased_columns(all_fit=f"bool_and({self._fits_a_folder})")
        )
        write(observed.filter(self._fits_a_folder))
        # Spark reports no observed metrics if no rows were written.
        if not (self._folders(rows.sparkSession) and observation.get["all_fit"]):
            self._keep_without_folder(rows, Changes(self.path))

    def _add_files(self, rows: DataFrame, apart_by: Sequence[str] = ()) -> None:
        """Write the rows to a new hidden staging folder, then move the files to their partitions.

        Appending in place would also commit files left behind by a killed job.
        """
        spark = rows.sparkSession
        partition_columns = [*self.partition_by, *apart_by]
        staging_folder = files.join(self.path, f"_incoming-{uuid.uuid4().hex}")
        self._writer(rows, "static").partitionBy(*partition_columns).parquet(
            staging_folder
        )
        for path_parts in files.list_descendants(
            spark, staging_folder, depth=len(partition_columns) + 1
        ):
            folder = files.join(self.path, *path_parts[: len(self.partition_by)])
            target = files.join(folder, f"part-{uuid.uuid4().hex}.snappy.parquet")
            files.make_folder(spark, folder)
            files.move(spark, files.join(staging_folder, *path_parts), target)
        fs, hadoop_path = files.resolve_hadoop_path(spark, staging_folder)
        fs.delete(hadoop_path, True)

    def _folders(self, spark: SparkSession) -> list[str]:
        return [] if files.find_any_entry(spark, self.path) is None else [self.path]

    def _scan(
        self, spark: SparkSession, folders: Sequence[str], extras: bool
    ) -> DataFrame:
        if not folders:
            return empty_frame(spark, self.schema)
        schema = self.schema
        if extras:
            stored = spark.read.option("basePath", self.path).parquet(
                *folders, mergeSchema=True
            )
            schema = _with_string_partitions(stored.schema, self.partition_by)
            if schema == stored.schema:
                return stored
        return spark.read.option("basePath", self.path).schema(schema).parquet(*folders)

    def _changed(self, stored: DataFrame, extras: bool) -> DataFrame:
        spark = stored.sparkSession
        changes = self.changes(spark)
        if not changes.count:
            return stored
        if extras:
            records = changes.read(spark)
        else:
            key_type = stored.select(*self._change_key).schema.simpleString()
            records = changes.read(
                spark, f"{self.schema}, {REPLACES} {key_type}, {IS_ROW} BOOLEAN"
            )
        # Align the schemas, since either side may have columns that the other lacks.
        empty_records = records.drop(REPLACES, IS_ROW, VERSION).filter("false")
        stored = stored.unionByName(empty_records, allowMissingColumns=True)
        records = records.unionByName(stored.filter("false"), allowMissingColumns=True)
        key_columns = records.schema[REPLACES].dataType.names
        query = build_merge_on_read_query(
            "{stored}",
            "{records}",
            stored.columns,
            key_columns,
            changes.is_large(spark),
        )
        return spark.sql(query, stored=stored, records=records)

    def _spread(self, rows: DataFrame) -> DataFrame:
        """Repartition for few, evenly sized files, while spreading large partitions over tasks."""
        if self.cluster_by:
            return rows.repartitionByRange(*self.file_order)
        return rows.hint("rebalance", *self.partition_by) if self.partition_by else rows

    def _writer(self, rows: DataFrame, overwrite_mode: str) -> DataFrameWriter:
        if self.cluster_by:
            rows = rows.sortWithinPartitions(*self.file_order)
        writer = rows.write.partitionBy(*self.partition_by)
        return writer.options(
            compression="snappy", partitionOverwriteMode=overwrite_mode
        )

    def _partitions_of(self, rows: DataFrame) -> set[str | None]:
        values = rows.filter(self._fits_a_folder).select(*self.partition_by).distinct()
        return {value for (value,) in values.collect()}

    def _changed_partitions(self, spark: SparkSession) -> set[str | None]:
        changes = self.changes(spark)
        if not changes.count:
            return set()
        records = changes.read(spark)
        stored = self._scan(spark, self._folders(spark), False)
        insert_partitions = self._partitions_of(records.filter(IS_ROW))
        other_rows = stored.filter(
            f"({is_in(*self.partition_by, insert_partitions)}) IS NOT TRUE"
        )
        is_replaced = F.expr(f"{key_struct(self._change_key)} = {REPLACES}")
        deleted_rows = other_rows.join(records.select(REPLACES), is_replaced, "semi")
        return insert_partitions | self._partitions_of(deleted_rows)

    def _ill_sized(self, spark: SparkSession, target_bytes: int) -> set[str | None]:
        needs_resizing = (
            f"files > ceil(2 * bytes / {target_bytes}) OR largest > {2 * target_bytes}"
        )
        return self._partitions_of(self.file_sizes(spark).filter(needs_resizing))

    def _as_replacements(self, rows: DataFrame) -> DataFrame:
        key_expr = key_struct(self._change_key)
        return rows.select(
            "*", *aliased_columns(**{REPLACES: key_expr, IS_ROW: "true"})
        )

    def _keep_without_folder(self, rows: DataFrame, changes: Changes) -> None:
        unpartitionable = rows.filter(f"NOT ({self._fits_a_folder})")
        if not unpartitionable.isEmpty() or files.exists(
            rows.sparkSession, changes.path
        ):
            changes.add(self._as_replacements(unpartitionable))

    def _rewrite(
        self, partitions: set[str | None], rows: DataFrame, target_bytes: int
    ) -> None:
        """Rewrite ``partitions`` from ``rows``. All partitions with changes must be included.

        Spark deletes a partition before moving its replacement in. The rows are therefore staged
        as one more change first, which supersedes those partitions even if the overwrite fails.
        """
        spark, (column,) = rows.sparkSession, self.partition_by
        changes = self.changes(spark)
        if not (partitions or changes.count):
            return
        # Do this first: once the rows are staged, reading the table joins against all their keys.
        self._keep_without_folder(self.read(spark, extras=True), changes.following)
        if partitions:
            records = self._as_replacements(rows.filter(is_in(column, partitions)))
            if not self.key:
                values = literal_frame(spark, zip(partitions), f"{column} STRING")
                deletes = self._as_replacements(values).withColumn(IS_ROW, F.lit(False))
                records = records.unionByName(deletes, allowMissingColumns=True)
            changes.add(records)
            self._swap_in(partitions, *self.changes(spark).latest(spark), target_bytes)
        changes.following.start(spark)
        changes.discard_own(spark)

    def _swap_in(
        self,
        partitions: set[str | None],
        records: DataFrame,
        size: int,
        target_bytes: int,
    ) -> None:
        """Overwrite the partitions, using one task per output file of about ``target_bytes``."""
        spark, (column,) = records.sparkSession, self.partition_by
        row_hash = "hash(_metadata.file_name, _metadata.row_index) AS _hash"
        rows = records.filter(IS_ROW).selectExpr(
            f"* EXCEPT ({REPLACES}, {IS_ROW})", row_hash
        )
        counts = dict(rows.groupBy(column).count().collect())
        files_per_row = size / target_bytes / max(1, sum(counts.values()))
        plan, num_tasks = [], 0
        for value, count in counts.items():
            plan.append(
                (value, num_tasks, max(1, math.floor(count * files_per_row + 0.4)))
            )
            num_tasks += plan[-1][-1]
        if plan:
            task_ranges = broadcast_if_small(
                literal_frame(spark, plan, "_of STRING, _first INT, _n INT")
            )
            assigned = rows.join(task_ranges, F.expr(f"{column} <=> _of")).selectExpr(
                "* EXCEPT (_of, _first, _n, _hash)", "_first + pmod(_hash, _n) AS _task"
            )
            distributed = assigned.repartitionById(num_tasks, "_task").drop("_task")
            self._writer(distributed, "dynamic").parquet(self.path, "overwrite")
        self._truncate(spark, partitions - counts.keys())

    def _truncate(
        self, spark: SparkSession, partitions: Collection[str | None]
    ) -> None:
        """Truncate partitions explicitly, since a dynamic overwrite skips those with no rows."""
        (column,) = self.partition_by
        for value in partitions:
            if not self._folders(spark):
                return
            spec = f"{column} = {literal(value)}".replace("{", "{{").replace("}", "}}")
            spark.sql(
                f"INSERT OVERWRITE {{target}} PARTITION ({spec}) SELECT * FROM {{nothing}}",
                target=self._scan(spark, [self.path], extras=False),
                nothing=empty_frame(spark, self.schema).drop(column),
            )


def _with_string_partitions(
    schema: StructType, partition_by: Sequence[str]
) -> StructType:
    """Undo partition type inference, which would read the state code ``01`` as the number 1."""
    data_fields = [field for field in schema if field.name not in partition_by]
    return StructType(
        data_fields + [StructField(name, StringType()) for name in partition_by]
    )
