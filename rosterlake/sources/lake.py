"""Data lake layer locations, and the name, schema and partitioning of each table."""

import atexit
import uuid
from dataclasses import dataclass, replace

from pyspark.sql import SparkSession

from rosterlake.functions.sql import ddl, identifier
from rosterlake.sources import files, scratch
from rosterlake.sources.feeds import HOURS, STAFFING
from rosterlake.sources.landing import FILE_VERSION_COLUMNS
from rosterlake.sources.lookup import MONTH_COLUMN
from rosterlake.sources.tables import Table

PARTITION_COLUMNS = ("state", MONTH_COLUMN)
DAY_KEY = ("ccn", "workdate")
# Identifies the merge or streaming micro-batch that loaded a row. Null for rows read from a feed.
BATCH_COLUMN = "stream_batch"
DELIVERIES_TABLE = "staffing_deliveries"

DAILY_METRICS = (
    "mdscensus",
    *HOURS,
    "total_nurse_hours",
    "total_contract_hours",
    "nurse_hours_per_resident_day",
)
MONTHLY_METRICS = (
    "avg_daily_census",
    "total_nurse_hours",
    "total_rn_hours",
    "total_lpn_hours",
    "total_cna_hours",
    "total_contract_hours",
    "monthly_hprd",
    "contractor_hour_pct",
)
# Unrounded sums stored in the monthly fact table to compute weighted ratios without reading silver.
MONTHLY_WEIGHTS = ("resident_days", "unrounded_nurse_hours")


def _double_columns_ddl(names: tuple[str, ...]) -> str:
    return ", ".join(f"{name} DOUBLE" for name in names)


_STAFFING_SCHEMA = (
    f"ccn STRING, workdate DATE, state STRING, {_double_columns_ddl(DAILY_METRICS)}, {MONTH_COLUMN} STRING,"
    " source_file_name STRING"
)
_REJECTED_SCHEMA = f"{STAFFING.schema}, quarantined_at TIMESTAMP_NTZ, {BATCH_COLUMN} STRING, quarantine_reason STRING"
_PROVIDERS_SCHEMA = (
    "ccn STRING, provider_name STRING, city STRING, state STRING, zip_code STRING, county STRING,"
    " ownership_type STRING, certified_beds INT, total_nursing_turnover_pct DOUBLE,"
    " rn_turnover_pct DOUBLE, latitude DOUBLE, longitude DOUBLE"
)
_CITATIONS_SCHEMA = (
    "ccn STRING, survey_date DATE, deficiency_tag_number INT, scope_severity_code STRING,"
    " deficiency_description STRING, deficiency_category STRING, inspection_cycle INT,"
    " is_standard_deficiency STRING, is_complaint_deficiency STRING"
)
_HISTORY_SCHEMA = (
    "ccn STRING, version_number INT, provider_name STRING, ownership_type STRING,"
    " certified_beds INT, valid_from DATE, valid_to DATE"
)
_FACT_SCHEMA = f"ccn STRING, state STRING, year_month STRING, {_double_columns_ddl(MONTHLY_METRICS + MONTHLY_WEIGHTS)}"
_ALERTS_SCHEMA = (
    "ccn STRING, workdate DATE, state STRING, provider_name STRING, mdscensus DOUBLE,"
    " total_nurse_hours DOUBLE, year_month STRING"
)
_LOAD_QUALITY_SCHEMA = (
    "load_date DATE, row_count BIGINT, missing_provider_rows BIGINT, invalid_date_rows BIGINT,"
    " invalid_census_rows BIGINT, rejected_pct DOUBLE, avg_delay_days DOUBLE, max_delay_days INT"
)
# Distinguishes this process's trial databases from those of other processes sharing the metastore.
_TRIAL_PREFIX = f"trial_{uuid.uuid4().hex[:12]}"


@atexit.register
def drop_trial_databases() -> None:
    """Drop this process's trial databases if a Spark session is still active."""
    if spark := SparkSession.getActiveSession():
        for (name,) in spark.sql(f"SHOW DATABASES LIKE '{_TRIAL_PREFIX}*'").collect():
            spark.sql(f"DROP DATABASE {identifier(name)} CASCADE")


@dataclass(frozen=True)
class Lake:
    """The storage location of each layer. Databases are named ``<catalog_prefix>_<layer>``.

    ``partition_column`` partitions the daily staffing and monthly fact tables. Use ``state`` for
    full rebuilds. Prefer ``year_month`` for frequent incremental loads, because a delivery touches
    every state but only a few months.

    ``deliveries`` is the bronze location that stores merged and streamed batches. ``control``
    records which files were applied and which loads were withdrawn.
    """

    bronze: str
    silver: str
    quarantine: str
    gold: str
    runs: str
    control: str
    deliveries: str
    catalog_prefix: str = "staffing"
    partition_column: str = "state"

    def __post_init__(self) -> None:
        if self.partition_column not in PARTITION_COLUMNS:
            raise ValueError(f"The partition column must be one of {PARTITION_COLUMNS}")

    @classmethod
    def at(cls, root: str, **overrides: str) -> "Lake":
        """Return a lake with one folder per layer under ``root``. Any field can be overridden."""
        layers = ("bronze", "silver", "quarantine", "gold", "runs", "control")
        folders = {layer: files.join(root, layer) for layer in layers}
        folders["deliveries"] = files.join(folders["bronze"], DELIVERIES_TABLE)
        return cls(**folders | overrides)

    @classmethod
    def temporary(cls, spark: SparkSession, **overrides: str) -> "Lake":
        """Create a temporary lake with its own databases to isolate a trial run from real tables.

        It lasts until :func:`drop_trial_databases` is called or the application ends.
        """
        prefix = f"{_TRIAL_PREFIX}{uuid.uuid4().hex[:8]}"
        return cls.at(
            scratch.create_scratch_folder(spark), catalog_prefix=prefix, **overrides
        )

    def as_stored(self, spark: SparkSession) -> "Lake":
        """Return the lake with the partition column of its existing silver table, if any."""
        partition_columns = files.discover_partition_columns(spark, self.staffing.path)
        return (
            replace(self, partition_column=partition_columns[0])
            if partition_columns
            else self
        )

    def database(self, layer: str) -> str:
        """Return the catalog database name for a layer."""
        return f"{self.catalog_prefix}_{layer}"

    @property
    def streamed_staffing(self) -> Table:
        """Staffing records from record-level rather than file-level ingestion."""
        schema = f"record_id BIGINT, table_name STRING, {STAFFING.schema}"
        return self._table("bronze", STAFFING.streamed_name, schema)

    @property
    def staffing(self) -> Table:
        """Cleaned daily staffing, one row per facility and day."""
        name = "silver_daily_nurse_staffing"
        sort_columns = (*PARTITION_COLUMNS, "ccn", "workdate")
        return self._table(
            "silver",
            name,
            _STAFFING_SCHEMA,
            (self.partition_column,),
            sort_columns,
            DAY_KEY,
        )

    @property
    def providers(self) -> Table:
        """The latest provider record for each facility."""
        return self._table("silver", "silver_dim_provider", _PROVIDERS_SCHEMA)

    @property
    def citations(self) -> Table:
        """Health citations, one row per deficiency found in an inspection."""
        return self._table("silver", "silver_health_citations", _CITATIONS_SCHEMA)

    @property
    def provider_history(self) -> Table:
        """SCD Type 2 history of each facility's name, ownership type and certified beds."""
        return self._table("silver", "silver_provider_history", _HISTORY_SCHEMA)

    @property
    def rejected(self) -> Table:
        """Raw staffing rows quarantined after failing validation."""
        name = "daily_nurse_staffing_bad_records"
        return self._table("quarantine", name, _REJECTED_SCHEMA, ("quarantine_reason",))

    @property
    def fact(self) -> Table:
        """The staffing fact table, aggregated by facility, state and month."""
        name = "fact_gold_monthly_staffing"
        sort_columns = (*PARTITION_COLUMNS, "ccn")
        return self._table(
            "gold",
            name,
            _FACT_SCHEMA,
            (self.partition_column,),
            sort_columns,
            ("ccn", MONTH_COLUMN),
        )

    @property
    def dimension(self) -> Table:
        """The provider dimension of the star schema."""
        return self._table("gold", "dim_gold_provider", _PROVIDERS_SCHEMA)

    @property
    def alerts(self) -> Table:
        """Alerts for days on which a facility had residents but no registered nurse."""
        return self._table(
            "gold", "no_rn_alerts", _ALERTS_SCHEMA, (MONTH_COLUMN,), (), DAY_KEY
        )

    @property
    def load_quality(self) -> Table:
        """Rejection and delay metrics per load date."""
        return self._table("gold", "daily_load_quality", _LOAD_QUALITY_SCHEMA)

    @property
    def applied_files(self) -> Table:
        """The landing file versions that have been processed through to gold."""
        return self._table("control", "applied_files", ddl(FILE_VERSION_COLUMNS))

    @property
    def withdrawals(self) -> str:
        """The folder of withdrawal marker files, each named after its start and end load dates."""
        return files.join(self.control, "withdrawals")

    def _table(
        self, layer: str, name: str, schema: str, *layout: tuple[str, ...]
    ) -> Table:
        return Table(getattr(self, layer), self.database(layer), name, schema, *layout)
