"""A single interface for reports to read the clean tables, whether or not they are materialized."""

from collections.abc import Callable
from dataclasses import replace
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession

from rosterlake.plans.citations import clean_citations
from rosterlake.plans.monthly import build_monthly_fact
from rosterlake.plans.providers import clean_providers, build_provider_history
from rosterlake.plans.repeats import prefiltered_staffing_metrics
from rosterlake.plans.staffing import (
    clean_census_metrics,
    get_rejected_rows,
    clean_staffing_metrics,
)
from rosterlake.sources import files, history
from rosterlake.sources.feeds import CITATIONS, PROVIDERS, STAFFING, Feed, read_feed
from rosterlake.sources.lake import BATCH_COLUMN, Lake
from rosterlake.sources.tables import Table


class Layers:
    """Read access to the tables in a folder, either a lake root or a folder of bronze tables.

    Tables that a job has materialized are read from storage. The rest are derived from the upstream
    layer at query time, and nothing is written.
    """

    def __init__(self, spark: SparkSession, folder: str):
        self._spark = spark
        lake = Lake.at(folder)
        self._lake = (
            lake if files.exists(spark, lake.bronze) else replace(lake, bronze=folder)
        )

    def bronze(self, feed: Feed) -> DataFrame:
        """Read a raw feed. Staffing includes merged rows and excludes withdrawn ones."""
        if feed is STAFFING:
            return history.read_active_rows(self._spark, self._lake).drop(BATCH_COLUMN)
        return read_feed(self._spark, self._lake.bronze, feed)

    def stored(self, table_name: str) -> DataFrame | None:
        """Read a lake table such as ``fact``, or return ``None`` if it has not been written."""
        table = getattr(self._lake, table_name)
        return (
            table.read(self._spark) if files.exists(self._spark, table.path) else None
        )

    @cached_property
    def staffing(self) -> DataFrame:
        """Daily staffing, with one row per facility and day."""
        return self._stored_or(
            self._lake.staffing, lambda: clean_staffing_metrics(self.bronze(STAFFING))
        )

    @cached_property
    def hours(self) -> DataFrame:
        """Daily staffing for reports that scan a few metrics across all facilities in one pass."""
        return self._stored_or(
            self._lake.staffing,
            lambda: prefiltered_staffing_metrics(self.bronze(STAFFING)),
        )

    @cached_property
    def census(self) -> DataFrame:
        """Daily staffing for reports that need no hours columns, which is cheaper to derive."""
        return self._stored_or(
            self._lake.staffing, lambda: clean_census_metrics(self.bronze(STAFFING))
        )

    @cached_property
    def rejected(self) -> DataFrame:
        """The staffing rows that fail validation."""
        return self._stored_or(
            self._lake.rejected, lambda: get_rejected_rows(self.bronze(STAFFING))
        )

    @cached_property
    def providers(self) -> DataFrame:
        """The provider dimension, with one row per facility."""
        table = self._lake.providers
        return self._stored_or(table, lambda: clean_providers(self.bronze(PROVIDERS)))

    @cached_property
    def provider_history(self) -> DataFrame:
        """One row per facility and version. Always derived, as the workflow doesn't refresh it."""
        return build_provider_history(self.bronze(PROVIDERS))

    @cached_property
    def citations(self) -> DataFrame:
        """Inspection citations, with one row per deficiency."""
        table = self._lake.citations
        return self._stored_or(table, lambda: clean_citations(self.bronze(CITATIONS)))

    @cached_property
    def fact(self) -> DataFrame:
        """The monthly fact table, with one row per facility, state and month."""
        return self._stored_or(
            self._lake.fact, lambda: build_monthly_fact(self.staffing)
        )

    def _stored_or(self, table: Table, derive: Callable[[], DataFrame]) -> DataFrame:
        return table.read(self._spark) if table.is_stored(self._spark) else derive()
