"""Orchestrate the pipeline stages, with a run log for resuming interrupted runs."""

import json
import logging
import re
import uuid
from collections.abc import Sequence
from datetime import UTC, datetime
from itertools import dropwhile

from pyspark.sql import DataFrame, SparkSession

from rosterlake.jobs.gold import build_gold
from rosterlake.jobs.ingest import find_files, ingest, record_applied
from rosterlake.jobs.silver import build_silver, register_silver
from rosterlake.operators.validation import Rule
from rosterlake.plans.staffing import RULES
from rosterlake.sources import files
from rosterlake.sources.frames import empty_frame
from rosterlake.sources.lake import Lake

SUCCEEDED = "SUCCEEDED"
FAILED = "FAILED"
BLOCKED = "BLOCKED"

_LOG_SCHEMA = (
    "run_id STRING, stage STRING, outcome STRING, logged_at TIMESTAMP_NTZ, error STRING"
)

log = logging.getLogger(__name__)


def run_workflow(
    spark: SparkSession,
    lake: Lake,
    landing: str | None = None,
    run_id: str | None = None,
    rules: Sequence[Rule] = RULES,
    folders: Sequence[str] = (),
) -> str:
    """Ingest ``landing`` if given, build and register silver, build gold, and return the run ID.

    A failed stage blocks all downstream stages, so gold is never built from incomplete silver.
    Calling again with the same ``run_id`` resumes at the first stage that has not succeeded.
    ``folders`` selects the landing subdirectories to ingest, as in :func:`find_files`.
    """
    run_id = run_id or f"{datetime.now(UTC):%Y%m%dT%H%M%S}-{uuid.uuid4().hex[:8]}"
    if not re.fullmatch(r"[A-Za-z0-9][\w.-]*", run_id, re.ASCII):
        raise ValueError(f"A run id names a folder, which {run_id!r} can't")
    ingested_files = []

    def run_ingest_stage() -> None:
        ingested_files.extend(find_files(spark, landing, folders))
        ingest(spark, ingested_files, lake.bronze)
        files.make_folder(spark, lake.bronze)

    def run_silver_stage() -> None:
        is_first_load = landing is not None and not files.exists(spark, lake.silver)
        build_silver(spark, lake, rules, is_first_load)

    def run_gold_stage() -> None:
        # Re-register on resume: the catalog may not outlive the process that registered silver.
        if "register" not in pending_stages:
            register_silver(spark, lake)
        build_gold(spark, lake)
        record_applied(spark, lake, ingested_files)

    stages = {} if landing is None else {"ingest": run_ingest_stage}
    stages["silver"] = run_silver_stage
    stages["register"] = lambda: register_silver(spark, lake)
    stages["gold"] = run_gold_stage

    succeeded_stages = _get_succeeded_stages(spark, lake, run_id)
    pending_stages = list(dropwhile(succeeded_stages.__contains__, stages))
    for index, stage in enumerate(pending_stages):
        log.info("Run %s: starting %s", run_id, stage)
        try:
            stages[stage]()
        except Exception as error:
            _log_stage_outcome(spark, lake, run_id, stage, FAILED, repr(error))
            for downstream_stage in pending_stages[index + 1 :]:
                _log_stage_outcome(spark, lake, run_id, downstream_stage, BLOCKED)
            raise
        _log_stage_outcome(spark, lake, run_id, stage, SUCCEEDED)
    return run_id


def run_log(spark: SparkSession, lake: Lake) -> DataFrame:
    """Return the outcome of every stage attempt, oldest first."""
    if not files.exists(spark, lake.runs):
        return empty_frame(spark, _LOG_SCHEMA)
    return spark.read.json(lake.runs, _LOG_SCHEMA, recursiveFileLookup=True).orderBy(
        "logged_at"
    )


def _get_succeeded_stages(spark: SparkSession, lake: Lake, run_id: str) -> set[str]:
    name_parts = (
        name.split(".")
        for name in files.list_entries(spark, files.join(lake.runs, run_id))
    )
    return {stage for stage, outcome, *_ in name_parts if outcome == SUCCEEDED}


def _log_stage_outcome(
    spark: SparkSession,
    lake: Lake,
    run_id: str,
    stage: str,
    outcome: str,
    error: str | None = None,
) -> None:
    log.info("Run %s: %s %s", run_id, stage, outcome)
    now = datetime.now(UTC).replace(tzinfo=None).isoformat()
    record = {
        "run_id": run_id,
        "stage": stage,
        "outcome": outcome,
        "logged_at": now,
        "error": error,
    }
    file_name = f"{stage}.{outcome}.{uuid.uuid4().hex}.json"
    files.write_text(
        spark, files.join(lake.runs, run_id, file_name), json.dumps(record) + "\n"
    )
