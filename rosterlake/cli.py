"""The command line: one command per job, and ``report`` for everything that only reads."""

import argparse
import logging
from collections.abc import Callable, Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession

from rosterlake import reports
from rosterlake.dashboard.frames import ALL_FACILITIES, ALL_STATES, Selection
from rosterlake.dashboard.refresh import refresh_dashboard
from rosterlake.jobs import gold, silver, update
from rosterlake.jobs.adhoc import run_sql
from rosterlake.jobs.crawl import attach_lake, crawl_lake, crawl_report
from rosterlake.jobs.ingest import find_files, ingest
from rosterlake.jobs.rollback import withdraw_loads
from rosterlake.jobs.workflow import run_log, run_workflow
from rosterlake.plans.staffing import RULES, STRICT_RULES
from rosterlake.session import build_session
from rosterlake.sources import catalog, drive
from rosterlake.sources.feeds import STAFFING, read_extract
from rosterlake.sources.frames import literal_frame
from rosterlake.sources.lake import PARTITION_COLUMNS, Lake
from rosterlake.sources.tables import TARGET_FILE_BYTES
from rosterlake.streaming.bronze import load_records
from rosterlake.streaming.monitors import monitor_quality
from rosterlake.streaming.runner import read_parquet_stream
from rosterlake.streaming.silver import maintain_silver

Options = argparse.Namespace

_LAKE_SETTINGS = ("bronze", "silver", "quarantine", "gold", "catalog_prefix")


def main(arguments: Sequence[str] | None = None) -> None:
    """Run one command, then print its result or write it to ``--output``."""
    options = _build_parser().parse_args(arguments)
    if options.command is _list:
        _list()
        return
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("rosterlake").setLevel(logging.INFO)
    result = options.command(build_session(options.master, dict(options.conf)), options)
    if result is None:
        return
    if options.output:
        result.write.parquet(options.output)
    else:
        result.show(options.show, truncate=False)


def _run(spark: SparkSession, options: Options) -> DataFrame:
    """Run ingest, silver, registration and gold, or continue a run that stopped."""
    lake = _lake(spark, options)
    run_id = run_workflow(
        spark, lake, options.landing, options.run_id, options.rules, options.folder
    )
    log = run_log(spark, lake)
    return log.filter(log.run_id == run_id)


def _log(spark: SparkSession, options: Options) -> DataFrame:
    """Show the outcome of every stage of every run."""
    return run_log(spark, _lake(spark, options))


def _ingest(spark: SparkSession, options: Options) -> DataFrame:
    """Load each CSV file of a landing folder into its own bronze table."""
    waiting = find_files(spark, options.landing, options.folder)
    return ingest(spark, waiting, _lake(spark, options).bronze, options.infer_types)


def _silver(spark: SparkSession, options: Options) -> None:
    """Rebuild and register silver and the quarantine from bronze."""
    lake = _lake(spark, options)
    silver.build_silver(spark, lake, options.rules)
    silver.register_silver(spark, lake)


def _history(spark: SparkSession, options: Options) -> None:
    """Rebuild and register the history of names, owners and beds."""
    lake = _lake(spark, options)
    silver.write_provider_history(spark, lake)
    catalog.register(spark, lake.provider_history)


def _gold(spark: SparkSession, options: Options) -> None:
    """Rebuild and register the star schema from silver."""
    gold.build_gold(spark, attach_lake(spark, _lake(spark, options)))


def _crawl(spark: SparkSession, options: Options) -> DataFrame:
    """Bring the catalog in line with the silver and quarantine folders."""
    return crawl_report(spark, crawl_lake(spark, _lake(spark, options)))


def _update(spark: SparkSession, options: Options) -> DataFrame:
    """Ingest newly landed files, and change only the days, months and tables they concern."""
    lake = _lake(spark, options)
    merge = update.apply_landing(
        spark, options.landing, lake, options.rules, options.folder
    )
    return merge.changes.groupBy("change_type").count()


def _merge(spark: SparkSession, options: Options) -> DataFrame:
    """Merge a delivery of late and corrected days into silver, and refresh its months in gold."""
    delivery = read_extract(spark, options.delivery, STAFFING, extras=True)
    merge = update.apply_delivery(spark, delivery, _lake(spark, options), options.rules)
    return merge.changes.groupBy("change_type").count()


def _replay(spark: SparkSession, options: Options) -> DataFrame:
    """Recover quarantined rows whose date is only in another format, and refresh their months."""
    recovered = update.apply_repairs(spark, _lake(spark, options), options.rules)
    return recovered.groupBy("state").count()


def _withdraw(spark: SparkSession, options: Options) -> DataFrame:
    """Undo the staffing loads of some days, and bring back the rows that they had replaced."""
    lake = _lake(spark, options)
    months = withdraw_loads(spark, lake, options.first, options.last, options.rules)
    return months.groupBy("year_month").count().orderBy("year_month")


def _compact(spark: SparkSession, options: Options) -> DataFrame:
    """Fold the changes and small files that merges and streams have left into few files."""
    lake = _lake(spark, options)
    counts = []
    for table in (lake.staffing, lake.rejected, lake.fact, lake.alerts):
        try:
            counts.append(
                (table.name, len(table.compact(spark, options.target_mib * 2**20)))
            )
        finally:
            catalog.refresh(spark, table)
    return literal_frame(spark, counts, "table_name STRING, compacted_partitions INT")


def _dashboard(spark: SparkSession, options: Options) -> DataFrame:
    """Store every frame of the dashboard for one selection."""
    selection = Selection(options.state, options.facility, options.ccn)
    lake = attach_lake(spark, _lake(spark, options))
    return refresh_dashboard(spark, lake, options.results, selection)


def _sql(spark: SparkSession, options: Options) -> DataFrame:
    """Answer a SQL query from the lake's tables."""
    parameters = dict(options.param) | {
        name: _parse_number(text) for name, text in options.number
    }
    return run_sql(
        spark, attach_lake(spark, _lake(spark, options)), options.statement, parameters
    )


def _stream(spark: SparkSession, options: Options) -> None:
    """Keep a table current from the Parquet files that arrive in a folder."""
    lake, rules = _lake(spark, options), options.rules
    schema = drive.RECORDS_SCHEMA if options.job == "bronze" else STAFFING.schema
    stream = read_parquet_stream(spark, options.source, schema, options.max_files)
    match options.job:
        case "bronze":
            if not options.export:
                raise SystemExit("The bronze job needs --export")
            listing = drive.read_listing(spark, options.export)
            selected = drive.select_files(listing, feed=STAFFING)
            job = load_records(stream, selected, STAFFING, lake.streamed_staffing.path)
        case "silver":
            job = maintain_silver(stream, lake, rules, name=options.checkpoint)
        case "gold":
            job = maintain_silver(
                stream, lake, rules, options.checkpoint, [gold.refresh_gold]
            )
        case "alerts":
            both = [gold.refresh_fact, gold.refresh_alerts]
            job = maintain_silver(stream, lake, rules, options.checkpoint, both)
        case _:
            job = monitor_quality(stream, lake)
    job.run(options.checkpoint, options.interval)


def _report(spark: SparkSession, options: Options) -> DataFrame:
    """Compute a report from a lake or a folder of bronze tables, or try a job out on them."""
    try:
        arguments = reports.parse_arguments(options.name, dict(options.param))
    except ValueError as error:
        raise SystemExit(str(error)) from error
    return reports.REPORTS[options.name](spark, options.data, **arguments)


def _list() -> None:
    """Name every report, with its parameters and what it returns."""
    for name in reports.REPORTS:
        defaults = (
            f"[{key}={value.default}]"
            for key, value in reports.parameters(name).items()
        )
        print(name, *defaults)
        print(f"    {reports.get_report_summary(name)}")


def _lake(spark: SparkSession, options: Options) -> Lake:
    given = {
        name: getattr(options, name) for name in (*_LAKE_SETTINGS, "partition_column")
    }
    lake = Lake.at(
        options.lake, **{name: value for name, value in given.items() if value}
    )
    return lake if options.partition_column else lake.as_stored(spark)


def _assignment(text: str) -> tuple[str, str]:
    name, separator, value = text.partition("=")
    if not separator:
        raise argparse.ArgumentTypeError(f"expected NAME=VALUE, got {text!r}")
    return name, value


def _parse_number(text: str) -> int | float:
    return int(text) if text.lstrip("+-").isdecimal() else float(text)


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="rosterlake", description=__doc__)
    commands = parser.add_subparsers(required=True, metavar="COMMAND")
    repeated = {
        "action": "append",
        "default": [],
        "type": _assignment,
        "metavar": "NAME=VALUE",
    }

    def add(
        command: Callable, lake: bool = True, rules: bool = False, folders: bool = False
    ) -> argparse.ArgumentParser:
        name = command.__name__.lstrip("_")
        summary = command.__doc__
        sub = commands.add_parser(name, help=summary, description=summary)
        sub.set_defaults(command=command)
        sub.add_argument(
            "--master", help="such as local[8]; left to spark-submit if not given"
        )
        sub.add_argument("--conf", help="a Spark setting", **repeated)
        sub.add_argument(
            "--output", help="a new folder for the whole result, as Parquet"
        )
        sub.add_argument(
            "--show", type=int, default=50, help="how many rows to print otherwise"
        )
        if lake:
            sub.add_argument("--lake", required=True, help="the lake's root folder")
            for setting in _LAKE_SETTINGS:
                sub.add_argument(
                    f"--{setting.replace('_', '-')}", help="instead of the default"
                )
            sub.add_argument(
                "--partition-column",
                choices=PARTITION_COLUMNS,
                help="the layout of silver staffing and the fact; by default as stored, else state",
            )
        if rules:
            sub.add_argument(
                "--strict-keys",
                dest="rules",
                action="store_const",
                const=STRICT_RULES,
                default=RULES,
                help="quarantine facility keys that are too long, instead of cutting them",
            )
        if folders:
            hint = "a folder within the landing, in place of its top level or the drive's inbox"
            sub.add_argument("--folder", action="append", default=[], help=hint)
        return sub

    sub = add(_run, rules=True, folders=True)
    sub.add_argument(
        "--landing", help="start from this folder of CSV files or drive export"
    )
    sub.add_argument("--run-id", help="the run to continue, or a name for a new one")
    add(_log)

    sub = add(_ingest, folders=True)
    sub.add_argument("landing", help="a folder of CSV files, or a drive export")
    sub.add_argument(
        "--infer-types", action="store_true", help="for files that stay in bronze"
    )
    add(_silver, rules=True)
    add(_history)
    add(_gold)
    add(_crawl)
    sub = add(_update, rules=True, folders=True)
    sub.add_argument("landing", help="a folder of CSV files or drive export")
    add(_merge, rules=True).add_argument(
        "delivery", help="a Parquet table of staffing rows"
    )
    add(_replay, rules=True)
    sub = add(_withdraw, rules=True)
    for end in ("first", "last"):
        sub.add_argument(
            end, type=date.fromisoformat, help=f"the {end} load day, as yyyy-MM-dd"
        )
    add(_compact).add_argument(
        "--target-mib", type=int, default=TARGET_FILE_BYTES // 2**20
    )

    sub = add(_dashboard)
    sub.add_argument("results", help="the folder that holds one table per frame")
    sub.add_argument("--state", default=ALL_STATES)
    sub.add_argument("--facility", default=ALL_FACILITIES, help="a facility's name")
    sub.add_argument("--ccn", help="a facility's key, for when several share a name")

    sub = add(_sql)
    sub.add_argument("statement")
    sub.add_argument("--param", help="the text for a marker such as :state", **repeated)
    sub.add_argument(
        "--number", help="the number for a marker such as :target", **repeated
    )

    sub = add(_stream, rules=True)
    sub.add_argument("job", choices=["bronze", "silver", "gold", "quality", "alerts"])
    sub.add_argument(
        "source", help="where CSV records (for bronze) or staffing rows arrive"
    )
    sub.add_argument(
        "--checkpoint", required=True, help="a shared folder for this stream alone"
    )
    sub.add_argument(
        "--interval", help="such as '5 minutes'; by default, stop once caught up"
    )
    sub.add_argument("--max-files", type=int, help="the most files in one batch")
    sub.add_argument(
        "--export", help="for bronze: the drive export that lists the files"
    )

    commands.add_parser("list", help=_list.__doc__).set_defaults(command=_list)
    sub = add(_report, lake=False)
    sub.add_argument(
        "name", choices=reports.REPORTS, metavar="NAME", help="see the list command"
    )
    sub.add_argument("data", help="a lake's root, or a folder of input tables")
    sub.add_argument("--param", help="a parameter of the report", **repeated)
    return parser
