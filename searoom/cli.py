"""Ship tracks, close encounters and collisions from AIS position reports."""

import argparse
import logging
from collections.abc import Sequence
from dataclasses import replace
from datetime import date
from functools import partial

from pyspark.sql import SparkSession

from searoom.catalog import all_queries
from searoom.config import DEFAULT_STUDY, Area, DayRange, Study
from searoom.incremental import pair_table, ping_tables, vessel_table
from searoom.plans import jobs
from searoom.session import build_session
from searoom.sources.data_folder import unpack_missing_days
from searoom.sources.deliveries import delivered_in
from searoom.storage.folders import Folder
from searoom.storage.store import Store
from searoom.streaming.detection import EncounterAlerts, JumpFilter, PairMinutes
from searoom.streaming.feed import read_feed_stream
from searoom.streaming.monitors import AreaTraffic, LatestPositions, SilenceAlerts

_LIVE_JOBS = {
    "clean-pings": JumpFilter,
    "pair-minutes": PairMinutes,
    "encounter-alerts": EncounterAlerts,
    "silence-alerts": SilenceAlerts,
    "latest-positions": LatestPositions,
    "area-traffic": AreaTraffic,
}

_TABLE_NAMES = ("pings-by-delivery", "pings-by-report-day", "vessels", "pair-summary")

# Study thresholds exposed as CLI options of the same name.
_THRESHOLDS = (
    "min_sog",
    "max_knots",
    "close_m",
    "min_close_minutes",
    "max_close_minutes",
    "min_mean_knots",
    "collision_m",
)


def main(argv: Sequence[str] | None = None) -> int:
    """Run a subcommand. `detect` exits with status 1 if no vessel pair qualifies."""
    arguments = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(message)s")
    logging.getLogger("searoom").setLevel(logging.INFO)
    return arguments.run(arguments) or 0


def _run_detect(arguments: argparse.Namespace) -> int:
    spark = _get_spark_session()
    study = _build_study_config(arguments)
    is_zipped = arguments.format == "zip" or arguments.input.endswith(".zip")
    if arguments.format == "parquet":
        findings = jobs.detect_collision(
            spark.read.parquet(arguments.input), arguments.output, study
        )
    elif arguments.format == "store":
        findings = jobs.detect_in_store(
            Store(spark, arguments.input), arguments.output, study
        )
    elif is_zipped and not Folder(spark, arguments.input).exists():
        findings = jobs.detect_in_archive(
            spark, arguments.input, arguments.output, study
        )
    elif is_zipped:
        findings = jobs.unpack_and_detect(
            spark, arguments.input, arguments.output, study
        )
    else:
        findings = jobs.detect_in_files(spark, arguments.input, arguments.output, study)
    print(findings.folder)
    return int(findings.encounters.isEmpty())


def _run_unpack(arguments: argparse.Namespace) -> None:
    result = unpack_missing_days(
        _get_spark_session(), arguments.folder, _parse_day_range(arguments)
    )
    result.by_day().orderBy("file_day").show(len(result.outcomes))
    if result.bad_archives:
        result.unreadable.orderBy("archive_name").show(arguments.rows, truncate=False)


def _run_load(arguments: argparse.Namespace) -> None:
    spark = _get_spark_session()
    days = _parse_day_range(arguments)
    messages = spark.read.parquet(arguments.input).filter(delivered_in(days))
    store = Store(spark, arguments.store)
    match arguments.table:
        case "pings-by-delivery":
            ping_tables.ingest_days(messages, store, days)
        case "pings-by-report-day":
            ping_tables.merge_deliveries(messages, store)
        case "vessels":
            vessel_table.upsert_vessels(messages, store)
        case "pair-summary":
            pair_table.update_pair_summary(
                messages, store, _build_study_config(arguments)
            )


def _run_watch(arguments: argparse.Namespace) -> None:
    spark = _get_spark_session()
    messages = read_feed_stream(spark, arguments.feed)
    store = Store(spark, arguments.store)
    job_factory = _LIVE_JOBS[arguments.job]
    if job_factory is AreaTraffic:
        if not arguments.areas:
            raise SystemExit("area-traffic needs --areas")
        job_factory = partial(AreaTraffic, areas=spark.read.parquet(arguments.areas))
    job = job_factory(messages, store, study=_build_study_config(arguments))
    if arguments.every:
        job.start(processingTime=arguments.every)
        spark.streams.awaitAnyTermination()
    else:
        job.catch_up()
        if arguments.finish:
            job.finish()


def _run_query(arguments: argparse.Namespace) -> None:
    result = all_queries()[arguments.name](_get_spark_session(), arguments.data)
    if arguments.output:
        result.write.parquet(arguments.output)
    else:
        result.show(arguments.rows)


def _list_queries(arguments: argparse.Namespace) -> None:
    for name, query in all_queries().items():
        print(f"{name}: {query.__doc__}")


def _get_spark_session() -> SparkSession:
    spark = build_session()
    spark.sparkContext.setLogLevel("ERROR")
    return spark


def _parse_day_range(arguments: argparse.Namespace) -> DayRange:
    if arguments.first is None:
        return DEFAULT_STUDY.period
    return (
        DayRange(arguments.first, arguments.last)
        if arguments.last
        else DayRange.single(arguments.first)
    )


def _build_study_config(arguments: argparse.Namespace) -> Study:
    study = replace(
        DEFAULT_STUDY, **{name: getattr(arguments, name) for name in _THRESHOLDS}
    )
    if arguments.area:
        study = replace(study, area=Area.around(*arguments.area))
    if arguments.period:
        study = replace(study, period=DayRange(*arguments.period))
    return study


def _build_parser() -> argparse.ArgumentParser:
    parse_date = date.fromisoformat
    study_options = argparse.ArgumentParser(add_help=False)
    study_options.add_argument(
        "--area", nargs=3, type=float, metavar=("LAT", "LON", "RADIUS_NM")
    )
    study_options.add_argument(
        "--period", nargs=2, type=parse_date, metavar=("FIRST_DAY", "LAST_DAY")
    )
    for name in _THRESHOLDS:
        default = getattr(DEFAULT_STUDY, name)
        option = "--" + name.replace("_", "-")
        study_options.add_argument(
            option, type=type(default), default=default, help=f"default {default}"
        )
    display_options = argparse.ArgumentParser(add_help=False)
    display_options.add_argument(
        "--rows", type=int, default=50, help="how many rows to print"
    )

    parser = argparse.ArgumentParser(prog="searoom", description=__doc__)
    subparsers = parser.add_subparsers(required=True)

    detect = subparsers.add_parser(
        "detect", parents=[study_options], help="find the closest encounter"
    )
    detect.add_argument("--input", required=True, help="a file or folder of messages")
    detect.add_argument(
        "--output", required=True, help="the folder to publish the findings in"
    )
    detect.add_argument(
        "--format",
        choices=["csv", "zip", "parquet", "store"],
        default="csv",
        help="zip reads one archive, or first unpacks the days of a folder that have no CSV file; "
        "store reads what `load pings-by-report-day` keeps",
    )
    detect.set_defaults(run=_run_detect)

    unpack = subparsers.add_parser(
        "unpack", parents=[display_options], help="complete a data folder"
    )
    unpack.add_argument("folder")
    unpack.set_defaults(run=_run_unpack)

    load = subparsers.add_parser(
        "load", parents=[study_options], help="take deliveries into a stored table"
    )
    load.add_argument("table", choices=_TABLE_NAMES)
    load.add_argument("--input", required=True, help="the Parquet table of messages")
    load.add_argument("--store", required=True, help="the folder of the stored table")
    load.set_defaults(run=_run_load)

    for subparser in (unpack, load):
        subparser.add_argument(
            "first",
            nargs="?",
            type=parse_date,
            help="one day; the study month if left out",
        )
        subparser.add_argument(
            "last", nargs="?", type=parse_date, help="the last day of a range"
        )

    watch = subparsers.add_parser(
        "watch", parents=[study_options], help="run a job on a live feed"
    )
    watch.add_argument("job", choices=_LIVE_JOBS)
    watch.add_argument(
        "--feed", required=True, help="the folder in which Parquet messages appear"
    )
    watch.add_argument(
        "--store", required=True, help="the folder of the job's tables and state"
    )
    watch.add_argument(
        "--areas", help="the Parquet table of study areas, for area-traffic"
    )
    trigger_group = watch.add_mutually_exclusive_group()
    trigger_group.add_argument(
        "--every", help='keep running at this interval, such as "1 minute"'
    )
    trigger_group.add_argument(
        "--finish", action="store_true", help="the feed has ended: release everything"
    )
    watch.set_defaults(run=_run_watch)

    query = subparsers.add_parser(
        "query", parents=[display_options], help="run a ready-made query"
    )
    query.add_argument("name", choices=all_queries(), metavar="NAME")
    query.add_argument(
        "--data", required=True, help="the folder of the data set's Parquet tables"
    )
    query.add_argument("--output", help="a new folder for the result as Parquet")
    query.set_defaults(run=_run_query)

    subparsers.add_parser("list", help="describe the ready-made queries").set_defaults(
        run=_list_queries
    )
    return parser
