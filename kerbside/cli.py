"""The command line. Each command is a thin layer over one job of the library."""

from __future__ import annotations

import inspect
import logging
import sys
from argparse import ArgumentParser, Namespace
from collections.abc import Callable, Sequence
from dataclasses import replace
from datetime import date, timedelta
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from kerbside.catalog import QUERIES
from kerbside.model import (
    BOX_HALF_WIDTH,
    CAMPAIGNS,
    CAR_VEHICLE_TYPE,
    DECEMBER,
    ENVIRONMENT,
    MEASURES,
    SEPTEMBER,
    TRAFFIC,
    Campaign,
    Period,
)
from kerbside.operators.checks import DataQualityError, require_no_violations
from kerbside.operators.sites import SiteBoxes
from kerbside.plans.archive.joined import Archive
from kerbside.plans.deliveries.landing import READINGS, SAMPLES, LandingZone
from kerbside.plans.deliveries.reconciliation import reconcile_deliveries
from kerbside.plans.deliveries.unpacking import unpack_deliveries
from kerbside.plans.sheets.combining import build_sheet_join_job
from kerbside.plans.sheets.corrections import correct_files, compute_hourly_values
from kerbside.plans.weekly.chain import join_job_outputs, run_chain
from kerbside.plans.weekly.environment import EnvironmentJob
from kerbside.plans.weekly.join import JOINED, JoinOutput
from kerbside.plans.weekly.runs import (
    STATUS_OK,
    WeeklyOutput,
    require_successful,
    week_partition_path,
)
from kerbside.plans.weekly.schedule import ScheduledWeek, catch_up_weeks
from kerbside.plans.weekly.traffic import TrafficJob
from kerbside.session import build_session
from kerbside.sources.envelopes import read_delivery_folder
from kerbside.sources.manifest import FILE_KEY, build_delivery_manifest, find_in_folder
from kerbside.sources.releases import recover as recover_releases
from kerbside.sources.sheets import read_sheet_files
from kerbside.sources.tables import SCHEMAS, read_table, publish_table
from kerbside.streaming.arrivals import TrafficFileValidator, parse_arrivals
from kerbside.streaming.closed_hours import ClosedHours
from kerbside.streaming.deadlines import OverdueFiles
from kerbside.streaming.deliveries import EnvironmentHours
from kerbside.streaming.job import StreamJob
from kerbside.workspace import resolve_output_dir

_LAYOUTS = {"september": SEPTEMBER, "december": DECEMBER}
_SITE_STREAMS = {
    "environment": EnvironmentHours,
    "closed": ClosedHours,
    "overdue": OverdueFiles,
}

# The id of the one site, and of its feed, when a site is given on the command line.
_SINGLE_CAMPAIGN_INDEX = 0


def environment(spark: SparkSession, args: Namespace) -> None:
    """Turn delivered environment JSON files into an hourly CSV file per site."""
    campaign = _build_campaign(args)
    sites = _sites(spark, args)
    files = _find_expected_files(sites, args)
    output = EnvironmentJob(files, sites, campaign, args.half_width, args.measures).run(
        args.output
    )
    _print_preview(
        output.summary, "site summaries", _week_path(args, f"{ENVIRONMENT}/summary")
    )
    _finish_job(output, ENVIRONMENT, args)


def traffic(spark: SparkSession, args: Namespace) -> None:
    """Turn delivered counter JSON files into an hourly CSV file per site."""
    campaign = _build_campaign(args)
    sites = _sites(spark, args)
    crossings = _crossings(spark, args)
    files = _find_expected_files(sites, args)
    output = TrafficJob(files, sites, crossings, campaign, args.vehicle_type).run(
        args.output
    )
    _print_preview(
        output.summary, "site summaries", _week_path(args, f"{TRAFFIC}/summary")
    )
    _finish_job(output, TRAFFIC, args)


def join(spark: SparkSession, args: Namespace) -> None:
    """Check and join an hourly environment CSV and an hourly traffic CSV."""
    campaign = _build_campaign(args)
    if args.by_site:
        output = join_job_outputs(
            spark, args.environment, args.traffic, campaign, args.output
        )
    else:
        sheets = [
            read_sheet_files(spark, path, kind, campaign.period.first_day)
            for kind, path in {
                ENVIRONMENT: args.environment,
                TRAFFIC: args.traffic,
            }.items()
        ]
        job = build_sheet_join_job(*sheets, campaign.join_rules, campaign.period)
        output = job.run(args.output, require_input=True)
    _print_preview(
        output.runs.drop("failures"), "runs", _week_path(args, f"{JOINED}/runs")
    )
    _finish_job(output, JOINED, args)


def week(spark: SparkSession, args: Namespace) -> None:
    """Run the environment job, the traffic job and the join in order."""
    campaign = _build_campaign(args)
    sites = _sites(spark, args)
    output = run_chain(
        _find_expected_files(sites, args),
        sites,
        _crossings(spark, args),
        campaign,
        args.output,
        args.half_width,
        args.measures,
        args.vehicle_type,
    )
    print(f"{output.hourly.count()} joined rows in {output.csv_path}")
    _print_preview(
        output.rejected, "rejected sites", _week_path(args, "rejected_sites")
    )
    if args.enforce:
        require_no_violations(output.rejected, "rejected sites")


def catch_up(spark: SparkSession, args: Namespace) -> None:
    """Do the weekly jobs whose files have arrived since the last run, and publish each result once."""
    sites = _sites(spark, args)
    crossings = _crossings(spark, args)
    options = args.half_width, args.measures, args.vehicle_type, args.retry_failed
    weeks = [
        ScheduledWeek(sites, crossings, own, args.output, *options)
        for own in _campaigns(args)
    ]
    finished = catch_up_weeks(weeks, partial(find_in_folder, args.input))
    _print_preview(finished, "newly finished jobs", f"{args.output}/finished_jobs")
    if args.enforce:
        require_successful(finished)


def correct(spark: SparkSession, args: Namespace) -> None:
    """Bring the readings of a data folder into annotated CSV files, and leave all other cells alone."""
    boxes = SiteBoxes(read_table(spark, args.data, "sites"), args.half_width)
    values = compute_hourly_values(read_table(spark, args.data, "env_readings"), boxes)
    folder = resolve_output_dir(spark, args.output)
    report = correct_files(args.files, values, folder)
    _print_preview(report.rewritten, "rewritten files", f"{folder}/rewritten_files")
    _print_preview(
        report.unplaced, "values without a row or column", f"{folder}/unplaced_values"
    )


def deliveries(spark: SparkSession, args: Namespace) -> None:
    """Report the missing, unexpected, broken and empty files of a delivery folder."""
    files = read_delivery_folder(spark, args.input)
    sites = _sites(spark, args)
    folder = resolve_output_dir(spark, args.output)
    report = publish_table(
        reconcile_deliveries(files, sites, [_build_campaign(args)]),
        folder,
        "deliveries",
    )
    faulty = report.where(report["status"] != STATUS_OK).orderBy(*FILE_KEY)
    faulty.groupBy("status").count().orderBy("status").show()
    _print_preview(faulty, "faulty files", f"{folder}/deliveries")
    if args.enforce:
        require_no_violations(
            report.where(report["status"] == "missing").select(*FILE_KEY),
            "missing files",
        )


def land(spark: SparkSession, args: Namespace) -> None:
    """Unpack the new files of a delivery folder into typed Parquet tables."""
    for kind in (READINGS, SAMPLES):
        zone = LandingZone(spark, args.output, kind)
        zone.land(read_delivery_folder(spark, args.input))
        print(
            f"{zone.records().count()} {kind.name}, {zone.quarantine().count()} broken files"
        )


def unpack(spark: SparkSession, args: Namespace) -> None:
    """Make a data folder's file and record tables, which the queries read, from a delivery folder."""
    unpack_deliveries(read_delivery_folder(spark, args.input), args.output)


def watch(spark: SparkSession, args: Namespace) -> None:
    """Run a streaming job on the files that arrive in a delivery folder."""
    job = _build_stream_job(spark, args, _campaigns(args))
    files = read_delivery_folder(spark, args.input, as_stream=True)
    job.start(
        parse_arrivals(files) if args.job == "verdicts" else files, every=args.every
    ).awaitTermination()
    rows = job.result()
    time = next(
        name for name in ("datetime", "event_time", "turn") if name in rows.columns
    )
    _print_preview(rows.orderBy(rows[time].desc(), *rows.columns), "rows", job.folder)


def restate(spark: SparkSession, args: Namespace) -> None:
    """Report what late input changes in the hours or increments that a streaming job has issued."""
    job = _build_stream_job(spark, args)
    changes = job.corrections() if args.job == "verdicts" else job.restated()
    _print_preview(
        publish_table(changes, job.folder, "restated"),
        "restated rows",
        f"{job.folder}/restated",
    )


def amend(spark: SparkSession, args: Namespace) -> None:
    """Add to a streaming job's log what late input has changed since the last run of this command."""
    job = _build_stream_job(spark, args)
    _print_preview(job.amend(), "new amendments", f"{job.folder}/amendments")


def compact(spark: SparkSession, args: Namespace) -> None:
    """Merge the many small batches that a streaming job has appended into a few large files."""
    job = _build_stream_job(spark, args)
    print(f"{job.compact()} shelves of batches merged in {job.folder}")


def recover(spark: SparkSession, args: Namespace) -> None:
    """Complete or undo the publishing of weeks that a killed job has left half done."""
    names = recover_releases(spark, args.folder)
    print(f"{len(names)} recovered in {args.folder}", *names)


def archive(spark: SparkSession, args: Namespace) -> None:
    """Build the joined table of a period from the unpacked records of a data folder."""
    records = Archive.read(spark, args.data)
    records = replace(
        records, half_width=args.half_width, vehicle_type=args.vehicle_type
    )
    print(
        f"{records.publish(_build_period(args), args.output, args.measures).count()} joined rows"
    )


def query(spark: SparkSession, args: Namespace) -> None:
    """Run a query on a data folder, store its result and show the first rows."""
    function = QUERIES[args.name]
    folder = resolve_output_dir(spark, args.output)
    offered = {"output_dir": folder, "enforce": args.enforce}
    accepted = inspect.signature(function).parameters
    result = function(
        spark, args.data, **{key: offered[key] for key in offered if key in accepted}
    )
    _print_preview(
        publish_table(result, folder, args.name), "rows", f"{folder}/{args.name}"
    )


def main(argv: Sequence[str] | None = None) -> int:
    """Run one command; the exit code is 1 if an enforced check fails."""
    args = _build_parser().parse_args(argv)
    if args.command is None:
        for name, function in QUERIES.items():
            print(f"{name}: {function.__doc__}")
        return 0
    logging.basicConfig()
    logging.getLogger("kerbside").setLevel(logging.INFO)
    try:
        args.command(build_session(), args)
    except DataQualityError as error:
        print(error, file=sys.stderr)
        return 1
    return 0


def _build_stream_job(
    spark: SparkSession, args: Namespace, campaigns: Sequence[Campaign] = CAMPAIGNS
) -> StreamJob:
    folder = f"{args.output}/live_{args.job}"
    if args.job == "verdicts":
        return TrafficFileValidator(spark, folder)
    return _SITE_STREAMS[args.job](spark, folder, _sites(spark, args), campaigns)


def _print_preview(rows: DataFrame, what: str, path: str) -> None:
    """Say how many rows there are and where all of them are stored, and show the first."""
    count = rows.count()
    print(f"{count} {what} in {path}")
    if count:
        rows.show(truncate=False)


def _week_path(args: Namespace, name: str) -> str:
    return f"{args.output}/{week_partition_path(name, _build_campaign(args).period.first_day)}"


def _finish_job(output: WeeklyOutput | JoinOutput, job: str, args: Namespace) -> None:
    print(f"{output.hourly.count()} hourly rows in {output.csv_path}")
    _print_preview(
        output.runs.where(output.runs["status"] != STATUS_OK),
        "failed runs",
        _week_path(args, f"{job}/runs"),
    )
    if args.enforce:
        require_successful(output.runs)


def _build_period(args: Namespace, default_start: date | None = None) -> Period:
    period = Period.week(
        args.first_day or default_start, timedelta(minutes=args.step_minutes)
    )
    return replace(period, last_day=args.last_day or period.last_day)


def _build_campaign(args: Namespace) -> Campaign:
    layout = _LAYOUTS[args.like]
    period = _build_period(args, layout.period.first_day)
    return replace(layout, period=period, slices=tuple(args.slices or layout.slices))


def _campaigns(args: Namespace) -> list[Campaign]:
    return [_build_campaign(args).later(periods) for periods in range(args.weeks)]


def _find_expected_files(sites: DataFrame, args: Namespace) -> DataFrame:
    return find_in_folder(
        args.input,
        build_delivery_manifest(sites, [_build_campaign(args)]),
        _SINGLE_CAMPAIGN_INDEX,
    )


def _sites(spark: SparkSession, args: Namespace) -> DataFrame:
    if args.sites:
        return read_table(spark, args.sites, "sites")
    return spark.createDataFrame(
        [(_SINGLE_CAMPAIGN_INDEX, _SINGLE_CAMPAIGN_INDEX, *args.centre)],
        SCHEMAS["sites"],
    )


def _crossings(spark: SparkSession, args: Namespace) -> DataFrame:
    if args.sites:
        return read_table(spark, args.sites, "site_crossings")
    listed = [(_SINGLE_CAMPAIGN_INDEX, name) for name in args.crossing]
    return spark.createDataFrame(listed, SCHEMAS["site_crossings"])


def _folder_options(parser: ArgumentParser) -> None:
    parser.add_argument("--input", required=True, help="folder of delivered JSON files")


def _output_options(parser: ArgumentParser) -> None:
    parser.add_argument(
        "--output", required=True, help="folder below which results are written"
    )


def _report_options(parser: ArgumentParser) -> None:
    parser.add_argument(
        "--output",
        help="folder for the results; default: a new one in the shared folder",
    )


def _site_options(parser: ArgumentParser) -> None:
    choice = parser.add_mutually_exclusive_group(required=True)
    choice.add_argument(
        "--sites", help="folder with sites.parquet and site_crossings.parquet"
    )
    choice.add_argument(
        "--centre", nargs=2, type=float, metavar=("LAT", "LON"), help="one site"
    )
    parser.add_argument(
        "--crossing", action="append", default=[], help="a crossing of that site"
    )


def _period_options(parser: ArgumentParser, required: bool = True) -> None:
    parser.add_argument("--first-day", type=date.fromisoformat, required=required)
    parser.add_argument("--last-day", type=date.fromisoformat, help="default: one week")
    parser.add_argument("--step-minutes", type=int, default=60)


def _campaign_options(parser: ArgumentParser) -> None:
    parser.add_argument(
        "--like",
        choices=list(_LAYOUTS),
        default="december",
        help="the campaign whose week, file names and rules apply where nothing else is given",
    )
    _period_options(parser, required=False)
    parser.add_argument(
        "--slices", nargs="+", help="the parts of a day, such as 00-12 12-00"
    )


def _weeks_options(parser: ArgumentParser) -> None:
    parser.add_argument(
        "--weeks", type=int, default=1, help="how many periods in a row, from the first"
    )


def _enforce_options(parser: ArgumentParser) -> None:
    parser.add_argument(
        "--enforce", action="store_true", help="fail if any run or check fails"
    )


def _record_options(parser: ArgumentParser) -> None:
    parser.add_argument(
        "--half-width", type=float, default=BOX_HALF_WIDTH, help="box, in degrees"
    )
    parser.add_argument("--measures", nargs="+", default=MEASURES)
    parser.add_argument("--vehicle-type", default=CAR_VEHICLE_TYPE)


def _build_parser() -> ArgumentParser:
    parser = ArgumentParser(
        prog="kerbside", description="Street-side sensor data on Spark."
    )
    commands = parser.add_subparsers(required=True, metavar="command")
    commands.add_parser("list", help="List the queries.").set_defaults(command=None)

    def add(
        command: Callable, *option_groups: Callable[[ArgumentParser], None]
    ) -> ArgumentParser:
        own = commands.add_parser(
            command.__name__.replace("_", "-"), help=command.__doc__
        )
        own.set_defaults(command=command)
        for add_options in option_groups:
            add_options(own)
        return own

    selection = (_folder_options, _site_options, _campaign_options)
    for job in (environment, traffic, week):
        add(job, *selection, _output_options, _record_options, _enforce_options)
    add(deliveries, *selection, _report_options, _enforce_options)
    add(land, _folder_options, _output_options)
    add(unpack, _folder_options, _output_options)

    scheduled = add(
        catch_up,
        *selection,
        _weeks_options,
        _output_options,
        _record_options,
        _enforce_options,
    )
    scheduled.add_argument(
        "--retry-failed",
        action="store_true",
        help="do a failed job again once one of its files is newer",
    )

    watching = add(watch, *selection, _weeks_options, _output_options)
    watching.add_argument(
        "--job",
        choices=[*_SITE_STREAMS, "verdicts"],
        default="environment",
        help="current hourly means, hours closed for good, overdue files, or verdicts on counter files",
    )
    watching.add_argument(
        "--every", help="such as '5 minutes'; default: stop when up to date"
    )

    amended = ["closed", "verdicts"]
    for command, jobs in {
        restate: amended,
        amend: amended,
        compact: [*_SITE_STREAMS, "verdicts"],
    }.items():
        upkeep = add(command, _site_options, _output_options)
        upkeep.add_argument(
            "--job", choices=jobs, required=True, help="as given to watch"
        )

    add(recover).add_argument(
        "--folder", required=True, help="of weeks, such as <output>/joined/hourly"
    )

    joining = add(join, _campaign_options, _output_options, _enforce_options)
    joining.add_argument("--environment", required=True, help="hourly environment CSV")
    joining.add_argument("--traffic", required=True, help="hourly traffic CSV")
    joining.add_argument(
        "--by-site", action="store_true", help="the CSVs are outputs of our jobs"
    )

    correcting = add(correct, _report_options)
    correcting.add_argument(
        "--files", required=True, help="folder of hourly CSV files, changed in place"
    )
    correcting.add_argument(
        "--data", required=True, help="folder with the tables env_readings and sites"
    )
    correcting.add_argument(
        "--half-width", type=float, default=BOX_HALF_WIDTH, help="box, in degrees"
    )

    archiving = add(archive, _period_options, _output_options, _record_options)
    archiving.add_argument("--data", required=True, help="folder of Parquet tables")

    querying = add(query, _report_options, _enforce_options)
    querying.add_argument("name", choices=list(QUERIES), metavar="name")
    querying.add_argument("--data", required=True, help="folder of Parquet tables")
    return parser
