"""Command line: ``python -m routebook <job> --help``."""

from __future__ import annotations

import argparse
import logging
from collections.abc import Callable, Sequence
from datetime import date
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from routebook.analytics.catalog import ANALYSES
from routebook.archive.histories import ArchiveError, archive_all
from routebook.audit import catalogs
from routebook.audit.assignments import log_assignment_edits
from routebook.audit.feed import get_audit_window, load_audit
from routebook.codes import NATIONAL
from routebook.dates import BUSINESS_ZONE, DayRange, RunDates
from routebook.facts.catalog import FACTS
from routebook.masters.catalog import MASTERS
from routebook.parallel import DEFAULT_PARALLELISM
from routebook.plans import run_facts, run_masters, run_tables
from routebook.plans.masters_run import publish_masters
from routebook.quality.ambiguities import ambiguous_keys
from routebook.quality.losses import late_documents, link_health
from routebook.quality.source_checks import check_extracts, publish_usable_visit_plans
from routebook.reports import create_report_df
from routebook.scratch import scratch_space
from routebook.session import build_session
from routebook.sinks import Schema, Warehouse
from routebook.sources import Sources
from routebook.streaming import chains, intake, state
from routebook.streaming.feed import HOUR_MS, StreamTarget, await_query, read_feed
from routebook.streaming.replay import replay

Command = Callable[[SparkSession, argparse.Namespace], None]

_MULTI_INSTANCE_STREAMS = {"dedupe": intake.start_dedupe, "state": state.start_state}
_SINGLE_INSTANCE_STREAMS = {
    "intake": intake.start_intake,
    "chains": chains.start_chains,
    "hierarchy": state.start_hierarchy,
}


def _load_sources(spark: SparkSession, options: argparse.Namespace) -> Sources:
    if options.source_catalog:
        return Sources.from_catalog(spark, options.source_catalog).prepare_session()
    return Sources.from_folder(spark, options.source).prepare_session()


def _get_run_dates(options: argparse.Namespace) -> RunDates:
    run = RunDates.on(
        options.today,
        business_day=options.business_day,
        refresh_from=options.refresh_from,
    )
    return (
        run.loading(DayRange(options.since, run.business_day)) if options.since else run
    )


def _build_run_context(
    spark: SparkSession, options: argparse.Namespace
) -> tuple[Sources, Warehouse, RunDates]:
    return (
        _load_sources(spark, options),
        Warehouse(spark, options.target),
        _get_run_dates(options),
    )


def _show_report(report: DataFrame) -> None:
    report.show(len(MASTERS) + len(FACTS), truncate=False)


def _masters(spark: SparkSession, options: argparse.Namespace) -> None:
    """Publish all masters, archive the vouchers and load the change audit."""
    _show_report(
        run_masters(
            *_build_run_context(spark, options),
            run_id=options.run_id,
            width=options.width,
        )
    )


def _publish(spark: SparkSession, options: argparse.Namespace) -> None:
    """Publish single masters."""
    publish_masters(
        [MASTERS[name] for name in options.names], *_build_run_context(spark, options)
    )


def _facts(spark: SparkSession, options: argparse.Namespace) -> None:
    """Load the facts of the business day, or backfill them with --since."""
    choices = {"only": options.only, "run_id": options.run_id, "width": options.width}
    src, warehouse, run = _build_run_context(spark, options)
    if options.masters:
        src = src.with_masters(Warehouse(spark, options.masters).read)
    _show_report(
        run_facts(src, warehouse, run, reload_late=options.reload_late, **choices)
    )


def _tables(spark: SparkSession, options: argparse.Namespace) -> None:
    """Publish the masters and the rebuilt facts as ordinary tables of a catalog."""
    _show_report(
        run_tables(
            _load_sources(spark, options),
            Schema(spark, options.target),
            _get_run_dates(options),
        )
    )


def _assignments(spark: SparkSession, options: argparse.Namespace) -> None:
    """Log edits of where groups apply, of lead times and of plant supplies, as audit does."""
    src, warehouse, run = _build_run_context(spark, options)
    log_assignment_edits(src, warehouse, get_audit_window(run))


def _audit(spark: SparkSession, options: argparse.Namespace) -> None:
    """Load the change audit from the business day, or from --since, through today."""
    src, warehouse, run = _build_run_context(spark, options)
    audited = catalogs.build_all_catalogs(src, run.today)
    if options.details:
        audited += [
            catalogs.build_assignment_catalog(src),
            *catalogs.group_address_catalogs(src),
        ]
    load_audit(src, warehouse, get_audit_window(run), audited)


def _archive(spark: SparkSession, options: argparse.Namespace) -> None:
    """Archive the published vouchers and expenses."""
    store_day = options.store_day or RunDates.on().business_day
    try:
        _show_report(
            create_report_df(
                spark, archive_all(Warehouse(spark, options.target), store_day)
            )
        )
    except ArchiveError as error:
        _show_report(create_report_df(spark, error.outcomes))
        raise


def _check(spark: SparkSession, options: argparse.Namespace) -> None:
    """Check the extracts' columns, rules, links, keys and arrivals into <target>/checks."""
    src = _load_sources(spark, options)
    run = _get_run_dates(options)
    warehouse = Warehouse(spark, f"{options.target}/checks")
    src.check()
    check_extracts(src, warehouse, run)
    publish_usable_visit_plans(src, warehouse, run)
    warehouse.table("link_health").overwrite(link_health(src))
    warehouse.table("ambiguous_keys").overwrite(ambiguous_keys(src))
    warehouse.table("late_documents").overwrite(late_documents(src))


def _analyse(spark: SparkSession, options: argparse.Namespace) -> None:
    """Run analyses over the whole history and store each under its name."""
    src, warehouse, run = _build_run_context(spark, options)
    for name in options.names:
        with scratch_space():
            warehouse.table(name).overwrite(ANALYSES[name](src, run))


def _stream(spark: SparkSession, options: argparse.Namespace) -> None:
    """Run a job on the change feed."""
    warehouse = Warehouse(spark, options.target)
    target = StreamTarget(
        warehouse,
        options.every,
        options.lateness_ms,
        options.state_partitions,
        options.buckets,
    )
    if options.job in _SINGLE_INSTANCE_STREAMS:
        job = partial(_SINGLE_INSTANCE_STREAMS[options.job], instance=options.instance)
    else:
        job = _MULTI_INSTANCE_STREAMS[options.job]
    if options.replay:
        stored = Sources.from_folder(spark, options.replay).channel_changes
        replay(stored, job, target, options.inbox, options.deliveries)
    changes = read_feed(spark, options.inbox, options.batch_bytes)
    if options.job == "chains" and options.ended_at_ms is not None:
        chains.close_chains(changes, target, options.ended_at_ms, options.instance)
    elif not options.replay:
        await_query(job(changes, target))


def _unused(spark: SparkSession, options: argparse.Namespace) -> None:
    """Print the folders that no current table uses, for a retention job to remove."""
    warehouse = Warehouse(spark, options.target)
    for name in warehouse.names():
        for folder in warehouse.table(name).unused_folders():
            print(folder)


def _build_batch_parser() -> argparse.ArgumentParser:
    options = argparse.ArgumentParser(add_help=False)
    source = options.add_mutually_exclusive_group(required=True)
    source.add_argument(
        "--source", help="folder with one <extract>.parquet per extract"
    )
    source.add_argument(
        "--source-catalog", help="[catalog.]schema with one table per extract"
    )
    days = {
        "--today": f"day of the run; default: today in {BUSINESS_ZONE}",
        "--business-day": "day to load; default: the day before --today",
        "--refresh-from": "first day of the payroll refresh; default: the day before that",
        "--since": "backfill from this day through the business day",
    }
    for flag, meaning in days.items():
        options.add_argument(flag, type=date.fromisoformat, metavar="DAY", help=meaning)
    return options


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="routebook", description="Route-sales jobs on Spark."
    )
    jobs = parser.add_subparsers(required=True)
    batch = _build_batch_parser()
    shared = argparse.ArgumentParser(add_help=False)
    shared.add_argument(
        "--views", metavar="SCHEMA", help="keep a view per table in this schema"
    )

    def job(
        command: Command, *parents: argparse.ArgumentParser, target: str = "folder"
    ) -> argparse.ArgumentParser:
        name = command.__name__.lstrip("_")
        purpose = command.__doc__
        options = jobs.add_parser(
            name, parents=parents, help=purpose, description=purpose
        )
        options.add_argument(
            "--target", required=True, help=f"{target} of the result tables"
        )
        options.set_defaults(command=command, views=None)
        return options

    masters = job(_masters, batch, shared)
    facts = job(_facts, batch, shared)
    for daily in (masters, facts):
        daily.add_argument(
            "--run-id", help="a restart under the same id skips finished steps"
        )
        daily.add_argument(
            "--width", type=int, default=DEFAULT_PARALLELISM, help="datasets at a time"
        )
    facts.add_argument("--only", nargs="+", choices=FACTS, default=(), metavar="FACT")
    facts.add_argument(
        "--reload-late", action="store_true", help="and days with late documents"
    )
    facts.add_argument(
        "--masters", metavar="FOLDER", help="take companies and brands from there"
    )
    job(_tables, batch, target="[catalog.]schema")
    job(_publish, batch, shared).add_argument(
        "names", nargs="+", choices=MASTERS, metavar="MASTER"
    )
    job(_analyse, batch, shared).add_argument(
        "names", nargs="+", choices=ANALYSES, metavar="NAME"
    )
    job(_audit, batch, shared).add_argument(
        "--details",
        action="store_true",
        help="also assignments, group headings and addresses",
    )
    job(_assignments, batch, shared)
    job(_check, batch)
    job(_archive, shared).add_argument(
        "--store-day",
        type=date.fromisoformat,
        help=f"default: yesterday in {BUSINESS_ZONE}",
    )
    stream = job(_stream)
    stream.add_argument(
        "job", choices=[*_SINGLE_INSTANCE_STREAMS, *_MULTI_INSTANCE_STREAMS]
    )
    stream.add_argument(
        "--inbox", required=True, help="folder in which the feed's files land"
    )
    stream.add_argument(
        "--instance", default=NATIONAL, help="for intake, chains and hierarchy"
    )
    stream.add_argument(
        "--every", help="such as '1 minute'; default: catch up, then end"
    )
    stream.add_argument(
        "--lateness-ms", type=int, default=HOUR_MS, help="for dedupe and chains"
    )
    stream.add_argument(
        "--batch-bytes", type=int, help="work off a backlog in batches this large"
    )
    stream.add_argument(
        "--buckets",
        type=int,
        default=StreamTarget.buckets,
        help="for state and hierarchy",
    )
    stream.add_argument(
        "--state-partitions", type=int, help="default: the shuffle partitions"
    )
    stream.add_argument(
        "--ended-at-ms", type=int, help="the feed is over: store the open chains"
    )
    stream.add_argument(
        "--replay", metavar="SOURCE", help="fill the inbox from stored extracts"
    )
    stream.add_argument(
        "--deliveries", type=int, default=10, help="in how many steps to replay"
    )
    job(_unused)
    return parser


def main(arguments: Sequence[str] | None = None) -> None:
    options = _build_parser().parse_args(arguments)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("routebook").setLevel(logging.INFO)
    spark = SparkSession.getActiveSession() or build_session("routebook")
    options.command(spark, options)
    if options.views:
        Warehouse(spark, options.target).register_views(options.views)
