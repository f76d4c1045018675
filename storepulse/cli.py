"""Command-line interface: ``storepulse live|batch <job> ...`` and ``storepulse query <name> ...``.

Each job's options are generated from its function signature.
"""

import argparse
import inspect
import pkgutil
from collections.abc import Callable, Sequence
from contextlib import suppress
from datetime import date, datetime
from importlib import import_module
from typing import get_args

from pyspark.sql import DataFrame, SparkSession

from storepulse import queries
from storepulse.jobs import backfill, compaction, incremental, reports
from storepulse.jobs import ingest as loads
from storepulse.jobs import payments as accounts
from storepulse.models import (
    click_fraud,
    propensity,
    recommendations,
    segments,
    takeovers,
)
from storepulse.session import session_builder
from storepulse.sources.logs import Source
from storepulse.streaming import (
    ads,
    alerts,
    ingest,
    items,
    logins,
    orders,
    pages,
    payments,
    shopping,
    traffic,
)

STREAMING_JOBS = (
    items.hot_items,
    items.leaderboard_text,
    items.hot_items_sql,
    items.provisional_hot_items,
    items.hot_items_from_topic,
    items.item_view_counts,
    pages.hot_pages,
    pages.page_leaderboard_text,
    pages.hot_pages_revisions,
    pages.page_counts,
    traffic.page_views,
    traffic.unique_visitors,
    traffic.unique_visitors_approx,
    traffic.channel_counts,
    ads.cap_ad_clicks,
    ads.ad_blacklist,
    ads.ad_clicks_by_province,
    logins.login_fail_bursts,
    logins.login_alert_text,
    logins.login_fail_pairs,
    logins.password_spray,
    orders.order_status,
    orders.order_deadline_verdicts,
    orders.order_payment_matches,
    payments.match_transactions,
    payments.reconcile_transactions,
    shopping.cart_abandonment,
    shopping.user_sessions,
    alerts.alert_feed,
    ingest.publish_lines,
    ingest.ingest_csv,
    ingest.archive_behavior,
)

BATCH_JOBS = (
    loads.load_csv_logs,
    loads.load_access_log,
    reports.item_leaderboards,
    reports.page_leaderboards,
    reports.channel_report,
    reports.billable_clicks,
    reports.account_profiles,
    reports.visitor_summaries,
    reports.visitor_estimates,
    accounts.reconcile_csv_files,
    accounts.settle_orders,
    accounts.summarise_transactions,
    accounts.screen_receipts,
    incremental.upsert_order_state,
    incremental.read_order_state,
    incremental.merge_item_daily_views,
    backfill.backfill_daily_report,
    compaction.compact_output,
    click_fraud.train_click_fraud,
    click_fraud.score_click_fraud,
    takeovers.train_takeover_scores,
    propensity.train_purchase_propensity,
    propensity.score_purchase_propensity,
    recommendations.recommend_items,
    segments.segment_shoppers,
)

ARGUMENT_PARSERS = {
    int: int,
    float: float,
    str: str,
    Source: str,
    date: date.fromisoformat,
    datetime: datetime.fromisoformat,
}


def find_queries() -> dict[str, Callable[[SparkSession, str], DataFrame]]:
    """Return the public functions in :mod:`storepulse.queries` that take a ``data_dir``, keyed by name."""
    modules = (
        import_module(f"{queries.__name__}.{info.name}")
        for info in pkgutil.iter_modules(queries.__path__)
    )
    return {
        name: function
        for module in modules
        for name, function in inspect.getmembers(module, inspect.isfunction)
        if function.__module__ == module.__name__
        and not name.startswith("_")
        and "data_dir" in inspect.signature(function).parameters
    }


def _get_job_parameters(job: Callable) -> list[inspect.Parameter]:
    return [
        parameter
        for name, parameter in inspect.signature(job).parameters.items()
        if name != "spark"
    ]


def _add_option(parser: argparse.ArgumentParser, parameter: inspect.Parameter) -> None:
    flag = "--" + parameter.name.replace("_", "-")
    param_types = get_args(parameter.annotation) or (parameter.annotation,)

    def parse_value(text: str) -> object:
        return (
            None
            if text == "none" and type(None) in param_types
            else ARGUMENT_PARSERS[param_types[0]](text)
        )

    if param_types[0] is bool:
        parser.add_argument(
            flag, action=argparse.BooleanOptionalAction, default=parameter.default
        )
    elif parameter.default is parameter.empty:
        parser.add_argument(flag, type=parse_value, required=True)
    else:
        parser.add_argument(
            flag,
            type=parse_value,
            default=parameter.default,
            help="default: %(default)s",
        )


def _add_job_parsers(
    command: argparse.ArgumentParser,
    jobs: Sequence[Callable],
    parent: argparse.ArgumentParser,
) -> None:
    subparsers = command.add_subparsers(required=True, metavar="JOB")
    for job in jobs:
        doc = inspect.getdoc(job)
        parser = subparsers.add_parser(
            job.__name__, parents=[parent], help=doc.splitlines()[0], description=doc
        )
        parser.set_defaults(job=job)
        parser.add_argument(
            "--format",
            default="parquet",
            help="of the sources: parquet (default) or text",
        )
        for parameter in _get_job_parameters(job):
            _add_option(parser, parameter)


def _call_job(
    spark: SparkSession,
    options: argparse.Namespace,
    max_files_per_batch: int | None = None,
):
    def resolve_arg(parameter: inspect.Parameter) -> object:
        value = getattr(options, parameter.name)
        return (
            Source(value, options.format, max_files_per_batch)
            if Source in get_args(parameter.annotation)
            else value
        )

    return options.job(
        spark,
        **{
            parameter.name: resolve_arg(parameter)
            for parameter in _get_job_parameters(options.job)
        },
    )


def _run_live(spark: SparkSession, options: argparse.Namespace) -> None:
    job = _call_job(spark, options, options.max_files_per_batch).print(*options.print)
    if options.until == "stopped":
        with suppress(KeyboardInterrupt):
            job.run(options.interval_s)
    elif options.until == "caught-up":
        job.catch_up()
    else:
        job.finish()


def _run_batch(spark: SparkSession, options: argparse.Namespace) -> None:
    result = _call_job(spark, options)
    for name, table in (
        result if isinstance(result, dict) else {options.job.__name__: result}
    ).items():
        print(name)
        table.show(options.rows, truncate=80)


def _run_query(spark: SparkSession, options: argparse.Namespace) -> None:
    result = find_queries()[options.name](spark, options.data_dir)
    if options.output:
        result.write.parquet(options.output)
    else:
        result.show(options.rows, truncate=80)


def build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="storepulse", description="Analytics for an online shop's event logs."
    )
    commands = parser.add_subparsers(required=True, metavar="COMMAND")

    live = argparse.ArgumentParser(add_help=False)
    live.add_argument(
        "--until", choices=("stopped", "caught-up", "finished"), default="stopped"
    )
    live.add_argument(
        "--interval-s",
        type=int,
        default=5,
        help="between micro-batches; default: %(default)s",
    )
    live.add_argument("--max-files-per-batch", type=int)
    live.add_argument(
        "--print",
        nargs="+",
        default=[],
        metavar="OUTPUT",
        help="outputs to show on the console too",
    )
    live.set_defaults(run=_run_live)
    _add_job_parsers(
        commands.add_parser("live", help="run a live job"), STREAMING_JOBS, live
    )

    preview = argparse.ArgumentParser(add_help=False)
    preview.add_argument(
        "--rows",
        type=int,
        default=20,
        help="of each result to print; default: %(default)s",
    )
    batch = commands.add_parser("batch", help="run a batch job")
    batch.set_defaults(run=_run_batch)
    _add_job_parsers(batch, BATCH_JOBS, preview)

    query = commands.add_parser(
        "query", parents=[preview], help="answer a query over a folder of logs"
    )
    query.add_argument(
        "name",
        choices=sorted(find_queries()),
        metavar="NAME",
        help="one of: %(choices)s",
    )
    query.add_argument("--data-dir", required=True)
    query.add_argument(
        "--output",
        help="a new folder to write the whole result to, instead of printing its start",
    )
    query.set_defaults(run=_run_query)
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    options = build_parser().parse_args(argv)
    options.run(session_builder().getOrCreate(), options)
