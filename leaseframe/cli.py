"""The command line: `leaseframe <command> --export FOLDER --output FOLDER ...`."""

import argparse
import dataclasses
import inspect
import logging
from collections.abc import Callable, Sequence
from datetime import date
from typing import Literal, get_args, get_origin

from pyspark.sql import SparkSession

from leaseframe import queries
from leaseframe.folders import Folder, releasing_intermediates
from leaseframe.plans.calendar import ReportingCalendar
from leaseframe.plans.exports import export_budget
from leaseframe.plans.intake import stage_and_report
from leaseframe.plans.month_end import run_month_end
from leaseframe.plans.report_run import run_report
from leaseframe.plans.snapshots import RentRollSnapshot
from leaseframe.reports import REPORTS, AnnualBudget, RentRoll, Report
from leaseframe.reports.pick_lists import PickLists
from leaseframe.selection import FlagFilter, Scope, TextFilter
from leaseframe.session import build_session
from leaseframe.sinks.files import write_if_absent, write_rows
from leaseframe.sources.catalog import ReportingSchema, SourceSchema
from leaseframe.sources.company_store import CompanyStore
from leaseframe.sources.portfolio import Portfolio
from leaseframe.sources.text_feeds import FeedStore
from leaseframe.streaming.charges import LatestAmountStream
from leaseframe.streaming.deposits import DepositCollectionsStream
from leaseframe.streaming.sales import MonthlySalesStream

Job = Callable[[SparkSession, argparse.Namespace], None]

log = logging.getLogger(__name__)

_STREAMS = {
    "monthly-sales": MonthlySalesStream,
    "latest-amounts": LatestAmountStream,
    "deposit-collections": DepositCollectionsStream,
}


def main(argv: Sequence[str] | None = None) -> None:
    """Run a command in the active Spark session, creating one if needed."""
    parser = build_parser()
    options = parser.parse_args(argv)
    if "views" in options and bool(options.export or options.store) == bool(
        options.schema or options.views
    ):
        parser.error(
            "name one source: a folder with --export or --store, or the catalog with --schema or --views"
        )
    if getattr(options, "store", None) and getattr(options, "company_id", None) is None:
        parser.error("--store holds one share per company, so it needs --company")
    logging.basicConfig(format="%(asctime)s %(message)s")
    logging.getLogger(__package__).setLevel(logging.INFO)
    spark = SparkSession.getActiveSession() or build_session()
    if "as_of" in options and options.as_of is None:
        options.as_of = Folder(spark, options.output).reserved_date() or date.today()
    with releasing_intermediates(spark):
        options.job(spark, options)


def build_parser() -> argparse.ArgumentParser:
    """Build the parser for all commands. Each report's options are generated from its dataclass fields."""
    parser = argparse.ArgumentParser(
        prog="leaseframe", description="Commercial lease reporting on Spark."
    )
    subparsers = parser.add_subparsers(required=True, metavar="COMMAND")

    report_subparsers = subparsers.add_parser(
        "report", help=_get_docstring_summary(_run_report)
    ).add_subparsers(required=True, metavar="REPORT")
    for name, report_class in REPORTS.items():
        report_parser = _add_command(
            report_subparsers, name, _run_report, described_by=report_class
        )
        _add_report_options(report_parser, report_class, needs_company=True)
        report_parser.add_argument(
            "--sections", nargs="+", choices=report_class.SECTIONS, help="default: all"
        )
        _add_format_option(report_parser)

    _add_report_options(
        _add_command(subparsers, "budget-import", _run_budget_import),
        AnnualBudget,
        needs_company=False,
    )
    _add_as_of_option(_add_command(subparsers, "month-end", _run_month_end))
    _add_as_of_option(_add_command(subparsers, "roll-forward", _run_roll_forward))
    _add_as_of_option(_add_command(subparsers, "intake", _run_intake))
    _add_command(subparsers, "company-store", _run_company_store)

    load_parser = _add_command(subparsers, "load-catalog", _run_load_catalog)
    load_parser.add_argument(
        "--into",
        required=True,
        metavar="SCHEMA",
        help="the schema that gets the tables",
    )
    load_parser.add_argument(
        "--buckets",
        required=True,
        type=int,
        help="about one per 256 MB of the largest table",
    )

    views_parser = _add_base_command(subparsers, "publish-views", _run_publish_views)
    views_parser.add_argument(
        "--schema", required=True, help="the schema with the source tables"
    )
    views_parser.add_argument(
        "--flat", action="store_true", help="they are the application's 23 flat tables"
    )
    views_parser.add_argument(
        "--into", default="reporting", metavar="SCHEMA", help="default: %(default)s"
    )

    feeds_parser = _add_base_command(subparsers, "feed-intake", _run_feed_intake)
    feeds_parser.add_argument(
        "--delivery",
        required=True,
        metavar="FOLDER",
        help="holds a folder of text files per feed",
    )
    _add_output_option(feeds_parser)

    pick_lists_parser = _add_command(subparsers, "pick-lists", _run_pick_lists)
    _add_report_options(pick_lists_parser, PickLists, needs_company=True)
    _add_as_of_option(pick_lists_parser)
    _add_format_option(pick_lists_parser)

    stream_parser = _add_command(subparsers, "stream", _run_stream, any_source=False)
    stream_parser.add_argument("name", choices=_STREAMS)
    stream_parser.add_argument(
        "--every",
        metavar="INTERVAL",
        help="such as '5 minutes'; default: catch up and stop",
    )
    stream_parser.add_argument(
        "--files-per-batch",
        type=int,
        metavar="N",
        help="default: all that have arrived",
    )
    _add_as_of_option(stream_parser)

    query_parser = _add_command(subparsers, "query", _run_query, any_source=False)
    query_parser.add_argument(
        "name",
        choices=queries.get_query_registry(),
        metavar="NAME",
        help="one of: %(choices)s",
    )
    _add_as_of_option(query_parser)
    _add_format_option(query_parser)
    return parser


def _run_report(spark: SparkSession, options: argparse.Namespace) -> None:
    """Write one company's report, with a folder for each section."""
    run_report(
        _build_report(spark, options),
        Folder(spark, options.output),
        options.format,
        options.sections,
    )


def _run_budget_import(spark: SparkSession, options: argparse.Namespace) -> None:
    """Write the annual budget as CSV files for the accounting system."""
    export_budget(_build_report(spark, options), Folder(spark, options.output))


def _run_month_end(spark: SparkSession, options: argparse.Namespace) -> None:
    """Write the month-end reports for all companies, or resume an interrupted run."""
    run_month_end(spark, _load_portfolio(spark, options), options.output, options.as_of)


def _run_roll_forward(spark: SparkSession, options: argparse.Namespace) -> None:
    """Update the rent roll snapshot in the output folder to the as-of date."""
    rent_roll = RentRoll(_load_portfolio(spark, options), options.as_of)
    changes_df = RentRollSnapshot(Folder(spark, options.output)).merge(rent_roll)
    log.info(
        "tenancies: %s", dict(sorted(changes_df.groupBy("change").count().collect()))
    )


def _run_intake(spark: SparkSession, options: argparse.Namespace) -> None:
    """Validate the source tables: write the basic rent roll, and row and orphan counts for each staging view."""
    output = Folder(spark, options.output)
    write_if_absent(
        stage_and_report(_load_portfolio(spark, options), options.as_of, output),
        output / "view_counts",
    )


def _run_company_store(spark: SparkSession, options: argparse.Namespace) -> None:
    """Publish the tables partitioned by company, so that a report with --store reads only that company's files."""
    CompanyStore(Folder(spark, options.output)).build(_load_portfolio(spark, options))


def _run_load_catalog(spark: SparkSession, options: argparse.Namespace) -> None:
    """Copy the tables into the output folder as bucketed catalog tables, for reports with --schema."""
    SourceSchema(spark, options.into).load(
        _load_portfolio(spark, options), Folder(spark, options.output), options.buckets
    )


def _run_publish_views(spark: SparkSession, options: argparse.Namespace) -> None:
    """Create or replace the 23 staging views in the catalog, for SQL users and for reports with --views."""
    ReportingSchema(spark, options.into).publish(
        SourceSchema(spark, options.schema, options.flat)
    )


def _run_feed_intake(spark: SparkSession, options: argparse.Namespace) -> None:
    """Ingest the accounting service's text feeds for reports with --feeds, and quarantine malformed lines."""
    store = FeedStore(Folder(spark, options.output))
    store.take_in(Folder(spark, options.delivery))
    for feed, outcome, line_count, _ in sorted(store.outcomes().collect()):
        log.info("%s: %d lines %s", feed, line_count, outcome)


def _run_pick_lists(spark: SparkSession, options: argparse.Namespace) -> None:
    """Write the available values for one company's report filters, given the current selections."""
    pick_lists_df = _build_report(spark, options).cascade(options.as_of)
    write_rows(
        pick_lists_df,
        Folder(spark, options.output) / "pick_lists",
        options.format,
        order=["list_name", "position"],
    )


def _run_stream(spark: SparkSession, options: argparse.Namespace) -> None:
    """Incrementally update a stored table as new files arrive in the export."""
    stream_class = _STREAMS[options.name]
    kwargs = _filter_kwargs(
        stream_class, as_of=options.as_of, files_per_batch=options.files_per_batch
    )
    stream_class(spark, options.export, options.output, **kwargs).start(
        options.every
    ).awaitTermination()


def _run_query(spark: SparkSession, options: argparse.Namespace) -> None:
    """Run a standard query over all companies and write its rows to <output>/result."""
    query = queries.get_query_registry()[options.name]
    kwargs = _filter_kwargs(
        query, calendar=ReportingCalendar(options.as_of), output=options.output
    )
    write_rows(
        query(spark, options.export, **kwargs),
        Folder(spark, options.output) / "result",
        options.format,
    )


def _filter_kwargs(func: Callable, **kwargs) -> dict:
    return {
        name: value
        for name, value in kwargs.items()
        if name in inspect.signature(func).parameters
    }


def _load_portfolio(spark: SparkSession, options: argparse.Namespace) -> Portfolio:
    source_schema = (
        SourceSchema(spark, options.schema, options.flat) if options.schema else None
    )
    if options.export:
        portfolio = (
            Portfolio.from_flat_files if options.flat else Portfolio.from_export
        )(spark, options.export)
    elif options.store:
        portfolio = CompanyStore(Folder(spark, options.store)).portfolio(
            options.company_id
        )
    else:
        portfolio = (
            ReportingSchema(spark, options.views).portfolio(source_schema)
            if options.views
            else source_schema.portfolio()
        )
    return (
        FeedStore(Folder(spark, options.feeds)).supplied_to(portfolio)
        if options.feeds
        else portfolio
    )


def _build_report(
    spark: SparkSession, options: argparse.Namespace
) -> Report | PickLists:
    def get_option_values(fields: Sequence[dataclasses.Field]) -> dict:
        return {field.name: getattr(options, field.name) for field in fields}

    portfolio = _load_portfolio(spark, options)
    scope = Scope(**get_option_values(dataclasses.fields(Scope)))
    return options.report_class(
        portfolio, scope=scope, **get_option_values(_parameters(options.report_class))
    )


def _parameters(report_class: type) -> list[dataclasses.Field]:
    base_field_names = {field.name for field in dataclasses.fields(Report)}
    return [
        field
        for field in dataclasses.fields(report_class)
        if field.name not in base_field_names
    ]


def _add_command(
    subparsers,
    name: str,
    job: Job,
    described_by: type | None = None,
    any_source: bool = True,
) -> argparse.ArgumentParser:
    parser = _add_base_command(subparsers, name, job, described_by)
    source_group = parser.add_mutually_exclusive_group(required=not any_source)
    source_group.add_argument("--export", metavar="FOLDER", help="where the tables are")
    if any_source:
        source_group.add_argument(
            "--store", metavar="FOLDER", help="or the output of company-store"
        )
        source_group.add_argument(
            "--schema", help="or the catalog schema with the tables"
        )
        parser.add_argument(
            "--views",
            metavar="SCHEMA",
            help="or the staging views; --schema adds the other tables",
        )
        parser.add_argument(
            "--flat",
            action="store_true",
            help="the source has the application's 23 flat tables",
        )
        parser.add_argument(
            "--feeds",
            metavar="FOLDER",
            help="the output of feed-intake, to replace the feeds",
        )
    _add_output_option(parser)
    return parser


def _add_base_command(
    subparsers, name: str, job: Job, described_by: type | None = None
) -> argparse.ArgumentParser:
    doc_source = described_by or job
    parser = subparsers.add_parser(
        name,
        help=_get_docstring_summary(doc_source),
        description=inspect.getdoc(doc_source),
    )
    parser.set_defaults(job=job)
    return parser


def _add_output_option(parser: argparse.ArgumentParser) -> None:
    parser.add_argument(
        "--output",
        required=True,
        metavar="FOLDER",
        help="where to write; nothing is overwritten",
    )


def _add_report_options(
    parser: argparse.ArgumentParser, report_class: type, needs_company: bool
) -> None:
    parser.set_defaults(report_class=report_class)
    parser.epilog = "A list that is left out filters nothing. A list without values matches nothing."
    parser.add_argument(
        "--company", dest="company_id", type=int, required=needs_company
    )
    for field in (*dataclasses.fields(Scope), *_parameters(report_class)):
        if field.name == "as_of":
            _add_as_of_option(parser)
        elif field.name != "company_id":
            required_or_default = (
                {"required": True}
                if field.default is dataclasses.MISSING
                else {"default": field.default}
            )
            parser.add_argument(
                f"--{field.name.replace('_', '-')}",
                **required_or_default,
                **_get_argparse_kwargs(field.type),
            )


def _get_argparse_kwargs(field_type: type) -> dict:
    if get_origin(field_type) is Literal:
        return {"choices": get_args(field_type)}
    return {
        date: {"type": date.fromisoformat, "metavar": "YYYY-MM-DD"},
        bool: {"action": argparse.BooleanOptionalAction},
        str: {},
        TextFilter: {"nargs": "*", "metavar": "VALUE"},
        FlagFilter: {"nargs": "*", "type": _parse_bool, "metavar": "true|false"},
    }[field_type]


def _add_as_of_option(parser: argparse.ArgumentParser) -> None:
    parser.add_argument(
        "--as-of",
        help="default: the date of the run being finished, or today",
        **_get_argparse_kwargs(date),
    )


def _add_format_option(parser: argparse.ArgumentParser) -> None:
    parser.add_argument(
        "--format", choices=("parquet", "orc", "json", "csv"), default="parquet"
    )


def _parse_bool(text: str) -> bool:
    if text.lower() not in ("true", "false"):
        raise argparse.ArgumentTypeError(f"expected true or false, not {text!r}")
    return text.lower() == "true"


def _get_docstring_summary(obj: Callable) -> str:
    return inspect.getdoc(obj).splitlines()[0]
