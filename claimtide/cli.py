"""Run the loads, document jobs, streams and reports of a health-claims exchange."""

from __future__ import annotations

import inspect
import json
import logging
from argparse import ArgumentParser, ArgumentTypeError, Namespace
from collections.abc import Callable, Mapping, Sequence
from datetime import date, datetime, timedelta

from pyspark.sql import SparkSession

from claimtide import files
from claimtide.catalog import CATALOG
from claimtide.documents.current_prescriptions import (
    current_erx_store,
    update_erx_documents,
)
from claimtide.documents.current_prior_requests import (
    current_prior_store,
    update_prior_documents,
)
from claimtide.documents.prescriptions import erx_store, refresh_from_profile
from claimtide.documents.prior_requests import prior_store
from claimtide.documents.publish import publish_current_documents, publish_documents
from claimtide.plans.configured import (
    build_loads_report,
    read_configuration,
    run_configured_loads,
)
from claimtide.plans.cycle import JOBS, run_cycle
from claimtide.plans.layout import Layout
from claimtide.plans.load import Location
from claimtide.plans.master_data import load_master_data
from claimtide.plans.report_archive import ReportArchive
from claimtide.plans.static_dimensions import load_static_dimensions
from claimtide.plans.whole_reload import reload_reference_tables
from claimtide.runtime import build_session, scratch_scope
from claimtide.sources.jdbc import Database, DatabaseTables, SourceQuery
from claimtide.sources.tables import Tables, catalog_tables, open_tables
from claimtide.stores.search_index import BulkEndpoint, BulkFolder, SearchIndex
from claimtide.streaming.aggregates import follow_clinicians, follow_hourly_requests
from claimtide.streaming.answer_match import close_answers, follow_answers
from claimtide.streaming.best_source import BestSourceStore, follow_report_lines
from claimtide.streaming.denial_streaks import follow_denials
from claimtide.streaming.documents import follow_decisions, follow_prior_requests
from claimtide.streaming.runner import Landing, StreamState

_DOCUMENT_STREAMS = {"erx_docs": follow_decisions, "prior_docs": follow_prior_requests}
_OTHER_STREAMS = {
    "clinicians": follow_clinicians,
    "best_source_lines": follow_report_lines,
    "hourly_requests": follow_hourly_requests,
    "denial_streaks": follow_denials,
    "answer_match": follow_answers,
}


def main(argv: Sequence[str] | None = None) -> int:
    """Run a CLI command and return its exit status."""
    options = _build_parser().parse_args(argv)
    if options.command == "list":
        for name, job in CATALOG.items():
            print(name.ljust(30), inspect.getdoc(job).splitlines()[0].replace("``", ""))
        return 0
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("claimtide").setLevel(logging.INFO)
    spark = build_session(f"claimtide {options.command}", dict(options.conf))
    with scratch_scope(spark):
        return options.run(spark, options) or 0


def _cycle(spark: SparkSession, options: Namespace) -> None:
    """Run all scheduled jobs once, or only those selected with --job."""
    run_cycle(
        _load_source_tables(spark, options),
        Layout.under(options.state),
        options.job or tuple(JOBS),
    )


def _reload(spark: SparkSession, options: Namespace) -> None:
    """Fully reload the dimension and master profiles to capture deletes and untracked updates."""
    for job in (load_static_dimensions, load_master_data):
        job(
            _load_source_tables(spark, options), Layout.under(options.state), whole=True
        )


def _account(spark: SparkSession, options: Namespace) -> None:
    """Fully reload providers, drugs and lookups, and write the row-level changes."""
    changes = reload_reference_tables(
        _load_source_tables(spark, options), Layout.under(options.state)
    )
    changes.where("change <> 'unchanged'").write.parquet(options.output)


def _refresh(spark: SparkSession, options: Namespace) -> None:
    """Propagate changes in the stored clinician profile to the prescription documents."""
    changes = refresh_from_profile(
        _load_source_tables(spark, options), Layout.under(options.state)
    )
    changes.groupBy("action").count().show()


def _update_erx(spark: SparkSession, options: Namespace) -> None:
    """Update the current prescription document store, including late-arriving rows."""
    update_erx_documents(
        _load_source_tables(spark, options), Layout.under(options.state)
    )


def _update_prior(spark: SparkSession, options: Namespace) -> None:
    """Update the current prior-request document store, including late-arriving rows."""
    update_prior_documents(
        _load_source_tables(spark, options), Layout.under(options.state)
    )


def _archive(spark: SparkSession, options: Namespace) -> None:
    """Create the monthly archive of report lines, or backfill the specified months."""
    archive = ReportArchive(spark, options.folder)
    report_lines = _load_source_tables(spark, options).report_lines
    if options.month:
        archive.backfill(report_lines, options.month)
        print(*archive.obsolete_folders(), sep="\n")
    else:
        archive.first_load(report_lines)


def _load(spark: SparkSession, options: Namespace) -> int:
    """Run the loads defined in a configuration file. Exit with status 1 if any is rejected."""
    load_configs = read_configuration(spark, options.configuration, options.state)
    database_configs = (
        json.loads(files.read_text(spark, options.databases))
        if options.databases
        else {}
    )
    databases = {
        name: _opened(spark, **settings) for name, settings in database_configs.items()
    }
    if any(config.database is None for config in load_configs):
        databases[None] = _load_source_tables(spark, options)
    outcomes = run_configured_loads(
        spark, databases, load_configs, _create_search_index(spark, options)
    )
    if options.report:
        build_loads_report(spark, databases, outcomes).show(
            len(load_configs), truncate=False
        )
    return 0 if all(outcome.run for outcome in outcomes) else 1


def _publish(spark: SparkSession, options: Namespace) -> None:
    """Publish documents written since the last publish to a search index."""
    if (index := _create_search_index(spark, options)) is None:
        raise SystemExit("name the search index with --endpoint or --bulk-folder")
    publish = publish_current_documents if options.current else publish_documents
    publish_results = publish(spark, Layout.under(options.state), index)
    publish_results.groupBy("index_name", "action").count().show(truncate=False)


def _compact(spark: SparkSession, options: Namespace) -> None:
    """Compact the document stores and list the obsolete folders."""
    if options.best_source_lines:
        stores = [BestSourceStore(spark, StreamState(options.state).data)]
    else:
        store_factories = prior_store, current_prior_store, erx_store, current_erx_store
        stores = [
            open_store(spark, Layout.under(options.state))
            for open_store in store_factories
        ]
    for store in stores:
        if store.exists():
            store.compact()
            print(*store.obsolete_folders(), sep="\n")


def _follow(spark: SparkSession, options: Namespace) -> None:
    """Run a streaming job over the files in its landing zones."""
    if len(options.landing) != (2 if options.stream == "answer_match" else 1):
        raise SystemExit(
            "answer_match takes two landing folders, requests first; the others one"
        )
    landing_zones = map(Landing, options.landing)
    trigger_interval = timedelta(seconds=options.every) if options.every else None
    state = StreamState(options.state, trigger_interval, options.partitions)
    if options.close:
        if options.stream != "answer_match":
            raise SystemExit(
                "only answer_match has anything to report when its feeds end"
            )
        close_answers(spark, *landing_zones, state)
    elif options.stream in _DOCUMENT_STREAMS:
        _DOCUMENT_STREAMS[options.stream](
            _load_source_tables(spark, options), *landing_zones, state
        )
    else:
        _OTHER_STREAMS[options.stream](spark, *landing_zones, state)


def _report(spark: SparkSession, options: Namespace) -> None:
    """Run a report, check or model and write its result to a new folder."""
    job = CATALOG[options.name]
    parameters = {
        name: _parse_job_parameter(job, name, text) for name, text in options.set
    }
    job(spark, _load_source_tables(spark, options), **parameters).write.save(
        options.output, options.format
    )


def _parse_job_parameter(job: Callable, name: str, text: str) -> object:
    """Parse ``text`` into the job parameter's type, inferred from its default or annotation."""
    parameter = inspect.signature(job).parameters.get(name)
    if parameter is None or parameter.default is parameter.empty:
        raise SystemExit(f"{job.__name__} has no parameter {name}")
    match parameter.default:
        case date():
            return (
                datetime.fromisoformat(text)
                if ":" in text
                else date.fromisoformat(text)
            )
        case timedelta():
            return timedelta(seconds=float(text))
        case int() | float():
            return type(parameter.default)(text)
    for location_type in (Layout, Location):
        if parameter.annotation.startswith(location_type.__name__):
            return location_type.under(text)
    if parameter.annotation.startswith("SearchIndex"):
        return BulkFolder(text)
    return (
        text.split(",")
        if parameter.annotation.startswith(("Sequence", "Collection"))
        else text
    )


def _load_source_tables(spark: SparkSession, options: Namespace) -> Tables:
    if options.database:
        return _opened(spark, **json.loads(files.read_text(spark, options.database)))
    if options.source or options.namespace:
        return _opened(spark, options.source, options.namespace, dict(options.table))
    raise SystemExit("name the source tables with --source, --namespace or --database")


def _opened(
    spark: SparkSession,
    folder: str | None = None,
    namespace: str | None = None,
    elsewhere: Mapping[str, str] | None = None,
    queries: Mapping[str, dict] | None = None,
    **connection_options,
) -> Tables:
    """Open source tables from a folder, catalog database or JDBC, in that order of precedence."""
    if folder:
        return open_tables(spark, folder)
    if namespace:
        return catalog_tables(spark, namespace, elsewhere)
    queries_by_table = {
        name: SourceQuery(**query) for name, query in (queries or {}).items()
    }
    return DatabaseTables(spark, Database(**connection_options), queries_by_table)


def _create_search_index(spark: SparkSession, options: Namespace) -> SearchIndex | None:
    if options.endpoint:
        return BulkEndpoint(**json.loads(files.read_text(spark, options.endpoint)))
    return BulkFolder(options.bulk_folder) if options.bulk_folder else None


def _setting(text: str) -> tuple[str, str]:
    name, separator, value = text.partition("=")
    if not separator:
        raise ArgumentTypeError(f"{text} is not NAME=VALUE")
    return name, value


def _build_parser() -> ArgumentParser:
    setting_kwargs = {
        "action": "append",
        "default": [],
        "type": _setting,
        "metavar": "NAME=VALUE",
    }
    state_parser, source_parser, index_parser = (
        ArgumentParser(add_help=False) for _ in range(3)
    )
    state_parser.add_argument(
        "--state", required=True, help="folder of outputs and saved progress"
    )
    source_group = source_parser.add_mutually_exclusive_group()
    source_group.add_argument(
        "--source", help="folder with one <table>.parquet per source table"
    )
    source_group.add_argument(
        "--namespace", help="catalog database that holds the source tables"
    )
    source_group.add_argument(
        "--database", help="JSON file with a JDBC url, options and queries"
    )
    source_parser.add_argument(
        "--table",
        help="qualified name of a table outside --namespace",
        **setting_kwargs,
    )
    index_group = index_parser.add_mutually_exclusive_group()
    index_group.add_argument(
        "--endpoint", help="JSON file with the index's url and headers"
    )
    index_group.add_argument("--bulk-folder", help="folder to write bulk files to")

    parser = ArgumentParser(prog="claimtide", description=__doc__)
    parser.add_argument("--conf", help="a Spark setting", **setting_kwargs)
    subparsers = parser.add_subparsers(dest="command", required=True)
    subparsers.add_parser("list", help="List the reports, checks and models.")

    def add_command(
        name: str, handler: Callable, *parents: ArgumentParser
    ) -> ArgumentParser:
        subparser = subparsers.add_parser(name, help=handler.__doc__, parents=parents)
        subparser.set_defaults(run=handler)
        return subparser

    add_command("cycle", _cycle, source_parser, state_parser).add_argument(
        "--job", action="append", choices=JOBS
    )
    add_command("reload", _reload, source_parser, state_parser)
    add_command("refresh-clinicians", _refresh, source_parser, state_parser)
    add_command("update-erx-docs", _update_erx, source_parser, state_parser)
    add_command("update-prior-docs", _update_prior, source_parser, state_parser)

    publish_parser = add_command("publish", _publish, state_parser, index_parser)
    publish_parser.add_argument(
        "--current", action="store_true", help="the stores of the update commands"
    )

    audit_parser = add_command("account", _account, source_parser, state_parser)
    audit_parser.add_argument(
        "--output", required=True, help="new folder for the changed rows"
    )

    archive_parser = add_command("archive", _archive, source_parser)
    archive_parser.add_argument("folder", help="folder of the archive")
    archive_parser.add_argument(
        "--month", action="append", metavar="YYYY-MM", help="a month to reload"
    )

    compact_parser = add_command("compact", _compact, state_parser)
    compact_parser.add_argument(
        "--best-source-lines", action="store_true", help="that stream's store"
    )

    load_parser = add_command("load", _load, source_parser, state_parser, index_parser)
    load_parser.add_argument("configuration", help="JSON file of loads")
    load_parser.add_argument(
        "--databases", help="JSON file with the address of each named database"
    )
    load_parser.add_argument(
        "--report", action="store_true", help="count every source and output"
    )

    stream_parser = add_command("follow", _follow, source_parser, state_parser)
    stream_parser.add_argument("stream", choices=_DOCUMENT_STREAMS | _OTHER_STREAMS)
    stream_parser.add_argument(
        "landing", nargs="+", help="folder into which Parquet files are delivered"
    )
    stream_parser.add_argument(
        "--every", type=float, help="keep polling at this interval, in seconds"
    )
    stream_parser.add_argument(
        "--partitions", type=int, help="state partitions; fixed at the first start"
    )
    stream_parser.add_argument(
        "--close", action="store_true", help="the feeds have ended for good"
    )

    report_parser = add_command("report", _report, source_parser)
    report_parser.add_argument(
        "name", choices=CATALOG, metavar="name", help="see the list command"
    )
    report_parser.add_argument(
        "--output", required=True, help="new folder for the result"
    )
    report_parser.add_argument(
        "--format", default="parquet", help="a format that Spark can write"
    )
    report_parser.add_argument(
        "--set", help="a parameter; lengths of time are in seconds", **setting_kwargs
    )
    return parser
