"""Command-line interface with one subcommand per schedulable job."""

import argparse
import logging
from collections.abc import Callable, Sequence
from datetime import date, datetime

from pyspark.sql import DataFrame

from barmart.operators.lookback import RESTATEMENT_DAYS, Lookback, LookbackMode
from barmart.plans.full import refresh_full, read_marts
from barmart.plans.incremental import refresh_incremental, refresh_range
from barmart.plans.reports import build_monthly_industry_report
from barmart.plans.revisions import read_bars_as_of, write_bar_versions
from barmart.plans.staging import bootstrap_staging, load_bar_lines
from barmart.quality.checks import ChecksFailedError
from barmart.quality.inspection import check_warehouse
from barmart.registry import discover_queries
from barmart.runtime import build_session
from barmart.schemas import SOURCE_SCHEMAS
from barmart.sources.catalog import Sources
from barmart.sources.stored import TableReader
from barmart.sources.warehouse import Warehouse
from barmart.streaming import bars, extracts

logger = logging.getLogger(__name__)

STREAM_JOBS = {
    job.name: job
    for job in (
        bars.WarehouseStream,
        bars.StagedBarsStream,
        bars.FeedChecksStream,
        bars.LatestMetricsStream,
        bars.SectorTurnoverStream,
        extracts.CompanyHistoryStream,
        extracts.SymbolStream,
    )
}


def main(argv: Sequence[str] | None = None) -> int:
    """Run one job and return its exit code, which is 1 if strict checks failed."""
    arguments = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(name)s: %(message)s")
    logging.getLogger("barmart").setLevel(logging.INFO)
    try:
        arguments.job(arguments)
    except ChecksFailedError as error:
        logger.error("%s; no table was changed", error)
        return 1
    return 0


def _run_rebuild(arguments: argparse.Namespace) -> None:
    """Validate the sources and rebuild the star schema."""
    refresh_full(
        *_open_sources_and_warehouse(arguments), arguments.run_time, arguments.strict
    )


def _load(arguments: argparse.Namespace) -> None:
    """Update the dimensions and merge new and restated bars into the fact table."""
    lookback = Lookback(arguments.mode, arguments.restate_days)
    refresh_incremental(
        *_open_sources_and_warehouse(arguments), arguments.run_time, lookback
    )


def _run_backfill(arguments: argparse.Namespace) -> None:
    """Backfill late-arriving bars for a past date range into the incremental fact table."""
    changed_facts = refresh_range(
        *_open_sources_and_warehouse(arguments),
        arguments.first,
        arguments.last,
        arguments.run_time,
    )
    logger.info("the backfill changed %d facts", changed_facts.count())


def _run_bootstrap(arguments: argparse.Namespace) -> None:
    """Create empty staging tables with the source schemas."""
    bootstrap_staging(*_open_sources_and_warehouse(arguments))


def _run_load_lines(arguments: argparse.Namespace) -> None:
    """Parse the vendor's text lines into the bar staging table."""
    sources, warehouse = _open_sources_and_warehouse(arguments)
    load_bar_lines(warehouse, sources["bar_lines"])


def _run_stream(arguments: argparse.Namespace) -> None:
    """Process the files that have landed since the last run."""
    job = STREAM_JOBS[arguments.name](*_open_sources_and_warehouse(arguments))
    job.run(arguments.landing, arguments.max_files_per_batch)


def _run_check(arguments: argparse.Namespace) -> None:
    """Run data quality checks on a full-refresh or incremental warehouse without reloading it."""
    for result in check_warehouse(_stored(arguments), arguments.strict):
        print(
            f"{result.table_name}.{result.column_name} {result.check_name}: {result.failures}"
        )


def _run_report(arguments: argparse.Namespace) -> None:
    """Report each industry's monthly coverage and trend from the stored marts."""
    _write_or_show(
        build_monthly_industry_report(read_marts(_stored(arguments))), arguments.output
    )


def _run_revisions(arguments: argparse.Namespace) -> None:
    """Write every version of each bar with its validity interval."""
    write_bar_versions(*_open_sources_and_warehouse(arguments))


def _run_as_known(arguments: argparse.Namespace) -> None:
    """Read a point-in-time snapshot of the bars from the stored versions."""
    _write_or_show(
        read_bars_as_of(_stored(arguments), arguments.time), arguments.output
    )


def _run_query(arguments: argparse.Namespace) -> None:
    """Run a predefined query and write or show its result."""
    result = discover_queries()[arguments.name](
        build_session("barmart"), arguments.folder
    )
    _write_or_show(result, arguments.output)


def _list_queries(arguments: argparse.Namespace) -> None:
    """List the predefined queries and their descriptions."""
    for name, query in discover_queries().items():
        print(f"{name:32}{query.__doc__}")


def _write_or_show(df: DataFrame, output: str | None) -> None:
    if output:
        df.write.mode("errorifexists").parquet(output)
    else:
        df.show()


def _stored(arguments: argparse.Namespace) -> TableReader:
    return TableReader(build_session("barmart"), arguments.location)


def _open_sources_and_warehouse(
    arguments: argparse.Namespace,
) -> tuple[Sources, Warehouse]:
    spark = build_session("barmart")
    sources = (
        Sources.in_folder(spark, arguments.folder)
        if arguments.folder
        else Sources(spark, {})
    )
    sources = sources.replacing(**dict(arguments.source))
    warehouse = Warehouse(spark, arguments.namespace, arguments.location)
    return sources.caught_up() if arguments.caught_up else sources, warehouse


def _parse_source_arg(text: str) -> tuple[str, str]:
    name, _, location = text.partition("=")
    if name not in SOURCE_SCHEMAS or not location:
        raise argparse.ArgumentTypeError(
            f"expected NAME=LOCATION, NAME in {list(SOURCE_SCHEMAS)}"
        )
    return name, location


def _build_location_parser() -> argparse.ArgumentParser:
    """Build the parent parser for the source and warehouse location options."""
    parser = argparse.ArgumentParser(add_help=False)
    parser.add_argument(
        "--folder", help="folder that holds <source>.parquet for each source"
    )
    parser.add_argument(
        "--source",
        type=_parse_source_arg,
        action="append",
        default=[],
        metavar="NAME=LOCATION",
        help="path or catalog table of one source; repeat as needed",
    )
    parser.add_argument(
        "--caught-up",
        action="store_true",
        help="add the feed to the history, and use the latest extracts as listings and profiles",
    )
    parser.add_argument(
        "--namespace", required=True, help="catalog namespace of the tables"
    )
    parser.add_argument(
        "--location", help="folder of the tables; by default the catalog's"
    )
    return parser


def _build_parser() -> argparse.ArgumentParser:
    location_parser = _build_location_parser()
    run_time_parser = argparse.ArgumentParser(add_help=False, parents=[location_parser])
    run_time_parser.add_argument(
        "--run-time",
        type=datetime.fromisoformat,
        help="UTC time that stamps the run, by default now; give a retry the same one",
    )

    reader_parser = argparse.ArgumentParser(add_help=False)
    reader_parser.add_argument(
        "--location", required=True, help="folder of the stored tables"
    )
    output_parser = argparse.ArgumentParser(add_help=False)
    output_parser.add_argument(
        "--output", help="new folder for the result; without it, rows are shown"
    )

    parser = argparse.ArgumentParser(
        prog="barmart", description="A warehouse of stock prices."
    )
    subparsers = parser.add_subparsers(required=True, metavar="COMMAND")

    def add_command(name: str, job: Callable, *parents: argparse.ArgumentParser):
        subparser = subparsers.add_parser(name, parents=parents, help=job.__doc__)
        subparser.set_defaults(job=job)
        return subparser

    rebuild = add_command("rebuild", _run_rebuild, run_time_parser)
    rebuild.add_argument(
        "--strict", action="store_true", help="publish only if all checks pass"
    )

    load = add_command("load", _load, run_time_parser)
    load.add_argument(
        "--mode",
        type=LookbackMode,
        choices=list(LookbackMode),
        default=LookbackMode.ROWS,
    )
    load.add_argument("--restate-days", type=int, default=RESTATEMENT_DAYS)

    backfill = add_command("backfill", _run_backfill, run_time_parser)
    backfill.add_argument("--first", type=date.fromisoformat, required=True)
    backfill.add_argument("--last", type=date.fromisoformat, required=True)

    add_command("bootstrap", _run_bootstrap, location_parser)
    add_command("load-lines", _run_load_lines, location_parser)

    stream = add_command("stream", _run_stream, location_parser)
    stream.add_argument("name", choices=STREAM_JOBS)
    stream.add_argument(
        "--landing", required=True, help="folder in which Parquet files arrive"
    )
    stream.add_argument("--max-files-per-batch", type=int)

    check = add_command("check", _run_check, reader_parser)
    check.add_argument(
        "--strict",
        action=argparse.BooleanOptionalAction,
        default=True,
        help="fail if any check does, or else list all results",
    )

    add_command("report", _run_report, reader_parser, output_parser)
    add_command("revisions", _run_revisions, location_parser)
    as_known = add_command("as-known", _run_as_known, reader_parser, output_parser)
    as_known.add_argument(
        "--time", type=datetime.fromisoformat, required=True, help="UTC time"
    )

    add_command("queries", _list_queries)

    query = add_command("query", _run_query, output_parser)
    query.add_argument("name", choices=discover_queries(), metavar="NAME")
    query.add_argument("--folder", required=True, help="folder of the source tables")
    return parser
