"""Command-line interface for publishing reports, inspecting published tables and running predefined queries."""

import argparse
import inspect
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quayside.operators.cleaning import DuplicateHeaderError
from quayside.operators.frames import cast_decimals_to_double
from quayside.plans import compaction, consolidation, releases, report, review
from quayside.plans.lookup_upkeep import CLASSIFIED_LINES
from quayside.plans.publishing import (
    describe_report,
    sort_report_table,
    register_views,
    write_report,
)
from quayside.plans.reconciliation import reconcile_report
from quayside.queries import inputs
from quayside.queries.catalogue import get_all_queries
from quayside.session import build_session
from quayside.sources.store import NoSuchTableError, Store
from quayside.sources.tables import FORMATS, SOURCE_FORMATS


def _create_session(args: argparse.Namespace) -> SparkSession:
    return build_session(args.master)


def _show_rows(df: DataFrame, limit: int) -> None:
    df.show(limit, truncate=60)


def _cmd_report(args: argparse.Namespace) -> int:
    spark = _create_session(args)
    paths = (args.source, args.lookup, args.output)
    options = {"fmt": args.format, "date_formats": args.date_format}
    match args.source_kind:
        case "workbooks":
            store = report.workbook_report(spark, *paths, **options)
        case "csv-files":
            store = report.csv_report(spark, *paths, **options)
        case table_format:
            store = report.import_report(spark, *paths, table_format, **options)
    if args.database:
        register_views(store, args.database)
    for table in describe_report(store).collect():
        print(
            f"{table.table_name:<24}{table.row_count:>12,} rows  {store.location(table.table_name)}"
        )
    return 0


def _cmd_release(args: argparse.Namespace) -> int:
    spark = _create_session(args)
    if args.corrections:
        _show_rows(
            releases.release_corrected(
                spark, args.source, args.corrections, args.lookup, args.output
            ),
            args.rows,
        )
    else:
        releases.release_as_received(spark, args.source, args.lookup, args.output)
    return 0


def _cmd_consolidate(args: argparse.Namespace) -> int:
    sources = (args.source, args.corrections, args.workbooks, args.csv_files)
    store = consolidation.consolidated_shipments(
        _create_session(args), *sources, args.lookup, args.output
    )
    _show_rows(
        cast_decimals_to_double(store.read(consolidation.ROW_ACCOUNT)).orderBy(
            "channel", "fate", "year_label"
        ),
        args.rows,
    )
    return 0


def _cmd_review(args: argparse.Namespace) -> int:
    review_df = review.review_stored_year(
        Store(_create_session(args), args.output), args.year
    )
    _show_rows(
        cast_decimals_to_double(
            review_df.orderBy(F.desc("GrandTotal_INR"), "dimension", "item")
        ),
        args.rows,
    )
    return 0


def _cmd_compact(args: argparse.Namespace) -> int:
    for stats in sorted(
        compaction.compact(
            Store(_create_session(args), args.output), args.table
        ).collect()
    ):
        print(
            f"{stats.Year}{stats.files_before:>10,} ->{stats.files_after:>8,} files{stats.bytes_after:>20,} bytes"
        )
    return 0


def _cmd_reconcile(args: argparse.Namespace) -> int:
    store = Store(_create_session(args), args.output)
    checks = reconcile_report(store.read("cleaned_shipments"), store).collect()
    for check in checks:
        status = (
            "balanced"
            if check.balanced
            else f"NOT BALANCED: the lines come to {check.cleaned_total}"
        )
        print(
            f"{check.table_name:<24}{check.measure:<12}{check.summary_total + check.left_out:>24,.2f}  {status}"
        )
    return 0 if all(check.balanced for check in checks) else 1


def _cmd_show(args: argparse.Namespace) -> int:
    _show_rows(
        sort_report_table(
            Store(_create_session(args), args.output).read(args.table), args.table
        ),
        args.rows,
    )
    return 0


def _cmd_locate(args: argparse.Namespace) -> int:
    print(Store(_create_session(args), args.output).location(args.table))
    return 0


def _cmd_superseded(args: argparse.Namespace) -> int:
    for folder in Store(_create_session(args), args.output).superseded_folders():
        print(folder)
    return 0


def _cmd_prepare(args: argparse.Namespace) -> int:
    inputs.prepare_inputs(_create_session(args), args.data_dir, args.prepared_dir)
    return 0


def _cmd_query(args: argparse.Namespace) -> int:
    result_df = get_all_queries()[args.name](_create_session(args), args.data_dir)
    if args.output:
        print(
            write_report({args.name: result_df}, args.output, args.format).location(
                args.name
            )
        )
    else:
        _show_rows(sort_report_table(result_df, args.name), args.rows)
    return 0


def _cmd_list(_: argparse.Namespace) -> int:
    for name, query in get_all_queries().items():
        print(f"{name:<28}{inspect.getdoc(query).splitlines()[0]}")
    return 0


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="quayside", description="Import-shipment analytics on Apache Spark."
    )
    parser.add_argument(
        "--master",
        help="the Spark master; by default that of spark-submit, or else local",
    )
    subparsers = parser.add_subparsers(required=True, metavar="command")

    command = subparsers.add_parser(
        "report", help="clean raw shipments and publish the report tables"
    )
    command.add_argument("source", help="the raw shipments")
    command.add_argument("output", help="the folder to publish to")
    command.add_argument(
        "--source-kind",
        choices=[*SOURCE_FORMATS, "workbooks", "csv-files"],
        default="parquet",
        help="one table (parquet, csv, csv-lines), or a folder of files with their own headers (workbooks, csv-files)",
    )
    command.add_argument(
        "--lookup",
        help="a Parquet list of commodity codes; by default five starter entries",
    )
    command.add_argument(
        "--format", choices=FORMATS, default="parquet", help="the format to publish in"
    )
    command.add_argument(
        "--date-format",
        action="append",
        default=[],
        help="a further date pattern, such as d/M/yyyy",
    )
    command.add_argument(
        "--database",
        help="keep a view of each Parquet table in this database of the catalog",
    )
    command.set_defaults(run=_cmd_report)

    command = subparsers.add_parser(
        "release", help="publish the report with each table at a fixed path"
    )
    command.add_argument("source", help="the raw shipments, as Parquet")
    command.add_argument("output", help="the folder that holds the tables")
    command.add_argument(
        "--lookup",
        help="a Parquet list of commodity codes; by default five starter entries",
    )
    command.add_argument(
        "--corrections",
        help="follow an earlier release with these corrections, and print changes",
    )
    command.add_argument("--rows", type=int, default=30)
    command.set_defaults(run=_cmd_release)

    command = subparsers.add_parser(
        "consolidate",
        help="make one cleaned table of a table, workbooks and CSV exports",
    )
    for source in ("source", "corrections", "workbooks", "csv_files"):
        command.add_argument(source)
    command.add_argument("output", help="the folder to publish to")
    command.add_argument(
        "--lookup",
        help="a Parquet list of commodity codes; by default five starter entries",
    )
    command.add_argument("--rows", type=int, default=200)
    command.set_defaults(run=_cmd_consolidate)

    command = subparsers.add_parser(
        "review", help="compare a year of a stored cleaned table with the year before"
    )
    command.add_argument(
        "output", help="the folder that the cleaned table was published to"
    )
    command.add_argument("--year", type=int, help="by default the latest")
    command.add_argument("--rows", type=int, default=30)
    command.set_defaults(run=_cmd_review)

    command = subparsers.add_parser(
        "compact",
        help="merge the small files of a table of lines that is stored by year",
    )
    command.add_argument("output", help="the folder that the lines were loaded into")
    command.add_argument("--table", default=CLASSIFIED_LINES)
    command.set_defaults(run=_cmd_compact)

    command = subparsers.add_parser(
        "reconcile", help="check that a published report adds up; exit with 1 if not"
    )
    command.add_argument("output", help="the folder that the report was published to")
    command.set_defaults(run=_cmd_reconcile)

    command = subparsers.add_parser(
        "show", help="print the first rows of a published table"
    )
    command.add_argument("output", help="the folder that the table was published to")
    command.add_argument("table")
    command.add_argument("--rows", type=int, default=30)
    command.set_defaults(run=_cmd_show)

    command = subparsers.add_parser(
        "locate", help="print where the current version of a published table lies"
    )
    command.add_argument("output", help="the folder that the table was published to")
    command.add_argument("table")
    command.set_defaults(run=_cmd_locate)

    command = subparsers.add_parser(
        "superseded", help="list the folders of earlier runs, which can be cleared away"
    )
    command.add_argument("output", help="the folder that was published to")
    command.set_defaults(run=_cmd_superseded)

    command = subparsers.add_parser(
        "prepare", help="clean the lines once, into a data folder for many queries"
    )
    command.add_argument("data_dir", help="the folder that holds the input tables")
    command.add_argument("prepared_dir", help="the new folder")
    command.set_defaults(run=_cmd_prepare)

    command = subparsers.add_parser(
        "query", help="run a ready-made query over a data folder"
    )
    command.add_argument("name", choices=get_all_queries(), metavar="name")
    command.add_argument("data_dir", help="the folder that holds the input tables")
    command.add_argument(
        "--output",
        help="publish the whole result here instead of printing its first rows",
    )
    command.add_argument(
        "--format", choices=FORMATS, default="parquet", help="the format to publish in"
    )
    command.add_argument("--rows", type=int, default=30)
    command.set_defaults(run=_cmd_query)

    subparsers.add_parser("list", help="list the ready-made queries").set_defaults(
        run=_cmd_list
    )
    return parser


def main(argv: Sequence[str] | None = None) -> int:
    """Run one command and return its exit status."""
    parser = _build_parser()
    args = parser.parse_args(argv)
    if getattr(args, "database", None) and args.format != "parquet":
        parser.error("--database needs --format parquet")
    try:
        return args.run(args)
    except (
        FileExistsError,
        FileNotFoundError,
        DuplicateHeaderError,
        NoSuchTableError,
    ) as error:
        parser.exit(2, f"{parser.prog}: {error}\n")
