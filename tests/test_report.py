import re

import pyarrow.parquet as pq
import pytest

from quayside import cli
from quayside.operators.frames import cast_decimals_to_double
from quayside.plans import report
from quayside.plans.publishing import write_report
from quayside.plans.reconciliation import reconcile_report
from quayside.queries import inputs
from quayside.queries.catalogue import get_all_queries
from quayside.schema import CLEANED_COLUMNS
from quayside.sources.store import Store
from quayside.sources.tables import read_shipments
from tests.helpers import make_arrow_table, assert_same_rows, make_line, rows
from tests.workbook_builder import make_formatted_cell, workbook

QUERY_TABLES = [
    *(
        "raw_snapshot",
        "cleaned_shipments",
        "year_summary",
        "hsn_summary",
        "hsn_top_with_others",
        "hsn_top_share",
    ),
    *(
        "model_summary",
        "top_models_latest_year",
        "supplier_summary",
        "active_suppliers",
        "top_supplier_trend",
    ),
    "run_notes",
]
REPORT_TABLES = {*QUERY_TABLES, "lookup"}


@pytest.fixture(scope="module")
def published(spark, small_dir, tmp_path_factory):
    source_path = inputs.path(small_dir, "shipments")
    lookup_path = inputs.path(small_dir, "hsn_lookup")
    return report.import_report(
        spark, source_path, lookup_path, str(tmp_path_factory.mktemp("report"))
    )


def test_published_tables_match_corresponding_queries(spark, small_dir, published):
    assert set(published.tables) == REPORT_TABLES
    for name in QUERY_TABLES:
        expected_df = get_all_queries()[name](spark, small_dir)
        assert published.read(name).dtypes == expected_df.dtypes
        assert_same_rows(rows(published.read(name)), rows(expected_df))
    assert all("/Year=" in folder for folder in published.folders("cleaned_shipments"))


def test_summaries_are_globally_sorted_across_files(
    like_a_cluster, published, tmp_path
):
    sort_keys = {
        "year_summary": lambda row: row["Year"],
        "hsn_summary": lambda row: row["Rank"],
        "model_summary": lambda row: (
            row["Year"],
            -row["GrandTotal_INR"],
            row["PARSED_MODEL"],
        ),
        "supplier_summary": lambda row: (
            row["Year"],
            -row["GrandTotal_INR"],
            row["SUPPLIER_IEC"],
        ),
    }
    store = write_report(
        {name: published.read(name).repartition(5) for name in sort_keys}, str(tmp_path)
    )
    for name, sort_key in sort_keys.items():
        stored_rows = pq.read_table(store.location(name)).to_pylist()
        assert stored_rows == sorted(stored_rows, key=sort_key)


def test_rerun_overwrites_report_only_on_success(spark, published, tmp_path):
    lines_df = published.read("cleaned_shipments")
    years_df = published.read("year_summary")
    write_report(
        {"cleaned_shipments": lines_df, "year_summary": years_df}, str(tmp_path)
    )
    subset_df = lines_df.filter("Year = 2020")
    failing_df = years_df.filter("raise_error('lost') IS NULL")
    with pytest.raises(Exception, match="lost"):
        write_report(
            {"cleaned_shipments": subset_df, "year_summary": failing_df}, str(tmp_path)
        )
    assert (
        Store(spark, str(tmp_path)).read("cleaned_shipments").count()
        == lines_df.count()
    )
    store = write_report(
        {"cleaned_shipments": subset_df, "year_summary": years_df}, str(tmp_path)
    )
    assert [store.read(name).count() for name in store.tables] == [
        subset_df.count(),
        years_df.count(),
    ]


def test_empty_cleaned_table_exposes_schema_to_external_readers(published, tmp_path):
    empty_df = published.read("cleaned_shipments").filter("line_id IS NULL")
    store = write_report({"cleaned_shipments": empty_df}, str(tmp_path))
    assert pq.read_table(store.location("cleaned_shipments")).column_names == [
        "line_id",
        *CLEANED_COLUMNS,
    ]


def test_reconciliation_detects_missing_year_in_summary(published, tmp_path):
    tables = {name: published.read(name) for name in published.tables}
    store = write_report(
        {**tables, "model_summary": tables["model_summary"].filter("Year <> 2020")},
        str(tmp_path),
    )
    checks_df = cast_decimals_to_double(
        reconcile_report(store.read("cleaned_shipments"), store)
    )
    assert (
        rows(checks_df.filter("NOT balanced"), "table_name") == [("model_summary",)] * 3
    )
    assert cli.main(["reconcile", store.path]) == 1
    assert cli.main(["reconcile", published.path]) == 0


@pytest.mark.parametrize(
    "job", [report.import_report, report.workbook_report, report.csv_report]
)
def test_missing_input_fails_before_anything_is_written(spark, tmp_path, job):
    with pytest.raises(FileNotFoundError, match="absent"):
        job(spark, str(tmp_path / "absent"), None, str(tmp_path / "out"))
    assert not list(tmp_path.iterdir())


def test_report_from_workbook_folder(spark, tmp_path):
    inbox = tmp_path / "inbox"
    inbox.mkdir()
    (inbox / "a.xlsx").write_bytes(
        workbook(
            [
                ["Date", "Total Value INR", "Note"],
                [make_formatted_cell(44259, 14), 100, "seal"],
            ]
        )
    )
    (inbox / "b.xlsx").write_bytes(
        workbook([["total value inr", " DATE"], ["150", "3/4/2022"], ["9", "never"]])
    )
    (inbox / "c.xlsx").write_bytes(b"")
    write_report({"malformed_records": spark.range(1)}, str(tmp_path / "out"))
    store = report.workbook_report(spark, str(inbox), None, str(tmp_path / "out"))
    assert set(store.tables) == REPORT_TABLES | {"rejected_files"}
    assert rows(store.read("year_summary")) == [
        (2021, 100, 0, 100, 0, None),
        (2022, 150, 0, 150, 0, 0.5),
    ]
    assert rows(store.read("rejected_files"), "file_name") == [("c.xlsx",)]
    assert rows(store.read("run_notes"), "source_name") == [("inbox",)]
    assert rows(store.read("raw_snapshot").select("extra_cells.NOTE").dropna()) == [
        ("seal",)
    ]
    assert store.read("cleaned_shipments").columns == [
        "file_id",
        "row_no",
        *CLEANED_COLUMNS,
    ]


def test_cli_report_with_csv_input_and_output(spark, tmp_path, capsys):
    (tmp_path / "inbox").mkdir()
    csv_text = (
        'HS,Date,Goods Description,Duty Paid INR\n0071,3/4/2021,"é ""x"",\ny",5\n1\n'
    )
    (tmp_path / "inbox" / "a.csv").write_text(csv_text)
    output_dir = str(tmp_path / "out")
    assert (
        cli.main(
            [
                "report",
                str(tmp_path / "inbox"),
                output_dir,
                "--source-kind",
                "csv-files",
                "--format",
                "csv",
            ]
        )
        == 0
    )
    store = Store(spark, output_dir)
    assert set(store.tables) == REPORT_TABLES | {"rejected_files", "malformed_records"}
    assert rows(store.read("hsn_top_with_others")) == [
        ("0071", "Unknown HSN", 0, 5, 5, 0, 1, 1)
    ]
    assert rows(store.read("cleaned_shipments"), "GOODS_DESCRIPTION", "Year") == [
        ('é "x",\ny', 2021)
    ]
    assert store.location("year_summary") in capsys.readouterr().out
    assert cli.main(["show", output_dir, "malformed_records"]) == 0
    assert "expected 4 fields, found 1" in capsys.readouterr().out


def test_rerun_updates_views_and_table_locations(spark, tmp_path, capsys):
    output_dir = str(tmp_path / "out")
    for run_index, value in enumerate((100, 250)):
        source_path = str(tmp_path / f"{run_index}.parquet")
        pq.write_table(
            make_arrow_table("shipments", [make_line(value=value)]), source_path
        )
        assert (
            cli.main(["report", source_path, output_dir, "--database", "imports"]) == 0
        )
        for view in ("imports.year_summary", "imports.cleaned_shipments"):
            assert rows(spark.table(view), "Year", "GrandTotal_INR") == [(2021, value)]
    capsys.readouterr()
    assert (
        cli.main(["locate", output_dir, "year_summary"])
        == cli.main(["superseded", output_dir])
        == 0
    )
    current_path, superseded_path = capsys.readouterr().out.splitlines()
    assert pq.read_table(current_path)["GrandTotal_INR"].to_pylist() == [250]
    assert pq.read_table(f"{superseded_path}/year_summary")[
        "GrandTotal_INR"
    ].to_pylist() == [100]


def test_report_does_not_materialize_full_lines_to_scratch(
    spark, small_dir, tmp_path, monkeypatch
):
    materialized_dfs = []
    original_materialize = report.materialize
    monkeypatch.setattr(
        report,
        "materialize",
        lambda df, label: materialized_dfs.append(df)
        or original_materialize(df, label),
    )
    report.import_report(
        spark, inputs.path(small_dir, "shipments"), None, str(tmp_path)
    )
    assert not [df for df in materialized_dfs if "GOODS_DESCRIPTION" in df.columns]
    assert len([df for df in materialized_dfs if "avg_duty_pct" in df.columns]) == 1


def test_queries_reuse_prepared_lines_without_reparsing(
    spark, small_dir, tmp_path, capsys
):
    assert cli.main(["prepare", small_dir, str(tmp_path)]) == 0
    for name in (
        "year_summary",
        "hsn_summary",
        "typed_shipments",
        "extract_price",
        "late_arrival_restatement",
    ):
        query = get_all_queries()[name]
        assert rows(query(spark, str(tmp_path))) == rows(query(spark, small_dir))
    get_all_queries()["model_summary"](spark, str(tmp_path)).filter(
        "Year = 2020"
    ).explain("formatted")
    plan_text = capsys.readouterr().out
    assert (
        re.search(r"PartitionFilters: .*Year#\d+ = 2020", plan_text)
        and "regexp" not in plan_text
    )


@pytest.mark.parametrize("fmt", ["csv", "csv-lines"])
@pytest.mark.parametrize("record", ["2021-01-01,1,200,30", "2021-01-01,1200"])
def test_csv_table_with_wrong_field_count_fails_despite_column_pruning(
    spark, tmp_path, fmt, record
):
    (tmp_path / "lines.csv").write_text(
        f"Date,Total Value INR,Duty Paid INR\n{record}\n"
    )
    with pytest.raises(Exception, match="FAILED_READ_FILE|MALFORMED"):
        read_shipments(spark, str(tmp_path), fmt).select("Date").collect()


def test_csv_table_columns_are_read_as_strings(spark, tmp_path):
    (tmp_path / "lines.csv").write_bytes(
        b'HS,Goods Description\r\n0071," a ""b"",\nc"\r\n'
    )
    assert rows(read_shipments(spark, str(tmp_path), "csv")) == [("0071", ' a "b",\nc')]


def test_cli_lists_and_runs_queries(spark, small_dir, tmp_path, capsys):
    assert cli.main(["list"]) == 0
    assert len(capsys.readouterr().out.splitlines()) == len(get_all_queries())
    assert (
        cli.main(["query", "top_suppliers", small_dir, "--output", str(tmp_path)]) == 0
    )
    assert spark.read.parquet(capsys.readouterr().out.strip()).count() == 5
    with pytest.raises(SystemExit, match="2"):
        cli.main(["query", "year_summary", str(tmp_path)])
    assert "Input not found" in capsys.readouterr().err
