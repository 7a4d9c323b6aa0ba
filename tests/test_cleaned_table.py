"""Tests for the stored cleaned table: multi-channel consolidation, yearly review and file compaction."""

import random
from decimal import Decimal
from pathlib import Path

import duckdb
import pytest

from quayside.cli import main
from quayside.operators import joins
from quayside.operators.duty import miscoded_shipments
from quayside.operators.models import model_summary
from quayside.plans import compaction, consolidation, review
from quayside.plans.lookup_upkeep import CLASSIFIED_LINES
from quayside.queries import inputs, upkeep
from quayside.sources.csv_files import parse_csv_files
from quayside.sources.lookup import hsn_lookup
from quayside.sources.store import Store, ReconciliationError
from quayside.sources.workbooks import parse_workbooks
from tests.helpers import (
    assert_same_rows,
    at,
    make_line,
    make_raw_df,
    rows,
    count_rows_on_disk,
    stages_run,
    table,
    make_valued_df,
)
from tests.workbook_builder import workbook


@pytest.fixture
def store(spark, tmp_path):
    return Store(spark, str(tmp_path))


@pytest.fixture
def supplied(medium_dir):
    with duckdb.connect() as connection:
        for table_name in ("shipments", "shipment_corrections", "hsn_lookup"):
            connection.read_parquet(inputs.path(medium_dir, table_name)).create_view(
                table_name
            )
        yield connection


def test_row_reconciliation_matches_duckdb_on_sample_data(spark, medium_dir, supplied):
    for channel, parse in {"workbook": parse_workbooks, "csv": parse_csv_files}.items():
        parsed = parse(inputs.table(spark, medium_dir, f"{channel}_files"))
        supplied.register(
            f"{channel}_lines", parsed.lines.drop("extra_cells").toArrow()
        )
        supplied.register(f"{channel}_audit", parsed.files.toArrow())
    expected = supplied.sql(upkeep.ACCOUNT_OF_UNPACKED_ROWS_SQL).fetchall()
    assert {row[1] for row in expected} == {"kept", "copy", "undated", "superseded"}
    assert_same_rows(rows(upkeep.consolidated_shipments(spark, medium_dir)), expected)


def test_compacts_sample_data_to_one_file_per_year(spark, medium_dir, supplied):
    yearly_stats = rows(upkeep.cleaned_table_compaction(spark, medium_dir))
    assert_same_rows(
        [row[:4] for row in yearly_stats],
        supplied.sql(upkeep.QUARTERLY_LOADS_SQL).fetchall(),
    )
    assert all(
        files_before >= load_count and files_after == 1
        for _, load_count, _, _, files_before, files_after, _ in yearly_stats
    )


def test_consolidation_assigns_one_outcome_to_every_input_row(spark, store):
    def make_workbook(*amounts):
        return workbook(
            [
                ["Date", "Total Value INR", "Duty Paid INR"],
                *(["2021-03-04", *pair] for pair in amounts),
            ]
        )

    raw_df = make_raw_df(
        spark,
        [
            make_line(5, value=100, duty=10),
            make_line(4, value="100.00", duty=10),
            *[make_line(date=None, value=3)] * 2,
        ],
    )
    workbook_files = [
        (1, "a.xlsx", at("2022-01-01"), make_workbook((100, 900), (100, 30))),
        (2, "a.xlsx", at("2022-01-01"), make_workbook((100, 10), (100, 20))),
        (3, "a.xlsx", at("2022-02-01"), b""),
    ]
    csv_records = [
        "Date,Total Value INR,Duty Paid INR",
        "3/4/2021,100,20",
        *["3/4/2021,100,30"] * 3,
        "too,few",
    ]
    csv_files = [
        (1, "a.xlsx", at("2022-03-01"), "\n".join(csv_records)),
        (2, "a.xlsx", at("2021-01-01"), "Date\nsoon"),
    ]
    file_dfs = table(spark, "workbook_files", workbook_files), table(
        spark, "csv_files", csv_files
    )
    for _ in range(2):
        consolidation.consolidate(store, raw_df, *file_dfs, hsn_lookup(spark))
    assert rows(store.read(consolidation.ROW_ACCOUNT)) == [
        ("csv", "copy", "2021", 3, 380, 0),
        ("csv", "kept", "2021", 1, 130, 1),
        ("csv", "superseded", "UNDATED", 1, 0, 0),
        ("table", "copy", "2021", 1, 110, 0),
        ("table", "kept", "2021", 1, 110, 0),
        ("table", "undated", "UNDATED", 2, 6, 0),
        ("workbook", "copy", "2021", 1, 110, 0),
        ("workbook", "kept", "2021", 1, 120, 0),
        ("workbook", "superseded", "2021", 2, 1130, 0),
    ]
    cleaned_rows = rows(
        store.read(review.CLEANED_LINES), "channel", "line_id", "file_id"
    )
    assert cleaned_rows == [("csv", None, 1), ("table", 4, None), ("workbook", None, 2)]
    assert ("soon",) in rows(store.read(consolidation.SET_ASIDE_ROWS), "DATE")
    assert rows(store.read("rejected_files"), "channel", "file_id") == [("workbook", 3)]
    assert store.read("malformed_records").count() == 1


def test_consolidation_does_not_shuffle_payload_of_unique_lines(
    spark, store, like_a_cluster, monkeypatch
):
    monkeypatch.setattr(consolidation, "broadcast_if_small", lambda df: df)
    rng = random.Random(3)
    texts = [rng.randbytes(500).hex() for _ in range(1000)]
    raw_df = make_raw_df(
        spark, [make_line(text=text, value=1) for text in texts + texts[:10]]
    )
    file_dfs = table(spark, "workbook_files", []), table(spark, "csv_files", [])
    with stages_run(spark) as stages:
        consolidation.consolidate(store, raw_df, *file_dfs, hsn_lookup(spark))
    assert rows(store.read(consolidation.ROW_ACCOUNT), "fate", "row_count") == [
        ("copy", 10),
        ("kept", 1000),
    ]
    assert (
        0
        < sum(stage.shuffleWriteBytes() for stage in stages)
        < sum(map(len, texts)) / 4
    )


def test_undersized_bloom_filter_has_no_false_negatives(spark, monkeypatch):
    monkeypatch.setattr(joins, "MAX_SIEVE_WORDS", 3)
    candidate_rows, unmatched_rows = map(
        rows,
        joins.split_by_bloom_filter(spark.range(1000), spark.range(0, 1000, 10), "id"),
    )
    assert sorted(candidate_rows + unmatched_rows) == rows(spark.range(1000))
    assert unmatched_rows and all(row_id % 10 for (row_id,) in unmatched_rows)


def test_review_reads_only_two_year_partitions_and_preserves_precision(
    spark, store, capsys
):
    large_amount = "123456789012345.000001"
    lines = [
        make_line(date="2018-01-01", value=100, duty=0),
        make_line(date="2020-01-01", value=100, duty=10, iec="GONE", code=11),
        make_line(date="2021-01-01", value=100, duty=10, iec="NEW"),
        make_line(date="2021-01-01", value=large_amount, iec="NEW"),
    ]
    stored_df = review.store_cleaned_lines(
        store, make_raw_df(spark, lines), hsn_lookup(spark)
    )
    assert rows(model_summary(stored_df)) == rows(
        model_summary(make_valued_df(spark, lines))
    )
    for parquet_file in Path(
        store.partitions(review.CLEANED_LINES)[2018][0].removeprefix("file:")
    ).glob("*.parquet"):
        # Deliberately corrupt the 2018 partition so that any read of it fails.
        parquet_file.write_bytes(b"unreadable")
    latest_by_supplier = {
        row.item: row[2:]
        for row in review.review_stored_year(store)
        .filter("dimension = 'supplier'")
        .collect()
    }
    assert latest_by_supplier == {
        "GONE": (2021, 0, 0, 0, 110),
        "NEW": (2021, 2, 1, Decimal(large_amount) + 110, 0),
    }
    assert rows(review.review_stored_year(store, 2020).filter("item = '11'")) == [
        ("code", "11", 2020, 1, 1, 110, 0)
    ]
    assert main(["review", store.path, "--year", "2020"]) == 0
    assert "GONE" in capsys.readouterr().out


@pytest.fixture
def loaded(spark, store):
    """Return a store with three quarterly loads for 2021, two of them with identical lines, and one for 2020."""
    received_times = ["2021-03-31 23:59:59", "2021-04-01", "2021-06-30", "2022-04-01"]
    lines = [
        *(
            make_line(received=received_at, value="0.1")
            for received_at in received_times
        ),
        make_line(date="2020-01-01", value=7),
    ]
    for _ in range(2):
        load_counts_df = compaction.load_by_quarter(
            store, make_valued_df(spark, lines).coalesce(1), hsn_lookup(spark)
        )
    assert rows(load_counts_df) == [(2020, 1), (2021, 3)]
    return store


def test_compaction_preserves_rows_and_skips_compacted_partitions(loaded, tmp_path):
    rows_before = rows(loaded.read(CLASSIFIED_LINES))
    original_2020_paths = loaded.partitions(CLASSIFIED_LINES)[2020]
    yearly_stats = rows(compaction.compact(loaded))
    assert [row[:3] for row in yearly_stats] == [(2020, 1, 1), (2021, 3, 1)]
    (compacted_file,) = Path(
        loaded.partitions(CLASSIFIED_LINES)[2021][0].removeprefix("file:")
    ).glob("*.parquet")
    assert yearly_stats[1][3] == compacted_file.stat().st_size
    assert rows(loaded.read(CLASSIFIED_LINES)) == rows_before and len(rows_before) == 5
    assert loaded.partitions(CLASSIFIED_LINES)[2020] == original_2020_paths
    assert main(["compact", loaded.path]) == 0
    assert count_rows_on_disk(tmp_path) == 5 + 4


def test_compaction_uses_one_task_per_year(spark, store):
    lines = [
        make_line(date=f"{year}-01-01", received=f"2022-0{month}-01")
        for year in (2019, 2020, 2021)
        for month in "14"
    ]
    compaction.load_by_quarter(store, make_valued_df(spark, lines), hsn_lookup(spark))
    with stages_run(spark) as stages:
        file_stats_df = compaction.compact(store)
    assert rows(file_stats_df, "files_before", "files_after") == [(2, 1)] * 3
    assert [stage.numTasks() for stage in stages if stage.outputRecords()] == [3]


def test_large_load_is_split_across_tasks(spark, store):
    rng = random.Random(5)
    lines = [make_line(port_code=rng.randbytes(2000).hex()) for _ in range(4000)]
    compaction.load_by_quarter(
        store, make_valued_df(spark, lines).coalesce(1), hsn_lookup(spark)
    )
    assert store.read(CLASSIFIED_LINES).count() == len(lines)
    assert compaction.get_partition_file_stats(store)[2021].files >= min(
        2, spark.sparkContext.defaultParallelism
    )


def test_compaction_that_drops_rows_is_not_committed(spark, loaded, monkeypatch):
    monkeypatch.setattr(compaction, "stacked", lambda year_dfs: next(year_dfs).limit(3))
    with pytest.raises(ReconciliationError, match="2021"):
        compaction.compact(loaded)
    committed_df = Store(spark, loaded.path).read(CLASSIFIED_LINES)
    assert rows(compaction.compute_year_control_totals(committed_df)) == [
        (2020, 1, 7),
        (2021, 4, 0.4),
    ]


def test_miscoding_requires_five_lines_and_80_percent_majority(spark):
    def make_model_lines(model_name, majority_duties, *outliers):
        majority_lines = [
            make_line(text=model_name, code=f"1111110{duty % 7}", value=100, duty=duty)
            for duty in majority_duties
        ]
        return majority_lines + [
            make_line(
                text=model_name, value=-200, duty=1, **{"code": "22222222"} | overrides
            )
            for overrides in outliers
        ]

    lines = [
        *make_model_lines("FIVE", [10, 20, 30, 90], {}, {"code": "222222"}),
        *make_model_lines("FOUR", [10, 20, 30], {}),
        *make_model_lines("SPLIT", [10] * 7, {}, {}),
        *make_model_lines("LATER", [10] * 4, {"date": "2022-01-01"}),
    ]
    assert_same_rows(
        rows(
            miscoded_shipments(make_valued_df(spark, lines)).drop(
                "line_id", "SUPPLIER_IEC"
            )
        ),
        [
            (2021, "FIVE", "22222222", "111111", 5, 4, 0.25, 1, -50),
            (2022, "LATER", "22222222", "111111", 5, 4, None, 1, None),
        ],
    )
