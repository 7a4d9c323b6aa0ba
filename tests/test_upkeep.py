"""Jobs that update stored tables must be idempotent, order-independent and safe to interrupt."""

from contextlib import contextmanager

import pytest

from quayside.operators.arrivals import split_by_time
from quayside.operators.lines import build_classified_lines, build_cleaned_data
from quayside.operators.trends import year_summary
from quayside.plans import corrections, lookup_upkeep, refresh, resent_files
from quayside.queries import inputs, upkeep
from quayside.sources import files
from quayside.sources.csv_files import parse_csv_files
from quayside.sources.lookup import hsn_lookup
from quayside.sources.store import Store
from tests.helpers import (
    assert_same_rows,
    at,
    make_correction,
    make_line,
    make_raw_df,
    rows,
    count_rows_on_disk,
    table,
    make_valued_df,
)


@pytest.fixture
def store(spark, tmp_path):
    return Store(spark, str(tmp_path))


@contextmanager
def stopping_before_commit():
    """Simulate a job failure after all data is written but before the commit."""

    def raise_interrupted(*_):
        raise InterruptedError

    with pytest.MonkeyPatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(files, "create_text", raise_interrupted)
        yield


def test_lookup_edits_are_idempotent_and_order_independent(spark, odd_dir, store):
    edits_df = inputs.table(spark, odd_dir, "hsn_edits")
    older_df, newer_df = split_by_time(edits_df, "edited_at", ["2021-06-01"])
    for batch_df in (newer_df, newer_df, older_df):
        lookup_upkeep.init_lookup_table(store, inputs.lookup(spark, odd_dir))
        lookup_upkeep.apply_lookup_edits(store, batch_df)
    assert rows(lookup_upkeep.read_stored_lookup(store)) == rows(
        upkeep.lookup_upsert(spark, odd_dir)
    )
    assert rows(store.read(lookup_upkeep.REJECTED_EDITS), "edit_id") == [(5,), (6,)]


def test_lookup_with_duplicate_codes_is_rejected(spark, store):
    with pytest.raises(lookup_upkeep.ValidationError):
        lookup_upkeep.init_lookup_table(
            store, hsn_lookup(spark).union(hsn_lookup(spark))
        )
    assert store.tables == []


def test_backfill_validates_totals_and_rewrites_only_changed_partitions(spark, store):
    lines_df = make_valued_df(
        spark,
        [
            make_line(date="2020-01-01", code=7310),
            make_line(code="73239920", value=5),
            make_line(code=8215),
        ],
    )
    lookup_upkeep.store_classified_lines(
        store, build_classified_lines(lines_df, hsn_lookup(spark))
    )
    folders_before = store.folders(lookup_upkeep.CLASSIFIED_LINES)
    extended_lookup_df = hsn_lookup(
        spark,
        table(spark, "hsn_lookup", [(1, "73239910", "Racks", "Steel", "Rack", 18.0)]),
    )
    with pytest.raises(lookup_upkeep.ValidationError):
        lookup_upkeep.reclassify(store, extended_lookup_df.union(extended_lookup_df))

    changes_df = lookup_upkeep.reclassify(store, extended_lookup_df)
    assert rows(changes_df, "line_id", "old_sub_category", "new_sub_category") == [
        (2, "Household articles", "Rack")
    ]
    assert rows(store.read(lookup_upkeep.CLASSIFIED_LINES)) == rows(
        build_classified_lines(lines_df, extended_lookup_df)
    )
    assert [
        folder in store.folders(lookup_upkeep.CLASSIFIED_LINES)
        for folder in folders_before
    ] == [True, False]
    assert rows(lookup_upkeep.reclassify(store, extended_lookup_df)) == []


def test_incremental_refresh_resumes_after_failure_and_matches_full_run(
    spark, odd_dir, store
):
    raw_df = inputs.load_raw_lines(spark, odd_dir)
    lookup_df = inputs.lookup(spark, odd_dir)
    first_df, second_df = split_by_time(raw_df, "received_at", ["2024-06-01"])
    refresh.apply_load(store, 1, first_df, lookup_df)
    with stopping_before_commit():
        refresh.apply_load(store, 2, second_df, lookup_df)

    store = Store(spark, store.path)
    replayed_loads = [(1, first_df), (2, second_df), (2, second_df)]
    assert [
        refresh.apply_load(store, load_id, load_df, lookup_df)
        for load_id, load_df in replayed_loads
    ] == [False, True, False]
    cleaned_df = build_cleaned_data(raw_df, lookup_df)
    assert rows(refresh.read_cleaned_lines(store)) == rows(cleaned_df)
    yearly_df = year_summary(cleaned_df)
    assert_same_rows(
        rows(store.read(refresh.YEAR_SUMMARY), *yearly_df.columns), rows(yearly_df)
    )


def test_late_arriving_correction_does_not_overwrite_newer_one(spark, store):
    def apply_batch(*records):
        corrections.apply_corrections(
            store, table(spark, "shipment_corrections", records)
        )

    def read_stored_rows():
        return rows(
            corrections.read_corrected_lines(Store(spark, store.path)),
            "line_id",
            "origin",
            "IEC",
        )

    large_id = 2**30
    corrections.init_raw_table(
        store,
        make_raw_df(
            spark, [make_line(line_id, iec="first") for line_id in (1, 2, 3, large_id)]
        ),
    )
    original_rows = read_stored_rows()
    large_id_folder = store.folders(corrections.CORRECTED_LINES)[-1]
    newer_corrections = [
        make_correction(1, 1, "2024-02-01", "cancel"),
        make_correction(2, 2, "2024-02-01", iec="loses the tie"),
        make_correction(3, 2, "2024-02-01", iec="N/A"),
        make_correction(4, 8, "2024-02-01", iec="new"),
        make_correction(5, 9, "2024-02-01", "cancel"),
    ]
    with stopping_before_commit():
        apply_batch(*newer_corrections)
    assert read_stored_rows() == original_rows

    apply_batch(*newer_corrections)
    apply_batch(*newer_corrections, make_correction(6, 8, "2024-03-01", iec="newer"))
    apply_batch(
        *(
            make_correction(10 + line_id, line_id, "2024-01-01", iec="old")
            for line_id in (1, 2, 8, 9)
        )
    )
    assert read_stored_rows() == [
        (2, "replaced", None),
        (3, "original", "first"),
        (8, "added", "newer"),
        original_rows[-1],
    ]
    assert large_id_folder in store.folders(corrections.CORRECTED_LINES)


def test_small_correction_batch_writes_only_corrected_lines(
    spark, medium_dir, store, tmp_path
):
    raw_df = inputs.load_raw_lines(spark, medium_dir)
    corrections.init_raw_table(store, raw_df)
    batch = [
        make_correction(line_id, line_id, "2030-01-01")
        for (line_id,) in rows(raw_df, "line_id")[::400][:40]
    ]
    corrections.apply_corrections(store, table(spark, "shipment_corrections", batch))
    assert count_rows_on_disk(tmp_path) == raw_df.count() + 40
    assert rows(corrections.read_corrected_lines(store).groupBy("origin").count())[
        1
    ] == ("replaced", 40)


def test_resent_file_does_not_rewrite_other_files_from_same_batch(
    spark, store, tmp_path
):
    def make_csv_record(file_id, name, n_lines):
        return file_id, name, at("2024-01-01"), "Date\n" + "3/4/2021\n" * n_lines

    resent_files.load_deliveries(
        store,
        table(
            spark,
            "csv_files",
            [make_csv_record(1, "large", 5000), make_csv_record(2, "small", 50)],
        ),
    )
    count_before = count_rows_on_disk(tmp_path)
    resent_files.load_deliveries(
        store, table(spark, "csv_files", [make_csv_record(3, "small", 40)])
    )
    n_lines, n_log_entries, n_tombstones = 40, 1, 1
    assert (
        count_rows_on_disk(tmp_path) - count_before
        == n_lines + n_log_entries + n_tombstones
    )
    assert resent_files.read_current_lines(store).count() == 5040


def test_file_is_replaced_only_by_newer_valid_version(spark, store):
    def load_batch(*deliveries):
        records = [
            (file_id, name, at(received_date), content)
            for file_id, name, received_date, content in deliveries
        ]
        resent_files.load_deliveries(store, table(spark, "csv_files", records))

    header = "Date,Duty Paid INR\n"
    first_batch = [
        (file_id, name, "2024-02-01", header + "3/4/2021,1\nnever,7")
        for file_id, name in enumerate("abcd")
    ]
    second_batch = [
        (10, "a", "2024-02-01", header + "3/4/2021,20"),
        (11, "b", "2024-03-01", ""),
        (12, "c", "2024-01-01", header + "3/4/2021,30"),
        (13, "d", "2024-03-01", header),
        (14, "e", "2024-03-01", "Date,DATE"),
    ]
    load_batch(*first_batch)
    with stopping_before_commit():
        load_batch(*second_batch)
    load_batch(*first_batch, *second_batch)
    load_batch(*second_batch)
    assert rows(resent_files.summarize_current_files(store)) == [
        ("a", 10, 2, 1, 20),
        ("b", 1, 2, 2, 1),
        ("c", 2, 2, 2, 1),
        ("d", 13, 2, 0, 0),
    ]
    assert resent_files.read_current_lines(store).count() == 5


def test_reload_keeps_latest_valid_version_of_each_sample_file(
    spark, medium_dir, store
):
    parsed = parse_csv_files(inputs.table(spark, medium_dir, "csv_files"))
    valid_files = rows(
        parsed.files.filter("status = 'ok'"), "received_at", "file_id", "file_name"
    )
    latest_id_by_name = {name: file_id for _, file_id, name in valid_files}
    assert (
        dict(
            rows(
                upkeep.resent_files_reload(spark, medium_dir, store.path),
                "file_name",
                "file_id",
            )
        )
        == latest_id_by_name
    )
    stored_df = resent_files.read_current_lines(Store(spark, store.path)).drop(
        "extra_cells"
    )
    assert rows(stored_df) == [
        row
        for row in rows(parsed.lines, *stored_df.columns)
        if row[0] in latest_id_by_name.values()
    ]
