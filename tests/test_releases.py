"""Test that released tables have stable paths and that any Parquet reader sees only complete tables."""

import pyarrow.parquet as pq
import pytest

from quayside.plans import releases, report
from quayside.sources import files
from quayside.sources.store import Store
from tests.helpers import (
    make_arrow_table,
    make_correction,
    make_line,
    rows,
    count_rows_on_disk,
)


def read(path, column):
    return sorted(pq.read_table(path)[column].to_pylist())


def create_range_tables(spark, num_rows):
    return [(name, spark.range(num_rows)) for name in ("first", "second")]


def test_corrected_release_replaces_initial_release(spark, tmp_path):
    source_path, corrections_path, output_dir = (
        tmp_path / name for name in ("lines.parquet", "feed.parquet", "report")
    )
    lines = [
        make_line(1, value=100, iec="A"),
        make_line(2, value=5, iec="B", date="2019-01-01"),
        make_line(3, value=7, iec="C"),
    ]
    corrections = [
        make_correction(1, 1, "2024-02-01", value=999, iec="A"),
        make_correction(2, 1, "2024-02-01", value=130, iec="A"),
        make_correction(3, 2, "2024-02-01", "cancel"),
        make_correction(4, 9, "2024-02-01", value=0, iec="D", code=11),
    ]
    pq.write_table(make_arrow_table("shipments", lines), source_path)
    pq.write_table(
        make_arrow_table("shipment_corrections", corrections), corrections_path
    )
    assert rows(
        releases.run_report_release(
            spark, str(source_path), str(corrections_path), None, str(output_dir)
        )
    ) == [
        ("hsn_summary", "ALL", "11", "added", None, 0),
        ("model_summary", "2019", "", "removed", 5, None),
        ("model_summary", "2021", "", "restated", 107, 137),
        ("supplier_summary", "2019", "B", "removed", 5, None),
        ("supplier_summary", "2021", "A", "restated", 100, 130),
        ("supplier_summary", "2021", "D", "added", None, 0),
        ("year_summary", "2019", "ALL", "removed", 5, None),
        ("year_summary", "2021", "ALL", "restated", 107, 137),
    ]
    assert len(list(output_dir.glob("[a-z]*"))) == 13
    assert read(output_dir / "raw_snapshot", "line_id") == [1, 2, 3]
    assert read(output_dir / "cleaned_shipments", "line_id") == [1, 3, 9]


def test_each_line_version_is_cleaned_once_across_releases(
    spark, tmp_path, monkeypatch
):
    source_path, corrections_path, output_dir = (
        tmp_path / name for name in ("lines.parquet", "feed.parquet", "report")
    )
    lines = [
        make_line(line_id, text="TRAY", value=100, duty=10 * line_id)
        for line_id in range(1, 6)
    ]
    corrections = [make_correction(1, 5, "2024-02-01", text="TRAY", value=100, duty=0)]
    pq.write_table(make_arrow_table("shipments", lines), source_path)
    pq.write_table(
        make_arrow_table("shipment_corrections", corrections), corrections_path
    )
    cleaned_count = spark.sparkContext.accumulator(0)
    original_valued_lines = report.valued_lines

    def count_rows(batches):
        for batch in batches:
            cleaned_count.add(len(batch))
            yield batch

    def valued_lines_spy(raw, date_formats):
        return original_valued_lines(
            raw.mapInArrow(count_rows, raw.schema), date_formats
        )

    monkeypatch.setattr(report, "valued_lines", valued_lines_spy)
    diff_df = releases.run_report_release(
        spark, str(source_path), str(corrections_path), None, str(output_dir)
    )
    assert cleaned_count.value == len(lines) + len(corrections)
    assert ("year_summary", "2021", "ALL", "restated", 650, 600) in rows(diff_df)
    flagged_df = spark.read.parquet(str(output_dir / "cleaned_shipments")).filter(
        "Duty_Exception"
    )
    assert rows(flagged_df, "line_id") == [(3,), (4,)]


def test_republishing_adds_no_duplicates_and_retains_superseded_data(spark, tmp_path):
    for _ in range(2):
        releases.publish_release(spark, create_range_tables(spark, 3), str(tmp_path))
    assert (
        read(tmp_path / "first", "id") == read(tmp_path / "second", "id") == [0, 1, 2]
    )
    assert count_rows_on_disk(tmp_path) == 12
    assert (
        len(Store(spark, str(tmp_path / releases.RELEASES_DIR)).superseded_folders())
        == 1
    )


@pytest.mark.parametrize("renames_before_stop", range(7))
def test_interrupted_publish_leaves_no_partial_tables_and_is_recoverable(
    spark, tmp_path, renames_before_stop
):
    releases.publish_release(spark, create_range_tables(spark, 1), str(tmp_path))
    original_rename = files.rename
    remaining_renames = iter(range(renames_before_stop))

    def rename_or_raise(*args):
        if next(remaining_renames, None) is None:
            raise InterruptedError
        original_rename(*args)

    with pytest.MonkeyPatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(files, "rename", rename_or_raise)
        releases.publish_release(spark, create_range_tables(spark, 2), str(tmp_path))
    visible_tables = [read(table_dir, "id") for table_dir in tmp_path.glob("[a-z]*")]
    assert visible_tables and all(ids in ([0], [0, 1]) for ids in visible_tables)
    releases.finalize_release(spark, str(tmp_path))
    expected = [0, 1] if renames_before_stop else [0]
    assert read(tmp_path / "first", "id") == read(tmp_path / "second", "id") == expected


def test_publish_refuses_to_move_unmanaged_folder(spark, tmp_path):
    (tmp_path / "second").mkdir()
    (tmp_path / "second" / "notes.txt").write_text("mine")
    with pytest.raises(FileExistsError, match="belongs to no release"):
        releases.publish_release(spark, create_range_tables(spark, 1), str(tmp_path))
    assert (tmp_path / "second" / "notes.txt").read_text() == "mine"
    assert not (tmp_path / "first").exists()
