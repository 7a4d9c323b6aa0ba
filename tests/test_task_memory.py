"""Check that per-task memory usage does not grow with the number of rows processed."""

from contextlib import contextmanager

import pytest

from quayside.operators.lines import (
    build_classified_lines,
    build_cleaned_data,
    valued_lines,
)
from quayside.plans import consolidation, lookup_upkeep, publishing, refresh, review
from quayside.sources import xlsx
from quayside.sources.lookup import hsn_lookup
from quayside.sources.scratch import materialize
from quayside.sources.settings import default_setting
from quayside.sources.store import Store
from quayside.sources.tables import isolate_rare_partitions
from quayside.sources.workbooks import parse_workbooks
from tests.helpers import at, make_line, make_raw_df, rows, stages_run, table
from tests.workbook_builder import workbook


def test_workbooks_are_decoded_in_small_batches(spark, monkeypatch):
    original_decode = xlsx.decode_batches

    def decode_with_size_limit(batches, rows_per_part):
        for batch in batches:
            if batch.nbytes > 2 * 2**20:
                raise MemoryError(f"{batch.nbytes} bytes at once")
            yield from original_decode([batch], rows_per_part)

    monkeypatch.setattr(xlsx, "decode_batches", decode_with_size_limit)
    # Synthetic padding: ZIP archives are read from the end, so this is a large workbook with one data row.
    content = bytes(2**18) + workbook([["Date"], ["2021-03-04"]])
    workbook_df = table(
        spark, "workbook_files", [(0, "a.xlsx", at("2022-01-01"), content)]
    ).drop("file_id")
    num_tasks = spark.sparkContext.defaultParallelism
    file_ids_df = spark.range(16 * num_tasks, numPartitions=num_tasks).toDF("file_id")
    assert rows(
        parse_workbooks(file_ids_df.crossJoin(workbook_df.hint("broadcast"))).lines,
        "file_id",
    ) == rows(file_ids_df)


def test_default_setting_lasts_until_last_scope_exits_and_does_not_override_session_conf(
    spark,
):
    key = "quayside.example"
    first_scope = default_setting(spark, key, 5)
    first_scope.__enter__()
    with pytest.raises(InterruptedError), default_setting(spark, key, 5):
        first_scope.__exit__(None, None, None)
        assert spark.conf.get(key) == "5"
        raise InterruptedError
    assert spark.conf.get(key, None) is None
    spark.conf.set(key, 7)
    with default_setting(spark, key, 5):
        assert spark.conf.get(key) == "7"
    assert spark.conf.get(key) == "7"
    spark.conf.unset(key)


@pytest.fixture
def store(spark, tmp_path):
    return Store(spark, str(tmp_path))


@pytest.fixture
def history(spark):
    """Return 100 raw lines interleaved across ten years."""
    return make_raw_df(
        spark,
        [
            make_line(date=f"{2010 + i % 10}-01-01", code=8215, value=1)
            for i in range(100)
        ],
    )


def get_history_write_task_memory_mib(stages):
    """Return the highest per-task peak execution memory, in MiB, among the stages that wrote the history."""
    write_stages = [stage for stage in stages if stage.outputRecords() == 100]
    return max(
        stage.peakExecutionMemory() // stage.numTasks() // 2**20
        for stage in write_stages
    )


@pytest.fixture
def memory_of_lookup(spark, history):
    """Return the baseline per-task memory, in MiB, to classify the lines and write them without buffering."""
    with stages_run(spark) as stages:
        materialize(
            build_classified_lines(valued_lines(history), hsn_lookup(spark)), "lines"
        )
    return get_history_write_task_memory_mib(stages)


def test_cleaned_lines_are_partitioned_by_year_without_buffering(
    spark, store, history, memory_of_lookup
):
    with stages_run(spark) as stages:
        stored_df = review.store_cleaned_lines(store, history, hsn_lookup(spark))
    assert rows(stored_df.groupBy("Year").count()) == [
        (year, 10) for year in range(2010, 2020)
    ]
    assert get_history_write_task_memory_mib(stages) <= memory_of_lookup


def test_no_rows_are_lost_when_years_exceed_open_file_limit(spark, store):
    raw_df = make_raw_df(
        spark, [make_line(date=f"{1980 + i % 40}-01-01") for i in range(120)]
    ).coalesce(1)
    stored_df = review.store_cleaned_lines(store, raw_df, hsn_lookup(spark))
    assert rows(stored_df.groupBy("Year").count()) == [
        (year, 3) for year in range(1980, 2020)
    ]


def test_load_is_appended_without_buffering(spark, store, history, memory_of_lookup):
    with stages_run(spark) as stages:
        refresh.apply_load(store, 1, history, hsn_lookup(spark))
    assert rows(store.read(refresh.YEAR_SUMMARY), "GrandTotal_INR") == [(10,)] * 10
    assert get_history_write_task_memory_mib(stages) <= memory_of_lookup


def test_history_is_stored_and_reclassified_without_buffering(
    spark, store, history, memory_of_lookup
):
    lookup_df = hsn_lookup(spark)
    unmatched_df = build_classified_lines(
        valued_lines(history), lookup_df.filter("HS_CODE <> '8215'")
    )
    with stages_run(spark) as stages:
        lookup_upkeep.store_classified_lines(store, unmatched_df)
        lookup_upkeep.reclassify(store, lookup_df)
    assert (
        rows(store.read(lookup_upkeep.CLASSIFIED_LINES), "SUB_CATEGORY")
        == [("Cutlery",)] * 100
    )
    assert get_history_write_task_memory_mib(stages) <= memory_of_lookup


@pytest.fixture
def mistyped_history(spark):
    """Return a single partition of 30 lines with synthetic mistyped years, then 3,000 lines across three years."""
    years = [*range(1960, 1990), *[2021, 2022, 2023] * 1000]
    lines = [
        make_line(date=f"{year}-01-01", iec=str(i), code=8215, value=1)
        for i, year in enumerate(years)
    ]
    return materialize(make_raw_df(spark, lines).coalesce(1), "history")


@contextmanager
def holding_at_most(spark, n_rows):
    """Fail if a task in the block sorts more than `n_rows` rows.

    Sets Spark's force-spill threshold to `n_rows` and asserts that nothing spills to disk.
    """
    conf = spark.sparkContext._jsc.sc().conf()
    key = "spark.shuffle.spill.numElementsForceSpillThreshold"
    conf.set(key, str(n_rows))
    try:
        with stages_run(spark) as stages:
            yield
    finally:
        conf.remove(key)
    assert sum(stage.diskBytesSpilled() for stage in stages) == 0


def test_apply_load_does_not_spill_with_mistyped_years(spark, store, mistyped_history):
    with holding_at_most(spark, 500):
        refresh.apply_load(store, 1, mistyped_history, hsn_lookup(spark))
    assert (
        rows(store.read(refresh.YEAR_SUMMARY), "GrandTotal_INR")
        == [(1,)] * 30 + [(1000,)] * 3
    )
    assert rows(refresh.read_cleaned_lines(store)) == rows(
        build_cleaned_data(mistyped_history, hsn_lookup(spark))
    )


@pytest.mark.parametrize("n_nulls", [1, 50])
def test_isolate_rare_partitions_preserves_nulls_and_duplicates(spark, n_nulls):
    df = spark.range(80 + n_nulls).selectExpr("if(id < 80, id % 40, NULL) AS part")
    assert rows(isolate_rare_partitions(df, "part")) == rows(df)


def test_store_and_reclassify_do_not_spill_with_mistyped_years(
    spark, store, mistyped_history
):
    lines_df = valued_lines(mistyped_history)
    lookup_df = hsn_lookup(spark)
    with holding_at_most(spark, 500):
        lookup_upkeep.store_classified_lines(
            store,
            build_classified_lines(lines_df, lookup_df.filter("HS_CODE <> '8215'")),
        )
        lookup_upkeep.reclassify(store, lookup_df)
    assert rows(store.read(lookup_upkeep.CLASSIFIED_LINES)) == rows(
        build_classified_lines(lines_df, lookup_df)
    )


def test_store_cleaned_lines_does_not_spill_with_mistyped_years(
    spark, store, mistyped_history
):
    with holding_at_most(spark, 500):
        stored_df = review.store_cleaned_lines(
            store, mistyped_history, hsn_lookup(spark)
        )
    assert rows(stored_df) == rows(
        build_cleaned_data(mistyped_history, hsn_lookup(spark))
    )


def test_write_report_does_not_spill_with_mistyped_years(
    spark, tmp_path, mistyped_history
):
    cleaned_df = build_cleaned_data(mistyped_history, hsn_lookup(spark))
    with holding_at_most(spark, 500):
        report = publishing.write_report(
            {"cleaned_shipments": cleaned_df}, str(tmp_path)
        )
    assert rows(report.read("cleaned_shipments"), "line_id", "Year") == rows(
        cleaned_df, "line_id", "Year"
    )


def test_consolidate_does_not_spill_with_mistyped_years(spark, store, mistyped_history):
    empty_file_dfs = table(spark, "workbook_files", []), table(spark, "csv_files", [])
    with holding_at_most(spark, 500):
        consolidation.consolidate(
            store, mistyped_history, *empty_file_dfs, hsn_lookup(spark)
        )
    expected = rows(valued_lines(mistyped_history), "line_id", "Year")
    assert rows(store.read(review.CLEANED_LINES), "line_id", "Year") == expected
