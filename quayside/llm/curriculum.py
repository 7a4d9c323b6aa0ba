"""Mix data sources using weights that vary over training, with only built-in Spark functions.

Training progress runs from 0 to 1. The integral of a source's weight determines its target size, and the integral
up to a given point determines how much of that target should be consumed by then. Each source's documents are
concatenated in a seeded random order, repeated per epoch, and positioned at the progress where cumulative demand
reaches their midpoint. Sorting by position gives a training order in which every source follows its schedule.
"""

import math
from collections.abc import Sequence

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from quayside.llm.columns import doc_id, document_struct, text_or_empty, split_words
from quayside.operators.frames import select_with_pushdown_barrier
from quayside.operators.joins import broadcast_if_small
from quayside.operators.ordering import with_rank, with_running_totals
from quayside.sources.scratch import materialize, materialize_with_metrics

_SLICES_PER_PARTITION = 8


def linear_schedule(*weights: float) -> Column:
    """Build evenly spaced knots for a piecewise linear schedule. A single weight gives a constant schedule."""
    n_steps = max(len(weights) - 1, 1)
    return F.array(
        *(
            _make_knot(F.lit(step / n_steps), F.lit(float(weight)))
            for step, weight in enumerate(weights)
        )
    )


def assign_schedules_round_robin(
    documents_df: DataFrame, schedules: Sequence[Column]
) -> DataFrame:
    """Assign schedules to sources round-robin, with sources sorted by code point and nulls last."""
    sources_df = documents_df.select(
        F.col("source").cast("string").alias("source")
    ).distinct()
    ranked_df = with_rank(sources_df, "rank", [F.col("source").asc_nulls_last()])
    schedule_index = ((F.col("rank") - 1) % len(schedules)).cast("int")
    return ranked_df.select(
        "source", F.get(F.array(*schedules), schedule_index).alias("knots")
    )


def _make_knot(progress: Column, weight: Column) -> Column:
    return F.struct(
        progress.cast("double").alias("progress"), weight.cast("double").alias("weight")
    )


def _integrate_schedules(schedules_df: DataFrame) -> DataFrame:
    """Compute each source's mean ``weight`` and linear segments (``pieces``), with the total area ``before`` each."""

    def clamp_knot(knot: Column) -> Column:
        return _make_knot(
            F.least(F.greatest(knot["progress"], F.lit(0)), F.lit(1)),
            F.greatest(knot["weight"], F.lit(0)),
        )

    def make_segment(left: Column, right: Column) -> Column:
        length = right["progress"] - left["progress"]
        return F.struct(
            left["progress"].alias("start"),
            left["weight"].alias("weight"),
            F.try_divide(right["weight"] - left["weight"], length).alias("slope"),
            ((left["weight"] + right["weight"]) / 2 * length).alias("area"),
        )

    def sum_areas(segments: Column) -> Column:
        return F.aggregate(
            segments, F.lit(0.0), lambda acc, segment: acc + segment["area"]
        )

    first_knot, last_knot = (
        _make_knot(F.lit(progress), F.try_element_at("knots", F.lit(index))["weight"])
        for progress, index in ((0, 1), (1, -1))
    )
    segments = F.zip_with(
        F.array_prepend("knots", first_knot),
        F.array_append("knots", last_knot),
        make_segment,
    )
    segments_with_offsets = F.transform(
        "pieces",
        lambda segment, index: segment.withField(
            "before", sum_areas(F.slice("pieces", 1, index))
        ),
    )
    return (
        schedules_df.groupBy(F.col("source").cast("string").alias("source"))
        .agg(F.max(F.array_sort(F.transform("knots", clamp_knot))).alias("knots"))
        .withColumn("pieces", F.filter(segments, lambda segment: segment["area"] > 0))
        .select(
            "source",
            sum_areas(F.col("pieces")).alias("weight"),
            segments_with_offsets.alias("pieces"),
        )
    )


def _progress_at_area(area: Column) -> Column:
    """Return the progress at which the area under the source's schedule reaches ``area``, by solving a quadratic."""

    def solve_segment(acc: Column, segment: Column) -> Column:
        remaining_area = area - segment["before"]
        final_weight = F.sqrt(
            F.greatest(
                segment["weight"] ** 2 + 2 * segment["slope"] * remaining_area,
                F.lit(0.0),
            )
        )
        return F.when(
            remaining_area > 0,
            segment["start"] + 2 * remaining_area / (segment["weight"] + final_weight),
        ).otherwise(acc)

    return F.aggregate("pieces", F.lit(0.0), solve_segment)


def _null_safe_left_join(
    left_df: DataFrame, right_df: DataFrame, *join_keys: str
) -> DataFrame:
    """Left join using null-safe equality, so that a null source matches like any other value."""
    renamed_df = broadcast_if_small(
        right_df.withColumnsRenamed({key: f"other_{key}" for key in join_keys})
    )
    join_conditions = [
        F.col(key).eqNullSafe(F.col(f"other_{key}")) for key in join_keys
    ]
    return left_df.join(renamed_df, join_conditions, "left").drop(
        *(f"other_{key}" for key in join_keys)
    )


def _allocate_source_targets(
    slices_df: DataFrame, schedules_df: DataFrame, total_share: float, max_epochs: float
) -> DataFrame:
    """Allocate the budget by weight, redistributing any excess over a source's cap (water-filling).

    Sources reach their caps in ascending order of cap / weight. Assuming the first k are capped gives a candidate
    allocation per unit of weight for the remaining sources; the correct value is the maximum over all k.
    """
    sizes_df = slices_df.groupBy("source").agg(F.sum("size").alias("source_size"))
    sources_df = _null_safe_left_join(
        sizes_df, materialize(_integrate_schedules(schedules_df), "schedules"), "source"
    ).fillna(0.0, "weight")
    sources_df, totals = materialize_with_metrics(
        sources_df, "sources", size=F.sum("source_size"), weight=F.sum("weight")
    )
    cap = F.col("source_size") * float(max_epochs)
    running_total_cols = {"capped": cap, "capped_weight": F.col("weight")}
    cumulative_df = with_running_totals(
        sources_df.filter(F.col("weight") > 0),
        running_total_cols,
        [cap / F.col("weight"), "source"],
        including_own=False,
    )
    uncapped_weight = F.greatest(totals["weight"] - F.col("capped_weight"), "weight")
    size_per_weight = cumulative_df.agg(
        F.max((total_share * (totals["size"] or 0) - F.col("capped")) / uncapped_weight)
    ).first()[0]
    return sources_df.withColumn(
        "target", F.least(cap, F.col("weight") * (size_per_weight or 0.0))
    )


def plan_curriculum(
    documents_df: DataFrame,
    schedules_df: DataFrame,
    total_share: float = 1.0,
    max_epochs: float = 2,
    size: Column | None = None,
    seed: int = 0,
) -> DataFrame:
    """Return each row's ``doc_id``, ``source``, ``size``, ``source_size``, ``target``, ``positions`` and ``document``.

    ``schedules_df`` maps each ``source`` to its ``knots``, structs of ``progress`` and ``weight``. Weights are
    interpolated linearly between knots and held constant outside them. The total budget is ``total_share`` times
    the sum of all sizes, and each source is capped at ``max_epochs`` epochs. ``size`` defaults to the word count.
    Documents are sampled whole, once per position, so each source is within half a document of its target.

    Null is treated as a separate source. Missing schedules, null weights and negative weights count as weight 0.
    If a source has several schedules, the greatest in sort order is used. Null or empty text has size 0 and no
    positions. Duplicate rows and rows with a null id are treated as ordinary documents. ``document`` holds the
    full input row, regardless of column names; text is only shuffled if that column is used. The result does not
    depend on partitioning.
    """
    # Each slice is a range of the random sort key (``lot``), so even the largest source is spread across all tasks.
    n_slices = _SLICES_PER_PARTITION * int(
        documents_df.sparkSession.conf.get("spark.sql.shuffle.partitions")
    )
    size = F.size(split_words(text_or_empty())) if size is None else size
    df = documents_df.select(
        doc_id(),
        F.col("source").cast("string").alias("source"),
        F.greatest(size.cast("bigint"), F.lit(0)).alias("size"),
        F.xxhash64(F.lit(seed), doc_id(), text_or_empty()).alias("lot"),
        document_struct(),
    ).withColumn("slice", F.shiftright("lot", 64 - n_slices.bit_length()))
    source_window = Window.partitionBy("source").orderBy("slice")
    slices_df = df.groupBy("source", "slice").agg(F.sum("size").alias("size"))
    slices_df = materialize(
        slices_df.withColumn(
            "start", F.sum("size").over(source_window) - F.col("size")
        ),
        "slices",
    )

    slice_window = (
        Window.partitionBy("source", "slice")
        .orderBy("lot", "doc_id")
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    df = df.withColumn("middle", F.sum("size").over(slice_window) - F.col("size") / 2)
    df = _null_safe_left_join(df, slices_df.drop("size"), "source", "slice")
    df = _null_safe_left_join(
        df,
        _allocate_source_targets(slices_df, schedules_df, total_share, max_epochs),
        "source",
    )
    epochs = F.sequence(F.lit(0), F.lit(max(math.ceil(max_epochs) - 1, 0)))
    midpoints = F.transform(
        epochs,
        lambda epoch: epoch * F.col("source_size") + F.col("start") + F.col("middle"),
    )
    sampled_midpoints = F.filter(
        midpoints, lambda midpoint: (F.col("size") > 0) & (midpoint < F.col("target"))
    )
    positions = F.transform(
        sampled_midpoints,
        lambda midpoint: _progress_at_area(
            midpoint / F.col("target") * F.col("weight")
        ),
    )
    return df.select(
        "doc_id",
        "source",
        "size",
        "source_size",
        "target",
        positions.alias("positions"),
        "document",
    )


def to_training_order(plan_df: DataFrame) -> DataFrame:
    """Return one row per planned position, with the original document columns, globally sorted by position."""
    samples_df = select_with_pushdown_barrier(
        plan_df, "doc_id", "positions", "document"
    ).select("*", F.explode("positions").alias("position"))
    return samples_df.orderBy("position", "doc_id").select("document.*")


def _with_file_position(df: DataFrame) -> DataFrame:
    """Return each ``document`` with its Parquet ``file`` and ``row`` index, which do not depend on scan splits."""
    try:
        metadata = df.metadataColumn("_metadata")
        return df.select(
            document_struct(),
            metadata["file_path"].alias("file"),
            metadata["row_index"].alias("row"),
        )
    except AnalysisException:
        materialized_df = materialize(df.select(document_struct()), "in-order")
        return materialized_df.select(
            "document", "_metadata.file_path", "_metadata.row_index"
        ).toDF("document", "file", "row")


def with_sequence_number(df: DataFrame) -> DataFrame:
    """Add a zero-based ``sequence`` column that numbers the rows of a Parquet table in the order Spark wrote them.

    Spark scans files by size, so an explicit sequence number is needed to preserve the training order downstream.
    It is the row's index in its file plus the row counts of the preceding files, so no text has to be sorted.
    Input from any other source is first materialized in its current order. Duplicate rows get distinct numbers,
    and an existing ``sequence`` column is replaced.
    """
    indexed_df = _with_file_position(df)
    part_number = F.regexp_extract("file", "/part-([0-9]+)[^/]*$", 1).try_cast("bigint")
    row_counts_df = indexed_df.groupBy("file").agg((F.max("row") + 1).alias("n_rows"))
    files_df = with_running_totals(
        row_counts_df,
        {"start": F.col("n_rows")},
        [part_number, F.length("file"), "file"],
        including_own=False,
    )
    offsets_df = broadcast_if_small(
        materialize(files_df.select("file", "start"), "file-starts")
    )
    numbered_document = F.col("document").withField(
        "sequence", F.col("start") + F.col("row")
    )
    return (
        indexed_df.join(offsets_df, "file")
        .select(numbered_document.alias("document"))
        .select("document.*")
    )
