from pyspark.sql import functions as F

from quayside.operators import joins
from quayside.operators.classification import classify
from quayside.operators.medians import compute_group_medians
from quayside.queries import inputs
from quayside.sources.scratch import materialize
from tests.helpers import rows

# Lower the AQE thresholds so that a few hundred kilobytes under one join key count as skew.
LOW_SKEW_THRESHOLD_CONF = {
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "10k",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "10k",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "false",
}


def get_final_plan(df, capsys):
    df.collect()
    df.explain()
    return capsys.readouterr().out.split("== Initial Plan ==")[0]


def create_skewed_df(spark):
    key = F.when(F.col("id") % 2 == 0, 0).otherwise(F.col("id") % 1000).alias("key")
    return materialize(
        spark.range(100_000, numPartitions=8).select(key, F.rand(1).alias("amount")),
        "rows",
    )


def test_small_join_side_is_broadcast(spark, like_a_cluster, capsys):
    df = create_skewed_df(spark)
    assert "BroadcastHashJoin" in get_final_plan(
        df.join(joins.join_side(df.groupBy("key").count()), "key"), capsys
    )


def test_uses_skew_join_above_broadcast_threshold(
    spark, like_a_cluster, settings, monkeypatch, capsys
):
    settings(LOW_SKEW_THRESHOLD_CONF)
    monkeypatch.setattr(joins, "MAX_BROADCAST_BYTES", 0)
    df = create_skewed_df(spark)
    assert "skew=true" in get_final_plan(
        df.join(joins.join_side(df.groupBy("key").count()), "key"), capsys
    )
    assert "skew=true" in get_final_plan(
        compute_group_medians(df, ["key"], "amount", "median"), capsys
    )


def test_classification_is_unchanged_above_broadcast_threshold(
    spark, like_a_cluster, odd_dir, monkeypatch
):
    lines_df = inputs.load_typed_lines(spark, odd_dir)
    lookup_df = inputs.lookup(spark, odd_dir)
    broadcast_rows = rows(classify(lines_df, lookup_df))
    monkeypatch.setattr(joins, "MAX_BROADCAST_BYTES", 0)
    assert rows(classify(lines_df, lookup_df)) == broadcast_rows
