import math
from collections import Counter

import pytest
from pyspark.sql import functions as F

from quayside.operators import sketches
from quayside.operators.classification import classify
from quayside.queries import inputs
from tests.helpers import rows


@pytest.fixture(params=["medium_dir", "odd_dir"])
def data_dir(request):
    return request.getfixturevalue(request.param)


def assert_frequent_models_found(lines_df):
    exact_counts = Counter(
        model
        for model in lines_df.select("PARSED_MODEL").toArrow()[0].to_pylist()
        if model
    )
    result = rows(sketches.approx_frequent_models(lines_df))
    expected_total = exact_counts.total()
    assert {row[0] for row in result} >= {
        model
        for model, count in exact_counts.items()
        if count >= 0.002 * expected_total
    }
    for model, estimate, total in result:
        assert total == expected_total
        assert exact_counts[model] >= 0.001 * total
        assert abs(estimate - exact_counts[model]) <= 0.0005 * total


def test_frequent_models(spark, data_dir):
    assert_frequent_models_found(inputs.load_valued_lines(spark, data_dir))


def test_frequent_models_when_cardinality_exceeds_sketch_capacity(spark):
    row_id = F.col("id")
    model = (
        F.when(row_id % 500 < 100, row_id % 500)
        .when(row_id % 1100 < 300, -(row_id % 1100))
        .otherwise(row_id + 500)
    )
    assert_frequent_models_found(
        spark.range(400_000).select(model.cast("string").alias("PARSED_MODEL"))
    )
