"""Test the operators that split large groups across tasks against pure-Python references on small inputs."""

import random
import statistics
from collections import Counter, defaultdict
from itertools import accumulate, combinations, groupby

import pytest
from pyspark.sql import functions as F

from quayside.operators import medians
from quayside.operators.components import connected_components
from quayside.operators.consignments import find_cooccurring_codes
from quayside.operators.duty import clipped_duty_thresholds, duty_audit_sample
from quayside.operators.ordering import (
    with_previous_row,
    with_rank,
    with_running_totals,
)
from quayside.sources.scratch import materialize
from tests.helpers import assert_same_rows, make_line, rows, make_valued_df

pytestmark = pytest.mark.usefixtures("like_a_cluster")


@pytest.fixture(scope="module")
def skewed():
    """Return sorted (group, key, amount) rows, with over half of them in one group."""
    rng = random.Random(4)
    return sorted(
        (rng.choice([5, rng.randrange(300)]), key, rng.randrange(-3, 4))
        for key in range(2000)
    )


def group_by_key(records):
    return [list(group) for _, group in groupby(records, key=lambda record: record[0])]


@pytest.mark.parametrize("including_own", [True, False])
def test_running_totals(spark, skewed, including_own):
    df = spark.createDataFrame(skewed, "grp int, key int, amount int")
    result_df = with_running_totals(
        df, {"total": F.col("amount")}, ["key"], ["grp"], including_own
    )
    assert rows(result_df) == [
        (*record, total if including_own else total - record[2])
        for group in group_by_key(skewed)
        for record, total in zip(group, accumulate(record[2] for record in group))
    ]


def test_global_rank(spark, skewed):
    result_df = with_rank(
        spark.createDataFrame(skewed, "grp int, key int, amount int"),
        "place",
        [F.desc("amount"), "key"],
    )
    sorted_records = sorted(skewed, key=lambda record: (-record[2], record[1]))
    assert rows(result_df, "place", "key") == [
        (rank, record[1]) for rank, record in enumerate(sorted_records, start=1)
    ]


@pytest.mark.parametrize("large_group", [1, 200, 10**6])
def test_previous_row(spark, skewed, large_group):
    df = spark.createDataFrame(skewed, "grp int, key int, amount int")
    result_df = with_previous_row(df, "previous", ["key"], ["grp"], large_group)
    assert rows(result_df, "grp", "key", F.col("previous.key").alias("before")) == [
        (record[0], record[1], previous and previous[1])
        for group in group_by_key(skewed)
        for record, previous in zip(group, [None, *group])
    ]


@pytest.mark.parametrize("max_values", [3, 1000, 10**6])
def test_medians_are_exact_for_any_number_of_refinement_passes(spark, max_values):
    rng = random.Random(5)
    samples = {
        "spread, even": [rng.lognormvariate(0, 3) for _ in range(30_000)],
        "spread, odd": [rng.gauss(0, 1) for _ in range(5001)],
        "sorted": list(map(float, range(9000))),
        "constant": [0.3] * 2000,
        "two halves": [1.0] * 1000 + [2.0] * 1000,
        "spike beside the middle": [0.0] * 1500 + [rng.random() for _ in range(1501)],
        "few values": [float(rng.randrange(4)) for _ in range(3000)],
        **{
            f"{size} values": [rng.random() for _ in range(size)]
            for size in range(1, 12)
        },
    }
    records = [(name, x) for name, values in samples.items() for x in values]
    df = spark.createDataFrame(records, "grp string, x double")
    result_df = medians.compute_group_medians(
        materialize(df, "samples"), ["grp"], "x", "median", max_values=max_values
    )
    assert dict(rows(result_df)) == {
        name: statistics.median(values) for name, values in samples.items()
    }


def test_connected_components_of_chain_star_and_pair_graphs(spark):
    chain = list(range(150))
    star = list(range(1000, 1400))
    edges = [
        *zip(chain, chain[1:]),
        *((leaf, star[-1]) for leaf in star[:-1]),
        (5000, 5001),
        (5001, 5000),
    ]
    nodes_by_component = defaultdict(list)
    for node, component in rows(
        connected_components(spark.createDataFrame(edges, "left int, right int"))
    ):
        nodes_by_component[component].append(node)
    assert sorted(nodes_by_component.values()) == [chain, star, [5000, 5001]]


@pytest.mark.parametrize("min_together", [1, 3])
def test_cooccurrence_counts_are_exact_for_large_consignments(spark, min_together):
    rng = random.Random(6)
    codes = [str(code) for code in range(100, 160)]
    consignments = [
        codes,
        codes,
        codes[:25],
        *(rng.choices(codes, k=rng.randrange(1, 7)) for _ in range(80)),
    ]
    lines = [
        make_line(iec=supplier, code=code)
        for supplier, consignment in enumerate(consignments)
        for code in consignment
    ]
    code_counts = Counter(
        code for consignment in consignments for code in set(consignment)
    )
    pair_counts = Counter(
        pair
        for consignment in consignments
        for pair in combinations(sorted(set(consignment)), 2)
    )
    assert_same_rows(
        rows(
            find_cooccurring_codes(
                make_valued_df(spark, lines), min_together, codes_per_block=4
            )
        ),
        [
            (
                a,
                b,
                count,
                code_counts[a],
                code_counts[b],
                count * len(consignments) / (code_counts[a] * code_counts[b]),
            )
            for (a, b), count in pair_counts.items()
            if count >= min_together
        ],
    )


def test_cooccurrence_avoids_pair_explosion_for_huge_consignment(spark):
    lines = [make_line(iec="hot", code=code) for code in range(60_000)]
    lines += [
        make_line(iec=supplier, code=code) for supplier in "ab" for code in (7, 8)
    ]
    assert rows(find_cooccurring_codes(make_valued_df(spark, lines))) == [
        ("7", "8", 3, 3, 3, 1)
    ]


def test_clipping_stops_after_ten_iterations(spark):
    duties = [1] * 200 + [10**power for power in range(2, 15)]
    thresholds_df = clipped_duty_thresholds(
        make_valued_df(
            spark, [make_line(code=1, value=10, duty=duty) for duty in duties]
        )
    )
    assert rows(thresholds_df, "rated_lines", "kept_lines", "rounds") == [
        (213, 203, 10)
    ]


def test_audit_sample_line_intervals_include_upper_bound(spark):
    lines_df = make_valued_df(
        spark, [make_line(i * 10**5, value=1) for i in range(-100, 100)]
    )
    assert rows(duty_audit_sample(lines_df), "line_id", "hits") == [
        (i * 10**5, 1) for i in range(-100, 100, 2)
    ]
