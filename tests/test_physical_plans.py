"""Test physical plan properties that do not affect query results but determine performance at scale."""

import re

import pytest

from quayside.operators.lines import build_cleaned_data
from quayside.queries import inputs
from quayside.queries.catalogue import get_all_queries

JIT_METHOD_SIZE_LIMIT = 8000


@pytest.fixture
def plan(spark, small_dir, settings, capsys):
    settings(
        {
            "spark.sql.adaptive.enabled": "false",
            "spark.sql.maxMetadataStringLength": "1000",
        }
    )

    def explain(query, mode="simple"):
        (
            get_all_queries()[query](spark, small_dir)
            if isinstance(query, str)
            else query
        ).explain(mode)
        return capsys.readouterr().out

    return explain


def test_scans_prune_unused_columns(plan):
    assert re.findall("ReadSchema: (.*)", plan("hsn_frequency")) == [
        "struct<date:string,hs_code:string>"
    ]
    assert "goods_description" not in plan("supplier_turnover")


def test_filter_on_parsed_columns_does_not_duplicate_parsing(plan):
    plan_text = plan("growth_price_volume")
    assert (
        plan_text.count("QTY[-:")
        == plan_text.count("QTY|USD|CNY|INR")
        == plan_text.count("$3-$1-$2")
        == 1
    )


@pytest.mark.parametrize(
    "query",
    ["typed_shipments", "unit_economics", "extract_capacity", "declared_vs_described"],
)
def test_row_level_queries_have_no_shuffle_or_python_udf(plan, query):
    assert not re.search("Exchange|Python|Arrow", plan(query))


@pytest.mark.parametrize(
    "query",
    ["classify_shipments", "described_prices_converted", "top_supplier_shipments"],
)
def test_small_tables_are_broadcast(plan, query):
    assert set(re.findall(r"\w+Join\b|CartesianProduct", plan(query))) == {
        "BroadcastHashJoin"
    }


def test_top_suppliers_window_limit_is_applied_before_shuffle(plan):
    plan_text = plan("supplier_concentration")
    assert re.search("WindowGroupLimit.*Partial", plan_text)
    assert plan_text.count("FileScan") == 1


def test_codegen_methods_stay_below_jit_size_limit(spark, small_dir, plan):
    cleaned_df = build_cleaned_data(
        inputs.load_raw_lines(spark, small_dir), inputs.lookup(spark, small_dir)
    )
    for query in (
        cleaned_df,
        "subcategory_by_keyword",
        "dashboard_cube",
        "source_file_quality",
    ):
        method_sizes = re.findall(r"maxMethodCodeSize:(\d+)", plan(query, "codegen"))
        assert 0 < max(map(int, method_sizes)) < JIT_METHOD_SIZE_LIMIT
