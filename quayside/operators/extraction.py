"""Add the attributes found in ``GOODS_DESCRIPTION`` to each line, with built-in expressions only."""

from functools import cache

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quayside.functions import descriptions
from quayside.schema import UNKNOWN_MODEL

MILLILITRES_PER_LITRE = 1000

_ATTRIBUTE_EXTRACTORS = {
    "PARSED_MODEL": descriptions.model,
    "PARSED_QTY": descriptions.quantity,
    "PARSED_UNIT": descriptions.unit,
    "PARSED_UNITPRICE_USD": descriptions.price,
    "PARSED_CURRENCY": descriptions.currency,
    "capacity_value": descriptions.capacity_value,
    "capacity_unit": descriptions.capacity_unit,
}


@cache
def _extract_attribute(name: str) -> Column:
    return _ATTRIBUTE_EXTRACTORS[name](
        descriptions.normalize_description(F.col("GOODS_DESCRIPTION"))
    )


def _with_attributes(lines: DataFrame, *names: str) -> DataFrame:
    return lines.withColumns({name: _extract_attribute(name) for name in names})


def extract_model(lines: DataFrame) -> DataFrame:
    """Add ``PARSED_MODEL``, which is empty text for a line without a description."""
    return _with_attributes(lines, "PARSED_MODEL")


def extract_quantity(lines: DataFrame) -> DataFrame:
    """Add ``PARSED_QTY``."""
    return _with_attributes(lines, "PARSED_QTY")


def extract_unit(lines: DataFrame) -> DataFrame:
    """Add ``PARSED_UNIT``, as written: synonyms are not merged."""
    return _with_attributes(lines, "PARSED_UNIT")


def extract_price(lines: DataFrame) -> DataFrame:
    """Add ``PARSED_UNITPRICE_USD`` and ``PARSED_CURRENCY``. Despite its name, the price is in that currency."""
    return _with_attributes(lines, "PARSED_UNITPRICE_USD", "PARSED_CURRENCY")


def parse_descriptions(lines: DataFrame) -> DataFrame:
    """Add the model, quantity, unit, price and currency."""
    return _with_attributes(
        lines,
        "PARSED_MODEL",
        "PARSED_QTY",
        "PARSED_UNIT",
        "PARSED_UNITPRICE_USD",
        "PARSED_CURRENCY",
    )


def extract_capacity(lines: DataFrame) -> DataFrame:
    """Add a container's ``capacity_value`` and ``capacity_unit`` as written, and ``capacity_ml`` for comparing."""
    factor = F.when(F.col("capacity_unit") == "ML", 1).otherwise(MILLILITRES_PER_LITRE)
    return _with_attributes(lines, "capacity_value", "capacity_unit").withColumn(
        "capacity_ml", F.col("capacity_value") * factor
    )


def extract_model_parts(lines: DataFrame) -> DataFrame:
    """Split ``PARSED_MODEL`` into ``model_name`` and ``model_number``."""
    model = F.col("PARSED_MODEL")
    return lines.withColumns(
        {
            "model_name": descriptions.extract_model_name(model),
            "model_number": descriptions.extract_model_number(model),
        }
    )


def fill_missing_model(lines: DataFrame) -> DataFrame:
    """Give a label to lines whose model is null, as it can be in a table parsed elsewhere."""
    return lines.withColumn(
        "PARSED_MODEL", F.coalesce("PARSED_MODEL", F.lit(UNKNOWN_MODEL))
    )
