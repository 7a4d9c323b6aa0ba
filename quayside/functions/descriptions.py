"""Extract the model, quantity, unit, price and capacity from a free-text goods description.

The extractors expect uppercase text (see :func:`normalize_description`) and use the leftmost match. They
are independent of each other, so Spark evaluates only those whose result is used.

Two regex optimizations speed up the patterns without changing what they match. Patterns that start with
digits use a negative lookbehind to avoid starting mid-number, which keeps matching linear on long packing
lists. Patterns that start with an alternation of words check the first letter with a lookahead.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

from quayside.functions.cells import regexp_extract_or_null
from quayside.schema import AMOUNT_TYPE

# Patterns for the description formats found in the source data.
MODEL_BEFORE_DELIMITER = (
    r"(?U)^\s*((?:[-/0-9A-Z]++\s+){0,3}[-/0-9A-Z]+)\s*(?:[(/]|QTY|USD|CNY|INR)"
)
FIRST_FOUR_WORDS = r"(?U)^\s*(\S+(?:\s+\S+){0,3})"
QUANTITY_AFTER_LABEL = r"(?U)QTY[-:\s]*([0-9.,]+)"
QUANTITY_BEFORE_UNIT = r"(?U)(?<![0-9,])([0-9,]++)\s*(?:PCS|PIECES|SETS?|KGS?)\b"
UNIT_WORD = r"(?U)(?=[PSKN])\b(PCS|PIECES|SETS?|KGS?|NOS)\b"
PRICE_AFTER_CURRENCY = r"(?U)(?=[UCI])(USD:?|CNY:?|INR)\s*([0-9]+(?:\.[0-9]+)?)"
PRICE_PER_UNIT = r"(?U)(?<![0-9])([0-9]++\.[0-9]++)\s*(?:PER|/)"
CAPACITY = r"(?U)(?<![0-9])([0-9]++(?:,[0-9]{3})*+(?:\.[0-9]++)?)\s*(ML|LTR|L)\b"

# More permissive patterns, not used in the report. They flag values that the patterns above miss or misparse.
DECIMAL_BEFORE_UNIT = (
    r"(?U)(?<![0-9,])([0-9,]++(?:\.[0-9]++)?)\s*(?:PCS|PIECES|SETS?|KGS?)\b"
)
SEPARATED_PRICE = r"(?U)(?:USD:?|CNY:?|INR)\s*([0-9]++(?:,[0-9]{3})*+(?:\.[0-9]+)?)"
PRICE_BEFORE_CURRENCY = r"(?U)(?<![-/.,0-9A-Z])([0-9]++(?:,[0-9]{3})*+(?:\.[0-9]++)?)\s*(?:USD|CNY|INR)(?![A-Z])"


def _parse_matched_amount(matched_text: Column) -> Column:
    """Cast a matched string of digits, periods and commas to an amount, or null if it is not a valid number."""
    return F.replace(matched_text, F.lit(",")).try_cast(AMOUNT_TYPE)


def normalize_description(description: Column) -> Column:
    """Uppercase a description for pattern matching, replacing null with an empty string."""
    return F.upper(F.coalesce(description, F.lit("")))


def extract_ngrams(text: Column, max_words: int) -> Column:
    """Return the distinct n-grams of up to ``max_words`` words. Words must be separated by single spaces."""
    patterns = (
        rf"(?:^| )(?=([^ ]+(?: [^ ]+){{{extra_words}}}))[^ ]+"
        for extra_words in range(max_words)
    )
    return F.array_distinct(
        F.concat(*(F.regexp_extract_all(text, F.lit(pattern)) for pattern in patterns))
    )


def model(text: Column) -> Column:
    """Extract up to four leading tokens before a parenthesis, slash, QTY or currency, or else the first four words."""
    normalized_words = F.regexp_replace(
        F.regexp_extract(text, FIRST_FOUR_WORDS, 1), r"(?U)\s+", " "
    )
    # Fast path: most descriptions start with ASCII words separated by single spaces, so a substring is enough.
    first_words = F.when(
        text.rlike("^(?:[!-~]+ ){4}"), F.substring_index(text, " ", 4)
    ).otherwise(normalized_words)
    return F.coalesce(regexp_extract_or_null(text, MODEL_BEFORE_DELIMITER), first_words)


def quantity(text: Column) -> Column:
    """Extract the number after QTY or, only if that does not match, the number before a unit."""
    return _parse_matched_amount(
        F.coalesce(
            regexp_extract_or_null(text, QUANTITY_AFTER_LABEL),
            regexp_extract_or_null(text, QUANTITY_BEFORE_UNIT),
        )
    )


def unit(text: Column) -> Column:
    """Extract the first unit that appears as a whole word."""
    return regexp_extract_or_null(text, UNIT_WORD)


def price(text: Column) -> Column:
    """Extract the number after a currency code or, only if that does not match, a decimal before PER or a slash.

    No currency conversion is applied.
    """
    return _parse_matched_amount(
        F.coalesce(
            regexp_extract_or_null(text, PRICE_AFTER_CURRENCY, 2),
            regexp_extract_or_null(text, PRICE_PER_UNIT),
        )
    )


def currency(text: Column) -> Column:
    """Extract the currency code that precedes the price, if any."""
    return F.substring(regexp_extract_or_null(text, PRICE_AFTER_CURRENCY), 1, 3)


def extract_decimal_quantity(text: Column) -> Column:
    """What :func:`quantity` would find before a unit word if it knew decimal points; null where QTY decides."""
    return F.when(
        ~text.rlike(QUANTITY_AFTER_LABEL),
        _parse_matched_amount(regexp_extract_or_null(text, DECIMAL_BEFORE_UNIT)),
    )


def extract_price_with_separators(text: Column) -> Column:
    """What :func:`price` would find after a currency if it read on past thousands separators."""
    return _parse_matched_amount(regexp_extract_or_null(text, SEPARATED_PRICE))


def extract_price_before_currency(text: Column) -> Column:
    """Extract a number before a currency code, which :func:`price` misses. Ignore QTY values and model numbers."""
    return _parse_matched_amount(
        regexp_extract_or_null(
            F.regexp_replace(text, QUANTITY_AFTER_LABEL, "QTY"), PRICE_BEFORE_CURRENCY
        )
    )


def capacity_value(text: Column) -> Column:
    """Extract the first number followed by ML, L or LTR."""
    return _parse_matched_amount(regexp_extract_or_null(text, CAPACITY))


def capacity_unit(text: Column) -> Column:
    """Extract the unit of :func:`capacity_value` without normalizing it."""
    return regexp_extract_or_null(text, CAPACITY, 2)


def extract_model_name(parsed_model: Column) -> Column:
    """Extract the model tokens that contain no digits, joined by single spaces."""
    return F.array_join(
        F.regexp_extract_all(parsed_model, F.lit(r"(?U)(?<!\S)[^\s0-9]++(?!\S)"), 0),
        " ",
    )


def extract_model_number(parsed_model: Column) -> Column:
    """Extract the first model token that contains both a letter and a digit."""
    return regexp_extract_or_null(
        parsed_model, r"(?U)(?<!\S)(?=\S*[0-9])(?=\S*[A-Z])(\S+)"
    )
