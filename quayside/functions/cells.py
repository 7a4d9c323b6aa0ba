"""Parse spreadsheet string cells into dates, amounts, codes and labels.

Unparseable values become null. These functions never raise on invalid input and do not depend on the
session's ANSI mode or time zone.
"""

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

from quayside.schema import AMOUNT_TYPE, FIRST_YEAR, LAST_YEAR

# The characters with the Unicode White_Space property; the same set as \s in a (?U) pattern.
WHITESPACE_CHARS = "\t\n\v\f\r " + "".join(
    map(
        chr,
        (
            0x85,
            0xA0,
            0x1680,
            *range(0x2000, 0x200B),
            0x2028,
            0x2029,
            0x202F,
            0x205F,
            0x3000,
        ),
    )
)

# Placeholders that spreadsheets and export tools write for missing values.
MISSING_MARKERS = (
    "",
    "NA",
    "N/A",
    "n/a",
    "NULL",
    "null",
    "None",
    "NaN",
    "nan",
    "-NaN",
    "-nan",
    "#N/A",
    "#NA",
    "#N/A N/A",
    "<NA>",
    "1.#IND",
    "-1.#IND",
    "1.#QNAN",
    "-1.#QNAN",
)

_NUMBER_PATTERN = r"[+-]?(?:[0-9]++\.?[0-9]*|\.[0-9]+)(?:[eE][+-]?[0-9]+)?"
# Matches only the part of a number needed for a decimal cast, which rejects 0e99 and takes minutes on 1e-99999999.
# Zero needs no exponent, and four exponent digits are enough to determine underflow or overflow.
_SIGNIFICANT_PART_PATTERN = r"[-+0.]++(?=[eE])|[-+0-9.]+(?:[eE][+-]?0*[0-9]{1,4})?"

_YEAR_PATTERN = "(?:19|[2-9][0-9])[0-9][0-9]"
_ISO_DATE_PATTERN = (
    _YEAR_PATTERN + "-[0-9][0-9]-[0-9][0-9](?:[ T][0-9][0-9]:[0-9][0-9]:[0-9][0-9])?"
)
_MONTH_FIRST_DATE_PATTERN = f"([0-9][0-9]?)/([0-9][0-9]?)/({_YEAR_PATTERN})"

# Captures the value without surrounding whitespace or one trailing ".0". No match if the result is empty or "nan".
_CODE_PATTERN = r"(?Us)^\s*+(?!(?:nan)?(?:\.0)?\s*\z)(.*?)(?:\.0|(?<=\S))\s*+\z"


def regexp_extract_or_null(text: Column, pattern: str, group: int = 1) -> Column:
    """Extract a capture group from the leftmost match, or return null if there is no match.

    ``regexp_extract`` returns an empty string when nothing matches. Wrapping it in ``nullif`` would evaluate the
    regex twice, or on rows that never use the result, depending on the enclosing expression. Instead, the pattern
    is extended to consume the rest of the string, so ``regexp_extract_all`` returns at most one element.
    """
    return F.get(F.regexp_extract_all(text, F.lit(pattern + "(?s).*"), group), 0)


def strip(text: Column) -> Column:
    """Trim leading and trailing whitespace, including tabs and non-breaking spaces."""
    return F.btrim(text, F.lit(WHITESPACE_CHARS))


def null_if_empty(text: Column) -> Column:
    """Replace empty strings with null."""
    return F.nullif(text, F.lit(""))


def unless_missing(cell: Column) -> Column:
    """Replace exact matches of a missing-value marker with null, leaving other values unchanged."""
    return F.when(~cell.isin(*MISSING_MARKERS), cell)


def parse_amount(cell: Column) -> Column:
    """Parse a decimal number with an optional sign and exponent, rounded to six decimal places.

    Return null for thousands separators, non-numeric text, infinities and magnitudes of 1e18 or more.
    """
    extracted = regexp_extract_or_null(
        cell, rf"(?U)^\s*+(?={_NUMBER_PATTERN}\s*\z)({_SIGNIFICANT_PART_PATTERN})"
    )
    # Fast path: nearly all cells contain plain digits, which parse in a third of the time of the general case.
    return (
        F.when(cell.rlike(r"^[0-9.]+\z"), cell)
        .otherwise(extracted)
        .try_cast(AMOUNT_TYPE)
    )


def parse_date(cell: Column, formats: Sequence[str] = ()) -> Column:
    """Parse a valid date from 1900 onward as a ``timestamp_ntz``.

    ISO dates, with or without a time component, and month-first ``M/d/yyyy`` dates are always supported.
    ``formats`` lists Spark date patterns to try first, such as ``d/M/yyyy`` for a day-first source.
    """
    month_first_pattern = rf"(?U)^\s*{_MONTH_FIRST_DATE_PATTERN}\s*\z"
    iso_string = (
        F.when(cell.rlike(rf"^{_ISO_DATE_PATTERN}\z"), cell)
        .when(
            cell.rlike(month_first_pattern),
            F.regexp_replace(cell, month_first_pattern, "$3-$1-$2"),
        )
        .otherwise(regexp_extract_or_null(cell, rf"(?U)^\s*({_ISO_DATE_PATTERN})\s*\z"))
    )
    dates = [F.try_to_date(strip(cell), pattern) for pattern in formats]
    candidates = [
        F.when(F.year(date).between(FIRST_YEAR, LAST_YEAR), date.cast("timestamp_ntz"))
        for date in dates
    ]
    return F.coalesce(*candidates, iso_string.try_cast("timestamp_ntz"))


def tidy_code(cell: Column) -> Column:
    """Trim a trader or commodity code and remove the ``.0`` suffix that spreadsheets append to numbers."""
    return F.when(cell.rlike(r"^[0-9]+\z"), cell).otherwise(
        regexp_extract_or_null(unless_missing(cell), _CODE_PATTERN)
    )


def tidy_label(cell: Column) -> Column:
    """Trim and uppercase a port or unit label, returning null if the result is empty."""
    return null_if_empty(F.upper(strip(cell)))
