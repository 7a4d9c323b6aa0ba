"""Column expressions shared by the document operators."""

from pyspark.sql import Column
from pyspark.sql import functions as F

_WORD_PATTERN = r"[^\x20\x09-\x0D]+"
# Single spaces are not matched, which saves one replacement per word.
_IRREGULAR_WHITESPACE_PATTERN = r"[\x20\x09-\x0D]{2,}|[\x09-\x0D]"


def doc_id() -> Column:
    """Return the ``doc_id`` column cast to bigint."""
    return F.col("doc_id").cast("bigint").alias("doc_id")


def text_or_empty() -> Column:
    """Return the ``text`` column with nulls replaced by empty strings."""
    return F.coalesce(F.col("text").cast("string"), F.lit("")).alias("text")


def document_struct() -> Column:
    """Pack all columns into a ``document`` struct to avoid name collisions with an operator's internal columns."""
    return F.struct("*").alias("document")


def split_words(text: Column) -> Column:
    """Split text into words on ASCII whitespace."""
    return F.regexp_extract_all(text, F.lit(_WORD_PATTERN), 0)


def normalize_whitespace(text: Column) -> Column:
    """Collapse each run of ASCII whitespace into a single space."""
    return F.regexp_replace(text, _IRREGULAR_WHITESPACE_PATTERN, " ")
