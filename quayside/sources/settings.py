"""Session-level config defaults for steps that need a setting Spark does not expose per operation."""

from collections import Counter
from collections.abc import Iterator
from contextlib import contextmanager
from threading import Lock

from pyspark.sql import SparkSession

_settings_lock = Lock()
_ref_counts: Counter[tuple] = Counter()


@contextmanager
def default_setting(spark: SparkSession, key: str, value: int) -> Iterator[None]:
    """Set a config value until the last thread using it exits its block. An explicit session value takes precedence."""
    ref_key = spark._jsparkSession, key
    with _settings_lock:
        if applied := ref_key in _ref_counts or spark.conf.get(key, None) is None:
            spark.conf.set(key, value)
            _ref_counts[ref_key] += 1
    try:
        yield
    finally:
        if applied:
            with _settings_lock:
                _ref_counts[ref_key] -= 1
                if not _ref_counts[ref_key]:
                    del _ref_counts[ref_key]
                    spark.conf.unset(key)


def set_session_default(spark: SparkSession, key: str, value: int) -> None:
    """Set a config value and leave it set, for DataFrames that are evaluated lazily after their step returns.

    An explicit session value takes precedence, as does an enclosing :func:`default_setting`, which still unsets on exit.
    """
    with _settings_lock:
        if spark.conf.get(key, None) is None:
            spark.conf.set(key, value)
