"""Judge each fetched URL by a block and allow list as it stood at the time of the fetch.

A rule is a domain with an optional path, such as ``example.org`` or ``example.org/forum``. It covers that domain's
subdomains and everything below that path, by whole labels and segments. Case counts only in the path, and
scheme, user, port, query and fragment never do. Only built-in functions are used.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quayside.llm.columns import document_struct
from quayside.operators.joins import broadcast_if_small
from quayside.operators.ordering import with_rank, with_running_totals
from quayside.sources.scratch import materialize

# Of entries for one rule at the same instant, the later action in this list wins.
ACTIONS = ("remove", "allow", "block")
VERDICT_COLUMNS = ("blocked", "rule", "action", "valid_from", "valid_to")

_URL_PATTERN = r"^\s*(?:[A-Za-z][A-Za-z0-9+.-]*+:(?=//))?(?://)?(?:[^/?#]*@)?(\[[^\]/?#]*\]|[^/?#:\s]*)[^/?#]*([^?#\s]*)"


def _parse_url_parts(url: Column) -> list[Column]:
    """The ``labels`` of a URL's host and the ``segments`` of its path."""
    host = F.lower(F.regexp_extract(url, _URL_PATTERN, 1))
    path = F.regexp_extract(url, _URL_PATTERN, 2)
    return [
        F.array_remove(F.split(host, r"\."), "").alias("labels"),
        F.array_remove(F.split(path, "/"), "").alias("segments"),
    ]


def _build_rule_key(labels: Column, segments: Column) -> Column:
    return F.concat_ws("/", F.array_join(labels, "."), segments)


def _candidate_rule_keys() -> Column:
    """The rules that would cover a URL: one for each of the ``shapes``, in labels and segments, that it reaches."""

    def covering(shape: Column) -> Column:
        n_labels = shape["n_labels"]
        n_segments = shape["n_segments"]
        rule = _build_rule_key(
            F.slice("labels", -n_labels, n_labels), F.slice("segments", 1, n_segments)
        )
        return F.when(
            (n_labels <= F.size("labels")) & (n_segments <= F.size("segments")), rule
        )

    return F.array_compact(F.transform("shapes", covering))


def build_validity_intervals(entries: DataFrame) -> DataFrame:
    """Turn dated entries into the numbered ``version``s of each ``rule``, from ``valid_from`` to before ``valid_to``.

    An entry has a ``rule``, an ``action`` out of ``ACTIONS``, ``listed_at`` and optionally ``expires_at``. It holds
    until it expires or the rule's next entry, and ``valid_to`` is null if neither comes. Entries without a host,
    a time or a known action are ignored, and repeated ones count once.
    """
    expiry = F.col("expires_at") if "expires_at" in entries.columns else F.lit(None)
    dated = entries.select(
        *_parse_url_parts(F.col("rule")),
        F.col("listed_at").cast("timestamp_ntz").alias("valid_from"),
        F.struct(
            F.array_position(F.lit(list(ACTIONS)), F.lower("action")).alias(
                "precedence"
            ),
            expiry.isNull().alias("lasting"),
            expiry.cast("timestamp_ntz").alias("expires_at"),
            F.lower("action").alias("action"),
        ).alias("change"),
    ).filter(
        (F.size("labels") > 0)
        & F.col("valid_from").isNotNull()
        & (F.col("change.precedence") > 0)
    )
    changes = dated.groupBy(
        _build_rule_key(F.col("labels"), F.col("segments")).alias("rule"),
        F.size("labels").alias("n_labels"),
        F.size("segments").alias("n_segments"),
        "valid_from",
    ).agg(F.max("change").alias("change"))
    versions = materialize(
        with_rank(changes, "version", ["valid_from"], by=["rule"]), "list-versions"
    )
    successors = versions.select(
        "rule",
        (F.col("version") - 1).alias("version"),
        F.col("valid_from").alias("next"),
    )
    valid_to = F.least("next", "change.expires_at").alias("valid_to")
    return versions.join(successors, ["rule", "version"], "left").select(
        "rule",
        "n_labels",
        "n_segments",
        "version",
        "change.action",
        "valid_from",
        valid_to,
    )


def _join_entries_as_of(fetches: DataFrame, intervals: DataFrame) -> DataFrame:
    """The as-of join: each fetch with the version of its ``rule`` that held at its time.

    Fetches and versions share one timeline per rule, on which the running count of versions is the number of the
    latest. The timeline is cut into ranges, so neither a much-fetched nor a much-changed rule burdens one task.
    """
    rules = broadcast_if_small(intervals.filter(F.col("version") == 1).select("rule"))
    starts = intervals.select(
        "rule", F.col("valid_from").alias("at"), F.lit(None).cast("string").alias("url")
    )
    timeline = fetches.join(rules, "rule", "left_semi").unionByName(starts)
    # A null sorts first, so a version already holds at the very instant of its start.
    counted = with_running_totals(
        timeline,
        {"version": F.col("url").isNull().cast("int")},
        ["at", "url"],
        by=["rule"],
    )
    return (
        counted.filter(F.col("url").isNotNull())
        .join(
            broadcast_if_small(intervals.filter(F.col("action") != "remove")),
            ["rule", "version"],
        )
        .filter(F.col("valid_to").isNull() | (F.col("at") < F.col("valid_to")))
    )


def apply_url_rules(captures: DataFrame, entries: DataFrame) -> DataFrame:
    """Every capture, by its ``url`` and ``fetched_at``, with whether it is ``blocked`` and the entry that decides.

    Of the rules in force the one with the longest domain decides, and then the one with the longest path. A capture
    that none covers is not blocked, nor is one without a host or a time. Repeated captures all get the verdict.
    The captures' columns are kept, but for those named in ``VERDICT_COLUMNS``. Either table may be empty.
    """
    intervals = materialize(build_validity_intervals(entries), "list-intervals")
    # However long the list, its rules come in a few depths.
    shapes = (
        intervals.agg(F.collect_set(F.struct("n_labels", "n_segments")))
        .scalar()
        .alias("shapes")
    )
    url = F.col("url").cast("string").alias("url")
    at = F.col("fetched_at").cast("timestamp_ntz").alias("at")
    rows = captures.drop(*VERDICT_COLUMNS).select(url, at, document_struct())
    fetches = rows.filter(F.col("at").isNotNull()).select(
        "url", "at", *_parse_url_parts(F.col("url")), shapes
    )
    verdicts = (
        _join_entries_as_of(
            fetches.select(
                "url", "at", F.explode(_candidate_rule_keys()).alias("rule")
            ),
            intervals,
        )
        .groupBy("url", "at")
        .agg(
            F.max(F.struct("n_labels", "n_segments", *VERDICT_COLUMNS[1:])).alias(
                "entry"
            )
        )
    )
    return rows.join(
        broadcast_if_small(materialize(verdicts, "verdicts")), ["url", "at"], "left"
    ).select(
        "document.*",
        F.col("entry.action").eqNullSafe("block").alias("blocked"),
        *(F.col("entry")[name].alias(name) for name in VERDICT_COLUMNS[1:]),
    )
