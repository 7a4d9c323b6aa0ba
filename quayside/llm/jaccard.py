"""Exact Jaccard similarity self-join over the word shingles of documents, using vertical partitioning.

Shingles are sorted into a global order, rarest first, which is range-partitioned into fragments (Rong et al.,
ICDE 2017). Each shingle set is split into one segment per fragment. The overlap of two sets is computed
independently in each fragment, and the partial overlaps are summed per pair.

Three filters prune candidate pairs without introducing false negatives:

- Deduplication: documents with identical sets form an equivalence class, which is joined only once.
- Unique-shingle filter: a set with too many shingles that occur in no other set cannot have a match.
- Prefix filter: similar sets must share a shingle early in the order, with enough shingles remaining in both.

Shingles are compared by their 64-bit hashes. A text that is null or has no words yields an empty set and matches
nothing, and long texts are never truncated. Each row is processed using its own text, even if the row or its id is
duplicated. Rows with a null id are matched as usual, but a group's id is null only if it has no non-null id.
"""

from fractions import Fraction
from itertools import pairwise

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from quayside.llm.columns import doc_id, document_struct, text_or_empty
from quayside.llm.shingles import count_private_shingles, shingle_sets
from quayside.operators.components import connected_components
from quayside.operators.joins import broadcast_if_small
from quayside.sources.scratch import materialize, materialize_with_metrics

SHINGLE_WIDTH = 5
SIMILARITY_THRESHOLD = 0.8
NUM_FRAGMENTS = 8

_HASH_BITS = 57


class JaccardJoin:
    """Self-join that links documents whose similarity is at least ``threshold``. Segments are built on construction."""

    def __init__(
        self,
        documents: DataFrame,
        width: int = SHINGLE_WIDTH,
        threshold: float = SIMILARITY_THRESHOLD,
        num_fragments: int = NUM_FRAGMENTS,
    ):
        if width < 1 or num_fragments < 1 or not 0 < threshold <= 1:
            raise ValueError(
                "width and fragments must be at least 1, and threshold above 0 and at most 1"
            )
        self._threshold = Fraction(threshold).limit_denominator(10**6)
        self._rows = materialize(
            shingle_sets(documents, width, with_shingles=False), "shingle-sets"
        )
        self._classes = materialize(self._screened_classes(documents, width), "classes")
        self._sets = materialize(
            self._segmented(self._open_sets(documents, width), num_fragments),
            "segments",
        )

    def _reaches(self, numerator: Column, denominator: Column) -> Column:
        """Check whether ``numerator / denominator`` is at least the threshold, using integer arithmetic."""
        return (
            numerator.cast("bigint") * self._threshold.denominator
            >= denominator * self._threshold.numerator
        )

    def _is_enough(self, overlap: Column, size: Column, other_size: Column) -> Column:
        return self._reaches(overlap, size + other_size - overlap)

    def _screened_classes(self, documents: DataFrame, width: int) -> DataFrame:
        """Assign a ``node`` id to each distinct non-empty set that has duplicates or is a match candidate (``open``)."""
        n_shingles = self._rows.agg(F.sum("size")).first()[0] or 0
        # Sampling twice the allowed fraction of unique shingles prunes most sets. The rest remain candidates.
        private_counts = count_private_shingles(
            documents, width, n_shingles, float(min(2 * (1 - self._threshold), 1))
        )
        # If two sets collide on the owner id, use their combined size so that this remains an upper bound for both.
        max_overlap = F.sum("size").over(Window.partitionBy("owner")) - F.coalesce(
            "n_private", F.lit(0)
        )
        return (
            self._rows.filter(F.col("size") > 0)
            .groupBy("owner", "digest", "size")
            .agg(F.min("doc_id").alias("class_id"), F.count("*").alias("n_rows"))
            .join(private_counts, "owner", "left")
            .withColumn("open", self._reaches(max_overlap, F.col("size")))
            .filter(F.col("open") | (F.col("n_rows") > 1))
            .select(
                F.monotonically_increasing_id().alias("node"),
                "digest",
                "class_id",
                "open",
            )
        )

    def _open_sets(self, documents: DataFrame, width: int) -> DataFrame:
        """Compute the shingles of each candidate class from its lowest-id row. Duplicates of that row are retained."""
        candidate_classes = broadcast_if_small(
            self._classes.filter("open").select("node", "digest", "class_id")
        )
        is_representative = F.col("doc_id").eqNullSafe(F.col("class_id"))
        sets = shingle_sets(
            documents.select(doc_id(), text_or_empty()).join(
                candidate_classes, is_representative, "left_semi"
            ),
            width,
        )
        return materialize(
            sets.join(candidate_classes, "digest").select("node", "size", "shingles"),
            "open-sets",
        )

    def _segmented(self, sets: DataFrame, num_fragments: int) -> DataFrame:
        """Split each set's shared shingles into ``segments``, one sorted array of global sort keys per fragment."""
        postings = sets.select("node", "size", F.explode("shingles").alias("shingle"))
        shingle_counts = postings.groupBy("shingle").count().filter(F.col("count") > 1)
        shared_shingles = materialize(
            shingle_counts.select(
                "shingle", F.floor(F.log2("count")).alias("magnitude")
            ),
            "shared-shingles",
        )
        sort_key = F.shiftleft("magnitude", _HASH_BITS) + F.shiftrightunsigned(
            "shingle", 64 - _HASH_BITS
        )
        pivots = shared_shingles.agg(
            F.percentile_approx(
                sort_key, [i / num_fragments for i in range(num_fragments)]
            )
        ).first()[0]

        def build_segment(start: int, stop: int) -> Column:
            return F.filter("places", lambda key: key.between(start, stop - 1))

        segments = [
            build_segment(start, stop)
            for start, stop in pairwise([0, *(pivots or [])[1:], 2**63])
        ]
        log_frequency_sum = F.aggregate(
            "places", F.lit(0.0), lambda acc, key: acc + F.shiftright(key, _HASH_BITS)
        )
        return (
            postings.join(shared_shingles, "shingle")
            .groupBy("node", "size")
            .agg(F.sort_array(F.collect_set(sort_key)).alias("places"))
            .filter(self._reaches(F.size("places"), F.col("size")))
            .withColumns(
                {
                    "typicality": log_frequency_sum / F.col("size"),
                    "segments": F.array(*segments),
                }
            )
            .drop("places")
        )

    def _prefixes(self, sets: DataFrame) -> DataFrame:
        """Explode each set's prefix: the sort keys (``place``) that could be the first it shares with a match.

        ``rest`` is the number of keys remaining in the set, including the current one.
        """
        return (
            sets.withColumn(
                "n_shared",
                F.aggregate(
                    "segments", F.lit(0), lambda acc, segment: acc + F.size(segment)
                ),
            )
            .select("*", F.posexplode(F.flatten("segments")).alias("index", "place"))
            .withColumn("rest", F.col("n_shared") - F.col("index"))
            .filter(self._reaches(F.col("rest"), F.col("size")))
            .drop("segments", "n_shared", "index")
        )

    def _linked(self, pairs: DataFrame) -> DataFrame:
        """Verify candidate pairs by summing their per-fragment overlaps, and keep those that meet the threshold."""

        def explode_segments(side: str) -> DataFrame:
            segments = F.posexplode("segments").alias("fragment", f"{side}_segment")
            exploded = self._sets.select(
                F.col("node").alias(side), F.col("size").alias(f"{side}_size"), segments
            )
            return exploded.filter(F.size(f"{side}_segment") > 0)

        # Hubs skew the left key. Join the right segments first so Spark sees the full partition sizes and splits them.
        return (
            pairs.join(explode_segments("right"), "right")
            .join(explode_segments("left"), ["left", "fragment"])
            .groupBy("left", "right", "left_size", "right_size")
            .agg(
                F.sum(F.size(F.array_intersect("left_segment", "right_segment"))).alias(
                    "overlap"
                )
            )
            .filter(
                self._is_enough(
                    F.col("overlap"), F.col("left_size"), F.col("right_size")
                )
            )
        )

    def _pairs_with_hubs(self) -> DataFrame:
        """Pair each set with its hub: the set with the highest ``typicality`` that shares one of its prefix keys."""
        prefixes = self._prefixes(self._sets)
        hubs = materialize(
            prefixes.groupBy("place").agg(
                F.max(F.struct("typicality", "node")).alias("hub")
            ),
            "hubs",
        )
        return (
            prefixes.join(hubs, "place")
            .groupBy(F.col("node").alias("right"))
            .agg(F.max("hub")["node"].alias("left"))
            .filter(F.col("left") != F.col("right"))
        )

    def _pairs_between_groups(self, grouped_sets: DataFrame) -> DataFrame:
        """Generate all candidate pairs of sets with different ``group`` values.

        A set is joined to the members of another group only after passing a group-level bound, so a large group
        generates no pairs for prefix keys that no other group has.
        """
        prefixes = self._prefixes(grouped_sets).select(
            "place", "group", "node", "size", "rest"
        )
        # The smaller set of a matching pair can use an even shorter prefix.
        short_prefixes = prefixes.filter(
            self._is_enough(F.col("rest"), F.col("size"), F.col("size"))
        ).toDF("place", "other_group", "other", "other_size", "other_rest")
        group_bounds = short_prefixes.groupBy("place", "other_group").agg(
            F.min("other_size").alias("other_size"),
            F.max("other_rest").alias("other_rest"),
        )
        is_candidate = (F.col("other_size") <= F.col("size")) & self._is_enough(
            F.least("rest", "other_rest"), F.col("size"), F.col("other_size")
        )
        return (
            prefixes.join(materialize(group_bounds, "group-bounds"), "place")
            .filter((F.col("group") != F.col("other_group")) & is_candidate)
            .drop("other_size", "other_rest")
            .join(short_prefixes, ["place", "other_group"])
            .filter(is_candidate)
            .select(
                F.least("node", "other").alias("left"),
                F.greatest("node", "other").alias("right"),
            )
            .distinct()
        )

    def _grouped_around_hubs(self) -> DataFrame:
        """Assign each class a ``group`` by following verified hub links, which merges most of a near-duplicate cluster.

        A hub outranks its children in ``typicality``, so the links form trees, and each pointer-jumping iteration
        halves their height.
        """
        links = self._linked(materialize(self._pairs_with_hubs(), "pairs"))
        groups = materialize(
            links.select("right", "left").toDF("node", "group"), "groups"
        )
        n_updated = 1
        while n_updated:
            with_grandparents = groups.join(
                groups.toDF("group", "higher"), "group", "left"
            )
            with_grandparents, metrics = materialize_with_metrics(
                with_grandparents, "groups", moved=F.count("higher")
            )
            groups = with_grandparents.select(
                "node", F.coalesce("higher", "group").alias("group")
            )
            n_updated = metrics["moved"]
        grouped_classes = self._classes.join(groups, "node", "left").withColumn(
            "group", F.coalesce("group", "node")
        )
        return materialize(grouped_classes, "grouped-classes")

    def _families(self) -> DataFrame:
        """Assign each class its connected component (``family``) by verifying all cross-group candidate pairs."""
        classes = self._grouped_around_hubs()
        groups = classes.select("node", "group")
        pairs = materialize(
            self._pairs_between_groups(
                self._sets.join(broadcast_if_small(groups), "node")
            ),
            "pairs",
        )
        cross_group_links = (
            self._linked(pairs)
            .join(broadcast_if_small(groups.toDF("left", "left_group")), "left")
            .join(broadcast_if_small(groups.toDF("right", "right_group")), "right")
        )
        group_components = connected_components(
            cross_group_links.select("left_group", "right_group").toDF("left", "right")
        )
        component_key = F.array(
            "component", F.when(F.col("component").isNull(), F.col("group"))
        )
        class_components = classes.join(
            group_components.withColumnRenamed("node", "group"), "group", "left"
        )
        return materialize(
            class_components.select(
                "digest", "class_id", component_key.alias("family")
            ),
            "families",
        )

    def _labelled_rows(self, labels: DataFrame, label_col: str) -> DataFrame:
        return self._rows.join(
            broadcast_if_small(labels.select("digest", label_col)), "digest", "left"
        ).select(
            "doc_id",
            F.col("size").alias("n_shingles"),
            F.coalesce(label_col, "doc_id").alias(label_col),
        )

    def components(self) -> DataFrame:
        """Return each row's ``doc_id``, ``n_shingles`` and ``component_id``, the lowest id in its connected component."""
        classes = self._families()
        component_ids = materialize(
            classes.groupBy("family").agg(F.min("class_id").alias("component_id")),
            "smallest-ids",
        )
        labels = materialize(
            classes.join(broadcast_if_small(component_ids), "family"), "labels"
        )
        return self._labelled_rows(labels, "component_id")

    def members(self) -> DataFrame:
        """Return each row's ``doc_id``, ``n_shingles`` and ``class_id``, the lowest id with the same non-empty set."""
        return self._labelled_rows(self._classes, "class_id")

    def links(self) -> DataFrame:
        """Return all matching pairs of classes as ``left_id``, ``right_id`` and ``similarity``.

        A cluster of n distinct near-duplicates yields up to n^2/2 pairs. :meth:`components` avoids enumerating them.
        """
        pairs = materialize(
            self._pairs_between_groups(self._sets.withColumn("group", F.col("node"))),
            "pairs",
        )
        class_ids = self._classes.select("node", "class_id")
        return (
            self._linked(pairs)
            .join(broadcast_if_small(class_ids.toDF("left", "one")), "left")
            .join(broadcast_if_small(class_ids.toDF("right", "other")), "right")
            .select(
                F.least("one", "other").alias("left_id"),
                F.greatest("one", "other").alias("right_id"),
                (
                    F.col("overlap")
                    / (F.col("left_size") + F.col("right_size") - F.col("overlap"))
                ).alias("similarity"),
            )
        )


def drop_near_duplicates(
    documents: DataFrame,
    width: int = SHINGLE_WIDTH,
    threshold: float = SIMILARITY_THRESHOLD,
) -> DataFrame:
    """Keep the lowest-id document of each connected component, preserving all input columns regardless of name.

    Rows are filtered by id: all rows with an id are kept if any of them represents its component, and null ids
    are treated as a single id. Empty input produces empty output.
    """
    is_representative = F.col("doc_id").eqNullSafe(F.col("component_id"))
    components = JaccardJoin(documents, width, threshold).components()
    duplicates = (
        components.groupBy(F.col("doc_id").alias("loser"))
        .agg(F.bool_or(is_representative).alias("leads"))
        .filter("NOT leads")
    )
    duplicate_ids = broadcast_if_small(
        materialize(duplicates.select("loser"), "near-copies")
    )
    rows = documents.select(doc_id(), document_struct())
    return rows.join(
        duplicate_ids, F.col("doc_id").eqNullSafe(F.col("loser")), "left_anti"
    ).select("document.*")
