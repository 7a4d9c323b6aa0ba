import random
from fractions import Fraction
from itertools import combinations

import pytest

from quayside.llm import jaccard, queries, shingles
from quayside.llm.jaccard import JaccardJoin
from tests.helpers import assert_same_rows, sort_rows, rows
from tests.llm.corpus import (
    CLASHING_NAMES,
    EDGE_CASE_TEXTS,
    documents,
    apply_random_edits,
    generate_prose,
)


def make_shingles(text, width):
    words = (text or "").encode().lower().split()
    return frozenset(
        tuple(words[start : start + width])
        for start in range(max(len(words) - width, 0) + 1)
        if words
    )


def brute_force_jaccard(texts, width, threshold):
    """Compare all pairs and return the shingle sets by ID and the similarity of each pair that meets the threshold."""
    shingle_sets = {
        doc_id: make_shingles(text, width) for doc_id, text in sorted(texts.items())
    }
    min_similarity = Fraction(str(threshold))
    edges = {}
    for (left_id, left_set), (right_id, right_set) in combinations(
        shingle_sets.items(), 2
    ):
        if (
            left_set
            and right_set
            and threshold - 0.01
            < len(left_set) / len(right_set)
            < 1 / (threshold - 0.01)
        ):
            if (overlap := len(left_set & right_set)) and overlap >= min_similarity * (
                len(left_set) + len(right_set) - overlap
            ):
                edges[left_id, right_id] = overlap / len(left_set | right_set)
    return shingle_sets, edges


def components(shingle_sets, edges):
    members = {doc_id: {doc_id} for doc_id in shingle_sets}
    for left_id, right_id in edges:
        if members[left_id] is not members[right_id]:
            merged = members[left_id] | members[right_id]
            members.update(dict.fromkeys(merged, merged))
    return [
        (doc_id, len(shingle_sets[doc_id]), min(members[doc_id]))
        for doc_id in shingle_sets
    ]


def generate_near_duplicates(seed):
    """Generate near-duplicates above and below any threshold, edit chains, shared boilerplate and very short texts."""
    rng = random.Random(seed)
    boilerplate = generate_prose(rng, 60)
    texts = list(EDGE_CASE_TEXTS)
    for _ in range(4):
        base_text = generate_prose(rng, rng.randrange(40, 150))
        texts += [
            apply_random_edits(rng, base_text, rng.randrange(7)) for _ in range(30)
        ]
        for _ in range(25):
            texts.append(apply_random_edits(rng, texts[-1], 2))
    texts += [
        f"{generate_prose(rng, rng.randrange(25))} {boilerplate}" for _ in range(40)
    ]
    texts += [
        " ".join(rng.choices(["a", "A", "b", "É", "é"], k=rng.randrange(8)))
        for _ in range(120)
    ]
    rng.shuffle(texts)
    return texts


@pytest.mark.parametrize(
    ("width", "threshold", "fragments"),
    [(4, 0.85, 8), (5, 0.8, 3), (1, 0.5, 1), (2, 1.0, 8)],
)
def test_components_and_edges_match_brute_force(
    spark, monkeypatch, width, threshold, fragments
):
    monkeypatch.setattr(shingles, "FRAGMENT_SHINGLES", 500)
    texts = generate_near_duplicates(seed=width)
    shingle_sets, edges = brute_force_jaccard(dict(enumerate(texts)), width, threshold)
    join = JaccardJoin(documents(spark, texts), width, threshold, fragments)
    assert rows(join.components()) == components(shingle_sets, edges)

    min_id_by_set = {
        shingle_set: doc_id
        for doc_id, shingle_set in reversed(shingle_sets.items())
        if shingle_set
    }
    assert rows(join.members()) == [
        (doc_id, len(shingle_set), min_id_by_set.get(shingle_set, doc_id))
        for doc_id, shingle_set in shingle_sets.items()
    ]
    canonical_ids = set(min_id_by_set.values())
    assert_same_rows(
        rows(join.links()),
        [
            (*pair, similarity)
            for pair, similarity in edges.items()
            if canonical_ids.issuperset(pair)
        ],
    )


def test_threshold_is_inclusive_and_edge_case_rows_are_grouped_by_text(spark):
    words = [f"w{i}" for i in range(20)]
    full_text, at_threshold, below_threshold = (
        " ".join(subset) for subset in (words, words[:17], words[4:])
    )
    records = [
        (5, full_text),
        (3, at_threshold),
        (1, below_threshold),
        (5, full_text),
        (5, "apart"),
        (None, at_threshold),
        (None, "nameless"),
    ]
    components_df = JaccardJoin(
        documents(spark, [*records, (7, None), (8, " ")]), width=1, threshold=0.85
    ).components()
    connected_rows = [(5, 20, 3), (5, 20, 3), (3, 17, 3), (None, 17, 3)]
    assert rows(components_df) == sort_rows(
        [*connected_rows, (1, 16, 1), (5, 1, 5), (None, 1, None), (7, 0, 7), (8, 0, 8)]
    )


def test_large_component_verifies_at_most_one_candidate_pair_per_document(
    spark, monkeypatch
):
    rng = random.Random(9)
    pair_counts = []
    original_linked = JaccardJoin._linked
    base_text = generate_prose(rng, 200)
    texts = [apply_random_edits(rng, base_text, 2) for _ in range(1500)]

    def spy_linked(join, pairs):
        pair_counts.append(pairs.count())
        return original_linked(join, pairs)

    monkeypatch.setattr(JaccardJoin, "_linked", spy_linked)
    assert set(
        rows(JaccardJoin(documents(spark, texts)).components(), "component_id")
    ) == {(0,)}
    assert sum(pair_counts) <= len(texts)


def test_deduplication_keeps_one_document_per_component_with_all_columns(spark):
    rng = random.Random(10)
    long_text = generate_prose(rng, 60_000)
    shared_prefix = generate_prose(rng, 5000)
    texts = [
        long_text,
        apply_random_edits(rng, long_text, 300),
        *(f"{shared_prefix} {generate_prose(rng, 5000)}" for _ in range(2)),
        None,
        "",
    ]
    docs_df = documents(
        spark, [*enumerate(texts), (None, long_text), (1, texts[1])], clashing=True
    )
    deduplicated_df = jaccard.drop_near_duplicates(docs_df)
    assert deduplicated_df.columns == docs_df.columns
    assert [(row[0], row[3:]) for row in rows(deduplicated_df)] == [
        (doc_id, CLASHING_NAMES) for doc_id in (0, 2, 3, 4, 5)
    ]


def test_empty_input_returns_no_rows(spark):
    assert rows(jaccard.drop_near_duplicates(documents(spark, []))) == []


def test_sample_document_components_match_brute_force(
    spark, medium_dir, supplied_texts
):
    assert rows(queries.near_duplicate_groups(spark, medium_dir)) == components(
        *brute_force_jaccard(supplied_texts, 4, 0.85)
    )
