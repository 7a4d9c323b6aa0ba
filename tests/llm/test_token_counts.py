from pathlib import Path

import pyarrow as pa
import pytest
from sentencepiece import SentencePieceProcessor

from quayside.llm import queries, token_counts
from tests.helpers import sort_rows, rows
from tests.llm.corpus import EDGE_CASE_TEXTS, documents, generate_fuzz_texts


@pytest.fixture(scope="module")
def model_file():
    return queries.get_vocabulary_path(queries.PIECE_BPE_MODEL)


@pytest.fixture(scope="module")
def count(model_file):
    tokenizer = SentencePieceProcessor(model_file=model_file)
    return lambda text: len(tokenizer.encode(text or ""))


def test_prefix_counts_match_encoding_each_prefix(model_file, count, supplied_texts):
    texts = [
        *EDGE_CASE_TEXTS[1:],
        *generate_fuzz_texts(1500, seed=6),
        *list(supplied_texts.values())[1:4],
    ]
    actual = (
        token_counts.PrefixTokenCounter(Path(model_file).read_bytes())
        .count(pa.array(texts))
        .to_pylist()
    )
    assert actual == [
        [count(text[:length]) for length in range(len(text) + 1)] for text in texts
    ]


def test_stored_counts_support_truncation_and_prefix_lookup(
    spark, model_file, count, tmp_path
):
    texts = ["information about the government", "漢😀 x", ""]
    assert count("informati") > count("information")
    token_counts.prefix_token_counts(documents(spark, texts), model_file).write.parquet(
        str(tmp_path / "counts")
    )
    stored_df = spark.read.parquet(str(tmp_path / "counts"))
    budgets = range(7)
    truncated_df = stored_df.select(
        *(
            token_counts.truncate_to_budget(budget).alias(f"for_{budget}")
            for budget in budgets
        )
    )
    assert rows(truncated_df) == sort_rows(
        [
            max(text[:n] for n in range(len(text) + 1) if count(text[:n]) <= budget)
            for budget in budgets
        ]
        for text in texts
    )
    prefix_counts_df = stored_df.select(
        *(token_counts.tokens_in_prefix(n).alias(f"in_{n}") for n in (-1, 9, 1000))
    )
    assert rows(prefix_counts_df) == sort_rows(
        (0, count(text[:9]), count(text)) for text in texts
    )


def test_counts_tokens_for_edge_case_rows(spark, model_file, count):
    records = [
        *enumerate(EDGE_CASE_TEXTS),
        (4, "one"),
        (None, "no id"),
        (99, "long text " * 300_000),
    ]
    counts_df = token_counts.prefix_token_counts(
        documents(spark, records, clashing=True), model_file
    )
    actual = rows(counts_df.select("doc_id", token_counts.total_tokens()))
    assert actual == sort_rows((doc_id, count(text)) for doc_id, text in records)
    assert (
        rows(token_counts.prefix_token_counts(documents(spark, []), model_file)) == []
    )


def test_token_counts_match_tokenizer_on_sample_data(
    spark, medium_dir, supplied_texts, count
):
    actual = rows(queries.document_token_counts(spark, medium_dir))
    assert [row[:4] for row in actual] == sort_rows(
        (doc_id, len(text.encode()), n, n > 4096)
        for doc_id, text in supplied_texts.items()
        for n in [count(text)]
    )
    over_budget_docs = [
        (supplied_texts[doc_id], prefix_length)
        for doc_id, _, _, is_over_budget, prefix_length in actual
        if is_over_budget
    ]
    assert over_budget_docs and all(
        count(text[:n]) <= 4096 < count(text[: n + 1]) for text, n in over_budget_docs
    )
