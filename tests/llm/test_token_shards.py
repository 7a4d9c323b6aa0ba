import random
import zlib
from itertools import accumulate

import numpy as np
import pytest
from tokenizers import Tokenizer

from quayside.llm import queries
from quayside.llm.token_shards import TokenShards, write_token_shards
from quayside.llm.wavelet import BitPlane, WaveletMatrix
from tests.helpers import sort_rows, rows
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    generate_fuzz_texts,
    generate_prose,
)


@pytest.fixture(scope="module")
def tokenizer_file():
    return queries.get_vocabulary_path(queries.WORD_BPE_TOKENIZER)


def compute_expected_layout(records, tokenizer_file):
    """Return each document's ID, start offset, token count and token bytes, encoding full texts with `tokenizers`."""
    tokenizer = Tokenizer.from_file(tokenizer_file)
    records = sort_rows((doc_id, text or "") for doc_id, text in records)
    encoded_docs = [
        np.array([*tokenizer.encode(text, add_special_tokens=False).ids, 1], "<u4")
        for _, text in records
    ]
    offsets = accumulate(map(len, encoded_docs), initial=0)
    return [
        (doc_id, offset, len(token_ids), token_ids.tobytes())
        for (doc_id, _), offset, token_ids in zip(records, offsets, encoded_docs)
    ]


@pytest.mark.parametrize(
    ("length", "largest"),
    [(0, 0), (1, 0), (511, 1), (512, 6), (513, 300), (5000, 70_000)],
)
def test_wavelet_matrix_matches_numpy_reference(length, largest):
    ids = np.random.default_rng(length).choice(
        np.linspace(0, largest, 9).astype(int), length
    )
    original_matrix = WaveletMatrix.of(ids)
    matrix = WaveletMatrix(
        [BitPlane.from_bytes(plane.to_bytes()) for plane in original_matrix.planes],
        length,
    )
    assert (
        matrix.ids().tolist()
        == matrix.access(np.arange(length)).tolist()
        == ids.tolist()
    )
    for token_id in {*ids.tolist(), -1, 3, largest + 1, 2**20}:
        assert (
            matrix.find(token_id).tolist() == np.flatnonzero(ids == token_id).tolist()
        )
        assert matrix.count(token_id) == np.sum(ids == token_id)
        assert matrix.count(token_id, length // 3, length // 2) == np.sum(
            ids[length // 3 : length // 2] == token_id
        )


def test_edge_case_rows_round_trip_and_are_searchable(
    spark, like_a_cluster, tokenizer_file, tmp_path
):
    texts = [
        *EDGE_CASE_TEXTS,
        *generate_fuzz_texts(1500, seed=7),
        generate_prose(random.Random(7), 30_000),
    ]
    records = [
        *enumerate(texts),
        (4, "one"),
        (4, "again"),
        (None, "no id"),
        (-3, "first"),
    ][::-1]
    corpus_df = documents(spark, records, clashing=True)
    write_token_shards(
        corpus_df,
        str(tmp_path),
        tokenizer_file,
        end_id=1,
        shard_tokens=2000,
        by_word=True,
    )
    shards = TokenShards(spark, str(tmp_path))
    expected = compute_expected_layout(records, tokenizer_file)
    assert rows(shards.documents()) == expected
    assert (
        len(list(tmp_path.glob("shards/*.zstd.parquet")))
        == spark.read.parquet(f"{tmp_path}/manifest").count()
        > 8
    )

    ids = np.frombuffer(b"".join(row[3] for row in expected), "<u4").tolist()
    assert rows(shards.tokens(1500, 7000)) == list(enumerate(ids))[1500:7000]
    assert rows(shards.tokens(len(ids), len(ids) + 5)) == []
    assert rows(shards.counts([1, ids[0], 10**6])) == [
        (token_id, ids.count(token_id)) for token_id in (1, ids[0], 10**6)
    ]
    assert rows(shards.occurrences(1)) == [
        (offset + n - 1, doc_id, n - 1) for doc_id, offset, n, _ in expected
    ]


@pytest.mark.parametrize("name", [queries.WORD_BPE_TOKENIZER, "byte_bpe_50k.json"])
def test_per_word_encoding_matches_full_text_encoding_for_unicode(
    spark, tmp_path, name
):
    # Generate synthetic words from the letters and combining marks of several scripts.
    rng = random.Random(11)
    tokenizer_file = queries.get_vocabulary_path(name)
    letters = [
        *filter(str.isalpha, map(chr, range(0x560))),
        *map(chr, range(0x300, 0x310)),
        *"aeinrstAEΣ" * 40,
    ]
    words = [
        rng.choice([" ", "\n", "  \n"]) + "".join(rng.choices(letters, k=n % 7 + 1))
        for n in range(40_000)
    ]
    texts = ["".join(words[start::40]).strip() for start in range(40)]
    shards = write_token_shards(
        documents(spark, texts), str(tmp_path), tokenizer_file, end_id=1, by_word=True
    )
    assert rows(shards.documents()) == compute_expected_layout(
        enumerate(texts), tokenizer_file
    )


def test_full_text_encoding_supports_other_tokenizers(spark, tmp_path):
    tokenizer_file = queries.get_vocabulary_path("byte_bpe_50k.json")
    shards = write_token_shards(
        documents(spark, EDGE_CASE_TEXTS), str(tmp_path), tokenizer_file, end_id=1
    )
    assert rows(shards.documents()) == compute_expected_layout(
        enumerate(EDGE_CASE_TEXTS), tokenizer_file
    )


def test_empty_input_writes_empty_corpus_that_cannot_be_overwritten(
    spark, tokenizer_file, tmp_path
):
    assert (
        rows(
            write_token_shards(
                documents(spark, []), str(tmp_path), tokenizer_file, end_id=1
            ).documents()
        )
        == []
    )
    with pytest.raises(Exception, match="already exists"):
        write_token_shards(
            documents(spark, ["text"]), str(tmp_path), tokenizer_file, end_id=1
        )


def test_token_checksums_match_reference_on_sample_data(
    spark, medium_dir, supplied_texts, tokenizer_file
):
    expected = [
        (*row[:3], zlib.crc32(row[3]))
        for row in compute_expected_layout(supplied_texts.items(), tokenizer_file)
    ]
    assert rows(queries.stored_token_ids(spark, medium_dir)) == expected
