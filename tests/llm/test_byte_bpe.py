import codecs
import random
from array import array
from base64 import b64decode
from hashlib import sha256
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
import tiktoken

from quayside.llm import byte_bpe, queries
from quayside.llm.transducer import Transducer, Utf8StreamDecoder
from quayside.llm.word_cache import WordCache
from tests.helpers import sort_rows, rows
from tests.llm.corpus import EDGE_CASE_TEXTS, documents, generate_fuzz_texts


@pytest.fixture(scope="module")
def rank_file():
    return queries.get_vocabulary_path(queries.BYTE_BPE_RANKS)


@pytest.fixture(scope="module")
def ranks(rank_file):
    return {
        b64decode(token): int(rank)
        for token, rank in map(bytes.split, Path(rank_file).read_bytes().splitlines())
    }


@pytest.fixture(scope="module")
def codec(rank_file):
    return byte_bpe.ByteBpeCodec(Path(rank_file).read_bytes())


def make_tiktoken_encoder(ranks, pattern=byte_bpe.SPLIT_PATTERN):
    return tiktoken.Encoding(
        "test", pat_str=pattern, mergeable_ranks=ranks, special_tokens={}
    ).encode_ordinary


def test_encoding_matches_tiktoken_on_edge_case_and_fuzz_texts(codec, ranks):
    texts = [*EDGE_CASE_TEXTS[1:], *generate_fuzz_texts(3000, seed=1)]
    encoded = codec.encode(pa.array(texts))
    assert encoded.to_pylist() == list(map(make_tiktoken_encoder(ranks), texts))
    assert codec.decode(encoded).to_pylist() == texts


def test_pretokenization_matches_tiktoken_across_code_points(codec, ranks):
    code_points = [*range(0xD800), *range(0xE000, 0x34000)]
    texts = [f"{chr(code_point)}'s  {chr(code_point)}" for code_point in code_points]
    assert codec.encode(pa.array(texts)).to_pylist() == list(
        map(make_tiktoken_encoder(ranks), texts)
    )


def test_split_pattern_can_span_word_boundaries(rank_file, ranks):
    pattern = r"[^\n]+|\n"
    texts = generate_fuzz_texts(300, seed=2)
    encoded = byte_bpe.ByteBpeCodec(Path(rank_file).read_bytes(), pattern).encode(
        pa.array(texts)
    )
    assert encoded.to_pylist() == list(
        map(make_tiktoken_encoder(ranks, pattern), texts)
    )


@pytest.mark.parametrize("seed", range(20))
def test_transducer_handles_any_merge_order_under_cache_eviction(seed):
    rng = random.Random(seed)
    merged_tokens = {
        bytes(rng.choices(b"abc", k=rng.randrange(2, 6))): None for _ in range(60)
    }
    ranks = {
        token: rank
        for rank, token in enumerate(
            [*(bytes([byte]) for byte in range(256)), *merged_tokens]
        )
    }
    transducer = Transducer(ranks, max_transitions=rng.choice([7, 10_000]))
    reference_encode = make_tiktoken_encoder(ranks, ".+")
    for _ in range(100):
        text = "".join(rng.choices("abc", k=rng.randrange(6, 40)))
        ids = array("i")
        transducer.encode(text.encode(), ids)
        assert ids.tolist() == reference_encode(text)


def test_lookahead_is_bounded_for_long_inputs(ranks):
    transducer = Transducer(ranks)
    for piece in (
        b"a" * 50_000,
        bytes(random.Random(3).choices(b"etaoinshr", k=50_000)),
    ):
        transducer.encode(piece, array("i"))
    assert transducer.lookahead <= 2 * max(map(len, ranks))


def test_streaming_decode_emits_characters_once_complete(codec, ranks):
    token_batches = [
        np.array([ranks[bytes([byte])]]) for byte in "é😀a".encode() + b"\xe2\x82"
    ]
    assert list(codec.stream(token_batches)) == [
        "",
        "é",
        "",
        "",
        "",
        "😀",
        "a",
        "",
        "",
        "\ufffd",
    ]


def test_invalid_utf8_replacement_is_independent_of_chunk_boundaries():
    rng = random.Random(4)
    for _ in range(3000):
        data, decoder = (
            bytes(
                rng.choices(b"a\x80\x90\xa0\xbf\xc0\xc3\xe0\xe2\xed\xf0\xf4\xff", k=9)
            ),
            Utf8StreamDecoder(),
        )
        start, end = sorted(rng.choices(range(10), k=2))
        decoded_chunks = [
            decoder.feed(chunk) for chunk in (data[:start], data[start:end], data[end:])
        ]
        assert "".join(decoded_chunks) + decoder.finish() == codecs.decode(
            data, errors="replace"
        )


def test_word_cache_overflow_does_not_change_results():
    cache = WordCache(
        lambda words: [word.encode() for word in words], np.uint8, max_bytes=200
    )
    for text in generate_fuzz_texts(200, seed=5):
        assert cache.apply(pa.array([text]))[0].tobytes().decode() == text


def test_edge_case_rows_round_trip(spark, rank_file):
    records = [
        *enumerate(EDGE_CASE_TEXTS),
        (4, "one"),
        (4, "other"),
        (None, "no id"),
        (99, "long text " * 300_000),
    ]
    encoded_df = byte_bpe.encode(documents(spark, records, clashing=True), rank_file)
    decoded_df = byte_bpe.decode(encoded_df, rank_file)
    assert rows(decoded_df, "doc_id", "text") == sort_rows(
        (doc_id, text or "") for doc_id, text in records
    )
    assert rows(byte_bpe.round_trip(documents(spark, []), rank_file)) == []


def test_null_and_unknown_ids_decode_to_replacement_character(spark, rank_file, ranks):
    encoded_df = spark.createDataFrame(
        [(1, None), (2, [ranks[b"a"], None, -5, 10**9])], "doc_id long, ids array<int>"
    )
    assert rows(byte_bpe.decode(encoded_df, rank_file), "doc_id", "text") == [
        (1, ""),
        (2, "a" + "\ufffd" * 3),
    ]


def test_sample_document_digests_match_tiktoken(
    spark, medium_dir, supplied_texts, ranks
):
    def sha256_hex(text):
        return sha256(text.encode()).hexdigest()

    encode = make_tiktoken_encoder(ranks)
    assert rows(queries.byte_bpe_round_trip(spark, medium_dir)) == sort_rows(
        (doc_id, len(ids), sha256_hex(",".join(map(str, ids))), sha256_hex(text))
        for doc_id, text in supplied_texts.items()
        for ids in [encode(text)]
    )
