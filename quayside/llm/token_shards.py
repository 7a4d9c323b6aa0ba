"""Store a corpus as token ids in ascending ``doc_id`` order, with one wavelet matrix per shard.

Each shard is a single-row, Zstandard-compressed Parquet file under ``shards/``. The row holds the bit planes with
their rank directories, and the document ids and end offsets. The same file serves as training data and as an index
of token positions. Spark commits the files, so a failed task leaves no partial output. ``manifest/`` records the
start position of each shard and is written last.
"""

import os
import re
from array import array
from collections.abc import Callable, Iterable, Iterator, Sequence
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from quayside.llm.batches import buffers_to_array, cache_per_worker, small_batches
from quayside.llm.columns import doc_id, text_or_empty
from quayside.llm.wavelet import BitPlane, WaveletMatrix
from quayside.llm.word_cache import ComputeFn, WordCache
from quayside.operators.joins import broadcast_if_small
from quayside.operators.ordering import with_running_totals

SHARD_TOKENS = 2**22

_SHARD_SCHEMA = "shard bigint, n_tokens bigint, doc_ids array<bigint>, doc_ends array<bigint>, planes array<binary>"
_PROBE_TEXT = "It's one text,  cut: in\n\nwords. Café no.7!? "
# Letters in the Latin, Greek and Cyrillic Unicode blocks.
_LETTERS = "".join(filter(str.isalpha, map(chr, range(0x530))))


def _get_normalized_letters(tokenizer: Tokenizer) -> dict[str, str]:
    """Map each letter to its normalised form, keeping only those whose form is the same anywhere in a word.

    The result is empty if the tokenizer preserves leading whitespace or has a purely alphabetic added token.
    """
    added_tokens = tokenizer.get_added_tokens_decoder().values()
    if tokenizer.pre_tokenizer is None or any(
        token.content.strip().isalpha() for token in added_tokens
    ):
        return {}

    def pre_tokenize(text: str) -> list[str]:
        normalized = (
            text
            if tokenizer.normalizer is None
            else tokenizer.normalizer.normalize_str(text)
        )
        return [
            piece for piece, _ in tokenizer.pre_tokenizer.pre_tokenize_str(normalized)
        ]

    normalized_forms = {letter: "".join(pre_tokenize(letter)) for letter in _LETTERS}

    def is_context_independent(letter: str) -> bool:
        words = (letter, f" {letter}", f"\n a{letter}{letter}B{letter}")
        return all(
            pre_tokenize(word) == ["".join(map(normalized_forms.get, word.strip()))]
            for word in words
        )

    return {
        letter: form
        for letter, form in normalized_forms.items()
        if is_context_independent(letter)
    }


def _with_fast_path(encode: ComputeFn, tokenizer: Tokenizer) -> ComputeFn:
    """Send alphabetic words straight to the model. Normalising and pre-tokenizing cost 3x as much as the merges."""
    normalized_letters = _get_normalized_letters(tokenizer)
    if not normalized_letters:
        return encode
    is_alphabetic = re.compile(f"[ \n]*[{''.join(normalized_letters)}]+").fullmatch
    translation_table = str.maketrans(normalized_letters)
    tokenize = tokenizer.model.tokenize

    def encode_fast(word: str) -> bytes:
        return array(
            "I",
            [
                token.id
                for token in tokenize(word.lstrip().translate(translation_table))
            ],
        ).tobytes()

    def encode_words(words: list[str]) -> list[bytes]:
        fallback_words = [word for word in words if not is_alphabetic(word)]
        encoded = dict(zip(fallback_words, encode(fallback_words)))
        return [
            encoded[word] if word in encoded else encode_fast(word) for word in words
        ]

    return encode_words


def _build_encoder(tokenizer_bytes: bytes, by_word: bool) -> WordCache:
    # Spark already runs one task per core.
    os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
    tokenizer = Tokenizer.from_buffer(tokenizer_bytes)
    tokenizer.no_truncation()
    tokenizer.no_padding()

    def encode(texts: list[str]) -> list[bytes]:
        return [
            array("I", encoding.ids).tobytes()
            for encoding in tokenizer.encode_batch_fast(texts, add_special_tokens=False)
        ]

    encoder = WordCache(
        _with_fast_path(encode, tokenizer) if by_word else encode, np.uint32, by_word
    )
    probe = _PROBE_TEXT + " ".join(
        token.content for token in tokenizer.get_added_tokens_decoder().values()
    )
    if [encoder.apply(pa.array([probe]))[0].tobytes()] != encode([probe]):
        raise ValueError(
            "This tokenizer joins across words, so it cannot encode by word"
        )
    return encoder


def _iter_shard_contents(
    batches: Iterable[pa.RecordBatch],
    encoder: WordCache,
    end_id: int,
    shard_tokens: int,
) -> Iterator[list[tuple[int | None, np.ndarray]]]:
    """Yield one list of ``(doc_id, token ids)`` pairs per shard."""
    shard_docs, n_tokens = [], 0
    for batch in small_batches(batches):
        ids, offsets = encoder.apply(batch["text"])
        ids = np.insert(ids, offsets[1:], end_id)
        offsets = offsets + np.arange(len(offsets))
        for document_id, (start, stop) in zip(
            batch["doc_id"].to_pylist(), pairwise(offsets.tolist())
        ):
            shard_docs.append((document_id, ids[start:stop]))
            n_tokens += stop - start
            if n_tokens >= shard_tokens:
                yield shard_docs
                shard_docs, n_tokens = [], 0
    if shard_docs:
        yield shard_docs


def _build_shard_row(
    shard_id: int, shard_docs: list[tuple[int | None, np.ndarray]]
) -> pa.RecordBatch:
    doc_ids, id_lists = zip(*shard_docs)
    matrix = WaveletMatrix.of(np.concatenate(id_lists))
    return pa.record_batch(
        {
            "shard": [shard_id],
            "n_tokens": [matrix.length],
            "doc_ids": pa.array([doc_ids], pa.list_(pa.int64())),
            "doc_ends": [np.cumsum([len(ids) for ids in id_lists])],
            "planes": [[plane.to_bytes() for plane in matrix.planes]],
        }
    )


def write_token_shards(
    documents: DataFrame,
    path: str,
    tokenizer_file: str,
    end_id: int,
    shard_tokens: int = SHARD_TOKENS,
    by_word: bool = False,
) -> "TokenShards":
    """Encode each row with a ``tokenizers`` file, append ``end_id``, and write the shards to a new directory.

    A shard ends with the document that brings it to ``shard_tokens``, so documents are never split. A null or
    empty text encodes as just ``end_id``. Rows with duplicate ids are all written, ordered by text, and null ids
    sort last. Other columns are ignored, and empty input produces no shards.

    ``by_word`` encodes each distinct word once, which is several times faster. It requires a tokenizer that splits
    on whitespace and punctuation, as :mod:`quayside.llm.word_cache` does.
    """
    spark = documents.sparkSession
    get_encoder = cache_per_worker(
        spark, tokenizer_file, lambda content: _build_encoder(content, by_word)
    )

    def build_shards(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        shard_contents = _iter_shard_contents(
            batches, get_encoder(), end_id, shard_tokens
        )
        for shard_id, shard_docs in enumerate(
            shard_contents, start=TaskContext.get().partitionId() << 32
        ):
            yield _build_shard_row(shard_id, shard_docs)

    sort_key = F.col("doc_id").asc_nulls_last()
    texts = (
        documents.select(doc_id(), text_or_empty())
        .repartitionByRange(sort_key)
        .sortWithinPartitions(sort_key, "text")
    )
    options = {
        "compression": "zstd",
        "maxRecordsPerFile": "1",
        "parquet.enable.dictionary": "false",
    }
    texts.mapInArrow(build_shards, _SHARD_SCHEMA).write.options(**options).parquet(
        f"{path}/shards"
    )
    sizes = (
        spark.read.schema(_SHARD_SCHEMA)
        .parquet(f"{path}/shards")
        .select("shard", "n_tokens")
    )
    manifest = with_running_totals(
        sizes, {"start": F.col("n_tokens")}, ["shard"], including_own=False
    )
    manifest.write.parquet(f"{path}/manifest")
    return TokenShards(spark, path)


class _Shard(NamedTuple):
    start: int
    doc_ids: pa.Array
    doc_bounds: np.ndarray
    matrix: WaveletMatrix


def _deserialize_shards(batches: Iterable[pa.RecordBatch]) -> Iterator[_Shard]:
    for batch in batches:
        for row in batch.to_struct_array():
            planes = [BitPlane.from_bytes(plane.as_py()) for plane in row["planes"]]
            doc_bounds = np.insert(row["doc_ends"].values.to_numpy(), 0, 0)
            matrix = WaveletMatrix(planes, row["n_tokens"].as_py())
            yield _Shard(
                row["start"].as_py(), row["doc_ids"].values, doc_bounds, matrix
            )


class TokenShards:
    """Reads the output of :func:`write_token_shards`. Positions are zero-based token offsets into the whole corpus."""

    def __init__(self, spark: SparkSession, path: str):
        self._manifest = spark.read.parquet(f"{path}/manifest")
        self._shards = spark.read.schema(_SHARD_SCHEMA).parquet(f"{path}/shards")

    def _ask(
        self,
        query_fn: Callable[[_Shard], dict],
        schema: str,
        predicate: Column | str = "true",
    ) -> DataFrame:
        shards = self._shards.filter(predicate).join(
            broadcast_if_small(self._manifest.select("shard", "start")), "shard"
        )
        return shards.mapInArrow(
            lambda batches: (
                pa.record_batch(query_fn(shard))
                for shard in _deserialize_shards(batches)
            ),
            schema,
        )

    def documents(self) -> DataFrame:
        """Return each document's ``doc_id``, ``start``, ``n_tokens`` and ``ids``, packed as little-endian uint32."""

        def decode_documents(shard: _Shard) -> dict:
            return {
                "doc_id": shard.doc_ids,
                "start": shard.start + shard.doc_bounds[:-1],
                "n_tokens": np.diff(shard.doc_bounds),
                "ids": buffers_to_array(
                    shard.matrix.ids().astype("<u4"), shard.doc_bounds
                ).cast(pa.binary()),
            }

        return self._ask(
            decode_documents, "doc_id bigint, start bigint, n_tokens bigint, ids binary"
        )

    def tokens(self, start: int, stop: int) -> DataFrame:
        """Return the ``token_id`` at each ``position`` in ``[start, stop)``, deserialising only overlapping shards."""

        def read_tokens(shard: _Shard) -> dict:
            positions = np.arange(
                max(start, shard.start), min(stop, shard.start + shard.matrix.length)
            )
            return {
                "position": positions,
                "token_id": shard.matrix.access(positions - shard.start),
            }

        overlapping_shards = self._manifest.filter(
            (F.col("start") < stop) & (F.col("start") + F.col("n_tokens") > start)
        )
        first_shard, last_shard = overlapping_shards.agg(
            F.min("shard"), F.max("shard")
        ).first()
        return self._ask(
            read_tokens,
            "position bigint, token_id bigint",
            F.col("shard").between(first_shard, last_shard),
        )

    def counts(self, token_ids: Sequence[int]) -> DataFrame:
        """Return ``n_occurrences`` for each requested ``token_id``."""
        distinct_ids = sorted(set(token_ids))

        def count_tokens(shard: _Shard) -> dict:
            counts = [shard.matrix.count(token_id) for token_id in distinct_ids]
            return {
                "token_id": pa.array(distinct_ids, pa.int64()),
                "n": pa.array(counts, pa.int64()),
            }

        shard_counts = self._ask(count_tokens, "token_id bigint, n bigint")
        return shard_counts.groupBy("token_id").agg(F.sum("n").alias("n_occurrences"))

    def occurrences(self, token_id: int) -> DataFrame:
        """Return each ``position`` of a token id, with its ``doc_id`` and its ``offset`` within that document."""

        def find_occurrences(shard: _Shard) -> dict:
            positions = shard.matrix.find(token_id)
            doc_indices = np.searchsorted(shard.doc_bounds, positions, side="right") - 1
            return {
                "position": shard.start + positions,
                "doc_id": shard.doc_ids.take(doc_indices),
                "offset": positions - shard.doc_bounds[doc_indices],
            }

        return self._ask(
            find_occurrences, "position bigint, doc_id bigint, offset bigint"
        )
