"""Byte-level BPE encoding and decoding of documents, using a tiktoken-format rank file.

Both operations run in the scan stage without a shuffle and produce one output row per input row.
"""

from array import array
from base64 import b64decode
from collections.abc import Callable, Iterable, Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.types import ArrayType, IntegerType
from tokenizers import Regex
from tokenizers.pre_tokenizers import Split

from quayside.llm.batches import (
    strings_to_buffers,
    to_int_list_array,
    cache_per_worker,
    release_freed_memory,
    small_batches,
)
from quayside.llm.columns import doc_id, text_or_empty
from quayside.llm.transducer import Transducer, Utf8StreamDecoder
from quayside.llm.word_cache import WordCache
from quayside.operators.frames import named

# Standard byte-level BPE pre-tokenization pattern: contractions, letters, digits, other symbols and whitespace.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)

_DECODED_AT_ONCE = 4096


class ByteBpeCodec:
    """Encodes each match of ``pattern`` independently, without special tokens, and decodes streams of token ids."""

    def __init__(self, rank_file: bytes, pattern: str = SPLIT_PATTERN):
        entries = (line.split() for line in rank_file.splitlines() if line.strip())
        self._ranks = {b64decode(token): int(rank) for token, rank in entries}
        self._transducer = Transducer(self._ranks)
        # This regex engine uses the same Unicode version as tiktoken's, which determines what counts as a letter.
        self._matcher = Split(Regex(pattern), "removed", invert=True)
        # Only the default pattern is safe to apply per word; a custom one might match across word boundaries.
        self._by_word = pattern == SPLIT_PATTERN
        self._words = WordCache(self._encode_words, np.int32, self._by_word)
        tokens_by_rank = {rank: token for token, rank in self._ranks.items()}
        self._unknown = max(tokens_by_rank) + 1
        self._tokens = pa.array(
            [tokens_by_rank.get(rank, "\ufffd") for rank in range(self._unknown + 1)],
            pa.large_binary(),
        )

    def encode(self, texts: pa.Array) -> pa.Array:
        """Encode each text as a list of token ids."""
        return to_int_list_array(*self._words.apply(texts))

    def _pieces(self, word: str) -> list[str]:
        if self._by_word and word.removeprefix(" ").isalpha():
            return [word]
        return [piece for piece, _ in self._matcher.pre_tokenize_str(word)]

    def _encode_words(self, words: list[str]) -> list[bytes]:
        encoded = []
        for word in words:
            ids = array("i")
            for piece in map(str.encode, self._pieces(word)):
                # Emit a piece in the vocabulary as a single token, even if no sequence of merges produces it.
                if piece in self._ranks:
                    ids.append(self._ranks[piece])
                else:
                    self._transducer.encode(piece, ids)
            encoded.append(ids.tobytes())
        return encoded

    def stream(self, id_chunks: Iterable[np.ndarray]) -> Iterator[str]:
        """Decode incrementally, yielding the characters completed by each chunk of ids, then flush the decoder."""
        decoder = Utf8StreamDecoder()
        for ids in id_chunks:
            data, _ = strings_to_buffers(
                self._tokens.take(
                    np.where((ids < 0) | (ids > self._unknown), self._unknown, ids)
                )
            )
            yield decoder.feed(data.tobytes())
        yield decoder.finish()

    def decode(self, id_lists: pa.Array) -> pa.Array:
        """Decode each list of token ids to text."""
        ids = id_lists.flatten().fill_null(self._unknown).to_numpy()
        end_offsets = np.cumsum(id_lists.value_lengths().fill_null(0).to_numpy())
        texts = [
            "".join(
                self.stream(
                    row_ids[start : start + _DECODED_AT_ONCE]
                    for start in range(0, len(row_ids), _DECODED_AT_ONCE)
                )
            )
            for row_ids in np.split(ids, end_offsets)[:-1]
        ]
        return pa.array(texts, pa.string())


def _broadcast_codec(
    rows: DataFrame, rank_file: str, pattern: str = SPLIT_PATTERN
) -> Callable[[], ByteBpeCodec]:
    return cache_per_worker(
        rows.sparkSession, rank_file, lambda content: ByteBpeCodec(content, pattern)
    )


def _encode_batches(
    codec: ByteBpeCodec, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in small_batches(batches):
        yield batch.drop_columns("text").append_column(
            "ids", codec.encode(batch["text"])
        )
        # Each batch leaves a freed copy of the word cache in the Arrow memory pool.
        release_freed_memory()


def _decode_batches(
    codec: ByteBpeCodec, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        yield batch.append_column("text", codec.decode(batch["ids"]))


def encode(
    documents: DataFrame,
    rank_file: str,
    pattern: str = SPLIT_PATTERN,
    carried: Sequence[str] = (),
) -> DataFrame:
    """Tokenize each row, returning ``doc_id``, the ``carried`` passthrough columns and the token ``ids``.

    Duplicate rows and rows with a null id are kept. Null or empty text produces an empty list, long text is
    never truncated, and other columns are ignored.
    """
    get_codec = _broadcast_codec(documents, rank_file, pattern)
    input_df = documents.select(doc_id(), *map(named, carried), text_or_empty())
    schema = input_df.drop("text").schema.add("ids", ArrayType(IntegerType()))
    return input_df.mapInArrow(
        lambda batches: _encode_batches(get_codec(), batches), schema
    )


def decode(encoded_df: DataFrame, rank_file: str) -> DataFrame:
    """Decode each row, returning ``doc_id``, ``ids`` and the decoded ``text``.

    A null list decodes to an empty string. Null or unknown ids and invalid UTF-8 sequences decode to U+FFFD.
    """
    get_codec = _broadcast_codec(encoded_df, rank_file)
    return encoded_df.select(doc_id(), encoded_df["ids"].cast("array<int>")).mapInArrow(
        lambda batches: _decode_batches(get_codec(), batches),
        "doc_id bigint, ids array<int>, text string",
    )


def round_trip(
    documents: DataFrame, rank_file: str, pattern: str = SPLIT_PATTERN
) -> DataFrame:
    """Apply :func:`encode` and then :func:`decode`, using one Python worker per task instead of two."""
    get_codec = _broadcast_codec(documents, rank_file, pattern)
    return documents.select(doc_id(), text_or_empty()).mapInArrow(
        lambda batches: _decode_batches(
            get_codec(), _encode_batches(get_codec(), batches)
        ),
        "doc_id bigint, ids array<int>, text string",
    )
