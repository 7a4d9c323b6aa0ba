"""Exact token counts for every prefix of a text, for a SentencePiece BPE model.

Dropping the last token of an encoding gives the encoding of a shorter prefix. Dynamic programming therefore finds
each prefix's last token, the only one that can follow the last token of the preceding prefix, and adds one to
that prefix's count. Once the counts are stored, truncation and token budgets are plain column expressions.

The counts are not monotonic: one more letter can complete a word that encodes as a single token.
"""

from array import array
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor

from quayside.llm.batches import to_int_list_array, cache_per_worker, small_batches
from quayside.llm.columns import doc_id, text_or_empty
from quayside.llm.merge_rules import MergeRules
from quayside.llm.word_cache import WordCache, are_single_words

_SPACE_MARKER = "▁"
_PROBE_TEXT = (
    "  Counting\ttokens, unbelievably:\n\nﬁne Ａ café 1,024 <s> \U0001f9ee\U0001f9ee "
)


class PrefixTokenCounter:
    """Counts prefix tokens for a BPE model with byte fallback and no normalisation other than a leading space."""

    def __init__(self, model_file: bytes):
        model = SentencePieceProcessor(model_proto=model_file)
        self._ranks = {
            model.id_to_piece(piece_id): -model.get_score(piece_id)
            for piece_id in range(model.get_piece_size())
            if not (
                model.is_control(piece_id)
                or model.is_unknown(piece_id)
                or model.is_byte(piece_id)
            )
        }
        self._rules = MergeRules(self._ranks)
        self._beginnings = {
            piece[:length]
            for piece in self._ranks
            for length in range(1, len(piece) + 1)
        }
        by_word = are_single_words(
            [piece.replace(_SPACE_MARKER, " ") for piece in self._ranks]
        )
        self._words = WordCache(
            lambda words: list(map(self._steps, words)), np.int16, by_word
        )
        expected = [
            len(model.encode(_PROBE_TEXT[:length]))
            for length in range(len(_PROBE_TEXT) + 1)
        ]
        if self.count(pa.array([_PROBE_TEXT])).to_pylist() != [expected]:
            raise ValueError(
                "Prefix counts need a BPE model with byte fallback and without normalisation"
            )

    def count(self, texts: pa.Array) -> pa.Array:
        """Return, for each text, the token counts of its first 0, 1, 2, ... code points."""
        deltas, offsets = self._words.apply(pc.binary_replace_slice(texts, 0, 0, " "))
        counts = np.cumsum(deltas, dtype=np.int32)
        starts = offsets[:-1]
        counts -= np.repeat(counts[starts] - deltas[starts], np.diff(offsets))
        # Reuse the leading space's slot for the empty prefix, which gets no leading space and has no tokens.
        counts[starts] = 0
        return to_int_list_array(counts, offsets)

    def _steps(self, word: str) -> bytes:
        """Return the change in token count at each character of a word, packed as int16."""
        word = word.replace(" ", _SPACE_MARKER)
        ranks = self._ranks
        token_prefixes = self._beginnings
        may_follow = self._rules.may_follow
        last_tokens = [""]
        counts = [0]
        deltas = array("h")
        min_start = 0
        for index, character in enumerate(word):
            while (
                min_start < index and word[min_start : index + 1] not in token_prefixes
            ):
                min_start += 1
            for start in range(min_start, index):
                token = word[start : index + 1]
                if token in ranks and may_follow(last_tokens[start], token):
                    count = counts[start] + 1
                    break
            else:
                token = character
                count = counts[index] + (
                    1 if character in ranks else len(character.encode())
                )
            deltas.append(count - counts[index])
            last_tokens.append(token)
            counts.append(count)
        return deltas.tobytes()


def prefix_token_counts(documents: DataFrame, model_file: str) -> DataFrame:
    """Return ``doc_id``, ``text`` and ``prefix_tokens``, whose element n is the token count of the first n code points.

    Does not shuffle. A null text is treated as empty and gives ``[0]``, and long texts are not truncated.
    Duplicate rows and rows with a null id are processed like any other. Other columns are ignored.
    """
    get_counter = cache_per_worker(
        documents.sparkSession, model_file, PrefixTokenCounter
    )

    def add_prefix_counts(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in small_batches(batches):
            yield batch.append_column(
                "prefix_tokens", get_counter().count(batch["text"])
            )

    schema = "doc_id bigint, text string, prefix_tokens array<int>"
    return documents.select(doc_id(), text_or_empty()).mapInArrow(
        add_prefix_counts, schema
    )


def total_tokens() -> Column:
    """Return the number of tokens in the whole text."""
    return F.element_at("prefix_tokens", -1).cast("bigint")


def tokens_in_prefix(n_chars: Column | int) -> Column:
    """Return the number of tokens in the first ``n_chars`` code points, or in the whole text if it is shorter."""
    clamped_length = F.least(
        F.greatest(F.lit(n_chars), F.lit(0)), F.size("prefix_tokens") - 1
    )
    return F.get("prefix_tokens", clamped_length.cast("int")).cast("bigint")


def longest_prefix_within(budget: Column | int) -> Column:
    """Return the length in code points of the longest prefix with at most ``budget`` tokens."""
    valid_lengths = F.transform(
        "prefix_tokens",
        lambda count, length: F.when(count <= budget, length).otherwise(0),
    )
    return F.when(total_tokens() <= budget, F.size("prefix_tokens") - 1).otherwise(
        F.array_max(valid_lengths)
    )


def truncate_to_budget(budget: Column | int) -> Column:
    """Truncate the text to its longest prefix with at most ``budget`` tokens."""
    return F.left("text", longest_prefix_within(budget))
