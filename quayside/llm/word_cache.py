"""Cache tokenizer results so that each distinct word is processed once instead of once per occurrence.

Texts are split only where the supported tokenizers never merge: before a space or line feed that follows a visible
character, and between an ASCII letter and clause-ending punctuation. Each word keeps its leading whitespace.
"""

from collections.abc import Callable

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from quayside.llm.batches import buffers_to_array, strings_to_buffers

CACHE_BYTES = 24 * 2**20

ComputeFn = Callable[[list[str]], list[bytes]]

_COMPUTE_BATCH_SIZE = 2000
_LETTER, _MARK, _BREAK, _VISIBLE = 1, 2, 4, 8
_BYTE_CLASS_FLAGS = bytes(
    _LETTER * bytes([byte]).isalpha()
    | _MARK * (byte in b".,;:!?")
    | _BREAK * (byte in b" \n")
    | _VISIBLE * (byte > 32)
    for byte in range(256)
)
# Non-ASCII whitespace and the SentencePiece space marker, matched by their last two UTF-8 bytes.
_UNICODE_SPACES = [
    *(
        chr(code_point)
        for code_point in range(0x80, 0x3001)
        if chr(code_point).isspace()
    ),
    "▁",
]
_UNICODE_SPACE_SUFFIXES = np.array(
    [int.from_bytes(space.encode()[-2:]) for space in _UNICODE_SPACES]
)


def find_word_bounds(data: np.ndarray, text_offsets: np.ndarray) -> np.ndarray:
    """Return the byte offsets of word boundaries in concatenated UTF-8 texts, including the text boundaries."""
    byte_classes = np.frombuffer(data.tobytes().translate(_BYTE_CLASS_FLAGS), np.uint8)
    before = byte_classes[:-1]
    after = byte_classes[1:]
    is_boundary = np.zeros(len(data) + 1, bool)
    is_boundary[1:-1] = (before >= _VISIBLE) & (after == _BREAK) | (
        before == _VISIBLE | _LETTER
    ) & (after == _VISIBLE | _MARK)
    non_ascii_ends = np.flatnonzero(is_boundary[2:] & (data[1:] >= 0x80)) + 2
    suffixes = data[non_ascii_ends - 2].astype(np.int64) << 8 | data[non_ascii_ends - 1]
    is_boundary[non_ascii_ends[np.isin(suffixes, _UNICODE_SPACE_SUFFIXES)]] = False
    is_boundary[text_offsets] = True
    return np.flatnonzero(is_boundary)


def are_single_words(texts: list[str]) -> bool:
    """Return True if none of the texts would be split into multiple words."""
    data, offsets = strings_to_buffers(pa.array(texts, pa.string()))
    return len(find_word_bounds(data, offsets)) == len(np.unique(offsets))


class WordCache:
    """Applies ``compute_fn``, which maps each word in a list to values packed as ``dtype``, to whole texts.

    Up to ``max_bytes`` of words and results are cached in Arrow arrays, which use a third of the memory of Python
    objects. The limit does not affect results. If ``by_word`` is false, each text is treated as a single word.
    """

    def __init__(
        self,
        compute_fn: ComputeFn,
        dtype: type,
        by_word: bool = True,
        max_bytes: int = CACHE_BYTES,
    ):
        self._compute = compute_fn
        self._dtype = np.dtype(dtype)
        self._by_word = by_word
        self._max_bytes = max_bytes
        self._words = self._results = pa.array([], pa.large_binary())

    def apply(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated values for all texts and the offsets that delimit each text's values."""
        data, text_offsets = strings_to_buffers(texts)
        word_offsets = (
            find_word_bounds(data, text_offsets)
            if self._by_word
            else np.unique(text_offsets)
        )
        words = buffers_to_array(data, word_offsets).dictionary_encode()
        packed, packed_offsets = strings_to_buffers(
            self._look_up(words.dictionary).take(words.indices)
        )
        return (
            packed.view(self._dtype),
            packed_offsets[np.searchsorted(word_offsets, text_offsets)]
            // self._dtype.itemsize,
        )

    def _look_up(self, distinct_words: pa.Array) -> pa.Array:
        # Look up the cached words in the smaller incoming batch to keep the hash table small.
        batch_indices = (
            pc.index_in(self._words, distinct_words).fill_null(-1).to_numpy()
        )
        hits = np.flatnonzero(batch_indices >= 0)
        cache_indices = np.full(len(distinct_words), -1)
        cache_indices[batch_indices[hits]] = hits
        misses = np.flatnonzero(cache_indices < 0)
        cache_indices[misses] = len(self._words) + np.arange(len(misses))
        new_words = distinct_words.take(misses)
        new_results = (
            self._computed(new_words[start : start + _COMPUTE_BATCH_SIZE])
            for start in range(0, len(new_words), _COMPUTE_BATCH_SIZE)
        )
        self._words, self._results = pa.concat_arrays(
            [self._words, new_words]
        ), pa.concat_arrays([self._results, *new_results])
        results = self._results.take(cache_indices)
        while (
            len(self._words)
            and self._words.nbytes + self._results.nbytes > self._max_bytes
        ):
            # Evict the newest entries, since frequent words tend to be seen early.
            n_retained = len(self._words) * 7 // 8
            self._words, self._results = (
                self._words[:n_retained],
                self._results[:n_retained],
            )
        return results

    def _computed(self, words: pa.Array) -> pa.Array:
        decoded = [
            word.decode(errors="replace")
            for word in words.to_numpy(zero_copy_only=False)
        ]
        return pa.array(self._compute(decoded), pa.large_binary())
