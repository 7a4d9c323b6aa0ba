"""Determine which tokens can be adjacent in a byte-pair encoding (BPE).

A token sequence is the encoding of its text if and only if every adjacent pair is the encoding of its own text:
the first merge across a token boundary would also occur if the pair were encoded in isolation. The merge rules
therefore reduce to a pairwise compatibility check, which allows text to be encoded from left to right.
"""

from collections.abc import Mapping
from itertools import pairwise

MAX_PAIRS = 170_000

Symbols = str | bytes


class MergeRules:
    """BPE merge rules for a vocabulary in which the lowest-ranked pair is merged first, leftmost on ties."""

    def __init__(self, ranks: Mapping[Symbols, float]):
        self._ranks = ranks
        self._splits: dict[Symbols, int] = {}

    def may_follow(self, previous: Symbols, token: Symbols) -> bool:
        """Return whether ``token`` can follow ``previous``, which is empty at the start of a text."""
        combined = previous + token
        split_index = self._splits.get(combined)
        if split_index is None:
            if len(self._splits) >= MAX_PAIRS:
                self._splits.clear()
            parts = self._merged(combined)
            split_index = self._splits[combined] = (
                len(combined) - len(parts[-1]) if len(parts) <= 2 else -1
            )
        return split_index == len(previous)

    def _merged(self, text: Symbols) -> list[Symbols]:
        parts = [text[index : index + 1] for index in range(len(text))]
        while candidate_merges := [
            (rank, index)
            for index, (left, right) in enumerate(pairwise(parts))
            if (rank := self._ranks.get(left + right)) is not None
        ]:
            _, index = min(candidate_merges)
            parts[index : index + 2] = [parts[index] + parts[index + 1]]
        return parts
