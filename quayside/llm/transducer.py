"""State machines for byte-level BPE: an encoder from bytes to token ids, and a streaming UTF-8 decoder."""

from array import array
from collections.abc import Mapping
from os.path import commonprefix

from quayside.llm.merge_rules import MergeRules

MAX_TRANSITIONS = 170_000

# The token ids that a candidate tokenization has completed but not yet emitted.
_Hypothesis = tuple[int, ...]
_SINGLE_BYTES = [bytes([byte]) for byte in range(256)]


class Transducer:
    """A lazily built deterministic finite-state transducer from bytes to token ids.

    The merges define a nondeterministic machine that hypothesises token boundaries and rejects adjacent tokens that
    :class:`MergeRules` forbids. Each deterministic state is the set of active hypotheses. Tokens on which all of
    them agree are emitted, so a state buffers only the few lookahead bytes needed to resolve the next token, and
    is keyed by those bytes. The transition table is cleared and rebuilt once it reaches ``max_transitions``.
    """

    def __init__(
        self, ranks: Mapping[bytes, int], max_transitions: int = MAX_TRANSITIONS
    ):
        if any(byte not in ranks for byte in _SINGLE_BYTES):
            raise ValueError(
                "A byte-level vocabulary needs a token for each of the 256 bytes"
            )
        self._ranks = ranks
        self._rules = MergeRules(ranks)
        self._max_transitions = max_transitions
        self._tokens = {rank: token for token, rank in ranks.items()}
        self._unfinished = {
            token[:length] for token in ranks for length in range(len(token))
        }
        self._states: dict[bytes, tuple[_Hypothesis, ...]] = {b"": ((),)}
        # Maps a state plus an input byte to the ids to emit and the number of buffered bytes they consume.
        self._transitions: dict[bytes, tuple[_Hypothesis, int]] = {}
        self._interned: dict[tuple, tuple] = {}

    @property
    def lookahead(self) -> int:
        """The maximum number of bytes buffered by any state built so far."""
        return max(map(len, self._states))

    def encode(self, piece: bytes, ids: array) -> None:
        """Encode a piece of text and append its token ids to ``ids``."""
        buffer = b""
        get_transition = self._transitions.get
        for byte in piece:
            buffer += _SINGLE_BYTES[byte]
            emitted, n_consumed = get_transition(buffer) or self._determinise(buffer)
            if n_consumed:
                ids.extend(emitted)
                buffer = buffer[n_consumed:]
        # A state's last hypothesis is the one with no partial token.
        ids.extend(self._states[buffer][-1])

    def _determinise(self, buffer: bytes) -> tuple[_Hypothesis, int]:
        hypotheses = self._advanced(self._states[buffer[:-1]], buffer)
        if len(self._transitions) >= self._max_transitions:
            for table in (self._states, self._transitions, self._interned):
                table.clear()
            self._states[b""] = ((),)
        emitted = commonprefix(hypotheses)
        transition = self._transitions[buffer] = self._shared(
            (emitted, self._length(emitted))
        )
        if (state := buffer[transition[1] :]) not in self._states:
            self._states[state] = self._shared(
                tuple(
                    self._shared(hypothesis[len(emitted) :])
                    for hypothesis in hypotheses
                )
            )
        return transition

    def _shared(self, value: tuple) -> tuple:
        return self._interned.setdefault(value, value)

    def _advanced(
        self, hypotheses: tuple[_Hypothesis, ...], buffer: bytes
    ) -> list[_Hypothesis]:
        """Return the hypotheses whose partial token is extendable, then the only one that can end at the new byte."""
        extendable, completed = [], []
        for hypothesis in hypotheses:
            token = buffer[self._length(hypothesis) :]
            if token in self._unfinished:
                extendable.append(hypothesis)
            previous = self._tokens[hypothesis[-1]] if hypothesis else b""
            if (
                not completed
                and token in self._ranks
                and self._rules.may_follow(previous, token)
            ):
                completed.append((*hypothesis, self._ranks[token]))
        return extendable + completed

    def _length(self, hypothesis: _Hypothesis) -> int:
        return sum([len(self._tokens[rank]) for rank in hypothesis])


# A UTF-8 decoder state is the number of continuation bytes remaining and the valid range of the next byte.
_INITIAL_STATE = (0, 0, -1)
# Lead bytes that restrict the second byte, to exclude overlong forms, surrogates and values above U+10FFFF.
_SECOND_BYTE_RANGES = {
    0xE0: (0xA0, 0xBF),
    0xED: (0x80, 0x9F),
    0xF0: (0x90, 0xBF),
    0xF4: (0x80, 0x8F),
}


def _next_state(state: tuple[int, int, int], byte: int) -> tuple[int, int, int]:
    remaining, min_byte, max_byte = state
    if min_byte <= byte <= max_byte:
        return (remaining - 1, 0x80, 0xBF) if remaining > 1 else _INITIAL_STATE
    if 0xC2 <= byte <= 0xF4:
        return 1 + (byte >= 0xE0) + (byte >= 0xF0), *_SECOND_BYTE_RANGES.get(
            byte, (0x80, 0xBF)
        )
    return _INITIAL_STATE


class Utf8StreamDecoder:
    """Emits each character as soon as its last byte arrives. Invalid bytes are replaced with U+FFFD."""

    def __init__(self):
        self._held = b""

    def feed(self, data: bytes) -> str:
        """Return the characters completed by ``data``, buffering any incomplete trailing sequence."""
        data = self._held + data
        state, lead_index = _INITIAL_STATE, len(data)
        # Every lead byte resets the state machine, so the last three bytes determine its state.
        for index in range(max(len(data) - 3, 0), len(data)):
            state = _next_state(state, data[index])
            if data[index] >= 0xC2:
                lead_index = index
        complete_length = len(data) if state == _INITIAL_STATE else lead_index
        self._held = data[complete_length:]
        return data[:complete_length].decode(errors="replace")

    def finish(self) -> str:
        """End the stream, returning U+FFFD if an incomplete character is still buffered."""
        pending, self._held = self._held, b""
        return "\ufffd" if pending else ""
