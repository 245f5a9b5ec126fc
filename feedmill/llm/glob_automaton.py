"""Match many glob patterns at once with a multiword Shift-And automaton.

Each pattern uses one bit for its start state and one per character it consumes, and all patterns are packed
contiguously into 64-bit words. Each input character shifts the state by one bit and applies its transition mask. A star
is a self-loop on the preceding state. Each character costs one pass over the words, regardless of pattern structure.
"""

from __future__ import annotations

import re
from collections.abc import Sequence

import numpy as np

# Delimiters that end a host or a path segment. The ``*`` and ``?`` wildcards do not match them.
SEPARATORS = "/?"

_GLOB_TOKEN_PATTERN = re.compile(r"\*\*+|\\?.", re.DOTALL)
_WORD_BITS = 64
# Texts are matched in batches, sized so that their states fit within this many words.
_STATE_WORDS = 1 << 16


def escape_glob(text: str) -> str:
    """Escape glob metacharacters so that the text is matched literally."""
    return re.sub(r"[*?\\]", r"\\\g<0>", text)


class GlobAutomaton:
    """Multi-pattern glob matcher. Patterns must match the entire text. ``?`` matches one character and ``*`` any
    number, excluding :data:`SEPARATORS`; ``**`` matches anything. A backslash escapes the next character.
    """

    def __init__(self, patterns: Sequence[str]) -> None:
        # Row 0 of the masks covers all characters outside the alphabet.
        alphabet = sorted(set(SEPARATORS).union(*patterns))
        row_by_char = {character: row for row, character in enumerate(alphabet, 1)}
        self._row_of = np.zeros(ord(alphabet[-1]) + 2, np.int32)
        self._row_of[[ord(character) for character in row_by_char]] = list(
            row_by_char.values()
        )
        non_separator_mask = np.ones(len(row_by_char) + 1, bool)
        non_separator_mask[[row_by_char[separator] for separator in SEPARATORS]] = False

        n_words = sum(len(pattern) + 1 for pattern in patterns) // _WORD_BITS + 1
        self._consumes, self._loops = np.zeros(
            (2, len(row_by_char) + 1, n_words), np.uint64
        )
        self._starts, self._finals = np.zeros((2, 1, n_words), np.uint64)
        final_bits, bit = [], -1
        for pattern in patterns:
            bit += 1
            _set_bit(self._starts, 0, bit)
            for token in _GLOB_TOKEN_PATTERN.findall(pattern):
                if token.startswith("*"):
                    _set_bit(
                        self._loops,
                        non_separator_mask if token == "*" else slice(None),
                        bit,
                    )
                else:
                    bit += 1
                    _set_bit(
                        self._consumes,
                        non_separator_mask if token == "?" else row_by_char[token[-1]],
                        bit,
                    )
            _set_bit(self._finals, 0, bit)
            final_bits.append(bit)
        self._final_bits = np.array(final_bits)

    def first_matches(self, texts: Sequence[str]) -> np.ndarray:
        """Return the index of the first matching pattern for each text, or -1 if none matches."""
        lengths = np.fromiter(map(len, texts), np.int64, len(texts))
        longest_first = np.argsort(-lengths)
        batch_size = max(_STATE_WORDS // self._starts.size, 1)
        matches = np.empty(len(texts), np.int32)
        for start in range(0, len(texts), batch_size):
            batch_indices = longest_first[start : start + batch_size]
            states = self._run(
                "".join(texts[i] for i in batch_indices), lengths[batch_indices]
            )
            matches[batch_indices] = self._first_accepting(states & self._finals)
        return matches

    def _run(self, joined_text: str, lengths: np.ndarray) -> np.ndarray:
        rows = self._row_of.take(
            np.frombuffer(joined_text.encode("utf-32-le"), np.uint32), mode="clip"
        )
        offsets = np.cumsum(lengths) - lengths
        states = np.repeat(self._starts, len(lengths), axis=0)
        for position, n_active in enumerate(
            np.searchsorted(-lengths, -np.arange(lengths[0]))
        ):
            state = states[:n_active]
            char_rows = rows[offsets[:n_active] + position]
            shifted = state << np.uint64(1)
            shifted[:, 1:] |= state[:, :-1] >> np.uint64(_WORD_BITS - 1)
            state &= self._loops[char_rows]
            state |= shifted & self._consumes[char_rows]
        return states

    def _first_accepting(self, accepting_states: np.ndarray) -> np.ndarray:
        word_idx = (accepting_states != 0).argmax(axis=1)
        bits = accepting_states[np.arange(len(accepting_states)), word_idx]
        _, exponent = np.frexp((bits & (~bits + np.uint64(1))).astype(np.float64))
        return np.where(
            bits != 0,
            np.searchsorted(self._final_bits, word_idx * _WORD_BITS + exponent - 1),
            -1,
        )


def _set_bit(masks: np.ndarray, rows: int | slice | np.ndarray, bit: int) -> None:
    masks[rows, bit // _WORD_BITS] |= np.uint64(1 << bit % _WORD_BITS)
