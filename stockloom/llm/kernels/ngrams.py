"""Count and rank the character n-grams of a text."""

import sys
from dataclasses import dataclass

import numpy as np

_SPACE_CODE_POINT = np.uint32(ord(" "))

# N-grams are encoded as integers in this base: exact up to trigrams, modulo 2**64 beyond that.
_BASE = np.uint64(sys.maxunicode + 2)


@dataclass
class NgramCounter:
    """Counts character n-grams of length 1 to ``longest`` in lowercased, space-padded words."""

    longest: int
    _is_letter: np.ndarray | None = None

    def count(self, text: str) -> tuple[np.ndarray, np.ndarray]:
        """Return the distinct encoded n-grams in ascending order, and their counts."""
        symbols = self._symbols(text)
        in_word = symbols != _SPACE_CODE_POINT
        ngrams = symbols
        is_valid = np.ones(len(symbols), bool)
        ngrams_by_length = [ngrams[in_word]]
        for offset in range(1, self.longest):
            ngrams = ngrams[:-1] * _BASE + symbols[offset:]
            is_valid = is_valid[:-1]
            ngrams_by_length.append(ngrams[is_valid])
            is_valid = is_valid & in_word[offset:]
        return np.unique(
            np.concatenate(ngrams_by_length).view(np.int64), return_counts=True
        )

    def profile(self, text: str, size: int) -> np.ndarray:
        """Return the top ``size`` n-grams by descending count, breaking ties by encoded value."""
        ngrams, counts = self.count(text)
        return ngrams[np.argsort(-counts, kind="stable")[:size]]

    def _symbols(self, text: str) -> np.ndarray:
        """Return the lowercased, space-padded code points, collapsing non-letter runs to one space."""
        if self._is_letter is None:
            characters = np.arange(sys.maxunicode + 1, dtype="<u4").view("<U1")
            self._is_letter = np.strings.isalpha(characters)
        code_points = np.frombuffer(f" {text} ".lower().encode("utf-32-le"), "<u4")
        is_letter = self._is_letter.take(code_points)
        keep_mask = is_letter | np.concatenate([[True], is_letter[:-1]])
        return np.where(is_letter, code_points, _SPACE_CODE_POINT)[keep_mask].astype(
            np.uint64
        )
