"""Score abusive lexicon terms in text, weighted by edit distance and surrounding context."""

import re
from collections.abc import Collection, Iterator
from functools import lru_cache
from itertools import compress, count
from typing import NamedTuple

from stockloom.llm.kernels.lexicon import LexiconAutomaton, allowed_edits

CONTEXT_WORDS = 4

# Match weights for edit distances 0, 1 and 2.
SPELLING_WEIGHTS = (1.0, 0.8, 0.5)

# Weight multipliers for a term that is quoted, near a reported-speech word, or near a
# second-person word.
QUOTED, REPORTED, DIRECTED = 0.2, 0.25, 1.5

# Reported-speech and second-person cue words in English, German, French and Spanish.
REPORTING_WORDS = frozenset(
    """said says wrote writes called quoted quotes quote word words term phrase insult slur means
    sagte schrieb nannte zitat wort begriff beleidigung
    écrit traité citation mot terme insulte
    dijo escribió llamó palabra término insulto""".split()
)
SECOND_PERSON_WORDS = frozenset(
    "you your yourself dich dein bist tu toi vous tú eres usted".split()
)

# Maps leetspeak digits and symbols to the letters they replace.
_LEETSPEAK_TABLE = str.maketrans("013457@$!", "oieastasi")

# Symbols that mask a letter inside a word, and invisible characters that split a word.
_INNER_SYMBOLS_PATTERN = re.compile(r"[*@$!­​-‍]++")
_WORD_PATTERN = re.compile(rf"\w++(?:{_INNER_SYMBOLS_PATTERN.pattern}\w++)*+")
_REPEATED_CHAR_PATTERN = re.compile(r"(.)\1\1++")

# Single quotes are distinguished from apostrophes by the whitespace outside the quotation.
_QUOTATION_PATTERN = re.compile(
    r"""( ["“„«] [^"“”„«»\n]{1,400} ["”“»] | (?<!\S)['‘] [^'‘’\n]{1,400} ['’](?!\w) )""",
    re.VERBOSE,
)
_WORD_CACHE_SIZE = 1 << 17


class AbuseEvidence(NamedTuple):
    """A text's total match weight, the portion from misspelled matches, and its word count."""

    weight: float
    misspelled: float
    words: int


def split_quotations(text: str) -> Iterator[tuple[list[str], bool]]:
    """Split text at quotations, yielding each segment's lowercase words and whether it is quoted."""
    for index, segment in enumerate(_QUOTATION_PATTERN.split(text.lower())):
        yield _WORD_PATTERN.findall(segment), index % 2 == 1


class AbuseDetector:
    """Fuzzy matcher for ``terms``. ``ordinary_words`` is an allowlist of similar, harmless words."""

    def __init__(
        self, terms: Collection[str], ordinary_words: Collection[str] = ()
    ) -> None:
        self._automaton = LexiconAutomaton(terms)
        self._swaps = {
            typo for term in terms if allowed_edits(term) for typo in _swaps(term)
        }
        self._ordinary_words = ordinary_words
        self._spelling_weight = lru_cache(_WORD_CACHE_SIZE)(self._look_up)

    def evidence(self, text: str) -> AbuseEvidence:
        """Sum the weights of all lexicon matches in the text."""
        words, quoted_flags = [], []
        for segment_words, is_quoted in split_quotations(text):
            words += segment_words
            quoted_flags += [is_quoted] * len(segment_words)
        spelling_weights = list(map(self._spelling_weight, words))
        total_weight = misspelled_weight = 0.0
        for i in compress(count(), spelling_weights):
            window = words[max(0, i - CONTEXT_WORDS) : i + CONTEXT_WORDS + 1]
            weight = spelling_weights[i] * _context_factor(window, quoted_flags[i])
            total_weight += weight
            misspelled_weight += weight * (spelling_weights[i] < 1)
        return AbuseEvidence(total_weight, misspelled_weight, len(words))

    def edits(self, word: str) -> int | None:
        """Return the edit distance to the closest term, or None if no term matches.

        An adjacent transposition counts as one edit, as does any amount of obfuscation.
        """
        distance = self._automaton.edits(word)
        if distance == 0:
            return 0
        is_obfuscated = 0 in map(self._automaton.edits, _deobfuscate(word))
        return 1 if is_obfuscated or word in self._swaps else distance

    def _look_up(self, word: str) -> float:
        """Return the spelling weight of the word's best match, or 0 if there is none.

        An inner symbol may be punctuation with no trailing space, so the parts are also checked.
        """
        candidates = (
            [word] if word.isalnum() else {word, *_INNER_SYMBOLS_PATTERN.split(word)}
        )
        distances = [
            self.edits(candidate)
            for candidate in candidates
            if candidate not in self._ordinary_words
        ]
        return max(
            [SPELLING_WEIGHTS[n] for n in distances if n is not None], default=0.0
        )


def _swaps(term: str) -> list[str]:
    """Return every variant of the term with two adjacent letters transposed."""
    return [
        term[:i] + term[i + 1] + term[i] + term[i + 2 :] for i in range(len(term) - 1)
    ]


def _deobfuscate(word: str) -> list[str]:
    """Return variants of the word with leetspeak decoded and repeated characters collapsed.

    A word that is mostly digits and symbols is assumed to be a number or code and is not decoded.
    """
    normalized = word
    if not word.isalpha() and 2 * sum(map(str.isalpha, word)) >= len(word):
        normalized = word.translate(_LEETSPEAK_TABLE)
    if _REPEATED_CHAR_PATTERN.search(normalized):
        return [
            _REPEATED_CHAR_PATTERN.sub(r"\1", normalized),
            _REPEATED_CHAR_PATTERN.sub(r"\1\1", normalized),
        ]
    return [] if normalized == word else [normalized]


def _context_factor(window: list[str], is_quoted: bool) -> float:
    reported_factor = 1.0 if REPORTING_WORDS.isdisjoint(window) else REPORTED
    if is_quoted:
        return QUOTED * reported_factor
    return reported_factor if SECOND_PERSON_WORDS.isdisjoint(window) else DIRECTED
