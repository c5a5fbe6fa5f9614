"""Fuzzy-match words against an entire lexicon with a Levenshtein automaton.

The terms are stored in a trie. Intersecting it with a Levenshtein automaton gives states that are
sets of trie nodes, each with its minimum edit count (Schulz and Mihov, "Fast string correction with
Levenshtein automata", 2002). States are determinized lazily and cached, so matching costs one
dictionary lookup per character, and most words are rejected after three or four characters.
"""

from __future__ import annotations

from collections.abc import Iterable
from dataclasses import dataclass, field

# A term ending in this wildcard matches any word with that exact prefix.
STEM_WILDCARD = "*"

# Minimum term lengths for allowing one and two edits, respectively.
EDIT_LENGTH_THRESHOLDS = (5, 8)

_MAX_CACHED_STATES = 50_000


def allowed_edits(term: str) -> int:
    """Return the maximum number of insertions, deletions and substitutions allowed for a term."""
    return (
        0
        if term.endswith(STEM_WILDCARD)
        else sum(len(term) >= length for length in EDIT_LENGTH_THRESHOLDS)
    )


@dataclass(eq=False, slots=True)
class _TrieNode:
    """``budget`` is the subtree's highest edit limit; ``tolerance`` is that of the term ending here."""

    children: dict[str, _TrieNode] = field(default_factory=dict)
    budget: int = 0
    tolerance: int = -1
    is_stem: bool = False


@dataclass(eq=False, slots=True)
class _AutomatonState:
    """A DFA state. ``edits`` is the distance to the closest term if the word ends here."""

    reached: dict[_TrieNode, int]
    edits: int | None
    moves: dict[str, _AutomatonState] = field(default_factory=dict)


class LexiconAutomaton:
    """A Levenshtein automaton over a set of terms."""

    def __init__(self, terms: Iterable[str]) -> None:
        self._root = _TrieNode()
        for term in terms:
            self._insert(term)
        self._forget_states()

    def edits(self, word: str) -> int | None:
        """Return the distance to the closest term within its edit limit, or None if none matches."""
        state = self._start
        for char in word:
            state = state.moves.get(char) or self._add_move(state, char)
            if not state.reached:
                break
        return state.edits

    def _insert(self, term: str) -> None:
        path = [self._root]
        for char in term.removesuffix(STEM_WILDCARD):
            path.append(path[-1].children.setdefault(char, _TrieNode()))
        for node in path:
            node.budget = max(node.budget, allowed_edits(term))
        path[-1].tolerance = max(path[-1].tolerance, allowed_edits(term))
        path[-1].is_stem |= term.endswith(STEM_WILDCARD)

    def _forget_states(self) -> None:
        self._states: dict[frozenset, _AutomatonState] = {}
        self._start = self._state([(self._root, 0)])

    def _add_move(self, state: _AutomatonState, char: str) -> _AutomatonState:
        """Compute and cache the transition on ``char`` as an insertion, match or substitution."""
        if len(self._states) > _MAX_CACHED_STATES:
            self._forget_states()
        candidates = []
        for node, edits in state.reached.items():
            candidates.append((node, edits + 1))
            candidates += [
                (child, edits + (char != label))
                for label, child in node.children.items()
            ]
            if node.is_stem and not edits:
                candidates.append((_WILDCARD_NODE, 0))
        state.moves[char] = self._state(candidates)
        return state.moves[char]

    def _state(self, candidates: list[tuple[_TrieNode, int]]) -> _AutomatonState:
        """Get or create the state for the candidates within budget, closed under deletions."""
        reached = {}
        while candidates:
            node, edits = candidates.pop()
            if edits < reached.get(node, node.budget + 1):
                reached[node] = edits
                if edits < node.budget:
                    candidates += [
                        (child, edits + 1) for child in node.children.values()
                    ]
        key = frozenset(reached.items())
        if key not in self._states:
            match_distances = (
                edits for node, edits in reached.items() if edits <= node.tolerance
            )
            self._states[key] = _AutomatonState(
                reached, min(match_distances, default=None)
            )
        return self._states[key]


_WILDCARD_NODE = _TrieNode(tolerance=0, is_stem=True)
