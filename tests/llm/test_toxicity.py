"""Test the lexicon automaton, context windows and toxicity model, using synthetic insults."""

import random
from functools import cache

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from stockloom.llm.kernels.abuse import QUOTED, SPELLING_WEIGHTS, AbuseDetector
from stockloom.llm.kernels.lexicon import LexiconAutomaton, allowed_edits
from stockloom.llm.queries import toxicity_scores


@cache
def distance(a, b):
    if not (a and b):
        return len(a + b)
    return min(
        distance(a[1:], b) + 1,
        distance(a, b[1:]) + 1,
        distance(a[1:], b[1:]) + (a[0] != b[0]),
    )


@settings(deadline=None, database=None, max_examples=300)
@given(
    st.lists(st.text("ab", min_size=1, max_size=10), max_size=6),
    st.lists(st.text("abé", min_size=3, max_size=5), max_size=2),
    st.lists(st.text("abé", max_size=12), max_size=30),
)
def test_automaton_matches_reference_edit_distance(terms, stems, words):
    automaton = LexiconAutomaton([*terms, *(f"{stem}*" for stem in stems)])
    for word in [*words, *(term[1:] + "é" for term in terms)]:
        match_distances = [
            distance(word, term)
            for term in terms
            if distance(word, term) <= allowed_edits(term)
        ]
        expected = (
            0 if word.startswith(tuple(stems)) else min(match_distances, default=None)
        )
        assert automaton.edits(word) == expected


def weight(text):
    return (
        AbuseDetector({"idiot", "moron", "fool", "ass"}, {"idiom"})
        .evidence(text)
        .weight
    )


@pytest.mark.parametrize(
    "text",
    ["idoit", "m0r0n", "f00l", "id*ot", "id!0t", "mooooroooon", "fooooool", "idi​ot"],
)
def test_transposed_masked_and_repeated_letters_count_as_one_edit(text):
    assert weight(text) == SPELLING_WEIGHTS[1]


def test_numbers_and_ordinary_words_are_not_flagged_as_obfuscation():
    texts = ["455", "1d107", "sas", "idiom!then", "a*" * 10**5, "o" * 10**6]
    assert list(map(weight, texts)) == [0] * len(texts)


def test_detects_terms_adjacent_to_punctuation():
    assert weight("idiot!go") == weight("*idiot*") == 1


def test_distinguishes_single_quotes_from_apostrophes():
    assert weight("A note: 'idiot'.") == weight("‘that idiot’") == QUOTED
    assert (
        weight("It's an idiot, isn't it") == weight("Al's idiot of the boys' team") == 1
    )
