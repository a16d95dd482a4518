"""Test Arrow-based word and stem extraction against a pure-Python reference implementation."""

from collections import Counter

import pyarrow as pa
import pytest
import regex

from fleetlake.llm import terms
from fleetlake.llm.terms import (
    STEM_LENGTHS,
    Lexicon,
    document_frequencies,
    shorter_stems,
)
from tests.llm.support import EDGE_CASE_TEXTS, generate_text, split_words

TEXTS = [text or "" for text in EDGE_CASE_TEXTS] + [
    generate_text(seed, 20 * seed) for seed in range(40)
]
TEXTS += ["Clown, clown. CLOWN!", "clown-clowns+clowning", "?! --", "x" * 5000]


def terms_of(text):
    words = set(regex.findall(r"[\p{L}\p{M}\p{N}]+", text.lower()))
    stems = Counter(word[:n] for word in words for n in STEM_LENGTHS if n <= len(word))
    min_counts = {"-": 1, "+": 2, "*": max(2, len(split_words(text)) / 100)}
    return words | {
        stem + suffix
        for stem in stems
        for suffix in min_counts
        if stems[stem] >= min_counts[suffix]
    }


@pytest.fixture(params=[1, 1000, 1 << 20])
def texts(request, monkeypatch):
    monkeypatch.setattr(terms, "_SLICE_BYTES", request.param)
    return pa.array(TEXTS)


def test_document_frequencies_count_each_term_once_per_document(texts):
    actual = Counter()
    for batch_terms, doc_counts in document_frequencies(texts):
        actual.update(dict(zip(batch_terms.to_pylist(), doc_counts, strict=True)))
    assert actual == Counter(term for text in TEXTS for term in terms_of(text))


@pytest.mark.parametrize("every", [1, 7])
def test_lexicon_finds_exactly_the_vocabulary_terms(texts, every):
    terms_per_doc = list(map(terms_of, TEXTS))
    vocabulary = sorted(set().union(*terms_per_doc))[::every]
    expected = [
        [n for n, term in enumerate(vocabulary) if term in doc_terms]
        for doc_terms in terms_per_doc
    ]
    assert Lexicon(vocabulary).find(texts).to_pylist() == expected


def test_document_terms_include_their_shorter_stems():
    assert shorter_stems("clown") == shorter_stems("clown-") == ["clo-", "clow-"]
    for doc_terms in map(terms_of, TEXTS):
        assert all(doc_terms.issuperset(shorter_stems(term)) for term in doc_terms)
