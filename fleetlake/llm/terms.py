"""Extract terms from texts: lowercased words, and prefix stems such as ``idiot-``.

A text in which several distinct words share that stem also yields ``idiot+``, and ``idiot*`` if
they are frequent for its length. This separates incidental matches of an ambiguous stem from
informative ones.

Texts are split on whitespace first. All further processing runs once per distinct token.
"""

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from fleetlake.llm.workers import to_list_array, rebatch_by_size, sorted_distinct

STEM_LENGTHS = range(3, 9)

# Stem suffix per level: any word matches, several do, or several and at least 1% of the text do.
_MARKS = "-+*"
_ANY, _DENSE_AMONG = _MARKS[0], 100

_BETWEEN_WORDS = r"[^\pL\pM\pN]+"
_SLICE_BYTES = 4 << 20


def document_frequencies(texts: pa.Array) -> Iterator[tuple[pa.Array, np.ndarray]]:
    """Yield terms and their document frequencies for each batch of texts, one level at a time."""
    for batch in _iter_slices(texts):
        word_index = _WordIndex(batch)
        terms, word_ids = _with_stems(
            word_index.spelled, np.arange(len(word_index.spelled))
        )
        encoded = terms.dictionary_encode()
        _, term_ids, levels = word_index.in_texts(encoded.indices.to_numpy(), word_ids)
        for level, suffix in enumerate(_MARKS):
            distinct_ids, doc_counts = np.unique(
                term_ids[levels >= level], return_counts=True
            )
            yield pc.replace_substring(
                encoded.dictionary.take(distinct_ids), _ANY, suffix
            ), doc_counts


def shorter_stems(term: str) -> list[str]:
    """Return the term's shorter stems at the same level. Any text with the term also has them."""
    base = term.rstrip(_MARKS)
    suffix = term[-1] if term[-1] in _MARKS else _ANY
    return [base[:length] + suffix for length in STEM_LENGTHS if length < len(base)]


class Lexicon:
    """Assigns ids to terms and finds those terms in texts."""

    def __init__(self, terms: Iterable[str]):
        terms = pa.array(list(terms), pa.string())
        self._sought = pc.replace_substring_regex(terms, f"[{_MARKS}]", _ANY).unique()
        self._beginnings = _shortest_stem(self._sought).unique()
        terms_by_level = (
            pc.replace_substring(self._sought, _ANY, suffix) for suffix in _MARKS
        )
        self._numbers = np.column_stack(
            [_index_in(level_terms, terms) for level_terms in terms_by_level]
        )

    def find(self, texts: pa.Array) -> pa.ListArray:
        """Return the sorted ids of the terms found in each text."""
        results = [pa.array([], pa.list_(pa.int32()))]
        for batch in _iter_slices(texts):
            word_index = _WordIndex(batch)
            candidate_ids = np.flatnonzero(
                _index_in(_shortest_stem(word_index.spelled), self._beginnings) >= 0
            )
            terms, word_ids = _with_stems(
                word_index.spelled.take(candidate_ids), candidate_ids
            )
            lookup_ids = _index_in(terms, self._sought)
            text_ids, matched_ids, levels = word_index.in_texts(
                lookup_ids[lookup_ids >= 0], word_ids[lookup_ids >= 0]
            )
            term_ids = self._numbers[matched_ids]
            is_match = (term_ids >= 0) & (levels[:, None] >= np.arange(len(_MARKS)))
            pairs = np.sort((text_ids[:, None] << 32 | term_ids)[is_match])
            terms_per_text = np.bincount(pairs >> 32, minlength=len(batch))
            results.append(to_list_array(pairs.astype(np.int32), terms_per_text))
        return pa.concat_arrays(results)


class _WordIndex:
    """Indexes the distinct words (``spelled``) of a batch of texts and the texts containing each."""

    def __init__(self, texts: pa.Array):
        tokens = pc.ascii_split_whitespace(pc.ascii_trim_whitespace(texts))
        encoded_tokens = tokens.flatten().dictionary_encode()
        words = pc.split_pattern_regex(
            pc.utf8_lower(encoded_tokens.dictionary), _BETWEEN_WORDS
        )
        encoded_words = words.flatten().dictionary_encode()
        self.spelled = encoded_words.dictionary
        self._lengths = tokens.value_lengths().to_numpy()
        self._text_pieces = (
            tokens.value_parent_indices().to_numpy(),
            encoded_tokens.indices.to_numpy(),
        )
        self._piece_words = (
            words.value_parent_indices().to_numpy(),
            encoded_words.indices.to_numpy(),
        )

    def in_texts(
        self, term_ids: np.ndarray, word_ids: np.ndarray
    ) -> tuple[np.ndarray, ...]:
        """Return the distinct (text id, term id) pairs, given each term's source word.

        The third array holds each pair's level, based on how many distinct words in the text
        produce the term.
        """
        token_ids, token_word_ids = self._piece_words
        has_terms = (
            np.bincount(word_ids, minlength=len(self.spelled))[token_word_ids] > 0
        )
        text_words = _join_text_term_ids(
            *self._text_pieces, token_ids[has_terms], token_word_ids[has_terms]
        )
        text_terms = _join_text_term_ids(
            *np.divmod(sorted_distinct(text_words), 1 << 32), word_ids, term_ids
        )
        pairs, word_counts = np.unique(text_terms, return_counts=True)
        text_ids, matched_ids = np.divmod(pairs, 1 << 32)
        is_dense = word_counts * _DENSE_AMONG >= self._lengths[text_ids]
        return text_ids, matched_ids, (word_counts > 1) * (1 + is_dense)


def _join_text_term_ids(
    texts: np.ndarray,
    left_keys: np.ndarray,
    right_keys: np.ndarray,
    term_ids: np.ndarray,
) -> np.ndarray:
    """Inner-join (text, key) pairs to (key, term id) pairs, packed as ``text << 32 | term_id``."""
    ids_per_key = np.bincount(right_keys, minlength=left_keys.max(initial=-1) + 1)
    ids_by_key = to_list_array(
        term_ids[np.argsort(right_keys, kind="stable")], ids_per_key
    )
    has_match = ids_per_key[left_keys] > 0
    texts = texts[has_match]
    left_keys = left_keys[has_match]
    return (
        np.repeat(texts, ids_per_key[left_keys]) << 32
        | ids_by_key.take(left_keys).flatten().to_numpy()
    )


def _iter_slices(texts: pa.Array) -> Iterator[pa.Array]:
    with_sizes = pa.record_batch({"text": texts, "bytes": pc.binary_length(texts)})
    return (
        batch["text"].chunk(0)
        for batch in rebatch_by_size([with_sizes], "bytes", _SLICE_BYTES)
    )


def _shortest_stem(words: pa.Array) -> pa.Array:
    return pc.utf8_slice_codeunits(words, 0, STEM_LENGTHS[0])


def _index_in(values: pa.Array, value_set: pa.Array) -> np.ndarray:
    """Return the index of each value in ``value_set``, or -1 if it is absent."""
    return pc.index_in(values, value_set).fill_null(-1).to_numpy()


def _with_stems(words: pa.Array, word_ids: np.ndarray) -> tuple[pa.Array, np.ndarray]:
    """Return non-empty words and their stems, with source word ids. A stem may be a whole word."""
    lengths = pc.utf8_length(words).to_numpy()
    terms = [words.filter(lengths > 0)]
    source_ids = [word_ids[lengths > 0]]
    for length in STEM_LENGTHS:
        long_enough = lengths >= length
        terms.append(
            pc.utf8_replace_slice(words.filter(long_enough), length, 2**31, _ANY)
        )
        source_ids.append(word_ids[long_enough])
    return pa.concat_arrays(terms), np.concatenate(source_ids)
