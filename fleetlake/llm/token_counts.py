"""Count the tokens of a unigram tokenizer without materializing them.

An Aho-Corasick automaton finds the vocabulary matches in a word. A Viterbi pass keeps only the best
score and its token count at each position, so there is no lattice and no backtracking. Counts match
the ``tokenizers`` library's Unigram model with the Metaspace pre-tokenizer: scores are summed in
double precision, and ties go to the path with the longest last piece. The job is a single scan,
without a shuffle.
"""

import math
from collections.abc import Callable, Mapping
from dataclasses import dataclass
from functools import cached_property, lru_cache
from typing import Self

import ahocorasick
import pyarrow as pa
import sentencepiece
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fleetlake.llm.words import text_or_empty
from fleetlake.llm.workers import ship_package

# The space marker in pieces, and an unknown character's penalty relative to the lowest piece score.
WORD_START = "\u2581"
UNKNOWN_PENALTY = 10.0

# Limits for each worker's LRU cache of token counts by word. Longer words bypass the cache.
_MAX_CACHED_WORDS = 1 << 19
_MAX_CACHED_WORD_LENGTH = 64


@dataclass(frozen=True)
class UnigramVocabulary:
    """The pieces of a unigram model and their scores.

    With ``byte_fallback`` an unknown character takes one token per UTF-8 byte. Without it a run of
    unknown characters is one token.
    """

    scores: Mapping[str, float]
    byte_fallback: bool = False

    @classmethod
    def from_sentencepiece(cls, path: str) -> Self:
        """Load the non-special pieces of a SentencePiece model. Its normalizer is not applied."""
        model = sentencepiece.SentencePieceProcessor(model_file=path)
        ids = range(model.get_piece_size())
        special_checks = (
            model.is_control,
            model.is_unknown,
            model.is_byte,
            model.is_unused,
        )
        regular_ids = (i for i in ids if not any(check(i) for check in special_checks))
        scores = {model.id_to_piece(i): model.get_score(i) for i in regular_ids}
        return cls(scores, byte_fallback=any(map(model.is_byte, ids)))


def with_token_counts(
    docs: DataFrame, vocabulary: UnigramVocabulary, text_col: str = "text"
) -> DataFrame:
    """Add or replace ``n_tokens``, the token count of the full text, or 0 if it is null or empty.

    All rows and all other columns are preserved.
    """
    ship_package(docs.sparkSession)
    counter = docs.sparkSession.sparkContext.broadcast(TokenCounter(vocabulary))

    @F.arrow_udf("long")
    def count_tokens(texts: pa.Array) -> pa.Array:
        return pa.array(
            [counter.value.count(text.as_py()) for text in texts], pa.int64()
        )

    return docs.withColumn("n_tokens", count_tokens(text_or_empty(text_col)))


class TokenCounter:
    """Counts the tokens of individual texts. The automaton is built lazily, on first use."""

    def __init__(self, vocabulary: UnigramVocabulary):
        self._vocabulary = vocabulary
        self._unknown_score = (
            min(vocabulary.scores.values(), default=0.0) - UNKNOWN_PENALTY
        )

    def count(self, text: str) -> int:
        if not text:
            return 0
        words = text.replace(WORD_START, " ").removeprefix(" ").split(" ")
        count_cached = self._remembered
        count_uncached = self._count_word
        return sum(
            [
                (
                    count_cached(w)
                    if len(w) <= _MAX_CACHED_WORD_LENGTH
                    else count_uncached(w)
                )
                for w in words
            ]
        )

    @cached_property
    def _remembered(self) -> Callable[[str], int]:
        return lru_cache(_MAX_CACHED_WORDS)(self._count_word)

    @cached_property
    def _matches(self) -> Callable:
        """A matcher that yields a word's pieces ordered by end position, then longest first."""
        automaton = ahocorasick.Automaton()
        for piece, score in self._vocabulary.scores.items():
            automaton.add_word(piece, (len(piece), score))
        automaton.make_automaton()
        return automaton.iter if len(automaton) else lambda word: ()

    def _count_word(self, word: str) -> int:
        word = WORD_START + word
        best_scores = [0.0] + [-math.inf] * len(word)
        token_counts = [0] * len(best_scores)
        unknown_ends = set()

        def relax_unknown(start: int, stop: int) -> None:
            """Try each character in the range as an unknown token, after all vocabulary pieces."""
            for pos in range(start, stop):
                if (path_score := best_scores[pos] + self._unknown_score) > best_scores[
                    pos + 1
                ]:
                    byte_fallback = self._vocabulary.byte_fallback
                    added_tokens = (
                        len(word[pos].encode())
                        if byte_fallback
                        else pos not in unknown_ends
                    )
                    best_scores[pos + 1], token_counts[pos + 1] = (
                        path_score,
                        token_counts[pos] + added_tokens,
                    )
                    unknown_ends.add(pos + 1)

        finalized_pos = 0
        for last_pos, (length, score) in self._matches(word):
            if finalized_pos < last_pos:
                relax_unknown(finalized_pos, last_pos)
                finalized_pos = last_pos
            end = last_pos + 1
            if (path_score := best_scores[end - length] + score) > best_scores[end]:
                best_scores[end], token_counts[end] = (
                    path_score,
                    token_counts[end - length] + 1,
                )
            if length == 1:
                finalized_pos = end
        relax_unknown(finalized_pos, len(word))
        return token_counts[-1]
