"""A hierarchical Pitman-Yor bigram language model with distributed training and scoring.

In Chinese restaurant process terms, every context word has a restaurant whose customers are the
words that follow it. Each of its tables is a customer of the shared parent restaurant, and the
parent's tables draw from the uniform distribution over the vocabulary plus one unknown word (Teh,
"A Hierarchical Bayesian Language Model based on Pitman-Yor Processes", 2006).

Nothing is pruned, and only a few totals are collected to the driver. Bigrams are sharded by their
own hash, so even the most frequent context is spread evenly across shards. A Gibbs sweep has two
steps: bigram shards resample their tables and send per-word table counts; word shards resample the
parent's tables and reply with the rates for the next sweep.
"""

import math
from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass
from functools import partial, reduce
from typing import NamedTuple, Self

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from fleetlake.llm.parcels import pack, unpack
from fleetlake.llm.post import MAIL, MessageBatch, ShardRouter
from fleetlake.llm.seating import PitmanYorPrior
from fleetlake.llm.words import (
    WordBlock,
    extend_ngram_hashes,
    iter_blocks,
    map_blocks_to_messages,
    row_bytes,
    estimate_shard_count,
    text_or_empty,
    build_word_blocks,
)
from fleetlake.llm.workers import (
    to_single_row_list,
    offsets_of,
    ship_package,
    sorted_distinct,
    sum_by,
)
from fleetlake.sources.workspace import Workspace

# The end-of-text token, which is also the context of a text's first word.
_BOUNDARY_TOKEN = 0

# Additive smoothing constant for the unigram baseline.
BASELINE_SMOOTHING = 0.1

_OUTBOX_SCHEMA = f"outbox array<struct<{MAIL}>>"


@dataclass(frozen=True)
class SamplingConfig:
    """Gibbs sampler settings: the priors of both levels, burn-in sweeps and samples to keep."""

    contexts: PitmanYorPrior = PitmanYorPrior(discount=0.85, strength=10.0)
    parent: PitmanYorPrior = PitmanYorPrior(discount=0.6, strength=10.0)
    burn_in: int = 3
    samples: int = 3
    seed: int = 0

    def random(self, *task_key: int) -> np.random.Generator:
        """Return a generator seeded per step and task, so that task retries are deterministic."""
        return np.random.default_rng([self.seed, *task_key])


class _ParentTotals(NamedTuple):
    """Customer and table counts of the parent restaurant in one sample."""

    customers: int
    tables: int


@dataclass(frozen=True)
class _ModelSummary:
    """Model metadata and global totals, held on the driver."""

    sampling: SamplingConfig
    shards: int
    tokens: int
    vocabulary: int
    totals: tuple[_ParentTotals, ...]


@dataclass(frozen=True)
class PitmanYorModel:
    """A fitted model. ``words`` and ``bigrams`` hold the sampled seatings, one parcel per shard."""

    words: DataFrame
    bigrams: DataFrame
    summary: _ModelSummary

    @property
    def train_tokens(self) -> int:
        return self.summary.tokens

    @classmethod
    def fit(
        cls,
        docs: DataFrame,
        sampling: SamplingConfig = SamplingConfig(),
        text_col: str = "text",
    ) -> Self:
        """Train on the full text of every row, tokenized as its words plus an end-of-text token.

        A null or empty text contributes only the end token. Duplicate rows are each counted.
        """
        spark = docs.sparkSession
        ship_package(spark)
        texts = docs.select(text_or_empty(text_col), row_bytes(text_col)).toDF(
            "text", "bytes"
        )
        router = ShardRouter.serving(estimate_shard_count(texts))
        with Workspace(spark) as temp_workspace:
            bigrams = temp_workspace.store_bucketed(
                _count_bigrams(texts, router), "shard"
            )
            words = temp_workspace.store_bucketed(
                _count_words(bigrams, router), "shard"
            )
            num_tokens, vocab_size = (
                n or 0 for n in words.groupBy().sum("tokens", "distinct").first()
            )
            sweeps = _run_gibbs_sweeps(
                bigrams, words, sampling, router, vocab_size, temp_workspace
            )
            context_samples, parent_samples, totals = zip(
                *list(sweeps)[-sampling.samples :]
            )

            model_workspace = Workspace(spark)
            return cls(
                model_workspace.store_bucketed(
                    _merge_samples(words, parent_samples, _build_word_model), "shard"
                ),
                model_workspace.store_bucketed(
                    _merge_samples(bigrams, context_samples, _build_bigram_model),
                    "shard",
                ),
                _ModelSummary(sampling, router.shards, num_tokens, vocab_size, totals),
            )

    def score(
        self, docs: DataFrame, id_col: str = "doc_id", text_col: str = "text"
    ) -> DataFrame:
        """Score the full text of every row, treating null as empty.

        Returns the id; ``n_tokens``; ``n_known``, the number of tokens seen in training; ``score``,
        the log10 probability, with each token's probability averaged over the samples;
        ``perplexity``; and ``base_score``, the log10 probability under a smoothed unigram model.
        Ids may be duplicated or null, and other columns are ignored. A model trained on no data
        scores every text as 0.
        """
        summary = self.summary
        blocks = Workspace(docs.sparkSession).store_bucketed(
            build_word_blocks(docs, id_col, text_col), "block"
        )
        # If the corpus is much larger than the model, salt the lookups across shard replicas.
        corpus_shards = estimate_shard_count(blocks)
        router = ShardRouter.serving(summary.shards, corpus_shards)
        num_replicas = math.ceil(corpus_shards / summary.shards / 2)

        def query_model(
            model: DataFrame, key_fn: Callable, num_columns: int, topic: str
        ) -> DataFrame:
            def build_requests(block_id: int, words: WordBlock) -> pa.RecordBatch:
                keys = key_fn(_BigramIndices.of(words))
                salt = hash((block_id,)) % num_replicas
                return router.send(
                    block_id, router.owners(keys) * num_replicas + salt, keys
                )

            if num_replicas > 1:
                first_replica = F.col("shard") * num_replicas
                model = model.withColumn(
                    "shard",
                    F.explode(
                        F.sequence(first_replica, first_replica + num_replicas - 1)
                    ),
                )
            cogrouped = model.groupBy("shard").cogroup(
                router.delivered(map_blocks_to_messages(blocks, build_requests))
            )
            responses = cogrouped.applyInArrow(
                lambda own, received: _lookup_keys(router, own, received, num_columns),
                MAIL,
            )
            return router.relayed(responses).withColumn("topic", F.lit(topic))

        num_word_columns = 1 + 3 * len(summary.totals)
        replies = query_model(
            self.words, lambda indices: indices.words, num_word_columns, "words"
        ).union(
            query_model(
                self.bigrams,
                lambda indices: sorted_distinct(indices.keys()),
                2,
                "bigrams",
            )
        )
        schema = StructType().add("id", blocks.schema["ids"].dataType.elementType)
        schema = schema.add("n_tokens", "long").add("n_known", "long")
        schema = schema.add("base_score", "double").add("score", "double")
        cogrouped = blocks.groupBy("block").cogroup(replies.groupBy("receiver"))
        scores = cogrouped.applyInArrow(
            lambda own, received: _score_block(own, received, summary), schema
        )
        perplexity = F.pow(10.0, -F.col("score") / F.col("n_tokens"))
        return scores.withColumn("perplexity", perplexity).withColumnRenamed(
            "id", id_col
        )


class _BigramIndices(NamedTuple):
    """Bigrams as the indices of their ``first`` and ``second`` word in the sorted ``words``."""

    words: np.ndarray
    first: np.ndarray
    second: np.ndarray

    @classmethod
    def of(cls, block: WordBlock) -> Self:
        """Build one bigram for each token of each text, in order."""
        second = np.insert(block.tokens + 1, np.cumsum(block.lengths), 0)
        return cls(
            np.insert(block.words, 0, _BOUNDARY_TOKEN), np.roll(second, 1), second
        )

    @classmethod
    def of_words(cls, first: np.ndarray, second: np.ndarray) -> Self:
        words, word_indices = np.unique(
            np.concatenate([first, second]), return_inverse=True
        )
        return cls(words, *np.split(word_indices, 2))

    def pairs(self) -> tuple[np.ndarray, np.ndarray]:
        return self.words[self.first], self.words[self.second]

    def keys(self) -> np.ndarray:
        return extend_ngram_hashes(*self.pairs())


def _route_outbox(senders: DataFrame, post: ShardRouter) -> DataFrame:
    return post.relayed(senders.select(F.inline("outbox")))


def _apply_to_shards(
    shards: DataFrame, messages: DataFrame, shard_fn: Callable, schema: str
) -> DataFrame:
    """Call ``shard_fn`` with each shard's id, its unpacked columns and its incoming messages."""

    def process_shard(own: pa.Table, received: pa.Table) -> pa.Table:
        return shard_fn(
            own["shard"][0].as_py(), unpack(own["parcel"][0].as_py()), received
        )

    by_shard = shards.select("shard", "parcel").groupBy("shard")
    return by_shard.cogroup(messages.groupBy("receiver")).applyInArrow(
        process_shard, schema
    )


def _row(outbox: pa.RecordBatch | None = None, **fields: object) -> pa.Table:
    row = pa.table({name: [value] for name, value in fields.items()})
    return (
        row
        if outbox is None
        else row.append_column("outbox", to_single_row_list(outbox.to_struct_array()))
    )


def _count_bigrams(texts: DataFrame, post: ShardRouter) -> DataFrame:
    """Return per shard a parcel of all bigram counts, one of ``repeated`` bigrams, and an outbox.

    A singleton bigram always has exactly one table, so sweeps need only the repeated bigrams.
    The outbox carries each word's count and its singleton counts as context and as next word.
    """

    def emit_partial_counts(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for rows in iter_blocks(batches):
            keys, *count_columns = _aggregate_bigram_counts(
                *_BigramIndices.of(WordBlock.of_texts(rows["text"])).pairs()
            )
            # No reply is sent, so the sender id can be any number that differs between blocks.
            yield post.send(keys.sum() % 2**31, post.owners(keys), *count_columns)

    def merge_counts(received: pa.Table) -> pa.Table:
        shard = received["receiver"][0].as_py()
        keys, first, second, counts = _aggregate_bigram_counts(
            *MessageBatch.opened(received).columns
        )
        (words, contexts, next_words), is_singleton = (
            _BigramIndices.of_words(first, second),
            counts == 1,
        )
        sum_inputs = (
            (next_words, counts),
            (contexts, is_singleton),
            (next_words, is_singleton),
        )
        return _row(
            post.scatter(
                shard,
                words,
                *(sum_by(indices, n, len(words)) for indices, n in sum_inputs),
            ),
            shard=shard,
            parcel=pack(keys, counts),
            repeated=pack(
                *_BigramIndices.of_words(first[~is_singleton], second[~is_singleton]),
                counts[~is_singleton],
            ),
        )

    schema = f"shard long, parcel binary, repeated binary, {_OUTBOX_SCHEMA}"
    return post.delivered(texts.mapInArrow(emit_partial_counts, MAIL)).applyInArrow(
        merge_counts, schema
    )


def _aggregate_bigram_counts(
    first: np.ndarray, second: np.ndarray, counts: np.ndarray | None = None
) -> tuple[np.ndarray, ...]:
    """Return the sorted keys of the distinct bigrams, their two words and their counts."""
    keys, key_indices = np.unique(
        extend_ngram_hashes(first, second), return_inverse=True
    )
    representatives = np.empty(len(keys), np.int64)
    representatives[key_indices] = np.arange(len(key_indices))
    return (
        keys,
        first[representatives],
        second[representatives],
        sum_by(key_indices, counts, len(keys)),
    )


def _count_words(bigrams: DataFrame, post: ShardRouter) -> DataFrame:
    """Sum the per-word counts sent by the bigram shards into one parcel per word shard."""

    def sum_counts(received: pa.Table) -> pa.Table:
        received_words, *count_columns = MessageBatch.opened(received).columns
        words, word_indices = np.unique(received_words, return_inverse=True)
        sums = [sum_by(word_indices, values, len(words)) for values in count_columns]
        totals = {"tokens": sums[0].sum(), "distinct": len(words)}
        return _row(
            shard=received["receiver"][0].as_py(), parcel=pack(words, *sums), **totals
        )

    schema = "shard long, parcel binary, tokens long, distinct long"
    return (
        _route_outbox(bigrams, post)
        .groupBy("receiver")
        .applyInArrow(sum_counts, schema)
    )


def _run_gibbs_sweeps(
    bigrams: DataFrame,
    words: DataFrame,
    sampling: SamplingConfig,
    post: ShardRouter,
    vocab_size: int,
    workspace: Workspace,
) -> Iterator[tuple[DataFrame, DataFrame, _ParentTotals]]:
    """Yield the context seating, parent seating and totals, initially and after each sweep."""
    repeated_bigrams = bigrams.select("shard", F.col("repeated").alias("parcel"))
    rates = _route_outbox(bigrams, post).limit(0)
    mass = None
    parent_tables = vocab_size
    for sweep in range(1 + sampling.burn_in + sampling.samples):
        resample = partial(_resample_context_tables, sampling, sweep, post, mass)
        context_seating = _apply_to_shards(
            repeated_bigrams,
            rates,
            resample,
            f"shard long, parcel binary, {_OUTBOX_SCHEMA}",
        )
        context_seating = workspace.store(context_seating)

        rate_scale = sampling.parent.draw_vigour(parent_tables, sampling.random(sweep))
        resample = partial(
            _resample_parent_tables,
            sampling,
            sweep,
            post,
            rate_scale / (vocab_size + 1),
        )
        schema = f"shard long, parcel binary, customers long, tables long, mass double, {_OUTBOX_SCHEMA}"
        parent_seating, metrics = workspace.store_measured(
            _apply_to_shards(
                words, _route_outbox(context_seating, post), resample, schema
            ),
            **{name: F.sum(name) for name in ("customers", "tables", "mass")},
        )
        parent_tables = metrics["tables"] or 0
        rates = _route_outbox(parent_seating, post)
        mass = (metrics["mass"] or 0.0) + rate_scale / (vocab_size + 1)
        yield context_seating, parent_seating, _ParentTotals(
            metrics["customers"] or 0, parent_tables
        )


def _resample_context_tables(
    sampling: SamplingConfig,
    sweep: int,
    post: ShardRouter,
    mass: float | None,
    shard: int,
    own: list[np.ndarray],
    received: pa.Table,
) -> pa.Table:
    """Sample table counts for a shard's repeated bigrams, and send per-word sums to word shards."""
    words, first, second, customers = own
    if mass is None:
        tables = sampling.contexts.usual_tables(customers)
    else:
        rate_scale, weight = map(
            _bits_to_float, MessageBatch.opened(received, 2).columns
        )
        rates = rate_scale[first] * weight[second] / mass
        tables = sampling.contexts.draw_tables(
            customers, rates, sampling.random(sweep, 1, shard)
        )
    sums = (sum_by(indices, tables, len(words)) for indices in (first, second))
    return _row(post.scatter(shard, words, *sums), shard=shard, parcel=pack(tables))


def _resample_parent_tables(
    sampling: SamplingConfig,
    sweep: int,
    post: ShardRouter,
    rate: float,
    shard: int,
    own: list[np.ndarray],
    received: pa.Table,
) -> pa.Table:
    """Sample the parent's table counts for a shard's words, then each word's rate scale and weight.

    Normalized by their total ``mass``, the weights are a Dirichlet sample centered on the parent's
    predictive distribution, and serve as its probabilities for the next sweep.
    """
    words, _, context_singletons, next_word_singletons = own
    messages = MessageBatch.opened(received, 3)
    rng = sampling.random(sweep, 2, shard)
    word_indices = np.searchsorted(words, messages.columns[0])
    context_tables = context_singletons + sum_by(
        word_indices, messages.columns[1], len(words)
    )
    customers = next_word_singletons + sum_by(
        word_indices, messages.columns[2], len(words)
    )
    tables = sampling.parent.draw_tables(customers, np.full(len(words), rate), rng)
    weight = rng.gamma(customers - sampling.parent.discount * tables + rate)
    rate_scale = sampling.contexts.draw_vigour(context_tables, rng)
    return _row(
        post.reply(
            messages,
            _float_to_bits(rate_scale[word_indices]),
            _float_to_bits(weight[word_indices]),
        ),
        shard=shard,
        parcel=pack(context_tables, customers, tables),
        customers=customers.sum(),
        tables=tables.sum(),
        mass=weight.sum(),
    )


def _float_to_bits(values: np.ndarray) -> np.ndarray:
    return values.astype(np.float32).view(np.int32)


def _bits_to_float(bits: np.ndarray) -> np.ndarray:
    return bits.astype(np.int32).view(np.float32).astype(np.float64)


def _merge_samples(
    shards: DataFrame, samples: Iterable[DataFrame], merge_fn: Callable
) -> DataFrame:
    """Combine each shard's counts and its sampled seatings into one parcel using ``merge_fn``."""
    sample_messages = (
        sample.select(
            F.col("shard").alias("receiver"),
            F.lit(sample_index).alias("sender"),
            "parcel",
        )
        for sample_index, sample in enumerate(samples)
    )

    def merge_shard(shard: int, own: list[np.ndarray], received: pa.Table) -> pa.Table:
        seatings = map(unpack, received.sort_by("sender")["parcel"].to_pylist())
        return _row(shard=shard, parcel=pack(*merge_fn(own, seatings)))

    return _apply_to_shards(
        shards,
        reduce(DataFrame.union, sample_messages),
        merge_shard,
        "shard long, parcel binary",
    )


def _build_word_model(
    own: list[np.ndarray], seatings: Iterable[list]
) -> list[np.ndarray]:
    """Return word, count and, per sample, context tables, parent customers and parent tables."""
    return [*own[:2], *(column for seating in seatings for column in seating)]


def _build_bigram_model(
    own: list[np.ndarray], seatings: Iterable[list]
) -> list[np.ndarray]:
    """Return key, count and the number of tables beyond the first, summed over the samples."""
    keys, counts = own
    extra_tables = np.zeros_like(counts)
    extra_tables[counts > 1] = sum(tables - 1 for (tables,) in seatings)
    return [keys, counts, extra_tables]


def _lookup_keys(
    post: ShardRouter, own: pa.Table, received: pa.Table, num_columns: int
) -> pa.Table:
    """Reply to each key with its ``num_columns`` values in this shard, or zeros if not found."""
    messages = MessageBatch.opened(received, 1)
    results = []
    (requested_keys,) = messages.columns
    if len(own) and len(requested_keys):
        keys, *columns = unpack(own["parcel"][0].as_py())
        key_indices = np.minimum(np.searchsorted(keys, requested_keys), len(keys) - 1)
        is_found = keys[key_indices] == requested_keys
        results = [values[key_indices] * is_found for values in columns]
    return pa.table(
        post.reply(
            messages, *(results or [np.zeros_like(requested_keys)] * num_columns)
        )
    )


def _score_block(
    block: pa.Table, received: pa.Table, summary: _ModelSummary
) -> pa.Table:
    def read_topic(topic: str, num_columns: int) -> list[np.ndarray]:
        return MessageBatch.opened(
            received.filter(pc.field("topic") == topic), num_columns
        ).columns

    texts = WordBlock.of_parcel(block["parcel"][0])
    bigrams = _BigramIndices.of(texts)
    _, first, second = bigrams
    context_prior = summary.sampling.contexts
    parent_prior = summary.sampling.parent
    num_samples = len(summary.totals)
    num_symbols = summary.vocabulary + 1

    counts, extra_tables = read_topic("bigrams", 2)
    mean_tables = np.minimum(counts, 1) + extra_tables / num_samples
    _, key_indices = np.unique(bigrams.keys(), return_inverse=True)
    weight = (counts - context_prior.discount * mean_tables)[key_indices]
    # Every token has a successor, so a word's count is also its restaurant's customer count.
    counts, *seatings = read_topic("words", 1 + 3 * num_samples)
    for sample_index, parent_totals in enumerate(summary.totals):
        context_tables, customers, tables = seatings[
            3 * sample_index : 3 * sample_index + 3
        ]
        uniform_weight = (
            parent_prior.new_table_weight(parent_totals.tables) / num_symbols
        )
        parent_prob = customers - parent_prior.discount * tables + uniform_weight
        parent_prob /= (parent_prior.strength + parent_totals.customers) * num_samples
        weight += (
            context_prior.new_table_weight(context_tables)[first] * parent_prob[second]
        )
    token_prob = weight / (context_prior.strength + counts)[first]
    baseline_prob = (counts + BASELINE_SMOOTHING) / (
        summary.tokens + BASELINE_SMOOTHING * num_symbols
    )

    starts = offsets_of(texts.lengths + 1)[:-1]
    return pa.table(
        {
            "id": block["ids"].combine_chunks().flatten(),
            "n_tokens": texts.lengths + 1,
            "n_known": np.add.reduceat(np.minimum(counts, 1)[second], starts),
            "base_score": np.add.reduceat(np.log10(baseline_prob)[second], starts),
            "score": np.add.reduceat(np.log10(token_prob), starts),
        }
    )
