"""Document scoring by masked pseudo-likelihood (Salazar et al., 2020).

Each token is masked in turn and predicted from its left and right context, and the log probabilities are summed.
A window network predicts the token's class and then, using a hierarchical softmax, the token within that class. Rare
tokens in the same suffix bucket share one softmax leaf and split its probability in proportion to their counts.

Training runs for one epoch. Each phase uses one shard of the documents: tasks train local copies of the network on
their partitions, and Spark averages the weights.

All token counts are exact. Counts of frequent tokens are broadcast; the rest stay in a table that is joined to each
document's rare tokens during scoring.
"""

from collections.abc import Iterator
from dataclasses import dataclass, replace
from math import ceil
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stallwise.llm.frames import (
    attach,
    keep,
    lookup_join,
    unique_column_name,
    expand_struct,
    working_tables,
)
from stallwise.llm.kernels.arrays import segment_sums, run_start_mask, value_counts
from stallwise.llm.kernels.texts import iter_text_slices
from stallwise.llm.kernels.vocabulary import SUFFIX_BUCKETS, Vocabulary, token_keys
from stallwise.llm.kernels.window_network import (
    NetworkConfig,
    Trainer,
    WindowNetwork,
    windows,
)
from stallwise.llm.kernels.word_tree import TreePaths
from stallwise.llm.tasks import Batches, apply_arrow_udf, broadcast_model, struct_array

_FIXED_POINT, _UNITS_PER_NAT = 2**16, 2**24
_TOKENS_AT_ONCE, _WEIGHTS_PER_ROW = 2048, 8
_SCORE_COLUMNS = ("n_tokens", "log_likelihood")


@dataclass(frozen=True)
class TrainingConfig:
    """Training hyperparameters.

    The top ``frequent`` tokens by count are broadcast, and each suffix bucket allows for ``unseen_per_ending`` tokens
    absent from the corpus. Training masks a ``mask_rate`` fraction of the tokens, increased as needed to reach
    ``min_examples`` on a small corpus. The learning rate decays linearly from ``rate`` over the ``phases``.
    """

    shape: NetworkConfig = NetworkConfig()
    frequent: int = 2**17
    unseen_per_ending: int = 2**13
    mask_rate: float = 0.15
    min_examples: int = 500_000
    phases: int = 3
    batch: int = 1024
    rate: float = 0.01
    seed: int = 0


class MaskedModel(NamedTuple):
    """A trained masked language model. ``rare`` holds the ``key`` and count (``times``) of each rare token, if any."""

    vocabulary: Vocabulary
    network: WindowNetwork
    rare: DataFrame | None = None

    def log_probabilities(
        self, contexts: np.ndarray, entries: np.ndarray
    ) -> np.ndarray:
        """Return the natural log probability of each vocabulary entry given its context."""
        log_probs = np.empty(len(entries), np.float32)
        for start in range(0, len(entries), _TOKENS_AT_ONCE):
            chunk = slice(start, start + _TOKENS_AT_ONCE)
            classes = self.vocabulary.classes[entries[chunk]]
            paths = self.vocabulary.tree.paths(entries[chunk])
            log_probs[chunk] = self.network.log_probabilities(
                contexts[chunk], classes, paths
            )
        return log_probs


def train_masked_model(
    docs: DataFrame,
    config: TrainingConfig = TrainingConfig(),
    text_column: str = "text",
) -> MaskedModel:
    """Train a model on all texts. Null and empty texts are ignored, and rows are not deduplicated.

    Training is deterministic for the same files and settings. A corpus with no tokens gives a uniform distribution.
    """
    texts = docs.select(F.col(text_column).alias("text"))
    vocabulary, rare_counts = _build_vocabulary(texts, config)
    network_config = replace(config.shape, forks=vocabulary.tree.forks)
    network = WindowNetwork.untrained(
        network_config, vocabulary.class_shares, config.seed
    )
    vocabulary_broadcast = broadcast_model(docs.sparkSession, vocabulary)
    for phase in range(config.phases):
        shard = texts.filter(F.pmod(F.xxhash64("text"), F.lit(config.phases)) == phase)
        network = _train_phase(shard, vocabulary_broadcast, network, config, phase)
    vocabulary_broadcast.destroy()
    return MaskedModel(vocabulary, network, rare_counts)


def score_documents(
    docs: DataFrame,
    model: MaskedModel,
    text_column: str = "text",
    id_column: str = "doc_id",
) -> DataFrame:
    """Add ``n_tokens``, total ``log_likelihood`` in nats, and per-token ``perplexity`` columns.

    Each row is scored independently on all its tokens. A null, empty or blank text gets 0, 0 and a null perplexity.
    Ids are only used to distribute duplicate texts across tasks; they may be duplicated, null or missing.
    """
    scores = _score_with_broadcast_model(
        broadcast_model(docs.sparkSession, model._replace(rare=None)), text_column
    )
    if model.rare is None:
        temp_column = unique_column_name(docs)
        scored = expand_struct(
            docs.withColumn(temp_column, scores),
            F.col(temp_column).dropFields("others"),
        ).drop(temp_column)
    else:
        doc_hash = F.xxhash64(text_column, *{id_column}.intersection(docs.columns))
        key = [doc_hash.alias("id"), F.hash(text_column).alias("variant")]
        adjusted_scores = _adjust_for_rare_tokens(
            docs.select(*key, scores.alias("scores")).select(
                "id", "variant", "scores.*"
            ),
            model,
        )
        scored = attach(
            docs,
            key,
            adjusted_scores,
            lambda result: {field: result[field] for field in _SCORE_COLUMNS},
        )
    return scored.withColumn(
        "perplexity", F.exp(-F.try_divide("log_likelihood", "n_tokens"))
    )


def _score_with_broadcast_model(model: Broadcast, text_column: str) -> Column:
    """Score each text, treating all but the frequent tokens as unseen, and return their counts in ``others``."""

    def score(column: pa.Array) -> pa.Array:
        vocabulary, network, _ = model.value
        token_counts = np.zeros(len(column), np.int64)
        log_likelihoods = np.zeros(len(column))
        rare_counts = []
        for rows, texts in iter_text_slices(column):
            keys, offsets = token_keys(texts)
            entries = vocabulary.entries_of(keys)
            contexts = windows(
                vocabulary.symbols[entries], offsets, network.shape.radius
            )
            log_probs = (
                model.value.log_probabilities(contexts, entries)
                + vocabulary.log_unseen[entries]
            )
            token_counts[rows], log_likelihoods[rows] = np.diff(offsets), segment_sums(
                log_probs, offsets, np.float64
            )
            rare_counts.append(
                _count_keys_per_text(
                    keys, offsets, np.flatnonzero(entries >= vocabulary.known)
                )
            )
        return struct_array(
            n_tokens=token_counts,
            log_likelihood=log_likelihoods,
            others=pa.concat_arrays(rare_counts),
        )

    schema = "n_tokens long, log_likelihood double, others array<struct<key: long, uses: long>>"
    return apply_arrow_udf(score, schema, text_column)


def _count_keys_per_text(
    keys: np.ndarray, offsets: np.ndarray, positions: np.ndarray
) -> pa.ListArray:
    """For each text, return every distinct ``key`` at ``positions`` with its count (``uses``)."""
    rows = np.searchsorted(offsets, positions, "right") - 1
    sorted_keys = keys[positions[np.lexsort((keys[positions], rows))]]
    run_starts = np.flatnonzero(run_start_mask(rows) | run_start_mask(sorted_keys))
    key_counts = struct_array(
        key=sorted_keys[run_starts].view(np.int64),
        uses=np.diff(run_starts, append=len(sorted_keys)),
    )
    return pa.ListArray.from_arrays(
        np.searchsorted(rows[run_starts], np.arange(len(offsets))), key_counts
    )


def _adjust_for_rare_tokens(scores: DataFrame, model: MaskedModel) -> DataFrame:
    """Return one row per document, rescored with each rare token's actual count instead of the unseen-token count."""
    doc_keys = ["id", "variant"]
    with working_tables(scores.sparkSession) as store:
        scores = store(scores.dropDuplicates(doc_keys))
        rare_tokens = lookup_join(
            scores.select(*doc_keys, F.inline("others")), model.rare, "key", by="id"
        )
        # Use fixed-point integers so the sum is independent of row order.
        adjustment = F.rint(
            F.log(F.col("times") / model.vocabulary.unseen_count) * _UNITS_PER_NAT
        ).cast("long")
        adjustments = rare_tokens.groupBy(*doc_keys).agg(
            F.sum(F.col("uses") * adjustment).alias("gain")
        )
        total = F.col("log_likelihood") + F.coalesce("gain", F.lit(0)) / _UNITS_PER_NAT
        return keep(
            scores.join(adjustments, doc_keys, "left").select(
                *doc_keys, "n_tokens", total.alias("log_likelihood")
            )
        )


def _build_vocabulary(
    texts: DataFrame, config: TrainingConfig
) -> tuple[Vocabulary, DataFrame | None]:
    def count_tokens(batches: Batches) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            keys, batch_counts = value_counts(
                np.concatenate(
                    [
                        token_keys(chunk)[0]
                        for _, chunk in iter_text_slices(batch["text"])
                    ]
                )
            )
            yield pa.record_batch({"key": keys.view(np.int64), "times": batch_counts})

    total_count = F.sum("times").alias("times")
    suffix_counts = np.zeros(SUFFIX_BUCKETS, np.int64)
    rare_counts = None
    with working_tables(texts.sparkSession) as store:
        counts = store(
            texts.mapInArrow(count_tokens, "key long, times long")
            .groupBy("key")
            .agg(total_count)
        )
        top_tokens = counts.orderBy(F.desc("times"), "key").limit(config.frequent)
        keys, frequent_counts = (
            column.to_numpy() for column in top_tokens.toArrow().columns
        )
        suffix_totals = (
            counts.groupBy(F.pmod("key", F.lit(SUFFIX_BUCKETS)).alias("ending"))
            .agg(total_count)
            .toArrow()
        )
        suffix_counts[suffix_totals["ending"].to_numpy()] = suffix_totals[
            "times"
        ].to_numpy()
        if frequent_counts.sum() < suffix_counts.sum():
            rare_counts = keep(
                counts.join(F.broadcast(top_tokens.select("key")), "key", "left_anti")
            )
    return (
        Vocabulary(
            keys.view(np.uint64),
            frequent_counts,
            suffix_counts,
            config.unseen_per_ending,
            config.shape,
        ),
        rare_counts,
    )


def _train_phase(
    texts: DataFrame,
    vocabulary: Broadcast,
    network: WindowNetwork,
    config: TrainingConfig,
    phase: int,
) -> WindowNetwork:
    """Train one network per partition and return their average, weighted by step count.

    Fixed-point integer sums make the result independent of task order.
    """

    def train_partition(batches: Batches) -> Iterator[pa.RecordBatch]:
        trainer = Trainer(network, config.rate * (1 - phase / config.phases))
        for examples in _sample_training_batches(
            batches, vocabulary.value, config, phase
        ):
            trainer.step(*examples)
        if trainer.steps:
            deltas = np.zeros(delta_shape, np.int64)
            deltas.flat[: num_weights + 1] = np.round(
                np.append(trainer.network.weights - network.weights, 1) * _FIXED_POINT
            )
            row_indices = np.flatnonzero(deltas.any(axis=1))
            yield pa.record_batch(
                [row_indices, *(deltas[row_indices].T * trainer.steps)],
                ["place", *delta_columns],
            )

    num_weights = len(network.weights)
    delta_columns = [f"change_{column}" for column in range(_WEIGHTS_PER_ROW)]
    delta_shape = (num_weights // _WEIGHTS_PER_ROW + 1, _WEIGHTS_PER_ROW)
    deltas_df = texts.mapInArrow(
        train_partition, ", ".join(f"{name} long" for name in ("place", *delta_columns))
    )
    row_indices, *columns = (
        column.to_numpy()
        for column in deltas_df.groupBy("place").sum(*delta_columns).toArrow().columns
    )
    delta_sums = np.zeros(delta_shape, np.int64)
    delta_sums[row_indices] = np.column_stack(columns)
    scaled_steps = delta_sums.flat[num_weights]
    return (
        WindowNetwork(
            network.shape,
            network.weights + delta_sums.flat[:num_weights] / scaled_steps,
        )
        if scaled_steps
        else network
    )


def _sample_training_batches(
    batches: Batches, vocabulary: Vocabulary, config: TrainingConfig, phase: int
) -> Iterator[tuple[np.ndarray, np.ndarray, TreePaths]]:
    """Yield mini-batches of contexts, classes and tree paths for randomly sampled tokens."""
    rng = np.random.default_rng([config.seed, phase])
    sample_rate = max(config.mask_rate, config.min_examples / max(1, vocabulary.tokens))
    for _, texts in (
        chunk for batch in batches for chunk in iter_text_slices(batch["text"])
    ):
        entries, offsets = vocabulary.entries(texts)
        if len(entries):
            contexts = windows(
                vocabulary.symbols[entries], offsets, config.shape.radius
            )
            masked_indices = rng.integers(
                len(entries), size=ceil(sample_rate * len(entries))
            )
            for indices in np.array_split(
                masked_indices, ceil(len(masked_indices) / config.batch)
            ):
                yield contexts[indices], vocabulary.classes[
                    entries[indices]
                ], vocabulary.tree.paths(entries[indices])
