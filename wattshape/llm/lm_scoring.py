"""Score whole documents with a recurrent language model trained on the corpus itself.

The network in ``recurrent`` predicts symbols. Each of the most frequent words has a dedicated symbol. All other words
are bucketed by suffix, with one symbol per bucket whose probability is split in proportion to the words' corpus
counts. The model is therefore a distribution over the full vocabulary, regardless of its size, with some probability
mass reserved for out-of-vocabulary words.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.ml.stat import Summarizer
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wattshape.llm import ragged
from wattshape.llm.frames import (
    BATCH_BYTES,
    Columns,
    broadcast,
    split_batches,
    map_arrow_batches,
    settled,
)
from wattshape.llm.recurrent import END, RecurrentNetwork
from wattshape.llm.words import TextBuffer, WordSpans, pack_leading_bytes, mix_bits
from wattshape.session import run_concurrently, shuffle_partition_count

SMOOTHING = 0.5

# The low bits of a word's fingerprint are a hash of its suffix. They select the bucket if it has no dedicated symbol.
_ENDING_BITS, _ENDING_BYTES = 9, 3
_NUM_SUFFIX_BUCKETS = 1 << _ENDING_BITS
_FULL_BATCH_BYTES = 1 << 24
_WEIGHTS_PER_ROW = 1 << 13

_ENCODED_SCHEMA = """doc_id bigint, ticket bigint, training boolean, symbols binary, n_tokens bigint, n_known bigint,
    log_counts double, other_words array<bigint>"""


@dataclass(frozen=True)
class TrainingConfig:
    """Settings for a single training epoch, split into ``stages``.

    Each stage hash-partitions its documents into shards of about ``shard_tokens`` tokens, trains the current weights on
    each shard and averages the results. Sharding depends only on the data, so the model is the same on any cluster.
    """

    stages: int = 6
    shard_tokens: int = 1 << 19
    updates: int = 64
    window: int = 16
    rate: float = 0.04


def score_documents(
    docs: DataFrame,
    training: Column,
    network: RecurrentNetwork = RecurrentNetwork(),
    schedule: TrainingConfig = TrainingConfig(),
    broadcast_words: int = 1 << 19,
) -> DataFrame:
    """Train on the rows where ``training`` is true, then score every row.

    Text is split on ASCII whitespace, A-Z is lowercased, and an end-of-text token is appended. Returns ``doc_id``,
    ``n_tokens``, ``n_known`` (tokens seen in training), ``train_tokens``, ``base_score`` (unigram log10 probability
    with add-0.5 smoothing), ``score`` (model log10 probability) and ``perplexity``; other columns are dropped. Words
    are identified by 64-bit fingerprints. Counts for up to ``broadcast_words`` of the most frequent words are
    broadcast, and the rest are looked up with a join.

    Null text is treated as empty and has one token. Long texts are not truncated. Duplicate rows are all counted and
    returned, but are deduplicated for network training. With no training rows, every symbol is equally likely.
    """
    texts = docs.select(
        "text",
        F.col("doc_id").cast("bigint"),
        F.coalesce(training, F.lit(False)).alias("training"),
    )
    word_counts = settled(_count_words(texts.where("training")))
    vocabulary = Vocabulary.of(word_counts, network.symbols, broadcast_words)
    encoded_df = settled(
        _encode_texts(texts, vocabulary).withColumn(
            "row", F.monotonically_increasing_id()
        )
    )
    weights = _fit(encoded_df.where("training"), vocabulary, network, schedule)

    rare_word_stats = (
        encoded_df.select("row", F.explode("other_words").alias("word"))
        .join(word_counts.where(F.col("count") < vocabulary.least_count), "word")
        .groupBy("row")
        .agg(
            F.count("*").alias("also_known"),
            F.sum(F.log10(1 + F.col("count") / SMOOTHING)).alias("gain"),
        )
    )
    log_counts = F.col("log_counts") + F.coalesce("gain", F.lit(0.0))
    score = log_counts + F.col("log_odds")
    smoothed_total = vocabulary.tokens + SMOOTHING * (vocabulary.size + 1)
    return (
        _compute_network_scores(encoded_df, vocabulary.masses, network, weights)
        .join(rare_word_stats, "row", "left")
        .select(
            "doc_id",
            "n_tokens",
            F.expr("n_known + coalesce(also_known, 0) AS n_known"),
            F.lit(vocabulary.tokens).cast("bigint").alias("train_tokens"),
            (log_counts - F.col("n_tokens") * math.log10(smoothed_total)).alias(
                "base_score"
            ),
            score.alias("score"),
            F.pow(10, -score / F.col("n_tokens")).alias("perplexity"),
        )
    )


@dataclass(frozen=True)
class Vocabulary:
    """Words seen at least ``least_count`` times in training, by descending frequency, plus totals over all words."""

    words: pd.Index
    # One count per word, plus a trailing 0 used for any word missing from ``words``.
    counts: np.ndarray
    least_count: int
    # Number of leading words with a dedicated symbol. The shared suffix-bucket symbols come last.
    own_symbols: int
    texts: int
    tokens: int
    size: int
    # Sum of the smoothed word counts for each symbol.
    masses: np.ndarray

    @classmethod
    def of(cls, word_counts: DataFrame, num_symbols: int, max_words: int) -> Vocabulary:
        if not _NUM_SUFFIX_BUCKETS < num_symbols <= 1 << 16:
            raise ValueError(
                f"the network needs more than {_NUM_SUFFIX_BUCKETS} and at most {1 << 16} symbols"
            )
        words = word_counts.where("word IS NOT NULL")
        max_dedicated = num_symbols - _NUM_SUFFIX_BUCKETS - 1
        # The histogram is safe to collect: there are fewer than 2 * sqrt(num_tokens) distinct counts.
        histogram, suffix_totals = run_concurrently(
            word_counts.sparkSession,
            words.groupBy("count").agg(F.count("*").alias("words")).toArrow,
            word_counts.groupBy(F.expr(f"word & {_NUM_SUFFIX_BUCKETS - 1}"))
            .agg(F.sum("count"), F.count("*"))
            .collect,
        )
        min_count = _find_count_threshold(histogram, max(max_words, max_dedicated))
        frequent_words = words.where(F.col("count") >= min_count).toArrow()
        frequent_words = frequent_words.sort_by(
            [("count", "descending"), ("word", "ascending")]
        )
        fingerprints = frequent_words["word"].to_numpy()
        frequencies = frequent_words["count"].to_numpy()
        num_dedicated = int(
            np.sum(frequencies >= _find_count_threshold(histogram, max_dedicated))
        )

        masses = np.full(num_symbols, SMOOTHING)
        for bucket, count, num_words in suffix_totals:
            masses[
                END if bucket is None else bucket - _NUM_SUFFIX_BUCKETS
            ] += count + SMOOTHING * num_words * (bucket is not None)
        masses[1 : 1 + num_dedicated] += frequencies[:num_dedicated]
        np.subtract.at(
            masses[-_NUM_SUFFIX_BUCKETS:],
            fingerprints[:num_dedicated] % _NUM_SUFFIX_BUCKETS,
            frequencies[:num_dedicated] + SMOOTHING,
        )
        num_tokens, size = (sum(row[i] for row in suffix_totals) for i in (1, 2))
        num_texts = int(masses[END])
        return cls(
            pd.Index(fingerprints),
            np.append(frequencies, 0),
            min_count,
            num_dedicated,
            num_texts,
            num_tokens,
            size,
            masses,
        )

    def encode(self, texts: pa.Array) -> Columns:
        words = TextBuffer.of(texts, lower=True).words()
        fingerprints = _fingerprint_words(words)
        ranks = self.words.get_indexer(fingerprints)
        suffix_symbols = (
            len(self.masses)
            - _NUM_SUFFIX_BUCKETS
            + (fingerprints & _NUM_SUFFIX_BUCKETS - 1)
        )
        symbols = np.where(
            (ranks >= 0) & (ranks < self.own_symbols), 1 + ranks, suffix_symbols
        )
        symbols_with_end = np.insert(symbols.astype(np.uint16), words.bounds[1:], END)
        num_frequent = ragged.segment_sums(ranks >= 0, words.bounds)
        log_counts = ragged.segment_sums(
            np.log10(self.counts[ranks] + SMOOTHING), words.bounds
        )
        return {
            "symbols": ragged.to_binaries(
                symbols_with_end, ragged.lengths_to_offsets(words.counts() + 1)
            ),
            "n_tokens": words.counts() + 1,
            "n_known": num_frequent + (self.texts > 0),
            "log_counts": log_counts + math.log10(self.texts + SMOOTHING),
            "other_words": ragged.to_lists(
                fingerprints[ranks < 0],
                ragged.lengths_to_offsets(words.counts() - num_frequent),
            ),
        }


def _find_count_threshold(histogram: pa.Table, words: int) -> int:
    """Return the lowest count threshold that keeps at most ``words`` words."""
    descending = histogram.sort_by([("count", "descending")])
    return (
        int(
            descending["count"]
            .to_numpy()[np.cumsum(descending["words"].to_numpy()) > words]
            .max(initial=0)
        )
        + 1
    )


def _fingerprint_words(words: WordSpans) -> np.ndarray:
    suffix_lengths = np.minimum(words.ends - words.starts, _ENDING_BYTES)
    suffix_buckets = mix_bits(
        pack_leading_bytes(
            words.texts.data, words.ends - suffix_lengths, suffix_lengths
        )
    ) >> np.uint64(64 - _ENDING_BITS)
    return (words.hashes() << np.uint64(_ENDING_BITS) | suffix_buckets).view(np.int64)


def _count_words(texts: DataFrame) -> DataFrame:
    """Return the ``count`` of each ``word``, pre-aggregating per batch. A null word is the end-of-text token."""

    def count_batch(batch: pa.RecordBatch) -> Columns:
        word_spans = (
            TextBuffer.of(chunk["text"], lower=True).words()
            for chunk in split_batches([batch], BATCH_BYTES)
        )
        words, counts = np.unique(
            np.concatenate(list(map(_fingerprint_words, word_spans))),
            return_counts=True,
        )
        words_with_end = pa.concat_arrays([pa.array(words), pa.nulls(1, pa.int64())])
        return {"word": words_with_end, "count": np.append(counts, len(batch))}

    partial_counts = map_arrow_batches(
        texts.select("text"),
        count_batch,
        "word bigint, count bigint",
        _FULL_BATCH_BYTES,
    )
    return partial_counts.groupBy("word").agg(F.sum("count").alias("count"))


def _encode_texts(texts: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    get_vocabulary = broadcast(texts.sparkSession, vocabulary)

    def encode_batch(batch: pa.RecordBatch) -> Columns:
        return {
            name: batch[name] for name in ("doc_id", "ticket", "training")
        } | get_vocabulary().encode(batch["text"])

    return map_arrow_batches(
        texts.withColumn("ticket", F.xxhash64("doc_id", "text")),
        encode_batch,
        _ENCODED_SCHEMA,
    )


def _fit(
    encoded_df: DataFrame,
    vocabulary: Vocabulary,
    network: RecurrentNetwork,
    schedule: TrainingConfig,
) -> np.ndarray:
    weights = network.initial(vocabulary.masses)
    num_shards = max(
        1, math.ceil(vocabulary.tokens / schedule.stages / schedule.shard_tokens)
    )
    num_partitions = min(num_shards, shuffle_partition_count(encoded_df.sparkSession))
    for stage in range(schedule.stages):
        stage_df = (
            encoded_df.where(f"pmod(ticket, {schedule.stages}) = {stage}")
            .select("ticket", "symbols")
            .distinct()
        )
        sharded_df = stage_df.withColumn(
            "shard", F.expr(f"int(pmod(ticket DIV {schedule.stages}, {num_shards}))")
        )
        weights = _train_stage(
            sharded_df.repartitionById(num_partitions, "shard"),
            weights,
            network,
            schedule,
        )
    return weights


def _train_stage(
    sharded_df: DataFrame,
    weights: np.ndarray,
    network: RecurrentNetwork,
    schedule: TrainingConfig,
) -> np.ndarray:
    def train_shard(shard: pa.Table) -> pa.Table:
        symbols, _ = ragged.from_arrow(shard.sort_by("ticket")["symbols"], np.uint16)
        trained_weights = network.trained(
            weights, symbols, schedule.updates, schedule.window, schedule.rate
        )
        starts = np.arange(0, len(trained_weights), _WEIGHTS_PER_ROW)
        chunks = ragged.to_lists(
            trained_weights, np.append(starts, len(trained_weights))
        )
        return pa.table(
            {
                "start": starts,
                "weights": chunks,
                "tokens": np.full(len(starts), float(len(symbols))),
            }
        )

    weighted_mean = vector_to_array(
        Summarizer.mean(array_to_vector("weights"), F.col("tokens")), "float32"
    ).alias("weights")
    shard_weights = sharded_df.groupBy("shard").applyInArrow(
        train_shard, "start bigint, weights array<float>, tokens double"
    )
    averaged_weights = (
        shard_weights.groupBy("start").agg(weighted_mean).toArrow().sort_by("start")
    )
    return (
        ragged.from_arrow(averaged_weights["weights"])[0]
        if len(averaged_weights)
        else weights
    )


def _compute_network_scores(
    encoded_df: DataFrame,
    masses: np.ndarray,
    network: RecurrentNetwork,
    weights: np.ndarray,
) -> DataFrame:
    """Compute ``log_odds``: the log10 probability of a text's symbols minus the sum of their log10 masses."""
    passthrough_cols = ("row", "doc_id", "n_tokens", "n_known", "log_counts")

    def score_batch(batch: pa.RecordBatch) -> Columns:
        symbols, offsets = ragged.from_arrow(batch["symbols"], np.uint16)
        log_odds = network.log_likelihoods(
            weights, symbols, offsets
        ) - ragged.segment_sums(np.log(masses)[symbols], offsets)
        return {name: batch[name] for name in passthrough_cols} | {
            "log_odds": log_odds / math.log(10)
        }

    schema = "row bigint, doc_id bigint, n_tokens bigint, n_known bigint, log_counts double, log_odds double"
    return map_arrow_batches(
        encoded_df.select("symbols", *passthrough_cols),
        score_batch,
        schema,
        _FULL_BATCH_BYTES,
    )
