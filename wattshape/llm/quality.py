"""Text quality filtering: two heuristic rules, then a calibrated logistic regression over hashed n-grams."""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.linalg import VectorUDT
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import DoubleType, StructType

from wattshape.llm import ragged
from wattshape.llm.frames import (
    BATCH_BYTES,
    Columns,
    broadcast,
    compute_arrow_struct,
    split_batches,
    map_arrow_batches,
    settled,
    expand_struct,
)
from wattshape.llm.ngrams import HashedNgrams
from wattshape.llm.words import (
    TextBuffer,
    WordSpans,
    byte_class,
    combine_hashes,
    window_hashes,
)

FEATURES = HashedNgrams(bits=16, char_orders=(2, 3), word_orders=(1, 2))

MIN_WORDS = 20
MAX_REPEAT_PERCENT = 30
REPEAT_WINDOW = 8

_SYMBOLS = byte_class(rb"[#*$%&|<>]")
_WORD_CHARACTER_STARTS = byte_class(rb"[^\x20\x09-\x0D\x80-\xBF]")
_NOT_LINE_BREAK = byte_class(rb"[^\n]")

_REG_PARAM = 1e-4
_CALIBRATION_FOLDS = 5
# The training sample is bounded, so a fixed partition count works for any cluster size.
_TRAINING_PARTITIONS = 6
_RESULT_SCHEMA = """n_words bigint, word_chars bigint, n_symbols bigint, n_dup_lines bigint, n_repeat_words bigint,
    base_failed boolean, kept boolean, quality_score double"""


@dataclass(frozen=True)
class QualityModel:
    weights: np.ndarray
    intercept: float

    def margins(self, texts: pa.Array) -> np.ndarray:
        return FEATURES.vectors(texts).times(self.weights) + self.intercept


def fit_quality_model(
    docs: DataFrame, labels: DataFrame, max_examples: int = 10_000
) -> QualityModel:
    """Fit a model of P(``quality`` = 1) on at most ``max_examples`` labelled documents, sampled by id hash.

    About 80% of the sample trains the regression; the rest is held out for Platt scaling. Null labels, conflicting
    labels and labels without a text are ignored. Documents are deduplicated by id, keeping the text that sorts first.
    If the training split lacks either class, the model predicts the smoothed positive rate for every text, which is
    0.5 when there are no examples.
    """
    examples = settled(_sample_training_examples(docs, labels, max_examples))
    counts = {
        row[:2]: row["count"]
        for row in examples.groupBy("label", "held_out").count().collect()
    }
    if not counts.get((0, False)) or not counts.get((1, False)):
        n_positive = sum(count for (label, _), count in counts.items() if label)
        odds = (n_positive + 1) / (sum(counts.values()) - n_positive + 1)
        return QualityModel(np.zeros(FEATURES.size, np.float32), np.log(odds))

    train_df = _vectorize_examples(examples.where("NOT held_out"))
    lr_model = LogisticRegression(
        regParam=_REG_PARAM, standardization=False, maxIter=40, tol=1e-4
    ).fit(train_df)
    uncalibrated = QualityModel(
        lr_model.coefficients.toArray().astype(np.float32), lr_model.intercept
    )
    held_out = map_arrow_batches(
        examples.where("held_out"),
        lambda batch: {
            "margin": uncalibrated.margins(batch["text"]),
            "label": batch["label"],
        },
        "margin double, label double",
    ).toArrow()
    slope, intercept = fit_platt_scaling(
        held_out["margin"].to_numpy(), held_out["label"].to_numpy()
    )
    return QualityModel(
        uncalibrated.weights * np.float32(slope),
        uncalibrated.intercept * slope + intercept,
    )


def assess_quality(
    docs: DataFrame, model: QualityModel, threshold: float = 0.5
) -> DataFrame:
    """Add the heuristic text metrics, the model's ``quality_score`` and the ``kept`` flag, without a shuffle.

    Words are split on ASCII whitespace. ``word_chars`` counts their code points, ``n_symbols`` the characters in
    ``#*$%&|<>``, ``n_dup_lines`` the non-blank lines that duplicate an earlier line, and ``n_repeat_words`` the words
    in 8-word windows that repeat within the text. ``base_failed`` means fewer than 20 words or more than 30% repeated
    words. Any other text is kept if its score is at least ``threshold``.

    Null and empty texts have no words and fail. Each row is scored independently on its full text, without truncation.
    """
    get_model = broadcast(docs.sparkSession, model)

    def assess_batch(batch: pa.RecordBatch) -> Columns:
        metrics = _compute_text_metrics(TextBuffer.of(batch["text"]))
        n_words = metrics["n_words"]
        n_repeat_words = metrics["n_repeat_words"]
        failed = (n_words < MIN_WORDS) | (
            100 * n_repeat_words > MAX_REPEAT_PERCENT * n_words
        )
        score = _sigmoid(get_model().margins(batch["text"]))
        return {
            **metrics,
            "base_failed": failed,
            "kept": ~failed & (score >= threshold),
            "quality_score": score,
        }

    return expand_struct(
        docs,
        compute_arrow_struct(docs.sparkSession, assess_batch, _RESULT_SCHEMA, "text"),
    )


def drop_low_quality(
    docs: DataFrame, model: QualityModel, threshold: float = 0.5
) -> DataFrame:
    """Return the rows of ``docs`` that pass ``assess_quality``, with their original columns."""
    assessed = assess_quality(
        docs.select("text", F.struct("*").alias("row")), model, threshold
    )
    return assessed.where("kept").select("row.*")


def fit_platt_scaling(margins: np.ndarray, labels: np.ndarray) -> tuple[float, float]:
    """Fit the slope and intercept mapping margins to log odds, regularized toward (1, 0) to stabilize small samples."""
    n_positive = labels.sum()
    n_negative = (1 - labels).sum()
    if not n_positive or not n_negative:
        return 1.0, 0.0
    targets = np.where(
        labels > 0, (n_positive + 1) / (n_positive + 2), 1 / (n_negative + 2)
    )
    design = np.column_stack([margins, np.ones(len(margins))])
    prior = np.array([1.0, 0.0])
    # Use an upper bound on the Hessian so that the Newton steps never overshoot.
    inv_hessian = np.linalg.inv(design.T @ design / 4 + np.eye(2))
    params = prior
    for _ in range(2000):
        params = params - inv_hessian @ (
            design.T @ (_sigmoid(design @ params) - targets) + params - prior
        )
    return float(params[0]), float(params[1])


def _sample_training_examples(
    docs: DataFrame, labels: DataFrame, max_examples: int
) -> DataFrame:
    texts = docs.where("text IS NOT NULL").select("doc_id", "text")
    consistent_labels = (
        labels.groupBy("doc_id")
        .agg(F.avg("quality").alias("label"))
        .where("label IN (0, 1)")
    )
    sampled = (
        consistent_labels.join(docs.select("doc_id"), "doc_id", "semi")
        .orderBy(F.xxhash64("doc_id"), "doc_id")
        .limit(max_examples)
    )
    return (
        texts.join(F.broadcast(sampled), "doc_id")
        .groupBy("doc_id", "label")
        .agg(F.min("text").alias("text"))
        .repartition(_TRAINING_PARTITIONS)
        .sortWithinPartitions("doc_id")
        .select(
            "text",
            "label",
            (F.pmod(F.hash("doc_id"), F.lit(_CALIBRATION_FOLDS)) == 0).alias(
                "held_out"
            ),
        )
    )


def _vectorize_examples(examples: DataFrame) -> DataFrame:
    vector_type = to_arrow_type(VectorUDT())

    def vectorize_batches(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in split_batches(batches, BATCH_BYTES):
            indices, values, offsets = FEATURES.vectors(batch["text"])
            sparse_fields = [
                np.zeros(len(batch), np.int8),
                np.full(len(batch), FEATURES.size, np.int32),
                ragged.to_lists(indices, offsets).cast(vector_type["indices"].type),
                ragged.to_lists(values, offsets).cast(vector_type["values"].type),
            ]
            yield pa.record_batch(
                {
                    "features": pa.StructArray.from_arrays(
                        sparse_fields, type=vector_type
                    ),
                    "label": batch["label"],
                }
            )

    return examples.mapInArrow(
        vectorize_batches,
        StructType().add("features", VectorUDT()).add("label", DoubleType()),
    )


def _compute_text_metrics(texts: TextBuffer) -> dict[str, np.ndarray]:
    words = texts.words()
    return {
        "n_words": words.counts(),
        "word_chars": ragged.segment_sums(
            texts.flags(_WORD_CHARACTER_STARTS), texts.bounds
        ),
        "n_symbols": ragged.segment_sums(texts.flags(_SYMBOLS), texts.bounds),
        "n_dup_lines": _count_duplicate_lines(words),
        "n_repeat_words": _count_repeated_words(words),
    }


def _count_duplicate_lines(words: WordSpans) -> np.ndarray:
    lines = words.texts.words(_NOT_LINE_BREAK)
    is_duplicate = np.searchsorted(words.starts, lines.ends) > np.searchsorted(
        words.starts, lines.starts
    )
    _, first_indices = np.unique(
        combine_hashes(lines.hashes(), ragged.offsets_to_segment_ids(lines.bounds)),
        return_index=True,
    )
    is_duplicate[first_indices] = False
    return ragged.segment_sums(is_duplicate, lines.bounds)


def _count_repeated_words(words: WordSpans) -> np.ndarray:
    starts, row_indices = words.windows(REPEAT_WINDOW)
    keys = combine_hashes(
        window_hashes(words.hashes(), REPEAT_WINDOW)[starts], row_indices
    )
    order = np.argsort(keys)
    duplicate_indices = np.flatnonzero(np.diff(keys[order]) == 0)
    repeat_starts = starts[
        order[np.concatenate([duplicate_indices, duplicate_indices + 1])]
    ]
    return ragged.segment_sums(
        ragged.spans_to_mask(repeat_starts, repeat_starts + REPEAT_WINDOW, len(words)),
        words.bounds,
    )


def _sigmoid(margins: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(margins / 2)
