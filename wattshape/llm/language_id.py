"""Hierarchical language identification: predict the language family, then the language within that family."""

from __future__ import annotations

from collections.abc import Iterator, Mapping, Sequence
from dataclasses import dataclass
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from wattshape.functions.columns import collection_literal
from wattshape.llm import ragged
from wattshape.llm.frames import (
    Columns,
    broadcast,
    compute_arrow_struct,
    map_arrow_batches,
    expand_struct,
)
from wattshape.llm.ngrams import HashedNgrams, SparseRows
from wattshape.session import collect_at_most, local_frame

UNDETERMINED = "und"
FEATURES = HashedNgrams(bits=15, char_orders=(1, 2, 3), letters_only=True)

# ISO 639-1 codes of closely related languages. Any unlisted language forms its own family.
FAMILIES = {
    "baltic": ("lt", "lv"),
    "celtic": ("br", "cy", "ga", "gd"),
    "finnic": ("et", "fi"),
    "germanic": ("af", "da", "de", "en", "is", "nl", "no", "sv"),
    "indo-aryan": ("bn", "gu", "hi", "mr", "ne", "pa", "ur"),
    "malayic": ("id", "ms"),
    "romance": ("ca", "es", "fr", "gl", "it", "pt", "ro"),
    "slavic": ("be", "bg", "bs", "cs", "hr", "mk", "pl", "ru", "sk", "sl", "sr", "uk"),
    "turkic": ("az", "kk", "ky", "tr", "uz"),
}

_MAX_LANGUAGES = 1_000
# Caps the classifier weights at 256 MB.
_MAX_CLASSIFIERS = 2_048
_EXCERPT_CHARS = 24
_COST, _EPOCHS, _TOLERANCE = 4.0, 50, 0.02


@dataclass(frozen=True)
class LanguageIdModel:
    """One-vs-one linear SVM model: the languages in each family and one weight row per classifier, with the bias last.

    Classifiers for all family pairs come first, followed by those for the language pairs within each family, in order.
    """

    families: dict[str, list[str]]
    weights: np.ndarray

    def predict(self, texts: pa.Array) -> Columns:
        languages = np.full(len(texts), UNDETERMINED, object)
        family_names = np.full(len(texts), UNDETERMINED, object)
        scores = np.zeros(len(texts))
        if self.families:
            vectors = FEATURES.vectors(texts)
            classifiers = iter(self.weights)
            family_indices, family_confidence = _vote_one_vs_one(
                vectors, len(self.families), classifiers
            )
            family_indices[texts.is_null().to_numpy(zero_copy_only=False)] = -1
            for i, (family, members) in enumerate(self.families.items()):
                in_family = family_indices == i
                language_indices, language_confidence = _vote_one_vs_one(
                    vectors.where(in_family), len(members), classifiers
                )
                languages[in_family], family_names[in_family] = (
                    np.array(members, object)[language_indices],
                    family,
                )
                scores[in_family] = family_confidence[in_family] * language_confidence
        return {"lang_pred": languages, "score": scores, "family": family_names}


def fit_language_id_model(
    examples: DataFrame,
    max_examples: int = 1_000,
    families: Mapping[str, Sequence[str]] = FAMILIES,
) -> LanguageIdModel:
    """Train on ``text`` and ``lang``, using a hash-based sample of up to ``max_examples`` distinct texts per language.

    Each classifier is trained in its own task on about ``max_examples`` texts per class, augmented with a short excerpt
    of each so that it handles short inputs. Rows with a null language or no letters are ignored. The model is
    independent of row order and partitioning.
    """
    spark = examples.sparkSession
    valid_examples = examples.where(F.col("lang").isNotNull() & _has_letter()).select(
        "text", "lang"
    )
    counts = dict(
        collect_at_most(
            valid_examples.groupBy("lang").count(), _MAX_LANGUAGES, "languages"
        )
    )
    family_by_language = {
        language: family for family, members in families.items() for language in members
    }
    observed_families: dict[str, list[str]] = {}
    for language in sorted(counts):
        observed_families.setdefault(
            family_by_language.get(language, language), []
        ).append(language)

    class_pairs = list(combinations(observed_families.values(), 2))
    class_pairs += [
        ([positive], [negative])
        for members in observed_families.values()
        for positive, negative in combinations(members, 2)
    ]
    if len(class_pairs) > _MAX_CLASSIFIERS:
        raise ValueError(
            f"{len(class_pairs)} machines are too many; group more of the languages in families"
        )
    if not class_pairs:
        return LanguageIdModel(
            observed_families, np.zeros((0, FEATURES.size + 1), np.float32)
        )
    assignments = [
        (language, classifier_id, label, -(-max_examples // len(class_languages)))
        for classifier_id, class_pair in enumerate(class_pairs)
        for label, class_languages in zip((1, -1), class_pair, strict=True)
        for language in class_languages
    ]
    classifiers = (
        _sample_vectors(valid_examples, counts, max_examples)
        .join(
            F.broadcast(
                local_frame(
                    spark, assignments, "lang string, machine int, sign int, quota int"
                )
            ),
            "lang",
        )
        .where("rank <= quota")
        .repartition(len(class_pairs), "machine")
        .groupBy("machine")
        .applyInArrow(_fit_pairwise_classifier, "machine int, weights array<float>")
    )
    weights, _ = ragged.from_arrow(classifiers.toArrow().sort_by("machine")["weights"])
    return LanguageIdModel(observed_families, weights.reshape(len(class_pairs), -1))


def identify_languages(docs: DataFrame, model: LanguageIdModel) -> DataFrame:
    """Add ``lang_pred``, its ``family``, and a ``score`` in [0, 1] that grows with the prediction's minimum margins.

    Reads only the text, untruncated, and needs no shuffle. Texts that are null or contain no letters get ``und`` and a
    score of 0, as do all texts if the model had no training examples. Tied votes are broken by minimum margin, then by
    name order.
    """
    get_model = broadcast(docs.sparkSession, model)
    text = F.when(_has_letter(), F.col("text")).alias("text")
    schema = "lang_pred string, score double, family string"
    return expand_struct(
        docs,
        compute_arrow_struct(
            docs.sparkSession,
            lambda rows: get_model().predict(rows["text"]),
            schema,
            text,
        ),
    )


def fit_linear_svm(vectors: SparseRows, labels: np.ndarray) -> np.ndarray:
    """Fit the weights and bias of a squared hinge loss SVM by dual coordinate descent (Hsieh et al., 2008)."""
    rows = list(
        zip(
            *(np.split(array, vectors.bounds[1:-1]) for array in vectors[:2]),
            labels.tolist(),
            strict=True,
        )
    )
    weights = np.zeros(FEATURES.size)
    bias = 0.0
    duals = [0.0] * len(rows)
    ridge, rng = 0.5 / _COST, np.random.default_rng(0)
    for _ in range(_EPOCHS):
        max_step = 0.0
        for i in rng.permutation(len(rows)).tolist():
            indices, values, label = rows[i]
            gradient = label * (weights[indices] @ values + bias) - 1 + ridge * duals[i]
            # The feature vector and the constant bias feature both have unit norm, hence the 2.
            if step := max(-gradient / (2 + ridge), -duals[i]):
                duals[i] += step
                weights[indices] += step * label * values
                bias += step * label
                max_step = max(max_step, abs(step))
        if max_step < _TOLERANCE:
            break
    return np.append(weights, bias).astype(np.float32)


def _has_letter() -> Column:
    return F.col("text").rlike(r"\p{L}")


def _sample_vectors(
    examples: DataFrame, counts: Mapping[str, int], max_examples: int
) -> DataFrame:
    """Sample and rank the texts with the lowest hashes per language, then vectorize each text and its excerpt."""
    sample_key = F.xxhash64("text") / 2.0**64 + 0.5
    # Prefilter so that only texts likely to be sampled are shuffled.
    fractions = collection_literal(
        {
            language: (1.2 * max_examples + 30) / count
            for language, count in counts.items()
        },
        "map<string, double>",
    )
    rank = F.row_number().over(Window.partitionBy("lang").orderBy(sample_key))
    sampled = (
        examples.where(sample_key <= fractions[F.col("lang")])
        .distinct()
        .withColumn("rank", rank)
        .where(f"rank <= {max_examples}")
    )
    excerpt = F.expr(f"substring(text, int(length(text) / 2), {_EXCERPT_CHARS})")
    augmented = sampled.select(
        F.posexplode(F.array("text", excerpt)).alias("part", "text"), "lang", "rank"
    )

    def vectorize_batch(rows: pa.RecordBatch) -> Columns:
        indices, values, offsets = FEATURES.vectors(rows["text"])
        vectors = {
            "indices": ragged.to_lists(indices, offsets),
            "values": ragged.to_lists(values, offsets),
        }
        return {
            "lang": rows["lang"],
            "rank": rows["rank"],
            "part": rows["part"],
            **vectors,
        }

    schema = "lang string, rank int, part int, indices array<int>, values array<float>"
    return map_arrow_batches(
        augmented.select("text", "lang", "rank", "part"), vectorize_batch, schema
    )


def _fit_pairwise_classifier(rows: pa.Table) -> pa.Table:
    rows = rows.sort_by([(name, "ascending") for name in ("lang", "rank", "part")])
    (indices, offsets), (values, _) = ragged.from_arrow(
        rows["indices"]
    ), ragged.from_arrow(rows["values"])
    weights = fit_linear_svm(
        SparseRows(indices.astype(np.intp), values.astype(float), offsets),
        rows["sign"].to_numpy(),
    )
    return pa.table({"machine": rows["machine"][:1], "weights": [weights]})


def _vote_one_vs_one(
    vectors: SparseRows, n_classes: int, classifiers: Iterator[np.ndarray]
) -> tuple[np.ndarray, np.ndarray]:
    """Return the class with the most one-vs-one votes for each row, and a confidence based on its minimum margin."""
    votes = np.zeros((n_classes, len(vectors.bounds) - 1))
    min_margins = np.full(votes.shape, np.inf)
    for (positive, negative), weights in zip(
        combinations(range(n_classes), 2), classifiers, strict=False
    ):
        margins = vectors.times(weights) + weights[-1]
        for class_index, class_margins in ((positive, margins), (negative, -margins)):
            votes[class_index] += class_margins > 0
            np.minimum(
                min_margins[class_index], class_margins, out=min_margins[class_index]
            )
    confidence = 0.5 + 0.5 * np.tanh(2 * min_margins)
    predictions = np.argmax(votes + confidence / 2, axis=0)
    return predictions, confidence[predictions, np.arange(len(predictions))]
