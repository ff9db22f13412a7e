"""Feature selection jobs that find the household features that improve group inference.

Each trial fits a linear discriminant. The moments needed for all trials are computed in one pass over the training
samples, and independent trials are scored on the test samples in a single batch.
"""

from __future__ import annotations

import dataclasses
import itertools
from collections.abc import Sequence
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wattshape.functions.columns import nan_to_null, string_array_literal
from wattshape.learning.moments import fit_linear_discriminant, with_predictions
from wattshape.operators import households, metrics
from wattshape.operators.samples import SAMPLE_KEY, SampleSettings
from wattshape.plans.assembly import SampleAssembly
from wattshape.plans.experiment import Experiment, class_moments, latest_workspace
from wattshape.session import run_concurrently, local_frame, materialize
from wattshape.sources.schemas import APPLIANCE_COUNTS, CUSTOMER_FEATURES

SEARCH_NAME = "product_search"
PRODUCTS = "products"
FACTORS = CUSTOMER_FEATURES + APPLIANCE_COUNTS


class FeatureSubsetEvaluator:
    """Scores subsets of feature indices by the test macro F1 of a classifier fitted on each subset."""

    def __init__(self, samples: DataFrame):
        self._test, self._classes = run_concurrently(
            samples.sparkSession,
            partial(
                materialize,
                samples.where("subset = 'test'")
                .select("label", "features")
                .hint("rebalance"),
            ),
            partial(class_moments, samples),
        )

    def score(self, feature_subsets: Sequence[Sequence[int]]) -> list[float]:
        """Return the macro F1 of each feature subset, or 0 for each if there are no test samples."""
        classifiers = [
            fit_linear_discriminant(self._classes, indices)
            for indices in feature_subsets
        ]
        predictions = with_predictions(self._test, list(self._classes), classifiers)
        pairs = predictions.select(
            "label", F.posexplode("predictions").alias("trial", "predicted")
        )
        scores = {
            row.trial: row.macro_f1
            for row in metrics.scores(pairs, "label", "predicted", ["trial"]).collect()
        }
        return [scores.get(trial, 0.0) for trial in range(len(feature_subsets))]


def eliminate_features(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    settings: SampleSettings | None = None,
) -> DataFrame:
    """Run backward elimination on the household features until the score stops improving, and return all trials.

    Writes the household table without the eliminated columns to ``reduced_households``.
    """
    experiment = Experiment(spark, data_dir, out_dir, "feature_elimination", settings)
    evaluator = FeatureSubsetEvaluator(experiment.samples())
    features = experiment.settings.household_features
    selected, candidates = list(range(sum(experiment.settings.widths))), sorted(
        features
    )
    (best_score,) = evaluator.score([selected])
    results = [(0, "", best_score, True)]
    for round_no in range(1, len(features) + 1):
        feature_subsets = [
            [i for i in selected if i != features.index(name)] for name in candidates
        ]
        scores = evaluator.score(feature_subsets)
        best_index = scores.index(max(scores)) if max(scores) > best_score else None
        results += [
            (round_no, name, scores[i], i == best_index)
            for i, name in enumerate(candidates)
        ]
        if best_index is None:
            break
        selected, best_score = feature_subsets[best_index], scores[best_index]
        del candidates[best_index]
    reduced = experiment.assembly.households().drop(
        *set(features).difference(candidates)
    )
    experiment.workspace.table("reduced_households").replace(nan_to_null(reduced))
    return local_frame(
        spark, results, "round_no int, feature string, score double, accepted boolean"
    )


def search_feature_products(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    factors: Sequence[str] = FACTORS,
    model_name: str = SEARCH_NAME,
    settings: SampleSettings | None = None,
) -> DataFrame:
    """Greedily add each pairwise product of ``factors`` that improves the score, and return all trials.

    Saves the accepted pairs and their ranges under the model name for use by ``apply_feature_products``.
    """
    results, _ = _search_interaction_features(
        Experiment(spark, data_dir, out_dir, model_name, settings), factors
    )
    schema = "trial_no int, feature_a string, feature_b string, score double, accepted boolean"
    return local_frame(spark, results, schema)


def _search_interaction_features(
    experiment: Experiment, factors: Sequence[str]
) -> tuple[list[tuple], SampleAssembly]:
    """Run the trials and save the accepted products. Return one row per trial and the sample assembly they used."""
    if not set(factors) <= set(experiment.settings.household_features):
        raise ValueError(
            f"factors must be among the household features {experiment.settings.household_features}"
        )
    base_settings = dataclasses.replace(experiment.settings, products=())
    pairs = list(itertools.combinations_with_replacement(factors, 2))

    def build_experiment(name: str, products: Sequence[tuple[str, str]]) -> Experiment:
        settings = dataclasses.replace(base_settings, products=tuple(products))
        return Experiment(
            experiment.spark,
            experiment.data_dir,
            experiment.workspace.root,
            name,
            settings,
        )

    trial_experiment = build_experiment("product_trials", pairs)
    evaluator = FeatureSubsetEvaluator(trial_experiment.samples())

    # Products come first in the feature vector, so a pair's index is also its feature index.
    selected = [len(pairs) + i for i in range(sum(base_settings.widths))]
    (best_score,) = evaluator.score([selected])
    results = [(0, None, None, best_score, True)]
    scores = {}
    for i, pair in enumerate(pairs):
        if i not in scores:
            # The remaining trials are independent until a product is accepted, so score them in one batch.
            remaining = range(i, len(pairs))
            scores = dict(
                zip(
                    remaining,
                    evaluator.score([[*selected, j] for j in remaining]),
                    strict=True,
                )
            )
        results.append((i + 1, *pair, scores[i], scores[i] > best_score))
        if scores[i] > best_score:
            selected, best_score, scores = [*selected, i], scores[i], {}
    final_experiment = build_experiment(
        experiment.name, [pairs[i] for i in selected if i < len(pairs)]
    )
    if final_experiment.settings.products:
        final_experiment.assembly.product_ranges()
    final_experiment.save(PRODUCTS)
    return results, trial_experiment.assembly


def apply_feature_products(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    model_name: str = SEARCH_NAME,
) -> DataFrame:
    """Add the products accepted by the named search to the samples, running the search first if it has no saved result.

    Writes ``households_with_products``, and samples that training and evaluation can ``reuse`` by model name. Products
    come first in the stored feature vectors, but are returned in a separate column.
    """
    out_dir = out_dir or latest_workspace(spark, data_dir, model_name, PRODUCTS)
    experiment = Experiment(spark, data_dir, out_dir, model_name)
    if experiment.store.document(PRODUCTS).exists():
        experiment.restore(PRODUCTS)
    else:
        _, trial_assembly = _search_interaction_features(experiment, FACTORS)
        experiment.restore(PRODUCTS)
        experiment.assembly.take_over(trial_assembly)
    products = {
        "*".join(pair): F.expr(households.product_sql(*pair))
        for pair in experiment.settings.products
    }
    households_with_products = nan_to_null(
        experiment.assembly.households()
    ).withColumns(products)
    experiment.workspace.table("households_with_products").replace(
        households_with_products
    )
    return experiment.store_samples(experiment.samples()).select(
        *SAMPLE_KEY,
        "subset",
        "label",
        F.slice("features", len(products) + 1, F.size("features")).alias("features"),
        string_array_literal(products).alias("products"),
        F.slice("features", 1, len(products)).alias("product_features"),
    )
