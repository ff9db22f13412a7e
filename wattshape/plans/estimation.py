"""Final pipeline stage: estimate load curves for households that have no smart meter."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wattshape.learning.moments import fit_linear_discriminant, with_predictions
from wattshape.operators import groups, profiles, registry
from wattshape.operators.samples import SampleSettings, labelled, weekday_majority_vote
from wattshape.plans import classifiers
from wattshape.plans.evaluation import trained_experiment
from wattshape.plans.experiment import Experiment, class_moments
from wattshape.plans.profiles import load_days
from wattshape.sources.tables import load_cluster_models


def estimate_load_profiles(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    model_name: str = groups.DEFAULT_MODEL,
    settings: SampleSettings | None = None,
) -> DataFrame:
    """Estimate a load curve per weekday for every usable surveyed household and write them to ``estimated_profiles``.

    A linear discriminant fitted on the labelled households predicts a group for every day. Each weekday is assigned a
    group by majority vote, along with that group's centre from the model version that produced the labels.
    """
    experiment = Experiment(spark, data_dir, out_dir, "load_estimation", settings)
    samples = experiment.assembly.household_days()
    moments = class_moments(labelled(samples))
    classifier = fit_linear_discriminant(
        moments, range(sum(experiment.settings.widths))
    )
    predictions = with_predictions(samples, list(moments), [classifier]).withColumn(
        "predicted", F.col("predictions")[0]
    )
    return _store_estimates(experiment, predictions, model_name)


def estimate_with_classifier(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    classifier: str | None = None,
    model_name: str = groups.DEFAULT_MODEL,
) -> DataFrame:
    """Estimate load curves like ``estimate_load_profiles``, using a registered classifier and its stored statistics.

    ``classifier`` names a support vector classifier or neural network in the workspace. If omitted, the default
    support vector classifier is used, and is trained first if it does not exist.
    """
    if classifier is None:
        experiment = trained_experiment(
            registry.SVM, spark, data_dir, out_dir, classifiers.SVM_NAME
        )
    else:
        experiment = Experiment(spark, data_dir, out_dir, classifier)
    classify = classifiers.restore_classifier(experiment)
    return _store_estimates(
        experiment, classify(experiment.assembly.household_days()), model_name
    )


def check_estimates_against_meters(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    day_table: str | None = None,
    model_name: str = groups.DEFAULT_MODEL,
    settings: SampleSettings | None = None,
) -> DataFrame:
    """Estimate the load curves and compute their energy and power errors wherever metered ground truth exists."""
    estimates = estimate_load_profiles(
        spark, data_dir, out_dir, model_name=model_name, settings=settings
    )
    return groups.compute_estimate_errors(
        estimates, profiles.weekday_means(load_days(spark, data_dir, day_table))
    )


def _store_estimates(
    experiment: Experiment, predictions: DataFrame, model_name: str
) -> DataFrame:
    latest_label_time = experiment.assembly.labels().agg(F.max("reporttime")).scalar()
    models = load_cluster_models(experiment.data_dir, experiment.workspace)
    latest_centers = groups.find_latest_centers(
        models.where(F.col("reporttime") <= latest_label_time), model_name
    )
    centers = [] if latest_centers is None else latest_centers
    curves = {
        "profile": groups.lookup_center(centers),
        "energy_kwh": groups.lookup_center_kwh(centers),
    }
    return experiment.workspace.table("estimated_profiles").replace(
        weekday_majority_vote(predictions).withColumns(curves)
    )
