"""Run a job from the command line: ``python -m wattshape JOB INPUT [--out-dir FOLDER] [--option VALUE ...]``.

Options map to the job function's parameters. Pass dates as ISO strings, and lists, maps and settings as JSON.
"""

from __future__ import annotations

import argparse
import dataclasses
import inspect
import json
import logging
import types
import typing
from collections.abc import Callable, Sequence
from datetime import date, datetime

from wattshape.plans import (
    anomaly,
    classifiers,
    clustering,
    context,
    end_to_end,
    estimation,
    evaluation,
    exploration,
    feature_search,
    groups,
    households,
    maintenance,
    preparation,
    profiles,
    readings,
    registry,
    samples,
)
from wattshape.session import build_session
from wattshape.streaming import jobs as streams

JOBS = (
    readings.ingest_deliveries,
    readings.parse_report_times,
    readings.extract_readings,
    readings.extract_study_fortnight,
    readings.quarter_hour_means,
    readings.count_reporting_meters,
    readings.power_quartiles_by_channel,
    profiles.build_day_profiles,
    profiles.build_weekday_profiles,
    profiles.calendar_gaps,
    profiles.cleaning_survival,
    profiles.hourly_load,
    profiles.load_correlations,
    profiles.merge_late_deliveries,
    clustering.train_cluster_model,
    clustering.choose_cluster_count,
    clustering.refit_cluster_model,
    clustering.center_statistics,
    clustering.center_curves,
    groups.refresh_group_relation,
    groups.merge_group_relation,
    groups.label_days,
    groups.export_cluster_results,
    groups.group_sizes,
    groups.flag_unusual_days,
    groups.group_energy_error,
    groups.score_group_assignment,
    groups.estimate_township_loads,
    households.upload_survey,
    households.publish_survey,
    households.survey_bills,
    households.convert_legacy_survey,
    households.export_household_table,
    households.refresh_training_inputs,
    households.household_vectors,
    households.locate_sites,
    context.merge_tax_files,
    context.merge_all_tax_columns,
    context.scale_township_income,
    context.township_income_vectors,
    context.smooth_weather,
    context.average_city_weather,
    context.standardize_weather,
    context.weather_day_vectors,
    context.choose_weather_sources,
    samples.pick_holdout_users,
    samples.store_scaling_statistics,
    samples.load_scaling_statistics,
    samples.build_samples,
    samples.build_standardized_samples,
    samples.build_samples_by_date,
    samples.audit_samples,
    samples.encode_sample_labels,
    samples.project_samples,
    classifiers.train_svm,
    classifiers.cross_validate_svm,
    classifiers.train_network,
    classifiers.train_branch_network,
    classifiers.train_network_in_runs,
    classifiers.train_binary_classifiers,
    anomaly.train_anomaly_models,
    anomaly.train_custom_models,
    evaluation.train_model,
    evaluation.evaluate_model,
    evaluation.evaluate_svm,
    evaluation.evaluate_network,
    evaluation.evaluate_anomaly_models,
    feature_search.eliminate_features,
    feature_search.search_feature_products,
    feature_search.apply_feature_products,
    estimation.estimate_load_profiles,
    estimation.estimate_with_classifier,
    estimation.check_estimates_against_meters,
    end_to_end.estimate_from_readings,
    end_to_end.compare_models,
    exploration.list_datasets,
    exploration.preview_dataset,
    exploration.profile_attributes,
    exploration.describe_dataset,
    exploration.histograms,
    exploration.pair_plot,
    exploration.pair_plot_points,
    exploration.correlate_columns,
    exploration.export_dataset,
    preparation.drop_incomplete_rows,
    preparation.keep_complete_answers,
    preparation.fill_with_zero,
    preparation.fill_with_mean,
    preparation.fill_with_median,
    preparation.scale_features,
    preparation.derive_features,
    preparation.encode_categories,
    preparation.split_randomly,
    preparation.split_by_category,
    preparation.prepare_table,
    registry.register_models,
    registry.list_models,
    registry.list_layers,
    registry.list_training_datasets,
    registry.list_evaluations,
    registry.list_scores,
    registry.list_choices,
    maintenance.list_versions,
    maintenance.restore_backup,
    maintenance.compact_table,
    maintenance.publish_table,
    streams.keep_quarter_hour_means,
    streams.keep_day_profiles,
    streams.keep_group_relation,
    streams.keep_city_weather,
)


def main(argv: Sequence[str] | None = None, jobs: Sequence[Callable] = JOBS) -> None:
    options = vars(build_parser(jobs).parse_args(argv))
    job, show, save_as = (options.pop(name) for name in ("job", "show", "save_as"))
    logging.basicConfig(format="%(levelname)s %(name)s: %(message)s")
    logging.getLogger("wattshape").setLevel(logging.INFO)
    result = job(build_session(), **options)
    if save_as:
        result.write.parquet(save_as)
        result = result.sparkSession.read.parquet(save_as)
    if show:
        result.show(show, truncate=40)


def build_parser(jobs: Sequence[Callable] = JOBS) -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="wattshape", description=__doc__)
    subparsers = parser.add_subparsers(required=True, metavar="JOB")
    for job in jobs:
        description = inspect.getdoc(job).replace("``", "")
        subparser = subparsers.add_parser(
            _to_kebab_case(job.__name__),
            help=description.splitlines()[0],
            description=description,
        )
        subparser.set_defaults(job=job)
        hints = typing.get_type_hints(job)
        _, source_param, *option_params = inspect.signature(job).parameters.values()
        subparser.add_argument(source_param.name)
        for parameter in option_params:
            required = parameter.default is inspect.Parameter.empty
            subparser.add_argument(
                f"--{_to_kebab_case(parameter.name)}",
                type=_get_type_converter(hints[parameter.name], parameter.default),
                required=required,
                default=argparse.SUPPRESS,
                help=None if required else f"default: {parameter.default}",
            )
        subparser.add_argument(
            "--show",
            type=int,
            default=20,
            help="rows of the result to print; default: 20",
        )
        subparser.add_argument(
            "--save-as", help="a new folder to write the result to, as Parquet"
        )
    return parser


def _to_kebab_case(name: str) -> str:
    return name.replace("_", "-")


def _get_type_converter(hint: object, default: object) -> Callable[[str], object]:
    """Return a function that parses an option string into the hinted type. Optional types also accept ``null``."""
    allowed_types = (
        typing.get_args(hint) if isinstance(hint, types.UnionType) else (hint,)
    )
    target_type = allowed_types[0]

    def option(text: str) -> object:
        if text == "null" and types.NoneType in allowed_types:
            return None
        if target_type is str:
            return text
        if target_type in (date, datetime):
            return target_type.fromisoformat(text)
        value = json.loads(text)
        if hasattr(target_type, "from_dict"):
            return target_type.from_dict(value)
        return (
            dataclasses.replace(default, **value)
            if dataclasses.is_dataclass(default)
            else value
        )

    return option
