"""Assemble samples from the input tables and persist the scaling statistics for later runs."""

from __future__ import annotations

from dataclasses import replace
from functools import cached_property

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wattshape.operators import households, samples, scaling, tax, weather
from wattshape.operators.samples import SampleSettings
from wattshape.session import CountedFrame, run_concurrently, materialize
from wattshape.sources.tables import load_table
from wattshape.sources.workspace import Table, Workspace


class ScalingStatisticsStore:
    """Scaling statistics stored under the model name ``owner``, with a pinned version per feature family."""

    def __init__(
        self, workspace: Workspace, owner: str, versions: dict[str, int] | None = None
    ):
        self._store = workspace.experiment(owner)
        self.owner = owner
        self.versions = dict(versions or {})

    def to_dict(self) -> dict:
        return {"owner": self.owner, "versions": self.versions}

    def fit_or_reuse(self, family: str, new_stats: DataFrame) -> DataFrame:
        """Store ``new_stats`` if the family has no version yet. Otherwise use it only to fill in missing locations."""
        if family in self.versions:
            stored_stats = self.load(family)
            group_keys = samples.STATISTICS_GROUP_KEYS.get(family)
            return (
                scaling.coalesce_statistics(stored_stats, new_stats, group_keys)
                if group_keys
                else stored_stats
            )
        table = self._table(family)
        stored_stats = table.replace(new_stats)
        self.versions[family] = table.current().number
        return stored_stats

    def load(self, family: str) -> DataFrame:
        return self._table(family).read_numbered(self.versions[family])

    def _table(self, family: str) -> Table:
        return self._store.table(f"{family}_statistics")


class SampleAssembly:
    """Pipeline that builds samples from the input tables. Household and weather data are prepared concurrently."""

    def __init__(
        self,
        data_dir: str,
        workspace: Workspace,
        settings: SampleSettings,
        scales: ScalingStatisticsStore,
    ):
        self.spark = workspace.spark
        self.data_dir = data_dir
        self.workspace = workspace
        self.settings, self.scales = settings, scales

    def households(self) -> DataFrame:
        """Load the household feature table."""
        if self.settings.refreshed_inputs:
            return self.workspace.table("household_table").read()
        return load_table(self.spark, self.data_dir, "household_survey")

    def labels(self) -> DataFrame:
        if self.settings.refreshed_inputs:
            return self.workspace.table("user_groups").read()
        return load_table(self.spark, self.data_dir, "user_groups")

    def weather_reports(self) -> DataFrame:
        reports = load_table(self.spark, self.data_dir, "city_weather")
        return weather.reports_between(reports, self.settings.start, self.settings.end)

    def household_vectors(self) -> DataFrame:
        households_df = self.households()
        features = self.settings.household_features
        statistics = self.scales.fit_or_reuse(
            "user", households.feature_statistics(households_df, features)
        )
        return households.build_feature_vectors(households_df, features, statistics)

    def tax_vectors(self) -> DataFrame:
        tax_df = tax.filter_township_records(
            load_table(self.spark, self.data_dir, "income_tax")
        )
        settings = self.settings
        statistics = self.scales.fit_or_reuse("tax", tax.township_statistics(tax_df))
        return tax.build_township_vectors(
            tax_df,
            statistics,
            settings.tax_years,
            settings.incomes,
            settings.context_scaling,
        )

    def weather_statistics(self, smoothed_df: DataFrame) -> DataFrame:
        return self.scales.fit_or_reuse(
            "weather", weather.source_statistics(smoothed_df)
        )

    def household_context(self) -> DataFrame:
        input_dfs = run_concurrently(
            self.spark, self.household_vectors, self.labels, self.tax_vectors
        )
        return samples.household_context(*input_dfs, self.settings.test_users_per_group)

    def weather_days(self, reports: DataFrame) -> CountedFrame:
        smoothed_df = materialize(weather.smooth(reports))
        return samples.weather_days(
            smoothed_df, self.weather_statistics(smoothed_df), self.settings
        )

    def product_ranges(self) -> DataFrame:
        return self.scales.fit_or_reuse(
            "product",
            households.product_ranges(self.households(), self.settings.products),
        )

    def household_days(self, subset: str | None = None) -> DataFrame:
        """Return labelled and unlabelled samples, optionally filtered to one subset."""
        household_frame, weather_frame = self._homes_and_days
        if subset:
            subset_df = household_frame.rows.where(F.col("subset") == subset)
            household_frame = CountedFrame(subset_df, subset_df.count())
        return samples.household_days(household_frame, weather_frame)

    def take_over(self, other: SampleAssembly) -> None:
        """Reuse the household and weather data prepared by ``other`` and copy their statistics to this store."""
        if replace(other.settings, products=self.settings.products) != self.settings:
            raise ValueError(
                "only samples that differ in nothing but their products can share their preparation"
            )
        for family in samples.STATISTICS_GROUP_KEYS:
            self.scales.fit_or_reuse(family, other.scales.load(family))
        self._context, self._days = other._context, other._days

    @cached_property
    def _context(self) -> DataFrame:
        return self.household_context()

    @cached_property
    def _days(self) -> CountedFrame:
        return self.weather_days(self.weather_reports())

    @cached_property
    def _homes_and_days(self) -> list[CountedFrame]:
        """The household and weather sides of the sample join, computed once for all subsets."""

        def prepare_households() -> CountedFrame:
            context = self._context
            if self.settings.products:
                interactions = households.build_interaction_features(
                    self.households(), self.settings.products, self.product_ranges()
                )
                context = context.join(interactions, "user_id").withColumn(
                    "user_vector", F.concat("extra", "user_vector")
                )
            return samples.filter_usable_households(context, self.weather_reports())

        return run_concurrently(self.spark, prepare_households, lambda: self._days)
