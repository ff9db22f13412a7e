"""Jobs that prepare household context features: township income and weather."""

from __future__ import annotations

import re
from datetime import date, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wattshape.functions.columns import named
from wattshape.operators import households, scaling, tax, weather
from wattshape.operators.samples import SampleSettings
from wattshape.session import materialize
from wattshape.sources import files, schemas
from wattshape.sources.csv_files import export_csv, read_csv
from wattshape.sources.tables import load_table, load_tables
from wattshape.sources.workspace import Workspace

DEFAULTS = SampleSettings()

# For reproducibility, date-based splits hold out the last days before an explicit run date, never the current date.
RUN_DATE, TEST_DAYS = date(2018, 8, 22), 30


def merge_tax_files(
    spark: SparkSession, files_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Merge a folder of ``<city>_<year>.csv`` files, regardless of column order.

    The records are written to ``income_tax`` for downstream jobs and exported with their city and year. Columns that
    are not in the schema are kept as strings.
    """
    workspace = Workspace(spark, out_dir)
    paths = [
        f"{files_dir}/{name}"
        for name in files.list_names(spark, files_dir)
        if name.endswith(".csv")
    ]
    tax_df = read_csv(
        spark,
        paths,
        schemas.TAX_LINE,
        aliases=schemas.TAX_ALIASES,
        keep_others=True,
        path_column="file_name",
    )
    merged_df = tax.with_city_and_year(
        workspace.table("income_tax").replace(_with_file_name(tax_df))
    )
    export_csv(merged_df, workspace.export("income_tax"), byte_order_mark=True)
    return merged_df


def merge_all_tax_columns(
    spark: SparkSession, files_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Merge ``<city>_<year>.csv`` files with schema drift, relying only on the township and village headers.

    Exports ``income_tax_all_columns`` with all columns under their original headers, and returns one row per record
    and header. ``amount`` is null where the value is not numeric or the file lacks the column.
    """
    names = [
        name
        for name in files.list_names(spark, files_dir)
        if re.fullmatch(r"[^\W\d_]+_[0-9]{1,4}\.csv", name)
    ]
    aliases = {
        header: name
        for header, name in schemas.TAX_ALIASES.items()
        if name in ("township", "village")
    }
    schema = ", ".join(f"`{header}` string" for header in aliases)
    tax_df = read_csv(
        spark,
        [f"{files_dir}/{name}" for name in names],
        schema,
        keep_others=True,
        path_column="file_name",
    )
    wide_df = materialize(tax.with_city_and_year(_with_file_name(tax_df)))
    export_csv(
        wide_df,
        Workspace(spark, out_dir).export("income_tax_all_columns"),
        byte_order_mark=True,
    )
    keys = ["city", "tax_year", *aliases]
    amounts = {
        header: F.nanvl(named(header).try_cast("double"), F.lit(None))
        for header in wide_df.drop(*keys).columns
    }
    amount_map = F.create_map(
        *(
            expr
            for header, amount in amounts.items()
            for expr in (F.lit(header), amount)
        )
    )
    long_df = wide_df.select(
        *keys,
        F.explode(amount_map.cast("map<string, double>")).alias("header", "amount"),
    )
    return long_df.withColumnsRenamed(aliases)


def _with_file_name(df: DataFrame) -> DataFrame:
    return df.withColumn(
        "file_name", F.try_url_decode(F.substring_index("file_name", "/", -1))
    )


def scale_township_income(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Scale each tax record's incomes within its township and write the scaling statistics to ``tax_statistics``."""
    tax_df = tax.filter_township_records(load_table(spark, data_dir, "income_tax"))
    stored_stats = (
        Workspace(spark, out_dir)
        .table("tax_statistics")
        .replace(tax.township_statistics(tax_df))
    )
    return tax.scale_incomes(tax_df, stored_stats)


def township_income_vectors(
    spark: SparkSession, data_dir: str, *, settings: SampleSettings = DEFAULTS
) -> DataFrame:
    """Build one vector of scaled income history per township."""
    tax_df = tax.filter_township_records(load_table(spark, data_dir, "income_tax"))
    statistics = tax.township_statistics(tax_df)
    return tax.build_township_vectors(
        tax_df,
        statistics,
        settings.tax_years,
        settings.incomes,
        settings.context_scaling,
    )


def smooth_weather(
    spark: SparkSession, data_dir: str, *, settings: SampleSettings = DEFAULTS
) -> DataFrame:
    """Return the station reports for the study period, smoothed to remove spikes."""
    reports = weather.reports_between(
        load_table(spark, data_dir, "city_weather"), settings.start, settings.end
    )
    return weather.smooth(reports)


def average_city_weather(
    spark: SparkSession, data_dir: str, *, settings: SampleSettings = DEFAULTS
) -> DataFrame:
    """Compute hourly means across each city's stations, as a fallback for households whose township has no station."""
    return weather.city_averages(
        materialize(smooth_weather(spark, data_dir, settings=settings))
    )


def weather_day_vectors(
    spark: SparkSession, data_dir: str, *, settings: SampleSettings = DEFAULTS
) -> DataFrame:
    """Build one scaled weather vector per complete day, for each station and each city."""
    smoothed_df = materialize(smooth_weather(spark, data_dir, settings=settings))
    statistics = weather.source_statistics(smoothed_df)
    return weather.build_day_vectors(
        smoothed_df, statistics, settings.measures, settings.context_scaling
    )


def standardize_weather(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    run_date: date = RUN_DATE,
    test_days: int = TEST_DAYS,
    settings: SampleSettings = DEFAULTS,
) -> DataFrame:
    """Compute z-scores of each station's weather, using statistics fitted on the days before the test period.

    The statistics are written to ``weather_statistics``. Stations with no training data use their test statistics.
    """
    split_date = run_date - timedelta(days=test_days)
    subset = F.when(weather.before(split_date), "train").when(
        weather.after(split_date), "test"
    )
    smoothed_df = smooth_weather(spark, data_dir, settings=settings)
    split_df = materialize(
        smoothed_df.withColumn("subset", subset).where("subset IS NOT NULL")
    )
    train_stats, test_stats = (
        scaling.group_statistics(
            split_df.where(F.col("subset") == name), weather.MEASURES, weather.STATION
        )
        for name in ("train", "test")
    )
    stored_stats = (
        Workspace(spark, out_dir).table("weather_statistics").replace(train_stats)
    )
    return weather.standardize(
        split_df, scaling.coalesce_statistics(stored_stats, test_stats, weather.STATION)
    )


def choose_weather_sources(
    spark: SparkSession, data_dir: str, *, settings: SampleSettings = DEFAULTS
) -> DataFrame:
    """Assign each surveyed household a weather source: its township's station, its city's mean or none."""
    survey, reports = load_tables(spark, data_dir, "household_survey", "city_weather")
    period_reports = weather.reports_between(reports, settings.start, settings.end)
    households_df = households.deduplicate_survey(survey).select(
        "user_id", *households.LOCATION_COLUMNS
    )
    return weather.with_source(households_df, period_reports).select(
        "user_id", *weather.SOURCE
    )
