from __future__ import annotations

import csv
import itertools
import re
from datetime import date, datetime, timedelta
from pathlib import Path

import pytest

from tests.support import (
    NAN,
    assert_same_rows,
    make_daily_readings,
    read_exported_text,
    query_duckdb,
    to_sorted_rows,
    write_table,
    write_tables,
)
from wattshape.functions.times import parse_strict_timestamp
from wattshape.operators import profiles, readings
from wattshape.plans import profiles as jobs
from wattshape.plans import profiles_sql, readings_sql
from wattshape.plans.readings import (
    count_reporting_meters,
    extract_readings,
    power_quartiles_by_channel,
)
from wattshape.sources import schemas
from wattshape.sources.workspace import Workspace

DAY = date(2018, 7, 9)
READINGS_SCHEMA = schemas.TABLES["meter_readings"]


def reference_parse_timestamp(text: str) -> datetime | None:
    match = re.fullmatch(r"(\d{4})-(\d\d)-(\d\d) (\d\d):(\d\d):(\d\d)", text, re.ASCII)
    try:
        return match and datetime(*map(int, match.groups()))
    except ValueError:
        return None


def test_strict_parsing_accepts_only_valid_timestamps_in_exact_format(frame):
    # Synthetic malformed timestamps: mutations at every pair of positions, plus the formats a lenient cast accepts.
    valid = "2016-02-29 01:02:03"
    replacements = ["", "0", "9", " ", "-", ":", ".", "+", "T", "Z", "\t", "\x7f", "３"]
    texts = {
        valid[:i] + x + valid[i + 1 : j] + y + valid[j + 1 :]
        for i, j in itertools.combinations(range(len(valid) + 1), 2)
        for x, y in itertools.product(replacements, repeat=2)
    }
    dates = itertools.product(
        ["", " ", "+", "-"],
        ["2018", "0000", "0001", "02018"],
        ["-7", "-07"],
        ["-9", "-09"],
    )
    times = itertools.product(
        [" ", "T"], ["1", "01", "24"], [":2", ":02"], ["", ":3", ":03", ":60"]
    )
    suffixes = ["", " ", ".", ".5", ".55", "Z", "UT", "+1", "+01", ":04", "+1:00", "\n"]
    texts |= {
        "".join([*day, *time, suffix])
        for day, time, suffix in itertools.product(dates, times, suffixes)
    }
    parsed = (
        frame("text string", [(text,) for text in texts])
        .select("text", parse_strict_timestamp("text"))
        .collect()
    )
    assert dict(parsed) == {text: reference_parse_timestamp(text) for text in texts}


@pytest.mark.parametrize(
    ("missing", "max_empty", "status"),
    [
        ((), 2, "complete"),
        ((3, 5), 2, "filled"),
        ((3, 4), 2, "adjacent_gap"),
        ((8, 9), 2, "adjacent_gap"),
        ((1,), 2, "edge_missing"),
        ((96,), 2, "edge_missing"),
        ((3, 5, 7), 2, "too_sparse"),
        ((3, 5, 7), 3, "filled"),
        (range(9, 17), 10, "adjacent_gap"),
        (range(1, 9), 10, "edge_missing"),
        (range(89, 97), 10, "edge_missing"),
    ],
)
def test_cleaning_status(frame, missing, max_empty, status):
    totals_df = readings.slot_totals(
        frame(READINGS_SCHEMA, make_daily_readings(1, DAY, 100.0, missing))
    )
    (day,) = profiles.aggregate_meter_days(totals_df, max_empty).collect()
    assert (day.status, day.empty_slots) == (status, len(missing))


def test_means_imputed_values_and_totals_round_half_to_even(frame):
    load_curve = [0.01, 0.0, 0.02, 0.0, 0.03, *[0.0] * 91]
    extra_readings = [
        (1, 0, "2018-07-09 23:59:59", watts, DAY)
        for watts in (0.05, NAN, None, -1.0, 10_000.5)
    ]
    (day,) = profiles.day_profiles(
        frame(
            READINGS_SCHEMA,
            make_daily_readings(1, DAY, load_curve, [2, 4]) + extra_readings,
        )
    ).collect()
    assert day.profile[:5] == [0.01, 0.02, 0.02, 0.02, 0.03]
    assert day.profile[-1] == 0.02
    assert (day.uuid, day.max_load, day.min_load, day.total_load) == (
        "1_20180709",
        0.03,
        0.0,
        0.03,
    )


def test_profiles_are_independent_of_row_order(spark, small):
    df = spark.read.parquet(f"{small}/meter_readings.parquet")
    shuffled_df = df.repartition(7, "w").sortWithinPartitions("w")
    assert to_sorted_rows(profiles.day_profiles(shuffled_df)) == to_sorted_rows(
        profiles.day_profiles(df)
    )


def test_build_reports_retention_exports_csv_and_keeps_previous_versions(
    spark, awkward, out
):
    initial_count = jobs.build_day_profiles(
        spark, awkward, out, max_empty_slots=0
    ).count()
    days_df = jobs.build_day_profiles(spark, awkward, out, csv=True)
    workspace = Workspace(spark, out)
    table = workspace.table("day_profiles")
    assert [table.read_version(version).count() for version in table.versions()] == [
        initial_count,
        days_df.count(),
    ]
    assert initial_count < table.read().count()
    assert (
        workspace.document("cleaning_report").load()
        == query_duckdb(
            awkward, profiles_sql.CLEANING_RETENTION + " ORDER BY step_no"
        ).to_pylist()
    )
    parts = read_exported_text(workspace.export("day_profiles").current().folder)
    exported = {
        row["uuid"]: row for part in parts for row in csv.DictReader(part.splitlines())
    }
    for day in days_df.collect():
        assert [
            float(exported[day.uuid][f"{slot}-th"]) for slot in range(1, 97)
        ] == day.profile


def test_downstream_jobs_can_read_stored_day_profiles(spark, small, out):
    jobs.build_day_profiles(spark, small, out)
    weekdays_df = jobs.build_weekday_profiles(spark, out, day_table="day_profiles")
    assert_same_rows(weekdays_df, query_duckdb(small, profiles_sql.WEEKDAY_PROFILES))


def test_day_profiles_round_trip_through_wide_csv(spark, awkward, out):
    days_df = jobs.build_day_profiles(spark, awkward, out, csv=True).drop("uuid")
    Path(out, "wide.csv").symlink_to(
        Workspace(spark, out).export("day_profiles").current().folder
    )
    assert to_sorted_rows(jobs.load_days(spark, out, "wide")) == to_sorted_rows(days_df)


def test_wide_csv_accepts_column_aliases_but_rejects_empty_slots(spark, tmp_path):
    header = ",".join(
        [
            "User_ID",
            "Reporttime",
            *profiles.SLOT_COLUMNS,
            "Max_load",
            "Min_load",
            "Total_load",
        ]
    )
    for name, last_slot in [("whole", "2"), ("torn", "")]:
        (tmp_path / f"{name}.csv").write_text(
            f"{header}\n7,{DAY},{'2,' * 95}{last_slot},2,2,48\n"
        )
    assert to_sorted_rows(jobs.load_days(spark, str(tmp_path), "whole")) == [
        (7, DAY, [2.0] * 96, 2.0, 2.0, 48.0)
    ]
    with pytest.raises(Exception, match="empty slot in the day of meter 7 2018-07-09"):
        jobs.load_days(spark, str(tmp_path), "torn").collect()


def test_schema_error_lists_all_invalid_columns(spark, tmp_path):
    write_table(
        tmp_path / "meter_readings.parquet",
        "user_id string, channelid int, reporttime string, w double",
        [],
    )
    expected_message = (
        "user_id must be bigint but is string; received_on must be date but is missing"
    )
    with pytest.raises(ValueError, match=expected_message):
        jobs.build_day_profiles(spark, str(tmp_path))


def test_merge_writes_only_affected_dates_and_is_idempotent(spark, awkward, out):
    merged = to_sorted_rows(jobs.merge_late_deliveries(spark, awkward, out))
    assert {row[-1] for row in merged} == {"inserted", "updated", "untouched"}
    assert to_sorted_rows(jobs.merge_late_deliveries(spark, awkward, out)) == merged
    _, upsert_version = Workspace(spark, out).table("merged_day_profiles").versions()
    late_dates_sql = f"SELECT DISTINCT reported_at::DATE FROM ({readings_sql.USABLE_READINGS}) WHERE received_on > '2018-07-15'"
    affected_dates = {
        day for (day,) in to_sorted_rows(query_duckdb(awkward, late_dates_sql))
    }
    assert (
        spark.read.parquet(upsert_version.folder).count()
        == sum(row[1] in affected_dates for row in merged)
        < len(merged)
    )


@pytest.mark.parametrize(
    "at_first",
    [
        "FROM meter_readings WHERE received_on || ' ' || coalesce(reporttime, '') < '2018-07-20 2018-07-20 12'",
        "FROM meter_readings WHERE received_on != '2018-07-18'",
        "SELECT * REPLACE (IF(received_on = '2018-07-18', w / 2, w) AS w) FROM meter_readings",
    ],
    ids=["half_a_delivery", "a_back_filled_date", "a_corrected_delivery"],
)
def test_incremental_merges_match_single_merge(spark, small, tmp_path, out, at_first):
    initial_dir = write_tables(
        tmp_path / "earlier", meter_readings=query_duckdb(small, at_first).to_pylist()
    )
    expected = query_duckdb(small, profiles_sql.MERGED_DAY_PROFILES)
    assert to_sorted_rows(
        jobs.merge_late_deliveries(spark, initial_dir, out)
    ) != to_sorted_rows(expected)
    for _ in range(2):
        assert_same_rows(jobs.merge_late_deliveries(spark, small, out), expected)
    assert len(Workspace(spark, out).table("merged_day_profiles").versions()) == 3


def test_merge_propagates_source_deletes_except_for_closed_dates(spark, tmp_path, out):
    daily_readings = [
        make_daily_readings(1, DAY + timedelta(offset), 10.0) for offset in range(3)
    ]
    jobs.merge_late_deliveries(
        spark, write_tables(tmp_path / "a", meter_readings=sum(daily_readings, [])), out
    )
    last_day_dir = write_tables(tmp_path / "b", meter_readings=daily_readings[2])
    merged_df = jobs.merge_late_deliveries(
        spark, last_day_dir, out, closed_before=DAY + timedelta(1)
    )
    assert to_sorted_rows(merged_df.select("load_date")) == [
        (DAY,),
        (DAY + timedelta(2),),
    ]


def test_interrupted_merge_resumes_after_new_data_arrives(
    spark, tmp_path, out, stop_before_commit
):
    initial_rows = make_daily_readings(1, DAY, 10.0)
    late_rows, new_rows = (
        [(1, 0, "2018-07-09 00:00:00", w, DAY + timedelta(days))]
        for w, days in [(20.0, 10), (60.0, 11)]
    )
    stop_before_commit("merged_day_profiles", after=1)
    with pytest.raises(InterruptedError):
        jobs.merge_late_deliveries(
            spark,
            write_tables(tmp_path / "a", meter_readings=initial_rows + late_rows),
            out,
        )
    full_input_dir = write_tables(
        tmp_path / "b", meter_readings=initial_rows + late_rows + new_rows
    )
    (day,) = jobs.merge_late_deliveries(spark, full_input_dir, out).collect()
    assert (day.profile[0], day.merge_action) == (30.0, "updated")


def test_extract_without_bounds_covers_full_time_range(spark, awkward, out):
    extracted_df = extract_readings(spark, awkward, out)
    all_readings_sql = f"FROM ({readings_sql.TIMESTAMPED_READINGS}) WHERE channelid = 0 AND reported_at IS NOT NULL"
    assert_same_rows(
        extracted_df,
        query_duckdb(awkward, f"SELECT user_id, reported_at, w {all_readings_sql}"),
    )
    parts = read_exported_text(
        Workspace(spark, out).export("meter_readings").current().folder
    )
    timestamps = [
        row["reporttime"] for part in parts for row in csv.DictReader(part.splitlines())
    ]
    assert sorted(map(datetime.fromisoformat, timestamps)) == sorted(
        row.reported_at for row in extracted_df.collect()
    )
    assert_same_rows(
        jobs.build_day_profiles(spark, out),
        query_duckdb(awkward, profiles_sql.DAY_PROFILES),
    )


def test_meter_count_is_exact_at_low_cardinality(spark, awkward):
    exact_sql = f"""SELECT reported_at::DATE AS load_date, count(*) AS reading_count, count(DISTINCT user_id) AS meter_count
                FROM ({readings_sql.USABLE_READINGS}) GROUP BY 1"""
    assert_same_rows(
        count_reporting_meters(spark, awkward), query_duckdb(awkward, exact_sql)
    )


def test_high_cardinality_meter_count_is_within_tolerance_and_order_independent(spark):
    df = spark.range(200_000).selectExpr(
        "id AS user_id", "0 channelid", "'2018-07-09 00:00:00' reporttime", "1D w"
    )
    baseline = readings.reporting_meters(df).first()
    with_duplicates = readings.reporting_meters(df.union(df).repartition(3)).first()
    assert (
        baseline.meter_count
        == with_duplicates.meter_count
        == pytest.approx(200_000, rel=0.03)
    )


def test_approximate_quartiles_are_within_rank_error(spark, awkward):
    sql = "SELECT channelid, list(w ORDER BY w) FROM meter_readings WHERE NOT isnan(w) GROUP BY 1"
    values_by_channel = dict(to_sorted_rows(query_duckdb(awkward, sql)))
    report = power_quartiles_by_channel(spark, awkward).collect()
    assert {row.channelid for row in report} == set(values_by_channel)
    for row in report:
        values = values_by_channel[row.channelid]
        assert (row.value_count, row.min_w, row.max_w) == (
            len(values),
            values[0],
            values[-1],
        )
        for quantile, estimate in [(0.25, row.p25), (0.5, row.p50), (0.75, row.p75)]:
            assert (
                sum(value < estimate for value in values)
                <= (quantile + 0.001) * len(values) + 1
            )
            assert (
                sum(value <= estimate for value in values)
                >= (quantile - 0.001) * len(values) - 1
            )
