"""Tests that streaming results match batch results regardless of micro-batch boundaries, arrival order and restarts."""

from __future__ import annotations

from datetime import date, timedelta
from functools import partial
from pathlib import Path

import numpy as np
import pyarrow.parquet as pq
import pytest
from pyspark.sql import DataFrameReader

from tests.support import (
    assert_same_rows,
    make_daily_readings,
    query_duckdb,
    write_table,
    write_tables,
)
from wattshape.plans import context_sql, groups_sql, readings_sql
from wattshape.sources import schemas, workspace
from wattshape.streaming import jobs

DAYS_SQL = f"SELECT user_id, load_date, profile, max_load, min_load, total_load, group_id FROM ({groups_sql.ASSIGNED_DAYS})"
WEEKDAYS_SQL = f"SELECT user_id, week_id, day_count, avg_total_load, group_id FROM ({groups_sql.ASSIGNED_WEEKDAYS})"
CITY_MEANS_SQL = f"""
SELECT city, reporttime, count(*) AS report_count, avg(temperature) FILTER (temperature != -99) AS temperature,
       avg(humidity) FILTER (humidity != -99) AS humidity
FROM ({context_sql.STATION_REPORTS}) GROUP BY 1, 2
"""


@pytest.mark.parametrize(
    ("job", "source", "result", "statement"),
    [
        (
            jobs.keep_quarter_hour_means,
            "meter_readings",
            "live_quarter_hour_means",
            readings_sql.QUARTER_HOUR_MEANS,
        ),
        (jobs.keep_day_profiles, "meter_readings", "live_day_profiles", DAYS_SQL),
        (
            jobs.keep_group_relation,
            "meter_readings",
            "live_group_relation",
            WEEKDAYS_SQL,
        ),
        (jobs.keep_city_weather, "city_weather", "live_city_weather", CITY_MEANS_SQL),
    ],
    ids=["quarter_hours", "days", "relation", "weather"],
)
def test_stream_matches_batch_after_late_data_restart_and_replay(
    spark, awkward, tmp_path, out, stop_before_commit, job, source, result, statement
):
    source_table = pq.read_table(f"{awkward}/{source}.parquet")
    input_dir = tmp_path / "inbox"
    input_dir.mkdir()
    # Put nearly all rows in the first file so that later files update days that are already published.
    file_indices = np.random.default_rng(0).choice(
        3, source_table.num_rows, p=[0.98, 0.019, 0.001]
    )
    model_kwargs = (
        {"models_dir": awkward}
        if job in (jobs.keep_day_profiles, jobs.keep_group_relation)
        else {}
    )
    run_stream = partial(
        job, spark, str(input_dir), out, files_per_batch=1, **model_kwargs
    )

    def write_input_file(index: int) -> None:
        pq.write_table(
            source_table.filter(file_indices == index), input_dir / f"{index}.parquet"
        )

    assert run_stream().isEmpty()
    write_input_file(0)
    write_input_file(1)
    stop_before_commit(result, after=1)
    with pytest.raises(Exception, match="stopped by the test"):
        run_stream()
    run_stream()
    # Delete the last micro-batch's commit file to force a replay, simulating a crash just after the final write.
    for commit_file in Path(out, f"{result}_state/checkpoint/commits").glob("*1*"):
        commit_file.unlink()
    write_input_file(2)
    assert_same_rows(run_stream(), query_duckdb(awkward, statement))


def test_files_read_per_batch_do_not_grow_over_time(
    spark, small, tmp_path, out, monkeypatch
):
    monkeypatch.setattr(workspace, "MAX_UPSERTS", 2)
    file_counts = []
    all_readings = []
    original_read = DataFrameReader.parquet

    def read_and_count_files(reader, *paths):
        df = original_read(reader, *paths)
        file_counts[-1] += len(df.inputFiles())
        return df

    monkeypatch.setattr(DataFrameReader, "parquet", read_and_count_files)
    for day in (date(2018, 7, 2) + timedelta(offset) for offset in range(9)):
        # Each batch also updates the previous day and includes a reading from a meter whose clock was reset.
        late_rows = [
            (1, 0, f"{event_date} 00:00:00", 99.0, day)
            for event_date in (day - timedelta(1), "2018-01-01")
        ]
        all_readings += (
            batch := make_daily_readings(1, day, float(day.day)) + late_rows
        )
        write_table(
            tmp_path / f"inbox/{day}.parquet", schemas.TABLES["meter_readings"], batch
        )
        file_counts.append(0)
        relation_df = jobs.keep_group_relation(
            spark, str(tmp_path / "inbox"), out, models_dir=small
        )
    assert max(file_counts[-2:]) <= max(file_counts[2:4])
    models = query_duckdb(small, "FROM cluster_models").to_pylist()
    full_input_dir = write_tables(
        tmp_path / "all", meter_readings=all_readings, cluster_models=models
    )
    assert_same_rows(relation_df, query_duckdb(full_input_dir, WEEKDAYS_SQL))
