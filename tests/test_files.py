"""Test the CSV and JSON readers and writers against Python's standard library."""

from __future__ import annotations

import csv
import io
import json
from datetime import date, datetime
from pathlib import Path

import pytest
from pyspark.sql import functions as F

from tests.support import (
    NAN,
    make_daily_readings,
    read_exported_text,
    query_duckdb,
    to_sorted_rows,
    write_tables,
)
from wattshape.functions.times import STANDARD_FORMAT
from wattshape.plans import households_sql
from wattshape.plans.context import merge_tax_files
from wattshape.plans.exploration import export_dataset
from wattshape.plans.households import convert_legacy_survey
from wattshape.plans.profiles import build_day_profiles, merge_late_deliveries
from wattshape.plans.readings import ingest_deliveries, parse_report_times
from wattshape.sources import csv_files, json_files, schemas
from wattshape.sources.csv_files import export_csv, legacy_encodings, read_csv
from wattshape.sources.tables import load_table
from wattshape.sources.workspace import Workspace

# Synthetic edge cases for CSV readers and writers. The second byte of 功 and 許 in Big5 is a backslash.
EDGE_CASE_STRINGS = [
    " padded ",
    " ",
    "a,b",
    '"',
    '""',
    'said "so"',
    "ends in \\",
    '\\"',
    "two\nlines\n",
    "\n",
    "windows\r\nlines",
    "#no comment",
    "null",
    "成功,許可",
    "長" * 100_000,
]


def write_csv(
    path: Path, rows: list, encoding: str = "utf-8", line_ending: str = "\n"
) -> None:
    path.parent.mkdir(parents=True, exist_ok=True)
    with path.open("w", encoding=encoding, newline="") as file:
        csv.writer(file, lineterminator=line_ending).writerows(rows)


@pytest.mark.parametrize("ending", ["\n", "\r\n"])
def test_big5_conversion_is_lossless(spark, tmp_path, out, ending):
    rows = [(i, text) for i, text in enumerate([*EDGE_CASE_STRINGS, ""])]
    write_csv(
        tmp_path / "in" / "answers.csv", [("row_no", "remarks"), *rows], "big5", ending
    )
    converted_df = convert_legacy_survey(spark, str(tmp_path / "in"), out)
    assert to_sorted_rows(converted_df.select("row_no", "remarks")) == [
        (i, text or None) for i, text in rows
    ]
    (text,) = read_exported_text(
        Workspace(spark, out).export("converted_survey").current().folder
    )
    assert text.startswith("\ufeffrow_no,") and text.count("\ufeff") == 1
    assert [row[-1] for row in csv.reader(io.StringIO(text, newline=""))][1:] == [
        text for _, text in rows
    ]
    assert spark.conf.get("spark.sql.legacy.javaCharsets") == "false"


@pytest.mark.parametrize("header", ["a,b", '"a","b"'])
def test_reading_crlf_files_preserves_types_and_skips_blank_lines(
    spark, tmp_path, header
):
    (tmp_path / "t.csv").write_bytes(
        f'{header}\r\nx,1\r\n\r\n"y\r\n","2"\r\nz,\r\n\r\n'.encode()
    )
    assert to_sorted_rows(read_csv(spark, [str(tmp_path)], "a string, b int")) == [
        ("x", 1),
        ("y\r\n", 2),
        ("z", None),
    ]


def test_big5_export_replaces_unencodable_characters_with_question_marks(
    spark, frame, out
):
    with legacy_encodings(spark):
        export_dir = export_csv(
            frame("text string", [("電😀한",)]),
            Workspace(spark, out).export("e"),
            encoding="Big5",
        )
    assert read_exported_text(export_dir, "big5") == ["text\n電??\n"]


def test_ingestion_accounts_for_all_rows_across_different_headers(spark, tmp_path, out):
    timestamp = "2018-07-09 01:00:00"
    # Synthetic rows, intentionally malformed.
    first_delivery = [
        (1, 0, timestamp, 5),
        (1, 0, timestamp, 5),
        (2, 0, f" {timestamp}", 5),
        (2, 1, timestamp, ""),
        (2, 0, timestamp, "NaN"),
    ]
    second_delivery = [
        (-1, timestamp, "x", 0, 3),
        ("oops", timestamp, "x", 0, 3),
        (1, timestamp, "x", 0, "unknown"),
        (1,),
    ]
    write_csv(
        tmp_path / "in/2018-07-09/a.csv",
        [("User_ID", "channelid", "Reporttime", "w"), *first_delivery],
        "utf-8-sig",
    )
    write_csv(
        tmp_path / "in/day=2018-07-10/b.csv",
        [("w", "reportTime", "extra", "channelId", "userId"), *second_delivery],
    )
    assert to_sorted_rows(ingest_deliveries(spark, str(tmp_path / "in"), out)) == [
        (date(2018, 7, 9), "bad_time", 1, 1),
        (date(2018, 7, 9), "missing_w", 1, 1),
        (date(2018, 7, 9), "other_channel", 1, 1),
        (date(2018, 7, 9), "usable", 2, 1),
        (date(2018, 7, 10), "bad_id", 1, 0),
        (date(2018, 7, 10), "bad_time", 1, 0),
        (date(2018, 7, 10), "missing_w", 1, 1),
        (date(2018, 7, 10), "out_of_range", 1, 1),
    ]
    usable_row = (
        1,
        0,
        timestamp,
        5.0,
        date(2018, 7, 9),
        datetime(2018, 7, 9, 1),
        "usable",
    )
    assert to_sorted_rows(load_table(spark, out, "meter_readings")) == [usable_row] * 2
    assert load_table(spark, out, "rejected_readings").count() == 7


@pytest.mark.parametrize("ending", ["\n", "\r\n"])
def test_large_multiline_csv_is_split_across_partitions(
    spark, tmp_path, out, configure, ending
):
    configure({"spark.sql.files.maxPartitionBytes": 50_000})
    rows = [(i, 0, "2018-07-09 01:00:00", 5.0) for i in range(6_000)]
    # Synthetic timestamps, intentionally malformed.
    invalid_times = [
        *EDGE_CASE_STRINGS[:-1],
        "lone\rreturn",
        "x\n7,0,2018-07-09 01:00:00,5\ny",
    ]
    for i, text in enumerate(invalid_times):
        rows[333 * i] = (333 * i, 0, text, 5.0)
    header = ("user_id", "channelid", "reporttime", "w")
    write_csv(tmp_path / "in/2018-07-09/a b.csv", [header, *rows], "utf-8-sig", ending)
    readings_df = read_csv(
        spark, [str(tmp_path / "in/2018-07-09")], schemas.DELIVERED_READING, split=True
    )
    assert to_sorted_rows(readings_df) == rows
    assert (
        readings_df.groupBy(F.spark_partition_id())
        .count()
        .agg(F.max("count"))
        .first()[0]
        < 2_000
    )
    status_counts = to_sorted_rows(
        ingest_deliveries(spark, str(tmp_path / "in"), out).select(
            "status", "row_count"
        )
    )
    assert status_counts == [
        ("bad_time", len(invalid_times)),
        ("usable", len(rows) - len(invalid_times)),
    ]


@pytest.mark.parametrize(("split_bytes", "joined_lines"), [(64, 1_000), (1 << 20, 10)])
def test_falls_back_to_unsplit_read_when_rows_cannot_be_reassembled(
    spark, tmp_path, configure, monkeypatch, split_bytes, joined_lines
):
    configure({"spark.sql.files.maxPartitionBytes": split_bytes})
    monkeypatch.setattr(csv_files, "MAX_JOINED_LINES", joined_lines)
    rows = [(i, "line\n" * 9) for i in range(12)]
    write_csv(tmp_path / "1.csv", [("a", "b"), *rows])
    (tmp_path / "2.csv").write_text('a,b\n20,5" wide\n21,plain\n22,6" wide\n')
    actual = to_sorted_rows(
        read_csv(spark, [str(tmp_path)], "a int, b string", split=True)
    )
    assert actual == [*rows, (20, '5" wide'), (21, "plain"), (22, '6" wide')]


@pytest.mark.parametrize(
    ("missing", "job", "table"),
    [
        ("w", build_day_profiles, "day_profiles"),
        ("reporttime", build_day_profiles, "day_profiles"),
        ("received_on", merge_late_deliveries, "merged_day_profiles"),
    ],
)
def test_missing_column_is_reported_and_stored_table_is_unchanged(
    spark, tmp_path, out, missing, job, table
):
    header = ["user_id", "channelid", "reporttime", "w", "received_on"]
    readings = make_daily_readings(1, date(2018, 7, 9), 10.0)
    write_csv(tmp_path / "good/meter_readings.csv", [header, *readings])
    write_csv(
        tmp_path / "bad/meter_readings.csv",
        [["other" if name == missing else name for name in header], *readings],
    )
    stored_rows = to_sorted_rows(job(spark, str(tmp_path / "good"), out))
    with pytest.raises(ValueError, match=f"lacks {missing}$"):
        job(spark, str(tmp_path / "bad"), out)
    assert (
        len(stored_rows) == 1
        and to_sorted_rows(load_table(spark, out, table)) == stored_rows
    )


def test_custom_time_formats_produce_same_day_profiles(spark, tmp_path, out):
    # Daylight saving time starts on this date in the session time zone, skipping an hour.
    readings = make_daily_readings(
        1, date(2018, 3, 11), [float(slot) for slot in range(96)]
    )
    reformatted_readings = [
        (*row[:2], f"{datetime.fromisoformat(row[2]):%d/%m/%Y %H.%M}", *row[3:])
        for row in readings
    ]
    expected = to_sorted_rows(
        build_day_profiles(
            spark, write_tables(tmp_path / "standard", meter_readings=readings)
        )
    )
    mixed_format_dir = write_tables(
        tmp_path / "other", meter_readings=reformatted_readings[:90] + readings[90:]
    )
    assert len(expected) == 1 and build_day_profiles(spark, mixed_format_dir).isEmpty()
    assert (
        to_sorted_rows(
            build_day_profiles(
                spark,
                mixed_format_dir,
                time_formats=["dd/MM/yyyy HH.mm", STANDARD_FORMAT],
            )
        )
        == expected
    )
    assert build_day_profiles(
        spark, mixed_format_dir, time_formats=["dd/MM/yyyy HH.mm"]
    ).isEmpty()
    write_csv(
        tmp_path / "in/2018-03-11/a.csv",
        [("user_id", "channelid", "reporttime", "w", "sent"), *reformatted_readings],
    )
    ingest_deliveries(
        spark, str(tmp_path / "in"), out, time_formats=["dd/MM/yyyy HH.mm"]
    )
    assert to_sorted_rows(build_day_profiles(spark, out)) == expected


def test_time_parsing_rejects_truncated_padded_and_invalid_values(spark, tmp_path):
    valid_time = "2018/03/11 02:30:00"
    # Synthetic timestamps, intentionally malformed.
    invalid_times = [
        None,
        "",
        f" {valid_time}",
        f"{valid_time} ",
        f"{valid_time} Z",
        f"+{valid_time}",
        f"-{valid_time}",
        valid_time[:-3],
        valid_time.replace("2", "２"),
    ]
    invalid_times += [
        "2018/06/31 00:00:00",
        "2018/7/01 00:00:00",
        "2018/07/01 24:00:00",
        "0000/01/01 00:00:00",
    ]
    data_dir = write_tables(
        tmp_path,
        meter_readings=[{"reporttime": text} for text in [valid_time, *invalid_times]],
    )
    parsed = to_sorted_rows(
        parse_report_times(spark, data_dir).select("reported_at", "format_no")
    )
    assert parsed == [(None, None)] * len(invalid_times) + [
        (datetime(2018, 3, 11, 2, 30), 2)
    ]


def test_merge_tax_files_preserves_all_columns(spark, tmp_path, out):
    header = (
        "鄉鎮市區",
        "村里",
        "納稅單位",
        "綜合所得總額",
        "平均數",
        "中位數",
        "標準差",
    )
    write_csv(
        tmp_path / "in/甲市_101.csv",
        [header, ("東區", "合計", 7, 21, 3.0, 2.5, "1.20")],
        "utf-8-sig",
    )
    write_csv(tmp_path / "in/甲市_102.csv", [("township", "no. of wards"), ("東區", 4)])
    merged_df = merge_tax_files(spark, str(tmp_path / "in"), out)
    assert merged_df.columns[-2:] == ["標準差", "no. of wards"]
    assert to_sorted_rows(merged_df) == [
        ("甲市", 101, "東區", "合計", 7, 21, 3.0, 2.5, "1.20", None),
        ("甲市", 102, "東區", None, None, None, None, None, None, "4"),
    ]


def test_read_csv_rejects_mismatched_headers_within_directory(spark, tmp_path):
    write_csv(tmp_path / "1.csv", [("a", "b"), (1, 2)])
    write_csv(tmp_path / "2.csv", [("b", "a"), (2, 1)])
    with pytest.raises(Exception, match="header does not conform"):
        read_csv(spark, [str(tmp_path)], "a int, b int").collect()


def test_tax_files_are_merged_by_header_name(spark, tmp_path, out):
    write_csv(
        tmp_path / "in/甲市_101.csv",
        [("鄉鎮市區", "村里", "平均數"), (" 東區", "合計", 1.5)],
        "utf-8-sig",
        "\r\n",
    )
    write_csv(
        tmp_path / "in/Köln_0102.csv",
        [("median_income", "township"), ("NaN", ""), ("", ""), (2, "a,b")],
    )
    write_csv(tmp_path / "in/乙市_103.csv", [("township",)])
    write_csv(tmp_path / "in/notes.csv", [("township",), ("ignored",)])
    assert to_sorted_rows(
        merge_tax_files(spark, str(tmp_path / "in"), out).drop(
            "tax_units", "total_income"
        )
    ) == [
        ("Köln", 102, None, None, None, None),
        ("Köln", 102, None, None, None, None),
        ("Köln", 102, "a,b", None, None, 2.0),
        ("甲市", 101, " 東區", "合計", 1.5, None),
    ]
    parts = read_exported_text(
        Workspace(spark, out).export("income_tax").current().folder
    )
    assert all(part.startswith("\ufeffcity,tax_year,") for part in parts)


def test_json_records_round_trip(spark, awkward):
    expected = {
        row["row_no"]: row
        for row in query_duckdb(awkward, households_sql.SURVEY).to_pylist()
    }
    exported = export_dataset(spark, awkward).collect()
    assert sorted(row.row_no for row in exported) == sorted(expected)
    for row in exported:
        assert list(json.loads(row.json_record).items()) == list(
            expected[row.row_no].items()
        )
        assert "\\u" not in row.json_record


def test_keyed_json_layouts_reconstruct_full_table(frame, monkeypatch):
    monkeypatch.setattr(json_files, "ROWS_PER_PAGE", 2)
    df = frame(
        "id int, `a.b` double, name string",
        [(i, NAN if i else 0.5, "名") for i in range(9)],
    )

    def collect_json_lines(layout: str) -> list[dict]:
        return [
            json.loads(row.value)
            for row in json_files.json_lines(df, layout, "id").collect()
        ]

    expected_by_id = {
        str(i): {"a.b": None if i else 0.5, "name": "名"} for i in range(9)
    }
    assert {
        key: row for line in collect_json_lines("index") for key, row in line.items()
    } == expected_by_id
    pages = collect_json_lines("columns")
    assert len(pages) > 1
    for column in ("a.b", "name"):
        assert {k: v for page in pages for k, v in page[column].items()} == {
            k: expected_by_id[k][column] for k in expected_by_id
        }
    with pytest.raises(ValueError, match="unknown JSON layout"):
        json_files.json_lines(df, "table")
