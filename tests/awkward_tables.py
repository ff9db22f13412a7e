"""The small tables plus rows that are made up for the tests to be as odd as the tables' promises allow."""

from __future__ import annotations

from datetime import date, datetime, timedelta
from pathlib import Path

import pyarrow.parquet as pq

from tests.support import NAN, make_daily_readings, write_tables
from wattshape.sources import schemas

MONDAY, LATE = date(2018, 7, 9), date(2018, 7, 20)
NOON = datetime(2018, 6, 18, 12)

# Synthetic timestamps, intentionally malformed.
MALFORMED_TIMESTAMPS = [
    None,
    "",
    "2018-07-09",
    "2018-7-9 1:02:03",
    "2018-07-09T01:02:03",
    " 2018-07-09 01:02:03",
    "2018-07-09 01:02:03 ",
    "2018-07-09 01:02:03\n",
    "2018-07-09 01:02:03.5",
    "2018-07-09 24:00:00",
    "2018-07-09 01:02:60",
    "2018-02-30 01:02:03",
    "0000-01-01 00:00:00",
    "２０１８-07-09 01:02:03",
]


def write(source_dir: str, output_dir: Path) -> str:
    base_rows = {
        name: pq.read_table(f"{source_dir}/{name}.parquet").to_pylist()
        for name in schemas.TABLES
    }
    edge_case_rows = {
        "meter_readings": _make_reading_rows(),
        "meter_sites": [
            (1, "甲市", "東區"),
            (1, "甲市", "東區"),
            (1, "乙市", "東區"),
            (None, "甲市", None),
            (2, "", " "),
        ],
        "customer_info": [
            {"user_id": 1, "floor_area": NAN},
            {"user_id": 1, "floor_area": 9.0},
            {"user_id": None},
        ],
        "appliances": [{"user_id": 1}, {"user_id": 1, "num_fridges": 2}, {}],
        "power_consumption": _make_bill_rows(),
        "household_survey": _make_survey_rows(),
        "user_groups": _make_group_label_rows(),
        "city_weather": _make_weather_rows(),
        "income_tax": _make_tax_rows(),
        "districts": [
            ("甲市東區", NAN, 1.0),
            ("甲市東區", 24.0, 121.5),
            ("甲市東區", 24.0, 121.0),
            (None, 1.0, 1.0),
        ],
        "cluster_models": [
            (90, "km_model ", datetime(2019, 1, 1), [[0.0] * 96, [0.125] * 96])
        ],
        "inference_models": _make_model_rows(),
    }
    return write_tables(
        output_dir,
        **{name: edge_case_rows[name] + base_rows[name] for name in base_rows},
    )


def _make_reading_rows() -> list[tuple]:
    ramp = [100 + 0.01 * slot for slot in range(96)]
    gaps = [
        (),
        (3, 5),
        (3, 4),
        (8, 9),
        (1,),
        (96,),
        (2, 95),
        (10, 20, 30),
        range(9, 17),
    ]
    rows = [
        row
        for i, missing in enumerate(gaps)
        for row in make_daily_readings(1, MONDAY + timedelta(i), ramp, missing)
    ]
    rows += make_daily_readings(2, MONDAY, 0.0) + make_daily_readings(
        2, MONDAY + timedelta(7), 10_000.0, [50]
    )
    rows += make_daily_readings(3, date(2018, 3, 11), 5.0) + make_daily_readings(
        3, MONDAY, 7.0, [1, 40]
    )
    rows += [
        (3, 0, "2018-07-09 00:14:59", 8.0, LATE),
        (2, 0, "2018-07-09 12:00:00", 0.01, LATE),
    ]
    rows += [
        (2, 0, "2018-07-09 06:00:00", w, MONDAY)
        for w in (None, NAN, -0.1, 10_000.1, float("inf"), 0.03, 0.03)
    ]
    rows += [(4, 0, timestamp, 1.0, MONDAY) for timestamp in MALFORMED_TIMESTAMPS]
    rows += [
        (5, 0, f"2018-07-{day}", NAN, LATE)
        for day in ("08 23:59:59", "23 00:00:00", "23 00:00:01")
    ]
    return [*rows, (-6, -1, "2018-07-09 06:00:00", 1.0, MONDAY)]


def _make_bill_rows() -> list[tuple]:
    same_timestamp_rows = [
        (1, amount, datetime(2018, 2, 1)) for amount in (NAN, 5.0, None, -5.0, 5.0)
    ]
    boundary_timestamps = [
        datetime(2018, 1, 1),
        datetime(2018, 12, 31),
        datetime(2018, 12, 31, 0, 0, 1),
        None,
    ]
    return same_timestamp_rows + [
        (user_id, 1.0, ts) for user_id in (1, None) for ts in boundary_timestamps
    ]


def _make_survey_rows() -> list[dict]:
    defaults = {
        **dict.fromkeys(schemas.HOUSEHOLD_FEATURES, 1),
        "dwelling_type": "a.b `c`",
    }
    locations = [
        ("甲市", "東區"),
        ("乙市", "東區"),
        ("甲市", "區西區區"),
        ("甲市", None),
        (None, "東區"),
        ("甲市", "北區"),
    ]
    locations += [
        ("甲市", "南區"),
        ("甲市", "晚區"),
        ("丙市", "東區"),
        ("甲市", "雙區"),
        ("甲市", ""),
    ]
    rows = [
        {**defaults, "user_id": user_id, "location_city": city, "location_area": area}
        for user_id, (city, area) in enumerate(locations, start=1)
    ]
    rows += [
        {
            **rows[0],
            "user_id": 20,
            "floor_area": NAN,
            "dwelling_type": "",
            "remarks": ' "x",\\n\r\n\t中 ',
        },
        {**rows[0], "user_id": 20, "dwelling_type": " ", "remarks": ""},
        {**rows[0], "user_id": None, "issue_4": -3.0, "occupants": 0},
        {**rows[0], "user_id": 21, "issue_4": 0.0, "occupants": None},
        {"user_id": 22, "dwelling_type": "Tower"},
    ]
    return [
        {**row, "row_no": row_no} for row_no, row in enumerate(rows, start=-len(rows))
    ]


def _make_group_label_rows() -> list[tuple]:
    rows = [
        (user_id, day, (user_id + day) % 3, NOON)
        for user_id in (*range(1, 11), 20)
        for day in (1, 2, 7)
    ]
    rows += [
        (1, 1, 3, NOON),
        (1, 1, 1, NOON),
        (1, 2, 2, NOON - timedelta(200)),
        (1, 3, 0, datetime(2000, 1, 1)),
    ]
    return [*rows, (1, 4, 3, datetime(2018, 3, 12, 1, 30)), (2, 9, 1, NOON)]


def _make_weather_rows() -> list[tuple]:
    def make_station_rows(
        area: str, start_date: date, days: int, amplitude: float
    ) -> list[tuple]:
        start = datetime.combine(start_date, datetime.min.time())
        hours = range(24 * days)
        return [
            (
                start + timedelta(hours=h),
                area,
                20 + amplitude * (h * 7 % 11),
                50 + amplitude * (h % 13),
            )
            for h in hours
        ]

    rows = make_station_rows("甲市-東", date(2018, 7, 16), 10, 1.0) + make_station_rows(
        "乙市-東-舊", date(2018, 7, 1), 3, 0.5
    )
    rows += make_station_rows("甲市-南", MONDAY, 2, 0.0) + make_station_rows(
        "甲市-晚", date(2018, 7, 24), 7, 2.0
    )
    rows += [
        row
        for count in range(1, 6)
        for row in make_station_rows(f"甲市-短{count}", MONDAY, 1, 3.0)[:count]
    ]
    noon = datetime(2018, 7, 17, 12)
    rows += [
        (noon, "甲市-東", value, value) for value in (None, NAN, -99.0, 25.0, 25.0)
    ]
    rows += [
        (noon, area, 1.0, None) for area in ("甲市", "丁市-", "-東", "甲市-西", None)
    ]
    return [*rows, (None, "甲市-東", 1.0, 1.0)]


def _make_tax_rows() -> list[tuple]:
    locations = [
        ("甲市", name) for name in ("東區", "區西區區", "北區", "南區", "晚區", "雙區")
    ]
    rows = [
        (
            f"{city}_{year}.csv",
            township,
            "合計",
            1,
            1,
            float(year + i),
            float(year * year % 7),
        )
        for i, (city, township) in enumerate(
            [*locations, ("乙市", "東區"), ("丙市", "東區")]
        )
        for year in range(101, 106)
    ]
    rows += [
        ("甲市_103.csv", "雙區", "合計", 1, 1, 1.0, 1.0),
        ("甲市_7.csv", "平區", None, None, None, 4.0, NAN),
    ]
    rows += [
        ("甲市_7.csv", township, "", 1, 1, 4.0, None)
        for township in ("平區", " 平區", "", None)
    ]
    invalid_filenames = [
        "甲市_10555.csv",
        "甲 市_101.csv",
        "A1_101.csv",
        "甲市_101.csv\n",
        "甲市_101.CSV",
        "_101.csv",
    ]
    return rows + [(name, "東區", "合計", 1, 1, 1.0, 1.0) for name in invalid_filenames]


def _make_model_rows() -> list[dict]:
    dst_gap_time = datetime(2018, 3, 11, 2, 30, 59, 999_000)
    model_specs = [
        ("x", "Anomaly", 0),
        ("x", "SVM", -1),
        ("x", "DNN", -1),
        ("x", "Anomaly", 0),
        ("X", "SVM", -1),
    ]
    model_specs += [
        ("X", "DNN", -1),
        ("X", "svm", 2),
        ("X", "SVM", 3),
        ("X", "Anomaly", 3),
        ("", "DNN", -1),
    ]
    return [
        {
            "model_id": -i,
            "model_name": name,
            "model_type": model_type,
            "customer_group": group,
            "dataset_id": -(i % 3),
            "created_time": dst_gap_time + timedelta(minutes=i // 2),
            "dataset": [
                None,
                {},
                {"experiment_name": name, "created_time": dst_gap_time},
            ][i % 4 % 3],
            "layers": [None, [], [None], [{}, {"layer_id": 1}, {"layer_id": 1}]][i % 4],
            "evaluations": [
                [None, {}, {"f1_score": 0.5, "created_time": dst_gap_time}],
                None,
                [],
            ][i % 3],
        }
        for i, (name, model_type, group) in enumerate(model_specs, start=1)
    ]
