"""Required schemas for the input tables."""

CUSTOMER_FEATURES = (
    "floor_area",
    "building_age",
    "occupants",
    "elders",
    "children",
    "daytime_occupants",
    "income_band",
)
APPLIANCE_COUNTS = (
    "num_air_conditioners",
    "num_fridges",
    "num_televisions",
    "num_computers",
    "num_water_heaters",
    "num_dehumidifiers",
    "num_car_chargers",
)
BILL_ISSUES = ("issue_1", "issue_2", "issue_3", "issue_4", "issue_5", "issue_6")
HOUSEHOLD_FEATURES = CUSTOMER_FEATURES + APPLIANCE_COUNTS + BILL_ISSUES

_SITE = "location_city string, location_area string"
_CUSTOMER = (
    "dwelling_type string, floor_area double, building_age int, occupants int, elders int, children int,"
    " daytime_occupants int, income_band int"
)
_APPLIANCES = ", ".join(f"{name} int" for name in APPLIANCE_COUNTS)
_ISSUES = ", ".join(f"{name} double" for name in BILL_ISSUES)

DELIVERED_READING = "user_id bigint, channelid int, reporttime string, w double"
DAY_PROFILE = "user_id bigint, load_date date, profile array<double>, max_load double, min_load double, total_load double"
TAX_LINE = "township string, village string, tax_units bigint, total_income bigint, mean_income double, median_income double"
SURVEY_TEXT = (
    f"row_no bigint, user_id bigint, {_SITE}, dwelling_type string, remarks string"
)

MODEL = (
    "model_id bigint, model_name string, model_type string, customer_group int, model_description string,"
    " layer_count int, threshold_mse double, accuracy double, params bigint, train_steps bigint, dataset_id bigint,"
    " created_time timestamp_ntz, created_user string"
)
DATASET = "experiment_name string, start_time timestamp_ntz, end_time timestamp_ntz, created_time timestamp_ntz"
LAYER = "layer_id int, layer_type string, output_shape string, params bigint, layer_description string"
EVALUATION = "f1_score double, accuracy double, created_time timestamp_ntz"

TABLES = {
    "meter_readings": f"{DELIVERED_READING}, received_on date",
    "meter_sites": f"user_id bigint, {_SITE}",
    "customer_info": f"user_id bigint, {_CUSTOMER}",
    "appliances": f"user_id bigint, {_APPLIANCES}",
    "power_consumption": "user_id bigint, kwh_consumption double, created_time timestamp_ntz",
    "household_survey": (
        f"row_no bigint, user_id bigint, {_SITE}, {_CUSTOMER}, {_APPLIANCES}, {_ISSUES}, remarks string"
    ),
    "user_groups": "user_id bigint, week_id int, group_id int, reporttime timestamp_ntz",
    "city_weather": "reporttime timestamp_ntz, area string, temperature double, humidity double",
    "income_tax": f"file_name string, {TAX_LINE}",
    "districts": "district string, latitude double, longitude double",
    "cluster_models": (
        "cluster_model_id bigint, model_name string, reporttime timestamp_ntz, centers array<array<double>>"
    ),
    "inference_models": (
        f"{MODEL}, dataset struct<{DATASET}>, layers array<struct<{LAYER}>>, evaluations array<struct<{EVALUATION}>>"
    ),
}

DELIVERED_TABLE = "delivered_readings"

# Tables that a survey upload or an ingest stores under another name, mapped to (stored name, row filter).
STORED_AS = {
    "meter_sites": ("sites", "true"),
    "customer_info": ("customers", "true"),
    "appliances": ("appliance_counts", "true"),
    "power_consumption": ("bills", "true"),
    "meter_readings": (DELIVERED_TABLE, "status = 'usable'"),
    "rejected_readings": (DELIVERED_TABLE, "status != 'usable'"),
}

# These tables have many multiline values, so trying to split their CSV files would be wasted work.
FREE_TEXT_TABLES = ("household_survey",)

# Columns that a CSV file may omit unless a job requires them.
OPTIONAL_COLUMNS = ("received_on", "remarks", "tax_units", "total_income")

# Alternative column names found in the headers of delivered reading files. Matching is case-insensitive.
READING_ALIASES = {"userId": "user_id"}

# Maps the headers of the published tax files to schema column names.
TAX_ALIASES = {
    "鄉鎮市區": "township",
    "村里": "village",
    "納稅單位": "tax_units",
    "綜合所得總額": "total_income",
    "平均數": "mean_income",
    "中位數": "median_income",
}

ALIASES = {"meter_readings": READING_ALIASES, "income_tax": TAX_ALIASES}
