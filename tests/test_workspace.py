from __future__ import annotations

from pathlib import Path
from types import SimpleNamespace

import pytest

from tests.support import assert_same_rows, query_duckdb, to_sorted_rows
from wattshape.plans import maintenance
from wattshape.plans.households import (
    export_household_table,
    publish_survey,
    upload_survey,
)
from wattshape.plans.households_sql import PUBLISHED_HOUSEHOLDS, SURVEY
from wattshape.session import collect_at_most, materialize, shared_folder
from wattshape.sources.tables import list_tables, load_table
from wattshape.sources.workspace import Workspace

ID_VALUE_SCHEMA = "id int, value string"


def test_replace_keeps_previous_version_as_backup(spark, frame, out):
    table = Workspace(spark, out).table("t")
    table.replace(frame(ID_VALUE_SCHEMA, [(1, "old")]))
    table.replace(
        frame("other string, part string", [("new", "a"), ("new", None)]),
        partition_by=["part"],
    )
    assert to_sorted_rows(table.read()) == [("new", None), ("new", "a")]
    assert to_sorted_rows(table.read(as_of=table.versions()[0])) == [(1, "old")]


def test_interrupted_append_is_not_visible_and_retry_is_idempotent(
    spark, frame, out, stop_before_commit
):
    table = Workspace(spark, out).table("t")
    table.replace(frame(ID_VALUE_SCHEMA, [(1, "old")]))
    stop_before_commit("t")
    with pytest.raises(InterruptedError):
        table.append(frame(ID_VALUE_SCHEMA, [(2, "new")]), "delivery-1")
    assert to_sorted_rows(table.read()) == [(1, "old")]
    for _ in range(2):
        table.append(frame(ID_VALUE_SCHEMA, [(2, "new")]), "delivery-1")
    assert to_sorted_rows(table.read()) == [(1, "old"), (2, "new")]


def test_upsert_keeps_latest_row_per_key(spark, frame, out):
    table = Workspace(spark, out).table("t", ["id"])
    for rows in (
        [(1, "a"), (2, "a"), (3, "a")],
        [(2, "b"), (4, "b")],
        [],
        [(2, None), (3, "c")],
    ):
        table.upsert(frame(ID_VALUE_SCHEMA, rows))
    expected = [(1, "a"), (2, None), (3, "c"), (4, "b")]
    assert to_sorted_rows(load_table(spark, out, "t")) == expected
    assert to_sorted_rows(
        table.read(among=frame("id int", [(1,), (3,), (3,), (9,)]))
    ) == [(1, "a"), (3, "c")]
    assert to_sorted_rows(table.compact()) == to_sorted_rows(table.read()) == expected


def test_backups_can_be_listed_restored_and_compacted(spark, frame, out):
    table = Workspace(spark, out).table("t", ["id"])
    for rows in ([(1, "a"), (2, "a")], [(2, "b")], [(1, "wrong")]):
        table.upsert(frame(ID_VALUE_SCHEMA, rows))
    assert to_sorted_rows(
        maintenance.restore_backup(spark, out, dataset="t", version_no=2)
    ) == [(1, "a"), (2, "b")]
    table.upsert(frame(ID_VALUE_SCHEMA, [(1, "c")]), "delivery-1")
    assert (
        to_sorted_rows(maintenance.compact_table(spark, out, dataset="t"))
        == to_sorted_rows(table.read())
        == [(1, "c"), (2, "b")]
    )
    operations = [
        row[1]
        for row in to_sorted_rows(maintenance.list_versions(spark, out, dataset="t"))
    ]
    assert operations == ["upsert", "upsert", "upsert", "replace", "upsert", "replace"]
    with pytest.raises(LookupError, match="no version 7"):
        maintenance.restore_backup(spark, out, dataset="t", version_no=7)
    with pytest.raises(ValueError, match="would not be applied again"):
        maintenance.restore_backup(spark, out, dataset="t", version_no=4)


def test_concurrent_write_is_detected(spark, out):
    document = Workspace(spark, out).document("d")
    with pytest.raises(RuntimeError, match="another run"), document.new_version():
        document.save({"winner": "the other run"})
    assert document.load() == {"winner": "the other run"}


def test_model_names_cannot_escape_workspace(spark, frame, out, tmp_path):
    names = ["../../escape", "a/b", "試算 100%", "*", ""]
    for i, name in enumerate(names):
        Workspace(spark, out).experiment(name).table("t").replace(
            frame(ID_VALUE_SCHEMA, [(i, name)])
        )
    for i, name in enumerate(names):
        assert to_sorted_rows(
            Workspace(spark, out).experiment(name).table("t").read()
        ) == [(i, name)]
    assert list(tmp_path.iterdir()) == [Path(out)]


def test_loads_tables_from_csv_job_output_and_catalog(spark, frame, out):
    Workspace(spark, out).table("stored").replace(frame(ID_VALUE_SCHEMA, [(1, "a")]))
    Path(out, "plain.csv").write_text("id,value\n2,b\n", encoding="utf-8-sig")
    Path(out, "districts.csv").write_text("Longitude,district,latitude\n121,x,24\n")
    frame(ID_VALUE_SCHEMA, [(3, "c")]).write.saveAsTable("default.in_catalog")
    assert list_tables(spark, out) == ["districts", "plain", "stored"]
    assert load_table(spark, out, "plain").first().asDict() == {"id": 2, "value": "b"}
    assert to_sorted_rows(load_table(spark, out, "districts")) == [("x", 24.0, 121.0)]
    assert to_sorted_rows(load_table(spark, "catalog:default", "in_catalog")) == [
        (3, "c")
    ]
    with pytest.raises(FileNotFoundError, match="no table 'absent'"):
        load_table(spark, out, "absent")


def test_publish_replaces_existing_catalog_table(spark, frame, out):
    frame(ID_VALUE_SCHEMA, [(0, "not ours")]).write.saveAsTable("default.published")
    for rows in ([(1, "old")], [(2, "new")]):
        Workspace(spark, out).table("published").replace(frame(ID_VALUE_SCHEMA, rows))
        maintenance.publish_table(spark, out, dataset="published", database="default")
        assert to_sorted_rows(load_table(spark, "catalog:default", "published")) == rows
    (backup,) = spark.catalog.listTables("default", "published_backup_*")
    assert to_sorted_rows(spark.table(backup.name)) == [(0, "not ours")]


def test_builds_household_table_from_published_survey(spark, small, out):
    spark.sql("CREATE NAMESPACE homes")
    assert_same_rows(
        publish_survey(spark, small, out, namespace="homes"),
        query_duckdb(small, PUBLISHED_HOUSEHOLDS),
    )


def test_uploaded_survey_is_readable_by_downstream_jobs(spark, small, out):
    first, second = (to_sorted_rows(upload_survey(spark, small, out)) for _ in range(2))
    assert first == second
    single_response_sql = f"SELECT * EXCLUDE (row_no) FROM ({SURVEY}) QUALIFY count(user_id) OVER (PARTITION BY user_id) = 1"
    expected = query_duckdb(small, single_response_sql)
    households = export_household_table(spark, out).select(expected.column_names)
    assert_same_rows(
        households.where(households.user_id.isin(expected["user_id"].to_pylist())),
        expected,
    )


def test_scratch_data_uses_configured_checkpoint_dir(spark):
    checkpoint_dir = spark.conf.get("spark.checkpoint.dir")
    materialize(spark.range(3))
    assert checkpoint_dir in Workspace(spark).root
    assert list(Path(checkpoint_dir).glob("*/rdd-*/part-*"))


@pytest.mark.parametrize("master", ["yarn", "local-cluster[2,1,1024]"])
def test_shared_folder_requires_checkpoint_dir_on_cluster(master):
    context = SimpleNamespace(master=master, getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        shared_folder(SimpleNamespace(sparkContext=context, conf={}))


def test_collect_over_limit_raises_instead_of_truncating(spark):
    assert len(collect_at_most(spark.range(3), 3, "things")) == 3
    with pytest.raises(ValueError, match="more than 2 things"):
        collect_at_most(spark.range(3), 2, "things")
