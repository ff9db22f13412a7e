from __future__ import annotations

import json
import random
from datetime import datetime

import pytest

from tests.support import read_exported_text, query_duckdb, to_sorted_rows, write_tables
from wattshape.plans import registry
from wattshape.sources.registry_store import RegistryStore
from wattshape.sources.workspace import Workspace


def make_model_request(
    model_id: int, name: str, model_type: str, group: int, day: int = 1
) -> dict:
    return {
        "model_id": model_id,
        "model_name": name,
        "model_type": model_type,
        "customer_group": group,
        "dataset_id": model_id,
        "created_time": datetime(2018, 1, day),
        "dataset": {"experiment_name": name},
        "layers": [{"layer_id": 0}, {"layer_id": 1}],
    }


def process_requests_sequentially(
    requests: list[dict], registered: list[dict]
) -> list[tuple]:
    decisions = []
    for request in sorted(
        requests, key=lambda row: (row["created_time"], row["model_id"])
    ):
        conflicts = [
            existing
            for existing in registered
            if existing["model_name"] == request["model_name"]
            and (
                request["model_type"] == "SVM"
                or existing["customer_group"] == request["customer_group"]
            )
        ]
        if not conflicts:
            registered.append(request)
        decisions.append(
            (
                request["model_id"],
                not conflicts,
                (conflicts or [request])[0]["model_id"],
            )
        )
    return sorted(decisions)


def test_batch_registration_matches_sequential_registration(
    spark, tmp_path, out, stop_before_commit
):
    rng, registered = random.Random(0), []
    for batch in range(2):
        requests = [
            make_model_request(
                i,
                str(rng.randrange(60)),
                rng.choice(["SVM", "DNN"]),
                rng.randrange(3),
                1 + i % 4 + 9 * batch,
            )
            for i in range(150 * batch, 150 * batch + 150)
        ]
        input_dir = write_tables(tmp_path / str(batch), inference_models=requests)
        stop_before_commit("registry")
        with pytest.raises(InterruptedError):
            registry.register_models(spark, input_dir, out)
        decisions_df = registry.register_models(spark, input_dir, out).select(
            "model_id", "accepted", "registered_id"
        )
        assert to_sorted_rows(decisions_df) == process_requests_sequentially(
            requests, registered
        )

    assert registry.register_models(spark, input_dir, out).where("accepted").isEmpty()
    stored = RegistryStore(Workspace(spark, out)).tables()
    model_ids = sorted(model["model_id"] for model in registered)
    assert [row[0] for row in to_sorted_rows(stored.models)] == model_ids
    assert [row[:2] for row in to_sorted_rows(stored.layers)] == [
        (model_id, layer) for model_id in model_ids for layer in (0, 1)
    ]
    names = [row.experiment_name for row in stored.datasets.collect()]
    assert sorted(names) == sorted({model["model_name"] for model in registered})


def test_rejects_duplicate_model_id(spark, tmp_path, out):
    registry.register_models(
        spark,
        write_tables(
            tmp_path / "a", inference_models=[make_model_request(1, "a", "DNN", -1)]
        ),
        out,
    )
    with pytest.raises(ValueError, match="model id 1"):
        registry.register_models(
            spark,
            write_tables(
                tmp_path / "b", inference_models=[make_model_request(1, "b", "DNN", 0)]
            ),
            out,
        )


def test_registry_lookups_and_json_export(spark, small, out):
    networks_sql = "SELECT model_id, model_name, customer_group, dataset_id FROM inference_models WHERE len(layers) > 0"
    model_id, name, group, dataset_id = to_sorted_rows(
        query_duckdb(small, networks_sql + " AND model_type = 'Anomaly'")
    )[0]
    (model,) = registry.list_models(spark, small, out, model_id=model_id).collect()
    (exported_json,) = read_exported_text(
        Workspace(spark, out).export("registry_models").current().folder
    )
    assert json.loads(exported_json) == model.asDict()
    assert (
        model
        in registry.list_models(
            spark, small, model_name=name, customer_group=group
        ).collect()
    )
    assert {
        row.model_id
        for row in registry.list_layers(spark, small, model_id=model_id).collect()
    } == {model_id}
    assert (
        registry.list_training_datasets(spark, small, dataset_id=dataset_id).count()
        == 1
    )
    assert registry.list_evaluations(spark, small, model_id=-1).isEmpty()


def test_list_layers_raises_for_svm(spark, small):
    ((model_id,),) = to_sorted_rows(
        query_duckdb(
            small, "SELECT min(model_id) FROM inference_models WHERE model_type = 'SVM'"
        )
    )
    with pytest.raises(ValueError, match="is an SVM"):
        registry.list_layers(spark, small, model_id=model_id)
