"""Experiment state shared by the training and evaluation jobs: samples, stored artifacts and registry entries."""

from __future__ import annotations

import dataclasses
import hashlib
import itertools
import json
from collections.abc import Mapping, Sequence
from datetime import datetime, time
from functools import partial
from typing import Any, NamedTuple

import numpy as np
from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F

from wattshape.learning.moments import (
    Moments,
    Projection,
    compute_grouped_moments,
    merge_moments,
)
from wattshape.operators import samples, splits
from wattshape.operators.groups import MAX_GROUPS
from wattshape.operators.registry import ALL_GROUPS
from wattshape.operators.samples import SAMPLE_KEY, SampleSettings
from wattshape.plans.assembly import SampleAssembly, ScalingStatisticsStore
from wattshape.session import (
    collect_at_most,
    run_concurrently,
    local_frame,
    shared_folder,
)
from wattshape.sources import files, schemas
from wattshape.sources.registry_store import EVALUATION_ROW, RegistryStore
from wattshape.sources.workspace import Workspace, new_run_folder

SETTINGS_DOCUMENT = "sample_settings"
SAMPLES = "samples"
COMPONENTS = 25
VALIDATION_FRACTION = 0.1

_NO_SAMPLES_MESSAGE = (
    "there are no training samples; the sample audit tells why for each household"
)


class DuplicateModelNameError(ValueError):
    """Raised when training under a name that is already registered to a different model."""

    def __init__(self, name: str):
        super().__init__(
            f"a different model is registered as {name!r}; train this one under another name"
        )


class ModelEntry(NamedTuple):
    """Registry metadata for one trained model."""

    accuracy: float | None
    layer_count: int
    customer_group: int = ALL_GROUPS
    threshold_mse: float | None = None
    params: int | None = None
    train_steps: int | None = None
    layers: Sequence[tuple] = ()


def dense_layers(
    sizes: Sequence[int], activation: str, output_activation: str
) -> list[tuple]:
    """Build registry rows for fully connected layers: index, type, output shape, parameter count and activation."""
    activations = [*[activation] * (len(sizes) - 2), output_activation]
    shapes = enumerate(itertools.pairwise(sizes))
    return [
        (i, "dense", f"(batch, {units})", (inputs + 1) * units, activations[i])
        for i, (inputs, units) in shapes
    ]


class Experiment:
    """Manages the samples, artifacts and models stored under one name in a workspace.

    If ``out_dir`` is omitted, a new workspace is created in the session's shared folder, where ``latest_workspace``
    can find it. If ``settings`` is omitted, the workspace's saved settings are used, falling back to the defaults.
    """

    def __init__(
        self,
        spark: SparkSession,
        data_dir: str,
        out_dir: str | None,
        name: str,
        settings: SampleSettings | None = None,
        test_users_per_group: int | None = None,
    ):
        self.spark = spark
        self.data_dir = data_dir
        self.name = name
        self.workspace = Workspace(
            spark,
            out_dir or new_run_folder(_default_parent_folder(spark, data_dir, name)),
        )
        self.store = self.workspace.experiment(name)
        self.registry = RegistryStore(self.workspace)
        settings_doc = self.workspace.document(SETTINGS_DOCUMENT)
        self.settings = settings or SampleSettings.from_dict(
            settings_doc.load() if settings_doc.exists() else {}
        )
        self.scales = ScalingStatisticsStore(self.workspace, name)
        self._assembly: SampleAssembly | None = None
        self._stored_samples: DataFrame | None = None
        self._registered: list[Row] = []
        if self.settings.reuse is not None:
            if test_users_per_group is not None:
                raise ValueError(
                    "stored samples keep the test users that they were built with"
                )
            self._reuse(self.workspace.experiment(self.settings.reuse))
        elif test_users_per_group is not None:
            self.settings = dataclasses.replace(
                self.settings, test_users_per_group=test_users_per_group
            )

    @property
    def assembly(self) -> SampleAssembly:
        """The sample assembly, cached until the settings or scaling statistics change."""
        if (
            self._assembly is None
            or self._assembly.settings != self.settings
            or self._assembly.scales != self.scales
        ):
            self._assembly = SampleAssembly(
                self.data_dir, self.workspace, self.settings, self.scales
            )
        return self._assembly

    def samples(self, subset: str | None = None) -> DataFrame:
        """Return the labelled samples, optionally filtered to one subset."""
        if self._stored_samples is None:
            return samples.labelled(self.assembly.household_days(subset))
        return (
            self._stored_samples.where(F.col("subset") == subset)
            if subset
            else self._stored_samples
        )

    def store_samples(self, rows: DataFrame) -> DataFrame:
        """Write samples under this name for other experiments to ``reuse``, and return the stored copy.

        Each subset is written to a separate table, since a partitioned write would first sort the wide rows.
        """

        def write_subset(subset: str) -> int:
            table = self.store.table(f"{subset}_samples")
            table.replace(rows.where(F.col("subset") == subset))
            return table.current().number

        train, test = run_concurrently(
            self.spark, partial(write_subset, "train"), partial(write_subset, "test")
        )
        versions = {"train": train, "test": test}
        self.save(SAMPLES, versions=versions)
        return _read_samples(self.store, versions)

    def save(self, part: str, model_id: int | None = None, **content: Any) -> None:
        """Save an artifact along with the settings and scaling statistics used to build its samples.

        Weights are tagged with the ``model_id`` under which they are, or will be, registered.
        """
        metadata = {
            "settings": self.settings.to_dict(),
            "scales": self.scales.to_dict(),
        }
        self.store.document(part).save({**metadata, **content}, _model_label(model_id))

    def restore(self, part: str) -> dict:
        """Load an artifact written by ``save`` and apply its settings and scaling statistics to subsequent samples.

        For a registered model, this loads the weights tagged with its ID, even if newer ones have been saved.
        """
        artifact = self.store.document(part).load(_model_label(self.model_id(part)))
        if (
            self._stored_samples is not None
            and artifact["scales"] != self.scales.to_dict()
        ):
            raise ValueError(
                f"{self.name!r} was learned on other samples than the ones to be reused"
            )
        self._adopt(artifact)
        return artifact

    def recipe(self, moments_by_label: Mapping[int, Moments], **options: Any) -> dict:
        """Return a model's training fingerprint: its options, the settings, and the sample count and mean per label."""
        settings = dataclasses.replace(self.settings, reuse=None).to_dict()
        sample_stats = [
            [label, moments.count, *moments.mean]
            for label, moments in moments_by_label.items()
        ]
        return {
            "options": json.dumps([settings, options], default=str),
            "samples": sample_stats,
        }

    def already_trained(self, model_type: str, fingerprint: dict) -> dict | None:
        """Return the artifact of the model registered under this name, or None if there is none.

        A name identifies one model, so a type or fingerprint mismatch raises ``DuplicateModelNameError``.
        """
        if not self.registered():
            return None
        if (model_id := self.model_id(model_type)) is not None:
            artifact = self.store.document(model_type).load(_model_label(model_id))
            stored_stats, new_stats = (
                np.ravel(fp["samples"]) for fp in (artifact["recipe"], fingerprint)
            )
            same_samples = len(stored_stats) == len(new_stats) and np.allclose(
                stored_stats, new_stats, rtol=0, atol=1e-9
            )
            if same_samples and artifact["recipe"]["options"] == fingerprint["options"]:
                return artifact
        raise DuplicateModelNameError(self.name)

    def _reuse(self, source: Workspace) -> None:
        artifact = source.document(SAMPLES).load()
        self._adopt(artifact)
        self._stored_samples = _read_samples(source, artifact["versions"])

    def _adopt(self, artifact: dict) -> None:
        self.settings = SampleSettings.from_dict(artifact["settings"])
        if artifact["scales"] != self.scales.to_dict():
            self.scales = ScalingStatisticsStore(self.workspace, **artifact["scales"])

    def registered(self) -> list[Row]:
        """Return the models registered under this name, oldest first."""
        if not self._registered and not self.registry.is_empty():
            models_df = (
                self.registry.table("models")
                .where(F.col("model_name") == self.name)
                .orderBy("model_id")
            )
            self._registered = collect_at_most(
                models_df, MAX_GROUPS, f"models named {self.name!r}"
            )
        return self._registered

    def model_id(self, model_type: str) -> int | None:
        """Return the ID of the latest model with this name and type, or None if there is none."""
        return max(
            (
                model.model_id
                for model in self.registered()
                if model.model_type == model_type
            ),
            default=None,
        )

    def model_type(self) -> str:
        """Return the model type registered under this name, or raise ``LookupError`` if there is none."""
        models = self.registered()
        if not models:
            raise LookupError(
                f"no model named {self.name!r} is registered in {self.workspace.root}"
            )
        return models[0].model_type

    def register(
        self,
        model_type: str,
        creator: str,
        description: str,
        entries: Sequence[ModelEntry],
        **content: Any,
    ) -> None:
        """Save the ``content`` of new models, then register them and, if not yet registered, their dataset.

        This is the final step of a training job.
        """
        last_id, dataset_id, run_time = 0, 1, self.workspace.run_time
        if not self.registry.is_empty():
            existing_dataset_id = F.min(
                F.when(F.col("model_name") == self.name, F.col("dataset_id"))
            )
            id_exprs = [
                F.max("model_id"),
                F.coalesce(existing_dataset_id, F.max("dataset_id") + 1),
            ]
            last_id, dataset_id = self.registry.table("models").agg(*id_exprs).first()
        period = [
            datetime.combine(day, time())
            for day in (self.settings.start, self.settings.end)
        ]
        common_fields = {
            "model_name": self.name,
            "model_type": model_type,
            "model_description": description,
            "dataset_id": dataset_id,
            "created_time": run_time,
            "created_user": creator,
            "dataset": (self.name, *period, run_time),
        }
        rows = [
            {"model_id": last_id + i, **common_fields, **entry._asdict()}
            for i, entry in enumerate(entries, start=1)
        ]
        self.save(model_type, last_id + len(entries), **content)
        self.registry.register(
            local_frame(self.spark, rows, schemas.TABLES["inference_models"])
        )
        self._registered = []

    def record(self, scores: Mapping[int, tuple[float | None, float | None]]) -> None:
        """Append one evaluation per registered model, from the F1 score and accuracy of each ``customer_group``."""
        rows = [
            (
                model.model_id,
                self.name,
                model.customer_group,
                model.dataset_id,
                *metrics,
                self.workspace.run_time,
            )
            for model in self.registered()
            if (metrics := scores.get(model.customer_group))
        ]
        self.registry.record(local_frame(self.spark, rows, EVALUATION_ROW))


def _model_label(model_id: int | None) -> str:
    return "" if model_id is None else f"model-{model_id}"


def _read_samples(store: Workspace, versions: Mapping[str, int]) -> DataFrame:
    train, test = (
        store.table(f"{subset}_samples").read_numbered(version)
        for subset, version in versions.items()
    )
    return train.unionByName(test)


def latest_workspace(
    spark: SparkSession, data_dir: str, name: str, final_artifact: str | None = None
) -> str | None:
    """Return the workspace of this session's latest completed experiment with this ``data_dir`` and ``name``.

    Only experiments run without ``out_dir`` are considered. An experiment is complete once it has registered a model
    or, if it produces none, has saved its ``final_artifact``.
    """
    parent = _default_parent_folder(spark, data_dir, name)
    for run in (
        Workspace(spark, f"{parent}/{folder}")
        for folder in reversed(files.list_names(spark, parent))
    ):
        if (
            run.experiment(name).document(final_artifact).exists()
            if final_artifact
            else not RegistryStore(run).is_empty()
        ):
            return run.root
    return None


def _default_parent_folder(spark: SparkSession, data_dir: str, name: str) -> str:
    return f"{shared_folder(spark)}/experiment-{hashlib.sha256(repr((data_dir, name)).encode()).hexdigest()[:16]}"


def training_subset(rows: DataFrame) -> DataFrame:
    return rows.where("subset = 'train'")


def class_moments(rows: DataFrame) -> dict[int, Moments]:
    """Compute the feature moments of the training samples per label, in ascending label order."""
    moments_by_label = compute_grouped_moments(
        training_subset(rows), "features", ["label"]
    )
    if not moments_by_label:
        raise ValueError(_NO_SAMPLES_MESSAGE)
    return {label: moments for (label,), moments in moments_by_label.items()}


def fit_projection(rows: DataFrame, num_components: int) -> Projection:
    """Fit a PCA projection on the training samples."""
    return Projection.principal(
        merge_moments(class_moments(rows).values()), num_components
    )


def with_validation_split(
    rows: DataFrame, seed: int, stratify_by: str | None = None
) -> DataFrame:
    """Split ``train`` into ``validation`` and ``fit``, and add a seeded hash (``ticket``) independent of the split."""
    is_validation = splits.exact_sample_condition(
        training_subset(rows), SAMPLE_KEY, VALIDATION_FRACTION, seed, stratify_by
    )
    subset = (
        F.when(F.col("subset") != "train", F.col("subset"))
        .when(is_validation, "validation")
        .otherwise("fit")
    )
    return rows.withColumns(
        {"subset": subset, "ticket": splits.seeded_hash(SAMPLE_KEY, seed + 1)}
    )
