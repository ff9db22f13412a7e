from __future__ import annotations

import pickle
from types import FunctionType

import pytest
from pyspark import cloudpickle


@pytest.fixture(autouse=True)
def executors_without_the_library(monkeypatch: pytest.MonkeyPatch) -> None:
    """Fail if library code is pickled by reference, which would require executors to import ``wattshape``."""
    original_reducer = cloudpickle.Pickler.reducer_override

    def reduce_by_value_only(pickler: pickle.Pickler, value: object) -> object:
        reduced = original_reducer(pickler, value)
        if reduced is NotImplemented and isinstance(value, (type, FunctionType)):
            assert not value.__module__.startswith(
                "wattshape"
            ), f"{value} would be sent by name"
        return reduced

    monkeypatch.setattr(cloudpickle.Pickler, "reducer_override", reduce_by_value_only)
