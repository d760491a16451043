"""Persistence for fitted encoders and models, so that later jobs do not need the training table.

Fitted objects are composed of this package's data classes. Their scalars and arrays are serialised
to JSON, and their DataFrames, such as a vocabulary that grows with the data, to Parquet. Nothing is
pickled, so loading a model does not execute code from the store.
"""

import dataclasses
import importlib
import uuid
from collections.abc import Mapping
from typing import Any

import numpy as np
from pyspark.sql import DataFrame, SparkSession

from foldwise.sources.journal import Journal

_PACKAGE = __name__.partition(".")[0]


def _get_field_names(cls: type) -> list[str]:
    if cls.__module__.partition(".")[0] == _PACKAGE:
        if dataclasses.is_dataclass(cls):
            return [field.name for field in dataclasses.fields(cls)]
        if hasattr(cls, "_fields"):
            return list(cls._fields)
    raise TypeError(f"a store cannot hold {cls.__module__}.{cls.__qualname__}")


class ModelStore:
    """A versioned store for fitted models. Readers only see fully committed versions."""

    def __init__(self, spark: SparkSession, folder: str):
        self._spark = spark
        self._folder = folder
        self._versions = Journal(spark, folder)

    def save(self, model: Any) -> None:
        """Save a new version. Older ones are retained, as a running job may still be reading them."""
        version = max(self._versions.steps(), default=-1) + 1
        self._versions.commit(
            version, fitted=self._written(model, self._versions.path(version))
        )

    def load(self) -> Any:
        """Load the latest version. Its tables are read lazily."""
        if not (versions := self._versions.steps()):
            raise ValueError(f"{self._folder} holds no model")
        metadata = self._versions.note(versions[-1])
        return self._read(metadata["fitted"], self._versions.path(versions[-1]))

    def _written(self, value: Any, path: str) -> Any:
        match value:
            case None | bool() | int() | float() | str():
                return value
            case np.generic():
                return value.item()
            case np.ndarray():
                return {
                    "array": value.ravel().tolist(),
                    "of": value.dtype.name,
                    "shape": value.shape,
                }
            case DataFrame():
                name = f"table-{uuid.uuid4().hex}"
                value.write.parquet(f"{path}/{name}")
                return {"table": name, "schema": value.schema.toDDL()}
            case Mapping():
                return {
                    "entries": self._written(
                        [list(entry) for entry in value.items()], path
                    )
                }
            case list() | tuple() if not hasattr(value, "_fields"):
                return [self._written(item, path) for item in value]
        value_type = type(value)
        fields = {
            name: self._written(getattr(value, name), path)
            for name in _get_field_names(value_type)
        }
        return {
            "module": value_type.__module__.partition(".")[2],
            "class": value_type.__name__,
            "with": fields,
        }

    def _read(self, serialised: Any, path: str) -> Any:
        match serialised:
            case list():
                return [self._read(item, path) for item in serialised]
            case {"array": values, "of": value_type, "shape": shape}:
                return np.array(values, value_type).reshape(shape)
            case {"table": name, "schema": schema}:
                return self._spark.read.schema(schema).parquet(f"{path}/{name}")
            case {"entries": entries}:
                return dict(self._read(entries, path))
            case {"module": module, "class": name, "with": fields}:
                value_type = getattr(
                    importlib.import_module(f"{_PACKAGE}.{module}"), name
                )
                # Fields added since the model was saved fall back to their defaults.
                common_fields = fields.keys() & _get_field_names(value_type)
                return value_type(
                    **{key: self._read(fields[key], path) for key in common_fields}
                )
        return serialised
