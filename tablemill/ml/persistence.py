"""Saving and loading models.

A saved model is a directory with a ``model.json`` manifest. Nested MLlib models and DataFrames are written to
subdirectories in their own formats. The manifest is written last, so an interrupted save keeps the previous model.
"""

from __future__ import annotations

import importlib
from dataclasses import fields
from typing import Any

import numpy as np
from pyspark.ml.util import MLWritable
from pyspark.sql import DataFrame, SparkSession

from tablemill.sources import storage
from tablemill.workspace import generate_unique_name

_MANIFEST_FILE = "model.json"
_SAVEABLE_CLASSES: dict[str, type] = {}


def _qualified_class_name(cls: type) -> str:
    return f"{cls.__module__}:{cls.__qualname__}"


def saveable(cls: type) -> type:
    """Register a dataclass for field-by-field serialization by ``save_model`` and ``load_model``."""
    _SAVEABLE_CLASSES[_qualified_class_name(cls)] = cls
    return cls


def save_model(spark: SparkSession, model: Any, path: str, **notes: Any) -> None:
    """Save a model, overwriting any existing one. ``notes`` holds metadata such as parameters or test error."""

    def encode(value: Any) -> Any:
        if isinstance(value, (list, tuple)):
            return [encode(item) for item in value]
        if isinstance(value, dict):
            return {"dict": {key: encode(item) for key, item in value.items()}}
        if isinstance(value, np.ndarray):
            return {"array": value.tolist()}
        if isinstance(value, DataFrame):
            value.write.parquet(
                storage.join(path, subdir := generate_unique_name("table"))
            )
            return {"table": subdir}
        if isinstance(value, MLWritable):
            value.save(storage.join(path, subdir := generate_unique_name("mllib")))
            return {"mllib": _qualified_class_name(type(value)), "folder": subdir}
        if _qualified_class_name(type(value)) in _SAVEABLE_CLASSES:
            state = {
                field.name: encode(getattr(value, field.name))
                for field in fields(value)
            }
            return {"object": _qualified_class_name(type(value)), "fields": state}
        if value is None or isinstance(value, (str, int, float)):
            return value
        raise TypeError(
            f"cannot save a {type(value).__name__}; mark a dataclass with @saveable"
        )

    storage.write_json(
        spark,
        storage.join(path, _MANIFEST_FILE),
        {"model": encode(model), "notes": notes},
    )


def load_model(spark: SparkSession, path: str) -> Any:
    """Load a model written by ``save_model``. Only MLlib classes and ``saveable`` classes can be instantiated."""

    def decode(value: Any) -> Any:
        match value:
            case list():
                return [decode(item) for item in value]
            case {"dict": items}:
                return {key: decode(item) for key, item in items.items()}
            case {"array": items}:
                return np.array(items)
            case {"table": subdir}:
                return spark.read.parquet(storage.join(path, subdir))
            case {"mllib": class_name, "folder": subdir}:
                return _resolve_class(class_name).load(storage.join(path, subdir))
            case {"object": class_name, "fields": state}:
                return _resolve_class(class_name)(
                    **{key: decode(item) for key, item in state.items()}
                )
        return value

    return decode(storage.read_json(spark, storage.join(path, _MANIFEST_FILE))["model"])


def load_model_notes(spark: SparkSession, path: str) -> dict[str, Any]:
    return storage.read_json(spark, storage.join(path, _MANIFEST_FILE))["notes"]


def _resolve_class(qualified_name: str) -> type:
    module, class_name = qualified_name.split(":")
    if module.startswith("pyspark.ml."):
        return getattr(importlib.import_module(module), class_name)
    if module.startswith("tablemill."):
        importlib.import_module(module)
    if qualified_name not in _SAVEABLE_CLASSES:
        raise TypeError(
            f"{qualified_name} is not marked @saveable; import its module before loading"
        )
    return _SAVEABLE_CLASSES[qualified_name]
