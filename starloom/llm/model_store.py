"""Save and load trained models as JSON, so they can be reused on later batches without retraining.

Supports the language, compression, URL and attention models. Files contain only data, so unlike pickles
they can't execute code when loaded. File size depends on the model's settings, not on the corpus.
"""

from base64 import b64decode, b64encode
from typing import Any, TypeVar, get_type_hints

import numpy as np
from pyspark.sql import SparkSession

from starloom.storage.files import read_json, write_json

Model = TypeVar("Model")


def save_model(spark: SparkSession, model: object, path: str) -> None:
    """Write a model to a new file on any file system that Spark can write to. Fails if the file already exists."""
    write_json(spark, path, {"kind": type(model).__name__, "model": _serialize(model)})


def load_model(spark: SparkSession, model_class: type[Model], path: str) -> Model:
    """Load the model at ``path``, which must be of type ``model_class``. Its scores match the original's exactly."""
    payload = read_json(spark, path)
    if payload is None:
        raise FileNotFoundError(path)
    if payload["kind"] != model_class.__name__:
        raise ValueError(
            f"{path} holds a {payload['kind']}, not a {model_class.__name__}"
        )
    return _deserialize(model_class, payload["model"])


def _fields(value_type: Any) -> dict[str, Any]:
    """Return the field types of a dataclass or named tuple, or an empty dict for a plain type."""
    return get_type_hints(value_type) if isinstance(value_type, type) else {}


def _serialize(value: Any) -> Any:
    if isinstance(value, np.ndarray):
        return {
            "dtype": value.dtype.str,
            "shape": value.shape,
            "data": _serialize(value.tobytes()),
        }
    if isinstance(value, bytes):
        return b64encode(value).decode()
    if fields := _fields(type(value)):
        return {name: _serialize(getattr(value, name)) for name in fields}
    return value


def _deserialize(value_type: Any, payload: Any) -> Any:
    if value_type is np.ndarray:
        return np.frombuffer(b64decode(payload["data"]), payload["dtype"]).reshape(
            payload["shape"]
        )
    if value_type is bytes:
        return b64decode(payload)
    if fields := _fields(value_type):
        return value_type(
            **{
                name: _deserialize(field_type, payload[name])
                for name, field_type in fields.items()
            }
        )
    return payload
