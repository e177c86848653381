"""Save and load a fitted quality or language model as a single file on any file system Spark supports."""

import io
from dataclasses import asdict
from typing import Any, TypeVar

import numpy as np
from pyspark.sql import SparkSession

from pulseframe.sources.files import read_bytes, write_bytes

Model = TypeVar("Model")


def save_model(spark: SparkSession, model: Any, path: str) -> None:
    """Write the model's fields to a NumPy archive, overwriting any existing file."""
    buffer = io.BytesIO()
    np.savez_compressed(buffer, **asdict(model))
    write_bytes(spark, path, buffer.getvalue())


def load_model(spark: SparkSession, model_class: type[Model], path: str) -> Model:
    """Load a ``model_class`` instance from a file written by :func:`save_model`."""
    with np.load(io.BytesIO(read_bytes(spark, path))) as archive:
        return model_class(**{name: value[()] for name, value in archive.items()})
