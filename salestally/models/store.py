"""Model persistence as versioned JSON files, so that new rows can be scored without refitting."""

from __future__ import annotations

import json
from typing import Any

from pyspark.sql import SparkSession

from salestally.files import Folder
from salestally.session import resolve_output_dir


def get_model_folder(spark: SparkSession, output_dir: str | None, name: str) -> Folder:
    """Return the named model's folder under ``output_dir``, or under a new directory if none is given."""
    return Folder(spark, f"{resolve_output_dir(spark, output_dir)}/models/{name}")


def save_model(folder: Folder, parameters: dict[str, Any]) -> None:
    """Save the parameters as a new model version, keeping earlier versions."""
    versions_dir = folder / "fits"
    latest_version = max(
        (int(name.removesuffix(".json")) for name in versions_dir.names()), default=0
    )
    versions_dir.write_text(
        f"{latest_version + 1:06d}.json", json.dumps(parameters, indent=2)
    )


def load_model(folder: Folder) -> dict[str, Any]:
    """Load the parameters of the latest model version."""
    versions_dir = folder / "fits"
    filenames = versions_dir.names()
    if not filenames:
        raise FileNotFoundError(f"No model has been fitted in {folder.path}.")
    return json.loads(versions_dir.read_text(filenames[-1]))
