"""Model storage: the scorer's model folder and the catalogue of previous versions.

A model folder contains `model.json`, which holds the ordered features, weights and intercept, the name of
a subfolder with an MLlib pipeline, or both. That file is written last and replaced atomically, so a failed
save leaves the previous model active.
"""

import json
import uuid
from dataclasses import asdict

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import desc, unix_micros

from isotherm.ml.mllib import pipeline_to_model
from isotherm.model import WEIGHT_COLUMNS, LinearModel, Model, ModelVersion
from isotherm.runtime import files
from isotherm.schema import FEATURES

# The catalogue has one row per training run. Jobs that use every version hold them all in memory.
MAX_VERSIONS = 100_000


def save_model(
    spark: SparkSession,
    model: LinearModel | None,
    path: str,
    *,
    n_rows: int | None = None,
    pipeline: PipelineModel | None = None,
) -> None:
    """Save the model as the one `load_model` returns. Its MLlib pipeline, if given, is saved in a new subfolder.

    For a model without linear weights, pass `pipeline` and set `model` to None.
    """
    metadata = {**(asdict(model) if model else {}), "n_rows": n_rows}
    if pipeline is not None:
        metadata["pipeline"] = f"mllib-{uuid.uuid4().hex}"
        pipeline.save(f"{path}/{metadata['pipeline']}")
    files.write_text(spark, f"{path}/model.json", json.dumps(metadata, indent=2))


def has_model(spark: SparkSession, path: str) -> bool:
    return files.exists(spark, f"{path}/model.json")


def _read_model_metadata(spark: SparkSession, path: str) -> dict:
    return (
        json.loads(files.read_text(spark, f"{path}/model.json"))
        if has_model(spark, path)
        else {}
    )


def get_training_row_count(spark: SparkSession, path: str) -> int | None:
    """Return the number of rows the saved model was trained on, if recorded."""
    return _read_model_metadata(spark, path).get("n_rows")


def load_model(spark: SparkSession, path: str) -> Model:
    """Load a model folder, or any pipeline that another program saved with MLlib."""
    metadata = _read_model_metadata(spark, path)
    if "weights" in metadata:
        return LinearModel(
            tuple(metadata["features"]),
            tuple(metadata["weights"]),
            metadata["intercept"],
        )
    if metadata:
        return pipeline_to_model(load_pipeline(spark, path))
    if files.exists(spark, f"{path}/stages"):
        return pipeline_to_model(PipelineModel.load(path))
    raise FileNotFoundError(f"there is no saved model in {path}")


def load_pipeline(spark: SparkSession, path: str) -> PipelineModel:
    """Load the MLlib pipeline saved by the training job."""
    metadata = _read_model_metadata(spark, path)
    if "pipeline" not in metadata:
        raise FileNotFoundError(f"there is no saved MLlib pipeline in {path}")
    return PipelineModel.load(f"{path}/{metadata['pipeline']}")


def _collect_versions(catalogue_df: DataFrame) -> list[ModelVersion]:
    rows = catalogue_df.select(
        "model_id", unix_micros("saved_at"), "intercept", *WEIGHT_COLUMNS
    ).collect()
    return [
        ModelVersion(
            model_id, saved_micros, LinearModel(FEATURES, tuple(weights), intercept)
        )
        for model_id, saved_micros, intercept, *weights in rows
    ]


def list_versions(
    catalogue_df: DataFrame, max_versions: int = MAX_VERSIONS
) -> list[ModelVersion]:
    """Return all versions by ascending id. Raise ValueError above `max_versions` to protect driver memory."""
    versions = _collect_versions(
        catalogue_df.orderBy("model_id").limit(max_versions + 1)
    )
    if len(versions) > max_versions:
        raise ValueError(
            f"the model catalogue has more than {max_versions} versions; raise max_versions"
        )
    return versions


def _get_first_version(sorted_df: DataFrame) -> ModelVersion:
    versions = _collect_versions(sorted_df.limit(1))
    if not versions:
        raise LookupError("the model catalogue is empty")
    return versions[0]


def get_current_version(catalogue_df: DataFrame) -> ModelVersion:
    """Return the version with the highest id. Raise LookupError if the catalogue is empty."""
    return _get_first_version(catalogue_df.orderBy(desc("model_id")))


def get_oldest_version(catalogue_df: DataFrame) -> ModelVersion:
    return _get_first_version(catalogue_df.orderBy("model_id"))
