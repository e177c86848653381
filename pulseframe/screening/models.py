"""Risk models and their persistence in the ``saved_models`` table or in model directories."""

from __future__ import annotations

import posixpath
from collections.abc import Iterator, Mapping
from dataclasses import asdict, dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pulseframe.operators.logistic import LogisticModel, Penalty
from pulseframe.operators.reshape import with_computed_columns
from pulseframe.operators.scaling import Scaling
from pulseframe.schema import ALL_FEATURES, INPUTS
from pulseframe.screening.features import Encoding, has_indexes, with_serving_features
from pulseframe.sources import files
from pulseframe.sources.ml_pipelines import read_pipeline
from pulseframe.sources.tables import is_table, read_as

MODEL_FILE = "model.json"
MANIFEST_FILE = "feature_names.json"


@dataclass(frozen=True)
class RiskModel:
    """A classifier and the feature encoding it was trained with. Uses the fixed bins if there is no encoding."""

    classifier: LogisticModel
    encoding: Encoding | None = None

    def __post_init__(self) -> None:
        if unknown_features := set(self.classifier.features) - set(ALL_FEATURES):
            raise ValueError(
                f"The model asks for unknown features: {sorted(unknown_features)}"
            )

    def with_probability(
        self, inputs: DataFrame, name: str = "has_disease"
    ) -> DataFrame:
        """Add the disease probability (null for unseen categories), leaving the input columns unchanged."""
        encode = self.encoding.apply if self.encoding else with_serving_features
        features_df = encode(
            inputs.selectExpr(
                *(f"{column} AS given_{column}" for column in inputs.columns), *INPUTS
            )
        )
        probability = F.when(
            has_indexes(self.classifier.features), self.classifier.probability()
        )
        scored_df = with_computed_columns(features_df, **{name: probability})
        return scored_df.selectExpr(
            *(f"given_{column} AS {column}" for column in inputs.columns), name
        )

    def to_document(self) -> dict:
        """Serialize the model to a dict using the ``saved_models`` column names."""
        classifier = self.classifier
        return {
            **classifier.penalty._asdict(),
            **asdict(classifier.scaling),
            "coefficients": classifier.coefficients,
            "intercept": classifier.intercept,
            "encoding": self.encoding and self.encoding.to_document(),
        }

    @classmethod
    def from_document(cls, document: Mapping) -> RiskModel:
        """Deserialize a model from the output of :meth:`to_document` or a ``saved_models`` row."""
        classifier = LogisticModel(
            Scaling(
                tuple(document["features"]),
                tuple(document["means"]),
                tuple(document["stds"]),
            ),
            tuple(document["coefficients"]),
            document["intercept"],
            Penalty(document["reg_param"], document["elastic_net"]),
        )
        encoding = document.get("encoding")
        return cls(classifier, encoding and Encoding.from_document(encoding))


def save_model(spark: SparkSession, model: RiskModel, model_dir: str) -> None:
    """Write a self-contained model and its ordered feature manifest, overwriting any existing ones."""
    files.write_json(spark, f"{model_dir}/{MODEL_FILE}", model.to_document())
    files.write_json(
        spark, f"{model_dir}/{MANIFEST_FILE}", {"features": model.classifier.features}
    )


def import_model(
    spark: SparkSession, pipeline_path: str, manifest_path: str
) -> RiskModel:
    """Import a Spark ML pipeline using the feature order in its JSON manifest. The model is served with fixed bins."""
    if not files.exists(spark, manifest_path):
        raise FileNotFoundError(
            f"The model in {pipeline_path} needs a manifest of its features at {manifest_path}"
        )
    return RiskModel(
        read_pipeline(pipeline_path, files.read_json(spark, manifest_path)["features"])
    )


def load_model(spark: SparkSession, path: str) -> RiskModel:
    """Load a model from a directory written by :func:`save_model`, or the latest one from a ``saved_models`` table.

    ``path`` may also be a Spark ML pipeline with ``feature_names.json`` in its parent directory.
    """
    if files.exists(spark, f"{path}/stages"):
        return import_model(
            spark,
            path,
            posixpath.join(posixpath.dirname(path.rstrip("/")), MANIFEST_FILE),
        )
    if not is_table(path):
        return RiskModel.from_document(files.read_json(spark, f"{path}/{MODEL_FILE}"))
    latest_models = load_latest_models(read_as(spark, path, "saved_models"), 1)
    if not latest_models:
        raise ValueError(f"There is no model in {path}")
    return latest_models.popitem()[1]


def load_latest_models(saved_models_df: DataFrame, limit: int) -> dict[int, RiskModel]:
    """Load up to ``limit`` of the latest models, keyed by ``model_id`` in descending order."""
    rows = saved_models_df.drop("saved_at").orderBy(F.desc("model_id")).take(limit)
    return {row.model_id: RiskModel.from_document(row.asDict()) for row in rows}


def iter_model_pages(
    saved_models_df: DataFrame, page_size: int
) -> Iterator[dict[int, RiskModel]]:
    """Yield all models in pages of up to ``page_size``, latest first."""
    page = load_latest_models(saved_models_df, page_size)
    while page:
        yield page
        remaining_df = saved_models_df.where(F.col("model_id") < min(page))
        page = (
            load_latest_models(remaining_df, page_size)
            if len(page) == page_size
            else {}
        )
