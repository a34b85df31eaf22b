"""Versioned persistence for fitted models."""

import uuid
from collections.abc import Mapping
from dataclasses import dataclass
from typing import Generic, TypeVar

from pyspark.ml import Model
from pyspark.sql import DataFrame, SparkSession

from unspent.functions.columns import add_columns
from unspent.sources.files import VersionLog, create_scratch_folder

Fitted = TypeVar("Fitted", bound=Model)


@dataclass(frozen=True)
class PriorModel:
    """Fallback model defined by a fixed SQL expression, used when there is no training data."""

    prediction: str

    def transform(self, df: DataFrame) -> DataFrame:
        """Add the ``prediction`` column."""
        return add_columns(df, prediction=self.prediction)


class ModelStore(Generic[Fitted]):
    """Stores each version of a model with its training ``settings``. A version is visible only once fully saved."""

    def __init__(
        self,
        spark: SparkSession,
        kind: type[Fitted],
        name: str,
        folder: str | None = None,
    ) -> None:
        self.spark = spark
        self.kind = kind
        self.path = f"{folder or create_scratch_folder(spark, 'model')}/{name}"
        self._notes = VersionLog(spark, self.path)

    def save(self, model: Fitted | PriorModel, settings: Mapping[str, str]) -> None:
        """Save ``model`` as the latest version. Earlier versions are retained."""
        if isinstance(model, PriorModel):
            metadata = {"prior": model.prediction}
        else:
            metadata = {"folder": f"fit-{uuid.uuid4().hex}"}
            model.write().session(self.spark).save(f"{self.path}/{metadata['folder']}")
        self._notes.add(
            self._notes.count() + 1, {**metadata, "settings": dict(settings)}
        )

    def load(self, settings: Mapping[str, str]) -> Fitted | PriorModel:
        """Load the latest version, which must have been trained with these ``settings``."""
        metadata = self._notes.latest()
        if metadata is None or metadata["settings"] != settings:
            raise LookupError(
                f"the latest fit in {self.path} was not made with {dict(settings)}"
            )
        if "prior" in metadata:
            return PriorModel(metadata["prior"])
        return (
            self.kind.read()
            .session(self.spark)
            .load(f"{self.path}/{metadata['folder']}")
        )
