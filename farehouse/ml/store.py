"""Versioned storage for trained models in the warehouse's ``models`` schema."""

from uuid import uuid4

from pyspark.ml import Model
from pyspark.sql import DataFrame

from farehouse.sources.files import Journal
from farehouse.sources.table import MissingTableError
from farehouse.sources.warehouse import Warehouse


class ModelStore:
    """Versioned store for one model. ``save`` commits a new model and its tables atomically."""

    def __init__(self, warehouse: Warehouse, name: str):
        self._spark = warehouse.spark
        self._location = warehouse.location_of("models", name)
        self._versions = Journal(self._spark, f"{self._location}/_versions")
        self._draft = uuid4().hex
        self._model: Model | None = None

    def write_table(self, name: str, df: DataFrame) -> DataFrame:
        """Write a table of learned values too large to embed in the model, and read it back."""
        path = f"{self._location}/{self._draft}/{name}"
        df.write.parquet(path)
        return self._spark.read.schema(df.schema).parquet(path)

    def save(self, model: Model) -> None:
        """Commit ``model`` and the tables written since the last save as the current version."""
        model.save(f"{self._location}/{self._draft}/model")
        self._versions.add({"folder": self._draft})
        self._draft, self._model = uuid4().hex, model

    def load(self, model_class: type[Model]) -> Model:
        """Return the current model, loading it with ``model_class`` if it is not cached."""
        if self._model is None:
            self._model = model_class.load(f"{self._current()}/model")
        return self._model

    def read_table(self, name: str) -> DataFrame:
        """Read a table from the current model version."""
        return self._spark.read.parquet(f"{self._current()}/{name}")

    def _current(self) -> str:
        if not self._versions.length:
            raise MissingTableError(f"no model has been trained at {self._location}")
        return f"{self._location}/{self._versions.last()['folder']}"
