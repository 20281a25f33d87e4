"""Warehouse layout: a root directory with one directory per schema and a subdirectory per table."""

from collections.abc import Iterator, Mapping
from contextlib import contextmanager

from pyspark.sql import SparkSession

from farehouse.sources.files import ConcurrentWriteError, Journal
from farehouse.sources.scratch import new_scratch_path
from farehouse.sources.table import Table

DEFAULT_SCHEMA = "analytics"


class RunInProgressError(RuntimeError):
    """Raised when another run holds the warehouse lock."""


class Warehouse:
    """The collection of tables under ``root``.

    By default, each layer uses a schema of the same name. If ``schemas`` is provided, each layer
    uses its mapped name, trimmed, or ``default_schema`` if that name is missing or blank.
    """

    def __init__(
        self,
        spark: SparkSession,
        root: str,
        schemas: Mapping[str, str | None] | None = None,
        default_schema: str = DEFAULT_SCHEMA,
    ):
        self.spark = spark
        self.root = str(root).rstrip("/")
        self._schemas = schemas
        self._default_schema = default_schema

    def schema_of(self, layer: str) -> str:
        """Return the schema name for a layer."""
        if self._schemas is None:
            return layer
        return (self._schemas.get(layer) or "").strip() or self._default_schema

    def location_of(self, layer: str, name: str) -> str:
        """Return the storage path of a table in the given layer."""
        return f"{self.root}/{self.schema_of(layer)}/{name}"

    def table(self, layer: str, name: str) -> Table:
        """Open a table at its latest version. The table does not have to exist yet."""
        return Table(self.spark, self.location_of(layer, name))

    @contextmanager
    def exclusive_run(self, job: str, take_over: bool = False) -> Iterator[int]:
        """Lock the warehouse for one run and yield the 1-based run number.

        With ``take_over``, an active run of the same ``job`` is assumed to have been killed. If
        that run is still alive, it fails when it tries to release the lock.
        """
        run_log = self._runs()
        last_run = run_log.last()
        if last_run.get("active") and not (take_over and last_run["job"] == job):
            raise RunInProgressError(
                f"run {last_run['run_no']} ({last_run['job']}) is active in {self.root}"
            )
        run = {"run_no": last_run.get("run_no", 0) + 1, "job": job}
        try:
            run_log.add({**run, "active": True})
        except ConcurrentWriteError as exc:
            raise RunInProgressError(
                f"another run has just started in {self.root}"
            ) from exc
        try:
            yield run["run_no"]
        finally:
            run_log.add({**run, "active": False})

    def release(self) -> None:
        """Release a stale lock left by a killed run."""
        run_log = self._runs()
        last_run = run_log.last()
        if last_run.get("active"):
            run_log.add({**last_run, "active": False})

    def _runs(self) -> Journal:
        return Journal(self.spark, f"{self.root}/_runs")


# A job's output location: a warehouse, its root path, or None for a temporary warehouse.
Destination = Warehouse | str | None


def open_warehouse(spark: SparkSession, destination: Destination) -> Warehouse:
    """Resolve ``destination`` to a warehouse, defaulting to an empty one in scratch space."""
    if isinstance(destination, Warehouse):
        return destination
    return Warehouse(spark, destination or new_scratch_path(spark))
