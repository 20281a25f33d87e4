"""Model registry: each table's layer and dependencies, and how jobs access it."""

from collections.abc import Callable, Mapping
from dataclasses import dataclass, field
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from farehouse.models import descriptions, intermediate, marts
from farehouse.models.staging import stage
from farehouse.operators.concurrency import map_concurrently
from farehouse.operators.keys import cluster_by_range
from farehouse.operators.skew import HotKeys, hot_keys
from farehouse.sources.raw import LANDING, RAW_TABLES, RawTable
from farehouse.sources.scratch import materialize
from farehouse.sources.table import Table
from farehouse.sources.warehouse import Warehouse

# A job's input: either a directory of raw tables, from which models are derived on demand,
# or a built warehouse, whose stored tables are read directly.
Source = str | Warehouse


@dataclass(frozen=True)
class Model:
    """A table produced by applying ``build`` to the upstream tables named in ``inputs``."""

    name: str
    layer: str
    build: Callable[..., DataFrame]
    inputs: tuple[str, ...]
    labels: Mapping = field(default_factory=dict)
    order: tuple[str, ...] = ()

    @property
    def notes(self) -> dict:
        """Metadata stored with the table: its labels and description."""
        return {
            **self.labels,
            "description": descriptions.TABLE_DESCRIPTIONS[self.name],
        }

    @property
    def raw_sources(self) -> set[str]:
        """Names of the raw tables the model depends on, directly or transitively."""
        sources = (
            MODELS[name].raw_sources if name in MODELS else {name}
            for name in self.inputs
        )
        return set().union(*sources)

    def described(self, df: DataFrame, *extra_columns: str) -> DataFrame:
        """Attach descriptions as column comments, passing ``extra_columns`` through unchanged."""
        comments = descriptions.COLUMN_DESCRIPTIONS[self.name]
        model_columns = [name for name in df.columns if name not in extra_columns]
        return df.select(
            *(
                F.col(name).alias(name, metadata={"comment": comments[name]})
                for name in model_columns
            ),
            *extra_columns
        )

    def storable(self, df: DataFrame) -> DataFrame:
        """Add column comments and cluster by ``order`` to enable file skipping."""
        return cluster_by_range(self.described(df), *self.order)


def _define_staging_model(table: RawTable) -> Model:
    return Model(
        table.staged_name, "staging", partial(stage, table=table), (table.name,)
    )


def _define_intermediate_model(
    name: str, build: Callable[..., DataFrame], *inputs: str
) -> Model:
    return Model(name, "intermediate", build, inputs)


def _define_mart_model(
    name: str, mart: marts.Mart, *inputs: str, build: Callable | None = None
) -> Model:
    return Model(name, "marts", build or mart.select, inputs, mart.notes, mart.order)


_DEFINITIONS = (
    *map(_define_staging_model, RAW_TABLES),
    _define_intermediate_model("int_trips", intermediate.trip_measures, "stg_trips"),
    _define_intermediate_model(
        "int_payments", intermediate.payment_totals, "stg_payments"
    ),
    _define_intermediate_model(
        "int_trips_enriched", intermediate.enrich_trips, "int_trips", "int_payments"
    ),
    _define_intermediate_model(
        "int_driver_metrics",
        intermediate.driver_metrics,
        "stg_drivers",
        "int_trips_enriched",
    ),
    _define_intermediate_model(
        "int_rider_metrics", intermediate.rider_metrics, "stg_riders", "stg_trips"
    ),
    _define_mart_model("facts_trips", marts.FACTS_TRIPS, "int_trips_enriched"),
    _define_mart_model("dim_drivers", marts.DIM_DRIVERS, "int_driver_metrics"),
    _define_mart_model("dim_riders", marts.DIM_RIDERS, "int_rider_metrics"),
    _define_mart_model("dim_cities", marts.DIM_CITIES, "stg_cities"),
    _define_mart_model(
        "dim_vehicles",
        marts.DIM_VEHICLES,
        "stg_drivers",
        "stg_trips",
        build=marts.vehicles,
    ),
)
MODELS = {model.name: model for model in _DEFINITIONS}
STAR_SCHEMA = ("facts_trips", "dim_drivers", "dim_riders", "dim_cities")
INPUTS = {table.name: table for table in (*RAW_TABLES, LANDING)}


def get_stored_table(warehouse: Warehouse, name: str) -> Table:
    """Return the warehouse table for a model or raw table name."""
    return warehouse.table("raw" if name in INPUTS else MODELS[name].layer, name)


def store(warehouse: Warehouse, name: str, df: DataFrame, run_no: int) -> Table:
    """Overwrite a model's table, recording its owner, tags, comments and run number."""
    model = MODELS[name]
    table = get_stored_table(warehouse, name)
    table.replace(model.storable(df), {**model.notes, "run_no": run_no})
    return table


class Tables:
    """Access a source's raw tables and models by name: ``Tables(spark, source)["facts_trips"]``.

    A warehouse provides its stored tables. A directory provides its raw tables, and the models
    as lazy plans over them, so Spark can prune the columns a job does not use.
    Each DataFrame is memoized, so repeated lookups within a job return the same rows.
    """

    def __init__(self, spark: SparkSession, source: Source):
        self._spark = spark
        self._source = source
        self._opened: dict[str, DataFrame] = {}

    def __getitem__(self, name: str) -> DataFrame:
        if name not in self._opened:
            self._opened[name] = self._open(name)
        return self._opened[name]

    def derive(self, name: str) -> DataFrame:
        """Recompute a model from its inputs, even if the source has it stored."""
        model = MODELS[name]
        return model.build(*(self[input_name] for input_name in model.inputs))

    def compute_once(self, *names: str) -> None:
        """Materialize models that the job will scan repeatedly. No-op for a warehouse source."""
        if not isinstance(self._source, Warehouse):
            materialized_dfs = map_concurrently(
                self._spark, lambda name: materialize(self[name]), names
            )
            self._opened.update(zip(names, materialized_dfs))

    def compute_facts_once(self) -> None:
        """Materialize the facts so the star schema stages trips only once. No-op for a warehouse."""
        if not isinstance(self._source, Warehouse):
            self.compute_once("facts_trips")
            inputs = self["facts_trips"], self["stg_drivers"], self["stg_riders"]
            self._opened.update(marts.build_lifetime_dimensions(*inputs))

    def hot_keys(self, table: RawTable, *columns: str) -> HotKeys:
        """Detect hot keys in id columns, using the staged table if stored and the raw one otherwise."""
        name = table.staged_name if isinstance(self._source, Warehouse) else table.name
        return hot_keys(self[name], *columns)

    def _open(self, name: str) -> DataFrame:
        if isinstance(self._source, Warehouse):
            return get_stored_table(self._source, name).read()
        if name in INPUTS:
            return INPUTS[name].read(self._spark, self._source)
        return self.derive(name)
