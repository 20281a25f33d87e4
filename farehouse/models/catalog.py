"""Mart catalog metadata and SQL view registration for warehouse tables."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from farehouse.functions.columns import make_struct
from farehouse.models.marts import build_lifetime_dimensions
from farehouse.models.registry import (
    INPUTS,
    MODELS,
    STAR_SCHEMA,
    Source,
    Tables,
    store,
    get_stored_table,
)
from farehouse.operators.concurrency import map_concurrently
from farehouse.operators.joins import union_all
from farehouse.sources.table import Table
from farehouse.sources.warehouse import Destination, Warehouse, open_warehouse


def describe_mart(name: str, mart: Table) -> DataFrame:
    """Return one row per mart column with its description and null count, in a single scan."""
    df = mart.read()
    column_stats = [
        make_struct(
            column_no=F.lit(position),
            description=F.lit(field.metadata["comment"]),
            null_count=F.count_if(F.isnull(field.name)),
        ).alias(field.name)
        for position, field in enumerate(df.schema, start=1)
    ]
    return (
        df.agg(F.count("*").alias("row_count"), *column_stats)
        .unpivot("row_count", None, "column_name", "column")
        .select(
            F.lit(name).alias("table_name"),
            "column_name",
            "column.column_no",
            *(
                F.lit(value).alias(key)
                for key, value in _get_mart_properties(mart).items()
            ),
            "column.description",
            "row_count",
            "column.null_count",
        )
    )


def create_session_views(warehouse: Warehouse) -> None:
    """Create a temporary view for each raw table and model that exists in the warehouse."""
    for name in (*INPUTS, *MODELS):
        table = get_stored_table(warehouse, name)
        if table.exists:
            table.read().createOrReplaceTempView(name)


def register_views(warehouse: Warehouse) -> None:
    """Register each stored model as the Spark catalog view ``<schema>.<model>`` for BI tools.

    Mart views include the owner, tags and column descriptions. Views stay pinned to this build
    until they are registered again, so a later build can be validated before it is exposed.
    Tables with merged changes are compacted first because the views read plain Parquet.
    """
    for name, model in MODELS.items():
        table = get_stored_table(warehouse, name)
        schema = warehouse.schema_of(model.layer)
        if not table.exists:
            continue
        if len(table.paths) > 1:
            table.compact(*model.order)
        (path,) = table.paths
        properties = {"layer": model.layer, **_get_mart_properties(table)}
        properties_sql = ", ".join(
            f"'farehouse.{key}' = '{value}'" for key, value in properties.items()
        )
        warehouse.spark.sql(f"CREATE SCHEMA IF NOT EXISTS `{schema}`")
        warehouse.spark.sql(
            f"CREATE OR REPLACE VIEW `{schema}`.{name} TBLPROPERTIES ({properties_sql}) "
            f"AS SELECT * FROM parquet.`{path}`"
        )


def mart_catalog(
    spark: SparkSession, source: Source, warehouse: Destination = None
) -> DataFrame:
    """Publish the star schema and list its columns with owner, tags, description and null count.

    The catalog is read back from the stored tables, so it reflects what consumers actually see.
    """
    warehouse, tables = open_warehouse(spark, warehouse), Tables(spark, source)
    with warehouse.exclusive_run("mart_catalog") as run_no:
        facts = store(
            warehouse, "facts_trips", tables.derive("facts_trips"), run_no
        ).read()
        dimensions = build_lifetime_dimensions(
            facts, tables["stg_drivers"], tables["stg_riders"]
        )
        dimensions["dim_cities"] = tables.derive("dim_cities")
        map_concurrently(
            spark,
            lambda name: store(warehouse, name, dimensions[name], run_no),
            dimensions,
        )
        return union_all(
            describe_mart(name, get_stored_table(warehouse, name))
            for name in STAR_SCHEMA
        )


def _get_mart_properties(table: Table) -> dict[str, str]:
    """Return a mart's owner and tags as strings, or an empty dict for other tables."""
    if "owner" not in table.notes:
        return {}
    return {
        "owner": table.notes["owner"],
        "tags": ",".join(sorted(table.notes["tags"])),
    }
