"""A full build that can be resumed after an interruption."""

from collections.abc import Callable, Mapping
from contextlib import suppress

from pyspark.sql import DataFrame, SparkSession

from farehouse.models.registry import INPUTS, MODELS, Source, get_stored_table
from farehouse.operators.concurrency import map_concurrently
from farehouse.operators.joins import union_all
from farehouse.plans.refresh import BUILD_ORDER, measure, next_version
from farehouse.sources.table import Table
from farehouse.sources.warehouse import Destination, Warehouse, open_warehouse


class BuildStoppedError(RuntimeError):
    """Raised when a build is asked to stop before all its tables are complete."""


def attempt_build(
    warehouse: Warehouse,
    raw_source: Source,
    build_id: str,
    should_stop: Callable[[str], bool] = lambda table_name: False,
) -> dict[str, Table]:
    """Build the tables that earlier attempts at ``build_id`` did not finish and return all tables.

    Each table's build metadata is committed atomically with its data, so the remaining work can
    be determined from storage however the last attempt ended. A killed attempt's lock is taken
    over. A table since overwritten by another job is rebuilt, along with its downstream tables.
    ``should_stop`` is called after each table's files are written, before they are published.
    """
    steps = [names for layer in BUILD_ORDER.values() for names in layer]
    tables = {
        name: get_stored_table(warehouse, name) for names in steps for name in names
    }
    build_metadata = {
        name: table.notes
        for name, table in tables.items()
        if _get_build_id(table) == build_id
    }
    attempt = 1 + max(
        (metadata["attempt"] for metadata in build_metadata.values()), default=0
    )
    up_to_date = _find_up_to_date_tables(build_metadata)

    def build_table(name: str) -> None:
        df = MODELS[name].storable(next_version(warehouse, name, raw_source))
        files = tables[name].write_files(df)
        if should_stop(name):
            raise BuildStoppedError(f"stopped while writing {name}")
        metadata = {
            **MODELS[name].notes,
            "run_no": run_no,
            "build_id": build_id,
            "attempt": attempt,
        }
        tables[name].publish(files, df.schema, metadata)

    with warehouse.exclusive_run(f"build {build_id}", take_over=True) as run_no:
        for names in steps:
            map_concurrently(
                warehouse.spark,
                build_table,
                [name for name in names if name not in up_to_date],
            )
    return tables


def elt_resume_after_stop(
    spark: SparkSession,
    source: Source,
    warehouse: Destination = None,
    build_id: str = "recovery-drill",
    stop_during: str | None = "int_trips_enriched",
) -> DataFrame:
    """Resume an interrupted build and report which attempt built each table.

    As a recovery drill, a first attempt is interrupted while writing the table ``stop_during``.
    Pass None to skip the drill and just start or resume the build ``build_id``. Completed tables
    are not rebuilt, and the partial write is never visible to readers.
    """
    warehouse = open_warehouse(spark, warehouse)
    if stop_during:
        with suppress(BuildStoppedError):
            attempt_build(warehouse, source, build_id, lambda name: name == stop_during)
    return union_all(
        measure(table, table_name=name, built_in_attempt=table.notes["attempt"])
        for name, table in attempt_build(warehouse, source, build_id).items()
    )


def _get_build_id(table: Table) -> str | None:
    return table.notes.get("build_id")


def _find_up_to_date_tables(build_metadata: Mapping[str, Mapping]) -> set[str]:
    """Return the names of the tables whose upstream inputs are unchanged since they were built.

    ``build_metadata`` maps table names to their metadata and must be in build order.
    """
    valid_run_nos = {name: 0 for name in INPUTS}
    for name, metadata in build_metadata.items():
        if all(
            dep in valid_run_nos and valid_run_nos[dep] <= metadata["run_no"]
            for dep in MODELS[name].inputs
        ):
            valid_run_nos[name] = metadata["run_no"]
    return set(valid_run_nos)
