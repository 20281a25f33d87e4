"""Daily ELT pipeline: ingest, then build and test each layer, stopping at the first failure."""

import logging
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from farehouse.models.registry import Source
from farehouse.operators.joins import union_all
from farehouse.plans.ingest import ingest_new_syncs
from farehouse.plans.refresh import build_layer
from farehouse.quality.data_tests import failed_checks
from farehouse.sources.literals import create_literal_df
from farehouse.sources.warehouse import Destination, Warehouse, open_warehouse

log = logging.getLogger(__name__)

REPORT_SCHEMA = (
    "run_no INT, step_no INT, step STRING, state STRING, "
    "rows_written BIGINT, failed_checks BIGINT, violations BIGINT, detail STRING"
)


def daily_elt_run(
    spark: SparkSession, source: Source, warehouse: Destination = None
) -> DataFrame:
    """Run the daily load from the source to the marts and return a report with one row per step.

    New source rows are appended to the raw layer, then staging, intermediate and marts are
    rebuilt. Staging and intermediate are each followed by a quality gate. Any violation fails the
    gate and skips the remaining steps, so downstream layers keep their last good tables.

    The report is also appended to ``operations.run_report``, with the names of the failed
    checks. Exceptions are recorded there too and then re-raised.
    """
    warehouse = open_warehouse(spark, warehouse)
    with warehouse.exclusive_run("daily_elt_run") as run_no:
        steps = _define_steps(warehouse, source, run_no)
        step_results = [
            {"run_no": run_no, "step_no": step_no, "step": step, "state": "skipped"}
            for step_no, step in enumerate(steps, start=1)
        ]
        try:
            _run_until_failure(steps, step_results)
        finally:
            report = create_literal_df(spark, step_results, REPORT_SCHEMA)
            warehouse.table("operations", "run_report").append(report.coalesce(1))
    return report.drop("run_no", "detail")


def _define_steps(
    warehouse: Warehouse, source: Source, run_no: int
) -> dict[str, Callable[[], dict]]:
    return {
        "ingest": lambda: {"rows_written": ingest_new_syncs(warehouse, source)},
        "build_staging": lambda: _run_build_step(warehouse, "staging", run_no),
        "test_staging": lambda: _run_test_step(warehouse, "staging"),
        "build_intermediate": lambda: _run_build_step(
            warehouse, "intermediate", run_no
        ),
        "test_intermediate": lambda: _run_test_step(warehouse, "intermediate"),
        "build_marts": lambda: _run_build_step(warehouse, "marts", run_no),
    }


def _run_until_failure(
    steps: dict[str, Callable[[], dict]], step_results: list[dict]
) -> None:
    for result in step_results:
        try:
            result.update({"state": "success", **steps[result["step"]]()})
        except Exception as error:
            result.update(state="failed", detail=str(error))
            raise
        if result["state"] == "failed":
            log.error("%(step)s failed: %(detail)s", result)
            return
        log.info("%(step)s succeeded", result)


def _run_build_step(warehouse: Warehouse, layer: str, run_no: int) -> dict:
    built_tables = build_layer(warehouse, layer, warehouse, run_no)
    return {
        "rows_written": union_all(
            table.read().select() for table in built_tables.values()
        ).count()
    }


def _run_test_step(warehouse: Warehouse, layer: str) -> dict:
    failures = failed_checks(warehouse, layer)
    return {
        "state": "failed" if failures else "success",
        "failed_checks": len(failures),
        "violations": sum(failures.values()),
        "detail": ", ".join(sorted(failures)) or None,
    }
