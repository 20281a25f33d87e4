"""High-water mark tracking. Watermarks are stored with the table, so a restarted job can resume.

Watermarks are sync times. The loader is expected to deliver each sync in full and in order.
"""

from collections.abc import Mapping
from dataclasses import dataclass
from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from farehouse.functions.times import timestamp
from farehouse.operators.joins import union_all
from farehouse.sources.raw import is_visible_at
from farehouse.sources.table import Table


@dataclass(frozen=True)
class IncrementalRun:
    """The newly synced rows of each input, and the metadata to commit once they are merged."""

    number: int
    new_rows: Mapping[str, DataFrame]
    notes: Mapping


def plan_next_run(
    target: Table, cutoff: datetime | None, **inputs: DataFrame
) -> IncrementalRun | None:
    """Plan the run that brings ``target`` up to ``cutoff``, or return None if it is up to date."""
    watermarks = target.notes.get("synced_through", {})
    new_rows = {name: df.filter(is_visible_at(cutoff)) for name, df in inputs.items()}
    for name, watermark in watermarks.items():
        new_rows[name] = new_rows[name].filter(
            F.col("synced_at") > timestamp(watermark)
        )
    new_watermarks = _get_latest_sync_times(new_rows)

    # A later cutoff counts as a new run even without new rows, which keeps run numbers stable.
    previous_cutoff = datetime.fromisoformat(target.notes.get("cut", str(datetime.min)))
    current_cutoff = max(
        [previous_cutoff, cutoff or previous_cutoff, *new_watermarks.values()]
    )
    if target.exists and not new_watermarks and current_cutoff == previous_cutoff:
        return None
    run_number = target.notes.get("run_no", 0) + 1
    watermarks = {
        **watermarks,
        **{name: str(watermark) for name, watermark in new_watermarks.items()},
    }
    return IncrementalRun(
        run_number,
        new_rows,
        {
            "run_no": run_number,
            "cut": str(current_cutoff),
            "synced_through": watermarks,
        },
    )


def merge_changed_rows(
    target: Table, updates: DataFrame, keys: DataFrame, run: IncrementalRun
) -> None:
    """Commit a run by upserting only the new or changed rows among the ``updates`` for ``keys``.

    Upserted rows have ``last_changed_run`` set to the run number, so downstream consumers can
    also read the table incrementally.
    """
    if target.exists:
        row_struct = F.struct(*updates.columns)
        existing = target.matching(keys).select(
            *keys.columns, row_struct.alias("_stored")
        )
        joined = updates.join(existing, keys.columns, "left")
        updates = joined.filter(~row_struct.eqNullSafe(F.col("_stored"))).drop(
            "_stored"
        )
    target.merge(
        updates.withColumn("last_changed_run", F.lit(run.number)),
        keys.columns,
        run.notes,
    )


def _get_latest_sync_times(inputs: Mapping[str, DataFrame]) -> dict[str, datetime]:
    """Return the latest ``synced_at`` of each non-empty input."""
    sync_times = union_all(
        df.select(F.lit(name).alias("input"), "synced_at")
        for name, df in inputs.items()
    )
    return dict(sync_times.groupBy("input").agg(F.max("synced_at")).collect())
