from pathlib import Path
from types import SimpleNamespace

import pytest

from farehouse.operators.keys import KeySet
from farehouse.sources.files import ConcurrentWriteError, Journal
from farehouse.sources.scratch import IterationScratch, materialize, new_scratch_path
from farehouse.sources.table import MissingTableError
from farehouse.sources.warehouse import RunInProgressError, Warehouse
from tests.support.compare import rows


@pytest.fixture
def table(warehouse):
    """Return a factory that reopens the same table, simulating a job restart."""
    return lambda: warehouse.table("marts", "example")


@pytest.fixture
def frame(spark):
    return lambda *records: spark.createDataFrame(records, "id LONG, value STRING")


def test_replace_overwrites_all_rows_and_preserves_reader_snapshots(table, frame):
    table().replace(frame((1, "old"), (2, "old")))
    snapshot_df = table().read()
    table().replace(frame((3, "new")))
    assert rows(table().read()) == [(3, "new")]
    assert rows(snapshot_df) == [(1, "old"), (2, "old")]


@pytest.mark.parametrize("change", ["replace", "append", "merge"])
def test_failed_write_is_not_visible_to_readers(spark, table, frame, change):
    value_expr = "IF(id = 39, raise_error('lost'), 'x') AS value"
    failing_df = spark.range(0, 40, 1, 4).selectExpr("id", value_expr)

    def assert_write_fails():
        with pytest.raises(Exception, match="lost"):
            getattr(table(), change)(
                failing_df, *([["id"]] if change == "merge" else []), {"step": 2}
            )

    assert_write_fails()
    with pytest.raises(MissingTableError):
        table().read()
    table().replace(frame((1, "kept")), {"step": 1})
    assert_write_fails()
    assert (rows(table().read()), table().notes) == ([(1, "kept")], {"step": 1})


def test_merge_updates_inserts_and_deletes(table, frame):
    table().merge(frame((None, "a"), (1, "a"), (2, "a"), (3, "a")), ["id"])
    table().merge(frame((None, "b"), (2, "b"), (4, "b")), ["id"])
    table().merge(frame((4, "c")), ["id"], scope=frame((3, None), (4, None), (9, None)))
    assert rows(table().read()) == [(None, "b"), (1, "a"), (2, "b"), (4, "c")]


@pytest.mark.parametrize("files", [1, 40])
def test_merge_writes_only_upserted_rows(spark, table, frame, files):
    table().replace(
        spark.range(0, 400, 1, files).selectExpr("nullif(id, 0) AS id", "'a' AS value")
    )
    paths_before = table().paths
    table().merge(frame((None, "b"), (395, "b"), (1000, "b")), ["id"])
    *existing_paths, new_path = table().paths
    assert (existing_paths, spark.read.parquet(new_path).count()) == (paths_before, 3)
    assert rows(table().read().groupBy("value").count()) == [("a", 398), ("b", 3)]
    keys_df = frame((None, None), (394, None), (395, None), (999, None)).select("id")
    assert rows(table().matching(keys_df)) == [(None, "b"), (394, "a"), (395, "b")]


def test_late_and_outlier_keys_do_not_widen_scan_ranges(spark):
    keys = [-(2**63), 5, 400_000, *range(999_000, 999_500), 2**63 - 1]
    key_set = KeySet(spark.createDataFrame([(key,) for key in keys], "id LONG"))
    in_range_df = (
        spark.range(1_000_000).union(key_set.rows).filter(key_set.nearby()).distinct()
    )
    assert rows(in_range_df) == [(key,) for key in keys]


def test_compaction_rewrites_merges_as_plain_parquet(spark, table, frame):
    table().merge(frame((1, "a"), (1, "b"), (2, "a"), (3, "a")), ["id"])
    table().merge(frame((1, "c"), (1, "d")), ["id"], scope=frame((2, None)))
    with pytest.raises(ValueError, match="compacted"):
        table().append(frame((2, "hidden")))
    table().compact()
    (compacted_path,) = table().paths
    assert rows(spark.read.parquet(compacted_path)) == [(1, "c"), (1, "d"), (3, "a")]


def test_replace_discards_previous_metadata(table, frame):
    table().replace(frame((1, "a")), {"build": 1})
    table().replace(frame((1, "b")), {"run": 2})
    assert table().notes == {"run": 2}


def test_iteration_scratch_retains_only_latest_iteration(spark):
    checkpoint_dir = Path(spark.conf.get("spark.checkpoint.dir"))
    scratch = IterationScratch()
    files_before = set(checkpoint_dir.rglob("*.parquet"))
    df = spark.range(0, 1, 1, 1)
    for _ in range(3):
        df = scratch.store(df.selectExpr("id + 1 AS id"))
    assert (rows(df), len(set(checkpoint_dir.rglob("*.parquet")) - files_before)) == (
        [(3,)],
        1,
    )


def test_compaction_preserves_rows_and_metadata(table, frame):
    for i in range(3):
        table().append(frame((i, "a"), (i, "b")), {"last": i})
    rows_before = rows(table().read())
    table().compact("id")
    assert (rows(table().read()), table().notes) == (rows_before, {"last": 2})
    assert len(table().read().inputFiles()) == 1


def test_compaction_includes_companion_tables(table, frame):
    for i in range(3):
        parent_table = table()
        parent_table.companion("state").append(frame((i, "state")))
        parent_table.companion("never written")
        parent_table.append(frame((i, "result")))
    table().compact()
    state_df = table().companion("state").read()
    assert (rows(state_df, "id"), len(state_df.inputFiles())) == ([(0,), (1,), (2,)], 1)


def test_unused_paths_cover_exactly_the_unreferenced_files(spark, table, frame):
    def list_parquet_files(*paths):
        all_files = Path(table().location).rglob("*.parquet")
        return {file for file in all_files if any(map(file.is_relative_to, paths))}

    parent_table = table()
    parent_table.companion("state").replace(frame((1, "old")))
    parent_table.companion("state").replace(frame((1, "new")))
    parent_table.replace(spark.range(0, 400, 1, 40).selectExpr("id", "'a' AS value"))
    parent_table.merge(frame((5, "b")), ["id"])
    parent_table.write_files(frame((6, "never published")))

    used_files = list_parquet_files(*table().paths, *table().companion("state").paths)
    assert (
        list_parquet_files(*table().unused_paths())
        == list_parquet_files(table().location) - used_files
        != set()
    )


def test_missing_key_matches_no_rows_in_multi_file_table(spark, table, frame):
    table().replace(spark.range(0, 400, 1, 40).selectExpr("id", "'a' AS value"))
    paths_before = table().paths
    assert rows(table().matching(frame((999, None)).select("id"))) == []
    table().merge(frame((999, "b")), ["id"])
    assert (table().paths[:-1], table().read().count()) == (paths_before, 401)


def test_second_concurrent_writer_fails(table, frame):
    first_writer, second_writer = table(), table()
    first_writer.replace(frame((1, "first")))
    with pytest.raises(ConcurrentWriteError):
        second_writer.replace(frame((1, "second")))
    assert rows(table().read()) == [(1, "first")]


def test_companion_table_commits_atomically_with_parent(table, frame):
    table().companion("state").append(frame((1, "of a run that stopped")))
    parent_table = table()
    parent_table.companion("state").append(frame((2, "of a run that finished")))
    assert not table().companion("state").exists
    parent_table.replace(frame((0, "result")))
    table().replace(frame((0, "later result")))
    assert rows(table().companion("state").read(), "id") == [(2,)]


def test_journal_returns_latest_entry(spark, tmp_path):
    for i in range(20):
        journal = Journal(spark, str(tmp_path))
        assert journal.last() == ({"number": i} if i else {})
        journal.add({"number": i + 1})


def test_layers_resolve_to_trimmed_or_default_schema(spark):
    custom_warehouse = Warehouse(
        spark, "root", {"staging": " clean ", "marts": None}, default_schema="rest"
    )
    schemas = [
        custom_warehouse.schema_of(layer) for layer in ("staging", "marts", "raw")
    ]
    assert schemas == ["clean", "rest", "rest"]
    assert Warehouse(spark, "root").schema_of("marts") == "marts"


def test_run_lock_is_exclusive_and_released_on_error(warehouse):
    with pytest.raises(ZeroDivisionError), warehouse.exclusive_run("first"):
        with pytest.raises(RunInProgressError, match="first"), warehouse.exclusive_run(
            "second"
        ):
            pass
        raise ZeroDivisionError
    with warehouse.exclusive_run("third") as run_no:
        assert run_no == 2


def test_stale_run_lock_can_be_released(spark, warehouse):
    Journal(spark, f"{warehouse.root}/_runs").add(
        {"run_no": 1, "job": "killed", "active": True}
    )
    warehouse.release()
    with warehouse.exclusive_run("next") as run_no:
        assert run_no == 2


def test_scratch_files_are_written_to_shared_checkpoint_dir(spark):
    (file,) = materialize(spark.range(0, 3, 1, 1)).inputFiles()
    assert Path(file.removeprefix("file://")).is_relative_to(
        spark.conf.get("spark.checkpoint.dir")
    )


def test_scratch_path_requires_checkpoint_dir_on_cluster():
    spark_context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(ValueError, match="spark.checkpoint.dir"):
        new_scratch_path(SimpleNamespace(conf={}, sparkContext=spark_context))
