import re
from pathlib import Path

import pytest

from farehouse.cli import main
from farehouse.jobs import JOBS
from tests.support.compare import rows
from tests.support.tables import at, trip


@pytest.fixture
def in_warehouse(warehouse):
    return ["--warehouse", warehouse.root]


def test_help_lists_every_job(capsys):
    with pytest.raises(SystemExit, match="0"):
        main(["--help"])
    assert set(JOBS) <= set(capsys.readouterr().out.split())


def test_readme_lists_every_job():
    readme = (Path(__file__).parents[1] / "README.md").read_text()
    assert [name for name in JOBS if f"| `{name}` |" not in readme] == []


def test_scheduled_catch_up_does_not_emit_alerts_early(spark, source, warehouse):
    path_args = ["--source", source(trips_raw=[trip(1)]), "--warehouse", warehouse.root]
    for options, expected_alerts in ([], 0), (["--end-of-input"], 1):
        main(["stream_unpaid_trip_alerts", *path_args, *options], spark)
        assert (
            warehouse.table("live", "unpaid_trip_alerts").read().count()
            == expected_alerts
        )


def test_old_files_are_listed_as_unused_after_compaction(
    spark, warehouse, in_warehouse, capsys
):
    table = warehouse.table("live", "numbers")
    table.append(spark.range(2))
    table.append(spark.range(2, 4))
    assert main(["compact", *in_warehouse, "live", "numbers"], spark) == 0
    assert main(["unused", *in_warehouse, "live", "numbers"], spark) == 0
    assert capsys.readouterr().out.splitlines() == sorted(table.paths)
    assert all(Path(path).exists() for path in table.paths)


@pytest.mark.parametrize(
    "arguments",
    [
        ["surge_impact"],
        ["facts_trips", "--source", "somewhere"],
        ["facts_trips", "--warehouse", "somewhere", "--schema", "gold"],
    ],
)
def test_missing_or_malformed_option_exits_with_usage_error(arguments):
    with pytest.raises(SystemExit, match="2"):
        main(arguments)
