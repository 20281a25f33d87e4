"""Run one corpus job over a folder of Parquet tables, and write its result."""

import inspect
from argparse import ArgumentParser
from collections.abc import Sequence

from pyspark.sql import SparkSession

from farehouse.llm.queries import JOBS
from farehouse.session import build_session


def main(argv: Sequence[str] | None = None, spark: SparkSession | None = None) -> None:
    """Run the job named in ``argv``. Job parameters are exposed as command-line options."""
    parser = ArgumentParser(prog="farehouse.llm", description=__doc__)
    subparsers = parser.add_subparsers(dest="job", required=True, metavar="JOB")
    for name, job in JOBS.items():
        subparser = subparsers.add_parser(
            name, help=job.__doc__, description=job.__doc__
        )
        subparser.add_argument("--source", required=True, help="folder of the tables")
        subparser.add_argument(
            "--output", required=True, help="new folder for the result"
        )
        for parameter in list(inspect.signature(job).parameters.values())[2:]:
            subparser.add_argument(
                "--" + parameter.name.replace("_", "-"),
                type=str if parameter.default is None else type(parameter.default),
                default=parameter.default,
                help="default: %(default)s",
            )
    options = vars(parser.parse_args(argv))
    name = options.pop("job")
    output_path = options.pop("output")
    JOBS[name](spark or build_session(f"farehouse {name}"), **options).write.parquet(
        output_path
    )
