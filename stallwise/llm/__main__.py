"""Apply one corpus operator to a full table in a data folder and write its report as Parquet."""

import argparse
from collections.abc import Sequence

from stallwise.llm.jobs import REPORTS
from stallwise.session import start_session


def main(argv: Sequence[str] | None = None) -> None:
    """Run the report selected on the command line. Fail if the output folder already exists."""
    parser = argparse.ArgumentParser(
        prog="python -m stallwise.llm", description=__doc__
    )
    parser.add_argument(
        "--conf",
        action="append",
        default=[],
        metavar="KEY=VALUE",
        help="a Spark setting",
    )
    subparsers = parser.add_subparsers(required=True, metavar="REPORT")
    for report in REPORTS:
        subparser = subparsers.add_parser(
            report.__name__, help=report.__doc__.partition("\n")[0].replace("%", "%%")
        )
        subparser.add_argument(
            "data", help="a folder with one <table>.parquet for each input"
        )
        subparser.add_argument("output", help="a new folder for the report")
        subparser.set_defaults(report=report)
    args = parser.parse_args(argv)
    spark = start_session(dict(setting.split("=", 1) for setting in args.conf))
    args.report(spark, args.data).write.parquet(args.output)


if __name__ == "__main__":
    main()
