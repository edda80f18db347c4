"""Run a predefined corpus query on a data folder and write the result as Parquet."""

import argparse
import inspect
from collections.abc import Sequence

from unspent.llm import queries
from unspent.session import build_session


def main(argv: Sequence[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="python -m unspent.llm", description=__doc__)
    subparsers = parser.add_subparsers(required=True, metavar="query")
    for name, query in inspect.getmembers(queries, inspect.isfunction):
        if query.__module__ == queries.__name__:
            subparser = subparsers.add_parser(
                name, help=query.__doc__, description=query.__doc__
            )
            subparser.add_argument(
                "data_dir",
                help="folder with the input tables, each called <table>.parquet",
            )
            subparser.add_argument("output_dir", help="new folder for the result")
            subparser.set_defaults(query=query)
    args = parser.parse_args(argv)
    args.query(build_session(), args.data_dir).write.parquet(args.output_dir)


if __name__ == "__main__":
    main()
