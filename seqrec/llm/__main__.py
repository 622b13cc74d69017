"""Run a corpus query from the command line: ``python -m seqrec.llm --help``."""

from __future__ import annotations

import argparse
import inspect
from collections.abc import Sequence

from seqrec.llm import queries
from seqrec.session import build_session


def main(argv: Sequence[str] | None = None) -> None:
    parser = argparse.ArgumentParser(
        prog="seqrec.llm",
        description="Training-data jobs for language models on Spark.",
    )
    subparsers = parser.add_subparsers(required=True, metavar="QUERY")
    for name, query in inspect.getmembers(queries, inspect.isfunction):
        if list(inspect.signature(query).parameters) == [
            "spark",
            "data_dir",
        ] and not name.startswith("_"):
            subparser = subparsers.add_parser(name, help=inspect.getdoc(query))
            subparser.set_defaults(query=query)
            subparser.add_argument("data_dir")
            subparser.add_argument(
                "--output",
                help="a new Parquet folder; without it the first rows are shown",
            )
    args = parser.parse_args(argv)
    result_df = args.query(build_session(), args.data_dir)
    if args.output:
        result_df.write.parquet(args.output)
    else:
        result_df.show()


if __name__ == "__main__":
    main()
