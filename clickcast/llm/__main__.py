"""Run a corpus operator on a warehouse: `python -m clickcast.llm <query> <warehouse> <output>`."""

from __future__ import annotations

import argparse
import inspect
from collections.abc import Sequence

from clickcast.llm import queries
from clickcast.runtime import build_session


def main(argv: Sequence[str] | None = None) -> None:
    catalog = {
        name: function
        for name, function in inspect.getmembers(queries, inspect.isfunction)
        if list(inspect.signature(function).parameters) == ["spark", "sf_dir"]
    }
    parser = argparse.ArgumentParser(
        prog="clickcast.llm",
        epilog="\n".join(
            f"{name}\n    {query.__doc__}" for name, query in catalog.items()
        ),
        formatter_class=argparse.RawDescriptionHelpFormatter,
    )
    parser.add_argument(
        "query", choices=catalog, metavar="query", help="one of those below"
    )
    parser.add_argument("warehouse", help="folder with one <table>.parquet per table")
    parser.add_argument("output", help="new folder for the result, as Parquet")
    options = parser.parse_args(argv)
    catalog[options.query](build_session(), options.warehouse).write.parquet(
        options.output
    )


if __name__ == "__main__":
    main()
