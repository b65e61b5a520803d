"""Run one corpus query on a data folder, and keep its rows as Parquet."""

import argparse
from collections.abc import Sequence

from tillroll.llm.queries import QUERIES
from tillroll.plans.scratch import scratch_scope
from tillroll.session import get_or_create_session


def main(argv: Sequence[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="tillroll.llm", description=__doc__)
    parser.add_argument("name", choices=QUERIES)
    parser.add_argument("data_dir", help="folder with one <table>.parquet per table")
    parser.add_argument("output", help="new folder for the result")
    args = parser.parse_args(argv)
    spark = get_or_create_session(f"tillroll {args.name}")
    with scratch_scope(spark):
        QUERIES[args.name](spark, args.data_dir).write.parquet(args.output)


if __name__ == "__main__":
    main()
