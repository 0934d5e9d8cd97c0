"""Run a corpus query on a data folder and write its result as Parquet. Exits with 0 on success and 1 otherwise."""

import argparse
import sys
from collections.abc import Sequence

from pyspark.errors import PySparkException
from pyspark.sql import SparkSession

from onblocks.errors import JobError
from onblocks.llm import queries
from onblocks.session import build_session
from onblocks.sources.text_reports import require_new_folder


def main(argv: Sequence[str] | None = None) -> int:
    """Run the command and return its exit status."""
    parser = argparse.ArgumentParser(prog="onblocks.llm", description=__doc__)
    parser.add_argument("query", choices=queries.__all__)
    parser.add_argument(
        "data_dir",
        help="a folder with documents, labels, pages or embeddings as Parquet",
    )
    parser.add_argument("output", help="a folder that does not exist yet")
    args = parser.parse_args(argv)
    try:
        spark = SparkSession.getActiveSession() or build_session(
            f"onblocks {args.query}"
        )
        require_new_folder(spark, args.output)
        getattr(queries, args.query)(spark, args.data_dir).write.parquet(args.output)
    except (JobError, PySparkException) as error:
        print(f"onblocks.llm {args.query}: {error}", file=sys.stderr)
        return 1
    return 0


if __name__ == "__main__":
    sys.exit(main())
