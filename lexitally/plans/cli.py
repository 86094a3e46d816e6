"""Command line.

    cli.py <tables> <output> [<stop list> <pattern list>]
        Run the report job over landing tables; two arguments run the plain report, four
        apply the named lists. Other argument counts are refused.

    cli.py land <text folder> <tables> [<stop-word file> <pattern file>]
        Land a folder of text files and two list files as tables for the report job.
"""

from __future__ import annotations

import sys

from pyspark.sql import SparkSession

from lexitally.plans.report import UsageError, run_from_args
from lexitally.sources.textfiles import land_text_folder


def main(argv: list[str] | None = None) -> int:
    args = sys.argv[1:] if argv is None else argv
    spark = SparkSession.builder.appName("lexitally").getOrCreate()
    if args[:1] == ["land"]:
        rest = args[1:]
        if len(rest) not in (2, 4):
            print("usage: land <text folder> <tables> [<stop-word file> <pattern file>]", file=sys.stderr)
            return 2
        lists = rest[2:] if len(rest) == 4 else [None, None]
        print(f"landed tables in {land_text_folder(spark, rest[0], rest[1], *lists)}")
        return 0
    try:
        rows = run_from_args(spark, args)
    except UsageError as e:
        print(e, file=sys.stderr)
        return 2
    print(f"wrote {rows.count()} report lines to {args[1 + (args[:1] == ["--resume"])]}")
    return 0


if __name__ == "__main__":
    sys.exit(main())
