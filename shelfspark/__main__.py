"""Run one named job from the command line.

    python -m shelfspark JOB --data TABLE_FOLDER [--out PATH] [--format json|parquet]

Jobs that write their own output (documents, partitioned tables, text lines)
receive ``--out`` as their ``output``; for the others the result is written
to ``--out`` in the chosen format. Without ``--out`` the row count and a few
rows are printed.
"""

from __future__ import annotations

import argparse
import inspect

from pyspark.sql import SparkSession

from shelfspark.jobs import JOBS
from shelfspark.sources.sinks import write_documents


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="shelfspark", description=__doc__.split("\n\n")[0])
    parser.add_argument("job", choices=sorted(JOBS))
    parser.add_argument("--data", required=True, help="folder holding <table>.parquet")
    parser.add_argument("--out", help="output folder")
    parser.add_argument("--format", default="json", choices=["json", "parquet"])
    parser.add_argument("--mode", default="overwrite", choices=["append", "overwrite"])
    args = parser.parse_args(argv)

    spark = SparkSession.builder.appName(f"shelfspark-{args.job}").getOrCreate()
    job = JOBS[args.job]
    params = inspect.signature(job).parameters
    kwargs = {}
    if args.out and "output" in params:
        kwargs["output"] = args.out
        if "mode" in params:
            kwargs["mode"] = args.mode
    result = job(spark, args.data, **kwargs)
    if args.out and "output" not in params:
        write_documents(result, args.out, fmt=args.format, mode=args.mode)
    elif not args.out:
        print(result.count())
        result.show(10, truncate=80)


if __name__ == "__main__":
    main()
