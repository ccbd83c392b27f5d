"""Run one job from the command line.

    python -m supplyline JOB DATA_DIR [--show N] [--out PATH]

``DATA_DIR`` holds the input tables as ``<table>.parquet``.  ``--out`` writes the result as
Parquet; otherwise the first ``N`` rows are printed.
"""

from __future__ import annotations

import argparse

from pyspark.sql import SparkSession

from supplyline.plans.catalog import JOBS


def main(argv=None) -> None:
    """Parse the command line, run the job and show or write its result."""
    parser = argparse.ArgumentParser(prog="python -m supplyline", description=__doc__.splitlines()[0])
    parser.add_argument("job", choices=sorted(JOBS))
    parser.add_argument("data_dir")
    parser.add_argument("--show", type=int, default=20)
    parser.add_argument("--out")
    args = parser.parse_args(argv)
    spark = SparkSession.builder.appName(f"supplyline-{args.job}").getOrCreate()
    result = JOBS[args.job](spark, args.data_dir)
    if args.out:
        result.write.mode("errorifexists").parquet(args.out)
    else:
        result.show(args.show, truncate=False)


if __name__ == "__main__":
    main()
