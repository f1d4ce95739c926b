"""Command line: run one named job over a folder of tables and write its result.

    python -m glossa features.build_vocab /data/news --out /data/out/vocab
    python -m glossa evaluation.error_report /data/news --show 20

The job is named as <module>.<function> inside glossa.plans. Without --out the first rows
are printed. The session is the active one (spark-submit) or a local one.
"""

from __future__ import annotations

import argparse
import importlib

from pyspark.sql import SparkSession


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="glossa", description=__doc__.splitlines()[0])
    parser.add_argument("job", help="<module>.<function> in glossa.plans, e.g. features.build_vocab")
    parser.add_argument("tables_dir", help="folder holding the input tables as <name>.parquet")
    parser.add_argument("--out", help="write the result here as Parquet")
    parser.add_argument("--show", type=int, default=20, help="rows to print when --out is not given")
    args = parser.parse_args(argv)

    module_name, _, func_name = args.job.rpartition(".")
    job = getattr(importlib.import_module(f"glossa.plans.{module_name}"), func_name)
    spark = SparkSession.getActiveSession()
    if spark is None:
        from glossa.session import local_session

        spark = local_session()
    result = job(spark, args.tables_dir)
    if args.out:
        result.write.mode("overwrite").parquet(args.out)
    else:
        result.show(args.show, truncate=80)


if __name__ == "__main__":
    main()
