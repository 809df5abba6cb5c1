"""Run one named job over a folder of stored feed tables and write its result as Parquet.

    python -m aerowx enrich_flights /data/feeds /data/out/enriched
    python -m aerowx --list
    spark-submit --py-files aerowx.zip aerowx/__main__.py enrich_flights /data/feeds /data/out/enriched
"""

from __future__ import annotations

import argparse
import sys

from pyspark.sql import SparkSession

from aerowx.plans import enrichment, feeds, live, reports, stations

MODULES = (feeds, stations, enrichment, reports, live)


def jobs() -> dict:
    """Every job function of the plan modules, by name."""
    found = {}
    for module in MODULES:
        for name in dir(module):
            fn = getattr(module, name)
            if callable(fn) and getattr(fn, "__module__", "") == module.__name__ and not name.startswith("_"):
                code = getattr(fn, "__code__", None)
                if code is not None and code.co_varnames[:2] == ("spark", "tables_dir"):
                    found[name] = fn
    return found


def main(argv=None) -> int:
    parser = argparse.ArgumentParser(prog="aerowx", description=__doc__.splitlines()[0])
    parser.add_argument("job", nargs="?", help="job name")
    parser.add_argument("tables_dir", nargs="?", help="folder holding the stored feed tables")
    parser.add_argument("output", nargs="?", help="folder to write the result to (Parquet)")
    parser.add_argument("--list", action="store_true", help="list the job names")
    args = parser.parse_args(argv)
    available = jobs()
    if args.list or not args.job:
        print("\n".join(sorted(available)))
        return 0
    if args.job not in available or not args.tables_dir or not args.output:
        parser.error("give a known job, a tables folder and an output folder")
    spark = SparkSession.builder.appName(f"aerowx-{args.job}").getOrCreate()
    available[args.job](spark, args.tables_dir).write.mode("errorifexists").parquet(args.output)
    return 0


if __name__ == "__main__":
    sys.exit(main())
