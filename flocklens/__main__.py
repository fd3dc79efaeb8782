"""Run one job from the command line.

    python -m flocklens maps.national_hex_map /data/tables --show 20
    spark-submit --py-files flocklens.zip -m flocklens datasets.dashboard_datasets /data/tables

The job is ``<module>.<function>`` under ``flocklens.plans`` and is called as
``function(spark, tables_dir)``.  With ``--out`` the result is also written
as Parquet there.
"""

from __future__ import annotations

import argparse
import importlib

from flocklens.session import build_session


def main(argv=None) -> None:
    parser = argparse.ArgumentParser(prog="flocklens")
    parser.add_argument("job", help="module.function under flocklens.plans, e.g. maps.national_hex_map")
    parser.add_argument("tables_dir", help="folder holding the input tables")
    parser.add_argument("--out", help="also write the result as Parquet to this folder")
    parser.add_argument("--show", type=int, default=0, help="print this many result rows")
    parser.add_argument("--master", help="Spark master, when not set by the launcher")
    args = parser.parse_args(argv)

    module_name, _, func_name = args.job.rpartition(".")
    if not module_name:
        parser.error("job must be module.function, e.g. maps.national_hex_map")
    job = getattr(importlib.import_module(f"flocklens.plans.{module_name}"), func_name)
    spark = build_session(app_name=f"flocklens-{func_name}", master=args.master)
    result = job(spark, args.tables_dir)
    if args.out:
        result.write.mode("overwrite").parquet(args.out)
    if args.show:
        result.show(args.show, truncate=False)


if __name__ == "__main__":
    main()
