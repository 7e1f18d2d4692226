"""Command line: rebuild an environment's layers and dashboard datasets.

    python -m tidewater refresh --data /data/feeds --env prod [--root s3a://bucket/warehouse]
    python -m tidewater refresh --csv --data /data/inbox --env prod
    python -m tidewater dashboard --data /data/feeds --env prod
"""

from __future__ import annotations

import argparse

from pyspark.sql import SparkSession

from tidewater.plans import jobs
from tidewater.session import configure


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="tidewater")
    parser.add_argument("command", choices=["refresh", "dashboard"])
    parser.add_argument("--data", required=True, help="folder of landed feed tables")
    parser.add_argument("--csv", action="store_true", help="refresh from CSV files in a folder for each feed under --data")
    parser.add_argument("--env", default="dev", help="environment name (schema prefix)")
    parser.add_argument("--root", default=None, help="table root (default: the warehouse folder)")
    args = parser.parse_args(argv)
    spark = configure(SparkSession.builder.appName(f"tidewater-{args.command}").getOrCreate())
    if args.command == "refresh":
        refresh = jobs.refresh_from_csv if args.csv else jobs.refresh_all_layers
        golden = refresh(spark, args.data, root=args.root, env=args.env)
        print(f"golden rows: {golden.count()}")
    else:
        for row in jobs.dashboard_datasets(spark, args.data, root=args.root, env=args.env).collect():
            print(f"{row['dataset']}: {row['table_name']} ({row['rows']} rows)")


if __name__ == "__main__":
    main()
