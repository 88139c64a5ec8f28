"""Command-line jobs for ``spark-submit``: curate, backtest, alerts and what-if.

    spark-submit demandflow/cli.py curate   DATA_DIR OUT_TABLE
    spark-submit demandflow/cli.py backtest DATA_DIR [--output DIR]
    spark-submit demandflow/cli.py alerts   DATA_DIR [--table NAME]
    spark-submit demandflow/cli.py whatif   DATA_DIR OUT_DIR
"""

from __future__ import annotations

import argparse
import logging

from pyspark.sql import SparkSession

from demandflow.plans import forecasting, maintenance, queries
from demandflow.session import ensure_checkpoint_dir


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="demandflow")
    sub = parser.add_subparsers(dest="command", required=True)
    c = sub.add_parser("curate", help="curate the report feed into the curated table")
    c.add_argument("data_dir")
    c.add_argument("table")
    b = sub.add_parser("backtest", help="model leaderboard of the network total")
    b.add_argument("data_dir")
    b.add_argument("--output", default=None)
    a = sub.add_parser("alerts", help="stock alerts of the largest stores, published as a table")
    a.add_argument("data_dir")
    a.add_argument("--table", default="stock_alerts")
    w = sub.add_parser("whatif", help="what-if report written as Parquet")
    w.add_argument("data_dir")
    w.add_argument("output")
    args = parser.parse_args(argv)

    logging.basicConfig(level=logging.INFO)
    spark = SparkSession.builder.appName(f"demandflow-{args.command}").getOrCreate()
    ensure_checkpoint_dir(spark)
    if args.command == "curate":
        n = queries.curate_store_sales(spark, args.data_dir, table_path=args.table).count()
        print(f"curated rows: {n}")
    elif args.command == "backtest":
        board = forecasting.backtest_leaderboard_job(spark, args.data_dir, output_dir=args.output)
        board.orderBy("rank").show(truncate=False)
    elif args.command == "alerts":
        alerts = maintenance.publish_alerts_table(spark, args.data_dir, table=args.table)
        alerts.groupBy("status").count().orderBy("status").show()
    elif args.command == "whatif":
        forecasting.what_if_report(spark, args.data_dir).write.mode("overwrite").parquet(args.output)


if __name__ == "__main__":
    main()
