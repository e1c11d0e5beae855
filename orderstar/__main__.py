"""Command line.

``python -m orderstar refresh --raw <folder> --warehouse <root>`` runs the daily
refresh (extract, transform, gate, load) on the raw tables in ``--raw``
(``shop_orders.parquet``, ``shop_customers.parquet``, ``shop_products.parquet``
and ``quality_rules.parquet``) and prints the stage report.  Any scheduler can run
it once a day.

``python -m orderstar stream --source <orders> --raw <folder> --root <root>``
processes the raw order files under ``--source`` into the stream's tables under
``--root`` (resuming from its checkpoint), with customers and products from
``--raw``; ``--every "5 minutes"`` keeps it running, ``--compact`` folds finished
batches afterwards.
"""

from __future__ import annotations

import argparse

from pyspark.sql import SparkSession

from orderstar.plans.jobs import full_refresh
from orderstar.sources.layers import Warehouse


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="orderstar")
    sub = parser.add_subparsers(dest="command", required=True)
    refresh = sub.add_parser("refresh", help="run the daily refresh")
    refresh.add_argument("--raw", required=True, help="folder of raw tables")
    refresh.add_argument("--warehouse", required=True, help="root folder of the warehouse layers")
    refresh.add_argument("--stop-after", default=None, help="end the run after this stage")
    refresh.add_argument("--lenient", action="store_true", help="validate raw tables in report-only mode")
    stream = sub.add_parser("stream", help="process raw order files into the stream's tables")
    stream.add_argument("--source", required=True, help="folder (or file) of raw order files")
    stream.add_argument("--raw", required=True, help="folder of raw customer and product tables")
    stream.add_argument("--root", required=True, help="root folder of the stream's tables and checkpoint")
    stream.add_argument("--every", default=None, help="keep running on this interval, such as '5 minutes'")
    stream.add_argument("--compact", action="store_true", help="fold finished batches when done")
    args = parser.parse_args(argv)
    spark = SparkSession.builder.appName(f"orderstar-{args.command}").getOrCreate()
    if args.command == "stream":
        return run_stream(spark, args)
    report = full_refresh(spark, args.raw, Warehouse(spark, args.warehouse), args.stop_after, not args.lenient)
    rows = report.orderBy("position").collect()
    for r in rows:
        print(f"{r['position']}. {r['stage']}: {r['status']}")
    return 0 if all(r["status"] == "succeeded" for r in rows) else 1


def run_stream(spark: SparkSession, args: argparse.Namespace) -> int:
    from orderstar.plans.build import StarBuild
    from orderstar.streaming.orders import OrderStream

    build = StarBuild.from_folder(spark, args.raw)
    stream = OrderStream(spark, args.root, build.stg_customers, build.stg_products)
    query = stream.start(args.source, every=args.every)
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()
    if args.compact:
        stream.compact()
    for r in stream.status_counts().orderBy("status").collect():
        print(f"{r['status']}: {r['order_count']}")
    return 0


if __name__ == "__main__":
    raise SystemExit(main())
