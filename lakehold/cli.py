"""Command-line entry points for scheduled runs.

    python -m lakehold.cli refresh --prefix PREFIX --users USERS --spend SPEND \\
        [--checkpoints DIR] [--format log|files] [--batch-bytes N]
    python -m lakehold.cli apply-changes --prefix PREFIX --changes CHANGES [--feed customers|transactions]
        [--format log|json]

``refresh`` runs one refresh of users_bronze, users_silver, spend_silver and users_gold
(each stage reads only what its input gained since the last run) and appends the run to
the event log under ``PREFIX/system/events``.  ``apply-changes`` loads newly landed
changes of a feed (customers or transactions) and merges them into its current table.
"""

from __future__ import annotations

import argparse

from pyspark.sql import SparkSession

from lakehold.plans.changes import CUSTOMER_FEED, TRANSACTION_FEED
from lakehold.streaming.change_flow import ChangeFlow
from lakehold.plans.medallion import MedallionPipeline


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="lakehold")
    sub = parser.add_subparsers(dest="command", required=True)
    r = sub.add_parser("refresh", help="refresh the user bronze, silver and gold tables")
    r.add_argument("--prefix", required=True, help="folder holding the tables")
    r.add_argument("--users", required=True, help="user landing log or folder of JSON files")
    r.add_argument("--spend", required=True, help="spend landing log or folder of CSV files")
    r.add_argument("--checkpoints", default=None, help="folder of the stream checkpoints")
    r.add_argument("--format", default="log", choices=["log", "files"])
    r.add_argument("--batch-bytes", type=int, default=64 * 1024**3,
                   help="bytes of landed files per micro-batch, however many files that is")
    c = sub.add_parser("apply-changes", help="apply landed customer changes")
    c.add_argument("--prefix", required=True)
    c.add_argument("--changes", required=True, help="change landing log")
    c.add_argument("--feed", default="customers", choices=["customers", "transactions"])
    c.add_argument("--format", default="log", choices=["log", "json"],
                   help="landing log table, or folder of JSON change files (types inferred)")
    c.add_argument("--checkpoints", default=None)
    for sp in (r, c):
        sp.add_argument("--shuffle-partitions", type=int, default=2000,
                        help="upper bound; adaptive execution coalesces small partitions")
    args = parser.parse_args(argv)

    spark = (
        SparkSession.builder.appName(f"lakehold-{args.command}")
        # Adaptive execution: coalesce small shuffle partitions, split skewed ones, and
        # turn a join into a broadcast only after measuring the smaller side.
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.adaptive.advisoryPartitionSizeInBytes", "256m")
        .config("spark.sql.shuffle.partitions", str(args.shuffle_partitions))
        .config("spark.sql.files.maxPartitionBytes", "256m")
        .config("spark.sql.session.timeZone", "UTC")
        .getOrCreate()
    )
    if args.command == "refresh":
        p = MedallionPipeline(spark, args.prefix, args.users, args.spend, args.checkpoints,
                              landing_format=args.format, bytes_per_batch=args.batch_bytes)
        rows = p.refresh().count()
        print(f"users_gold rows: {rows}")
    else:
        feed = CUSTOMER_FEED if args.feed == "customers" else TRANSACTION_FEED
        flow = ChangeFlow(spark, args.prefix, args.changes, feed, args.checkpoints,
                          landing_format=args.format, hints={"operation_date": "string", "id": "string"})
        flow.ingest()
        flow.apply()
        print(f"live {feed.name}: {flow.current().count()}")


if __name__ == "__main__":
    main()
