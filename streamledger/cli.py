"""Command line for the jobs, for ``spark-submit``:

    spark-submit --py-files streamledger.zip -m streamledger.cli balance --tables DIR --out DIR
    spark-submit ... streamledger/cli.py stream-balance --input DIR --out DIR --checkpoint DIR

Batch commands read a folder of ``<table>.parquet`` files and write their
outputs under ``--out``. Stream commands process what has arrived and stop
(``availableNow``); run them again with the same folders to carry on.
"""

from __future__ import annotations

import argparse
import datetime as dt

from pyspark.sql import SparkSession

from .plans import ledger, logs, records, users, votes, words
from .sources.kafka import read_topics_stream
from .sources.tables import read_log_stream, read_table
from .streaming import apps, jobs, topics
from .streaming.sinks import compact, run_to_end

BATCH = {
    "balance": ledger.write_account_balance,
    "word-count": words.write_word_count,
    "votes": votes.write_clean_votes,
    "enrich": users.write_enriched,
}
STREAMS = {
    "stream-word-count": jobs.start_word_count,
    "stream-tally": jobs.start_tally,
    "stream-clean-votes": jobs.start_clean_votes,
    "stream-balance": jobs.start_balance,
    "stream-users": jobs.start_user_table,
}
APPS = {"word-count-app": apps.start_word_count_app, "colour-app": apps.start_colour_app}
REGISTRY_APPS = {"balance-app": apps.start_balance_app, "enrich-app": apps.start_enrich_app}


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="streamledger")
    sub = parser.add_subparsers(dest="command", required=True)
    for name in BATCH:
        p = sub.add_parser(name)
        p.add_argument("--tables", required=True)
        p.add_argument("--out", required=True)
    p = sub.add_parser("check-logs", help="fail when a log holds conflicting copies")
    p.add_argument("--tables", required=True)
    for name in STREAMS:
        p = sub.add_parser(name)
        p.add_argument("--input", required=True)
        p.add_argument("--out", required=True)
        p.add_argument("--checkpoint", required=True)
    p = sub.add_parser("stream-enrich")
    for arg in ("--transactions", "--users", "--out", "--checkpoint"):
        p.add_argument(arg, required=True)
    for name in [*APPS, *REGISTRY_APPS, "stream-decode"]:
        p = sub.add_parser(name)
        p.add_argument("--application-id", default=name)
        p.add_argument("--input", required=True, help="folder of raw topic records")
        p.add_argument("--registry", help="schema_registry parquet file (Avro topics)")
        p.add_argument("--out", required=True)
        p.add_argument("--checkpoint", required=True)
    p = sub.add_parser("jobs-on-topics", help="all four jobs from topics to topics")
    p.add_argument("--input", help="folder of raw topic records; results go to --out")
    p.add_argument("--out")
    p.add_argument("--servers", help="a message broker to read from and publish to, in place of folders")
    p.add_argument("--registry", required=True, help="schema_registry parquet file")
    p.add_argument("--checkpoint", required=True)
    p = sub.add_parser("compact", help="fold a stream's update log into a snapshot")
    p.add_argument("--updates", required=True, help="the <output>/updates folder of a stream job")
    p.add_argument("--keys", required=True, help="comma-separated key columns")
    p = sub.add_parser("produce-deposits")
    p.add_argument("--tables", required=True, help="folder with account_status and schema_registry")
    p.add_argument("--log", required=True)
    p.add_argument("--rows", type=int, required=True)
    p.add_argument("--seed", type=int, default=0)
    p.add_argument("--run-id", help="repeat a stopped run under its id to append its rows once")
    p.add_argument("--partitions", type=int, default=logs.DEFAULT_PARTITIONS)
    args = parser.parse_args(argv)

    spark = SparkSession.builder.appName(f"streamledger {args.command}").getOrCreate()
    c = args.command
    if c in BATCH:
        BATCH[c](spark, args.tables, args.out)
    elif c == "check-logs":
        logs.check_redelivery(spark, args.tables).show(truncate=False)
    elif c in STREAMS:
        run_to_end(*STREAMS[c](spark, args.input, args.out, args.checkpoint))
    elif c == "stream-enrich":
        run_to_end(*jobs.start_enrich(spark, args.transactions, args.users, args.out, args.checkpoint))
    elif c in APPS:
        run_to_end(*APPS[c](spark, args.application_id, args.input, args.out, args.checkpoint))
    elif c in REGISTRY_APPS or c == "stream-decode":
        registry = spark.read.parquet(args.registry)
        if c == "stream-decode":
            run_to_end(*jobs.start_decode(spark, args.input, registry, args.out, args.checkpoint))
        else:
            run_to_end(*REGISTRY_APPS[c](spark, args.application_id, args.input, registry, args.out, args.checkpoint))
    elif c == "jobs-on-topics":
        if args.servers:
            raw = read_topics_stream(spark, args.servers, [*records.TEXT_TOPICS, *records.AVRO_TOPICS])
            sink = topics.committed(topics.broker_sink(args.servers), f"{args.checkpoint}/published")
        else:
            raw, sink = read_log_stream(spark, args.input, "topic_records"), topics.file_sink(args.out)
        run_to_end(*topics.start_jobs(raw, spark.read.parquet(args.registry), sink, args.checkpoint))
    elif c == "compact":
        compact(spark, args.updates, args.keys.split(","))
    elif c == "produce-deposits":
        now = dt.datetime.now(dt.timezone.utc)
        records.append_deposits(
            spark, read_table(spark, args.tables, "account_status"), read_table(spark, args.tables, "schema_registry"),
            args.log, n=args.rows, seed=args.seed, t0=now, partitions=args.partitions, run_id=args.run_id,
        )


if __name__ == "__main__":
    main()
