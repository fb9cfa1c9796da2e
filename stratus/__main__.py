"""Run a job from the command line (``python -m stratus`` or ``spark-submit``).

    python -m stratus list
    python -m stratus run gold_hourly_refresh --root s3a://lake/weather --output s3a://lake/out/gold
    python -m stratus run daily_wind --root /data/lake --show 20
    python -m stratus stream-bronze --kafka broker:9092 --topic weather.raw \\
        --bronze s3a://lake/bronze --checkpoint s3a://lake/_checkpoints/bronze
    python -m stratus stream-silver --bronze s3a://lake/bronze \\
        --silver s3a://lake/silver/stream --checkpoint s3a://lake/_checkpoints/silver
    python -m stratus poll --locations s3a://lake/weather/locations.parquet --kafka broker:9092 \\
        --checkpoint s3a://lake/_checkpoints/poll
    python -m stratus backfill --locations s3a://lake/weather/locations.parquet \\
        --start 2026-01-05 --end 2026-01-07 --backfilled s3a://lake/silver/backfill
    python -m stratus refresh-gold --silver s3a://lake/silver/stream --gold s3a://lake/gold
    python -m stratus refresh-gold --silver s3a://lake/silver/stream --gold s3a://lake/gold \\
        --checkpoint s3a://lake/_checkpoints/gold           # only hours with new Silver files
    python -m stratus undo-gold --gold s3a://lake/gold
    python -m stratus follow-gold --gold s3a://lake/gold --trends s3a://lake/trends
    python -m stratus check-silver --silver s3a://lake/silver/stream
    python -m stratus publish-gold --gold s3a://lake/gold --jdbc jdbc:postgresql://db/weather \\
        --table hourly_weather --driver psycopg2 --dsn "host=db dbname=weather"
"""

from __future__ import annotations

import argparse
import importlib
import inspect
import sys
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from stratus.operators.quality import enforce, quality_gate, quality_profile
from stratus.plans import backfill, compaction, current, downloads, gold, ingest, monitoring, quarantine, recordings, reports, silver, streams, trends
from stratus.plans.gold_store import GoldTable
from stratus.schemas import BRONZE
from stratus.session import use_utc
from stratus.sinks import publish_gold
from stratus.sources.tables import load_locations
from stratus.streaming.bronze import bronze_stream_query
from stratus.streaming.gold import gold_stream_query
from stratus.streaming.poll import current_poll_stream
from stratus.streaming.silver import silver_stream_query
from stratus.streaming.sources import message_stream, table_stream

_MODULES = [gold, silver, reports, ingest, backfill, current, streams, monitoring, recordings, compaction, downloads, quarantine, trends]


def jobs() -> dict[str, Callable]:
    """Every public ``f(spark, root)`` job of the plan modules, by name."""
    found = {}
    for module in _MODULES:
        for name, fn in inspect.getmembers(module, inspect.isfunction):
            if name.startswith("_") or fn.__module__ != module.__name__:
                continue
            signature = inspect.signature(fn)
            returns_frame = signature.return_annotation in ("DataFrame", DataFrame)
            if list(signature.parameters)[:2] == ["spark", "root"] and returns_frame:
                found[name] = fn
    return dict(sorted(found.items()))


def _session(name: str) -> SparkSession:
    return use_utc(SparkSession.builder.appName(f"stratus-{name}").getOrCreate())


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="stratus", description=__doc__, formatter_class=argparse.RawDescriptionHelpFormatter)
    sub = parser.add_subparsers(dest="command", required=True)
    sub.add_parser("list", help="list the batch jobs")
    run = sub.add_parser("run", help="run one batch job")
    run.add_argument("job")
    run.add_argument("--root", required=True, help="lake folder holding <table>.parquet datasets")
    run.add_argument("--output", help="write the result here as Parquet (overwrite)")
    run.add_argument("--show", type=int, default=0, help="print this many rows of the result")
    bronze = sub.add_parser("stream-bronze", help="land the observation topic into Bronze")
    bronze.add_argument("--kafka")
    bronze.add_argument("--topic", default="weather.raw")
    bronze.add_argument("--topic-path", help="Kafka-shaped Parquet records instead of Kafka")
    bronze.add_argument("--bronze", required=True)
    bronze.add_argument("--checkpoint", required=True)
    bronze.add_argument("--trigger", default="30 seconds")
    silver_cmd = sub.add_parser("stream-silver", help="clean Bronze into Silver")
    silver_cmd.add_argument("--bronze", required=True)
    silver_cmd.add_argument("--silver", required=True)
    silver_cmd.add_argument("--checkpoint", required=True)
    silver_cmd.add_argument("--trigger", default="30 seconds")
    silver_cmd.add_argument("--delay", default="30 minutes")
    silver_cmd.add_argument("--bounded-state", action="store_true")
    poll = sub.add_parser("poll", help="poll every location again and again and publish the observations")
    poll.add_argument("--locations", required=True)
    poll.add_argument("--kafka")
    poll.add_argument("--topic", default="weather.raw")
    poll.add_argument("--topic-path", help="write Kafka-shaped Parquet records here instead of to Kafka")
    poll.add_argument("--checkpoint", required=True)
    poll.add_argument("--interval", type=int, default=60, help="seconds from one round to the next")
    history = sub.add_parser("backfill", help="fetch hourly history and replace the city-days it covers")
    history.add_argument("--locations", required=True)
    history.add_argument("--start", required=True, help="first date, YYYY-MM-DD")
    history.add_argument("--end", required=True, help="last date, YYYY-MM-DD")
    history.add_argument("--backfilled", required=True, help="the backfilled part of Silver")
    refresh = sub.add_parser("refresh-gold", help="update a lasting Gold table from Silver")
    refresh.add_argument("--silver", required=True)
    refresh.add_argument("--backfilled", help="the backfilled part of Silver")
    refresh.add_argument("--gold", required=True)
    refresh.add_argument("--gated", action="store_true", help="fail and leave Gold alone if Silver breaks a quality rule")
    refresh.add_argument("--checkpoint", help="refresh only the hours that new Silver files touch, remembering here what was read")
    undo = sub.add_parser("undo-gold", help="take back the last refresh of a lasting Gold table")
    undo.add_argument("--gold", required=True)
    follow = sub.add_parser("follow-gold", help="bring stored trends by day, month and year up to Gold")
    follow.add_argument("--gold", required=True)
    follow.add_argument("--trends", required=True)
    check = sub.add_parser("check-silver", help="fail if a lasting Silver breaks a quality rule")
    check.add_argument("--silver", required=True)
    check.add_argument("--backfilled", help="the backfilled part of Silver")
    publish = sub.add_parser("publish-gold", help="load Gold into the serving database")
    publish.add_argument("--gold", required=True)
    publish.add_argument("--jdbc", required=True, help="JDBC URL that Spark writes through")
    publish.add_argument("--table", required=True)
    publish.add_argument("--driver", required=True, help="Python DB-API module for the closing upsert")
    publish.add_argument("--dsn", required=True, help="what its connect function takes")
    args = parser.parse_args(argv)

    if args.command == "list":
        for name, fn in jobs().items():
            print(f"{name}: {(inspect.getdoc(fn) or '').splitlines()[0] if inspect.getdoc(fn) else ''}")
        return 0
    if args.command == "run":
        registry = jobs()
        if args.job not in registry:
            parser.error(f"unknown job {args.job!r}; see `python -m stratus list`")
        spark = _session(args.job)
        result = registry[args.job](spark, args.root)
        if args.output:
            result.write.mode("overwrite").parquet(args.output)
        if args.show:
            result.show(args.show, truncate=False)
        if args.job in ("silver_quality_gate", "quality_gated_gold_refresh"):
            enforce(registry["silver_quality_gate"](spark, args.root))  # a broken rule fails the job
        return 0
    spark = _session(args.command)
    if args.command == "backfill":
        area = backfill.BackfillArea(spark, args.backfilled)
        counts = backfill.backfill_from_api(area, load_locations(spark, args.locations), args.start, args.end)
        backfill.report_load_counts(counts)
        return 0
    if args.command == "undo-gold":
        GoldTable(spark, args.gold).undo()
        return 0
    if args.command == "follow-gold":
        trends.follow_gold(trends.trend_table(spark, args.trends), GoldTable(spark, args.gold))
        return 0
    if args.command == "publish-gold":
        connect = lambda: importlib.import_module(args.driver).connect(args.dsn)
        publish_gold(GoldTable(spark, args.gold).read(), args.jdbc, args.table, connect)
        return 0
    if args.command == "refresh-gold" and args.checkpoint:
        if args.backfilled or args.gated:
            parser.error("--checkpoint goes with --silver and --gold only")
        table = GoldTable(spark, args.gold).create_if_missing()
        gold_stream_query(spark, args.silver, table, args.checkpoint, {"availableNow": True}).awaitTermination()
        return 0
    if args.command in ("refresh-gold", "check-silver"):
        rows = silver.read_silver(spark, args.silver)
        if args.backfilled:
            rows = rows.unionByName(backfill.BackfillArea(spark, args.backfilled).read().drop("source_file"))
        if args.command == "check-silver":
            enforce(quality_gate(quality_profile(rows)))
            return 0
        update = gold.gated_refresh if args.gated else gold.refresh_gold
        update(GoldTable(spark, args.gold).create_if_missing(), rows)
        return 0
    if args.command == "poll":
        current_poll_stream(
            spark, load_locations(spark, args.locations), args.checkpoint, args.topic, args.interval,
            bootstrap_servers=args.kafka, topic_path=args.topic_path,
        ).awaitTermination()
        return 0
    trigger = {"processingTime": args.trigger}
    if args.command == "stream-bronze":
        messages = message_stream(spark, path=args.topic_path, bootstrap_servers=args.kafka, topic=args.topic)
        query = bronze_stream_query(messages, args.bronze, args.checkpoint, trigger, name="bronze")
    else:
        source = table_stream(spark, args.bronze, BRONZE)
        query = silver_stream_query(
            source, args.silver, args.checkpoint, trigger, args.delay, name="silver", bounded_state=args.bounded_state
        )
    query.awaitTermination()
    return 0


if __name__ == "__main__":
    sys.exit(main())
