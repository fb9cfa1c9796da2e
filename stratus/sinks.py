"""Sinks for the observation topic and the serving database."""

from __future__ import annotations

import time
from collections.abc import Callable

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stratus.schemas import GOLD_COLUMNS, GOLD_KEY, MESSAGE


def publish_messages(
    messages: DataFrame,
    topic: str,
    bootstrap_servers: str | None = None,
    path: str | None = None,
) -> None:
    """Publish key/value records to the observation topic with all-replica acknowledgement.

    With ``bootstrap_servers`` this is Spark's Kafka sink (``kafka.acks=all``).
    Otherwise the records are appended as Kafka-shaped Parquet files under
    ``path``, which the Bronze stream can read offline.  Their offsets rise
    from one call to the next, with gaps; only one job may publish there at a time.
    """
    records = messages.select("key", "value", F.lit(topic).alias("topic"))
    if bootstrap_servers:
        (
            records.write.format("kafka")
            .option("kafka.bootstrap.servers", bootstrap_servers)
            .option("kafka.acks", "all")
            .option("topic", topic)
            .save()
        )
        return
    if not path:
        raise ValueError("give either a Kafka server or a path for the topic records")
    try:
        last = records.sparkSession.read.schema(MESSAGE).parquet(path).agg(F.max("offset")).scalar()
    except AnalysisException:  # the first records of this topic
        last = None
    numbered = records.withColumns(
        {
            "partition": F.lit(0),
            "offset": F.monotonically_increasing_id() + F.lit(-1 if last is None else last) + 1,
            "timestamp": F.current_timestamp(),
        }
    )
    numbered.write.mode("append").parquet(path)


def gold_upsert_statement(table: str, staging: str) -> str:
    """One set-based upsert from the staging table into the serving table, keyed by (city, hour_start).

    Inserts new keys and replaces all ten non-key columns of existing ones;
    rows are taken in key order to keep lock acquisition ordered.
    """
    cols = GOLD_COLUMNS
    updates = ",\n    ".join(f"{c} = EXCLUDED.{c}" for c in cols if c not in GOLD_KEY)
    return (
        f"INSERT INTO {table} ({', '.join(cols)})\n"
        f"SELECT {', '.join(cols)} FROM {staging} WHERE true ORDER BY {', '.join(GOLD_KEY)}\n"
        f"ON CONFLICT ({', '.join(GOLD_KEY)}) DO UPDATE SET\n    {updates}"
    )


def is_deadlock(exc: BaseException) -> bool:
    """A serialization failure the database resolved by aborting this transaction."""
    state = getattr(exc, "sqlstate", None) or getattr(exc, "pgcode", None)
    return state == "40P01" or "deadlock" in str(exc).lower()


def run_in_transaction(
    connect: Callable[[], object],
    statement: str,
    attempts: int = 3,
    wait: Callable[[int], float] = lambda attempt: 2.0 * attempt,
    sleep: Callable[[float], None] = time.sleep,
) -> int:
    """Run ``statement`` in one transaction on a DB-API connection, retrying on deadlock.

    Returns the attempt that committed.  Other errors, and a deadlock on the
    last attempt, propagate after rolling back.
    """
    for attempt in range(1, attempts + 1):
        conn = connect()
        try:
            cur = conn.cursor()
            cur.execute(statement)
            conn.commit()
            return attempt
        except Exception as exc:
            conn.rollback()
            if not is_deadlock(exc) or attempt == attempts:
                raise
            sleep(wait(attempt))
        finally:
            conn.close()
    raise RuntimeError("unreachable")


def publish_gold(
    gold: DataFrame,
    jdbc_url: str,
    table: str,
    connect: Callable[[], object],
    properties: dict | None = None,
    staging_table: str | None = None,
    attempts: int = 3,
    connections: int = 8,
) -> None:
    """Load Gold into the serving database.

    Spark's JDBC writer fills a staging table over at most ``connections``
    parallel connections, with rows range partitioned and sorted by key; a
    single upsert statement then moves them into the serving table in one
    transaction (``connect`` returns a DB-API connection to the same
    database), retried on deadlock.
    """
    staging = staging_table or f"{table}_staging"
    ordered = gold.select(*GOLD_COLUMNS).repartitionByRange(connections, *GOLD_KEY).sortWithinPartitions(*GOLD_KEY)
    options = {"numPartitions": str(connections), **(properties or {})}
    ordered.write.jdbc(jdbc_url, staging, mode="overwrite", properties=options)
    run_in_transaction(connect, gold_upsert_statement(table, staging), attempts)
