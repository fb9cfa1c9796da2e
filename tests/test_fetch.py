"""Fetching with retries against made-up transports (no network is used)."""

import json

from stratus.schemas import LOCATION

LOC = [("flaky", "Flaky", -1.0, -2.0), ("down", "Down", -3.0, -4.0), ("fine", "Fine", -5.0, -6.0)]


def _transport(counter_file):
    def call(url, params, timeout):
        # Made-up endpoint: one location fails twice then answers, one is always down.
        import os

        lat = params["latitude"]
        if lat == -3.0:
            return None, None, "timeout"
        if lat == -1.0:
            n = int(open(counter_file).read()) if os.path.exists(counter_file) else 0
            with open(counter_file, "w") as f:
                f.write(str(n + 1))
            if n % 3 < 2:
                return 503, "<html>busy</html>", "503"
        body = {"current": {"time": "2026-03-01T12:00", "temperature_2m": 20, "weather_code": 3}}
        return 200, json.dumps(body), None

    return call


def test_poll_stream_publishes_events(spark, tmp_path):
    from stratus.session import scratch_path
    from stratus.streaming.poll import current_poll_stream

    def transport(url, params, timeout):
        # Made-up endpoint answering every location.
        return 200, json.dumps({"current": {"time": "2026-03-01T12:00", "temperature_2m": 1}}), None

    locations = spark.createDataFrame(LOC, LOCATION)
    topic_path = scratch_path(spark, "topic")
    query = current_poll_stream(
        spark, locations, scratch_path(spark, "poll-cp"), "weather.raw", interval_seconds=1,
        transport=transport, topic_path=topic_path, sleep=lambda s: None,
    )
    try:
        for _ in range(120):  # wait for the first completed pass, at most a minute
            if query.recentProgress:
                break
            query.awaitTermination(0.5)
    finally:
        query.stop()
    records = spark.read.parquet(topic_path)
    keys = {r.key.decode() for r in records.select("key").collect()}
    assert keys == {"flaky", "down", "fine"}
    value = json.loads(records.first().value.decode())
    assert value["observed_at"] == "2026-03-01T12:00" and value["rain_mm"] is None
