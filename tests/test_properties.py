"""Round trips and invariants across the layers."""

import datetime as dt
import hashlib
import json

from pyspark.sql import functions as F
from stratus.operators.current import encode_message, normalize_current
from stratus.operators.parse import bronze_envelope, parse_payload
from stratus.schemas import CURRENT_RESPONSE, LOCATION, MEASURE_COLUMNS
from stratus.sources.tables import read_table

# Made up for these tests.
CATALOG = [("vale_do_vento", "Vale do Vento", 41.5, -8.25)]
REQUESTED = dt.datetime(2026, 4, 5, 6, 51, 4, 123456)


def _current(spark, body):
    return spark.createDataFrame([("vale_do_vento", REQUESTED, 1, 200, json.dumps(body), None)], CURRENT_RESPONSE)


def test_event_from_current_response(spark):
    locations = spark.createDataFrame(CATALOG, LOCATION)
    events = normalize_current(_current(spark, {"current": {"time": "2026-04-05T06:45", "temperature_2m": -6.75}}), locations)
    e = events.first()
    assert e.event_id == hashlib.sha256(b"vale_do_vento|2026-04-05T06:45").hexdigest()
    assert (e.city, e.key, e.display_name, e.observed_at) == ("vale_do_vento",) * 2 + ("Vale do Vento", "2026-04-05T06:45")
    assert e.temperature_c == -6.75 and [getattr(e, m) for m in MEASURE_COLUMNS[1:]] == [None] * 9
    assert e.collected_at == "2026-04-05T06:51:04.123456+00:00"


def test_encode_land_parse_round_trip(spark):
    locations = spark.createDataFrame(CATALOG, LOCATION)
    body = {"current": {"time": "2026-04-05T06:45", "temperature_2m": -3.5, "weather_code": 61, "rain": "n/a"}}
    events = normalize_current(_current(spark, body), locations)
    messages = encode_message(events).select(
        "key", "value", F.lit("t").alias("topic"), F.lit(0).alias("partition"), F.lit(7).cast("long").alias("offset"),
        F.lit(REQUESTED).alias("timestamp"),
    )
    bronze = bronze_envelope(messages, F.lit(REQUESTED))
    value = json.loads(bronze.first().raw_payload)
    assert "rain_mm" in value and value["rain_mm"] is None
    parsed = parse_payload(bronze).first()
    e = events.first()
    assert parsed.parsed and parsed.event_id == e.event_id and parsed.city == e.city
    assert parsed.observed_at == dt.datetime(2026, 4, 5, 6, 45)
    assert parsed.collected_at == REQUESTED
    assert [getattr(parsed, m) for m in MEASURE_COLUMNS] == [getattr(e, m) for m in MEASURE_COLUMNS]
