"""Physical plans: one JSON parse per row, no Python in the core jobs, filters reach the scan."""

import contextlib
import io

from stratus.operators.parse import observation_candidates, one_row_per_record
from stratus.plans import ingest
from stratus.sources.tables import read_table


def _plan(df, mode="simple"):
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        df.explain(mode)
    return out.getvalue()


def test_payload_parsed_once(spark, data_dir):
    root = f"{data_dir}/sf0.001"
    for df in (ingest.parse_bronze_payload(spark, root), observation_candidates(read_table(spark, root, "bronze_weather"))):
        assert _plan(df).count("from_json(") == 1


def test_single_landed_records_skip_the_shuffle(spark, data_dir):
    bronze = read_table(spark, f"{data_dir}/sf0.001", "bronze_weather")
    plan = _plan(one_row_per_record(bronze.select("kafka_topic", "kafka_partition", "kafka_offset", "raw_payload")))
    assert "LeftAnti" in plan
    assert "HashAggregate(keys=[kafka_topic" in plan and "functions=[count(1)]" in plan
