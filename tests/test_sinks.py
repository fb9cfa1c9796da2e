"""Serving-database publish: statement shape and deadlock retry, with a made-up connection."""

import pytest

from stratus.sinks import gold_upsert_statement, run_in_transaction


class Deadlock(Exception):
    sqlstate = "40P01"


class FakeConnection:
    """Made-up DB-API connection that fails a set number of times."""

    def __init__(self, log, failures, error):
        self.log, self.failures, self.error = log, failures, error

    def cursor(self):
        return self

    def execute(self, statement):
        self.log.append("execute")
        if self.failures:
            self.failures.pop()
            raise self.error

    def commit(self):
        self.log.append("commit")

    def rollback(self):
        self.log.append("rollback")

    def close(self):
        self.log.append("close")


def test_statement_replaces_all_non_key_columns():
    sql = gold_upsert_statement("hourly_weather", "hourly_weather_staging")
    assert "ON CONFLICT (city, hour_start) DO UPDATE SET" in sql
    assert "updated_at = EXCLUDED.updated_at" in sql and "records_count = EXCLUDED.records_count" in sql
    assert "city = EXCLUDED.city" not in sql
    assert "ORDER BY city, hour_start" in sql


def test_retries_on_deadlock_then_commits():
    log, waits = [], []
    failures = [1, 1]
    attempt = run_in_transaction(lambda: FakeConnection(log, failures, Deadlock("deadlock detected")), "x", sleep=waits.append)
    assert attempt == 3 and waits == [2.0, 4.0] and log.count("commit") == 1 and log.count("rollback") == 2


def test_gives_up_after_three_deadlocks_and_other_errors_propagate():
    with pytest.raises(Deadlock):
        run_in_transaction(lambda: FakeConnection([], [1, 1, 1], Deadlock("deadlock")), "x", sleep=lambda s: None)
    log = []
    with pytest.raises(ValueError):
        run_in_transaction(lambda: FakeConnection(log, [1], ValueError("syntax")), "x", sleep=lambda s: None)
    assert log.count("execute") == 1
