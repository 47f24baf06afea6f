"""Tests for temporary Spark config overrides and concurrent step execution."""

from threading import Barrier

import pytest

from tillhouse.session import changed_settings, run_concurrently


def test_settings_are_restored_after_error(spark):
    overrides = {"spark.sql.shuffle.partitions": "3", "spark.tillhouse.unset": "x"}
    original = {key: spark.conf.get(key, None) for key in overrides}
    with pytest.raises(ZeroDivisionError), changed_settings(spark, overrides):
        assert {key: spark.conf.get(key) for key in overrides} == overrides
        raise ZeroDivisionError
    assert {key: spark.conf.get(key, None) for key in overrides} == original


def test_concurrent_steps_complete_when_one_fails(spark):
    start_barrier, counts = Barrier(2, timeout=30), []

    def fail():
        start_barrier.wait()
        raise OSError

    def count_rows():
        start_barrier.wait()
        counts.append(spark.range(5).count())

    with pytest.raises(OSError):
        run_concurrently(spark, fail, count_rows)
    assert counts == [5]
