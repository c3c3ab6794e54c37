"""Tests for temporary Spark session config overrides."""

from contextlib import ExitStack

from kronefolio.session import settings

WRITERS = "spark.sql.maxConcurrentOutputFileWriters"


def test_override_persists_until_last_overlapping_context_exits(spark):
    original_value = spark.conf.get(WRITERS)
    with ExitStack() as stack:
        stack.enter_context(settings(spark, {WRITERS: "7"}))
        with settings(spark, {WRITERS: "7"}):
            stack.close()
            assert spark.conf.get(WRITERS) == "7"
    assert spark.conf.get(WRITERS) == original_value


def test_nested_context_restores_outer_value(spark):
    with settings(spark, {WRITERS: "7"}):
        with settings(spark, {WRITERS: "9"}):
            assert spark.conf.get(WRITERS) == "9"
        assert spark.conf.get(WRITERS) == "7"
