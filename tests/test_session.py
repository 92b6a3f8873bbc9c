"""Stored tables leave the session as it was."""

from squadflow.session import SHUFFLE_CLEANUP_CONF, stored


def test_stored_tables_keep_rows_and_settings(spark):
    before = spark.conf.get(SHUFFLE_CLEANUP_CONF, None)
    table = stored(spark.range(1000).selectExpr("id % 7 AS k").groupBy("k").count(), "test")
    assert sum(r["count"] for r in table.collect()) == 1000
    assert spark.conf.get(SHUFFLE_CLEANUP_CONF, None) == before
