"""The JDBC load is built as intended; no database is contacted (a recording reader stands in)."""

from pyspark.sql import SparkSession

from tablecraft.sources.jdbc import JdbcPartitioning, jdbc_query


class RecordingReader:
    """Records what a JDBC read would be configured with."""

    def __init__(self):
        self.settings = {}

    def format(self, name):
        self.settings["format"] = name
        return self

    def options(self, **kwargs):
        self.settings.update(kwargs)
        return self

    def option(self, key, value):
        self.settings[key] = value
        return self

    def load(self):
        return self.settings


def test_query_is_read_as_a_partitioned_subquery(spark, monkeypatch):
    reader = RecordingReader()
    monkeypatch.setattr(SparkSession, "read", property(lambda self: reader))
    # Made-up connection options for the test; nothing is connected to.
    options = {"url": "jdbc:example://db.invalid/refunds", "user": "reporter"}
    settings = jdbc_query(
        spark, options, "SELECT * FROM refunds WHERE d >= '2024-01-01'", JdbcPartitioning("company_id", 1, 1000, 8)
    )
    assert settings["format"] == "jdbc"
    assert settings["dbtable"] == "(SELECT * FROM refunds WHERE d >= '2024-01-01') extract"
    assert (settings["partitionColumn"], settings["lowerBound"], settings["upperBound"], settings["numPartitions"]) == (
        "company_id", "1", "1000", "8"
    )
    assert settings["url"] == options["url"] and settings["fetchsize"] == "10000"


def test_query_without_partitioning_reads_in_one_task(spark, monkeypatch):
    reader = RecordingReader()
    monkeypatch.setattr(SparkSession, "read", property(lambda self: reader))
    settings = jdbc_query(spark, {"url": "jdbc:example://db.invalid/x"}, "SELECT 1")
    assert "partitionColumn" not in settings and settings["dbtable"] == "(SELECT 1) extract"
