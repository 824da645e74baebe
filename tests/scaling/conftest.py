"""Spark session fixture that splits small tables across many tasks."""

import pytest
from pyspark.sql import SparkSession


@pytest.fixture(scope="session")
def small_tasks(spark: SparkSession) -> SparkSession:
    """Return a session that limits each sort task to about 100 rows."""
    session = spark.newSession()
    session.conf.set("spark.kerbside.maxTaskRows", "100")
    return session
