"""Tests that the library respects cluster and user configuration."""

from types import SimpleNamespace

import pytest

from kerbside.session import RECOMMENDED_CONF, run_concurrently, apply_default_conf
from kerbside.sources.tables import read_table
from kerbside.workspace import CHECKPOINT_DIR, resolve_output_dir, get_shared_dir


class FakeClusterContext:
    """Minimal stub of a cluster SparkContext for resolving the shared directory."""

    master = "yarn"

    def __init__(self):
        self.folders = [None]

    def getCheckpointDir(self):
        return self.folders[-1]

    def setCheckpointDir(self, directory):
        self.folders.append(f"{directory}/{len(self.folders)}")


def test_shared_dir_must_be_configured_on_cluster():
    with pytest.raises(RuntimeError, match=CHECKPOINT_DIR):
        get_shared_dir(SimpleNamespace(sparkContext=FakeClusterContext(), conf={}))


def test_output_dir_defaults_to_unique_subdirectory_of_shared_dir():
    session = SimpleNamespace(
        sparkContext=FakeClusterContext(), conf={CHECKPOINT_DIR: "hdfs:///shared"}
    )
    first_dir = resolve_output_dir(session)
    second_dir = resolve_output_dir(session)
    assert first_dir != second_dir
    assert first_dir.startswith("hdfs:///shared/1/") and second_dir.startswith(
        "hdfs:///shared/1/"
    )
    assert resolve_output_dir(session, "chosen") == "chosen"


def test_default_conf_does_not_override_explicit_settings(spark):
    session = spark.newSession()
    session.conf.set("spark.sql.files.openCostInBytes", "1")
    effective_conf = {
        key: apply_default_conf(session).conf.get(key) for key in RECOMMENDED_CONF
    }
    assert effective_conf == RECOMMENDED_CONF | {"spark.sql.files.openCostInBytes": "1"}
    assert session.conf.get("spark.sql.shuffle.partitions") == "4"


def test_read_table_does_not_modify_session_conf(spark, awkward_dir):
    session = spark.newSession()
    conf_before = session.conf.getAll
    read_table(session, awkward_dir, "sites")
    assert session.conf.getAll == conf_before


def test_run_concurrently_preserves_result_order_and_propagates_errors(spark):
    assert run_concurrently(spark, spark.range(5).count, spark.range(2).count) == [5, 2]
    with pytest.raises(ZeroDivisionError):
        run_concurrently(spark, spark.range(5).count, lambda: 1 / 0)
