"""Spark session configuration: library-specific limits and recommended tuning."""

from __future__ import annotations

import os
import sys
from collections.abc import Callable, Mapping
from concurrent.futures import ThreadPoolExecutor
from pathlib import Path
from typing import TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

T = TypeVar("T")

MAX_GROUP_ROWS = "spark.kerbside.maxGroupRows"
MAX_TASK_ROWS = "spark.kerbside.maxTaskRows"
MAX_BROADCAST_BYTES = "spark.kerbside.maxBroadcastBytes"
MAX_BATCH_BYTES = "spark.kerbside.maxBatchBytes"

# Performance tuning only; none of these settings affects results.
RECOMMENDED_CONF = {
    # Sensor text compresses about 20x, so even a few megabytes are worth splitting across tasks.
    "spark.sql.files.openCostInBytes": "262144",
    "spark.sql.adaptive.coalescePartitions.minPartitionSize": "262144",
    # Optimize skewed joins even if that adds an extra shuffle.
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # The JVM does not JIT-compile larger methods, which parsing a dozen columns at once would generate.
    "spark.sql.codegen.hugeMethodLimit": "8000",
    # Each task holds several off-heap copies of an Arrow batch while sending it to Python.
    "spark.sql.execution.arrow.maxBytesPerBatch": "4194304",
}

# Additional defaults for sessions created by the library.
_OWNED_SESSION_CONF = {
    "spark.sql.ui.explainMode": "simple",
    # Each delivery_files row holds a whole file, so the default 4096 rows may overflow a column vector.
    "spark.sql.parquet.columnarReaderBatchSize": "256",
    # Most streaming state never expires here, so keep it on disk rather than on the heap.
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}

# These must be set before the session starts.
_STARTUP_CONF = {
    "spark.ui.enabled": "false",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    # Recording a call site for every column expression doubles the time it takes to build a plan.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    # One job generates more classes than the default codegen cache holds, and micro-batches reuse them.
    "spark.sql.codegen.cache.maxEntries": "1000",
    # A single tenant needs no isolation, and enabling it would make each stream recompile its code.
    "spark.sql.artifact.isolation.enabled": "false",
}

# JVM options for local mode. Batch jobs favor throughput over short GC pauses. Without its native
# library, Hadoop spawns `chmod` for every file; on Linux, vfork avoids an extra helper process.
_LOCAL_JVM_OPTIONS = "-XX:+UseParallelGC" + (
    " -Djdk.lang.Process.launchMechanism=VFORK" * (sys.platform == "linux")
)


def build_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a session. If `master` is omitted, the spark-submit setting applies."""
    jvm_conf = (
        {"spark.driver.extraJavaOptions": _LOCAL_JVM_OPTIONS}
        if (master or "").startswith("local")
        else {}
    )
    builder = SparkSession.builder.appName("kerbside").config(
        map={**_STARTUP_CONF, **jvm_conf, **(settings or {})}
    )
    if master:
        builder = builder.master(master)
    return apply_default_conf(
        builder.getOrCreate(), RECOMMENDED_CONF | _OWNED_SESSION_CONF
    )


def apply_default_conf(
    spark: SparkSession, defaults: Mapping[str, str] = RECOMMENDED_CONF
) -> SparkSession:
    """Apply each default that is not already set on the session."""
    context = spark.sparkContext
    if context.master.startswith("local"):
        defaults = {
            # Streaming state is never coalesced, and 200 state partitions are slow on one machine.
            "spark.sql.shuffle.partitions": str(2 * context.defaultParallelism),
            # On one machine, a task per site directory does not speed up partition discovery.
            "spark.sql.sources.parallelPartitionDiscovery.parallelism": str(
                context.defaultParallelism
            ),
            **defaults,
        }
    for key, value in defaults.items():
        if spark.conf.get(key, None) is None:
            spark.conf.set(key, value)
    return spark


def get_max_group_rows(spark: SparkSession) -> int:
    """Return the maximum number of rows per key in a single task; larger groups are split."""
    return int(spark.conf.get(MAX_GROUP_ROWS, "100000"))


def get_max_task_rows(spark: SparkSession) -> int:
    """Return the target rows per sort task across all keys, used when counts are known; see `get_max_tasks`."""
    return int(spark.conf.get(MAX_TASK_ROWS, "250000"))


def get_max_tasks(spark: SparkSession) -> int:
    """Return the task limit for scaling up a shuffle: the larger of 200 and the session's shuffle partitions.

    Up to 200 partitions, Spark bypasses the shuffle sort. Above that, each map task sorts all its output.
    """
    return max(200, get_shuffle_partitions(spark))


def get_max_broadcast_bytes(spark: SparkSession) -> int:
    """Return the maximum measured size in bytes at which a lookup table is broadcast."""
    return int(spark.conf.get(MAX_BROADCAST_BYTES, str(32 * 2**20)))


def get_max_batch_bytes(spark: SparkSession) -> int:
    """Return the approximate maximum bytes that one backfill micro-batch reads from a stored table."""
    return int(spark.conf.get(MAX_BATCH_BYTES, str(16 * 2**30)))


def get_shuffle_partitions(spark: SparkSession) -> int:
    """Return the shuffle partition count, used to parallelize work that is expensive for its data size."""
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def add_package_to_worker_path(spark: SparkSession) -> None:
    """Add this package's location to the workers' `PYTHONPATH` in local mode."""
    context = spark.sparkContext
    root = str(Path(__file__).parents[1])
    python_paths = context.environment.get("PYTHONPATH", "").split(os.pathsep)
    if context.master.startswith("local") and root not in python_paths:
        context.environment["PYTHONPATH"] = os.pathsep.join(
            filter(None, [*python_paths, root])
        )


def run_concurrently(spark: SparkSession, *actions: Callable[[], T]) -> list[T]:
    """Run independent Spark actions concurrently, so that straggler tasks do not leave the cluster idle."""
    with ThreadPoolExecutor(len(actions)) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(action)) for action in actions
        ]
        return [future.result() for future in futures]
