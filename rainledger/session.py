"""Spark session setup and concurrent job submission."""

from __future__ import annotations

from collections.abc import Callable, Sequence
from concurrent.futures import ThreadPoolExecutor

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

DEFAULT_CONF = {
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
    "spark.sql.ui.explainMode": "simple",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    # A few kilobytes of rows can fan out to a file in every daily partition, so keep all cores in use.
    "spark.sql.adaptive.coalescePartitions.minPartitionSize": "16k",
    # Listing monthly partitions on the driver is faster than launching a listing job.
    "spark.sql.sources.parallelPartitionDiscovery.threshold": "1024",
    # Skip the .crc sidecar files on local disk. Parquet pages have their own checksums.
    "spark.hadoop.fs.file.impl": "org.apache.hadoop.fs.RawLocalFileSystem",
    "spark.hadoop.parquet.page.verify-checksum.enabled": "true",
    # Recording a Python call site for every column expression triples the time to build a plan.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    # No job adds session artifacts, and isolating them slows down every compilation of generated code.
    "spark.sql.artifact.isolation.enabled": "false",
    # A single build or micro-batch generates more classes than the default codegen cache holds.
    "spark.sql.codegen.cache.maxEntries": "2000",
}


def build_session(
    master: str | None = None, conf: dict[str, str] | None = None
) -> SparkSession:
    """Get or create a SparkSession. If ``master`` is omitted, it is left to ``spark-submit``."""
    builder = SparkSession.builder.appName("rainledger").config(
        map={**DEFAULT_CONF, **(conf or {})}
    )
    if master:
        builder = builder.master(master)
    return builder.getOrCreate()


def run_concurrently[T, R](
    spark: SparkSession, job: Callable[[T], R], inputs: Sequence[T]
) -> list[R]:
    """Run independent Spark jobs concurrently in the caller's job group. Waits for all, even if one fails."""
    with ThreadPoolExecutor(max(len(inputs), 1)) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(job), item) for item in inputs
        ]
    return [future.result() for future in futures]
