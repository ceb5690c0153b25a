"""Spark session configuration tuned for this library, and helpers for running many jobs in one session."""

import logging
from collections.abc import Callable, Iterable, Iterator, Mapping
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager

from py4j.protocol import Py4JJavaError
from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

STATE_STORE_SETTING = "spark.sql.streaming.stateStore.providerClass"
_MAX_CONCURRENT_JOBS = 6

# These settings do not affect results, so the library works with any session.
SETTINGS = {
    # Split skewed join partitions, even at the cost of an extra shuffle.
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # Many transformations fan out rows, so even small shuffles benefit from using all cores.
    "spark.sql.adaptive.coalescePartitions.minPartitionSize": "128k",
    # Prefer shuffled hash join over sort-merge join when every partition on one side is within this size.
    "spark.sql.adaptive.maxShuffledHashJoinLocalMapThreshold": "64m",
    # Reports share most of their transformations, so enlarge the codegen cache to reuse the generated code.
    "spark.sql.codegen.cache.maxEntries": "1000",
    # Streaming state is never evicted, so store it on disk with RocksDB.
    STATE_STORE_SETTING: "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
    "spark.sql.session.timeZone": "UTC",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    "spark.ui.enabled": "false",
}

log = logging.getLogger(__name__)


def build_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a Spark session. If `master` is omitted, the one passed to spark-submit is used."""
    builder = SparkSession.builder.appName("leaseframe").config(
        map={**SETTINGS, **(settings or {})}
    )
    return (builder.master(master) if master else builder).getOrCreate()


@contextmanager
def using_settings(spark: SparkSession, settings: Mapping[str, str]) -> Iterator[None]:
    """Apply `settings` to the session for jobs that run during the block, then restore the original values."""
    original_conf = spark.conf.getAll
    try:
        for name, value in settings.items():
            spark.conf.set(name, value)
        yield
    finally:
        for name in settings:
            if name in original_conf:
                spark.conf.set(name, original_conf[name])
            else:
                spark.conf.unset(name)


def run_concurrently(spark: SparkSession, job: Callable, items: Iterable) -> list:
    """Run `job` on each item in a thread pool and return the results in input order.

    Running several jobs at once uses the cores that low-parallelism stages leave idle. If a job fails, the remaining
    jobs still finish before its exception is raised.
    """
    with ThreadPoolExecutor(_MAX_CONCURRENT_JOBS) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(job), item) for item in items
        ]
    return [future.result() for future in futures]


def trim_driver_native_memory(spark: SparkSession) -> None:
    """Ask the driver JVM to release freed native memory to the operating system, if supported.

    The JIT compiler leaves hundreds of megabytes behind as more query plans run. This memory is off-heap, so no Spark
    setting bounds it, but it counts toward a container's memory limit.
    """
    jvm = spark._jvm
    invoke_args = spark.sparkContext._gateway.new_array(spark._jvm.java.lang.Object, 4)
    invoke_args[0] = jvm.javax.management.ObjectName(
        "com.sun.management:type=DiagnosticCommand"
    )
    invoke_args[1] = "systemTrimNativeHeap"
    # Use reflection: Py4J resolves methods on the concrete class, but only the MBeanServer interface is public.
    methods = jvm.java.lang.Class.forName("javax.management.MBeanServer").getMethods()
    invoke_method = next(method for method in methods if method.getName() == "invoke")
    try:
        log.debug(
            invoke_method.invoke(
                jvm.java.lang.management.ManagementFactory.getPlatformMBeanServer(),
                invoke_args,
            )
        )
    except Py4JJavaError:
        log.debug("this JVM cannot trim its native memory")
