"""Session settings the jobs are tuned for, and the shared checkpoint folder."""

from __future__ import annotations

from collections.abc import Callable, Iterator, Mapping, Sequence
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession

# Settings for the jobs: UTC calendar days, adaptive execution (coalesces
# small shuffle partitions, splits skewed ones, picks broadcast joins from
# measured sizes) and Arrow for the few pandas-backed operators.
RECOMMENDED_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.sql.sources.partitionOverwriteMode": "dynamic",
}


def configure(spark: SparkSession) -> SparkSession:
    """Apply the runtime settings above to an existing session."""
    for k, v in RECOMMENDED_CONF.items():
        spark.conf.set(k, v)
    return spark


@contextmanager
def settings(spark: SparkSession, values: Mapping[str, str]) -> Iterator[None]:
    """Session settings that hold for a while."""
    before = {name: spark.conf.get(name) for name in values}
    for name, value in values.items():
        spark.conf.set(name, value)
    try:
        yield
    finally:
        for name, value in before.items():
            spark.conf.set(name, value)


def listing(spark: SparkSession) -> dict[str, str]:
    """Settings for finding the files of thousands of deliveries.

    By default Spark starts a task for each folder or file, up to 10,000, and each takes longer to start than to run."""
    return {"spark.sql.sources.parallelPartitionDiscovery.parallelism": str(4 * spark.sparkContext.defaultParallelism)}


def at_once(spark: SparkSession, jobs: Sequence[Callable[[], object]]) -> list:
    """Results of a few independent jobs that share the cluster, so that one uses the cores that another leaves idle.

    All of them end before an error of one is raised."""
    with ThreadPoolExecutor(len(jobs)) as pool:
        running = [pool.submit(inheritable_thread_target(spark)(job)) for job in jobs]
    return [job.result() for job in running]


def checkpoint_dir(spark: SparkSession) -> str:
    """The shared checkpoint folder the cluster names in ``spark.checkpoint.dir``.

    Iterative jobs cut lineage there with ``DataFrame.checkpoint()``.  It must
    be set on the session (a shared file system on a cluster)."""
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    conf = spark.conf.get("spark.checkpoint.dir", None) or sc.getConf().get("spark.checkpoint.dir", None)
    if not conf:
        raise RuntimeError("spark.checkpoint.dir is not set; point it at a shared folder")
    sc.setCheckpointDir(conf)
    return sc.getCheckpointDir()


def stored_once(df: DataFrame) -> DataFrame:
    """``df`` materialised in the shared checkpoint folder, for rows that are read several times.

    Without a configured folder the rows stay lazy: the same result, computed again for each read."""
    try:
        checkpoint_dir(df.sparkSession)
    except RuntimeError:
        return df
    return df.checkpoint(eager=True)
