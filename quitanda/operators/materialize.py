"""Materialise an intermediate result that several branches of a plan read.

Spark does not share work between two branches that read the same
DataFrame unless their physical plans are identical. When a small
aggregate (sales per month, region and product) feeds both a rank
histogram and the rows it is joined back to, each branch would otherwise
rescan and re-aggregate the largest table. A reliable checkpoint writes it
once to the shared checkpoint folder, which also survives lost executors.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from contextlib import contextmanager
from contextvars import ContextVar
from functools import wraps

from pyspark.sql import DataFrame, SparkSession

from quitanda.session import new_run_folder, shared_folder

ADVISORY = "spark.sql.adaptive.advisoryPartitionSizeInBytes"
TASK_BYTES = 12 << 20  # shuffled bytes that one task takes
INITIAL = "spark.sql.adaptive.coalescePartitions.initialPartitionNum"
SHUFFLED_PARTS = 1000  # parts of a shuffle before small ones are merged

# Folders made within the innermost intermediate_tables block.
_made: ContextVar[list[str] | None] = ContextVar("_made", default=None)


@contextmanager
def settings(spark: SparkSession, values: dict[str, str]) -> Iterator[None]:
    """Give settings of the session these values within the block."""
    before = {name: spark.conf.get(name, None) for name in values}
    try:
        for name, value in values.items():
            spark.conf.set(name, value)
        yield
    finally:
        for name, value in before.items():
            if value:
                spark.conf.set(name, value)
            else:
                spark.conf.unset(name)


def at_most(spark: SparkSession, name: str, most: int) -> str:
    """The session's value of a setting in bytes, or ``most`` if it is larger or not set."""
    now = spark.conf.get(name, None)
    return now if now and 0 < spark._jvm.org.apache.spark.network.util.JavaUtils.byteStringAsBytes(now) <= most else str(most)


@contextmanager
def small_tasks(spark: SparkSession) -> Iterator[None]:
    """Within the block, cut shuffles finely and merge their partitions up to ``TASK_BYTES`` only.

    Shuffled rows of ids and dates are packed to a few bytes each, while a task that removes
    repeats, joins and groups them holds them unpacked several times over. Spark's
    default of 64 MB then takes gigabytes of memory a task. Partitions are merged but never
    split, so with few of them a task would grow with the tables: there are at least
    ``SHUFFLED_PARTS``. Session settings that make smaller tasks hold.
    """
    parts = spark.conf.get(INITIAL, None) or spark.conf.get("spark.sql.shuffle.partitions")
    with settings(spark, {ADVISORY: at_most(spark, ADVISORY, TASK_BYTES), INITIAL: str(max(int(parts), SHUFFLED_PARTS))}):
        yield


def materialize(df: DataFrame) -> DataFrame:
    """Compute ``df`` once into the checkpoint folder and read it from there."""
    shared_folder(df.sparkSession)
    with small_tasks(df.sparkSession):
        return df.checkpoint(eager=True)


def intermediate_folder(spark: SparkSession, name: str) -> str:
    """A new folder under the shared folder, removed at the end of the :func:`intermediate_tables` block around it, if any."""
    path = new_run_folder(spark, name)
    made = _made.get()
    if made is not None:
        made.append(path)
    return path


def stored(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` once as Parquet in the shared folder and read it back.

    Unlike a checkpoint, the copy lets each reader fetch only its columns and
    rows, and its size is known, so Spark can broadcast a small one.
    """
    path = f"{intermediate_folder(df.sparkSession, name)}/table"
    with small_tasks(df.sparkSession):
        df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


@contextmanager
def intermediate_tables(spark: SparkSession) -> Iterator[None]:
    """Remove the intermediate tables made within the block when it ends, also if it fails.

    Results that are read after the block must be written elsewhere within it.
    """
    made: list[str] = []
    token = _made.set(made)
    try:
        yield
    finally:
        _made.reset(token)
        for folder in made:
            path = spark._jvm.org.apache.hadoop.fs.Path(folder)
            path.getFileSystem(spark._jsc.hadoopConfiguration()).delete(path, True)


def removes_intermediate_tables(job: Callable) -> Callable:
    """Run ``job(spark, ...)``, whose result reads no intermediate table, in an :func:`intermediate_tables` block."""
    @wraps(job)
    def run(spark: SparkSession, *args, **kwargs):
        with intermediate_tables(spark):
            return job(spark, *args, **kwargs)
    return run
