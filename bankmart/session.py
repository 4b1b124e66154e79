"""Session settings and the shared work folder.

Jobs that write tables or cut lineage work under the folder the cluster names
in ``spark.checkpoint.dir``, which must be shared storage visible to every
executor. In local mode only, an unset setting is filled with a fresh
temporary folder.
"""

import math
import os
import tempfile
import uuid
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from functools import wraps

from pyspark.sql import DataFrame, SparkSession

# Target size of one shuffle partition (and of one coalesced partition after it).
PARTITION_BYTES = 256 * 1024 * 1024

# Settings for the production profile: adaptive execution re-plans joins from
# measured sizes, splits skewed join partitions and coalesces small shuffles.
RECOMMENDED_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": str(PARTITION_BYTES),
    "spark.sql.session.timeZone": "UTC",
}


def shuffle_partitions(input_bytes: int, partition_bytes: int = PARTITION_BYTES,
                       minimum: int = 1) -> int:
    """Shuffle partition count that keeps each partition near ``partition_bytes``.

    Adaptive execution merges partitions that turn out small but never splits
    large ones (except skewed join partitions), so the initial count must be
    sized for the largest shuffle: at most the bytes of the input it reads.
    """
    return max(minimum, math.ceil(input_bytes / partition_bytes))


def configure(spark: SparkSession, conf: dict = None, input_bytes: int = None) -> SparkSession:
    """Apply ``RECOMMENDED_CONF`` (updated by ``conf``) to a running session.

    With ``input_bytes`` (the size of the raw delivery on storage) the shuffle
    partition count is sized from it, never below the cluster's parallelism.
    """
    settings = dict(RECOMMENDED_CONF)
    if input_bytes is not None:
        parallelism = spark.sparkContext.defaultParallelism
        settings["spark.sql.shuffle.partitions"] = str(
            shuffle_partitions(input_bytes, minimum=parallelism))
    settings.update(conf or {})
    for key, value in settings.items():
        spark.conf.set(key, value)
    return spark


def checkpoint_root(spark: SparkSession) -> str:
    """The session's checkpoint folder; set to a temporary folder only in local mode."""
    root = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    if root:
        if not spark.sparkContext.getCheckpointDir():
            spark.sparkContext.setCheckpointDir(root)
        return root
    if not spark.sparkContext.master.startswith("local"):
        raise RuntimeError("set spark.checkpoint.dir to a folder on shared storage")
    root = tempfile.mkdtemp(prefix="bankmart-checkpoints-")
    spark.conf.set("spark.checkpoint.dir", root)
    spark.sparkContext.setCheckpointDir(root)
    return root


def work_folder(spark: SparkSession, *parts: str) -> str:
    """A path under ``<checkpoint dir>/bankmart``; stable for the same ``parts``."""
    return os.path.join(checkpoint_root(spark), "bankmart", *parts)


def new_work_folder(spark: SparkSession, name: str) -> str:
    """A path under the work folder that no earlier run has used."""
    return work_folder(spark, f"{name}-{uuid.uuid4().hex[:12]}")


@contextmanager
def settings(spark: SparkSession, conf: dict) -> Iterator[None]:
    """Run a block under ``conf``; the session's own settings are back after it."""
    before = {key: spark.conf.get(key, None) for key in conf}
    for key, value in conf.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key, value in before.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)


# Rows go to the folders of several values at once. Spark otherwise sorts each task's rows by folder first.
FOLDERS_CONF = {"spark.sql.maxConcurrentOutputFileWriters": "64"}

# While an operator stores its steps, each step's shuffle files go when it is stored; Spark otherwise keeps
# them until the driver collects garbage, so the disks hold the shuffles of all steps at once. Python
# workers get rows with long texts or sets in batches of bounded size.
STEP_CONF = {
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true",
    "spark.sql.execution.arrow.maxBytesPerBatch": str(16 * 1024 * 1024),
}


def lean_steps(operator: Callable[..., DataFrame]) -> Callable[..., DataFrame]:
    """Run an operator that stores its steps under ``STEP_CONF``; the session's own settings are back after it."""
    @wraps(operator)
    def run(df: DataFrame, *args, **kwargs) -> DataFrame:
        with settings(df.sparkSession, STEP_CONF):
            return operator(df, *args, **kwargs)
    return run
