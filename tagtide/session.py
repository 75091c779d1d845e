"""SparkSession setup and accessors for the session configuration that the library uses."""

import atexit
import shutil
import tempfile

from pyspark.sql import SparkSession

CHECKPOINT_DIR_KEY = "spark.checkpoint.dir"
BROADCAST_BYTES_KEY = "spark.tagtide.broadcastBytes"
DEFAULT_BROADCAST_BYTES = 64 * 1024 * 1024


def create_local_session(
    cores: int | str = "*", driver_memory: str = "8g", partitions: int = 8
) -> SparkSession:
    """Create a local SparkSession for tests and experiments."""
    return (
        SparkSession.builder.master(f"local[{cores}]")
        .appName("tagtide")
        .config("spark.driver.memory", driver_memory)
        .config("spark.sql.shuffle.partitions", partitions)
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.cleaner.referenceTracking.cleanCheckpoints", True)
        .config("spark.python.sql.dataFrameDebugging.enabled", False)
        .config("spark.ui.enabled", False)
        .config("spark.ui.showConsoleProgress", False)
        .getOrCreate()
    )


def get_broadcast_threshold(spark: SparkSession) -> int:
    """Return the maximum measured size, in bytes, of a table that may be broadcast."""
    return int(spark.conf.get(BROADCAST_BYTES_KEY, str(DEFAULT_BROADCAST_BYTES)))


def get_shuffle_partitions(spark: SparkSession) -> int:
    """Return the initial number of shuffle partitions."""
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def ensure_checkpoint_dir(spark: SparkSession) -> str:
    """Return the shared checkpoint directory, configuring it for ``DataFrame.checkpoint`` if needed.

    On a cluster, ``spark.checkpoint.dir`` must point to a directory that all executors can access.
    Only a local session falls back to a temporary directory, which is removed on exit.
    """
    sc = spark.sparkContext
    checkpoint_dir = spark.conf.get(CHECKPOINT_DIR_KEY, None) or sc.getCheckpointDir()
    if not checkpoint_dir:
        if not sc.master.startswith("local"):
            raise RuntimeError(
                f"set {CHECKPOINT_DIR_KEY} to a folder that every executor can reach"
            )
        checkpoint_dir = tempfile.mkdtemp(prefix="tagtide-")
        atexit.register(shutil.rmtree, checkpoint_dir, ignore_errors=True)
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(checkpoint_dir)
    return checkpoint_dir
