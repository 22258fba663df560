"""Session helpers: UTC time, a shared working folder, sensible defaults."""

from __future__ import annotations

import os
import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession

#: Rows of whole series that one task gets.
ROWS_PER_TASK = 100_000


def build_session(app_name: str = "flowcast", master: str | None = None,
                  shuffle_partitions: int | None = None) -> SparkSession:
    """Create (or reuse) a session configured for the telemetry jobs.

    AQE stays on so joins against the host dimension and shuffles of series
    are re-planned from runtime sizes; the session clock is UTC.
    """
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    builder = (builder
               .config("spark.sql.session.timeZone", "UTC")
               .config("spark.sql.adaptive.enabled", "true")
               .config("spark.sql.adaptive.skewJoin.enabled", "true")
               .config("spark.sql.execution.arrow.pyspark.enabled", "true")
               .config("spark.ui.enabled", "false")
               .config("spark.ui.showConsoleProgress", "false"))
    if shuffle_partitions:
        builder = builder.config("spark.sql.shuffle.partitions", str(shuffle_partitions))
    return builder.getOrCreate()


def pin_utc(spark: SparkSession) -> None:
    """All time stamps are epoch milliseconds in UTC; read and print them as UTC."""
    if spark.conf.get("spark.sql.session.timeZone", None) != "UTC":
        spark.conf.set("spark.sql.session.timeZone", "UTC")


def _checkpoint_dir(spark: SparkSession) -> str | None:
    try:
        current = spark.sparkContext.getCheckpointDir()
    except Exception:
        current = None
    if current:
        return current
    try:
        return spark.conf.get("spark.checkpoint.dir", None) or None
    except Exception:
        return None


def shared_dir(spark: SparkSession) -> str:
    """The shared folder the cluster names in ``spark.checkpoint.dir``.

    On a local master with no such setting a private temporary folder is
    created and registered, so tests and single-machine runs work; on a
    cluster the setting is required, because a machine-local folder would
    not survive the loss of an executor.
    """
    current = _checkpoint_dir(spark)
    if current:
        return current.rstrip("/")
    master = spark.sparkContext.master
    if not master.startswith("local"):
        raise RuntimeError("set spark.checkpoint.dir to a shared folder before running flowcast jobs")
    path = tempfile.mkdtemp(prefix="flowcast-")
    spark.sparkContext.setCheckpointDir(path)
    return _checkpoint_dir(spark).rstrip("/")


def run_folder(spark: SparkSession, purpose: str) -> str:
    """A fresh, unique folder under the shared folder for one run's outputs."""
    return f"{shared_dir(spark)}/{purpose}-{uuid.uuid4().hex[:12]}"


def local_path(path: str) -> str:
    """Strip a ``file:`` scheme so local paths can be checked with ``os``."""
    if path.startswith("file:"):
        path = path[5:]
        while path.startswith("//"):
            path = path[1:]
    return path


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether a file or folder exists, on any Hadoop-supported file system."""
    try:
        jvm = spark.sparkContext._jvm
        hpath = jvm.org.apache.hadoop.fs.Path(path)
        fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
        return bool(fs.exists(hpath))
    except Exception:
        return os.path.exists(local_path(path))


def tasks_for(spark: SparkSession, rows: int) -> int:
    """Number of tasks for ``rows`` rows that keeps all cores busy and a task's memory the same however many rows there are."""
    return max(2 * spark.sparkContext.defaultParallelism, -(-rows // ROWS_PER_TASK))


def spread_groups(df: DataFrame, keys: list[str], tasks: int | None = None) -> DataFrame:
    """Deal groups to ``tasks`` tasks (else as many as a shuffle has partitions), for work that is heavy on few bytes.

    Spark joins small partitions by their bytes, which would leave a whole table of short series
    to one task; it leaves a repartition with a given number as it is.
    """
    return df.repartition(tasks or int(df.sparkSession.conf.get("spark.sql.shuffle.partitions")), *keys)


def ship_modules(*modules) -> None:
    """Send these modules' code with the tasks that call into them.

    Grouped pandas functions are pickled by reference to their module by
    default, which requires the package on every worker; pickling the
    small model modules by value lets jobs run where only the driver has
    the package installed.
    """
    from pyspark import cloudpickle

    for m in modules:
        try:
            cloudpickle.register_pickle_by_value(m)
        except ValueError:
            pass
