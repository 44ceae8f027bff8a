"""Session helpers: a local session for development and the shared work folder.

Jobs that write intermediate tables, stream checkpoints or lineage cuts put
them under the folder the cluster names in ``spark.checkpoint.dir``.  That
folder must be shared storage (HDFS, object store) on a cluster; only a
local-mode session may fall back to a scratch folder of its own.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession

# Settings every job relies on: UTC timestamps, runtime re-planning,
# last-key-wins parsing of JSON objects with repeated keys, stream state
# on disk, because the arrival monitor remembers every message, and no constraint
# propagation: for the join of leads with plans the optimizer would infer so many
# constraints that planning does not end.
SESSION_SETTINGS = {
    "spark.sql.constraintPropagation.enabled": "false",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.variant.allowDuplicateKeys": "true",
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
}


def local_session(cores: int = 8, shuffle_partitions: int = 8, app: str = "leadlake") -> SparkSession:
    """A local-mode session for development, tests and single-node runs."""
    builder = (
        SparkSession.builder.master(f"local[{cores}]")
        .appName(app)
        .config("spark.ui.enabled", "false")
        .config("spark.sql.shuffle.partitions", str(shuffle_partitions))
        .config("spark.driver.memory", "8g")
    )
    for key, value in SESSION_SETTINGS.items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    spark.sparkContext.setLogLevel("ERROR")
    return spark


def apply_settings(spark: SparkSession) -> None:
    """Set the session options the jobs depend on (idempotent)."""
    for key, value in SESSION_SETTINGS.items():
        if key == "spark.sql.adaptive.skewJoin.enabled":
            continue
        spark.conf.set(key, value)


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder for checkpoints and written intermediate tables.

    Read from ``spark.checkpoint.dir`` (or the context's checkpoint folder).
    When neither is set, a local-mode session gets a fresh scratch folder,
    which is also registered as its checkpoint folder; a cluster session
    without the setting is refused, because a machine-local folder would not
    survive the loss of an executor.
    """
    context = spark.sparkContext
    root = context.getConf().get("spark.checkpoint.dir") or context.getCheckpointDir()
    if root:
        return root.rstrip("/")
    if not (context.master or "").startswith("local"):
        raise RuntimeError(
            "spark.checkpoint.dir is not set; point it at shared storage before running jobs"
        )
    root = tempfile.mkdtemp(prefix="leadlake-")
    context.setCheckpointDir(root)
    return root


def new_work_dir(spark: SparkSession, name: str) -> str:
    """A fresh, unique folder under the checkpoint root for one job run."""
    return f"{checkpoint_root(spark)}/{name}-{uuid.uuid4().hex[:12]}"


def _file_system(spark: SparkSession, path: str):
    """The path and its file system; a path without a scheme lies where Spark itself would write it."""
    hadoop_path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path, hadoop_path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())


def list_dirs(spark: SparkSession, path: str) -> list[str]:
    """Names of the sub-folders of a folder (empty when it does not exist)."""
    folder, fs = _file_system(spark, path)
    if not fs.exists(folder):
        return []
    return sorted(s.getPath().getName() for s in fs.listStatus(folder) if s.isDirectory())


def make_dir(spark: SparkSession, path: str) -> None:
    """Create a folder and its parents."""
    folder, fs = _file_system(spark, path)
    fs.mkdirs(folder)


def committed_dirs(spark: SparkSession, path: str, marker: str = "_SUCCESS") -> list[str]:
    """Names of the sub-folders whose write was finished, the last finished one at the end."""
    pattern, fs = _file_system(spark, f"{path}/*/{marker}")
    depth = marker.count("/") + 1
    found = []
    for status in fs.globStatus(pattern) or []:
        folder = status.getPath()
        for _ in range(depth):
            folder = folder.getParent()
        found.append((status.getModificationTime(), folder.getName()))
    return [name for _, name in sorted(found)]


def spread(df, rows_each: int | None = None):
    """Spread a frame over the session's parallelism when its scan yields fewer partitions.

    A table stored as a few large files (or one row group) scans as a few
    tasks, which would leave the per-row work - JSON parsing above all - on
    a few cores.  Large tables already scan as many partitions and are
    returned untouched, so this adds no shuffle at scale. With ``rows_each``, which
    counts the rows first, there are also enough partitions for about so many rows each.
    """
    target = df.sparkSession.sparkContext.defaultParallelism
    if rows_each:
        target = max(target, -(-df.count() // rows_each))
    if df.rdd.getNumPartitions() < target:
        return df.repartition(target)
    return df
