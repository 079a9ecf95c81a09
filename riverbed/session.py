"""Session construction and the shared working folder.

Jobs that write intermediate tables, checkpoints or models put them under the
folder the cluster names in ``spark.checkpoint.dir``. Only when that setting is
absent (a laptop or a test run) is a private temporary folder created and
registered as the checkpoint directory.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession

# Settings every riverbed job relies on: UTC for any wall-clock rendering and
# adaptive execution so that shuffles are coalesced, skewed join partitions are
# split and small join sides are broadcast only after their real size is known.
DEFAULT_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.ui.enabled": "false",
    # Streaming state in RocksDB: off-heap, spills to local disk, checkpointed
    # incrementally, and required by the per-key stateful processors.
    "spark.sql.streaming.stateStore.providerClass":
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
}


def build_session(app_name: str = "riverbed", master: str | None = None,
                  shuffle_partitions: int | None = None,
                  extra_conf: dict | None = None) -> SparkSession:
    """Create or reuse a session with riverbed's defaults applied."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    conf = dict(DEFAULT_CONF)
    if shuffle_partitions:
        conf["spark.sql.shuffle.partitions"] = str(shuffle_partitions)
    conf.update(extra_conf or {})
    for k, v in conf.items():
        builder = builder.config(k, v)
    return builder.getOrCreate()


def checkpoint_root(spark: SparkSession) -> str:
    """The shared checkpoint folder of the cluster.

    Read from the running context or from ``spark.checkpoint.dir``. When neither
    is set, a private temporary folder is created and registered, which is only
    appropriate for single-machine runs such as tests.
    """
    try:
        sc = spark.sparkContext
    except Exception:
        # Spark Connect sessions have no context; the setting is the source.
        configured = spark.conf.get("spark.checkpoint.dir", None)
        if not configured:
            raise RuntimeError("set spark.checkpoint.dir to a folder shared by the cluster")
        return configured.rstrip("/")
    current = sc.getCheckpointDir()
    if current:
        return current.rstrip("/")
    configured = sc.getConf().get("spark.checkpoint.dir", None)
    if not configured:
        if not sc.master.startswith("local") or sc.master.startswith("local-cluster"):
            raise RuntimeError("set spark.checkpoint.dir to a folder shared by the cluster")
        configured = tempfile.mkdtemp(prefix="riverbed-")
    sc.setCheckpointDir(configured)
    return sc.getCheckpointDir().rstrip("/")


def work_path(spark: SparkSession, *parts: str, fresh: bool = True) -> str:
    """A path under the checkpoint folder; ``fresh`` appends a unique suffix."""
    tail = "/".join(parts)
    if fresh:
        tail = f"{tail}-{uuid.uuid4().hex[:12]}" if tail else uuid.uuid4().hex[:12]
    return f"{checkpoint_root(spark)}/{tail}"


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether a file or folder exists, in any store that Spark reads."""
    where = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    return where.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).exists(where)


def scale_conf(input_bytes: int, total_cores: int, target_partition_bytes: int = 256 << 20,
               broadcast_bytes: int = 64 << 20) -> dict:
    """Settings sized for a job reading ``input_bytes`` on ``total_cores``.

    Scan splits and shuffle partitions aim at ``target_partition_bytes`` each
    (so a task's share fits executor memory and spills rarely), never fewer
    than two waves of tasks; adaptive execution then coalesces small
    partitions and splits skewed ones around the same size. Joins broadcast a
    side automatically only below ``broadcast_bytes`` of measured size.
    """
    partitions = max(2 * total_cores, -(-input_bytes // target_partition_bytes))
    return {
        "spark.sql.files.maxPartitionBytes": str(target_partition_bytes),
        "spark.sql.shuffle.partitions": str(partitions),
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": str(target_partition_bytes),
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": str(4 * target_partition_bytes),
        "spark.sql.autoBroadcastJoinThreshold": str(broadcast_bytes),
        "spark.sql.adaptive.autoBroadcastJoinThreshold": str(broadcast_bytes),
    }
