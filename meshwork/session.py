"""Session set-up and shared work folders.

Every iterative or resumable job in this package cuts its lineage by writing
to the shared folder that the cluster names in ``spark.checkpoint.dir``. The
folder is read from the running session; a private one is created only when
the setting is missing *and* Spark runs in local mode (tests, laptops).
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession

# Settings every job here assumes: adaptive execution (runtime coalescing and
# skew-join splitting), UTC timestamps, no web UI.
DEFAULT_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.ui.enabled": "false",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
}


def build_session(
    master: str = "local[*]",
    app_name: str = "meshwork",
    shuffle_partitions: int | None = None,
    conf: dict[str, str] | None = None,
) -> SparkSession:
    """Create (or reuse) a session with the settings the jobs rely on.

    The cluster's own ``spark.sql.shuffle.partitions`` holds unless
    ``shuffle_partitions`` is given.
    """
    builder = SparkSession.builder.master(master).appName(app_name)
    settings = dict(DEFAULT_CONF)
    if shuffle_partitions is not None:
        settings["spark.sql.shuffle.partitions"] = str(shuffle_partitions)
    settings.update(conf or {})
    for key, value in settings.items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    spark.sparkContext.setLogLevel("ERROR")
    return spark


def checkpoint_dir(spark: SparkSession) -> str:
    """Return the shared checkpoint folder, creating a private one only locally.

    On a cluster the folder must be shared storage (HDFS, object store) named
    by ``spark.checkpoint.dir``; a missing setting there is an error rather
    than a silent fall-back to a machine-local temporary folder.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    configured = spark.conf.get("spark.checkpoint.dir", None) or sc.getConf().get(
        "spark.checkpoint.dir"
    )
    if configured:
        sc.setCheckpointDir(configured)
        return sc.getCheckpointDir() or configured
    if not sc.master.startswith("local"):
        raise RuntimeError(
            "spark.checkpoint.dir is not set; iterative jobs need a shared folder "
            "that survives the loss of an executor"
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="meshwork-ckpt-"))
    return sc.getCheckpointDir()


def new_work_dir(spark: SparkSession, name: str) -> str:
    """A fresh folder under the shared checkpoint folder for one job run."""
    base = checkpoint_dir(spark).rstrip("/")
    return f"{base}/meshwork-{name}-{uuid.uuid4().hex[:12]}"


def broadcast_row_limit(spark: SparkSession, row_bytes: int) -> int:
    """Largest row count of ``row_bytes``-wide rows that may be broadcast.

    Derived from ``spark.sql.autoBroadcastJoinThreshold`` so a cluster that
    disables or shrinks broadcasting is respected.
    """
    raw = spark.conf.get("spark.sql.autoBroadcastJoinThreshold", "10485760")
    text = str(raw).strip().lower()
    units = {"b": 1, "k": 1 << 10, "kb": 1 << 10, "m": 1 << 20, "mb": 1 << 20, "g": 1 << 30, "gb": 1 << 30}
    factor = 1
    for suffix in sorted(units, key=len, reverse=True):
        if text.endswith(suffix):
            factor = units[suffix]
            text = text[: -len(suffix)]
            break
    limit = int(float(text) * factor)
    if limit <= 0:
        return 0
    return max(limit // max(row_bytes, 1), 0)
