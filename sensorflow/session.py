"""Session helpers: sensible defaults and the shared checkpoint folder."""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession

# Settings every job relies on: UTC session time so epoch arithmetic and
# window bounds are zone-free, and adaptive execution so shuffle partition
# counts and skewed partitions are re-planned from runtime statistics.
DEFAULT_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.ui.enabled": "false",
}


def build_session(master: str | None = None, app_name: str = "sensorflow",
                  shuffle_partitions: int | None = None,
                  extra_conf: dict[str, str] | None = None) -> SparkSession:
    """Create (or reuse) a SparkSession with the defaults above.

    On a cluster leave ``master`` unset so the launcher decides; tests pass
    ``local[*]``.
    """
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    conf = dict(DEFAULT_CONF)
    if shuffle_partitions:
        conf["spark.sql.shuffle.partitions"] = str(shuffle_partitions)
    conf.update(extra_conf or {})
    for key, value in conf.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


# Private fallback folders, per application, for sessions started without
# ``spark.checkpoint.dir`` (local runs).
_FALLBACK_ROOTS: dict[str, str] = {}


def checkpoint_root(spark: SparkSession) -> str:
    """Return the shared checkpoint folder named by ``spark.checkpoint.dir``.

    A cluster names a folder every executor can reach; jobs write staged
    outputs and stream checkpoints under it.  A local run without the setting
    gets a private folder, once per application.
    """
    root = spark.conf.get("spark.checkpoint.dir", None)
    if root:
        return root
    if not spark.sparkContext.master.startswith("local"):
        raise ValueError("set spark.checkpoint.dir to a folder that the driver and all executors share")
    app = spark.sparkContext.applicationId
    if app not in _FALLBACK_ROOTS:
        _FALLBACK_ROOTS[app] = tempfile.mkdtemp(prefix="sensorflow-ckpt-")
    return _FALLBACK_ROOTS[app]


def scratch_path(spark: SparkSession, name: str) -> str:
    """A folder name, never used before, under the checkpoint root."""
    return f"{checkpoint_root(spark).rstrip('/')}/{name}-{uuid.uuid4().hex}"


def staged(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` under the checkpoint root and read it back.

    Later steps start from files that every executor can read, so a lost
    executor costs its running tasks only, and the rows are worked out once.
    """
    path = scratch_path(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
