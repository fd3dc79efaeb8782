"""Session construction and shared-storage locations."""

from __future__ import annotations

import uuid

from pyspark.sql import SparkSession

PUBLISH_CONF = "spark.flocklens.publishDir"


def build_session(app_name: str = "flocklens", master: str | None = None,
                  shuffle_partitions: int | None = None) -> SparkSession:
    """A session with the settings every job here assumes.

    UTC session time, adaptive execution with skew-join splitting, and the
    Spark UI off.  On a cluster, leave ``master`` unset and let the launcher
    supply it.
    """
    builder = (SparkSession.builder.appName(app_name)
               .config("spark.ui.enabled", "false")
               .config("spark.ui.showConsoleProgress", "false")
               .config("spark.sql.session.timeZone", "UTC")
               .config("spark.sql.adaptive.enabled", "true")
               .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
               .config("spark.sql.adaptive.skewJoin.enabled", "true"))
    if master:
        builder = builder.master(master)
    if shuffle_partitions:
        builder = builder.config("spark.sql.shuffle.partitions", str(shuffle_partitions))
    return builder.getOrCreate()


def shared_dir(spark: SparkSession) -> str:
    """The cluster-wide scratch folder named by ``spark.checkpoint.dir``.

    Jobs cut lineage and stage intermediate tables there, never on a
    machine-local path.  Raises when the setting is missing.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current.rstrip("/")
    path = spark.conf.get("spark.checkpoint.dir", None) or sc.getConf().get(
        "spark.checkpoint.dir", None)
    if not path:
        raise RuntimeError("spark.checkpoint.dir is not set; jobs need a shared folder")
    sc.setCheckpointDir(path)
    return sc.getCheckpointDir().rstrip("/")


def publish_dir(spark: SparkSession, name: str) -> str:
    """A fresh folder for one published result of one run.

    The root is ``spark.flocklens.publishDir`` when set, otherwise a
    ``published`` folder under the shared checkpoint folder.  Each call gets
    its own run folder, so concurrent or repeated runs never overwrite a
    result another reader still lists.
    """
    root = spark.conf.get(PUBLISH_CONF, None) or f"{shared_dir(spark)}/published"
    return f"{root.rstrip('/')}/{name}/run-{uuid.uuid4().hex}"
