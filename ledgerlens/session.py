"""Session helpers: a configured SparkSession and the shared checkpoint folder."""

from __future__ import annotations

import uuid

from pyspark.sql import SparkSession


def build_session(master: str = "local[*]", shuffle_partitions: int = 8, app_name: str = "ledgerlens") -> SparkSession:
    """Session with AQE on, UTC session zone and the UI off.

    On a cluster the master comes from spark-submit; pass ``master=None`` then.
    """
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    return (
        builder.config("spark.sql.shuffle.partitions", str(shuffle_partitions))
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.ui.enabled", "false")
        .getOrCreate()
    )


def checkpoint_dir(spark: SparkSession, fallback: str | None = None) -> str:
    """The shared checkpoint folder named by ``spark.checkpoint.dir``.

    When the session names none, ``fallback`` is used if given (tests pass a
    scratch folder); otherwise a folder inside the session's warehouse
    location, which a cluster keeps on shared storage.
    """
    current = spark.conf.get("spark.checkpoint.dir", None)
    if not current:
        if (chosen := spark.sparkContext.getCheckpointDir()) is not None:
            return chosen
        current = fallback or spark.conf.get("spark.sql.warehouse.dir").rstrip("/") + "/_checkpoints"
    spark.sparkContext.setCheckpointDir(current)
    return current


def new_folder(spark: SparkSession, name: str) -> str:
    """A path not used before, in the folder that the whole cluster shares."""
    return f"{checkpoint_dir(spark).rstrip('/')}/{name}-{uuid.uuid4().hex}"
