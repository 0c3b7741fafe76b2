"""Session helpers: building a session, output locations and lineage cuts."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

# Configuration key naming the folder where jobs write tables, exports and models.
OUTPUT_DIR_CONF = "houselift.output.dir"


def build_session(app_name: str = "houselift", master: str | None = None,
                  shuffle_partitions: int | None = None) -> SparkSession:
    """Create (or reuse) a session with the settings the jobs assume.

    Adaptive execution stays on so joins pick broadcast or sort-merge at run
    time and skewed partitions are split; the session time zone is pinned to
    UTC so calendar days are UTC days.
    """
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    builder = (builder
               .config("spark.sql.adaptive.enabled", "true")
               .config("spark.sql.adaptive.skewJoin.enabled", "true")
               .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
               .config("spark.sql.session.timeZone", "UTC")
               .config("spark.ui.enabled", "false"))
    if shuffle_partitions:
        builder = builder.config("spark.sql.shuffle.partitions", str(shuffle_partitions))
    return builder.getOrCreate()


def output_root(spark: SparkSession) -> str:
    """Folder for job outputs: ``houselift.output.dir`` or the warehouse."""
    configured = spark.conf.get(OUTPUT_DIR_CONF, None)
    if configured:
        return configured.rstrip("/")
    return spark.conf.get("spark.sql.warehouse.dir").rstrip("/") + "/houselift"


def output_path(spark: SparkSession, *parts: str) -> str:
    return "/".join([output_root(spark), *parts])


def checkpoint_dir(spark: SparkSession) -> str:
    """The shared checkpoint folder; set from the session configuration.

    ``spark.checkpoint.dir`` names the cluster's shared folder. A local session without
    it uses a folder under its own output root; elsewhere that folder might be one
    machine's own, so the setting is required.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if not configured and not sc.master.startswith("local"):
        raise ValueError("spark.checkpoint.dir must name a folder that all machines share")
    sc.setCheckpointDir(configured or output_path(spark, "_checkpoints"))
    return sc.getCheckpointDir()


def materialize(df: DataFrame) -> DataFrame:
    """Cut lineage by a reliable checkpoint to the shared checkpoint folder.

    Used before a DataFrame is read several times (model fitting, repeated
    evaluations), so lost executors recompute from the checkpoint, not from
    the raw inputs.
    """
    checkpoint_dir(df.sparkSession)
    return df.checkpoint(eager=True)
