"""Session settings the jobs rely on, and where they keep durable state."""

from __future__ import annotations

from pyspark.sql import SparkSession

# Settings every job assumes: UTC for dates and hour buckets, adaptive
# execution for runtime re-planning (partition coalescing and skew splits),
# and JSON objects whose keys repeat still parse.
JOB_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.variant.allowDuplicateKeys": "true",
}


def build_session(master: str | None = None, app_name: str = "opswatch", **conf: str) -> SparkSession:
    """A session with the job settings; extra ``conf`` entries win."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in {**JOB_CONF, "spark.ui.enabled": "false", **conf}.items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    apply_job_conf(spark)
    return spark


def apply_job_conf(spark: SparkSession) -> None:
    """Apply the runtime SQL settings the jobs depend on to an existing session."""
    for key, value in JOB_CONF.items():
        spark.conf.set(key, value)


def state_root(spark: SparkSession) -> str:
    """The shared folder for stream state, stream checkpoints and result tables.

    It is the same for every application, so scheduled runs find what earlier
    ones have stored: the setting ``spark.opswatch.stateDir``, else the
    cluster's ``spark.checkpoint.dir`` as configured (Spark's own checkpoints
    go to a random folder below it), else the warehouse folder.
    """
    conf = spark.sparkContext.getConf()
    root = conf.get("spark.opswatch.stateDir") or conf.get("spark.checkpoint.dir") or spark.conf.get("spark.sql.warehouse.dir")
    return f"{root.rstrip('/')}/opswatch"
