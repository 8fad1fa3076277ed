"""Session settings the jobs expect.

On a cluster the session comes from the deployment, which also names the
shared checkpoint and warehouse folders.  ``local_session`` builds an
equivalent single-machine session for development and tests.
"""

from __future__ import annotations

from pyspark.sql import SparkSession

JOB_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.ansi.enabled": "true",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
}


def local_session(
    master: str = "local[*]",
    shuffle_partitions: int = 8,
    warehouse_dir: str | None = None,
    checkpoint_dir: str | None = None,
    app_name: str = "ledgerkit",
    extra: dict[str, str] | None = None,
) -> SparkSession:
    """A local session with the job settings, the UI off and UTC time."""
    b = (
        SparkSession.builder.master(master)
        .appName(app_name)
        .config("spark.ui.enabled", "false")
        .config("spark.sql.shuffle.partitions", str(shuffle_partitions))
        .config("spark.driver.memory", "8g")
        # One machine lists a few hundred day partitions faster itself than
        # through a distributed listing job.
        .config("spark.sql.sources.parallelPartitionDiscovery.threshold", "4096")
    )
    for k, v in JOB_CONF.items():
        b = b.config(k, v)
    if warehouse_dir:
        b = b.config("spark.sql.warehouse.dir", warehouse_dir)
    if checkpoint_dir:
        b = b.config("spark.checkpoint.dir", checkpoint_dir)
    for k, v in (extra or {}).items():
        b = b.config(k, v)
    spark = b.getOrCreate()
    spark.sparkContext.setLogLevel("ERROR")
    if checkpoint_dir and not spark.sparkContext.getCheckpointDir():
        spark.sparkContext.setCheckpointDir(checkpoint_dir)
    return spark
