"""Session construction and the shared working folder.

Jobs that must persist intermediate results (landing zones, published tables, lineage
cuts for iterative algorithms) write below the folder the cluster names in
``spark.checkpoint.dir``. The folder is read from the running session; it is never a
machine-local temporary folder chosen by the library.
"""

from __future__ import annotations

import uuid

from pyspark.sql import SparkSession

DEFAULT_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.ui.enabled": "false",
}


def build_session(master: str = "local[*]", app_name: str = "trialmart",
                  conf: dict[str, str] | None = None) -> SparkSession:
    """Create (or reuse) a session with the settings the jobs assume.

    ``conf`` entries override the defaults; on a cluster pass the shared
    ``spark.checkpoint.dir`` and a ``spark.sql.shuffle.partitions`` sized to the data.
    """
    builder = SparkSession.builder.master(master).appName(app_name)
    for key, value in {**DEFAULT_CONF, **(conf or {})}.items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    checkpoint_dir = (conf or {}).get("spark.checkpoint.dir")
    if checkpoint_dir and spark.sparkContext.getCheckpointDir() is None:
        spark.sparkContext.setCheckpointDir(checkpoint_dir)
    return spark


def shared_dir(spark: SparkSession) -> str:
    """The cluster-wide folder for job outputs: what ``spark.checkpoint.dir`` names.

    Every application that has the setting gets the same folder, so that landings, tables and
    stream state are found again. Spark's own checkpoints go into a subfolder of each application.
    Without the setting, the session's checkpoint folder is used; without that, this raises.
    """
    configured, current = spark.conf.get("spark.checkpoint.dir", None), spark.sparkContext.getCheckpointDir()
    if not (configured or current):
        raise RuntimeError("spark.checkpoint.dir is not set; name a shared folder for job outputs")
    if not current:
        spark.sparkContext.setCheckpointDir(configured)
    return (configured or current).rstrip("/")


def new_run_dir(spark: SparkSession, job: str) -> str:
    """A fresh folder below the shared folder for one run of ``job``."""
    return f"{shared_dir(spark)}/{job}-{uuid.uuid4().hex[:12]}"


def cut_lineage(df):
    """Materialise ``df`` into the shared checkpoint folder and return the reloaded frame.

    Iterative jobs call this each round so that plans and recomputation stay bounded
    and a lost executor only costs the current round. Raises when no folder is set.
    """
    shared_dir(df.sparkSession)
    return df.checkpoint(eager=True)
