"""Session helpers: a configured SparkSession and the shared work folder.

Jobs that materialise intermediate data or write tables do it under the
cluster's checkpoint folder (``spark.checkpoint.dir``), which is shared by
all executors. A local fallback is only created for ``local`` masters.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession

# Settings that suit these jobs: adaptive execution re-plans joins, merges
# small shuffle partitions and splits skewed ones; UTC keeps calendar days stable.
RECOMMENDED_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
}


def build_session(master: str = "local[*]", app_name: str = "starmart",
                  shuffle_partitions: int = 8, extra: dict[str, str] | None = None) -> SparkSession:
    """A SparkSession with the recommended settings (UI off)."""
    builder = (SparkSession.builder.master(master).appName(app_name)
               .config("spark.ui.enabled", "false")
               .config("spark.ui.showConsoleProgress", "false")
               .config("spark.sql.shuffle.partitions", str(shuffle_partitions)))
    for k, v in {**RECOMMENDED_CONF, **(extra or {})}.items():
        builder = builder.config(k, v)
    return builder.getOrCreate()


def checkpoint_dir(spark: SparkSession) -> str | None:
    """The checkpoint folder the session names, if any."""
    sc = spark.sparkContext
    found = sc.getCheckpointDir()
    if found:
        return found
    return spark.conf.get("spark.checkpoint.dir", None) or sc.getConf().get("spark.checkpoint.dir", None)


def ensure_checkpoint_dir(spark: SparkSession) -> str:
    """Return the checkpoint folder, creating a local one only on a local master."""
    found = checkpoint_dir(spark)
    sc = spark.sparkContext
    if found:
        if not sc.getCheckpointDir():
            sc.setCheckpointDir(found)
        return sc.getCheckpointDir() or found
    if not sc.master.startswith("local"):
        raise RuntimeError(
            "spark.checkpoint.dir is not set; point it at a folder shared by all executors")
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="starmart-checkpoints-"))
    return sc.getCheckpointDir()


def staged(df: DataFrame, name: str) -> DataFrame:
    """``df`` written once as Parquet in a fresh work folder and read back.

    Steps that read it again take only the columns they need, and the planner knows its size.
    """
    out = work_dir(df.sparkSession, name)
    df.write.parquet(out)
    return df.sparkSession.read.schema(df.schema).parquet(out)


def work_dir(spark: SparkSession, name: str) -> str:
    """A fresh, unique folder under the shared checkpoint folder for one run of a job."""
    root = ensure_checkpoint_dir(spark).rstrip("/")
    return f"{root}/starmart/{name}-{uuid.uuid4().hex[:12]}"
