"""Writing report outputs: KPI exports and chart datasets as CSV files.

The folder of an output holds its newest complete copy and nothing else; earlier
copies are moved aside, not deleted. Outputs are aggregated results (one row
per group), so each is written as a single ordered file.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable, Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

OUTPUT_COUNTS_SCHEMA = T.StructType([
    T.StructField("output", T.StringType()), T.StructField("rows", T.LongType()),
])


def write_csv_output(df: DataFrame, out_dir: str, name: str) -> str:
    """Write ``df`` as a comma-separated file with a header to ``<out_dir>/<name>``; return that folder.

    Rows are in ``position`` order if there is one. An earlier export moves to
    ``<out_dir>/_earlier`` once the new one is complete.
    """
    spark, run = df.sparkSession, uuid.uuid4().hex[:12]
    root = out_dir.rstrip("/")
    one = df.repartition(1)
    if "position" in df.columns:
        one = one.sortWithinPartitions("position")
    one.write.option("header", True).option("escape", '"').csv(f"{root}/_new/{name}-{run}")
    path = spark._jvm.org.apache.hadoop.fs.Path
    files = path(root).getFileSystem(spark._jsc.hadoopConfiguration())
    target = path(f"{root}/{name}")
    if files.exists(target):
        files.mkdirs(path(f"{root}/_earlier"))
        _moved(files, target, path(f"{root}/_earlier/{name}-{run}"))
    _moved(files, path(f"{root}/_new/{name}-{run}"), target)
    return f"{root}/{name}"


def _moved(files, source, target) -> None:
    if not files.rename(source, target):
        raise OSError(f"cannot move {source} to {target}")


def read_csv_output(spark: SparkSession, out_dir: str, name: str) -> DataFrame:
    """An export, all columns as text."""
    return spark.read.option("header", True).option("escape", '"').csv(f"{out_dir.rstrip('/')}/{name}")


def export_outputs(spark: SparkSession, outputs: Mapping[str, Callable[[], DataFrame]],
                   out_dir: str) -> tuple[dict[str, DataFrame], DataFrame]:
    """Compute, write and read back each output; return them and a row-count summary."""
    results: dict[str, DataFrame] = {}
    counts = []
    for name, make in outputs.items():
        df = make()
        write_csv_output(df, out_dir, name)
        back = read_csv_output(spark, out_dir, name)
        results[name] = df
        counts.append((name, back.count()))
    summary = spark.createDataFrame(counts, OUTPUT_COUNTS_SCHEMA)
    return results, summary.orderBy(F.col("output"))
