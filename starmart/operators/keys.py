"""Gap-free surrogate ids in a given order, without a single-partition sort.

Rows are range-partitioned on the order columns and sorted inside each
partition, so partition i holds only keys below those of partition i+1.
Each row's position inside its partition comes from
``monotonically_increasing_id``; one small aggregate counts the rows per
partition, and a prefix sum of those counts (one row per partition, a
proven size bound, so it is broadcast) turns positions into global ids.

The partitioned frame is staged in the cluster's checkpoint folder
first, so the counts and the ids are computed from the same materialised
partitions even if executors are lost or adaptive execution would re-plan.
The counts read only the two position columns of the staged files.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from starmart.session import staged


def _order_columns(order: Sequence[str | Column]) -> list[Column]:
    return [F.col(c) if isinstance(c, str) else c for c in order]


def with_sequence_ids(df: DataFrame, order: Sequence[str | Column], id_col: str,
                      start: int | Column = 1, num_partitions: int | None = None) -> DataFrame:
    """Add ``id_col`` = start, start+1, ... following ``order`` ascending.

    Rows that tie on ``order`` get consecutive ids in an unspecified order.
    ``start`` may be a literal or a column holding one value for all rows.
    """
    spark = df.sparkSession
    n = num_partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    cols = _order_columns(order)
    tagged = (df.repartitionByRange(max(n, 1), *cols)
              .sortWithinPartitions(*cols)
              .withColumn("_seq_part", F.spark_partition_id())
              .withColumn("_seq_pos", F.monotonically_increasing_id()))
    tagged = staged(tagged, "numbered_rows")
    counts = tagged.groupBy("_seq_part").agg(
        F.count(F.lit(1)).alias("_seq_n"), F.min("_seq_pos").alias("_seq_first"))
    before = Window.orderBy("_seq_part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.select(
        "_seq_part", "_seq_first",
        F.coalesce(F.sum("_seq_n").over(before), F.lit(0)).alias("_seq_offset"))
    first = F.lit(start) if not isinstance(start, Column) else start
    out = tagged.join(F.broadcast(offsets), "_seq_part")
    out = out.withColumn(
        id_col,
        (first.cast("long") + F.col("_seq_offset") + (F.col("_seq_pos") - F.col("_seq_first"))),
    )
    return out.drop("_seq_part", "_seq_pos", "_seq_first", "_seq_offset")


def label_ids(labels: DataFrame, label_col: str, id_col: str,
              start: int | Column = 1, order: Sequence[str] = ()) -> DataFrame:
    """Number distinct labels start, start+1, ... by the columns ``order``, then in ascending binary order."""
    return with_sequence_ids(labels, [*order, label_col], id_col, start).select(id_col, label_col)
