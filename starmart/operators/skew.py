"""Joins that stay balanced when one key holds a large share of the rows.

A shuffle join sends every row of a key to one task, so a key on a third of
all rows (a placeholder email, one huge delivered file) would make one task
do a third of the work. ``hot_key_join`` finds such keys from a small
sample of the many side (the sample only picks the plan; every row is still
joined), joins the rows of those keys against a broadcast of their few
dimension rows, and joins all other rows with an ordinary shuffle join.
The broadcast holds at most ``max_hot_keys`` keys of a side that is unique
on the key, so its size is bounded.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F

# Sample this fraction of the many side; a key whose share of the sample
# reaches ``hot_share`` is treated as hot.
SAMPLE_FRACTION = 0.01
HOT_SHARE = 0.01
MAX_HOT_KEYS = 100


def hot_keys(df: DataFrame, key: str, fraction: float = SAMPLE_FRACTION,
             hot_share: float = HOT_SHARE, max_hot_keys: int = MAX_HOT_KEYS) -> list:
    """Non-null keys holding at least ``hot_share`` of a sample of ``df``, most frequent first.

    The size of the sample is summed while its keys are counted, so ``df`` is computed once.
    """
    sample = df.select(key).sample(fraction=fraction, seed=17)
    size = Observation()
    counts = sample.groupBy(key).agg(F.count(F.lit(1)).alias("n")).observe(size, F.sum("n").alias("total"))
    rows = counts.where(F.col(key).isNotNull()).orderBy(F.desc("n")).limit(max_hot_keys).collect()
    return [r[key] for r in rows if r["n"] >= hot_share * size.get["total"]]


def hot_key_join(many: DataFrame, unique: DataFrame, key: str, how: str = "inner",
                 hot: list | None = None) -> DataFrame:
    """``many.join(unique, key, how)`` for a ``unique`` side with one row per key.

    Supported ``how``: inner, left, left_semi, left_anti. Rows of hot keys
    join a broadcast of the matching ``unique`` rows; the rest shuffle.
    """
    hot = hot_keys(many, key) if hot is None else hot
    if not hot:
        return many.join(unique, key, how)
    is_hot = F.col(key).isin(hot)
    hot_rows = many.where(is_hot).join(F.broadcast(unique.where(is_hot)), key, how)
    cold_rows = many.where(F.col(key).isNull() | ~is_hot).join(unique.where(~is_hot), key, how)
    return hot_rows.unionByName(cold_rows)
