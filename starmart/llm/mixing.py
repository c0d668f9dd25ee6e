"""Mixing sources to target weights, dealt out to shards.

The documents of a source are laid end to end in a random order and cut into blocks of equal
numbers of words. A source's target is a quota of such blocks. A splitting tree parts all
quotas among the output shards: each node draws the blocks of its left half from the
multivariate hypergeometric distribution, as if all blocks had been shuffled, so quotas
hold exactly and shards are random samples of the mix. Every shard then draws its blocks
from the source's permuted ones, which no other shard draws, and has them in an order of its own.

A source that is to give more than it has starts over with another permutation.

Only the plan is made on the driver: a few numbers for each source, and one for each source and shard.
All work on documents is built-in DataFrame functions. The place of a document in its source is a running
total within one of many bins, plus the words in the bins before it, so no source is gathered in one task.
"""

from __future__ import annotations

import json
import math
import random
from collections.abc import Sequence

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from starmart.session import work_dir

WORD = r"[^\x20\x09-\x0D]+"

MOST_PASSES = 2
SEED = 17

BLOCK_WORDS = 1024
# A small source has smaller blocks, so that its quota can come near the target.
LEAST_BLOCKS = 1000
# The drawing of quotas takes at most 1e9 blocks.
MOST_BLOCKS = 400_000_000

SHARD_WORDS = 100_000_000
LEAST_SHARDS, MOST_SHARDS = 8, 4096

BIN_ROWS = 5_000

_PLAN = ("array<struct<source: string, number: int, source_size: bigint, target: double, block_words: bigint, "
         "blocks: bigint, drawn: bigint, steps: array<bigint>, shifts: array<bigint>, ends: array<bigint>>>")


def target_sizes(sizes: Sequence[int], weights: Sequence[float], share: float, most: float = MOST_PASSES) -> list[float]:
    """How many words each source should give, ``share`` times all words in total, by weight.

    No source gives more than ``most`` times its size; what is above goes to the others by weight.
    """
    targets, left = [0.0] * len(sizes), share * sum(sizes)
    # Sources reach their limit in this order.
    order = sorted(range(len(sizes)), key=lambda i: sizes[i] / weights[i])
    open_weight = math.fsum(weights)
    for i in order:
        targets[i] = min(most * sizes[i], left * weights[i] / open_weight)
        left -= targets[i]
        open_weight -= weights[i]
    return targets


def split_quotas(quotas: np.ndarray, shards: int, rng: np.random.Generator) -> list[np.ndarray]:
    """The blocks of each source for each of ``shards`` shards, which get as many blocks as each other, or one more."""
    if shards == 1:
        return [quotas]
    left = shards // 2
    drawn = rng.multivariate_hypergeometric(quotas, int(quotas.sum()) * left // shards, method="marginals")
    return split_quotas(drawn, left, rng) + split_quotas(quotas - drawn, shards - left, rng)


def _permutation(blocks: int, rng: random.Random) -> tuple[int, int]:
    """Step and shift so that block * step + shift, modulo ``blocks``, is a permutation."""
    while math.gcd(step := rng.randrange(blocks) | 1, blocks) != 1:
        pass
    return step % blocks, rng.randrange(blocks)


def _planned(sizes: list[tuple[str | None, int]], weights: Sequence[float], share: float, shards: int | None) -> list[dict]:
    sizes = sorted(sizes, key=lambda x: (x[0] is None, x[0] or ""))
    total = sum(n for _, n in sizes)
    targets = target_sizes([n for _, n in sizes], [weights[i % len(weights)] for i in range(len(sizes))], share)
    least = -(-total * MOST_PASSES // MOST_BLOCKS)
    plan = []
    for number, ((source, size), target) in enumerate(zip(sizes, targets)):
        words = max(1, least, min(BLOCK_WORDS, size // LEAST_BLOCKS))
        blocks = -(-size // words)
        passes = min(MOST_PASSES - 1, int(target // size)) if size else 0
        rng = random.Random(f"{SEED} {source!r}")
        turns = [_permutation(blocks, rng) if blocks else (0, 0) for _ in range(MOST_PASSES)]
        plan.append({"source": source, "number": number, "source_size": size, "target": target, "block_words": words,
                     "blocks": blocks, "steps": [a for a, _ in turns], "shifts": [b for _, b in turns],
                     "drawn": min(MOST_PASSES * blocks, passes * blocks + round((target - passes * size) / words))})
    shards = shards or min(MOST_SHARDS, max(LEAST_SHARDS, int(share * total) // SHARD_WORDS))
    dealt = split_quotas(np.array([x["drawn"] for x in plan], np.int64), shards, np.random.default_rng(SEED)) if plan else []
    for x, own in zip(plan, np.cumsum(dealt, axis=0).T.tolist() if plan else []):
        x["ends"] = own
    return plan


def _pieces() -> Column:
    """What the mix takes of a document that begins at word ``begin`` of its source."""
    # A draw's shard is the number of shards that end at or before it; found by halving.
    shard = f"""aggregate(sequence({MOST_SHARDS.bit_length()}, 0, -1), 0, (n, bit) ->
        if(get(ends, n + shiftleft(1, bit) - 1) <= draw, n + shiftleft(1, bit), n))"""
    return F.expr(f"""flatten(transform(if(size = 0, array(), sequence(begin div block_words, (begin + size - 1) div block_words)),
        block -> transform(
          filter(transform(sequence(0, {MOST_PASSES - 1}), pass -> pass * blocks + (block * steps[pass] + shifts[pass]) % blocks),
                 draw -> draw < drawn),
          draw -> struct({shard} as shard, xxhash64(number, draw) as place,
                         greatest(begin, block * block_words) - begin as start,
                         least(begin + size, (block + 1) * block_words) - greatest(begin, block * block_words) as words))))""")


def _plan_table(spark: SparkSession, plan: list[dict]) -> DataFrame:
    return spark.range(1).select(F.inline(F.from_json(F.lit(json.dumps(plan)), _PLAN)))


def mixed(docs: DataFrame, weights: Sequence[float], share: float, shards: int | None = None,
          columns: list[str] | None = None, id_column: str = "doc_id", text_column: str = "text",
          source_column: str = "source") -> DataFrame:
    """row (a struct of ``columns``, all by default), size, source_size, target and pieces of every row of ``docs``.

    Sizes are in words. ``weights`` go to the sources by code point, null last, and start over if there are
    more sources. A piece has its ``shard``, its ``place`` in the order of the shard, and the first
    word and number of words that the mix takes from the document. No word is taken more than
    ``MOST_PASSES`` times. Null and empty texts have no words and no pieces; repeated rows
    are documents of their own. The same rows always give the same mix, in any order and partitioning.
    """
    spark = docs.sparkSession
    n_bins = -(-docs.count() // BIN_ROWS)
    source, text = F.col(f"`{source_column}`"), F.col(f"`{text_column}`")
    size = F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("long")
    rows = docs.select(F.struct(*(F.col(f"`{c}`") for c in columns or docs.columns)).alias("row"), source.alias("of"),
                       size.alias("size"), F.xxhash64(F.col(f"`{id_column}`"), text).alias("key"))
    rows = rows.withColumn("bin", F.pmod("key", F.lit(max(1, n_bins))))
    folder = work_dir(spark, "mixing")
    rows.groupBy("of", "bin").agg(F.sum("size").alias("words")).write.parquet(folder)
    bins = spark.read.schema("of string, bin long, words long").parquet(folder)
    sizes = [tuple(x) for x in bins.groupBy("of").agg(F.sum("words")).collect()]
    plan = F.broadcast(_plan_table(spark, _planned(sizes, weights, share, shards)))
    before = Window.partitionBy("number").orderBy("bin").rowsBetween(Window.unboundedPreceding, -1)
    bins = bins.join(plan.select("source", "number"), F.col("of").eqNullSafe(F.col("source"))).select(
        "number", "bin", F.coalesce(F.sum("words").over(before), F.lit(0)).alias("bin_begin"))
    within = Window.partitionBy("number", "bin").orderBy("key", "size").rowsBetween(Window.unboundedPreceding, -1)
    rows = rows.join(plan, F.col("of").eqNullSafe(F.col("source")))
    rows = rows.withColumn("own_begin", F.coalesce(F.sum("size").over(within), F.lit(0))).join(bins, ["number", "bin"])
    rows = rows.withColumn("begin", F.col("bin_begin") + F.col("own_begin"))
    return rows.select("row", "size", "source_size", "target", _pieces().alias("pieces"))


def shard_texts(mix: DataFrame, text_column: str = "text") -> DataFrame:
    """shard, place and text of every piece of ``mix``, one shard after the other, each in its own order.

    Words are joined by one space.
    """
    words = F.regexp_extract_all(F.col(f"row.`{text_column}`"), F.lit(f"({WORD})"), F.lit(1))
    # The outer function has the words of a text once for all its pieces.
    texts = F.flatten(F.transform(F.array(words), lambda all_words: F.transform("pieces", lambda piece: F.struct(
        piece["shard"].alias("shard"), piece["place"].alias("place"), piece["start"].alias("start"),
        F.array_join(F.slice(all_words, (piece["start"] + 1).cast("int"), piece["words"].cast("int")), " ").alias("text")))))
    return mix.where(F.size("pieces") > 0).select(F.inline(texts)).repartition("shard").sortWithinPartitions(
        "shard", "place", "start", "text").select("shard", "place", "text")
