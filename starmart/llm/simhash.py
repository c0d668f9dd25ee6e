"""Near-duplicate documents by SimHash fingerprints and tiled exact comparison.

A fingerprint bit is the majority vote of the 64-bit hashes of a document's
word shingles. Documents with equal fingerprints are one class, and only the
distinct fingerprints are compared. Two fingerprints that differ in at most
``r`` bits agree fully on at least two of ``r + 2`` bit blocks, so each class
is sent to the groups named by its pairs of blocks, and no link can be missed.
Inside a group, tiles of fingerprints sorted by population count are compared
with exclusive-or and bit counts; tiles whose counts lie further apart than
the radius are skipped. A group yields links that join its components, not
all pairs, and the links' connected components are the result.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations, repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starmart.llm.arrow_text import with_row
from starmart.operators.components import connected_components
from starmart.session import work_dir

SHINGLE_WORDS = 3
MAX_DISTANCE = 2
SEED = 42
TILE = 1024

_LOWER = bytes(range(65)) + bytes(range(97, 123)) + bytes(range(91, 256))


def fingerprint(text: str | None, shingle_words: int = SHINGLE_WORDS, seed: int = SEED) -> int:
    """The SimHash of a text's word shingles; zero if it has no word.

    Words are split at ASCII white space and A-Z is lower-cased. A text with
    fewer words than a shingle takes is one shingle.
    """
    words = (text or "").encode("utf-8", "surrogatepass").translate(_LOWER).split()
    if not words:
        return 0
    shingles = map(b" ".join, zip(*(words[i:] for i in range(min(shingle_words, len(words))))))
    count = max(1, len(words) - shingle_words + 1)
    hashes = np.fromiter(map(xxhash.xxh64_intdigest, shingles, repeat(seed)), np.uint64, count)
    votes = np.zeros(64, np.int64)
    for part in np.array_split(hashes, -(-count // 65536)):
        bits = np.unpackbits(part.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little")
        votes += bits.sum(axis=0, dtype=np.int64)
    return int(np.packbits(votes * 2 > count, bitorder="little").view(np.uint64)[0])


def fingerprints(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text",
                 shingle_words: int = SHINGLE_WORDS) -> DataFrame:
    """id, bits (the fingerprint as a signed long) of every row of ``docs``."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            bits = np.fromiter((fingerprint(x.as_py(), shingle_words) for x in batch.column(1)),
                               np.uint64, batch.num_rows)
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(bits.view(np.int64))], ["id", "bits"])

    rows = docs.select(F.col(id_column).alias("id"), F.col(text_column).alias("text"))
    return rows.mapInArrow(run, with_row(rows, "bits long", "id"))


def _groups(classes: DataFrame, max_distance: int) -> DataFrame:
    """Each class once for every pair of its ``max_distance + 2`` bit blocks."""
    edges = np.linspace(0, 64, max_distance + 3).astype(int).tolist()

    def block(i: int):
        width = edges[i + 1] - edges[i]
        return F.shiftrightunsigned("bits", edges[i]).bitwiseAND((1 << width) - 1 if width < 64 else -1)

    keys = [F.struct(F.lit(n).alias("pair"), block(i).alias("low"), block(j).alias("high"))
            for n, (i, j) in enumerate(combinations(range(max_distance + 2), 2))]
    return classes.select("first", "bits", F.explode(F.array(*keys)).alias("key")).select(
        F.xxhash64("key.pair", "key.low", "key.high").alias("key"), F.bit_count("bits").alias("ones"),
        "bits", "first")


def linked(bits: np.ndarray, ones: np.ndarray, max_distance: int, tile: int = TILE) -> np.ndarray:
    """For each fingerprint, the position of the first one it is connected to; ``ones`` ascends."""
    label = np.arange(len(bits))
    for a in range(0, len(bits), tile):
        last = ones[min(a + tile, len(bits)) - 1]
        for b in range(a, len(bits), tile):
            if ones[b] - last > max_distance:
                break
            near = np.bitwise_count(bits[a:a + tile, None] ^ bits[None, b:b + tile]) <= max_distance
            i, j = np.nonzero(near)
            label = _merged(label, i + a, j + b)
    return label


def _merged(label: np.ndarray, i: np.ndarray, j: np.ndarray) -> np.ndarray:
    while True:
        left, right = label[i], label[j]
        apart = left != right
        if not apart.any():
            return label
        i, j, left, right = i[apart], j[apart], left[apart], right[apart]
        np.minimum.at(label, np.maximum(left, right), np.minimum(left, right))
        while (label[label] != label).any():
            label = label[label]


def _links(max_distance: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rest: list[list[np.ndarray]] = []
        for batch in batches:
            columns = [c.to_numpy(zero_copy_only=False) for c in batch.columns]
            if not len(columns[0]):
                continue
            cut = int(np.searchsorted(columns[0], columns[0][-1]))
            if not cut and rest and rest[-1][0][-1] == columns[0][0]:
                rest.append(columns)
                continue
            yield from found([np.concatenate(x) for x in zip(*rest, [c[:cut] for c in columns])])
            rest = [[c[cut:] for c in columns]]
        if rest:
            yield from found([np.concatenate(x) for x in zip(*rest)])

    def found(columns: list[np.ndarray]) -> Iterator[pa.RecordBatch]:
        key, ones, bits, first = columns
        borders = np.flatnonzero(np.diff(key, prepend=key[:1] - 1, append=key[-1:] + 1)) if len(key) else key
        a, b = [], []
        for start, end in zip(borders[:-1], borders[1:]):
            if end - start > 1:
                label = linked(bits[start:end].view(np.uint64), ones[start:end], max_distance)
                moved = np.flatnonzero(label != np.arange(end - start))
                a.append(first[start + moved])
                b.append(first[start + label[moved]])
        if a:
            yield pa.RecordBatch.from_arrays([pa.array(np.concatenate(a)), pa.array(np.concatenate(b))], ["a", "b"])

    return run


def near_duplicates(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text",
                    shingle_words: int = SHINGLE_WORDS, max_distance: int = MAX_DISTANCE) -> DataFrame:
    """The id, fingerprint (16 hex digits) and component_id of every row of ``docs``.

    ``component_id`` is the smallest integer id that can be reached over
    fingerprints at most ``max_distance`` bits apart. Null, empty and blank
    texts have fingerprint zero and are linked like any other; an empty table
    gives an empty result; repeated rows each give a row.
    """
    spark = docs.sparkSession
    folder = work_dir(spark, "simhash")
    fingerprints(docs, id_column, text_column, shingle_words).write.parquet(folder)
    marked = spark.read.schema("id long, bits long").parquet(folder)
    classes = marked.groupBy("bits").agg(F.min("id").alias("first"))
    pairs = (_groups(classes.where("first is not null"), max_distance).repartition("key")
             .sortWithinPartitions("key", "ones", "first").mapInArrow(_links(max_distance), "a long, b long"))
    components = connected_components(pairs)
    classes = classes.join(components, F.col("first") == F.col("node"), "left").select(
        "bits", F.coalesce("component", "first").alias("component_id"))
    return marked.join(classes, "bits").select(
        F.col("id").alias(id_column), F.lpad(F.lower(F.hex("bits")), 16, "0").alias("fingerprint"), "component_id")


def without_near_duplicates(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text",
                            shingle_words: int = SHINGLE_WORDS, max_distance: int = MAX_DISTANCE) -> DataFrame:
    """One row of ``docs`` for each group of fingerprints linked as in ``near_duplicates``.

    It is the row with the smallest id; a null id comes after all others. Rows are
    told apart by all their columns, so ids may be missing or repeated.
    """
    spark = docs.sparkSession
    folder = work_dir(spark, "simhash")
    # Hashes pass over nulls, so where they stand is hashed too.
    columns = [F.col(f"`{c}`") for c in docs.columns]
    row_hash = F.xxhash64(*columns, *(c.isNull() for c in columns))
    rows = docs.select(F.struct(*columns).alias("row"), row_hash.alias("row_hash"))
    own_id = F.col("row").getField(id_column)
    order = F.struct(own_id.isNull().alias("missing"), own_id.alias("id"), F.col("row_hash").alias("row_hash"))
    named = rows.select(order.alias("id"), F.col("row").getField(text_column).alias("text"))
    marked = fingerprints(named, "id", "text", shingle_words)
    marked.write.parquet(folder)
    classes = spark.read.schema(marked.schema).parquet(folder).groupBy("bits").agg(F.min("id").alias("least"))
    pairs = (_groups(classes.select("bits", F.col("bits").alias("first")), max_distance).repartition("key")
             .sortWithinPartitions("key", "ones", "first").mapInArrow(_links(max_distance), "a long, b long"))
    components = connected_components(pairs)
    kept = classes.join(components, F.col("bits") == F.col("node"), "left").groupBy(
        F.coalesce("component", "bits").alias("group")).agg(F.min("least").alias("least"))
    kept = kept.select(F.col("least.row_hash").alias("row_hash"))
    return rows.join(kept, "row_hash").dropDuplicates(["row_hash"]).select("row.*")
