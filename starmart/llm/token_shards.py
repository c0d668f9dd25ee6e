"""Token ids of a corpus in succinct files: one wavelet matrix per shard.

A wavelet matrix keeps the ids as bit-planes, highest bit first, and sorts the
ids by each bit, stably, before it writes the next plane. With counts of the set
bits (rank) and their inverse (select), a token at any place, the count of a token
and all its places are found without unpacking the shard. Documents are written in
ascending order of their id; a shard is one row of a compressed Parquet file with
the ids and lengths of its documents beside the planes.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from starmart.llm.arrow_text import slices
from starmart.llm.bpe import PieceIds

END_OF_DOCUMENT = 1

# Encoding takes most of the time here, so a worker may remember more than usual.
REMEMBERED_PIECES = 1 << 20

# A shard is closed after the document that brings it to so many tokens. Its
# tokens then fit in a core's cache while the planes are sorted.
SHARD_TOKENS = 1 << 18


class WaveletMatrix:
    """The tokens of one shard as bit-planes, highest bit first."""

    def __init__(self, size: int, planes: list[bytes]):
        self.size = size
        self.planes = [np.frombuffer(x, "<u8") for x in planes]
        self.ones = [np.concatenate([[0], np.cumsum(np.bitwise_count(x), dtype=np.int64)]) for x in self.planes]
        self.zeros = [size - int(x[-1]) for x in self.ones]

    @staticmethod
    def planes_of(tokens: np.ndarray, n_planes: int) -> list[bytes]:
        """The packed planes of ``tokens``, filled up to whole 64-bit words."""
        planes = []
        for bit in reversed(range(n_planes)):
            high = (tokens & tokens.dtype.type(1 << bit)) != 0
            packed = np.packbits(high, bitorder="little").tobytes()
            planes.append(packed + bytes(-len(packed) % 8))
            tokens = np.concatenate([np.compress(~high, tokens), np.compress(high, tokens)])
        return planes

    def tokens(self) -> np.ndarray:
        """All tokens in order, by undoing the sorts from the last plane to the first."""
        found = np.zeros(self.size, np.uint32 if len(self.planes) > 16 else np.uint16)
        for place, (plane, zeros) in enumerate(zip(reversed(self.planes), reversed(self.zeros))):
            high = np.unpackbits(plane.view(np.uint8), count=self.size, bitorder="little").astype(bool)
            found[zeros:] |= found.dtype.type(1 << place)
            order = np.empty_like(found)
            order[np.concatenate([np.flatnonzero(~high), np.flatnonzero(high)])] = found
            found = order
        return found

    def _rank(self, level: int, at: int) -> int:
        """The set bits of a plane before ``at``."""
        word, rest = divmod(at, 64)
        inside = int(self.planes[level][word]) & (1 << rest) - 1 if rest else 0
        return int(self.ones[level][word]) + inside.bit_count()

    def _select(self, level: int, bit: int, nth: np.ndarray) -> np.ndarray:
        """The places in a plane of the set, or unset, bits numbered ``nth`` from 0."""
        before = self.ones[level] if bit else np.arange(len(self.ones[level])) * 64 - self.ones[level]
        word = np.searchsorted(before, nth, side="right") - 1
        bits = np.unpackbits(self.planes[level][word].view(np.uint8).reshape(-1, 8), axis=1, bitorder="little") == bit
        return word * 64 + (np.cumsum(bits, axis=1) == (nth - before[word] + 1)[:, None]).argmax(axis=1)

    def __getitem__(self, at: int) -> int:
        token = 0
        for level in range(len(self.planes)):
            bit = int(self.planes[level][at // 64]) >> at % 64 & 1
            ones = self._rank(level, at)
            at = self.zeros[level] + ones if bit else at - ones
            token = token << 1 | bit
        return token

    def _range(self, token: int) -> tuple[int, int]:
        first, last = 0, self.size
        for level in range(len(self.planes)):
            low, high = self._rank(level, first), self._rank(level, last)
            if token >> len(self.planes) - 1 - level & 1:
                first, last = self.zeros[level] + low, self.zeros[level] + high
            else:
                first, last = first - low, last - high
        return first, last

    def count(self, token: int) -> int:
        first, last = self._range(token)
        return last - first

    def places(self, token: int) -> np.ndarray:
        """Where ``token`` occurs, ascending."""
        at = np.arange(*self._range(token))
        for level in reversed(range(len(self.planes))):
            bit = token >> len(self.planes) - 1 - level & 1
            at = self._select(level, bit, at - self.zeros[level] if bit else at)
        return at


@lru_cache(maxsize=2)
def _encoder(path: str) -> tuple[PieceIds, int]:
    tokenizer = Tokenizer.from_file(path)
    model = tokenizer.model
    return (PieceIds(tokenizer, lambda word: [x.id for x in model.tokenize(word)], REMEMBERED_PIECES),
            (tokenizer.get_vocab_size(with_added_tokens=True) - 1).bit_length())


_SHARD = ("part int, before long, doc_ids array<long>, lengths array<long>, size long, planes array<binary>")


def write_shards(docs: DataFrame, path: str, tokenizer_file: str, id_column: str = "doc_id",
                 text_column: str = "text", end_token: int = END_OF_DOCUMENT) -> None:
    """Write the token ids of every row of ``docs``, each ended by ``end_token``, to the new folder ``path``.

    Rows are ordered by their id (null first). Null and empty texts are the end
    token alone. Special tokens in a text are recognised, none are added.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pieces, n_planes = _encoder(tokenizer_file)
        end = np.array([end_token], "<u4").tobytes()
        part, before, size, ids, texts = TaskContext.get().partitionId(), 0, 0, [], []

        def shard() -> pa.RecordBatch:
            tokens = np.frombuffer(b"".join(texts), "<u4").astype(np.uint32 if n_planes > 16 else np.uint16)
            row = {"part": part, "before": before, "doc_ids": ids, "lengths": [len(x) // 4 for x in texts],
                   "size": size, "planes": WaveletMatrix.planes_of(tokens, n_planes)}
            return pa.RecordBatch.from_pylist([row], pa.schema([
                ("part", pa.int32()), ("before", pa.int64()), ("doc_ids", pa.list_(pa.int64())),
                ("lengths", pa.list_(pa.int64())), ("size", pa.int64()), ("planes", pa.list_(pa.binary()))]))

        for batch in batches:
            for rows in slices(batch, "text"):
                for doc_id, text in zip(rows.column("id").to_pylist(), rows.column("text").to_pylist()):
                    ids.append(doc_id)
                    texts.append(pieces.of((text or "").encode()) + end)
                    size += len(texts[-1]) // 4
                    if size >= SHARD_TOKENS:
                        yield shard()
                        before, size, ids, texts = before + size, 0, [], []
        if ids:
            yield shard()

    rows = docs.select(F.col(id_column).cast("long").alias("id"), F.col(text_column).alias("text"))
    partitions = int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    rows = rows.repartitionByRange(partitions, "id").sortWithinPartitions("id")
    rows.mapInArrow(run, _SHARD).write.option("compression", "zstd").parquet(path)


def read_documents(spark: SparkSession, path: str) -> DataFrame:
    """doc_id, start (tokens of all documents before it), n_tokens and ids of the documents in ``path``.

    ``ids`` is binary, four little-endian bytes a token.
    """
    shards = spark.read.schema(_SHARD).parquet(path)
    totals = shards.groupBy("part").agg(F.max(F.col("before") + F.col("size")).alias("n")).orderBy("part").collect()
    starts = dict(zip([x["part"] for x in totals], np.cumsum([0, *(x["n"] for x in totals)]).tolist()))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i in range(batch.num_rows):
                row = batch.slice(i, 1).to_pylist()[0]
                tokens = WaveletMatrix(row["size"], row["planes"]).tokens().astype("<u4").tobytes()
                ends = np.cumsum(row["lengths"])
                lengths = np.array(row["lengths"], np.int64)
                first = starts[row["part"]] + row["before"]
                yield pa.RecordBatch.from_arrays(
                    [pa.array(row["doc_ids"], pa.int64()), pa.array(first + ends - lengths), pa.array(lengths),
                     pa.array([tokens[4 * (b - n):4 * b] for b, n in zip(ends.tolist(), row["lengths"])], pa.binary())],
                    ["doc_id", "start", "n_tokens", "ids"])

    return shards.mapInArrow(run, "doc_id long, start long, n_tokens long, ids binary")


def token_counts(spark: SparkSession, path: str, tokens: list[int]) -> DataFrame:
    """token and n, the times each of ``tokens`` occurs in the corpus, counted on the planes."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch.to_pylist():
                matrix = WaveletMatrix(row["size"], row["planes"])
                counts = [matrix.count(x) for x in tokens]
                yield pa.RecordBatch.from_arrays([pa.array(tokens, pa.int64()), pa.array(counts, pa.int64())], ["token", "n"])

    shards = spark.read.schema(_SHARD).parquet(path).select("size", "planes")
    return shards.mapInArrow(run, "token long, n long").groupBy("token").agg(F.sum("n").alias("n"))
