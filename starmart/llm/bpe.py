"""Byte-pair encoding of whole texts, and decoding back.

A word keeps its parts in one array and the merge rank of every pair of
neighbours in a second one. The smallest rank is searched by a plain scan, its
boundary is deleted, and only the two neighbouring ranks are looked up again;
for short words that beats any heap. Words beyond ``SHORT_WORD`` parts use a heap
over linked parts, which merges in the same order.

Texts repeat their words, so each Python worker remembers the ids of the
pieces between white space it has met. A full memory is set aside for one
generation, in which pieces still in use move over to the new one; that bounds
it without changing a result.
"""

from __future__ import annotations

import heapq
import json
import re
import struct
from collections.abc import Callable, Iterable, Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from starmart.llm.arrow_text import slices

SHORT_WORD = 256
# About 100 MB for each of the two generations of a worker.
REMEMBERED_PIECES = 1 << 19
REMEMBERED_WORDS = 1 << 18

_NO_MERGE = 1 << 40
# Printable ASCII and the accented letters of Latin-1: no normal form changes
# them, and lower-casing maps one character to one.
_SIMPLE = re.compile("[!-~À-ÖØ-öø-ÿ]+")
_SIMPLE_WORDS = re.compile("'s|'t|'re|'ve|'m|'ll|'d|[a-zß-öø-ÿ]+|[0-9]|[^a-zß-öø-ÿ0-9]+")

# Byte-level vocabularies write a byte as the character of its number if that
# is printable, and all other bytes, in order, as the characters from 256 on.
_OTHER_BYTES = [*range(33), *range(127, 161), 173]
_BYTE_CHARACTERS = {byte: 256 + i for i, byte in enumerate(_OTHER_BYTES)}


class Merges:
    """The merge table of a vocabulary file and the two ways to apply it to a word."""

    def __init__(self, model: dict):
        self.vocabulary = model["vocab"]
        self.word_end = model["end_of_word_suffix"] or ""
        self.ranks: dict[int, int] = {}
        self.made: list[int] = []
        for rank, pair in enumerate(model["merges"]):
            left, right = pair.split(" ") if isinstance(pair, str) else pair
            self.ranks[self.vocabulary[left] << 32 | self.vocabulary[right]] = rank
            self.made.append(self.vocabulary[left + right])

    def ids(self, word: str) -> list[int]:
        parts = [self.vocabulary[c] for c in word[:-1]] + [self.vocabulary[word[-1] + self.word_end]]
        return self._scan(parts) if len(parts) <= SHORT_WORD else self._heap(parts)

    def _scan(self, parts: list[int]) -> list[int]:
        rank_of = self.ranks.get
        ranks = [rank_of(a << 32 | b, _NO_MERGE) for a, b in zip(parts, parts[1:])]
        while ranks and (best := min(ranks)) != _NO_MERGE:
            i = ranks.index(best)
            parts[i] = self.made[best]
            del parts[i + 1], ranks[i]
            if i:
                ranks[i - 1] = rank_of(parts[i - 1] << 32 | parts[i], _NO_MERGE)
            if i < len(ranks):
                ranks[i] = rank_of(parts[i] << 32 | parts[i + 1], _NO_MERGE)
        return parts

    def _heap(self, parts: list[int]) -> list[int]:
        following = [*range(1, len(parts)), -1]
        previous = list(range(-1, len(parts) - 1))
        heap: list[tuple[int, int, int]] = []

        def offer(i: int) -> None:
            if i >= 0 and following[i] >= 0:
                pair = parts[i] << 32 | parts[following[i]]
                if pair in self.ranks:
                    heapq.heappush(heap, (self.ranks[pair], i, pair))

        for i in range(len(parts)):
            offer(i)
        while heap:
            rank, i, pair = heapq.heappop(heap)
            j = following[i]
            if parts[i] < 0 or j < 0 or parts[i] << 32 | parts[j] != pair:
                continue
            parts[i], parts[j] = self.made[rank], -1
            following[i] = following[j]
            if following[i] >= 0:
                previous[following[i]] = i
            offer(previous[i])
            offer(i)
        return [x for x in parts if x >= 0]


class PieceIds(dict):
    """The ids, as little-endian 32-bit integers, of each piece of text between ASCII white space.

    ``word_ids`` encodes one normalised word. White space never reaches a token
    and no rule looks across it, so a text's ids are those of its pieces in
    order. Pieces beyond Latin-1 are normalised and split by the tokenizer
    file's own rules.
    """

    def __init__(self, tokenizer: Tokenizer, word_ids: Callable[[str], list[int]], remembered: int = REMEMBERED_PIECES):
        super().__init__()
        self.remembered = remembered
        self.tokenizer, self.word_ids = tokenizer, word_ids
        self.words: dict[str, bytes] = {}
        self.earlier: dict[bytes, bytes] = {}
        self.special = {x.content: i for i, x in tokenizer.get_added_tokens_decoder().items()}
        self.specials = re.compile("|".join(map(re.escape, sorted(self.special, key=len, reverse=True))) or "(?!)")

    def of(self, text: bytes) -> bytes:
        if len(self) > self.remembered:
            self.earlier = dict(self)
            self.clear()
        if len(self.words) > REMEMBERED_WORDS:
            self.words.clear()
        return b"".join(map(self.__getitem__, text.split()))

    def __missing__(self, piece: bytes) -> bytes:
        if piece in self.earlier:
            self[piece] = ids = self.earlier[piece]
            return ids
        text, at, found = piece.decode(), 0, []
        if piece.isalpha():
            self[piece] = ids = self._word(text.lower())
            return ids
        if self.specials.search(text):
            for special in self.specials.finditer(text):
                found += [*self._words(text[at:special.start()]), _packed([self.special[special[0]]])]
                at = special.end()
        found += self._words(text[at:])
        self[piece] = ids = b"".join(found)
        return ids

    def _words(self, text: str) -> list[bytes]:
        if _SIMPLE.fullmatch(text):
            words = _SIMPLE_WORDS.findall(text.lower())
            if not text.isascii():
                words = [x.encode().decode("latin-1").translate(_BYTE_CHARACTERS) for x in words]
        else:
            normal = self.tokenizer.normalizer.normalize_str(text)
            words = [word for word, _ in self.tokenizer.pre_tokenizer.pre_tokenize_str(normal)]
        return [self._word(x) for x in words]

    def _word(self, word: str) -> bytes:
        ids = self.words.get(word)
        if ids is None:
            ids = self.words[word] = _packed(self.word_ids(word))
        return ids


def _packed(ids: list[int]) -> bytes:
    return _packer(len(ids))(*ids)


@lru_cache(maxsize=256)
def _packer(n: int) -> Callable[..., bytes]:
    return struct.Struct(f"<{n}I").pack


@lru_cache(maxsize=2)
def _encoder(path: str) -> tuple[PieceIds, list[bytes]]:
    with open(path, encoding="utf-8") as file:
        spec = json.load(file)
    tokenizer = Tokenizer.from_file(path)
    tokens = [b""] * tokenizer.get_vocab_size(with_added_tokens=True)
    for token, i in tokenizer.get_vocab(with_added_tokens=True).items():
        tokens[i] = token.encode()
    return PieceIds(tokenizer, Merges(spec["model"]).ids), tokens


def encode(text: str | None, tokenizer_file: str) -> list[int]:
    """The token ids of one text; special tokens are recognised, none are added."""
    return np.frombuffer(_encoder(tokenizer_file)[0].of((text or "").encode()), "<u4").tolist()


def decode(ids: list[int], tokenizer_file: str) -> str:
    """The tokens' texts joined by spaces, special tokens included."""
    tokens = _encoder(tokenizer_file)[1]
    return b" ".join(map(tokens.__getitem__, ids)).decode()


def encode_documents(docs: DataFrame, tokenizer_file: str, id_column: str = "doc_id",
                     text_column: str = "text") -> DataFrame:
    """The id, ``ids`` and ``decoded`` text of every row of ``docs``.

    ``ids`` is binary, four little-endian bytes a token; ``decoded`` is made
    from those ids. Null and empty texts have no ids and an empty decoded text.
    Repeated rows each give a row; other columns are left out.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pieces, tokens = _encoder(tokenizer_file)
        for batch in batches:
            for part in slices(batch, "text"):
                ids = [pieces.of((x or "").encode()) for x in part.column("text").to_pylist()]
                decoded = [b" ".join(map(tokens.__getitem__, np.frombuffer(x, "<u4").tolist())) for x in ids]
                yield pa.RecordBatch.from_arrays(
                    [part.column("id"), pa.array(ids, pa.binary()), pa.array(decoded, pa.binary()).cast(pa.string())],
                    [id_column, "ids", "decoded"])

    rows = docs.select(F.col(id_column).alias("id"), F.col(text_column).alias("text"))
    kind = rows.schema["id"].dataType.simpleString()
    return rows.mapInArrow(run, f"`{id_column}` {kind}, ids binary, decoded string")


def token_digests(encoded: DataFrame, id_column: str = "doc_id", keep: Iterable[str] = ()) -> DataFrame:
    """The id, columns to ``keep``, n_tokens, ids_sha256 and decoded_sha256 of every row of ``encode_documents``."""
    return encoded.select(
        id_column, *keep, F.expr("cast(octet_length(ids) div 4 as bigint)").alias("n_tokens"),
        F.sha2("ids", 256).alias("ids_sha256"), F.sha2("decoded", 256).alias("decoded_sha256"))
