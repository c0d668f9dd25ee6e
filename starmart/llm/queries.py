"""Jobs that apply the operators of this package to a folder of tables.

Each function takes a SparkSession and a folder with ``documents``,
``pages``, ``conversations``, ``embeddings``, ``benchmark`` and ``labels`` as
Parquet, works on every row of its table, and returns one row per item.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from starmart.llm import (bpe, decontamination, language_id, mixing, page_text, quality, repeated_passages, simhash,
                          token_shards, vector_search, whitening)
from starmart.session import work_dir

TOKENIZER = "word_bpe_49k.json"


def _table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{tables_dir}/{name}.parquet")


def _tokenizer_file() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], TOKENIZER)


def page_main_texts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The main text of every web page and its length."""
    pages = page_text.extracted(_table(spark, tables_dir, "pages"), columns=["page_id", "url"])
    return pages.select("row.page_id", "row.url", "text", F.length("text").cast("long").alias("n_chars"))


def bpe_round_trip(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Token count of every document, and digests of its token ids and of the text decoded from them."""
    return bpe.token_digests(bpe.encode_documents(_table(spark, tables_dir, "documents"), _tokenizer_file()))


def token_shards_read_back(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Place, length and checksum of every document in the token files written for the corpus."""
    folder = work_dir(spark, "token-shards")
    token_shards.write_shards(_table(spark, tables_dir, "documents"), folder, _tokenizer_file())
    return token_shards.read_documents(spark, folder).select(
        "doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32"))


def held_out(id_column: str = "doc_id") -> Column:
    """Whether a document is set aside for measuring and never learnt from."""
    return F.crc32(F.col(id_column).cast("string")) % 3 == 1


def document_languages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The language of every document, learnt from the labelled documents that are not held out."""
    docs = _table(spark, tables_dir, "documents")
    model = language_id.fit(docs.where(~held_out()))
    return language_id.predict(docs, model, ["doc_id"]).select("row.doc_id", "lang_pred", "score").select(
        "doc_id", held_out().alias("held_out"), "lang_pred", "score")


def benchmark_contamination(spark: SparkSession, tables_dir: str) -> DataFrame:
    """For every document, the words it shares with benchmark items in longer passages, and those items."""
    docs = _table(spark, tables_dir, "documents")
    found = decontamination.benchmark_matches(docs, _table(spark, tables_dir, "benchmark"), ["doc_id"])
    items = F.array_sort(F.array_distinct(F.expr("cast(flatten(matches.item_ids) as array<string>)")))
    return found.select(
        "row.doc_id", "n_words", decontamination.words_hit("matches").alias("n_hit"),
        F.size(items).cast("long").alias("n_items"), F.sha2(F.array_join(items, ","), 256).alias("items_sha256"),
        (F.size("matches") > 0).alias("contaminated"))


def document_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """For every document the chances that it is of good quality and that it is toxic, and whether to keep it."""
    docs = _table(spark, tables_dir, "documents")
    models = quality.fit(docs, _table(spark, tables_dir, "labels"), ["quality", "toxic"])
    return quality.scored(docs, models).select(
        "doc_id", F.col("quality").alias("quality_score"), F.col("toxic").alias("toxic_score"),
        ((F.col("quality") >= 0.5) & (F.col("toxic") < 0.5)).alias("keep"))


def nearest_vectors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The ten nearest other vectors of every vector whose id is divisible by 100."""
    return vector_search.nearest_neighbours(_table(spark, tables_dir, "embeddings"), F.col("id") % 100 == 0)


def repeated_passages_removed(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Words of every document, those inside passages that recur in the corpus, and a digest of the rest."""
    docs = _table(spark, tables_dir, "documents").select("doc_id", "text")
    words = F.trim(F.regexp_replace(F.coalesce("kept", F.lit("")), r"[\x20\x09-\x0D]+", " "))
    return repeated_passages.without_repeats(docs).select(
        "row.doc_id", "n_words", "n_removed", F.sha2(words, 256).alias("kept_sha256"))


def simhash_components(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Groups of near-identical documents: fingerprint and smallest linked doc_id of each."""
    return simhash.near_duplicates(_table(spark, tables_dir, "documents"))


def whitened_embeddings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every embedding along the principal components of the whole table, each scaled to unit variance."""
    rows = whitening.usable(_table(spark, tables_dir, "embeddings").select("vec_id", "embedding"), "embedding")
    model = whitening.fit(rows)
    explained = F.array(*map(F.lit, model.explained.tolist())).cast("array<double>")
    found = whitening.whitened(rows, model).select("row.vec_id", "deviation", F.posexplode("whitened").alias("at", "whitened"))
    return found.select(
        "vec_id", (F.col("at") + 1).cast("int").alias("component"), F.lit(model.n).cast("long").alias("n"), "deviation",
        "whitened", F.get(explained, F.col("at")).alias("explained"), F.lit(model.identity_error).alias("identity_error"))


def sources_mixed(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How many words of each document a mix takes in which sources weigh 3, 1 and 2 in turn.

    The mix has one and a half times all words, and at most twice those of any source.
    """
    mix = mixing.mixed(_table(spark, tables_dir, "documents"), [3, 1, 2], 1.5, columns=["doc_id"])
    return mix.select("row.doc_id", "size", "source_size", "target",
                      F.expr("aggregate(pieces, 0L, (n, piece) -> n + piece.words)").alias("taken"))
