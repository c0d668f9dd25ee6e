"""From raw documents to token ids, in five stages.

Each stage takes the documents that the one before has kept, as written to
Parquet, and every stage but the last returns documents with the same columns.
The stages are functions of (spark, docs, tables_dir); the folder holds the tables
that a stage needs beside the documents.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starmart.llm import bpe, decontamination, language_id, repeated_passages, simhash
from starmart.session import work_dir

TOKENIZER = "word_bpe_49k.json"


def known_language(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Drop documents whose language can't be told; fill in the language where it is missing.

    Texts that are null or have no letter go. The model learns from the
    documents that name their language; if none does, every other text stays.
    """
    model = language_id.fit(docs)
    told = language_id.predict(docs, model)
    if not model.languages:
        return docs.where(F.col("text").rlike(r"\p{L}"))
    told = told.where(F.col("lang_pred") != language_id.UNDETERMINED)
    columns = {"lang": F.coalesce("row.lang", "lang_pred")}
    return told.select(*(columns.get(c, F.col(f"row.`{c}`")).alias(c) for c in docs.columns))


def one_of_near_duplicates(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Of each group of near-identical documents, keep the one with the smallest id, once.

    Documents without an id, and different ones that share an id, are documents of their own.
    """
    return simhash.without_near_duplicates(docs)


def without_repeated_passages(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Cut passages that occur more than once out of the texts; every document stays."""
    cut = repeated_passages.without_repeats(docs)
    size = F.when(F.col("n_removed") > 0, F.length("kept")).otherwise(F.col("row.n_chars"))
    columns = {"text": F.col("kept"), "n_chars": size.cast("long")}
    return cut.select(*(columns.get(c, F.col(f"row.`{c}`")).alias(c) for c in docs.columns))


def without_benchmark_passages(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Drop documents that share a passage with a benchmark item."""
    return decontamination.without_contaminated(docs, spark.read.parquet(f"{tables_dir}/benchmark.parquet"))


def token_ids(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """The token ids of each document, their number, and digests of the ids and of the text decoded from them."""
    encoded = bpe.encode_documents(docs, os.path.join(os.environ["TOKENIZER_DIR"], TOKENIZER))
    return bpe.token_digests(encoded, keep=["ids"])


STAGES = [
    ("language identification", known_language),
    ("near-duplicate removal", one_of_near_duplicates),
    ("repeated passage removal", without_repeated_passages),
    ("benchmark decontamination", without_benchmark_passages),
    ("token encoding", token_ids),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Apply all stages to the documents in ``tables_dir`` and return the result of the last."""
    docs = spark.read.parquet(f"{tables_dir}/documents.parquet")
    folder = work_dir(spark, "corpus")
    for number, (_, stage) in enumerate(STAGES):
        path = f"{folder}/{number}"
        stage(spark, docs, tables_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
