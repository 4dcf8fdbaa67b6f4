"""From raw documents to a tokenised training mix, in stages.

Each stage takes (spark, docs, folder) and returns a DataFrame, which ``run``
writes as Parquet and reads again for the next one.  All but the last return
the columns of ``documents``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from visitstar.llm import language
from visitstar.llm.mixing import mixed_documents
from visitstar.llm.near_duplicates import near_duplicates
from visitstar.llm.passages import without_shared_passages
from visitstar.llm.queries import byte_pairs
from visitstar.llm.tables import packed, saved
from visitstar.sources.readers import read_table


def known_language(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep the documents whose text is in a known language; ``lang`` becomes the language found."""
    rows, whole = packed(docs, "text", "lang")
    found = language.predictor(spark, language.train(docs))(F.col("text"))
    kept = rows.withColumn("found", found).where(F.col("found.lang_pred") != language.UNKNOWN)
    return whole(kept.withColumn("lang", F.col("found.lang_pred")))


def one_of_each_group(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep one document of each group of near duplicates, and one of fully repeated rows."""
    rows, whole = packed(docs, "doc_id", "text")
    kept = near_duplicates(docs).where("kept and doc_id is not null").select("doc_id", "kept").distinct()
    return whole(rows.join(kept, "doc_id", "left").where("kept or doc_id is null").dropDuplicates(["doc_id", "text"]))


def first_of_each_passage(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Cut passages of 50 words or more out of all documents but the first that has them."""
    return without_shared_passages(docs)


def weighted_mix(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Take documents, whole or repeated, until every source has its share of words."""
    return mixed_documents(docs)


def tokens(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Token ids of each document of the mix, and the text decoded from them."""
    coded = byte_pairs(spark).round_trip(docs)
    return coded.select("doc_id", F.size("tokens").cast("long").alias("n_tokens"), "tokens", F.col("decoded").cast("string").alias("text"))


STAGES = [
    ("known_language", known_language),
    ("one_of_each_group", one_of_each_group),
    ("first_of_each_passage", first_of_each_passage),
    ("weighted_mix", weighted_mix),
    ("tokens", tokens),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """All stages over ``documents``."""
    docs = read_table(spark, folder, "documents")
    for name, stage in STAGES:
        docs = saved(stage(spark, docs, folder), name)
    return docs
