"""The operators of this package over a folder of tables: each function takes (spark, folder) and returns a DataFrame.

``<folder>/<name>.parquet`` holds ``documents`` (doc_id, text, lang, source), ``labels`` (doc_id, quality,
toxic), ``pages`` (page_id, url, html) and ``embeddings`` (vec_id, embedding).
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from visitstar.llm import language, mixing
from visitstar.llm.angles import nearest_by_angle
from visitstar.llm.byte_pairs import BytePairs
from visitstar.llm.labels import held_out
from visitstar.llm.near_duplicates import near_duplicates
from visitstar.llm.passages import shared_passages
from visitstar.llm.quality import site_quality
from visitstar.llm.repetition import repetition_rules
from visitstar.llm.templates import main_text
from visitstar.llm.topk import nearest
from visitstar.llm.toxicity import toxicity
from visitstar.sources.readers import read_table

RANKS = "byte_bpe_multi_50k.tiktoken"


def byte_pairs(spark: SparkSession, vocabularies: str | None = None) -> BytePairs:
    """The multilingual byte-level vocabulary from the folder ``vocabularies``, by default the one TOKENIZER_DIR names."""
    return BytePairs(spark, f"{vocabularies or os.environ['TOKENIZER_DIR']}/{RANKS}")


def near_duplicate_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of documents that share 85% of their five-word shingles, and the one of each group to keep."""
    return near_duplicates(read_table(spark, folder, "documents"), percent=85)


def nearest_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """For every hundredth vector, the ten others with the highest inner product."""
    return nearest(read_table(spark, folder, "embeddings"), F.col("vec_id") % 100 == 0)


def similar_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """For every fiftieth vector, the five others with the largest cosine."""
    return nearest_by_angle(read_table(spark, folder, "embeddings"), F.col("vec_id") % 50 == 0)


def mixed_sources(spark: SparkSession, folder: str) -> DataFrame:
    """How many words of each document a mix of all sources takes, with weights 1, 2 and 3 in turn."""
    return mixing.mix(read_table(spark, folder, "documents"))


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """Each document's language by its text, learned from the documents that aren't held out."""
    docs = read_table(spark, folder, "documents")
    found = language.identify(docs, language.train(docs.where(~held_out(F.col("doc_id")))))
    return found.select("doc_id", held_out(F.col("doc_id")).alias("held_out"), "lang_pred", "score")


def page_texts(spark: SparkSession, folder: str) -> DataFrame:
    """Each page's article without the site's template, and its length in code points."""
    return main_text(read_table(spark, folder, "pages")).withColumn("n_chars", F.length("text").cast("long"))


def toxic_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Each document's toxicity by its text, learned from the labels that aren't held out."""
    return toxicity(read_table(spark, folder, "documents"), read_table(spark, folder, "labels"))


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Each document's quality by its text, its source and the source's section in that language."""
    docs = read_table(spark, folder, "documents").select("doc_id", "text", F.col("source").alias("site"), F.col("lang").alias("section"))
    return site_quality(docs, read_table(spark, folder, "labels"))


def repetitive_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Each document's word, symbol and repetition counts, and whether it passes the rules on them."""
    return repetition_rules(read_table(spark, folder, "documents"))


def token_digests(spark: SparkSession, folder: str, vocabularies: str | None = None) -> DataFrame:
    """Each document's number of tokens, and digests of its token ids and of the text decoded from them."""
    coded = byte_pairs(spark, vocabularies).round_trip(read_table(spark, folder, "documents"))
    ids = F.array_join(F.col("tokens").cast("array<string>"), ",")
    return coded.select("doc_id", F.size("tokens").cast("long").alias("n_tokens"), F.sha2(ids, 256).alias("ids_sha256"), F.sha2("decoded", 256).alias("decoded_sha256"))


def repeated_passages(spark: SparkSession, folder: str) -> DataFrame:
    """Passages of 50 words or more that an earlier document has as well."""
    return shared_passages(read_table(spark, folder, "documents"))
