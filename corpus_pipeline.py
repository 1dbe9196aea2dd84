"""Preparation of a text corpus for training, from raw documents to token ids.

Each stage takes (spark, docs, folder of the other tables) and returns a DataFrame.  `run`
writes every stage's rows as Parquet to the shared checkpoint folder and reads them again
for the next one, so a failure costs one stage and every decision is on record.  All
stages but the last return the columns of documents; where texts are cut, n_chars follows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from series_catalog.llm import compression_score, contained_items, jaccard_join, merge_automaton, repeated_bytes
from series_catalog.llm.labelled import labelled_sample
from series_catalog.llm.queries import tokenizer_definition
from series_catalog.session import scratch_dir
from series_catalog.sources.tables import read_table

LEAST_QUALITY = 0.5


def good_texts(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents that the compression classifier, fitted on all labels, takes for good text."""
    sample = labelled_sample(docs, read_table(spark, data_dir, "labels"), "quality", F.lit(True))
    scored = compression_score.score_quality(docs, compression_score.fit_quality(sample))
    return scored.where(F.col("quality_score") >= LEAST_QUALITY).select(docs.columns)


def one_of_each_group(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """One document, that of the smallest doc_id, of each group of near copies (five-word shingles, similarity 0.8)."""
    groups = jaccard_join.similar_documents(docs, jaccard_join.Rule(width=5, percent=80))
    others = groups.where("component_id < doc_id").select("doc_id")
    return docs.join(others, "doc_id", "left_anti").select(docs.columns)


def without_repeated_strings(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents without the 100-byte strings that start earlier in the corpus; those left without a word go."""
    cut = repeated_bytes.without_repeated_strings(docs).withColumn("n_chars", F.length("text").cast("long"))
    return cut.where(F.rlike("text", F.lit(r"\S"))).select(docs.columns)


def without_benchmark_items(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents that hold no benchmark item."""
    return contained_items.without_items(docs, read_table(spark, data_dir, "benchmark"))


def token_ids(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Doc_id, number of tokens and token ids of every document."""
    return merge_automaton.encode_documents(
        docs, tokenizer_definition(), lambda automaton, ids: (ids.tolist(),), "token_ids array<int>", keep_units=False
    )


STAGES = [
    ("quality classifier", good_texts),
    ("near duplicates", one_of_each_group),
    ("repeated strings", without_repeated_strings),
    ("benchmark decontamination", without_benchmark_items),
    ("token ids", token_ids),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """All stages over the documents of `data_dir`; the token ids of what they keep."""
    folder = scratch_dir(spark, "corpus-pipeline")
    docs = read_table(spark, data_dir, "documents")
    for number, (_, stage) in enumerate(STAGES):
        path = f"{folder}/stage-{number}"
        stage(spark, docs, data_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
