"""Corpus jobs over one folder of tables, each a function of (spark, folder)."""

from __future__ import annotations

import hashlib
import os
import zlib

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from series_catalog.llm import compression_score, contained_items, id_files, jaccard_join, merge_automaton, repeated_bytes, repeated_windows, rule_cascade, spelling, toxic_grammar, url_rules, warc_files, whitening
from series_catalog.llm.labelled import labelled_sample
from series_catalog.llm.token_ids import library_encoder
from series_catalog.session import freeze, scratch_dir
from series_catalog.sources.tables import read_table

VOCABULARY_FILE = "byte_bpe_50k.json"
VOCABULARY_SIZE = 50_257
URL_RULES = [("org/", "allow"), ("example.org/es/", "block"), ("example.org/en/1", "block"), ("com/fr/", "allow"), ("com/de/", "block")]


def tokenizer_definition(folder: str | None = None) -> str:
    """The byte-level vocabulary in `folder`, or in the one that TOKENIZER_DIR names."""
    with open(os.path.join(folder or os.environ["TOKENIZER_DIR"], VOCABULARY_FILE), encoding="utf-8") as file:
        return file.read()


def packed_token_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the corpus as packed token-id files, then list each document as read back from them.

    Ids_crc32 is the checksum of a document's ids as 32-bit integers, its end id 0 included.
    """
    files = id_files.write_id_files(
        read_table(spark, data_dir, "documents"),
        scratch_dir(spark, "token-ids"),
        library_encoder,
        tokenizer_definition(),
        VOCABULARY_SIZE,
        end_id=0,
    )
    return id_files.read_id_files(files, lambda ids: (zlib.crc32(ids.astype("<u4").tobytes()),), "ids_crc32 long")


def encoded_and_decoded(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode every document with the merge automaton and decode it again, with a digest of both."""
    return merge_automaton.encode_documents(
        read_table(spark, data_dir, "documents"),
        tokenizer_definition(),
        lambda automaton, ids: (
            hashlib.sha256(automaton.numbers(ids)).hexdigest(),
            hashlib.sha256(automaton.decode(ids)).hexdigest(),
        ),
        "ids_sha256 string, decoded_sha256 string",
    )


def judged_urls(spark: SparkSession, data_dir: str) -> DataFrame:
    """Host, path, deciding rule and verdict of every crawled page."""
    return url_rules.judge_urls(read_table(spark, data_dir, "pages"), URL_RULES)


def judged_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Text counts and the quality rules' verdict for every document."""
    return rule_cascade.judge_texts(read_table(spark, data_dir, "documents"))


def held_out(doc_id: Column) -> Column:
    """Whether a document's label is kept from fitting, to measure scores on it: a third of them, by checksum."""
    return F.coalesce(F.crc32(doc_id.cast("string").cast("binary")) % 3 == 1, F.lit(False))


def scored_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quality score of every document by the compression classifier; predicted is 1 from a score of 0.5 on."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    sample = labelled_sample(docs, read_table(spark, data_dir, "labels"), "quality", ~held_out(F.col("doc_id")))
    score = F.col("quality_score")
    return compression_score.score_quality(docs, compression_score.fit_quality(sample)).select(
        "doc_id", held_out(F.col("doc_id")).alias("held_out"), score.alias("score"), (score >= 0.5).cast("int").alias("predicted")
    )


def scored_toxicity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Toxicity score of every document by the clause grammar; predicted is 1 from a score of 0.7 on."""
    docs = read_table(spark, data_dir, "documents")
    sample = labelled_sample(docs, read_table(spark, data_dir, "labels"), "toxic", ~held_out(F.col("doc_id")))
    score = F.col("toxicity_score")
    return toxic_grammar.score_toxicity(docs, toxic_grammar.fit_toxicity(sample)).select(
        "doc_id", held_out(F.col("doc_id")).alias("held_out"), score.alias("score"), (score >= 0.7).cast("int").alias("predicted")
    )


def leaked_items(spark: SparkSession, data_dir: str) -> DataFrame:
    """Documents that contain benchmark items, one row for each pair."""
    return contained_items.contained_items(read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "benchmark"))


def without_repeated_strings(spark: SparkSession, data_dir: str) -> DataFrame:
    """What is left of every document without 100-byte strings that also start earlier in the corpus."""
    return repeated_bytes.string_report(read_table(spark, data_dir, "documents"))


def without_repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """What is left of every document without 13-word passages of earlier documents."""
    return repeated_windows.without_repeated_passages(read_table(spark, data_dir, "documents"))


def similar_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's group of near copies: four-word shingle sets that share 85 % of their union, and what these lead to."""
    return jaccard_join.similar_documents(read_table(spark, data_dir, "documents"), jaccard_join.Rule(width=4, percent=85))


def spelling_variants(docs: DataFrame) -> DataFrame:
    """Words of at least five letters that occur three times or more in `docs`, each with its most frequent neighbour one edit away."""
    words = spelling.count_words(docs).where((F.length("word") >= 5) & (F.col("n") >= 3))
    return spelling.group_spellings(freeze(words))


def whitened_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every usable embedding on its 16 main components, scaled to variance 1 over the distinct vectors.

    Entries are rounded down to 64ths and counted from 1,000,000 below zero, so that sums are exact.  Left out are vectors
    that are null, empty, of another length than most, or with an entry that is null or not below 1e15 in size.  Deviation is
    the squared distance from the mean times n^2; null where that exceeds a long.
    """
    entries = F.transform("embedding", lambda c: F.floor(c.cast("double") * 64) + 1_000_000)
    usable = F.forall("embedding", lambda c: c.isNotNull() & (F.abs(c) < 1e15)) & (F.size("embedding") > 0)
    rows = read_table(spark, data_dir, "embeddings").where(usable).select(entries.alias("vector"), F.col("vec_id").cast("long").alias("vec_id"))
    widths = rows.groupBy(F.size("vector").alias("width")).count().orderBy(F.desc("count"), F.desc("width")).first()
    rows = rows.where(F.size("vector") == (widths.width if widths else 0))
    stored = scratch_dir(spark, "vectors")
    rows.select("vector").distinct().write.parquet(stored)
    distinct = spark.read.schema("vector array<long>").parquet(stored)
    model = whitening.fit_whitening(distinct)
    if model is None:
        return spark.createDataFrame([], "vec_id long, component int, n long, deviation long, whitened double, explained double, identity_error double")

    def deviation(vectors: np.ndarray) -> list[int | None]:
        off = vectors * model.n - model.sums
        fits = (off.astype(float) ** 2).sum(axis=1) < 9e18
        return [value if fit else None for value, fit in zip((off**2).sum(axis=1).tolist(), fits.tolist(), strict=True)]

    shares = F.array(*[F.lit(float(variance / model.total)) for variance in model.variances])
    return (
        whitening.whitened_rows(rows, model, deviation)
        .select("vec_id", F.posexplode("whitened").alias("at", "whitened"), F.col("described").alias("deviation"))
        .select(
            "vec_id",
            (F.col("at") + 1).alias("component"),
            F.lit(model.n).cast("long").alias("n"),
            "deviation",
            "whitened",
            shares[F.col("at")].alias("explained"),
            F.lit(whitening.identity_error(distinct, model)).alias("identity_error"),
        )
    )


def archived_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write every crawled page to WARC archives, equal payloads once, then list the records as read back from them."""
    files = warc_files.write_archives(read_table(spark, data_dir, "pages"), scratch_dir(spark, "archives"))
    records = warc_files.read_archives(files).where("kind <> 'gap'")
    return records.select("page_id", "payload_bytes", "payload_digest", F.col("kind").alias("record_type"), "refers_to")
