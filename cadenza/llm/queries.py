"""The operators applied to the stored tables, each in full and with production settings."""

from __future__ import annotations

import string
from functools import lru_cache

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cadenza.llm import archives, decontaminate, line_dedup, merkle, mixing, personal_data, quality_classifier
from cadenza.llm import quality_rules, secrets, simhash, whitening
from cadenza.llm.backoff_scores import backoff_scores
from cadenza.llm.batches import saved
from cadenza.llm.crf import Tagger
from cadenza.session import new_work_dir
from cadenza.sources.tables import read_table


def score_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Language-model score of every document, from the pair counts of all documents."""
    return backoff_scores(read_table(spark, data_dir, "documents")).withColumnRenamed("id", "doc_id")


def judge_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Counts and verdict of the quality rules for every document."""
    judged = quality_rules.judge(read_table(spark, data_dir, "documents"))
    return judged.select(F.col("id").alias("doc_id"), "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
                         "base_failed", "kept", "class_distance", "common_distance")


def listed(spans: Column) -> Column:
    """Spans as kind:start:end, joined by commas."""
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")


def span_columns(kinds: tuple[str, ...], by_kind: bool) -> list[Column]:
    """How many spans of each kind the patterns found, a digest of these, and all spans, by kind or by start."""
    sure = F.filter("found", lambda s: s["by"] == "pattern")
    rank = lambda s: F.array_position(F.array(*map(F.lit, [*kinds, "secret"])), s["kind"]).alias("rank")
    keys = lambda s: [rank(s), s["start"].alias("start")] if by_kind else [s["start"].alias("start"), rank(s)]
    ordered = F.array_sort(F.transform("found", lambda s: F.struct(*keys(s), s["end"].alias("end"), s["kind"].alias("kind"))))
    named = F.transform(sure, lambda s: s["kind"])
    counts = [(F.size(named) - F.size(F.array_remove(named, kind))).cast("long").alias(f"n_{kind}") for kind in kinds]
    return [*counts, F.sha2(listed(sure), 256).alias("base_sha256"), listed(ordered).alias("spans")]


def archive_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all pages to new archives without repeated payloads, and report what the archives hold."""
    path = new_work_dir(spark, "archive")
    pages = read_table(spark, data_dir, "pages")
    archives.write_archive(pages.select(F.col("page_id").alias("id"), "url", F.col("html").alias("payload")), path)
    return archives.resolve_revisits(archives.read_archive(spark, path)).select(
        F.col("id").alias("page_id"), F.col("bytes").alias("payload_bytes"), F.col("digest").alias("payload_digest"),
        F.col("type").alias("record_type"), "refers_to")


def near_duplicate_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fingerprint of every document, and the group of near duplicates that it is in."""
    found = simhash.near_duplicates(read_table(spark, data_dir, "documents"))
    return found.select(F.col("id").alias("doc_id"), F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"),
                        "component_id")


def remove_repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document without the passages that earlier ones have, and where these were."""
    return line_dedup.without_repeats(read_table(spark, data_dir, "documents").select("doc_id", "text"))


def find_benchmark_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per document: words that benchmark items share with it, and whether they make it unfit for training."""
    hits = decontaminate.contamination(read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "benchmark"))
    return hits.select(F.col("id").alias("doc_id"), "n_words", "n_hit", F.size("items").cast("long").alias("n_items"),
                       F.sha2(F.array_join("items", ","), 256).alias("items_sha256"), "contaminated", "spans")


def held_out(doc_id: Column) -> Column:
    """A quarter of all documents, by their id; the classifier learns nothing from them."""
    return F.crc32(doc_id.cast("string")) % 4 == 2


def quality_model(statistics: DataFrame, labels: DataFrame) -> quality_classifier.Discriminant:
    """A classifier fitted to all labelled documents that aren't held out."""
    known = labels.where(~held_out(F.col("doc_id"))).select(F.col("doc_id").alias("id"), F.col("quality").alias("label"))
    return quality_classifier.fit(statistics.join(known, "id"))


def score_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quality score of every document."""
    statistics = saved(quality_classifier.text_statistics(read_table(spark, data_dir, "documents")))
    scores = quality_classifier.classify(statistics, quality_model(statistics, read_table(spark, data_dir, "labels")))
    return scores.select(F.col("id").alias("doc_id"), held_out(F.col("id")).alias("held_out"), "score", "predicted")


def length_class(tokens: Column) -> Column:
    """The tables carry no topic, so the kind of text by length stands in for it."""
    return F.when(tokens < 100, "note").when(tokens < 1000, "article").otherwise("long read")


def mixed_documents(docs: DataFrame) -> DataFrame:
    """A sample of ``docs`` with tempered shares of sources, languages and kinds of text."""
    tokens = F.coalesce(F.regexp_count("text", F.lit(r"\S+")), F.lit(0))
    return mixing.mix(docs, {"source": (F.col("source"), 0.7), "lang": (F.col("lang"), 0.7),
                             "topic": (length_class(tokens), 0.9)}, tokens)


def sample_mixture(spark: SparkSession, data_dir: str) -> DataFrame:
    """The documents drawn for the mixture, with their token counts, weights and probabilities."""
    return mixed_documents(read_table(spark, data_dir, "documents")).select("doc_id", "mixing.*")


def whiten_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every embedding on the 32 largest principal components of all of them."""
    found = whitening.whiten(read_table(spark, data_dir, "embeddings"))
    return found.withColumnRenamed("id", "vec_id").withColumn("deviation", F.col("deviation").try_cast("long"))


def prove_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """A Merkle tree over all documents, and a test of it: lower-casing the text of a third of them must show."""
    docs = read_table(spark, data_dir, "documents")
    leaf = lambda text: merkle.row_digest("doc_id", "source", "lang", "n_chars", text)
    lowered = F.translate("text", string.ascii_uppercase, string.ascii_lowercase)
    claimed = F.when(F.crc32(F.col("doc_id").cast("string")) % 3 == 0, leaf(lowered)).otherwise(leaf("text"))
    return merkle.prove(docs, "lang", "doc_id", leaf("text"), claimed)
