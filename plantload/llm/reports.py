"""The corpus operators applied to whole tables of a data folder, one row per document."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from plantload.llm import (
    collocations,
    curriculum,
    exact_dedup,
    jaccard_join,
    language,
    leakage,
    lexical_search,
    line_spread,
    passages,
    quality,
    secret_scan,
    shards,
    toxicity,
)
from plantload.llm.labelled import held_out
from plantload.llm.tables import read


def exact_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which document stays of each group of equal texts, by streaming deduplication."""
    return exact_dedup.deduplicate(spark, f"{data_dir}/documents.parquet").withColumnRenamed("digest", "text_sha256")


def curriculum_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many words the training mix takes from each document, and when."""
    return curriculum.mix(read(spark, data_dir, "documents"))


def document_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's place in 40 shards of equal row counts, equal texts together."""
    placed = shards.assign(read(spark, data_dir, "documents"))
    return placed.select(
        "doc_id", "size", "text_crc32", F.lit("rows").alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard")
    )


def secret_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Counts and places of the secrets in every document."""
    found = secret_scan.scan(read(spark, data_dir, "documents"))
    count = lambda kind: F.size(F.filter("base", lambda s: s["kind"] == kind)).cast("bigint")
    return found.select(
        "doc_id", count("assign").alias("n_assign"), count("access").alias("n_access"), count("hex").alias("n_hex"),
        F.sha2(joined(F.col("base")), 256).alias("base_sha256"), joined(F.col("found")).alias("spans"),
    )


def joined(found: Column) -> Column:
    return F.array_join(F.transform(found, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """How much of every document occurs in the benchmark, and in which items."""
    found = leakage.contamination(read(spark, data_dir, "documents"), read(spark, data_dir, "benchmark"))
    return found.select(
        "doc_id", "n_words", "n_hit", F.size("item_ids").cast("bigint").alias("n_items"),
        F.sha2(F.array_join("item_ids", ","), 256).alias("items_sha256"), (F.col("n_hit") > 0).alias("contaminated"),
    )


def boilerplate_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document without the lines that ten sources or more share."""
    return line_spread.remove_boilerplate(read(spark, data_dir, "documents"))


def toxic_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """How toxic every document is, learned from two thirds of the labels."""
    docs, apart = read(spark, data_dir, "documents"), held_out(F.col("doc_id"), 3, 1)
    model = toxicity.fit(docs, read(spark, data_dir, "labels").where(~apart))
    return toxicity.score(docs, model).select(
        "doc_id", apart.alias("held_out"), "score", (F.col("score") >= toxicity.LEAST).cast("int").alias("predicted"), "found"
    )


def text_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """How good every document is, learned from four fifths of the labels."""
    docs, apart = read(spark, data_dir, "documents"), held_out(F.col("doc_id"), 5, 0)
    model = quality.fit(docs, read(spark, data_dir, "labels").where(~apart))
    return quality.score(docs, model).select(
        "doc_id", apart.alias("held_out"), "score", (F.col("score") >= quality.LEAST).cast("int").alias("predicted")
    )


def similar_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Groups of documents whose sets of four-word shingles are similar to 85 percent."""
    return jaccard_join.clusters(read(spark, data_dir, "documents"), words=4, percent=85)


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Passages of fifty words or more that other documents hold too."""
    return passages.repeated(read(spark, data_dir, "documents"))


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """The language of every document, learned from four fifths of those whose language is known."""
    docs, apart = read(spark, data_dir, "documents"), held_out(F.col("doc_id"), 5, 0)
    found = language.identify(docs, language.fit(docs.where(~apart)))
    return found.select("doc_id", apart.alias("held_out"), "lang_pred", "score")


def frequent_collocations(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 2000 phrases of each language that most exceed what chance would make of their parts."""
    return collocations.collocations(read(spark, data_dir, "documents"))


def benchmark_search(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 50 documents that match each benchmark item best."""
    return lexical_search.rank(read(spark, data_dir, "documents"), read(spark, data_dir, "benchmark"))
