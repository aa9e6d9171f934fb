"""From raw documents to training shards, one written step after another.

Each stage takes ``(spark, docs, data_dir)`` and returns the documents that go on, in the
columns of the table ``documents``; the last one adds the shard and the slot within it.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from plantload.llm import curriculum, jaccard_join, leakage, quality, shards
from plantload.llm.tables import read, written


def drop_poor(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drops what the quality classifier rejects; it learns from the labels of the data folder."""
    return quality.keep_good(docs, quality.fit(docs, read(spark, data_dir, "labels")))


def drop_near_copies(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Leaves one document of each group of copies and near copies."""
    return jaccard_join.one_of_each(docs)


def drop_leaks(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drops documents that hold passages of the benchmark."""
    return leakage.without_leaks(docs, read(spark, data_dir, "benchmark"))


def mix_sources(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Repeats and leaves out documents so that sources meet their weights, in training order."""
    return curriculum.training_order(docs)


def shard(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Deals the documents out to 40 even shards, equal texts together.

    Within a shard they keep the order in which the files hold them, so that a training run
    reads them as the source mix has planned.
    """
    try:
        placed = docs.select("*", F.col("_metadata.file_name").alias("_file"), F.col("_metadata.row_index").alias("_row"))
    except AnalysisException:  # not read from files, so there is no order to keep
        return shards.with_shards(docs)
    return shards.with_shards(placed, order=("_file", "_row"))


STAGES = [
    ("quality classifier", drop_poor),
    ("near copies", drop_near_copies),
    ("benchmark leaks", drop_leaks),
    ("source mix", mix_sources),
    ("shards", shard),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Applies all stages to the table ``documents`` of a data folder."""
    docs = read(spark, data_dir, "documents")
    for name, stage in STAGES:
        docs = written(stage(spark, docs, data_dir), name.replace(" ", "-"))
    return docs
