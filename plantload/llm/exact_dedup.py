"""Exact deduplication as a stateful stream.

The stream keeps one entry per distinct text, keyed by the digest of the normalised text, in
a disk-backed state store that never expires: the largest document id seen, how many
documents had the text, and where the kept text lies (file and row). New files extend the
state, so a corpus that grows is never read from its start again.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from plantload.llm.tables import lower_ascii, work_path

#: State on disk; without files allotted in advance, which many small stores would fill disks with.
STATE_STORE = {
    "spark.sql.streaming.stateStore.providerClass": "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
    "spark.sql.streaming.stateStore.rocksdb.allowFAllocate": "false",
}


def normalised(text: Column) -> Column:
    return lower_ascii(F.coalesce(text, F.lit("")))


def sha256(text: Column) -> Column:
    return F.sha2(text, 256)


def extend_state(
    spark: SparkSession, path: str, state_dir: str, digest=sha256, batch_bytes: int = 10**12
) -> DataFrame:
    """Streams every new file under ``path`` into the state and returns the state's entries.

    ``state_dir`` holds the stream's checkpoint and the entries that each batch changed; call
    again with the same folder to take in files that have landed since. Returns ``digest,
    keep_id, group_size, kept_file, kept_row``.
    """
    folder, _, name = path.rstrip("/").rpartition("/")
    table = f"{folder}/{{{name}}}"  # as a pattern, a stream takes a single file as well as a folder
    reader = spark.readStream.schema(spark.read.parquet(path).schema).option("maxBytesPerTrigger", batch_bytes)
    texts = reader.option("maxFileAge", "36500d").parquet(table)  # late files count, however old they are
    seen = texts.select(
        digest(normalised(F.col("text"))).alias("digest"),
        F.struct("doc_id", F.col("_metadata.file_path").alias("file"), F.col("_metadata.row_index").alias("row")).alias("at"),
    )
    state = seen.groupBy("digest").agg(F.max("at").alias("at"), F.count("*").alias("group_size"))

    def keep(batch: DataFrame, number: int) -> None:
        batch.write.mode("overwrite").parquet(f"{state_dir}/entries/batch={number}")

    before = {key: spark.conf.get(key, None) for key in STATE_STORE}
    for key, value in STATE_STORE.items():
        spark.conf.set(key, value)
    try:
        (
            state.writeStream.outputMode("update")
            .option("checkpointLocation", f"{state_dir}/checkpoint")
            .trigger(availableNow=True)
            .foreachBatch(keep)
            .start()
            .awaitTermination()
        )
    finally:
        for key, value in before.items():
            spark.conf.unset(key) if value is None else spark.conf.set(key, value)
    schema = "digest string, at struct<doc_id: bigint, file: string, row: bigint>, group_size bigint, batch int"
    entries = spark.read.schema(schema).parquet(f"{state_dir}/entries")
    latest = entries.groupBy("digest").agg(F.max("at").alias("at"), F.max("group_size").alias("group_size"))
    return latest.select(
        "digest", F.col("at.doc_id").alias("keep_id"), "group_size",
        F.col("at.file").alias("kept_file"), F.col("at.row").alias("kept_row"),
    )


def deduplicate(spark: SparkSession, path: str, state_dir: str | None = None, digest=sha256) -> DataFrame:
    """One row per document of the table at ``path``, saying which equal document stays.

    Texts are equal when identical after lower-casing A to Z; null counts as empty. Of equal
    texts the largest ``doc_id`` stays. Documents that share a digest are compared in full
    bytes, by the least and the greatest text of the digest, which tasks combine before they
    shuffle; where these differ, the digest's documents are grouped by their whole texts
    instead. Returns ``doc_id, keep_id, group_size, kept, digest, kept_file, kept_row``; an
    empty table gives no rows, and other columns of the table are ignored.
    """
    state = extend_state(spark, path, state_dir or work_path(spark, "dedup"), digest)
    docs = spark.read.parquet(path).select("doc_id", normalised(F.col("text")).alias("norm"))
    docs = docs.withColumn("digest", digest(F.col("norm")))
    clashes = (
        docs.groupBy("digest").agg(F.min("norm").alias("least"), F.max("norm").alias("greatest"))
        .where("least <> greatest").select("digest")
    )
    rows = docs.select("doc_id", "digest").join(state, "digest")
    columns = ["doc_id", "keep_id", "group_size", F.col("doc_id").eqNullSafe(F.col("keep_id")).alias("kept"), "digest", "kept_file", "kept_row"]
    found = rows.select(*columns)
    if clashes.isEmpty():
        return found
    apart = docs.join(clashes, "digest", "left_semi")
    groups = apart.groupBy("norm").agg(F.max("doc_id").alias("keep_id"), F.count("*").alias("group_size"))
    apart = apart.join(groups, "norm").withColumn("kept_file", F.lit(None).cast("string")).withColumn("kept_row", F.lit(None).cast("bigint"))
    return found.join(clashes, "digest", "left_anti").select(found.columns).unionByName(apart.select(*columns))
