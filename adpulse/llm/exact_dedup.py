"""Exact deduplication as a stream with keyed state that never expires.

A stream over the documents' digests keeps, for each digest, the smallest
document id, where that document is stored and how many documents share it. The
state lives in RocksDB on the executors' disks and is checkpointed to the shared
folder, so later batches meet all earlier ones. Documents that hit a digest are
compared in full with the text that the state points at.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from adpulse.llm.near_dedup import possible
from adpulse.llm.staging import stage
from adpulse.session import new_run_dir

STATE_STORE = {
    "spark.sql.streaming.stateStore.providerClass": "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
    "spark.sql.streaming.stateStore.rocksdb.allowFAllocate": "false",  # else each small store reserves megabytes
    "spark.sql.streaming.stateStore.rocksdb.boundedMemoryUsage": "true",
    "spark.sql.streaming.stateStore.rocksdb.maxMemoryUsageMB": "256",
}
GROUP = "digest string, first struct<doc_id: long, stored_in: string>, group_size long"


def normalized(text: Column | str) -> Column:
    """The text with each run of ASCII white space replaced by one space; null counts as empty."""
    return F.regexp_replace(F.coalesce(text, F.lit("")), "[\\x20\\x09-\\x0D]+", " ")


def sha256(text: Column) -> Column:
    return F.sha2(text, 256)


def update_groups(spark: SparkSession, digests: str, state: str) -> DataFrame:
    """Take the new files of ``digests`` into the state kept at ``state`` and return all groups.

    ``digests`` is a Parquet folder of doc_id, stored_in and digest that may grow
    between calls; each call reads only files that earlier ones have not seen.
    """
    previous = {key: spark.conf.get(key, None) for key in STATE_STORE}
    for key, value in STATE_STORE.items():
        spark.conf.set(key, value)
    try:
        found = spark.readStream.schema("doc_id long, stored_in string, digest string").parquet(digests)
        groups = found.groupBy("digest").agg(F.min(F.struct(F.col("doc_id").isNull().alias("unnamed"), "doc_id", "stored_in")).alias("first"),
                                             F.count("*").alias("group_size"))
        groups = groups.select("digest", F.struct("first.doc_id", "first.stored_in").alias("first"), "group_size")

        def keep(batch: DataFrame, number: int) -> None:
            batch.write.mode("overwrite").parquet(f"{state}/groups/batch={number}")  # a repeated batch replaces its own rows

        (groups.writeStream.outputMode("update").option("checkpointLocation", f"{state}/checkpoint")
         .trigger(availableNow=True).foreachBatch(keep).start().awaitTermination())
    finally:
        for key, value in previous.items():
            spark.conf.unset(key) if value is None else spark.conf.set(key, value)
    changes = spark.read.schema(f"{GROUP}, batch long").parquet(f"{state}/groups")
    latest = F.max_by(F.struct("first", "group_size"), "batch").alias("now")
    return changes.groupBy("digest").agg(latest).select("digest", "now.*")


def exact_duplicates(docs: DataFrame, digest: Callable[[Column], Column] = sha256) -> DataFrame:
    """Group the rows of ``docs`` (doc_id, text) whose normalised texts are equal.

    Returns a row per input row: doc_id, keep_id (the group's smallest id),
    group_size, kept and text_sha256. Null and empty texts are equal. Null ids
    come after all others, and repeated rows count as copies that share an id.
    """
    spark = docs.sparkSession
    text = normalized("text")
    rows = docs.select(F.col("doc_id").cast("long"), F.input_file_name().alias("stored_in"), text.alias("text"))
    rows = rows.withColumn("digest", digest(F.col("text")))
    folder = new_run_dir(spark, "exact-dedup")
    rows.select("doc_id", "stored_in", "digest").write.parquet(f"{folder}/digests")
    groups = stage(update_groups(spark, f"{folder}/digests", f"{folder}/state"), "exact-dedup")
    members = spark.read.schema("doc_id long, stored_in string, digest string").parquet(f"{folder}/digests")
    # Hits only: the text that the state points at, then every text of its group against it. Other texts are not shuffled.
    shared = groups.where("group_size > 1")
    hits = possible(rows, members.join(shared, "digest"))
    # Each of these texts is looked up by its own place, so a digest that very many share is no hot key here.
    pointed = shared.select("digest", F.col("first.doc_id").alias("at_id"), F.col("first.stored_in").alias("at_place"))
    place = (hits["digest"] == pointed["digest"]) & F.equal_null("doc_id", "at_id") & (F.col("stored_in") == F.col("at_place"))
    first = stage(hits.join(pointed, place).groupBy(hits["digest"]).agg(F.min("text").alias("first_text")), "exact-dedup")
    compared = hits.join(first, "digest").where("text != first_text")
    other = stage(compared.select("doc_id", "stored_in", "digest", "text"), "exact-dedup")
    result = members.join(groups, "digest").select(
        "doc_id", F.col("first.doc_id").alias("keep_id"), "group_size", F.col("digest").alias("text_sha256"))
    if digest is sha256 and other.isEmpty():
        return result.select("doc_id", "keep_id", "group_size", F.equal_null("doc_id", "keep_id").alias("kept"), "text_sha256")
    return _regrouped(rows, other)


def _regrouped(rows: DataFrame, other: DataFrame) -> DataFrame:
    """Groups where unequal texts share a digest: the digest together with the text is the key."""
    rows = rows.join(other.select("digest").distinct().withColumn("mixed", F.lit(True)), "digest", "left")
    key = ["digest", "variant", "text_sha256"]
    rows = rows.select("doc_id", "digest", F.when(F.col("mixed"), F.col("text")).alias("variant"), sha256(F.col("text")).alias("text_sha256"))
    groups = rows.groupBy(key).agg(F.min("doc_id").alias("keep_id"), F.count("*").alias("group_size"))
    matched = rows.alias("r").join(groups.alias("g"), [F.equal_null(f"r.{c}", f"g.{c}") for c in key])
    return matched.select("r.doc_id", "g.keep_id", "g.group_size", F.equal_null("r.doc_id", "g.keep_id").alias("kept"), "r.text_sha256")


def duplicate_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Exact copies among all documents of ``folder``."""
    return exact_duplicates(spark.read.parquet(f"{folder}/documents.parquet"))
