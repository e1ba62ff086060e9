"""From raw documents to packed training sequences, one stored table per stage.

``python corpus_pipeline.py FOLDER`` runs all stages over FOLDER/documents.parquet
and prints how many rows come out.
"""

from __future__ import annotations

import os
import sys

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from adpulse.llm.exact_dedup import exact_duplicates, normalized, sha256
from adpulse.llm.language import UNKNOWN, identify, profiles
from adpulse.llm.near_dedup import near_duplicates
from adpulse.llm.packing import pack
from adpulse.llm.passages import remove_repeats
from adpulse.llm.staging import stage


def bare(docs: DataFrame, *columns: str) -> DataFrame:
    """``doc_id``, ``text`` and ``columns`` alone, with everything but the text kept in ``document``.

    So the operators' own columns never meet any of the corpus that have the same name.
    """
    return docs.select("doc_id", "text", *columns, F.struct(*(F.col(f"`{c}`") for c in docs.columns if c != "text")).alias("document"))


def restored(rows: DataFrame, columns: list[str], **changed: Column) -> DataFrame:
    """The ``columns`` of the documents again, with those that a stage has ``changed``."""
    return rows.select(*(changed.get(c, F.col("text") if c == "text" else F.col(f"document.`{c}`")).alias(c) for c in columns))


def in_a_known_language(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop documents without any letter and name the language of those that lack one.

    Texts that have nothing in common with any learned language become ``und``, and
    so do all where no document names one.
    """
    has_letter = (F.col("lang_pred") != UNKNOWN) | F.col("text").rlike(r"\p{L}")
    found = identify(bare(docs, "lang"), profiles(docs)).where(has_letter)
    named = F.when(F.col("score") > 0, F.col("lang_pred")).otherwise(UNKNOWN)
    return restored(found, docs.columns, lang=F.coalesce("lang", named))


def without_exact_copies(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep the document with the smallest id of those with equal texts, and one of repeated rows."""
    kept = exact_duplicates(docs).where("kept").select("doc_id", "text_sha256").distinct()
    keyed = bare(docs).withColumn("text_sha256", sha256(normalized("text")))
    same = F.equal_null(keyed["doc_id"], kept["doc_id"]) & (keyed["text_sha256"] == kept["text_sha256"])
    return restored(keyed.join(kept, same, "left_semi").dropDuplicates(["doc_id", "text_sha256"]), docs.columns)


def without_near_copies(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep one document of each group whose texts share at least 80 % of their five-word shingles."""
    kept = near_duplicates(docs).where("kept").select("doc_id", "text_key").distinct()
    same = F.equal_null(docs["doc_id"], kept["doc_id"]) & (F.xxhash64(docs["text"]) == kept["text_key"])
    return docs.join(kept, same, "left_semi")


def without_repeated_passages(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Cut passages of 200 bytes and more that occur more than once; documents stay, if need be empty."""
    return restored(remove_repeats(bare(docs), replace=True), docs.columns, n_chars=F.length("text").cast("long"))


def in_sequences(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Places of all documents in sequences of 2048 tokens."""
    return pack(docs, os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))


STAGES = [
    ("language", in_a_known_language),
    ("exact copies", without_exact_copies),
    ("near copies", without_near_copies),
    ("repeated passages", without_repeated_passages),
    ("packing", in_sequences),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Apply all stages to the documents of ``folder``; each stage reads what the one before it stored."""
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    for _, apply in STAGES:
        docs = stage(apply(spark, docs, folder), "corpus")
    return docs


if __name__ == "__main__":
    from adpulse.session import build_session

    print(run(build_session(), sys.argv[1]).count())
