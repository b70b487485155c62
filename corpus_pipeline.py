"""Turns raw documents into packed training sequences, stage by stage.

Every stage takes all documents that the one before kept and is stored before the next begins.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from postpulse.llm.near_dedup import near_duplicates
from postpulse.llm.packing import pack_documents
from postpulse.llm.quality import fit_quality, text_statistics
from postpulse.llm.secret_scan import scan_secrets
from postpulse.llm.substring_dedup import remove_repeated_passages
from postpulse.session import new_output_dir
from postpulse.sources.tables import read_table


def _with_text(found: DataFrame, text: str, docs: DataFrame) -> DataFrame:
    """The columns of ``docs``, with the new text and its length."""
    new = {"text": F.col(text), "n_chars": F.length(text).cast("long")}
    return found.select(*[new[c].alias(c) if c in new else F.col(f"row.`{c}`") for c in docs.columns])


def reject_low_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that the rules learnt from ``labels`` score below 0.5."""
    model = fit_quality(docs, read_table(spark, sf_dir, "labels"))
    return text_statistics(docs, keep_text=True).where(model.score() >= 0.5).select("row.*")


def keep_one_of_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the document with the smallest id of each group of near copies.

    Rows equal in id and text are one document.  Rows without an id, and further texts of an id that has
    several, are documents of their own; in a group they come after those with an id to themselves.
    """
    # the struct keeps the documents' columns apart from those made here
    rows = docs.select(F.struct(*[F.col(f"`{c}`") for c in docs.columns]).alias("row"), "doc_id", "text")
    text_hash = F.xxhash64("text")
    other = F.expr("xxhash64(doc_id, text) & 4611686018427387903 | 4611686018427387904")  # above usual ids
    texts = rows.where("doc_id is not null").groupBy("doc_id").agg(F.min(text_hash).alias("first"), F.max(text_hash).alias("last"))
    several = texts.where("first < last").select("doc_id", "first")
    if several.isEmpty():
        keyed = rows.withColumn("key", F.coalesce("doc_id", other))
    else:
        own = F.col("doc_id").isNotNull() & F.coalesce(text_hash == F.col("first"), F.lit(True))
        keyed = rows.join(several, "doc_id", "left").withColumn("key", F.when(own, F.col("doc_id")).otherwise(other))
    kept = near_duplicates(keyed, id="key").where("kept").select(F.col("id").alias("key"))
    return keyed.join(kept, "key", "left_semi").dropDuplicates(["key"]).select("row.*")


def cut_repeated_passages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Cut passages of 35 words or more that occur more than once; every document stays."""
    return _with_text(remove_repeated_passages(docs), "kept_text", docs)


def mask_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace secrets by a mark; every document stays."""
    return _with_text(scan_secrets(docs, masked=True), "masked", docs)


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize the documents and pack them into sequences of 1024 tokens."""
    return pack_documents(docs).select("row.doc_id", "piece", "start", "length", "ids", "sequence_id", "offset")


STAGES = [
    ("quality classifier", reject_low_quality),
    ("near-duplicate removal", keep_one_of_near_copies),
    ("substring removal", cut_repeated_passages),
    ("secret scan", mask_secrets),
    ("best-fit packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over the table ``documents`` of ``sf_dir``; returns the packed pieces."""
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        path = new_output_dir(spark, name.replace(" ", "-"))
        stage(spark, docs, sf_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
