"""One query per operator, each over a whole input table; texts and spans are returned as digests."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from postpulse.llm.bpe import encode_texts
from postpulse.llm.embedding_dedup import near_vectors
from postpulse.llm.html_text import extract_text
from postpulse.llm.near_dedup import near_duplicates
from postpulse.llm.packing import pack_documents
from postpulse.llm.quality import fit_quality, text_statistics
from postpulse.llm.secret_scan import KINDS, scan_secrets
from postpulse.llm.sharding import interleave
from postpulse.llm.substring_dedup import remove_repeated_passages
from postpulse.llm.warc import read_chunks, write_archives
from postpulse.llm.winnowing import compare_with_edits
from postpulse.session import new_output_dir
from postpulse.sources.tables import read_table


def passages_removed(spark: SparkSession, base_dir: str) -> DataFrame:
    """Documents without the 35-word passages that occur elsewhere: word counts and a digest of the rest."""
    found = remove_repeated_passages(read_table(spark, base_dir, "documents").select("doc_id", "text"), one_space=True)
    return found.select("row.doc_id", "n_words", "n_removed", F.sha2("kept_text", 256).alias("kept_sha256"))


def token_round_trip(spark: SparkSession, base_dir: str) -> DataFrame:
    """Token counts of all documents, with digests of their ids and of the text decoded from these ids."""
    coded = encode_texts(read_table(spark, base_dir, "documents").select("doc_id", "text"), decode=True)
    return coded.select(
        "row.doc_id",
        (F.octet_length("ids") / 4).cast("long").alias("n_tokens"),
        F.sha2("ids", 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )


def packed_sequences(spark: SparkSession, base_dir: str) -> DataFrame:
    """Where each piece of each document lies in training sequences of 1024 tokens."""
    pieces = pack_documents(read_table(spark, base_dir, "documents").select("doc_id", "text"))
    return pieces.select("row.doc_id", "piece", "start", "length", F.crc32("ids").alias("ids_crc32"), "sequence_id", "offset")


def near_duplicate_groups(spark: SparkSession, base_dir: str) -> DataFrame:
    """The group of near copies that each document belongs to, by 4-word shingles and a similarity of 0.8."""
    groups = near_duplicates(read_table(spark, base_dir, "documents"), width=4, percent=80)
    return groups.withColumnRenamed("id", "doc_id")


def secret_spans(spark: SparkSession, base_dir: str) -> DataFrame:
    """The secrets of all documents: counts and a digest of the fixed patterns' finds, and every span."""

    def joined(spans):
        return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")

    def only(*kinds):
        return F.filter("spans", lambda s: s["kind"].isin(*kinds))

    found = scan_secrets(read_table(spark, base_dir, "documents").select("doc_id", "text"))
    return found.select(
        "row.doc_id",
        *[F.size(only(kind)).cast("long").alias(f"n_{kind}") for kind in KINDS],
        F.sha2(joined(only("assign", "access", "hex")), 256).alias("base_sha256"),
        joined("spans").alias("spans"),
    )


def quality_scores(spark: SparkSession, base_dir: str) -> DataFrame:
    """Quality of all documents, learnt from the labelled ones outside a held-out third."""
    held_out = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 3 == 1
    docs = read_table(spark, base_dir, "documents").select("doc_id", "text")
    model = fit_quality(docs, read_table(spark, base_dir, "labels").where(~held_out))
    scored = text_statistics(docs).select("row.doc_id", model.score().alias("score"))
    return scored.select("doc_id", held_out.alias("held_out"), "score", F.expr("int(score >= 0.5)").alias("predicted"))


def fingerprints(spark: SparkSession, base_dir: str) -> DataFrame:
    """Winnowed fingerprints of all documents and of edited copies, and how alike they are."""

    def written(column):
        return F.array_join(F.transform(column, lambda p: F.hex(p)), ",").alias(column)

    return compare_with_edits(read_table(spark, base_dir, "documents")).select(
        F.col("id").alias("doc_id"),
        F.length("text").cast("long").alias("n_chars"),
        F.sha2("edited", 256).alias("edited_sha256"),
        written("fingerprint"),
        written("edited_fingerprint"),
        "near_edited",
        "near_next",
    )


def near_vector_groups(spark: SparkSession, base_dir: str) -> DataFrame:
    """The group of near copies that each embedding belongs to, and its number of links."""
    return near_vectors(read_table(spark, base_dir, "embeddings")).withColumnRenamed("id", "vec_id")


def page_texts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Main text of all web pages."""
    found = extract_text(read_table(spark, base_dir, "pages").select("page_id", "url", "html"))
    return found.select("row.*", "text", F.length("text").cast("long").alias("n_chars"))


def archived_pages(spark: SparkSession, base_dir: str) -> DataFrame:
    """All web pages as their WARC archives give them back: payload length, digest and kind of record."""
    path = new_output_dir(spark, "warc")
    write_archives(read_table(spark, base_dir, "pages"), path)
    return read_chunks(spark, path).where("last").select(
        F.substring_index("record_id", ":", -1).cast("long").alias("page_id"),
        F.col("bytes").alias("payload_bytes"),
        F.col("sha1").alias("payload_digest"),
        "record_type",
        F.substring_index("refers_to", ":", -1).cast("long").alias("refers_to"),
    )


def mixed_shards(spark: SparkSession, base_dir: str) -> DataFrame:
    """All documents in 16 shards of equal length that each hold the sources in the table's proportions."""
    text = F.coalesce("text", F.lit(""))
    size = (F.octet_length(text) + 1).cast("long")
    docs = read_table(spark, base_dir, "documents").select(
        "doc_id", "source", size.alias("size"), F.crc32(text.cast("binary")).alias("text_crc32")
    )
    return interleave(docs).select(
        "row.doc_id",
        "row.size",
        "row.text_crc32",
        F.lit("rows").alias("law"),
        "shard",
        "slot",
        F.lit(None).cast("int").alias("grown_shard"),
    )
