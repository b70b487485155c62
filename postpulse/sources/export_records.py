"""CSV records of an export, rebuilt from its physical lines.

The exports arrive as line tables (``file``, ``line_no``, ``line``): each
file is its lines joined by LF in ``line_no`` order.  Records follow
RFC 4180: a double quote opens and closes a field, two inside one stand for
one quote, and commas, CR and LF inside quotes belong to the field.

Record boundaries depend only on quote parity: a line continues the record of
the line before it exactly when an odd number of quote characters precede it
in the file.  That parity and the record numbers are running counts along
each file, computed block by block (see :func:`export_records`) so one huge
file still spreads over many tasks.  Lines are then grouped per record, and the
fields are cut out with one regular expression inside the JVM.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


FEATURES = (
    "full_text",
    "retweet_count",
    "favorite_count",
    "num_hashtags",
    "text_length",
    "user_followers",
    "user_friends",
)
LABEL_COLUMNS = ("sentiment_label", "emotion_label")
SCORE_COLUMNS = ("sentiment_score", "emotion_score")
AUGMENTED = (*FEATURES, "sentiment_label", "sentiment_score", "emotion_label", "emotion_score", "popularity_score")
COUNT_COLUMNS = tuple(c for c in AUGMENTED if c not in ("full_text", *LABEL_COLUMNS, *SCORE_COLUMNS))

# One field: a quoted run with doubled quotes inside, or an unquoted run
# without commas or quotes.  Possessive quantifiers keep the matcher from
# backtracking (and from deep recursion on long quoted texts).
_FIELD = '(?:"(?:[^"]++|"")*+"|[^,"]*+)'
_RECORD = rf"^{_FIELD}(?:,{_FIELD})*+\z"


def _quote_count(line: Column) -> Column:
    return F.length(line) - F.length(F.regexp_replace(line, '"', ""))


def export_records(lines: DataFrame, block_size: int = 1 << 16) -> DataFrame:
    """One row per CSV record: ``file``, ``record_no``, ``line_no`` (where it starts), ``record`` and two flags.

    ``record`` is the record's text with its lines joined by LF and one CR
    before the record's final line end removed.  ``record_no`` numbers a
    file's records from 1.  ``is_header`` marks a file's first non-empty
    record.  A record still open at the end of its file has ``is_closed``
    false and holds only the text of its first line.

    Lines are cut into blocks of ``block_size`` consecutive line numbers and
    shuffled by (file, block), so a large file spreads over many tasks.  Inside a block, windows give each line
    the parity of the quotes before it in the block and two running counts
    of record starts, one for each parity the block may begin with.  A small
    table of one row per block then carries the parity and the record count
    from block to block, and is joined back above the same shuffle.
    """
    block = F.floor(F.col("line_no") / F.lit(block_size)).cast("bigint").alias("_block")
    base = lines.select("file", "line_no", "line", _quote_count(F.col("line")).alias("_q"), block)
    in_block = Window.partitionBy("file", "_block").orderBy("line_no").rowsBetween(Window.unboundedPreceding, 0)
    with_quotes = base.withColumn("_qi", F.sum("_q").over(in_block))
    # parity of the block's quotes before this line
    with_quotes = with_quotes.withColumn("_pe", ((F.col("_qi") - F.col("_q")) % 2).cast("int"))
    counted = with_quotes.withColumn("_c0", F.count(F.when(F.col("_pe") == 0, 1)).over(in_block)).withColumn(
        "_c1", F.count(F.when(F.col("_pe") == 1, 1)).over(in_block)
    )

    filled_line = F.when(~F.col("line").isin("", "\r"), F.col("line_no"))
    blocks = counted.groupBy("file", "_block").agg(
        F.sum("_q").alias("_block_q"),
        F.max("_c0").alias("_starts0"),
        F.max("_c1").alias("_starts1"),
        F.min(F.when(F.col("_pe") == 0, filled_line)).alias("_filled0"),
        F.min(F.when(F.col("_pe") == 1, filled_line)).alias("_filled1"),
    )
    before = Window.partitionBy("file").orderBy("_block").rowsBetween(Window.unboundedPreceding, -1)
    offsets = blocks.withColumn("_par_in", (F.coalesce(F.sum("_block_q").over(before), F.lit(0)) % 2).cast("int"))
    offsets = offsets.withColumn(
        "_starts", F.when(F.col("_par_in") == 0, F.col("_starts0")).otherwise(F.col("_starts1"))
    ).withColumn("_rec_off", F.coalesce(F.sum("_starts").over(before), F.lit(0)))
    # with an odd number of quotes in a file, its last record never closes
    whole = Window.partitionBy("file")
    offsets = offsets.withColumn("_open", F.when(F.sum("_block_q").over(whole) % 2 == 1, F.sum("_starts").over(whole)))
    filled = F.when(F.col("_par_in") == 0, F.col("_filled0")).otherwise(F.col("_filled1"))
    offsets = offsets.withColumn("_header", F.min(filled).over(whole))

    per_block = offsets.select("file", "_block", "_par_in", "_rec_off", "_open", "_header")
    placed = counted.join(per_block, ["file", "_block"])
    even_in = F.col("_par_in") == 0
    record_no = F.col("_rec_off") + F.when(even_in, F.col("_c0")).otherwise(F.col("_c1"))
    numbered = placed.withColumn("record_no", record_no.cast("bigint"))
    # an open record may run through most of a file, so only its first line is gathered
    is_closed = F.col("_open").isNull() | (F.col("record_no") < F.col("_open"))
    gathered = numbered.where(is_closed | (F.col("_pe") == F.col("_par_in"))).groupBy("file", "record_no").agg(
        F.min("line_no").alias("line_no"),
        F.array_sort(F.collect_list(F.struct("line_no", "line"))).alias("_parts"),
        F.first("_header").alias("_header"),
        F.first(is_closed).alias("is_closed"),
    )
    text = F.array_join(F.transform("_parts", lambda p: p["line"]), "\n")
    return gathered.select(
        "file",
        "record_no",
        "line_no",
        F.regexp_replace(text, r"\r\z", "").alias("record"),
        F.coalesce(F.col("line_no") == F.col("_header"), F.lit(False)).alias("is_header"),
        "is_closed",
    )


def split_record(record: Column) -> Column:
    """The record's fields, unquoted; NULL when the record is not well-formed RFC 4180."""
    raw = F.regexp_extract_all(F.concat(F.lit(","), record), F.lit(f",({_FIELD})"), F.lit(1))
    unquoted = F.transform(
        raw,
        lambda f: F.when(
            f.startswith('"'), F.regexp_replace(F.substring(f, 2, F.greatest(F.length(f) - 2, F.lit(0))), '""', '"')
        ).otherwise(f),
    )
    return F.when(record.rlike(_RECORD), unquoted)


def split_records(lines: DataFrame) -> DataFrame:
    """The non-empty records of the files ending in .csv, with ``fields``; NULL for a damaged or open record."""
    records = export_records(lines.where(F.col("file").endswith(".csv"))).where(F.length("record") > 0)
    return records.withColumn("fields", F.when(F.col("is_closed"), split_record(F.col("record"))))


def _count_value(field: Column) -> Column:
    return F.when(field.rlike(r"^-?[0-9]+\z"), field.try_cast("bigint"))


def scan_features_csv(lines: DataFrame) -> DataFrame:
    """Typed features records of the export's ``.csv`` files, headers skipped.

    A record with other than seven fields is dropped.  ``full_text`` is the
    first field ('' when empty); each count is BIGINT when the field is an
    optional '-' and ASCII digits fitting 64 bits, else NULL.
    """
    data = split_records(lines).where(~F.col("is_header") & (F.size("fields") == len(FEATURES)))
    cols = [F.coalesce(F.col("fields")[0], F.lit("")).alias("full_text")]
    cols += [_count_value(F.col("fields")[i]).alias(name) for i, name in enumerate(FEATURES) if i > 0]
    return data.select("file", "line_no", *cols)


def _by_header(name: str) -> Column:
    """The field under header ``name`` (NULL when the header lacks it)."""
    pos = F.array_position(F.col("header"), F.lit(name))
    return F.when(pos > 0, F.get("fields", pos.cast("int") - 1))


def typed_by_header(lines: DataFrame, extra: tuple[str, ...] = ("num_media",)) -> DataFrame:
    """Every non-empty record with typed columns matched by its file's header, and ``is_loaded``.

    ``is_loaded`` is false for headers and for records that are damaged, open
    or of another field count than their header.  The headers, one row per
    file, are joined on the file name: adaptive execution broadcasts them when
    they are small and splits a file of many records over tasks when not.
    """
    records = split_records(lines)
    headers = records.where("is_header").select("file", F.col("fields").alias("header"))
    matched = records.join(headers, "file")
    fits = F.col("fields").isNotNull() & F.col("header").isNotNull() & (F.size("fields") == F.size("header"))
    cols = []
    for name in (*AUGMENTED, *extra):
        v = _by_header(name)
        if name == "full_text":
            cols.append(F.coalesce(v, F.lit("")).alias(name))
        elif name in LABEL_COLUMNS:
            cols.append(F.when(v != "", v).alias(name))
        elif name in SCORE_COLUMNS:
            cols.append(F.when(v != "", v.try_cast("double")).alias(name))
        else:
            cols.append(_count_value(v).alias(name))
    rest = ("record", "is_header", (~F.col("is_header") & fits).alias("is_loaded"))
    return matched.select("file", "line_no", *cols, *rest)


def union_by_name(lines: DataFrame, extra: tuple[str, ...] = ("num_media",)) -> DataFrame:
    """Records of every ``.csv`` file with columns matched by each file's header name.

    Files may order their columns differently or add ``num_media``; a column
    a file lacks is NULL.  Records whose field count differs from their
    header's are dropped.
    """
    return typed_by_header(lines, extra).where("is_loaded").drop("record", "is_header", "is_loaded")


def scan_augmented_csv(lines: DataFrame) -> DataFrame:
    """The augmented export's records with the twelve columns taken by header name."""
    under = lines.where(F.col("file").startswith("tweets_augmented/") | F.col("file").contains("/tweets_augmented/"))
    return union_by_name(under, extra=())
