"""How the operators take their input columns and keep intermediate tables."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from postpulse.session import shared_dir


def text_rows(docs: DataFrame, text: str, keep_text: bool = False) -> DataFrame:
    """``row``, a struct of the input columns, and ``text``; the row has the text again only on request.

    The struct keeps input columns apart from the operator's own, whatever they are called.
    """
    others = [F.col(f"`{c}`") for c in docs.columns if keep_text or c != text]
    return docs.select(F.struct(*others).alias("row"), F.col(f"`{text}`").cast("string").alias("text"))


def saved(df: DataFrame) -> DataFrame:
    """``df``, written to the shared checkpoint folder, so that a lost executor costs no recomputation."""
    context = df.sparkSession.sparkContext
    if not context.getCheckpointDir():
        context.setCheckpointDir(shared_dir(df.sparkSession))
    return df.checkpoint()
