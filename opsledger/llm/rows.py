"""Carry whole rows of documents along under one name, so that their columns may have any."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def packed(documents: DataFrame) -> DataFrame:
    """``doc_id``, and the whole row as ``document``."""
    return documents.select("doc_id", F.struct("*").alias("document"))


def with_text(rows: DataFrame, text: Column, columns: DataFrame) -> DataFrame:
    """Packed rows as they were, with the columns of ``columns``, but with another text.

    ``n_chars``, if there, is counted anew."""
    changed = {"text": F.col("new_text")}
    if "n_chars" in columns.columns:
        changed["n_chars"] = F.length("new_text").cast(columns.schema["n_chars"].dataType)
    return rows.select("document", text.alias("new_text")).select(
        *[changed.get(c, F.col("document").getField(c)).alias(c) for c in columns.columns])
