"""Find licence notices in documents by voting on alignment diagonals.

Every run of three words of every document is joined to the places where the
templates hold it.  Matches of one template at one distance between the positions
lie on a diagonal; near diagonals are one notice with words added or left out.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from .words import ALPHANUMERIC_ANY_CASE, hashed_words

GRAM = 3
MAX_SHIFT = 4
MIN_COVERAGE = 0.8

#: Phrases that name a licence by themselves; they count only where they stand word for word.
PHRASES = {
    "under the mit license": "mit",
    "apache license version 2": "apache-2",
    "cc by nc": "cc-by-nc",
}
#: Notices of common licences; most of a notice has to be there, in order.
NOTICES = {
    "permission is hereby granted free of charge to any person obtaining a copy of this software "
    "and associated documentation files": "mit",
    "licensed under the apache license version 2 0 the license you may not use this file except in "
    "compliance with the license": "apache-2",
    "redistribution and use in source and binary forms with or without modification are permitted "
    "provided that the following conditions are met": "bsd",
    "licensed under the gnu general public license version 3": "gpl-3",
    "under the terms of the gnu general public license as published by the free software foundation": "gpl",
    "licensed under a creative commons attribution noncommercial": "cc-by-nc",
    "this work is licensed under a creative commons attribution 4 0 international license": "cc-by",
}


def _grams(texts: pa.Array) -> pa.Array:
    """Hashes of the runs of three words of each text, by position."""
    lists = []
    for part in hashed_words(texts, ALPHANUMERIC_ANY_CASE):
        _, hashes = part.windows(GRAM)
        offsets = np.concatenate([[0], np.cumsum(np.maximum(part.counts - GRAM + 1, 0))])
        lists.append(pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), pa.array(hashes.view(np.int64))))
    return pa.concat_arrays(lists) if lists else pa.array([], pa.list_(pa.int64()))


def _word_counts(texts: pa.Array) -> pa.Array:
    counts = [part.counts for part in hashed_words(texts, ALPHANUMERIC_ANY_CASE)]
    return pa.array(np.concatenate(counts or [np.zeros(0, np.int64)]), pa.int64())


def template_positions(spark: SparkSession, phrases: dict[str, str], notices: dict[str, str]) -> DataFrame:
    """Each run of three words of the templates with its place; a few hundred rows."""
    texts = [*phrases, *notices]
    rows = [(gram, template, place, len(text.split()), (phrases | notices)[text], template < len(phrases))
            for template, (text, grams) in enumerate(zip(texts, _grams(pa.array(texts)).to_pylist()))
            for place, gram in enumerate(grams)]
    return spark.createDataFrame(rows, "gram long, template int, place int, length int, label string, "
                                       "exact boolean")


def find_notices(documents: DataFrame, phrases: dict[str, str] = PHRASES,
                 notices: dict[str, str] = NOTICES) -> DataFrame:
    """One row per notice found: ``doc_id``, ``label``, ``exact``, ``first_word`` and ``coverage``.

    A phrase is found at each place where its words stand in a row.  Other notices need
    ``MIN_COVERAGE`` of their words within a span not much longer than themselves.
    Repeated rows of a document count once."""
    templates = template_positions(documents.sparkSession, phrases, notices)
    grams = documents.select("doc_id", F.posexplode(F.arrow_udf(_grams, "array<long>")("text"))
                             .alias("position", "gram"))
    diagonals = (grams.join(F.broadcast(templates), "gram")
                 .groupBy("doc_id", "template", "length", "label", "exact",
                          (F.col("position") - F.col("place")).alias("diagonal"))
                 .agg(F.collect_set("place").alias("places")))
    whole = F.size("places") == F.col("length") - GRAM + 1
    phrases_found = diagonals.where(F.col("exact") & whole).select(
        "doc_id", "label", "exact", F.col("diagonal").cast("long").alias("first_word"),
        F.lit(1.0).alias("coverage"))
    by_diagonal = Window.partitionBy("doc_id", "template").orderBy("diagonal")
    apart = F.coalesce(F.col("diagonal") - F.lag("diagonal").over(by_diagonal) > MAX_SHIFT, F.lit(True))
    merged = (diagonals.where(~F.col("exact")).withColumn("apart", apart.cast("int"))
              .withColumn("span", F.sum("apart").over(by_diagonal))
              .groupBy("doc_id", "template", "length", "label", "exact", "span")
              .agg(F.flatten(F.collect_list("places")).alias("places"), F.min("diagonal").alias("low"),
                   F.max("diagonal").alias("high")))
    covered = F.size(F.array_distinct(F.flatten(F.transform(
        "places", lambda p: F.sequence(p, p + F.lit(GRAM - 1))))))
    spans = merged.withColumn("coverage", covered / F.col("length")).where(
        (F.col("coverage") >= MIN_COVERAGE) & (F.col("high") - F.col("low") <= F.col("length") / 4 + MAX_SHIFT))
    return phrases_found.unionByName(spans.select(
        "doc_id", "label", "exact", F.greatest("low", F.lit(0)).cast("long").alias("first_word"), "coverage"))


def document_licenses(spark: SparkSession, root: str) -> DataFrame:
    """Licence labels of every document, with the places of the phrases that name one.

    ``score`` is the best coverage of a notice, 0 where none is found.  Null and empty
    texts have no words and no labels."""
    documents = spark.read.parquet(f"{root}/documents.parquet")

    def labels(which: Column) -> Column:
        return F.array_join(F.sort_array(F.collect_set(F.when(which, F.col("label")))), ",")

    exact = F.col("exact")
    found = find_notices(documents).groupBy("doc_id").agg(
        F.count_if(exact).alias("n_base"), F.min(F.when(exact, F.col("first_word"))).alias("first_word"),
        F.max(F.when(exact, F.col("first_word"))).alias("last_word"), labels(exact).alias("base_labels"),
        labels(F.lit(True)).alias("labels"), F.max("coverage").alias("score"))
    counted = documents.select("doc_id", F.arrow_udf(_word_counts, "long")("text").alias("n_words"))
    return counted.join(found, "doc_id", "left").select(
        "doc_id", "n_words", F.coalesce("n_base", F.lit(0)).alias("n_base"), "first_word", "last_word",
        F.coalesce("base_labels", F.lit("")).alias("base_labels"), F.coalesce("labels", F.lit("")).alias("labels"),
        F.coalesce("score", F.lit(0.0)).alias("score"))
