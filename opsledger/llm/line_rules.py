"""Quality rules for documents: text statistics, and lines that a host repeats on its pages.

A line that stands in many documents of one host is boilerplate: it is removed, and
documents left with little are rejected.  Near copies count as one document; they are left
to near-duplicate removal.
"""

from __future__ import annotations

import re

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ..session import ensure_checkpoint_dir, limit_batches
from .jaccard_join import similar_documents
from .rows import packed, with_text
from .words import SPACED, hashed_words, in_pieces, mixed

MAX_DOCUMENTS = 30
MAX_REMOVED = 0.5
#: More frequent lines than this are joined by key instead of being sent to every executor.
BROADCAST_LINES = 100_000
SALTS = 32

_SYMBOLS = "#*$%&|<>"
_SPACES = " \t\n\v\f\r"
_WORD = re.compile(r"[^\x20\x09-\x0D]")
_DIGITS = re.compile(r"\d+")

_LINE = pa.struct([("line", pa.int64()), ("n", pa.int64())])
_PROFILE = pa.struct([("n_words", pa.int64()), ("word_chars", pa.int64()), ("n_symbols", pa.int64()),
                      ("n_dup_lines", pa.int64()), ("n_repeat_words", pa.int64()),
                      ("lines", pa.list_(_LINE))])
_PROFILE_DDL = ("n_words long, word_chars long, n_symbols long, n_dup_lines long, n_repeat_words long, "
                "lines array<struct<line: long, n: long>>")


def line_hash(line: str) -> int:
    """Hash of a line without regard to case, spacing and the values of numbers; 0 without words."""
    words = line.lower().split()
    return xxhash.xxh3_64_intdigest(_DIGITS.sub("0", " ".join(words))) - (1 << 63) if words else 0


def _lines(text: str) -> tuple[int, list[dict]]:
    """Lines that equal an earlier one, and the distinct normalised lines with their words."""
    raw = [line for line in text.split("\n") if _WORD.search(line)]
    found: dict[int, dict] = {}
    for line in raw:
        key = line_hash(line)
        found.setdefault(key, {"line": key, "n": 0})["n"] += len(line.encode().split())
    return len(raw) - len(set(raw)), list(found.values())


def _repeated_words(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Words of each text, and those in a run of three words that the text holds twice or more."""
    words, repeated = [], []
    for part in hashed_words(texts, SPACED):
        start, window = part.windows(3)
        owner = part.text_of_word()
        key = mixed(window + owner[start].astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15))
        _, inverse, times = np.unique(key, return_inverse=True, return_counts=True)
        again = start[times[inverse] > 1]
        covered = np.zeros(len(part.hashes), bool)
        for shift in range(3):
            covered[again + shift] = True
        words.append(part.counts)
        repeated.append(np.bincount(owner, covered, len(part.counts)).astype(np.int64))
    none = [np.zeros(0, np.int64)]
    return np.concatenate(words or none), np.concatenate(repeated or none)


def _profile(texts: pa.Array) -> pa.Array:
    rows = []
    for text, n_words, n_repeat in zip(texts, *_repeated_words(texts)):
        text = text.as_py() or ""
        n_dup, lines = _lines(text)
        rows.append({"n_words": int(n_words), "word_chars": len(text) - sum(map(text.count, _SPACES)),
                     "n_symbols": sum(map(text.count, _SYMBOLS)), "n_dup_lines": n_dup,
                     "n_repeat_words": int(n_repeat), "lines": lines})
    return pa.array(rows, _PROFILE)


def frequent_lines(lines: DataFrame, documents: DataFrame, max_documents: int = MAX_DOCUMENTS) -> DataFrame:
    """``host`` and ``line`` of lines in more than ``max_documents`` documents of a host,
    near copies counted once.

    Only documents that hold such a line are compared with each other."""
    many = (lines.groupBy("host", "line").agg(F.count(F.lit(1)).alias("documents"))
            .where(F.col("documents") > max_documents).select("host", "line").checkpoint())
    if many.isEmpty():
        return many
    held = _join_lines(lines, many, "left_semi").select("host", "line", "doc_id").checkpoint()
    groups = similar_documents(documents, among=held.select("doc_id").distinct()).select(
        "doc_id", "component_id").distinct()
    return (held.join(groups, "doc_id").groupBy("host", "line")
            .agg(F.count_distinct("component_id").alias("documents"))
            .where(F.col("documents") > max_documents).select("host", "line"))


def _join_lines(lines: DataFrame, frequent: DataFrame, how: str) -> DataFrame:
    """Join rows of documents with frequent lines of a host; a very common line is dealt over tasks."""
    if frequent.count() <= BROADCAST_LINES:
        return lines.join(F.broadcast(frequent), ["host", "line"], how)
    salted = frequent.withColumn("salt", F.explode(F.sequence(F.lit(0), F.lit(SALTS - 1))))
    return (lines.withColumn("salt", F.pmod("row", F.lit(SALTS)).cast("int"))
            .join(salted, ["host", "line", "salt"], how))


def _content(documents: DataFrame, host: str) -> Column:
    """A hash that tells rows apart which have the same ``doc_id`` but not the same verdict."""
    return F.xxhash64(documents[host], documents["text"])


def judge_documents(documents: DataFrame, host: str = "source") -> DataFrame:
    """Statistics and verdict of every document, with the hashes of its ``removed_lines``.

    ``base_failed`` marks fewer than 50 words, or more than half of the words in
    repeated runs of three.  ``kept`` is false for these and for documents that lose
    more than half of their words with the host's frequent lines.  Null and empty texts
    have no words and fail.  Null hosts are one host.  Repeated rows are judged each;
    ``content`` tells them apart where they differ."""
    ensure_checkpoint_dir(documents.sparkSession)
    limit_batches(documents.sparkSession)
    profiled = (documents.select("doc_id", F.coalesce(F.col(host).cast("string"), F.lit("")).alias("host"),
                                 _content(documents, host).alias("content"),
                                 in_pieces(_profile, _PROFILE_DDL, "text").alias("profile"))
                .select("doc_id", "host", "content", "profile.*", F.monotonically_increasing_id().alias("row"))
                .checkpoint())
    lines = profiled.select("row", "doc_id", "host", F.inline("lines"))
    removed = (_join_lines(lines, frequent_lines(lines, documents).checkpoint(), "left_semi").groupBy("row")
               .agg(F.sum("n").alias("n_removed_words"), F.collect_list("line").alias("removed_lines")))
    base_failed = (F.col("n_words") < 50) | (100 * F.col("n_repeat_words") > 50 * F.col("n_words"))
    depleted = F.coalesce("n_removed_words", F.lit(0)) > MAX_REMOVED * F.col("n_words")
    return (profiled.drop("lines").join(removed, "row", "left")
            .withColumn("base_failed", base_failed).withColumn("kept", ~base_failed & ~depleted)
            .withColumn("n_removed_words", F.coalesce("n_removed_words", F.lit(0))).drop("row", "host"))


def without_lines(text: Column, removed: Column) -> Column:
    """The text without the lines whose hashes are listed."""
    @F.arrow_udf("string")
    def rest(texts: pa.Array, lists: pa.Array) -> pa.Array:
        out = []
        for text, hashes in zip(texts, lists):
            text, gone = text.as_py(), set(hashes.as_py() or ())
            if text and gone:
                text = "\n".join(line for line in text.split("\n") if line_hash(line) not in gone)
            out.append(text)
        return pa.array(out, pa.string())

    return F.when(removed.isNull(), text).otherwise(rest(text, removed))


def kept_documents(documents: DataFrame, host: str = "source") -> DataFrame:
    """The documents that pass, columns as they were, without their host's frequent lines.

    ``n_chars``, if there, is counted anew."""
    verdicts = (judge_documents(documents, host).where("kept")
                .select(F.col("doc_id").alias("judged_id"), "content", "removed_lines")
                .dropDuplicates(["judged_id", "content"]))
    rows = packed(documents).withColumn(
        "its_content", F.xxhash64(F.col("document").getField(host), "document.text"))
    passed = rows.join(verdicts, F.col("doc_id").eqNullSafe(F.col("judged_id"))
                       & (F.col("its_content") == F.col("content")))
    return with_text(passed, without_lines(F.col("document.text"), F.col("removed_lines")), documents)


def document_quality(spark: SparkSession, root: str) -> DataFrame:
    """Quality statistics and verdict of every document."""
    judged = judge_documents(spark.read.parquet(f"{root}/documents.parquet"))
    return judged.select("doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
                         "base_failed", "kept", "n_removed_words")
