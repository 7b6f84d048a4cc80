"""Join documents whose sets of word n-grams are nearly equal, and group what the links connect.

Documents that can be linked share a signature of minimum hashes; each connected group
of them is then joined exactly in one task, or in several that cover all its pairs.
There, index lists are entered at the position from which set sizes can match, and the
overlaps of a set are derived from those of the set before it where both are much alike.
"""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..session import ensure_checkpoint_dir, limit_batches
from .components import connected_components
from .words import SPACED_ANY_CASE, hashed_words, in_pieces, mixed

#: Chance that a link exactly at the threshold shares no signature.
MISS_CHANCE = 1e-9
#: Shingles that one task joins at a time.
TASK_SHINGLES = 4_000_000
#: More grouped documents than this are joined by key instead of being sent to every executor.
BROADCAST_DOCUMENTS = 200_000

_LINKS = pa.schema([("doc_id", pa.int64()), ("linked", pa.int64())])


def signature_shape(percent: int) -> tuple[int, int]:
    """Signatures of a set, and minimum hashes in each, for a similarity of ``percent``."""
    alike = percent / 100
    rows = max(1, math.ceil(math.log(0.5) / math.log(alike))) if percent < 100 else 1
    return (math.ceil(math.log(MISS_CHANCE) / math.log(1 - alike ** rows)) if percent < 100 else 1), rows


def shingle_sets(texts: pa.Array, size: int):
    """The sorted distinct n-gram hashes of each text, as unsigned 64-bit integers.

    A text with fewer words has its whole sequence as the only one; without words, none."""
    for part in hashed_words(texts, SPACED_ANY_CASE):
        start, hashes = part.windows(size)
        bounds = np.searchsorted(start, part.starts)
        for i, count in enumerate(part.counts):
            if count >= size:
                yield np.unique(hashes[bounds[i]:bounds[i + 1]])
            else:
                words = part.hashes[part.starts[i]:part.starts[i + 1]]
                places = np.arange(1, count + 1, dtype=np.uint64)
                yield mixed(np.atleast_1d(mixed(words + places).sum(dtype=np.uint64)))[:min(count, 1)]


def _signer(size: int, percent: int):
    bands, rows = signature_shape(percent)
    random = np.random.default_rng(7)
    factors = random.integers(1 << 31, size=bands * rows, dtype=np.uint32) * np.uint32(2) + np.uint32(1)
    shifts = random.integers(1 << 32, size=bands * rows, dtype=np.uint32)
    weights = mixed(np.arange(1, rows + 1, dtype=np.uint64)) | np.uint64(1)

    def sign(shingles: np.ndarray) -> np.ndarray:
        short = (shingles >> np.uint64(32)).astype(np.uint32)
        lowest = np.full(bands * rows, 0xFFFFFFFF, np.uint32)
        for at in range(0, len(short), 2048):
            hashed = short[at:at + 2048, None] * factors + shifts
            np.minimum(lowest, hashed.min(axis=0), out=lowest)
        joined = (lowest.reshape(bands, rows).astype(np.uint64) * weights).sum(axis=1, dtype=np.uint64)
        return mixed(joined + np.arange(bands, dtype=np.uint64)).view(np.int64)

    def signed(texts: pa.Array) -> pa.Array:
        rows_out = []
        for shingles in shingle_sets(texts, size):
            content = int(mixed(shingles).sum(dtype=np.uint64).view(np.int64)) if len(shingles) else 0
            rows_out.append({"n_shingles": len(shingles), "content": content,
                             "signatures": sign(shingles) if len(shingles) else []})
        return pa.array(rows_out, pa.struct([("n_shingles", pa.int64()), ("content", pa.int64()),
                                             ("signatures", pa.list_(pa.int64()))]))

    return signed


def link_sets(ids: list[int], sets: list[np.ndarray], percent: int) -> list[tuple[int, int]]:
    """Links that connect exactly those sets which similar pairs connect."""
    order = sorted(range(len(sets)), key=lambda i: (len(sets[i]), ids[i]))
    n, sizes = len(order), np.array([len(sets[i]) for i in order])
    owner = np.repeat(np.arange(n), sizes)
    values, tokens = np.unique(np.concatenate([sets[i] for i in order]), return_inverse=True)
    starts = np.concatenate([[0], np.cumsum(sizes)])
    # The list of each token holds its sets by size; all lists lie behind one another.
    entries = np.sort(tokens * n + owner)
    ends = np.searchsorted(entries, np.arange(1, len(values) + 1) * n)
    # Sets that can match set i end before last[i].
    last = np.searchsorted(sizes, sizes * 100 // percent, "right")
    parent = list(range(n))

    def root(i: int) -> int:
        while parent[i] != i:
            parent[i] = parent[parent[i]]
            i = parent[i]
        return i

    def held_by(wanted: np.ndarray, low: int) -> np.ndarray:
        """How many of the tokens each set from ``low`` on has; what is listed before it is skipped."""
        first = np.searchsorted(entries, wanted * n + low)
        lengths = ends[wanted] - first
        place = np.repeat(first - np.cumsum(lengths) + lengths, lengths) + np.arange(lengths.sum())
        return np.bincount(entries[place] % n, minlength=n)

    overlaps, held, links = np.zeros(n, np.int64), np.zeros(0, np.int64), []
    for i in range(n - 1):
        if last[i] <= i + 1:
            continue
        own = tokens[starts[i]:starts[i + 1]]
        lost, gained = np.setdiff1d(held, own, True), np.setdiff1d(own, held, True)
        if len(lost) + len(gained) < len(own):
            overlaps = overlaps + held_by(gained, i + 1) - held_by(lost, i + 1)
        else:
            overlaps = held_by(own, i + 1)
        held = own
        found = overlaps[i + 1:last[i]]
        union = sizes[i] + sizes[i + 1:last[i]] - found
        for j in np.flatnonzero(100 * found >= percent * union) + i + 1:
            a, b = root(i), root(int(j))
            if a != b:
                parent[b] = a
                links.append((ids[order[i]], ids[order[int(j)]]))
    return links


def _groups_with_sets(documents: DataFrame, groups: DataFrame, size: int) -> DataFrame:
    """The documents of ``groups`` with their sets, dealt so that all pairs of a group meet.

    A group with more than ``TASK_SHINGLES`` is cut into parts, and every two parts form a task."""
    def sets(texts: pa.Array) -> pa.Array:
        return pa.array([s.view(np.int64) for s in shingle_sets(texts, size)], pa.list_(pa.int64()))

    totals = groups.groupBy("component").agg(F.ceil(F.sum("n_shingles") / (TASK_SHINGLES / 2)).alias("parts"))
    sized = groups.join(totals.withColumn("parts", F.when(F.col("parts") > 2, F.col("parts")).otherwise(1)),
                        "component").select("doc_id", "component", "parts")
    small = groups.count() <= BROADCAST_DOCUMENTS
    part, other = F.pmod(F.xxhash64("doc_id"), "parts"), F.col("other")
    return (documents.select("doc_id", "text").join(F.broadcast(sized) if small else sized, "doc_id")
            .select("doc_id", "component", "parts", part.alias("part"),
                    in_pieces(sets, "array<long>", "text").alias("shingles"))
            .withColumn("other", F.explode(F.sequence(F.lit(0).cast("long"), F.col("parts") - 1)))
            .where((F.col("parts") == 1) | (other != F.col("part")))
            .select("doc_id", "shingles", "component", F.least("part", "other").alias("first"),
                    F.greatest("part", "other").alias("second")))


def similar_documents(documents: DataFrame, size: int = 5, percent: int = 80,
                      among: DataFrame | None = None) -> DataFrame:
    """``doc_id``, ``n_shingles`` and ``component_id`` of every document.

    Two documents are linked when their sets of ``size``-word n-grams, ASCII letters in
    lower case, have ``percent`` of their union in common.  ``component_id`` is the smallest
    ``doc_id`` reachable by links.  Documents without words are linked with nothing.
    Repeated rows of a document are given once for each row, in the same component.  With
    ``among``, only documents whose ``doc_id`` it lists take part."""
    ensure_checkpoint_dir(documents.sparkSession)
    limit_batches(documents.sparkSession)
    signed = (documents.select("doc_id", in_pieces(
        _signer(size, percent), "n_shingles long, content long, signatures array<long>", "text").alias("signed"))
        .select("doc_id", "signed.*"))
    signed = (signed if among is None else signed.join(among, "doc_id", "left_semi")).checkpoint()
    # Equal sets are one set from here on.
    filled = signed.where("n_shingles > 0")
    first = filled.groupBy("content", "n_shingles").agg(
        F.min(F.struct("doc_id", "signatures")).alias("first"), F.max("doc_id").alias("highest")).select(
        "content", "n_shingles", "first.*", "highest").checkpoint()
    keyed = first.select("doc_id", F.explode("signatures").alias("signature"))
    shared = (keyed.groupBy("signature").agg(F.min("doc_id").alias("linked"), F.max("doc_id").alias("most"))
              .where("linked != most").select("signature", "linked"))
    groups = (connected_components(keyed.join(shared, "signature").select("doc_id", "linked")))
    members = (groups.unionByName(groups.select(F.col("component").alias("node"), "component")).distinct()
               .withColumnRenamed("node", "doc_id").join(first.select("doc_id", "n_shingles"), "doc_id").checkpoint())

    def join_group(group: pa.Table) -> pa.Table:
        sets = [s.values.to_numpy() for s in group["shingles"]]
        links = link_sets(group["doc_id"].to_pylist(), sets, percent)
        return pa.table([[a for a, _ in links], [b for _, b in links]], schema=_LINKS)

    similar = (_groups_with_sets(documents, members, size).groupBy("component", "first", "second")
               .applyInArrow(join_group, "doc_id long, linked long"))
    components = connected_components(similar).withColumnRenamed("node", "doc_id")
    # The component of each set that several documents have or that is linked to others.
    known = (first.join(components, "doc_id", "left").where("component is not null or highest > doc_id")
             .select("content", "n_shingles", F.coalesce("component", "doc_id").alias("component")).checkpoint())
    return (signed.select("doc_id", "n_shingles", "content")
            .join(F.broadcast(known) if known.count() <= BROADCAST_DOCUMENTS else known, ["content", "n_shingles"], "left")
            .select("doc_id", "n_shingles", F.coalesce("component", "doc_id").alias("component_id")))


def distinct_documents(documents: DataFrame, size: int = 5, percent: int = 80) -> DataFrame:
    """The documents without those that are linked to one with a smaller id, columns as they were."""
    later = (similar_documents(documents, size, percent).where("component_id < doc_id")
             .select("doc_id").distinct().checkpoint())
    small = later.count() <= BROADCAST_DOCUMENTS
    return documents.join(F.broadcast(later) if small else later, "doc_id", "left_anti").select(*documents.columns)


def linked_documents(spark: SparkSession, root: str) -> DataFrame:
    """Groups of documents that share nine tenths of their three-word sequences."""
    return similar_documents(spark.read.parquet(f"{root}/documents.parquet"), size=3, percent=90)
