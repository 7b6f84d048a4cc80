"""Find passages that documents share word for word, and cut them from all but the first.

Each document is cut into fixed blocks of half a passage; whatever a shared passage
covers holds at least one whole block of either document.  Every run of words as long as
a block is looked up among all blocks.  Around the hits, runs of passage length are then
compared by two hashes of 96 bits together, and those that a document with a smaller id has too
are joined to maximal repeats.

Word runs travel as packed hashes, dealt by hash, at about four bytes a word.  What one slice of
texts can decide alone isn't sent, so that a passage in very many documents loads no task.
"""

from __future__ import annotations

import math
import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ..session import ensure_checkpoint_dir, limit_batches
from .rows import packed, with_text
from .words import CHECK_STEP, SPACED, Words, hashed_words

PASSAGE = 50
SLICE_BYTES = 1 << 20
#: Text that the word runs of one task come from, on average.
BUCKET_BYTES = 16 << 20
#: Lists of word positions up to this size are sent to every executor, larger ones joined by key.
BROADCAST_BYTES = 48 << 20

_TOKEN = re.compile(rb"[\x20\x09-\x0D]*[^\x20\x09-\x0D]+")

_RUNS = pa.schema([("bucket", pa.int64()), ("doc_ids", pa.list_(pa.int64())), ("counts", pa.list_(pa.int32())),
                   ("runs", pa.binary()), ("places", pa.binary())])
_RUNS_DDL = "bucket long, doc_ids array<long>, counts array<int>, runs binary, places binary"
_FOUND_DDL = "doc_id long, found array<long>"
#: Runs of passage length are equal if both hashes are.
_RUN = np.dtype([("hash", "<u8"), ("check", "<u4")])


def _by_document(doc_ids: np.ndarray, values: np.ndarray) -> pa.Table:
    """One row for each document with the list of its values; documents may be in any order."""
    order = np.argsort(doc_ids, kind="stable")
    ids, first = np.unique(doc_ids[order], return_index=True)
    lists = pa.LargeListArray.from_arrays(pa.array([*first, len(order)], pa.int64()),
                                          pa.array(values[order], pa.int64()))
    return pa.table({"doc_id": pa.array(ids, pa.int64()), "found": lists.cast(pa.list_(pa.int64()))})


def _packed(bucket: np.ndarray, doc_ids: np.ndarray, runs: np.ndarray, places: np.ndarray) -> pa.Table:
    """Rows for each bucket; ``doc_ids`` come in runs of equal ones."""
    order = np.argsort(bucket, kind="stable")
    ends = [*np.flatnonzero(np.diff(bucket[order])) + 1, len(order)] if len(order) else []
    rows, low = [], 0
    for high in ends:
        part = order[low:high]
        ids = doc_ids[part]
        first = np.concatenate([[0], np.flatnonzero(ids[1:] != ids[:-1]) + 1])
        rows.append((int(bucket[part[0]]), ids[first], np.diff([*first, len(ids)]).astype(np.int32),
                     runs[part].tobytes(), places[part].tobytes()))
        low = high
    return pa.table(list(zip(*rows)) or [[]] * len(_RUNS), schema=_RUNS)


def _open_and_known(bucket: pa.Table) -> tuple[pa.Table, pa.Table]:
    """Rows whose runs still have to be compared, and those that came without runs, as found."""
    is_open = np.array([len(r) > 0 for r in bucket["runs"].to_pylist()], bool)
    return bucket.filter(pa.array(is_open)), bucket.filter(pa.array(~is_open))


def _unpacked(table: pa.Table, run: str | np.dtype, place: str) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Document, run and place of each entry of a bucket."""
    def flat(name: str) -> np.ndarray:
        return table[name].combine_chunks().flatten().to_numpy()

    def joined(name: str, kind: str | np.dtype) -> np.ndarray:
        return np.frombuffer(b"".join(table[name].to_pylist()), kind)

    return np.repeat(flat("doc_ids"), flat("counts")), joined("runs", run), joined("places", place)


def _slices(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[pa.RecordBatch, Words, np.ndarray, np.ndarray]]:
    """Hashed words of each batch, slice by slice, with the text and document of each word."""
    for batch in batches:
        ids = batch["doc_id"].to_numpy()
        for part in hashed_words(batch["text"], SPACED, SLICE_BYTES):
            owner = part.text_of_word()
            yield batch, part, owner, ids[part.first + owner]


def _decided_blocks(doc_ids: np.ndarray, runs: np.ndarray, fixed: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Which runs of a slice are known to be shared blocks, but for one of the first and one of the
    last document that has them.  These two stand for all in the lookup, as fixed blocks."""
    if not len(runs):
        return np.zeros(0, bool), fixed
    order = np.lexsort((doc_ids, runs))
    opens = np.flatnonzero(np.concatenate([[True], runs[order][1:] != runs[order][:-1]]))
    closes = np.append(opens[1:], len(runs)) - 1
    shared = (doc_ids[order[opens]] < doc_ids[order[closes]]) & np.logical_or.reduceat(fixed[order], opens)
    ends = order[np.concatenate([opens[shared], closes[shared]])]
    known, fixed = np.empty(len(runs), bool), fixed.copy()
    known[order] = np.repeat(shared, closes - opens + 1)
    known[ends], fixed[ends] = False, True
    return known, fixed


def _block_runs(bits: int, block: int):
    """Every run of ``block`` words, and whether it is one of the document's fixed blocks.

    Those known to be shared blocks are passed on as found, without a run."""
    def runs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for _, part, owner, doc_ids in _slices(batches):
            start, hashes = part.windows(block)
            key = hashes >> np.uint64(32 - bits)
            ids = doc_ids[start]
            known, fixed = _decided_blocks(ids, key, (start - part.starts[owner[start]]) % block == 0)
            yield from _packed((key[~known] >> np.uint64(32)).astype(np.int64), ids[~known],
                               key[~known].astype(np.uint32), fixed[~known]).to_batches()
            yield from _packed(ids[known] % (1 << bits), ids[known], np.zeros((known.sum(), 0)),
                               key[known]).to_batches()

    return runs


def _shared_blocks(bucket: pa.Table) -> pa.Table:
    """For each document, its runs that are a fixed block somewhere and stand in two documents."""
    compared, found = _open_and_known(bucket)
    known_ids, _, known = _unpacked(found, "u4", "i8")
    doc_ids, runs, fixed = _unpacked(compared, "u4", "?")
    blocks = np.unique(runs[fixed])
    place = np.minimum(np.searchsorted(blocks, runs), max(0, len(blocks) - 1))
    hit = np.flatnonzero(blocks[place] == runs) if len(blocks) else np.zeros(0, np.int64)
    place, doc_ids = place[hit], doc_ids[hit]
    lowest = np.full(len(blocks), np.iinfo(np.int64).max)
    highest = np.full(len(blocks), np.iinfo(np.int64).min)
    np.minimum.at(lowest, place, doc_ids)
    np.maximum.at(highest, place, doc_ids)
    shared = (lowest < highest)[place]
    prefix = bucket["bucket"][0].as_py() << 32
    return _by_document(np.concatenate([known_ids, doc_ids[shared]]),
                        np.concatenate([known, blocks[place[shared]].astype(np.int64) + prefix]))


def _first_documents(doc_ids: np.ndarray, runs: np.ndarray) -> np.ndarray:
    """For each entry, the smallest id of the documents with the same run."""
    if not len(runs):
        return doc_ids
    order = np.lexsort((doc_ids, runs["check"], runs["hash"]))
    opens = np.concatenate([[True], runs[order][1:] != runs[order][:-1]])
    first = np.empty(len(order), np.int64)
    first[order] = doc_ids[order][np.flatnonzero(opens)[np.cumsum(opens) - 1]]
    return first


def _passage_runs(bits: int, block: int, passage: int):
    """Runs of passage length that hold a shared block.

    Where several documents of a slice have a run, only the first still has to be compared
    with others; the places of the rest are passed on as found, without a run."""
    def runs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch, part, owner, doc_ids in _slices(batches):
            shared = batch["shared"].slice(part.first, len(part.counts)).flatten().to_numpy()
            start, hashes = part.windows(block)
            hit = np.zeros(len(owner) + passage, np.int64)
            hit[start] = np.isin((hashes >> np.uint64(32 - bits)).astype(np.int64), shared)
            hits = np.concatenate([[0], np.cumsum(hit)])
            start, hashes = part.windows(passage)
            near = hits[start + passage - block + 1] > hits[start]
            found = np.empty(near.sum(), _RUN)
            found["hash"] = hashes[near]
            found["check"] = part.windows(passage, CHECK_STEP)[1][near] >> np.uint64(32)
            start = start[near]
            ids, place = doc_ids[start], (start - part.starts[owner[start]]).astype(np.uint32)
            known = ids > _first_documents(ids, found)
            bucket = (found["hash"] >> np.uint64(64 - bits)).astype(np.int64)
            yield from _packed(bucket[~known], ids[~known], found[~known], place[~known]).to_batches()
            yield from _packed(ids[known] % (1 << bits), ids[known], np.zeros((known.sum(), 0)),
                               place[known]).to_batches()

    return runs


def _later_runs(bucket: pa.Table) -> pa.Table:
    """For each document, the places of its runs that a document with a smaller id has too."""
    compared, found = _open_and_known(bucket)
    known_ids, _, known = _unpacked(found, _RUN, "u4")
    doc_ids, runs, places = _unpacked(compared, _RUN, "u4")
    later = doc_ids > _first_documents(doc_ids, runs)
    return _by_document(np.concatenate([known_ids, doc_ids[later]]), np.concatenate([known, places[later]]))


def _joined_ranges(passage: int):
    def ranges(lists: pa.Array) -> pa.Array:
        """Maximal ranges of words, as start and end in turn, that runs from these places cover."""
        out = []
        for places in lists:
            starts = np.unique(places.values.to_numpy())
            gap = np.flatnonzero(np.diff(starts) > passage)
            out.append(np.column_stack([starts[[0, *gap + 1]], starts[[*gap, len(starts) - 1]] + passage]).ravel())
        return pa.array(out, pa.list_(pa.int64()))

    return ranges


def _with_lists(documents: DataFrame, lists: DataFrame, name: str, how: str) -> DataFrame:
    """Join lists of positions to their documents, by broadcast only if they are small together."""
    size = lists.agg(F.sum(F.size(name) + 4)).first()[0] or 0
    return documents.join(F.broadcast(lists) if 8 * size <= BROADCAST_BYTES else lists, "doc_id", how)


def repeated_ranges(documents: DataFrame, passage: int = PASSAGE) -> DataFrame:
    """``doc_id`` and ``repeated``: the word ranges that stand in runs of ``passage`` words
    which a document with a smaller id has too, as start and end in turn.

    Words are what stands between ASCII white space, compared unchanged.  Documents
    without such ranges, null and empty texts among them, aren't listed.  Repeated rows
    of a document are no repeats of each other."""
    ensure_checkpoint_dir(documents.sparkSession)
    limit_batches(documents.sparkSession)
    texts = documents.select("doc_id", "text")
    block = passage // 2
    size = texts.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    bits = min(24, max(5, math.ceil(math.log2(size / BUCKET_BYTES + 1))))

    def gathered(found: DataFrame, name: str) -> DataFrame:
        return found.groupBy("doc_id").agg(F.flatten(F.collect_list("found")).alias(name))

    shared = gathered(texts.mapInArrow(_block_runs(bits, block), _RUNS_DDL)
                      .groupBy("bucket").applyInArrow(_shared_blocks, _FOUND_DDL), "shared").checkpoint()
    later = (_with_lists(texts, shared, "shared", "inner")
             .mapInArrow(_passage_runs(bits, block, passage), _RUNS_DDL)
             .groupBy("bucket").applyInArrow(_later_runs, _FOUND_DDL))
    return gathered(later, "places").select(
        "doc_id", F.arrow_udf(_joined_ranges(passage), "array<long>")("places").alias("repeated")).checkpoint()


def _kept(text: str | None, ranges: list[int] | None) -> tuple[list[bytes], int]:
    """The words outside the ranges, each with the white space before it, and the count of all."""
    tokens = _TOKEN.findall((text or "").encode())
    kept, at = [], 0
    for start, end in zip((ranges or [])[::2], (ranges or [])[1::2]):
        kept += tokens[at:start]
        at = end
    return kept + tokens[at:], len(tokens)


def without_ranges(text: Column, ranges: Column) -> Column:
    """The text without the words of the ranges and the white space before them."""
    def cut(texts: pa.Array, lists: pa.Array) -> pa.Array:
        return pa.array([b"".join(_kept(t.as_py(), r.as_py())[0]).strip().decode()
                         for t, r in zip(texts, lists)], pa.string())

    return F.when(ranges.isNull(), text).otherwise(F.arrow_udf(cut, "string")(text, ranges))


def without_repeats(documents: DataFrame, passage: int = PASSAGE) -> DataFrame:
    """The documents, columns as they were, with later copies of shared passages cut out of ``text``.

    A text that is repeated as a whole becomes empty.  ``n_chars``, if there, is counted anew."""
    marked = _with_lists(packed(documents), repeated_ranges(documents, passage), "repeated", "left")
    return with_text(marked, without_ranges(F.col("document.text"), F.col("repeated")), documents)


def passage_digests(spark: SparkSession, root: str) -> DataFrame:
    """How many words of each document are repeats, and a digest of the others."""
    def counted(texts: pa.Array, lists: pa.Array) -> pa.Array:
        rows = []
        for text, ranges in zip(texts, lists):
            kept, total = _kept(text.as_py(), ranges.as_py())
            rows.append({"n_words": total, "n_removed": total - len(kept),
                         "kept": b" ".join(map(bytes.strip, kept))})
        return pa.array(rows, pa.struct([("n_words", pa.int64()), ("n_removed", pa.int64()), ("kept", pa.binary())]))

    documents = spark.read.parquet(f"{root}/documents.parquet").select("doc_id", "text")
    marked = _with_lists(documents, repeated_ranges(documents), "repeated", "left")
    result = F.arrow_udf(counted, "n_words long, n_removed long, kept binary")("text", "repeated")
    return (marked.select("doc_id", result.alias("result"))
            .select("doc_id", "result.n_words", "result.n_removed", F.sha2("result.kept", 256).alias("kept_sha256")))
