"""Byte-level BPE encoding and decoding of text columns with tiktoken and a local rank file."""

from __future__ import annotations

import base64
import os
import re
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ..session import limit_batches
from .words import in_pieces

#: How the rank files' tokenizers split text before merging bytes.
SPLIT_PATTERN = (r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+""")
RANK_FILE = "byte_bpe_multi_50k.tiktoken"
PIECE_CHARS = 1 << 16

# Every match of the split pattern is white space, or ends before the next white
# space: a text can be cut wherever white space follows another character.
_SAFE_CUT = re.compile(r"(?<=\S)[ \n]")
# Long white space overtaxes the pattern's search.  All of it but the last character is one match,
# or all, if the text ends with it.
_LONG_SPACE = re.compile("[\t-\r \x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000]{10000,}")


def read_ranks(path: str) -> bytes:
    """The content of a rank file; it is bounded by the vocabulary, not by the corpus."""
    with open(path, "rb") as file:
        return file.read()


@lru_cache(maxsize=4)
def encoding(ranks: bytes, pattern: str = SPLIT_PATTERN) -> tiktoken.Encoding:
    pairs = (line.split() for line in ranks.splitlines() if line.strip())
    return tiktoken.Encoding("ranked", pat_str=pattern, special_tokens={},
                             mergeable_ranks={base64.b64decode(t): int(r) for t, r in pairs})


def safe_pieces(text: str, piece_chars: int = PIECE_CHARS) -> Iterator[str]:
    """Cut a long text where no match of the split pattern can cross the cut."""
    start = 0
    while len(text) - start > piece_chars:
        cut = _SAFE_CUT.search(text, start + piece_chars)
        if not cut:
            break
        yield text[start:cut.start()]
        start = cut.start()
    yield text[start:]


def encode_text(ranks: bytes, text: str | None, piece_chars: int = PIECE_CHARS) -> bytes:
    """Token ids as little-endian unsigned 32-bit integers."""
    text, at, ids = text or "", 0, []

    def add(encoder: tiktoken.Encoding, piece: str) -> None:
        ids.append(np.asarray(encoder.encode_ordinary(piece), "<u4").tobytes())

    for space in _LONG_SPACE.finditer(text) if len(text) > piece_chars else ():
        for piece in safe_pieces(text[at:space.start()], piece_chars):
            add(encoding(ranks), piece)
        at = space.end() - (space.end() < len(text))
        add(encoding(ranks, r"\s+"), text[space.start():at])
    for piece in safe_pieces(text[at:], piece_chars):
        add(encoding(ranks), piece)
    return b"".join(ids)


def encode(texts: Column, ranks: bytes) -> Column:
    """Token ids of each text, packed as little-endian unsigned 32-bit integers.

    Null and empty texts give no ids.  Strings that name special tokens are ordinary text."""
    def packed_ids(batch: pa.Array) -> pa.Array:
        return pa.array([encode_text(ranks, t.as_py()) for t in batch], pa.binary())

    return in_pieces(packed_ids, "binary", texts)


def decode(ids: Column, ranks: bytes) -> Column:
    """The raw bytes that packed token ids stand for; they need not be valid UTF-8
    when the ids were cut out of a longer sequence.  Null ids give no bytes."""
    def raw_bytes(batch: pa.Array) -> pa.Array:
        encoder = encoding(ranks)
        return pa.array([encoder.decode_bytes(np.frombuffer(i.as_py() or b"", "<u4").tolist())
                         for i in batch], pa.binary())

    return in_pieces(raw_bytes, "binary", ids)


def encode_documents(documents: DataFrame, ranks: bytes) -> DataFrame:
    """One row per document: ``doc_id``, ``n_tokens`` and the packed ``token_ids``.

    Repeated rows stay repeated; other columns are not carried along."""
    limit_batches(documents.sparkSession)
    ids = documents.select("doc_id", encode(F.col("text"), ranks).alias("token_ids"))
    return ids.select("doc_id", (F.octet_length("token_ids") / 4).cast("long").alias("n_tokens"),
                      "token_ids")


def encoded_document_digests(spark: SparkSession, root: str,
                             tokenizer_dir: str | None = None) -> DataFrame:
    """Encode every document and decode the ids again, as digests to compare corpora by."""
    ranks = read_ranks(os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], RANK_FILE))
    encoded = encode_documents(spark.read.parquet(f"{root}/documents.parquet"), ranks)
    return encoded.select("doc_id", "n_tokens", F.sha2("token_ids", 256).alias("ids_sha256"),
                          F.sha2(decode(F.col("token_ids"), ranks), 256).alias("decoded_sha256"))
