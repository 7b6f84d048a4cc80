"""Token counts of texts under a unigram model, without building the tokens.

The vocabulary is a byte-level rank file.  A piece of rank r has the probability
of Zipf's law, proportional to 1 / (r + 1); a pre-token is segmented into the
pieces with the highest product, ties going to fewer pieces.
"""

from __future__ import annotations

import base64
import math
import os
import re
from functools import lru_cache
from os.path import commonprefix

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from .byte_bpe import RANK_FILE, read_ranks
from .words import in_pieces

KNOWN_PRE_TOKENS = 400_000
GROUP_CHARS = 1 << 20

# Letters, digits, other signs or white space; the first three take one space before them.
_PRE_TOKEN = re.compile(r" ?[^\W\d_]+| ?\d+| ?(?:[^\s\w]|_)+|\s+(?!\S)|\s+")


class UnigramCounter:
    """Counts the tokens of pre-tokens, each distinct one once.

    New pre-tokens are taken in sorted order, which visits their trie depth
    first.  The forward scores of the current path stay on a stack, so those of
    a shared prefix are computed once; where a pre-token ends, its count is kept.
    """

    def __init__(self, ranks: bytes):
        pairs = [line.split() for line in ranks.splitlines() if line.strip()]
        total = math.log(sum(1 / (r + 1) for r in range(len(pairs))))
        scores = {base64.b64decode(t): -math.log(int(r) + 1) - total for t, r in pairs}
        # Pieces and all their endings; an ending that is no piece itself scores nothing.
        self.endings = {piece[i:]: None for piece in scores for i in range(len(piece))} | scores
        self.counts: dict[str, int] = {}

    def insert(self, pre_tokens: set[str]) -> None:
        forward = [(0.0, 0)]  # best score of the path to each depth, and its negative piece count
        path = b""
        endings, no_ending = self.endings.get, math.inf
        for key, word in sorted((w.encode(), w) for w in pre_tokens):
            shared = len(commonprefix([path, key])) if path[:1] == key[:1] else 0
            del forward[shared + 1:]
            for end in range(shared + 1, len(key) + 1):
                best, fewest = -math.inf, 0
                for start in range(end - 1, -1, -1):
                    score = endings(key[start:end], no_ending)
                    if score is None:
                        continue
                    if score is no_ending:
                        break
                    before, pieces = forward[start]
                    score += before
                    if score > best or score == best and pieces - 1 > fewest:
                        best, fewest = score, pieces - 1
                forward.append((best, fewest))
            self.counts[word] = -forward[-1][1]
            path = key

    def count(self, texts: list[str]) -> list[tuple[int, int]]:
        """Pre-tokens and tokens of each text."""
        found = [_PRE_TOKEN.findall(t) for t in texts]
        new = set().union(*found).difference(self.counts)
        if len(self.counts) + len(new) > KNOWN_PRE_TOKENS:
            self.counts.clear()
            new = set().union(*found)
        self.insert(new)
        return [(len(f), sum(map(self.counts.__getitem__, f))) for f in found]


@lru_cache(maxsize=1)
def _counter(ranks: bytes) -> UnigramCounter:
    return UnigramCounter(ranks)


def count_tokens(texts: Column, ranks: bytes) -> Column:
    """``n_pre_tokens`` and ``n_tokens`` of each text; both are 0 for null and empty texts."""
    def counted(batch: pa.Array) -> pa.Array:
        counter, rows = _counter(ranks), []
        texts = iter(batch)
        while group := _group(texts):
            rows += counter.count(group)
        return pa.array([{"n_pre_tokens": p, "n_tokens": n} for p, n in rows],
                        pa.struct([("n_pre_tokens", pa.int64()), ("n_tokens", pa.int64())]))

    return in_pieces(counted, "n_pre_tokens long, n_tokens long", texts)


def _group(texts) -> list[str]:
    """The next texts of about GROUP_CHARS together."""
    group, chars = [], 0
    for text in texts:
        group.append(text.as_py() or "")
        chars += len(group[-1])
        if chars >= GROUP_CHARS:
            break
    return group


def document_token_counts(spark: SparkSession, root: str,
                          tokenizer_dir: str | None = None) -> DataFrame:
    """Token count of every document, to budget training runs before anything is encoded."""
    ranks = read_ranks(os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], RANK_FILE))
    documents = spark.read.parquet(f"{root}/documents.parquet")
    return (documents.select("doc_id", count_tokens(F.col("text"), ranks).alias("counted"))
            .select("doc_id", "counted.n_pre_tokens", "counted.n_tokens"))
