"""Score text quality with supervised subword embeddings.

A word's vector is the mean of learned vectors for the word itself and its
character n-grams, looked up by hash; a document's vector is the mean over its
words, and a softmax layer turns it into class probabilities.  The vectors are
trained by stochastic gradient descent on a bounded sample of labelled documents.
"""

from __future__ import annotations

import math
import zlib
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

BUCKETS = 1 << 16
GRAM_SIZE = 3
#: Stands for a word that repeats the one before.
REPEAT_BUCKET = BUCKETS
#: Words without meaning that each mean is taken with, so that short texts are judged mildly.
PRIOR_WORDS = 8
#: Labelled documents that a model is trained on at most.
TRAINING_DOCUMENTS = 2_000
KNOWN_WORDS = 600_000


def subword_buckets(word: bytes) -> list[int]:
    """Hash buckets of the word and of its character n-grams, with marks at both ends."""
    marked = b"<" + word + b">"
    parts = [marked[i:i + GRAM_SIZE] for i in range(len(marked) - GRAM_SIZE + 1)]
    return [part % BUCKETS for part in map(zlib.crc32, [marked, *parts])]


def _repeats(words: list[bytes]) -> int:
    """Words that equal the one before; junk often repeats words one by one."""
    return sum(map(bytes.__eq__, words, words[1:]))


def _bags(texts: pa.Array) -> pa.Array:
    """Weight of each bucket in a document's mean; at most one entry for each bucket."""
    bags = []
    for text in texts:
        words = (text.as_py() or "").encode().split()
        buckets, weights = [REPEAT_BUCKET], [_repeats(words)]
        for word, count in Counter(words).items():
            own = subword_buckets(word)
            buckets += own
            weights += [count / len(own)] * len(own)
        total = np.bincount(buckets, weights) / (len(words) + PRIOR_WORDS)
        used = np.flatnonzero(total)
        bags.append({"buckets": used.astype(np.int32), "weights": total[used].astype(np.float32)})
    return pa.array(bags, pa.struct([("buckets", pa.list_(pa.int32())), ("weights", pa.list_(pa.float32()))]))


@dataclass(frozen=True)
class SubwordModel:
    """Trained vectors, already multiplied with the softmax layer.

    With two classes the softmax depends only on the difference of their outputs, and
    that is linear in the vectors; one number for each bucket gives the same scores."""
    margins: np.ndarray
    bias: float


def train(bags: list[tuple[np.ndarray, np.ndarray]], labels: np.ndarray, dimensions: int = 16,
          epochs: int = 6, rate: float = 1.0, seed: int = 0) -> SubwordModel:
    """Fit vectors and softmax layer by stochastic gradient descent, one document at a time.

    Without any bags every score is one half."""
    random = np.random.default_rng(seed)
    vectors = random.uniform(-1, 1, (BUCKETS + 1, dimensions)) / dimensions
    layer, bias = np.zeros((2, dimensions)), np.zeros(2)
    steps, done = max(1, epochs * len(bags)), 0
    for _ in range(epochs):
        for i in random.permutation(len(bags)):
            buckets, weights = bags[i]
            mean = weights @ vectors[buckets]
            output = layer @ mean + bias
            chance = np.exp(output - output.max())
            error = chance / chance.sum()
            error[labels[i]] -= 1
            step = rate * (1 - done / steps)
            vectors[buckets] -= step * np.outer(weights, error @ layer) * 10
            layer -= step * np.outer(error, mean)
            bias -= step * 0.1 * error
            done += 1
    return SubwordModel(vectors @ (layer[1] - layer[0]), float(bias[1] - bias[0]))


def training_sample(labels: DataFrame, max_documents: int = TRAINING_DOCUMENTS) -> DataFrame:
    """At most ``max_documents`` rows with ``label`` 0 or 1, chosen by a hash of ``doc_id``."""
    return (labels.where(F.col("label").isin(0, 1)).select("doc_id", "label")
            .orderBy(F.xxhash64("doc_id"), "doc_id").limit(max_documents))


def fit(documents: DataFrame, sample: DataFrame) -> SubwordModel:
    """Train on the documents of a :func:`training_sample`; only that is sent to Spark's driver."""
    chosen = documents.select("doc_id", "text").join(F.broadcast(sample), "doc_id")
    bag = F.arrow_udf(_bags, "buckets array<int>, weights array<float>")("text")
    rows = chosen.select("doc_id", "label", bag.alias("bag")).select("doc_id", "label", "bag.*").toArrow()
    rows = rows.sort_by("doc_id")
    bags = [(np.asarray(b.values), np.asarray(w.values)) for b, w in zip(rows["buckets"], rows["weights"])]
    return train(bags, rows["label"].to_numpy().astype(int))


class _Scorer:
    """Scores texts with a model; the mean of a word's buckets is kept for its next use."""

    def __init__(self, model: SubwordModel):
        self.margins, self.bias = model.margins.tolist(), model.bias
        self.known: dict[bytes, float] = {}

    def score(self, text: str | None) -> float:
        words = (text or "").encode().split()
        for word in set(words).difference(self.known):
            buckets = subword_buckets(word)
            self.known[word] = sum(map(self.margins.__getitem__, buckets)) / len(buckets)
        total = sum(map(self.known.__getitem__, words)) + _repeats(words) * self.margins[REPEAT_BUCKET]
        if len(self.known) > KNOWN_WORDS:
            self.known.clear()
        margin = total / (len(words) + PRIOR_WORDS) + self.bias
        return 1 / (1 + math.exp(-max(-500.0, min(500.0, margin))))


def score(texts: Column, model: SubwordModel) -> Column:
    """Probability of label 1 for each whole text.  Null and empty texts get that of no words."""
    @F.arrow_udf("double")
    def scored(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        scorer = _Scorer(model)
        for batch in batches:
            yield pa.array([scorer.score(t.as_py()) for t in batch], pa.float64())

    return scored(texts)


def document_quality_scores(spark: SparkSession, root: str, threshold: float = 0.7) -> DataFrame:
    """Quality score of every document, from a model trained on labelled ones.

    A quarter of the documents, chosen by ``doc_id``, is never trained on, so that the
    scores can be judged there."""
    documents = spark.read.parquet(f"{root}/documents.parquet").select("doc_id", "text")
    labels = spark.read.parquet(f"{root}/labels.parquet")
    held_out = F.crc32(F.col("doc_id").cast("string")) % 4 == 2
    sample = training_sample(labels.where(~held_out).withColumn("label", F.col("quality")))
    model = fit(documents, sample)
    scored = documents.select("doc_id", held_out.alias("held_out"), score(F.col("text"), model).alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= threshold).cast("int"))
