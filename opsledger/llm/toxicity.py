"""Score the toxicity of texts with a weighted lexicon whose weights are learned from labels.

Texts are folded first: case, accents, letters of other alphabets that look like Latin ones,
and digits or signs that stand for letters make no difference.  One Aho-Corasick pass then
finds all entries of the lexicon, whole words and word beginnings, and the phrases in which
they are harmless.  The weights found are set against the length of the text.
"""

from __future__ import annotations

import math
import unicodedata
from collections.abc import Iterator
from dataclasses import dataclass

import ahocorasick
import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ..session import ensure_checkpoint_dir
from .quality_classifier import training_sample
from .words import SPACED_ANY_CASE, hashed_words, in_pieces

#: Labelled documents of each class that a lexicon is learned from at most.
TRAINING_DOCUMENTS = 4_000
#: Shortest word beginning that can be an entry.
STEM_CHARS = 4
#: Toxic documents that an entry has to add, at least and as a share of them all, and how much
#: likelier it stands in them than in others (as a logarithm).
MIN_DOCUMENTS = 3
MIN_SHARE = 0.005
MIN_WEIGHT = 3.0
#: Entries that each toxic document is to be found by.
FINDS = 3
#: Words without meaning that each text is taken with, so that short texts are judged mildly.
PRIOR_WORDS = 8

# Cyrillic and Greek letters, and below them the Latin ones that they look like.
_LOOKALIKES = str.maketrans("авеѕіјкмнорстухһԁѵ" "αβεικνορτυχω",
                            "abesijkmhopctyxhdv" "abeikvoptuxw")
# Digits that stand for letters within a word.  @ and $ are read as 4 and 5.
_DIGITS = str.maketrans("0134578", "oieastb")

#: Phrases in which words that are often insults are harmless.
HARMLESS_PHRASES = ("trash can", "trash bin", "trash bag", "trash collection", "clown fish", "circus clown",
                    "pathetic fallacy", "idiot proof", "pond scum", "loser bracket")


class _Folded(dict):
    """What each character is folded to; filled as characters turn up."""

    def __missing__(self, code: int) -> str:
        char = unicodedata.normalize("NFKD", chr(code).lower()).translate(_LOOKALIKES)
        char = {"@": "4", "$": "5"}.get(char, char)
        kinds = [unicodedata.category(c)[0] for c in char]
        # Accents and invisible signs within a word vanish; other signs part words.
        self[code] = "".join(c if k in "LN" else "" if k == "M" else " " for c, k in zip(char, kinds))
        if unicodedata.category(chr(code)) == "Cf":
            self[code] = ""
        return self[code]


_FOLDED = _Folded()


def folded_words(text: str | None) -> list[str]:
    """The words of a text without regard to case, accents, look-alike letters and digits for letters."""
    words = (text or "").translate(_FOLDED).split()
    return [w.translate(_DIGITS) if not w.isalpha() and not w.isdigit() else w for w in words]


def _entries(text: str | None) -> set[str]:
    """All that a text could be matched by: its words with a blank at the end, and their beginnings."""
    return {word[:end] for word in {w + " " for w in folded_words(text)}
            for end in range(min(STEM_CHARS, len(word)), len(word) + 1)}


@dataclass(frozen=True)
class Lexicon:
    """Weighted entries, and the weight in a word of text that makes a text as likely toxic as not.

    Entries that end in a blank are whole words, others word beginnings."""
    weights: dict[str, float]
    even: float = 1.0
    harmless: tuple[str, ...] = HARMLESS_PHRASES


class Matcher:
    """Finds the entries of a lexicon in texts."""

    def __init__(self, lexicon: Lexicon):
        self.even, self.empty = lexicon.even, not lexicon.weights
        self.automaton = ahocorasick.Automaton()
        for entry, weight in lexicon.weights.items():
            # The digit 1 is read as i, but may stand for l.
            for spelled in {entry.replace("l", "i"), entry}:
                self.automaton.add_word(" " + spelled, (len(spelled), weight))
        for phrase in lexicon.harmless:
            spelled = " ".join(folded_words(phrase)) + " "
            self.automaton.add_word(" " + spelled, (len(spelled), 0.0))
        self.automaton.make_automaton()

    def weight(self, text: str | None) -> float:
        """Weight of all entries found outside harmless phrases, for each word of the text."""
        words = folded_words(text)
        if self.empty:
            return 0.0
        found: dict[int, float] = {}
        harmless = []
        for end, (length, weight) in self.automaton.iter(f" {' '.join(words)} "):
            start = end - length
            if weight:
                found[start] = max(weight, found.get(start, 0.0))
            else:
                harmless.append((start, end))
        for low, high in harmless:
            for start in [s for s in found if low <= s < high]:
                del found[start]
        return sum(found.values()) / (len(words) + PRIOR_WORDS)

    def score(self, text: str | None) -> float:
        weight = self.weight(text)
        return weight / (weight + self.even)


def _content(texts: pa.Array) -> pa.Array:
    """The smallest hash of a text's runs of five words, which most near copies have in common."""
    lowest = []
    for part in hashed_words(texts, SPACED_ANY_CASE):
        start, hashes = part.windows(5)
        bounds = np.searchsorted(start, part.starts)
        for i, (low, high) in enumerate(zip(bounds, bounds[1:])):
            run = hashes[low:high] if high > low else part.hashes[part.starts[i]:part.starts[i + 1]]
            lowest.append(int(run.min() >> np.uint64(1)) if len(run) else 0)
    return pa.array(lowest, pa.int64())


def _covering_entries(entries: list[str], weights: np.ndarray, document: np.ndarray, entry: np.ndarray,
                      least: float) -> dict[str, float]:
    """Entries that each add the most to the toxic documents found, until none adds ``least``.

    ``document`` and ``entry`` say which document holds which entry.  A document counts until
    ``FINDS`` of its entries are chosen, so that what merely stands beside them is left out."""
    lengths = np.array([len(e) for e in entries])
    document = np.unique(document, return_inverse=True)[1]
    finds, chosen = np.zeros(document.max(initial=-1) + 1, int), {}
    free = np.ones(len(entries), bool)
    while True:
        added = np.bincount(entry[finds[document] < FINDS], minlength=len(entries))
        gain = np.where(free & (added >= least), added * weights, 0)
        if not gain.any():
            return chosen
        best = entries[int(np.lexsort((lengths, gain))[-1])]
        chosen[best] = float(weights[entries.index(best)])
        finds[np.unique(document[entry == entries.index(best)])] += 1
        free &= ~np.array([e.startswith(best) or best.startswith(e) for e in entries])


def _even_weight(weights: np.ndarray, labels: np.ndarray) -> float:
    """The weight that parts the labelled texts with the fewest errors."""
    order = np.argsort(weights, kind="stable")
    weights, labels = np.maximum(weights[order], 1e-6), labels[order]
    toxic = labels / max(1, labels.sum())
    clean = (1 - labels) / max(1, (1 - labels).sum())
    errors = np.concatenate([[0], np.cumsum(toxic)]) + clean.sum() - np.concatenate([[0], np.cumsum(clean)])
    cuts = np.concatenate([[True], weights[1:] > weights[:-1], [True]])
    at = int(np.argmin(np.where(cuts, errors, np.inf)))
    below = weights[at - 1] if at else 1e-6
    return float(math.sqrt(below * (weights[at] if at < len(weights) else 4 * below)))


def learn(documents: DataFrame, labels: DataFrame, max_documents: int = TRAINING_DOCUMENTS,
          harmless: tuple[str, ...] = HARMLESS_PHRASES) -> Lexicon:
    """Learn a lexicon from ``labels``: ``doc_id`` and ``label``, 1 for toxic documents and 0 for others.

    At most ``max_documents`` of each are used, chosen by a hash; what reaches Spark's driver
    is bounded by them.  Copies count once, or all of their words would look toxic.  Without toxic documents the lexicon is empty and all scores are 0."""
    ensure_checkpoint_dir(documents.sparkSession)
    sample = training_sample(labels.where("label = 1"), max_documents).unionByName(
        training_sample(labels.where("label = 0"), max_documents))
    chosen = (documents.select("doc_id", "text").join(F.broadcast(sample), "doc_id")
              .select("label", "text", in_pieces(_content, "long", "text").alias("content"))
              .dropDuplicates(["label", "content"]).checkpoint())

    def all_entries(texts: pa.Array) -> pa.Array:
        return pa.array([list(_entries(t.as_py())) for t in texts], pa.list_(pa.string()))

    n_clean, n_toxic = (chosen.where(F.col("label") == label).count() for label in (0, 1))
    share = lambda found, total: (found + 0.5) / (total + 1)
    counted = (chosen.select("label", F.explode(in_pieces(all_entries, "array<string>", "text")).alias("entry"))
               .groupBy("entry").agg(F.sum("label").alias("toxic"), F.sum(1 - F.col("label")).alias("clean"))
               .where(F.col("toxic") >= MIN_DOCUMENTS)
               .withColumn("weight", F.log(share(F.col("toxic"), n_toxic) / share(F.col("clean"), n_clean)))
               .where(F.col("weight") >= MIN_WEIGHT).orderBy("entry").toArrow())
    entries = counted["entry"].to_pylist()
    place = {e: i for i, e in enumerate(entries)}

    def held(texts: pa.Array) -> pa.Array:
        return pa.array([[place[e] for e in _entries(t.as_py()) if e in place] for t in texts], pa.list_(pa.int32()))

    pairs = (chosen.where("label = 1").select("content", F.explode(in_pieces(held, "array<int>", "text")).alias("entry"))
             .toArrow())
    weights = _covering_entries(entries, counted["weight"].to_numpy(), pairs["content"].to_numpy(),
                                pairs["entry"].to_numpy(), max(MIN_DOCUMENTS, MIN_SHARE * n_toxic))
    lexicon = Lexicon(weights, harmless=harmless)

    def weighed(texts: pa.Array) -> pa.Array:
        matcher = Matcher(lexicon)
        return pa.array([matcher.weight(t.as_py()) for t in texts], pa.float64())

    judged = chosen.select("label", in_pieces(weighed, "double", "text").alias("weight")).toArrow()
    return Lexicon(weights, _even_weight(judged["weight"].to_numpy(), judged["label"].to_numpy()), harmless)


def score(texts: Column, lexicon: Lexicon) -> Column:
    """Toxicity of each whole text from 0 to 1.  Null, empty and wordless texts score 0."""
    @F.arrow_udf("double")
    def scored(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        matcher = Matcher(lexicon)
        for batch in batches:
            yield pa.array([matcher.score(t.as_py()) for t in batch], pa.float64())

    return scored(texts)


def document_toxicity(spark: SparkSession, root: str, threshold: float = 0.5) -> DataFrame:
    """Toxicity of every document, with a lexicon learned from labelled ones.

    A fifth of the documents, chosen by ``doc_id``, is never learned from, so that the scores
    can be judged there."""
    documents = spark.read.parquet(f"{root}/documents.parquet").select("doc_id", "text")
    held_out = F.crc32(F.col("doc_id").cast("string")) % 5 == 0
    labels = spark.read.parquet(f"{root}/labels.parquet").where(~held_out).withColumn("label", F.col("toxic"))
    lexicon = learn(documents, labels)
    scored = documents.select("doc_id", held_out.alias("held_out"), score(F.col("text"), lexicon).alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= threshold).cast("int"))
