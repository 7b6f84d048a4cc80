"""Toxicity scores on made-up texts with mild insults."""

import random

import pytest
from pyspark.sql import functions as F

from opsledger.llm import toxicity

SCHEMA = "doc_id long, text string, label string, weight string"


def _texts(spark, texts):
    # The last columns have names that the job uses itself.
    return spark.createDataFrame([(i, t, "x", "y") for i, t in enumerate(texts)], SCHEMA)


def _prose(seed, words):
    draw = random.Random(seed)
    return " ".join("".join(draw.choices("aeiou", k=2)) + draw.choice("bdfg") + str(draw.choice("mnrst"))
                    for _ in range(words))


def test_spelling_makes_no_difference():
    # Cyrillic letters, digits and signs that stand for Latin letters, accents and zero-width spaces.
    assert toxicity.folded_words("1D10T, іdiot $cum TR@SH cl\u200bówn 100% 3") == [
        "idiot", "idiot", "scum", "trash", "clown", "100", "3"]
    assert toxicity.folded_words(None) == toxicity.folded_words(" \n!") == []


def test_entries_count_outside_harmless_phrases_by_length():
    lexicon = toxicity.Lexicon({"trash ": 4.0, "loser ": 2.0, "worthl": 3.0}, even=0.1)
    matcher = toxicity.Matcher(lexicon)
    assert matcher.weight("You trash!") == 4.0 / 10
    assert matcher.weight("The trash can, the trash-can") == 0
    assert matcher.weight("trashy losers") == 0 and matcher.weight("worthlessness") == 3.0 / 9
    assert matcher.weight("a 1oser") == matcher.weight("a loser") == 2.0 / 10
    assert matcher.score("loser " + "word " * 1000) < 0.5 < matcher.score("loser")
    assert toxicity.Matcher(toxicity.Lexicon({})).score("trash") == 0


@pytest.fixture(scope="module")
def scored(spark):
    insults = ["idiot", "moron", "scum", "worthless"]
    texts = []
    for i in range(300):
        words = _prose(i, 60 + i % 50).split()
        if i % 4 == 0:
            for _ in range(3):
                words.insert(random.Random(i).randrange(len(words)), random.Random(i).choice(insults).upper())
        texts.append(" ".join(words))
    copy = _prose(999, 80) + " idiot"
    texts += [copy] * 30 + [None, "", " \n", copy.replace(" idiot", "")]
    documents = _texts(spark, texts)
    labels = documents.select("doc_id", F.expr("int(doc_id % 4 = 0 or doc_id >= 300)").alias("label")).where(
        "doc_id < 200 or doc_id between 300 and 329")
    lexicon = toxicity.learn(documents, labels)
    return lexicon, [r[1] for r in sorted(documents.select("doc_id", toxicity.score(F.col("text"), lexicon)).collect())]


def test_held_out_documents_are_told_apart(scored):
    lexicon, scores = scored
    assert all((scores[i] >= 0.5) == (i % 4 == 0) for i in range(200, 300))
    assert scores[330:333] == [0, 0, 0]


def test_words_beside_insults_in_copies_are_no_entries(scored):
    lexicon, scores = scored
    assert scores[333] == 0 and all(s >= 0.5 for s in scores[300:330])


def test_without_toxic_labels_nothing_is_toxic(spark):
    documents = _texts(spark, ["idiot", None])
    labels = documents.select("doc_id", F.lit(None).cast("int").alias("label"))
    assert toxicity.learn(documents, labels).weights == {}
    assert toxicity.learn(documents.limit(0), labels).weights == {}
