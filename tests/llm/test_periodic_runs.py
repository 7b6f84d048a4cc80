"""Periodic runs against a search that tries every period at every place."""

import hashlib
import random
import re

from opsledger.llm import periodic_runs

WORD = re.compile("[^\x20\x09-\x0D]+")


def _all_runs(words, least):
    runs = {}
    for period in range(1, len(words) // 2 + 1):
        start = 0
        while start + period < len(words):
            end = start
            while end + period < len(words) and words[end] == words[end + period]:
                end += 1
            if end > start and end - start + period >= max(least, 2 * period):
                runs.setdefault((start, end - start + period), period)
            start = max(end, start) + 1
    return sorted((start, period, length) for (start, length), period in runs.items())


def test_runs_equal_those_of_every_period():
    draw = random.Random(4)
    for _ in range(1500):
        words = [draw.randrange(draw.randrange(1, 4)) for _ in range(draw.randrange(45))]
        least = draw.choice([1, 2, 5, 12])
        found = periodic_runs.runs_in(words, least)
        assert sorted((s, p, n) for s, n, p in found) == _all_runs(words, least), (words, least)


def test_documents_are_collapsed_to_one_period(spark):
    draw = random.Random(5)
    plain = [f"w{draw.randrange(9)}" for _ in range(300)]
    phrase = ["the", "same", "é", "words"]
    texts = [None, "", " \n\t", "one", "la " * 11, "la " * 12, " ".join(plain), " ".join(phrase * 5 + plain + phrase * 4),
             "a b " * 3 + "\n" + "b a\t" * 3, " ".join((plain[:200] + phrase) * 3), "x " * 30000]
    # The last columns have names that the job uses itself.
    documents = spark.createDataFrame([(i, t, "x", "y") for i, t in enumerate(texts)],
                                      "doc_id long, text string, runs string, found string")
    found = periodic_runs.find_runs(documents)
    digests = {r.doc_id: r for r in periodic_runs.run_digests(found).collect()}
    for row in found.collect():
        words = WORD.findall(texts[row.doc_id] or "")
        want = _all_runs(words, 12) if len(words) < 1000 else [(0, 1, len(words))]
        gone = {i for start, period, length in want for i in range(start + period, start + length)}
        assert [(r.start, r.period, r.length) for r in row.runs] == want
        assert row.collapsed == " ".join(w for i, w in enumerate(words) if i not in gone)
        digest = digests[row.doc_id]
        assert digest.n_runs == len(want)
        assert digest.runs_sha256 == hashlib.sha256("".join(f"{s},{n},{p}\n" for s, p, n in want).encode()).hexdigest()
        if want:
            start, period, length = max(want, key=lambda run: (run[2], -run[0], -run[1]))
            assert (digest.start, digest.length, digest.period, digest.exponent_milli) == (
                start, length, period, 1000 * length // period)
        else:
            assert digest.start is None and digest.exponent_milli is None
    assert periodic_runs.find_runs(documents.limit(0)).count() == 0
