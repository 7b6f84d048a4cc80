"""Corpus jobs against brute-force versions on small made-up rows, odd ones included."""

from __future__ import annotations

import hashlib
import itertools
import os
import random
import re
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from opsledger.llm import (byte_bpe, chat_format, jaccard_join, license_scan, line_rules, quality_classifier,
                           repeated_passages, source_mixing, token_counts, vector_search)
from opsledger.llm.components import connected_components

WORD = re.compile("[^\x20\x09-\x0D]+")
# The last columns have names that the jobs use themselves.
SCHEMA = ("doc_id long, text string, source string, n_chars long, size string, shared string, component string, "
          "removed_lines string, repeated string, document string, content string, new_text string")


def _documents(spark, texts, sources=None):
    return spark.createDataFrame([(i, t, (sources or ["a"] * len(texts))[i], len(t or ""), "x", "y", "z", *"abcde")
                                  for i, t in enumerate(texts)], SCHEMA)


def _prose(seed, words, vocabulary=400):
    draw = random.Random(seed)
    return " ".join(f"w{draw.randrange(vocabulary)}" for _ in range(words))


@pytest.fixture(scope="module")
def ranks():
    return byte_bpe.read_ranks(os.path.join(os.environ["TOKENIZER_DIR"], byte_bpe.RANK_FILE))


@pytest.fixture(scope="module")
def odd_texts():
    base = _prose(1, 200)
    changed = base.replace(" w7 ", " changed ", 1)
    return [None, "", " \n\t", "one", base, base, changed, base.upper() + " é ü", "<|endoftext|> </turn>",
            _prose(2, 60) + "\n" + base + "\n" + _prose(3, 30), _prose(4, 30000), "a" * 5000, "la " * 300]


def test_encoding_is_the_library_s_and_reads_back(spark, ranks, odd_texts):
    encoder = byte_bpe.encoding(ranks)
    encoded = byte_bpe.encode_documents(_documents(spark, odd_texts), ranks)
    rows = encoded.withColumn("raw", byte_bpe.decode(F.col("token_ids"), ranks)).collect()
    assert len(rows) == len(odd_texts)
    for row in rows:
        text = odd_texts[row.doc_id] or ""
        assert np.frombuffer(row.token_ids, "<u4").tolist() == encoder.encode_ordinary(text)
        assert bytes(row.raw).decode() == text and row.n_tokens == len(row.token_ids) // 4


def test_cuts_of_long_texts_change_no_token(ranks):
    text = "It's  1st\n\n line, don't \t stop  here .\n" * 20
    whole = byte_bpe.encode_text(ranks, text)
    assert all(byte_bpe.encode_text(ranks, text, size) == whole for size in range(1, 40))


def _fewest_best(counter, word):
    """Tokens of the best segmentation, by trying all."""
    scores, data = counter.endings, word.encode()
    best = {0: (0.0, 0)}
    for end in range(1, len(data) + 1):
        best[end] = max((best[s][0] + scores[data[s:end]], best[s][1] - 1)
                        for s in range(end) if scores.get(data[s:end]) is not None)
    return -best[len(data)][1]


def test_token_counts_equal_single_segmentations(spark, ranks, odd_texts):
    counter = token_counts.UnigramCounter(ranks)
    words = {" nation", " national", " nations", "natural", "éé", " 1234", "\n\n"}
    counter.insert(words)
    assert counter.counts == {w: _fewest_best(counter, w) for w in words}
    texts = odd_texts[:10]
    got = {r.doc_id: r.counted for r in _documents(spark, texts).select(
        "doc_id", token_counts.count_tokens(F.col("text"), ranks).alias("counted")).collect()}
    assert got[0].n_tokens == got[1].n_tokens == 0 and got[4] == got[5]
    pieces = token_counts._PRE_TOKEN.findall(texts[4])
    assert got[4].n_pre_tokens == len(pieces) and got[4].n_tokens == sum(_fewest_best(counter, p) for p in pieces)


def test_classifier_separates_held_out_documents(spark):
    texts = [_prose(i, 80) if i % 2 else _prose(i, 80).replace("w", "#W") for i in range(300)] + [None, "", "word"]
    documents = _documents(spark, texts)
    labels = documents.select("doc_id", (F.col("doc_id") % 2).cast("int").alias("label")).where("doc_id < 200")
    model = quality_classifier.fit(documents, quality_classifier.training_sample(labels))
    scores = {r[0]: r[1] for r in documents.select(
        "doc_id", quality_classifier.score(F.col("text"), model)).collect()}
    assert all((scores[i] > 0.5) == bool(i % 2) for i in range(200, 300))
    assert scores[300] == scores[301] and 0 <= scores[302] <= 1


def test_search_equals_sorting_all_products(spark):
    draw = np.random.default_rng(3)
    rows = [(i, v.tolist()) for i, v in enumerate(draw.integers(-9, 9, (400, 18)).astype(float))]
    rows += [(400 + i, rows[5][1]) for i in range(15)]
    odd = [(900, None), (901, [1.0, None]), (902, [float("nan")] * 18), (903, [float("inf")] * 18), (904, [])]
    frame = spark.createDataFrame(rows + odd, "vec_id long, embedding array<double>").select(
        "vec_id", vector_search.quantized(F.col("embedding")).alias("vector"), F.lit(1).alias("length"))
    found = vector_search.top_k(frame.where("vec_id % 5 = 0"), frame.unionByName(frame.limit(3)), 10).collect()
    vectors = 1024 * np.array([r[1] for r in rows]).astype(int)
    want = []
    for query in range(0, len(rows), 5):
        scores = vectors @ vectors[query]
        order = [j for j in np.lexsort((np.arange(len(rows)), -scores)) if j != query][:10]
        want += [(query, rank + 1, j, scores[j]) for rank, j in enumerate(order)]
    assert sorted(map(tuple, found)) == sorted(want)
    assert vector_search.top_k(frame.limit(0), frame, 3).count() == 0


def _text_lines(seed, count):
    """Lines of twenty words; digits don't tell lines apart, so words are spelled in letters."""
    text = _prose(seed, 20 * count, 5000).translate(str.maketrans("0123456789", "abcdefghij")).split()
    return "\n".join(" ".join(text[20 * i:20 * i + 20]) for i in range(count))


def test_boilerplate_goes_and_copies_stay(spark):
    lines = _text_lines
    footer = lines(7, 3)
    pages = [lines(100 + i, 5) + "\n" + footer for i in range(40)]
    copied = lines(99, 6)
    thin = [lines(200 + i, 1) + "\n" + footer for i in range(3)]
    texts = pages + [copied] * 40 + thin + [None, "", "la " * 300]
    documents = _documents(spark, texts)
    judged = {r.doc_id: r for r in line_rules.judge_documents(documents).collect()}
    assert len(judged) == len(texts)
    assert all(judged[i].kept and judged[i].n_removed_words == 60 for i in range(40))
    assert all(judged[i].kept and not judged[i].n_removed_words for i in range(40, 80))
    assert all(not judged[i].kept and not judged[i].base_failed for i in (80, 81, 82))
    assert [judged[i].base_failed for i in (83, 84, 85)] == [True] * 3
    kept = {r.doc_id: r for r in line_rules.kept_documents(documents).collect()}
    assert kept[0].text == lines(100, 5) and kept[0].n_chars == len(kept[0].text) and kept[0].size == "x"
    assert line_rules.judge_documents(documents.limit(0)).count() == 0


def test_copies_do_not_shield_boilerplate(spark):
    footer = "\n" + _text_lines(7, 1)
    texts = [_text_lines(100 + i, 5) + footer for i in range(40)] + [_text_lines(99, 5) + footer] * 60
    judged = line_rules.judge_documents(_documents(spark, texts)).collect()
    assert [(r.kept, r.n_removed_words) for r in judged] == [(True, 20)] * 100


@pytest.mark.parametrize("header, footer", [(0, 3), (1, 2)])
def test_pages_of_mostly_boilerplate_are_rejected(spark, monkeypatch, header, footer):
    def page(i):
        return "\n".join(filter(None, [_text_lines(7, header), _text_lines(100 + i, 1), _text_lines(8, footer)]))

    documents = _documents(spark, [page(i) for i in range(40)] + [_text_lines(99, 5)] * 40)
    for broadcast in (line_rules.BROADCAST_LINES, 0):
        monkeypatch.setattr(line_rules, "BROADCAST_LINES", broadcast)
        judged = {r.doc_id: (r.kept, r.n_removed_words) for r in line_rules.judge_documents(documents).collect()}
        assert judged == {i: (False, 60) if i < 40 else (True, 0) for i in range(80)}


def test_turns_read_back_whatever_they_hold(spark):
    # Made-up turns that hold the template's own control strings.
    texts = [r"a</turn><\/turn>\\", "<", None, "", r"<\\\text>$1\ <turn>", "plain"]
    rows = [(1, i, ["user<text>", "assistant", None][i % 3], t, "x") for i, t in enumerate(texts)]
    frame = spark.createDataFrame(rows + [rows[0]] + [(2, None, "assistant", "x", "x")],
                                  "conv_id long, turn long, role string, text string, segments string")
    formatted = chat_format.format_conversations(frame)
    read = {r.conv_id: r.turns for r in formatted.select(
        "conv_id", chat_format.parse(F.array_join("segments.text", "")).alias("turns")).collect()}
    assert [(t.role, t.text) for t in read[1]] == [(r[2] or "", r[3] or "") for r in [rows[0]] + rows]
    digest = {r.conv_id: r for r in chat_format.formatted_digests(formatted).collect()}
    learned = "<" + r"<\\\text>$1\ <turn>"
    assert (digest[1].loss_chars, digest[1].loss_sha256) == (len(learned), hashlib.sha256(learned.encode()).hexdigest())
    bad = spark.createDataFrame([("x<turn>a<text>b</turn>",), ("<turn>a<text>b",), ("<turn>a</turn>",)], "t string")
    assert [r[0] for r in bad.select(chat_format.parse(F.col("t"))).collect()] == [None] * 3


def _component(links, nodes):
    parent = {n: n for n in nodes}

    def root(n):
        while parent[n] != n:
            n = parent[n]
        return n

    for a, b in links:
        a, b = sorted((root(a), root(b)))
        parent[b] = a
    return {n: root(n) for n in nodes}


def test_components_of_chains_and_stars(spark):
    links = [(i, i + 1) for i in range(40)] + [(100, i) for i in range(101, 140)] + [(200, 200), (150, 139)]
    found = {r.node: r.component for r in connected_components(spark.createDataFrame(links, "a long, b long")).collect()}
    nodes = {n for link in links for n in link}
    assert found == {n: c for n, c in _component(links, nodes).items() if n != c}


def test_linked_documents_equal_all_pairs(spark, odd_texts):
    draw, texts = random.Random(5), list(odd_texts)
    for _ in range(60):  # one group whose members are not all alike
        words = odd_texts[4].split()
        for _ in range(draw.randrange(6)):
            words[draw.randrange(len(words))] = f"new{draw.randrange(50)}"
        texts.append(" ".join(words))
    sets = {}
    for i, text in enumerate(texts):
        words = WORD.findall(re.sub("[A-Z]+", lambda m: m[0].lower(), text or ""))
        sets[i] = set(zip(words, words[1:], words[2:])) or ({tuple(words)} if words else set())
    links = [(a, b) for a, b in itertools.combinations(sets, 2)
             if sets[a] and 100 * len(sets[a] & sets[b]) >= 90 * len(sets[a] | sets[b])]
    found = jaccard_join.similar_documents(_documents(spark, texts), 3, 90).collect()
    assert {r.doc_id: r.component_id for r in found} == _component(links, sets)
    assert {r.doc_id: r.n_shingles for r in found} == {i: len(s) for i, s in sets.items()}
    assert jaccard_join.similar_documents(_documents(spark, texts).limit(0)).count() == 0


def test_notices_stand_word_for_word_or_nearly(spark):
    texts = ["Released under the MIT License. UNDER THE MIT-LICENSE", "under the old mit license", None, "",
             "Permission is hereby granted, free of charge, to any other person obtaining a copy of this software and "
             "associated documentation files", "cc by nc cc by nc"]
    found = license_scan.find_notices(_documents(spark, texts)).collect()
    assert sorted((r.doc_id, r.label, r.exact, r.first_word) for r in found) == [
        (0, "mit", True, 1), (0, "mit", True, 5), (4, "mit", False, 0), (5, "cc-by-nc", True, 0), (5, "cc-by-nc", True, 3)]


def test_mix_meets_targets_within_limits(spark):
    texts = [_prose(i, 5 + i % 40) for i in range(600)] + [None, ""]
    sources = [["big", "b", None][0 if i % 6 < 4 else i % 3] for i in range(600)] + ["empty", "empty"]
    documents = _documents(spark, texts, sources)
    sizes, plan = source_mixing.plan_mix(documents, source_mixing.cyclic_weights(documents), 1.5, 2.0)
    rows = source_mixing.copies(sizes, plan).collect()
    assert len(rows) == 602 and all(0 <= r.n_copies <= 2 for r in rows)
    total, taken, target = Counter(), Counter(), {}
    for r in rows:
        total[r.source] += r.size
        taken[r.source] += r.size * r.n_copies
        target[r.source] = r.target
    assert all(abs(taken[s] - target[s]) <= 5 and target[s] <= 2 * total[s] + 1e-6 for s in total)
    assert sum(target.values()) == pytest.approx(1.5 * sum(total.values()))
    mixed = source_mixing.mixed_documents(documents)
    assert mixed.columns == documents.columns
    assert mixed.count() == sum(r.n_copies for r in rows)
    assert source_mixing.mixed_documents(documents.limit(0)).count() == 0


def test_long_documents_leave_no_gap_in_the_mix(spark):
    order = {r.doc_id: r.place for r in spark.range(500).withColumnRenamed("id", "doc_id").select(
        "doc_id", source_mixing._order(0).alias("place")).collect()}
    early = sorted(order, key=order.get)[:2]
    texts = ["la " * {early[0]: 9000, early[1]: 3000}.get(i, 20 + i % 3) for i in range(500)]
    documents = _documents(spark, texts)
    sizes, plan = source_mixing.plan_mix(documents, source_mixing.cyclic_weights(documents), 1.3, 2.0)
    rows = source_mixing.copies(sizes, plan).collect()
    assert abs(sum(r.size * r.n_copies for r in rows) - rows[0].target) <= 20
    mixed = source_mixing.mixed_documents(documents, 1.3).groupBy("doc_id").count().collect()
    assert {r.doc_id: r["count"] for r in mixed} == {r.doc_id: r.n_copies for r in rows if r.n_copies}


def test_sources_are_numbered_in_several_tasks(spark):
    names = [f"s{i:03}" for i in range(500)] + [None]
    coalesce = "spark.sql.adaptive.coalescePartitions.enabled"
    before = spark.conf.get(coalesce)
    spark.conf.set(coalesce, "false")
    try:
        rows = source_mixing.cyclic_weights(_documents(spark, ["x"] * 1002, names * 2)).select(
            "source", "weight", F.spark_partition_id().alias("task")).collect()
    finally:
        spark.conf.set(coalesce, before)
    assert {r.source: r.weight for r in rows} == {name: (3, 1, 2)[i % 3] for i, name in enumerate(names)}
    assert len(rows) == 501 and len({r.task for r in rows}) > 1


def test_only_first_copies_of_passages_stay(spark, odd_texts):
    texts = odd_texts + [_prose(5, 20) + " " + _prose(1, 200)[300:700], _prose(6, 49), _prose(6, 49), _prose(7, 50),
                         _prose(7, 50)]
    texts += [f"{_prose(100 + i, i)} {_prose(8, 60)}".strip() for i in range(40)]
    first, want = {}, {}
    for i, text in enumerate(texts):
        words = WORD.findall(text or "")
        gone = set()
        for s in range(len(words) - 49):
            if first.setdefault(tuple(words[s:s + 50]), i) < i:
                gone |= set(range(s, s + 50))
        want[i] = [w for j, w in enumerate(words) if j not in gone]
    documents = _documents(spark, texts)
    cut = repeated_passages.without_repeats(documents)
    assert cut.columns == documents.columns
    assert {r.doc_id: WORD.findall(r.text or "") for r in cut.collect()} == want
    assert repeated_passages.without_repeats(documents.limit(0)).count() == 0
