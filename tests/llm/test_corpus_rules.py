"""Each column of the corpus jobs' tables against plain Python, and the pipeline as a whole (texts are made up)."""

import re
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest

import corpus_pipeline
from opsledger.llm import byte_bpe, jaccard_join, license_scan, line_rules, source_mixing
from opsledger.llm.words import SPACED, hashed_words
from opsledger.session import BATCH_BYTES, BATCH_BYTES_CONF
from tests.llm.test_corpus_jobs import WORD, _documents, _prose, _text_lines, odd_texts, ranks


@pytest.mark.parametrize("text", [" " * 20_000 + "x", "a" + "\n" * 20_000, "a " + " \n\t" * 7_000 + "　b",
                                  "\xa0" * 20_000 + " 1"])
def test_long_white_space_has_the_library_s_tokens(ranks, text):
    found = np.frombuffer(byte_bpe.encode_text(ranks, text, 100), "<u4").tolist()
    assert found == byte_bpe.encoding(ranks).encode_ordinary(text)


def test_millions_of_blanks_read_back(ranks):
    text = "x" + " " * 2_000_000 + "y" + "\n" * 2_000_000
    ids = np.frombuffer(byte_bpe.encode_text(ranks, text), "<u4").tolist()
    assert byte_bpe.encoding(ranks).decode_bytes(ids).decode() == text


def test_near_copies_are_left_to_the_stage_after(spark):
    """Forty pages with fourteen lines in common and one of their own are one document, not boilerplate."""
    pages = [_text_lines(7, 14) + "\n" + _text_lines(100 + i, 1) for i in range(40)]
    kept = line_rules.kept_documents(_documents(spark, pages)).persist()
    assert {r.doc_id: r.text for r in kept.collect()} == dict(enumerate(pages))
    assert [r.doc_id for r in jaccard_join.distinct_documents(kept).collect()] == [0]


def test_counts_of_texts_equal_plain_ones(spark, odd_texts):
    texts = odd_texts + ["a #b\n a #b\n\n\n* a b\n a #b", "one two three one two three", "x\x0by\x1fz $%&|<>"]
    found = {r.doc_id: r for r in line_rules.judge_documents(_documents(spark, texts)).collect()}
    for i, text in enumerate(texts):
        text = text or ""
        words, lines = WORD.findall(text), [line for line in text.split("\n") if WORD.search(line)]
        runs = Counter(zip(words, words[1:], words[2:]))
        again = {j + k for j in range(len(words) - 2) if runs[tuple(words[j:j + 3])] > 1 for k in range(3)}
        row = found[i]
        assert (row.n_words, row.word_chars, row.n_symbols, row.n_dup_lines, row.n_repeat_words) == (
            len(words), sum(map(len, words)), sum(c in "#*$%&|<>" for c in text), len(lines) - len(set(lines)), len(again))
        assert row.base_failed == (len(words) < 50 or 100 * len(again) > 50 * len(words))


def test_rows_of_one_id_are_judged_each(spark):
    rows = [(1, _prose(1, 80), "a"), (1, "short", "a"), (1, _prose(1, 80), "a"), (None, _prose(2, 80), None)]
    kept = line_rules.kept_documents(spark.createDataFrame(rows, "doc_id long, text string, source string"))
    assert sorted((r.doc_id or 0, r.text) for r in kept.collect()) == sorted(
        (r[0] or 0, r[1]) for r in rows if r[1] != "short")


def test_hashes_of_long_texts_do_not_depend_on_their_parts():
    texts = pa.array([_prose(1, 900) + "  " + "x" * 300 + " é\n", None, "a b", " " * 500])

    def hashes(size):
        return [[*w.hashes[a:b]] for w in hashed_words(texts, SPACED, size) for a, b in zip(w.starts, w.starts[1:])]

    assert hashes(1 << 20) == hashes(64) and [len(h) for h in hashes(64)] == [902, 0, 2, 0]


def test_places_of_phrases_equal_a_plain_search(spark, tmp_path):
    texts = [None, "", "x. Apache License, Version 2 and CC-BY NC; under the MIT license!", "cc by nc " * 4,
             "under the mit", "Ünder the mit license"]
    _documents(spark, texts).write.parquet(f"{tmp_path}/documents.parquet")
    for row in license_scan.document_licenses(spark, str(tmp_path)).collect():
        text = re.sub("[A-Z]+", lambda m: m[0].lower(), texts[row.doc_id] or "")
        words = re.findall("[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", text)
        places = sorted((i, label) for phrase, label in license_scan.PHRASES.items() for i in range(len(words))
                        if words[i:i + len(phrase.split())] == phrase.split())
        labels = ",".join(sorted({label for _, label in places}))
        assert (row.n_words, row.n_base, row.base_labels) == (len(words), len(places), labels)
        assert (row.first_word, row.last_word) == ((places[0][0], places[-1][0]) if places else (None, None))
        assert set(filter(None, labels.split(","))) <= set(row.labels.split(",")) and 0 <= row.score <= 1


def test_targets_equal_filling_step_by_step(spark, tmp_path):
    sources, counts = ["b", "a", "\U0001F600", "￿", None, "c"], [400, 30, 300, 10, 50, 200]
    rows = [(s, n) for s, n in zip(sources, counts) for _ in range(20)]
    _documents(spark, ["la " * n for _, n in rows], [s for s, _ in rows]).write.parquet(f"{tmp_path}/documents.parquet")
    total = dict(zip(sources, (20 * n for n in counts)))
    weight = {name: (3, 1, 2)[i % 3] for i, name in enumerate(["a", "b", "c", "￿", "\U0001F600", None])}
    want, left = {}, 1.5 * sum(total.values())
    while True:  # sources above twice their size stop there, and the others share what is left
        others = {s: w for s, w in weight.items() if s not in want}
        share = {s: left * w / sum(others.values()) for s, w in others.items()}
        full = {s: 2 * total[s] for s in share if share[s] > 2 * total[s]}
        if not full:
            break
        want |= full
        left -= sum(full.values())
    want |= share
    for row in source_mixing.document_mix(spark, str(tmp_path)).collect():
        source = rows[row.doc_id][0]
        assert row.target == pytest.approx(want[source])
        assert row.taken <= 2 * row.size and row.source_size == total[source]


def test_pipeline_returns_the_tokens_of_what_is_left(spark, tmp_path, ranks):
    own, shared = _text_lines(20, 4), _text_lines(5, 6)
    texts = [_text_lines(i, 6) for i in range(12)] + [_text_lines(3, 6), "too short", None, own + "\n" + shared]
    _documents(spark, texts).write.parquet(f"{tmp_path}/documents.parquet")
    encoder = byte_bpe.encoding(ranks)
    read = {r.doc_id: encoder.decode_bytes(np.frombuffer(r.token_ids, "<u4").tolist()).decode()
            for r in corpus_pipeline.run(spark, str(tmp_path)).collect()}
    assert set(read) == {*range(12), 15}
    assert all(text == (texts[i] if i < 12 else own) for i, text in read.items())


@pytest.mark.parametrize("stage", [stage for name, stage in corpus_pipeline.STAGES if name != "source mix"])
def test_long_texts_reach_python_in_small_batches(spark, ranks, stage):
    def sizes(batches):
        for batch in batches:
            yield pa.RecordBatch.from_pydict({"size": [batch.nbytes]})

    spark.conf.unset(BATCH_BYTES_CONF)
    texts = spark.range(0, 3_000, 1, 1).selectExpr("id doc_id", "repeat('made up ', 1250) text", "'a' source")
    stage(spark, texts.limit(3), "")
    found = [r["size"] for r in texts.mapInArrow(sizes, "size long").collect()]
    assert sum(found) > 3 * BATCH_BYTES and max(found) < 1.1 * BATCH_BYTES


def test_a_session_s_own_batch_size_stays(spark, ranks):
    spark.conf.set(BATCH_BYTES_CONF, "1000000")
    byte_bpe.encode_documents(_documents(spark, ["made up"]), ranks)
    assert spark.conf.get(BATCH_BYTES_CONF) == "1000000"
    spark.conf.unset(BATCH_BYTES_CONF)
