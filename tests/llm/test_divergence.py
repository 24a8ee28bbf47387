import collections
import re

import pytest

from fleetlens.llm import divergence

WORD = re.compile(r"[^\x20\x09-\x0D]+")


def plain_counts(text):
    text = text or ""
    words = WORD.findall(text)
    windows = [tuple(words[i : i + 3]) for i in range(len(words) - 2)]
    often = collections.Counter(windows)
    repeated = {i + k for i, w in enumerate(windows) if often[w] > 1 for k in range(3)}
    lines = [x for x in text.split("\n") if WORD.search(x)]
    symbols = len(re.findall(r"[#*$%&|<>]", text))
    return len(words), sum(map(len, words)), symbols, len(lines) - len(set(lines)), len(repeated)


def test_counts_equal_the_definition(spark, documents, odd_rows):
    texts = ["a b c a b c", "x x x x x x", "\n\na\n a\na\n", " \x0b\x1c a", "%% ## |", "É \U0001f600 a\r\nb"]
    made = spark.createDataFrame([(10**6 + i, t, None) for i, t in enumerate(texts)], "doc_id long, text string, lang string")
    docs = documents.select("doc_id", "text", "lang").union(made).union(odd_rows.select("doc_id", "text", "lang").where("doc_id != 5"))
    wanted = sorted((r.doc_id, *plain_counts(r.text)) for r in docs.collect())
    rows = divergence.judged(docs).collect()
    assert sorted((r.doc_id, r.n_words, r.word_chars, r.n_symbols, r.n_dup_lines, r.n_repeat_words) for r in rows) == wanted
    for r in rows:
        assert r.base_failed == (r.n_words < 50 or 100 * r.n_repeat_words > 50 * r.n_words)
        assert not (r.base_failed and r.kept)


def test_clean_documents_stay_and_unusual_ones_go(spark, documents):
    clean = documents.where("text not rlike '[%$#*]{3}|!! | [|] '").select("doc_id", "text", "lang")
    words = clean.where("lang = 'en'").first().text.split()[:300]
    odd = [" ".join(w + "%%%" for w in words), " ".join(f"qx{i}z | " for i in range(300)), " ".join(f"{i * 7919}" for i in range(300))]
    made = spark.createDataFrame([(10**6 + i, t, "en") for i, t in enumerate(odd)], "doc_id long, text string, lang string")
    rows = {r.doc_id: r for r in divergence.judged(clean.union(made)).collect()}
    assert not any(rows[10**6 + i].kept for i in range(len(odd)))
    held = [r for i, r in rows.items() if i < 10**6 and not r.base_failed]
    assert sum(r.kept for r in held) >= 0.99 * len(held)


def test_short_texts_are_judged_by_their_common_words(spark, documents):
    clean = documents.where("text not rlike '[%$#*]{3}|!! | [|] '").select("doc_id", "text", "lang")
    words = [w for r in clean.where("lang = 'en'").take(20) for w in r.text.split() if w.lower() not in divergence.COMMON_WORDS]
    # Made-up junk: ordinary characters, but every other word is a bar.
    junk = [" | ".join(words[n : n + n // 2]) + " |" for n in (60, 80, 100, 150, 200, 248)]
    made = spark.createDataFrame([(10**6 + i, t, "en") for i, t in enumerate(junk)], "doc_id long, text string, lang string")
    rows = {r.doc_id: r for r in divergence.judged(clean.union(made)).collect()}
    found = [rows[10**6 + i] for i in range(len(junk))]
    assert all(50 <= r.n_words < 250 and not r.base_failed for r in found)
    assert not any(r.kept for r in found)
    short = [r for i, r in rows.items() if i < 10**6 and not r.base_failed and r.n_words < 250]
    assert sum(r.kept for r in short) >= 0.98 * len(short)


def test_distances_follow_the_formula(spark):
    usual = {"the": 0.5, "of": 0.1}
    row = spark.createDataFrame([(10, [("the", 2), ("a", 3)])], "n_words long, common array<struct<word:string,n:long>>")
    p, q = {"the": 0.2, "a": 0.3, "": 0.5}, {**usual, "": 0.4}
    from math import log2, sqrt

    terms = [x * log2(2 * x / (p.get(w, 0) + q.get(w, 0))) for d in (p, q) for w, x in d.items()]
    assert row.select(divergence.word_distance(usual)).first()[0] == pytest.approx(sqrt(sum(terms) / 2))


def test_empty_table_and_no_labels(spark, no_rows, odd_rows):
    assert divergence.judged(no_rows).count() == 0
    unlabelled = odd_rows.withColumn("lang", odd_rows.lang.substr(9, 0)).where("lang is null")
    assert divergence.judged(unlabelled).count() == unlabelled.count()
