import hashlib
import random
import re

from fleetlens.llm import decontamination as dc

WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")


def plain_words(text):
    return WORD.findall(re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))


def brute_force(text, items, window=10):
    words, hit, found = plain_words(text), set(), set()
    for item, item_text in items:
        own = plain_words(item_text)
        size = min(window, len(own))
        wanted = {tuple(own[i : i + size]) for i in range(len(own) - size + 1)} if own else set()
        for i in range(len(words) - size + 1) if wanted else ():
            if tuple(words[i : i + size]) in wanted:
                hit.update(range(i, i + size))
                found.add(item)
    return len(words), hit, found


def test_hits_equal_a_window_by_window_search():
    rng = random.Random(3)
    for trial in range(300):
        letters = "abc" if trial % 2 else "abcdefgh"
        text = lambda n: " ".join(rng.choice(letters) for _ in range(n))
        items = [(str(k), text(rng.choice([0, 1, 2, 4, 5, 7, 12]))) for k in range(6)]
        doc = text(60) + " zz " + items[-1][1]
        automaton = dc.ItemAutomaton([(k, dc.words_of(t)) for k, t in items], window=4)
        spans, found = automaton.hits(dc.words_of(doc))
        _, hit, wanted = brute_force(doc, items, window=4)
        assert {i for a, b in spans for i in range(a, b)} == hit
        assert found == wanted


def test_words_follow_the_stated_character_classes():
    text = "A-b_C9é x\x7fy z \U0001f600"
    assert [w.decode() for w in dc.words_of(text)] == plain_words(text)


def test_report_equals_brute_force(spark, documents):
    benchmark = spark.createDataFrame(
        [(7, documents.first().text[:400]), (12, "The of and"), (9, None), (None, "to the to"), (7, "")],
        "item_id long, text string",
    )
    items = [(str(r.item_id) if r.item_id is not None else None, r.text) for r in benchmark.collect()]
    got = {r.doc_id: r for r in dc.passage_report(documents, benchmark).collect()}
    for doc in documents.collect():
        n, hit, found = brute_force(doc.text, items)
        names = sorted(found - {None})
        digest = hashlib.sha256(",".join(names).encode()).hexdigest()
        row = got[doc.doc_id]
        assert (row.n_words, row.n_hit, row.n_items, row.items_sha256) == (n, len(hit), len(names), digest)
        assert row.contaminated == bool(hit)


def test_blocks_of_a_large_benchmark_give_the_same_hits(spark, odd_rows):
    benchmark = spark.createDataFrame(
        [(1, "sat on the mat"), (2, "mat and looked"), (3, "est sur le toit")], "item_id long, text string"
    )
    whole = dc.with_hits(odd_rows.select("text"), benchmark, "h").collect()
    parts = dc.with_hits(odd_rows.select("text"), benchmark, "h", block_words=1).collect()
    flat = lambda rows: sorted((str(r.text), dc.union_of(r.h.spans), sorted(r.h["items"])) for r in rows)
    assert flat(whole) == flat(parts)
    cut = [
        sorted(map(str, dc.decontaminated(odd_rows, benchmark, max_coverage=1.0, block_words=words).collect())) for words in (1, 1000)
    ]
    assert cut[0] == cut[1] != sorted(map(str, odd_rows.collect()))


def test_passages_are_cut_out_and_copies_of_the_benchmark_dropped(spark):
    item = "one two three four five six seven eight nine ten eleven"
    clean = "nothing of this kind, été here"
    docs = spark.createDataFrame(
        [(1, f"{clean}. {item.upper()}! {clean}", 9), (2, item, 9), (3, clean, 9), (4, None, 9), (5, "", 9)],
        "doc_id long, text string, n_chars int",
    )
    got = {r.doc_id: r for r in dc.decontaminated(docs, spark.createDataFrame([(1, item)], "item_id long, text string")).collect()}
    assert got[1].text == f"{clean}. ! {clean}" and got[1].n_chars == len(got[1].text)
    assert 2 not in got and got[3].text == clean and got[3].n_chars == 9 and got[4].text is None and got[5].text == ""


def test_odd_and_empty_tables(spark, odd_rows, no_rows):
    benchmark = spark.createDataFrame([(1, "the cat sat on the mat")], "item_id long, text string")
    assert dc.passage_report(odd_rows, benchmark).count() == 9
    assert dc.decontaminated(odd_rows, benchmark).columns == odd_rows.columns
    assert dc.passage_report(no_rows, benchmark).count() == 0
    assert dc.passage_report(odd_rows, benchmark.limit(0)).where("contaminated").count() == 0
