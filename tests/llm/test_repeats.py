import hashlib
import random

import pytest

from fleetlens.llm import repeats


def brute_force(docs, length):
    """Bytes left of each document, by looking at every string in order."""
    seen, kept = set(), {}
    for doc, text in sorted(docs):
        data = (text or "").encode()
        gone = [False] * len(data)
        for i in range(len(data) - length + 1):
            if data[i : i + length] in seen:
                gone[i : i + length] = [True] * length
            seen.add(data[i : i + length])
        spans = sum(g and not (i and gone[i - 1]) for i, g in enumerate(gone))
        left = bytes(b for b, g in zip(data, gone) if not g)
        kept[doc] = len(data), sum(gone), spans, hashlib.sha256(left).hexdigest()
    return kept


def made_up_documents():
    rng = random.Random(8)
    letters = lambda n, of="abcdefgh é": "".join(rng.choice(of) for _ in range(n))
    passages = [letters(n) for n in (60, 99, 100, 101, 150, 400)]
    docs = [letters(rng.randint(0, 150)) + rng.choice(passages) + letters(rng.randint(0, 90)) for _ in range(80)]
    docs += [rng.choice(passages)[rng.randint(0, 40) :] + rng.choice(passages) for _ in range(40)]
    docs += ["a" * 1000, "ab" * 300, letters(70) * 5, "", None, "x" * 99, docs[3], docs[3], letters(3000, "ab")]
    return list(enumerate(docs))


def report(table, **how):
    return {r.doc_id: (r.n_bytes, r.n_removed, r.n_spans, r.kept_sha256) for r in repeats.kept_report(table, **how).collect()}


@pytest.fixture(scope="module")
def made_up(spark):
    docs = made_up_documents()
    random.Random(1).shuffle(docs)
    return docs, spark.createDataFrame(docs, "doc_id long, text string").repartition(5)


@pytest.mark.parametrize("batches, crowd", [(1, 200), (2, 2), (4, 200)])
def test_equals_looking_at_every_string(made_up, monkeypatch, batches, crowd):
    monkeypatch.setattr(repeats, "CROWD", crowd)
    docs, table = made_up
    assert report(table, batches=batches) == brute_force(docs, repeats.LENGTH)


def test_later_documents_are_added_to_a_saved_index(made_up):
    docs, table = made_up
    old, new = table.where("doc_id < 70"), table.where("doc_id >= 70")
    family = repeats.SuffixFamily()
    got = report(old, family=family, batches=1)
    before = list(family.levels)
    reopened = repeats.SuffixFamily(before.copy())
    got |= report(new, family=reopened, earlier=old, batches=1)
    assert got == brute_force(docs, repeats.LENGTH)
    assert reopened.levels[:1] == before


def test_blocks_of_a_long_text_have_the_same_strings(monkeypatch):
    data = "".join(random.Random(3).choice("abcd") for _ in range(2000)).encode()
    whole = repeats.runs_of(1, data)
    monkeypatch.setattr(repeats, "BLOCK", 257)
    cut = repeats.runs_of(1, data)
    assert whole["strings"].sum() == cut["strings"].sum() == len(data) - repeats.LENGTH + 1
    assert set(whole["seed"]) == set(cut["seed"])


def test_real_documents_equal_looking_at_every_string(documents):
    docs = [(r.doc_id, r.text) for r in documents.collect()]
    assert report(documents) == brute_force(docs, repeats.LENGTH)


def test_arrays_of_equal_size_are_merged(spark):
    rng = random.Random(5)
    family = repeats.SuffixFamily()
    for batch in range(5):
        docs = [(10 * batch + i, rng.randbytes(3000)) for i in range(4)]
        family.add(spark.createDataFrame(docs, "doc long, data binary"))
    runs = sum(family.sizes(spark))
    family.merge(spark)
    sizes = family.sizes(spark)
    assert sum(sizes) == runs and all(a > 2 * b for a, b in zip(sizes, sizes[1:]))


def test_odd_and_empty_tables(odd_rows, no_rows):
    rows = repeats.kept_report(odd_rows).collect()
    long = odd_rows.where("doc_id = 4").first().text
    assert len(rows) == 9 and not any(r.n_removed for r in rows if r.doc_id != 4)
    expected = brute_force([(4, long)], repeats.LENGTH)[4]
    assert [(r.n_bytes, r.n_removed, r.n_spans, r.kept_sha256) for r in rows if r.doc_id == 4] == [expected]
    assert repeats.kept_report(no_rows).count() == 0
