import random

import numpy as np
import pytest
import xxhash

from fleetlens.llm import simhash


def plain_fingerprint(text):
    words = (text or "").encode().lower().split()
    shingles = [b" ".join(words[i : i + 3]) for i in range(max(1, len(words) - 2))] if words else []
    hashes = [xxhash.xxh64_intdigest(s, 42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def smallest_reachable(values, distance=2):
    """By comparing all pairs: the least id in each fingerprint's component."""
    root = {i: i for i in values}
    changed = True
    while changed:
        changed = False
        for a in values:
            for b in values:
                if root[a] < root[b] and (values[a] ^ values[b]).bit_count() <= distance:
                    root[b], changed = root[a], True
    return root


def test_fingerprints_equal_the_definition(documents, odd_rows):
    for text in [r.text for r in documents.limit(40).collect()] + [r.text for r in odd_rows.where("doc_id != 4").collect()]:
        assert simhash.fingerprint(text) % (1 << 64) == plain_fingerprint(text)


def test_groups_equal_comparing_all_pairs(spark, monkeypatch):
    monkeypatch.setattr(simhash, "BLOCK", 16)  # so that the dense group is dealt out in blocks
    rng = random.Random(5)
    centre = rng.getrandbits(64)
    values = [centre ^ sum(1 << b for b in rng.sample(range(12), rng.randint(0, 3))) for _ in range(60)]
    chain = [rng.getrandbits(64)]
    for k in range(30):
        chain.append(chain[-1] ^ (3 << 2 * k))
    values += chain + [rng.getrandbits(64) for _ in range(80)] + [0, 0, 1, 7]
    rng.shuffle(values)
    by_id = dict(enumerate(values))
    signed = [(i, v - (1 << 64) * (v >> 63)) for i, v in by_id.items()]
    grouped = simhash.groups_of(spark.createDataFrame(signed, "doc_id long, fp long"))
    component = {r.fp: r.component_id for r in grouped.collect()}
    assert {i: component[v] for i, v in signed} == smallest_reachable(by_id)


@pytest.mark.parametrize("total", [10, 10**6, 10**9, 10**11])
def test_planned_thresholds_satisfy_the_pigeonhole_principle(total):
    rng = np.random.default_rng(1)
    sample = [int(x) for x in rng.integers(-(1 << 63), (1 << 63) - 1, 200)]
    parts = simhash.plan_parts(sample, total)
    for _ in range(300):
        flipped = sum(1 << int(b) for b in rng.choice(64, 2, replace=False))
        assert any((flipped & mask % (1 << 64)).bit_count() <= most for mask, most in parts)


def test_one_document_of_each_group_stays(spark, odd_rows, no_rows):
    kept = simhash.deduplicated(odd_rows)
    assert kept.columns == odd_rows.columns
    # 1 to 3 have no words and form one group; 5 is repeated, and 6 differs from it only in case.
    assert sorted(r.doc_id or -1 for r in kept.collect()) == [-1, 1, 4, 5, 8]
    assert simhash.deduplicated(no_rows).count() == 0
    assert simhash.near_duplicates(no_rows).count() == 0
    assert simhash.near_duplicates(odd_rows).where("fingerprint = '0000000000000000' and component_id = 1").count() == 3
