import collections
import zlib

from fleetlens.llm import sharding


def check(rows, docs, shards):
    """Every document once, gapless slots, the right sizes; gives the bytes of each shard."""
    texts = collections.Counter((d.doc_id, d.text or "") for d in docs)
    assert collections.Counter((r.doc_id, r.text_crc32, r.size) for r in rows) == collections.Counter(
        {(i, zlib.crc32(t.encode()), len(t.encode()) + 8): n for (i, t), n in texts.items()}
    )
    by_shard, sizes = collections.defaultdict(list), [0] * shards
    for r in rows:
        by_shard[r.shard].append(r.slot)
        sizes[r.shard] += r.size
        assert (r.law, r.grown_shard) == ("bytes", None)
    assert all(sorted(slots) == list(range(len(slots))) for slots in by_shard.values())
    return sizes


def test_sizes_are_nearly_equal_despite_heavy_groups(spark):
    # A third of the rows are copies of one text, and another text is common too.
    rows = [(i, "copy of one text" if i % 3 == 0 else "another" if i % 7 == 0 else f"text {i} " * (i % 40)) for i in range(20_000)]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    got = sharding.size_law_report(docs, 8).collect()
    sizes = check(got, docs.collect(), 8)
    mean = sum(sizes) / 8
    assert max(abs(s - mean) for s in sizes) < 0.02 * mean
    homes = collections.defaultdict(set)
    for r in got:
        homes[r.text_crc32].add(r.shard)
    assert sum(len(h) > 1 for h in homes.values()) <= 2


def test_odd_rows(odd_rows):
    check(sharding.size_law_report(odd_rows, 5).collect(), odd_rows.collect(), 5)


def test_other_columns_come_along(odd_rows):
    records = odd_rows.selectExpr("*", "1 as shard", "2 as slot", "3 as range", "4 as key", "5 as size", "6 as record", "7 as place")
    got = sharding.dealt_out(records, "doc_id", "n_words", 3).collect()
    assert len(got) == 9 and {(r.range, r.key, r.size, r.record, r.place) for r in got} == {(3, 4, 5, 6, 7)}
    assert collections.Counter(r.text for r in got) == collections.Counter(r.text for r in odd_rows.collect())


def test_empty_table(no_rows):
    assert sharding.size_law_report(no_rows).count() == 0
