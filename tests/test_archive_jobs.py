"""Jobs over archive and ingested lines against plain-Python versions of the same rules."""

import datetime as dt
import hashlib
import hmac
import math
import os
import re
from collections import Counter, defaultdict

import pyarrow.parquet as pq
import pytest
from line_tables import lines_df
from test_brute_force import host_of, number, parse, whole
from fleetlens.plans import archive_queries, ingested_queries, jobs
from fleetlens.sources import listing, tables

UTC = dt.timezone.utc


def read(data_dir, name, folder="odd"):
    return pq.read_table(os.path.join(data_dir, folder, f"{name}.parquet")).to_pylist()


def loaded_lines(data_dir):
    """Lines of the first version of every finished file, in the order of their arrival."""
    first = {}
    for f in sorted(read(data_dir, "log_files"), key=lambda f: (f["arrival"], f["file_id"])):
        name = f["name"]
        if not (f["is_dir"] or "/" in name or name[0] in "._" or name.endswith(("data.log", "log.log"))):
            first.setdefault((f["collector"], name), f)
    files = {f["file_id"]: f for f in first.values()}
    rows = [(files[r["file_id"]], r) for r in read(data_dir, "log_lines") if r["file_id"] in files]
    return sorted(rows, key=lambda x: (x[0]["arrival"], x[0]["file_id"], x[1]["line_offset"]))


def lines_table(spark, data_dir):
    folder = os.path.join(data_dir, "odd")
    return listing.ingested_lines(tables.log_files(spark, folder), tables.log_lines(spark, folder))


def idle_of(doc):
    return number(doc["cpu"].get("idleTime")) if isinstance(doc.get("cpu"), dict) else None


def test_archive_reconciliation(spark, data_dir):
    start, end = 1756684800, 1756728000
    archived, logged = defaultdict(list), {}
    for s in read(data_dir, "snapshots"):
        if s["machineIP"] is not None and s["timestamp"] is not None and start <= s["timestamp"] < end:
            archived[s["machineIP"], s["timestamp"]].append((s["cpu"] or {}).get("idleTime"))
    ticks = {t for _, t in archived}
    for _, line in loaded_lines(data_dir):
        doc = parse(line["value"])
        if doc and isinstance(doc.get("machineIP"), str) and whole(doc.get("timestamp")) in ticks:
            logged.setdefault((doc["machineIP"], whole(doc["timestamp"])), idle_of(doc))
    expected = set()
    for key in archived.keys() | logged.keys():
        old = min((x for x in archived.get(key, []) if x is not None and math.isfinite(x)), default=None)
        new = logged.get(key)
        expected.add((*key, key in archived, key in logged, old, new, old is not None and old == new))
    got = ingested_queries.archive_reconciliation(spark, os.path.join(data_dir, "odd")).collect()
    assert len(got) == len(expected) and set(map(tuple, got)) == expected


@pytest.mark.parametrize("folder", ["odd", "sf0.01"])
def test_distinct_users_are_close(spark, data_dir, folder):
    names = defaultdict(set)
    for s in read(data_dir, "snapshots", folder):
        if s["machineIP"] is not None:
            names[s["machineIP"]] |= {u for u in (s["users"] or {}).get("logInUsers") or [] if u is not None}
    got = dict(archive_queries.approx_distinct_users(spark, os.path.join(data_dir, folder)).collect())
    assert got.keys() == {h for h, users in names.items() if users}
    assert all(abs(n - len(names[h])) <= max(1, 0.05 * len(names[h])) for h, n in got.items())


def test_stat_distribution_report(spark, workdir):
    message = '{"machineIP":"%s","cpu":{"idleTime":%s}}'
    rows = [("b", 0.5005), ("a", 10), ("a", 2), ("a", "1"), ("a", 1.0), ("b", 0.5014)]
    lines = lines_df(spark, [message % r for r in rows] + ["junk", '{"machineIP":"c"}'])
    expected = {"a": "1.000:2-2.000:1-10.000:1", "b": "0.500:1-0.501:1"}  # 0.5005 * 1000 is just under 500.5
    out = os.path.join(workdir, "report")
    for _ in range(2):  # the second run replaces the first report
        assert dict(jobs.stat_distribution_job(lines, out).collect()) == expected
        assert {r[0] for r in spark.read.text(out).collect()} == {f"{h}\t{text}" for h, text in expected.items()}


@pytest.mark.parametrize("hold", [3600, 100_000])
def test_core_hours(spark, data_dir, workdir, hold):
    reports = defaultdict(dict)
    for s in read(data_dir, "snapshots"):
        cpu = s["cpu"] or {}
        load, cores = cpu.get("combinedTime"), len(cpu.get("cores") or [])
        if s["machineIP"] is None or not 10**9 <= (s["timestamp"] or 0) <= 10**10 or load is None or not math.isfinite(load) or not cores:
            continue
        own = reports[s["machineIP"]]
        own[s["timestamp"]] = max(own.get(s["timestamp"], (-math.inf, 0)), (load * cores, cores))
    expected = defaultdict(lambda: [0.0, 0.0, 0.0])
    for host, own in reports.items():
        times = sorted(own)
        for at, following in zip(times, times[1:] + [math.inf]):
            busy, cores = own[at]
            end = min(at + hold, following)
            while at < end:
                midnight = (at // 86400 + 1) * 86400
                hours = (min(end, midnight) - at) / 3600
                sums = expected[host, dt.datetime.fromtimestamp(at, UTC).date()]
                sums[:] = sums[0] + hours, sums[1] + cores * hours, sums[2] + busy * hours
                at = midnight
    archive = tables.snapshots(spark, os.path.join(data_dir, "odd"))
    got = {(r.host, r.day): [r.covered_hours, r.offered, r.used] for r in jobs.core_hours_job(archive, workdir, hold).collect()}
    assert got.keys() == expected.keys()
    assert all(got[k] == pytest.approx(v) and 0 < v[0] <= 24 for k, v in expected.items())


def test_collector_health(spark, data_dir, workdir):
    odd = ["2025-02-30 00:00:00,000 INFO x", "2025-09-01 10:00:00,000 ERROR ", "2025-09-01 10:59:59,999 INFO host a b timed out after 5ms"]
    odd += ["2025-09-01 10:00:00,000 WARN host é timed out after 5ms", "2025-09-01 10:00:00,000 info x", " 2025-09-01 10:00:00,000 INFO x", "2025-09-01 24:00:00,000 INFO x"]
    rows = [(f["collector"], f["name"], r["value"]) for f, r in loaded_lines(data_dir)] + [("own", "log.log.x", v) for v in odd]
    expected, rest = defaultdict(lambda: [0, [], 0, 0]), Counter()
    for collector, name, value in rows:
        if not name.startswith("log.log."):
            continue
        m = re.fullmatch(r"(\d{4}-\d\d-\d\d \d\d:\d\d:\d\d),\d{3} (INFO|WARN|ERROR) (.*)", value, re.S | re.A)
        try:
            hour = dt.datetime.strptime(m[1], "%Y-%m-%d %H:%M:%S").replace(minute=0, second=0)
        except (TypeError, ValueError):
            rest[collector, name, value] += 1
            continue
        own = expected[collector, hour]
        took = re.fullmatch(r"poll round done hosts=\d{1,9} took=(\d{1,9})ms", m[3], re.A)
        own[0] += 1
        own[1] += [int(took[1])] if took else []
        own[2] += bool(re.fullmatch(r"host [^ ]+ timed out after \d{1,9}ms", m[3], re.A))
        own[3] += m[2] == "ERROR"
    lines = spark.createDataFrame(rows, "collector string, file_name string, value string")
    got = jobs.collector_health_job(lines, workdir).toPandas()
    assert {(r.collector, r.hour_start.to_pydatetime()): (r.entries, r.rounds, r.timeouts, r.errors) for r in got.itertuples()} == {
        k: (n, len(took), timeouts, errors) for k, (n, took, timeouts, errors) in expected.items()
    }
    for r in got[got["rounds"] > 0].itertuples():
        took = expected[r.collector, r.hour_start.to_pydatetime()][1]
        assert (r.avg_took_ms, r.max_took_ms) == (pytest.approx(sum(took) / len(took)), max(took))
    assert Counter(map(tuple, spark.read.parquet(f"{workdir}/quarantine").collect())) == rest


def test_shared_archive_has_lasting_pseudonyms(spark, data_dir, workdir):
    archive = tables.snapshots(spark, os.path.join(data_dir, "odd"))
    copy = jobs.share_archive_job(archive, f"{workdir}/copy", "made up")
    assert copy.schema.simpleString() == archive.schema.simpleString()
    key = hashlib.sha256(b"host\0made up").digest()
    name = lambda host: host and "host-" + hmac.new(key, host.encode(), "sha256").hexdigest()[:40]
    hidden = []

    def own(row, host, user, device, mount):
        row = row.asDict(recursive=True)
        row["machineIP"] = host(row["machineIP"])
        for disk in filter(None, (row["fileSystems"] or {}).get("fileSystems") or []):
            disk["devName"], disk["dirName"] = device(disk["devName"]), mount(disk["dirName"])
        if row["users"] and row["users"]["logInUsers"]:
            row["users"]["logInUsers"] = [user(u) for u in row["users"]["logInUsers"]]
        return repr(row)

    def number_of(seen):
        return lambda text: None if text is None else seen.setdefault(text, len(seen))

    # With each kind of name numbered in order of appearance, copy and original are the same.
    order = lambda df, host: sorted(df.collect(), key=lambda r: (host(r["machineIP"]) or "", r["timestamp"] or 0, repr(r["cpu"]), repr(r["memory"])))
    rows = zip(order(archive, name), order(copy, lambda h: h))
    ours, theirs = ([number_of({}) for _ in range(4)] for _ in range(2))
    for a, b in rows:
        assert b["machineIP"] == name(a["machineIP"])
        assert own(a, *ours) == own(b, *theirs)
        hidden.append(repr(b))
    assert not any(a["machineIP"] in text for a in archive.dropna(subset="machineIP").limit(5).collect() for text in hidden)
    before = {r[0] for r in copy.select("machineIP").collect()} - {None}
    after = {r[0] for r in jobs.share_archive_job(archive, f"{workdir}/copy", "another").select("machineIP").collect()} - {None}
    assert len(before) == len(after) and not before & after
