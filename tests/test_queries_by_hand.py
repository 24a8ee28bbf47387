"""Queries over ingested lines and the archive against plain-Python versions of their rules, on tables with odd rows."""

import datetime as dt
import math
import os
import re
import statistics
from collections import Counter, defaultdict

import pyarrow.parquet as pq
import pytest
from test_brute_force import host_of, number, parse, whole
from fleetlens.plans import archive_queries, ingested_queries, jobs
from fleetlens.sources import tables
from fleetlens.sources.listing import ingested_lines

EPOCH = dt.date(1970, 1, 1)


def day_of(ts):
    return EPOCH + dt.timedelta(days=ts // 86400)


def inner(doc, *keys):
    for key in keys:
        doc = doc.get(key) if isinstance(doc, dict) else None
    return doc


@pytest.fixture(scope="module")
def odd(data_dir):
    return os.path.join(data_dir, "odd")


@pytest.fixture(scope="module")
def lines(odd):
    """All lines with what can be read from them."""
    files = {f["file_id"]: f for f in pq.read_table(os.path.join(odd, "log_files.parquet")).to_pylist()}
    loaded = {}
    for f in sorted(files.values(), key=lambda f: (f["arrival"], f["file_id"])):
        name = f["name"]
        if not (f["is_dir"] or "/" in name or name[0] in "._" or name.endswith(("data.log", "log.log"))):
            loaded.setdefault((f["collector"], name), f["file_id"])
    rows = []
    for row in pq.read_table(os.path.join(odd, "log_lines.parquet")).to_pylist():
        doc = parse(row["value"])
        file = files[row["file_id"]]
        date = re.search(r"\d{4}-\d{2}-\d{2}", file["name"])
        ts = whole(doc.get("timestamp")) if doc else None
        rows.append(
            row
            | {
                "doc": doc,
                "host": host_of(doc) if doc else None,
                "ts": ts,
                "usual": ts is not None and 1e9 <= ts <= 1e10,
                "x": number(inner(doc, "cpu", "idleTime")),
                "y": number(inner(doc, "memory", "usedPercent")),
                "busy": number(inner(doc, "cpu", "combinedTime")),
                "file": file,
                "file_date": date and dt.date.fromisoformat(date[0]),
                "loaded": row["file_id"] in loaded.values(),
            }
        )
    return rows


@pytest.fixture(scope="module")
def sent(lines):
    """Messages of loaded files that name a host."""
    return [r for r in lines if r["loaded"] and r["host"] is not None]


@pytest.fixture(scope="module")
def timed(sent):
    return [r for r in sent if r["usual"]]


def by(rows, *names):
    groups = defaultdict(list)
    for r in rows:
        groups[tuple(r[n] for n in names)].append(r)
    return groups


def result(df):
    """Rows as tuples, whatever their order."""
    return Counter(tuple(tuple(v) if isinstance(v, list) else v for v in r) for r in df.collect())


def close(got, expected):
    """Equal rows but for rounding in floating-point columns."""
    order = lambda rows: sorted(rows, key=lambda r: str([v for v in r if not isinstance(v, float)]))
    got, expected = order(tuple(r) for r in got.collect()), order(expected)
    assert len(got) == len(expected)
    for a, b in zip(got, expected):
        near = tuple(pytest.approx(v, rel=1e-9, abs=1e-12) if isinstance(v, float) else v for v in b)
        assert a == near


def test_counts_by_hour_day_and_tick(spark, odd, sent, timed):
    hours = Counter((r["ts"] // 3600 * 3600, r["host"]) for r in timed)
    got = ingested_queries.hourly_host_counts(spark, odd).selectExpr("unix_timestamp(window_start)", "host", "n")
    assert result(got) == Counter((*k, n) for k, n in hours.items())

    per_day = Counter((day_of(r["ts"]), r["host"]) for r in timed)
    totals = Counter(day_of(r["ts"]) for r in timed)
    expected = [(*k, 2, n) for k, n in per_day.items()] + [(d, None, 1, n) for d, n in totals.items()]
    assert result(ingested_queries.count_rollup(spark, odd)) == Counter([*expected, (None, None, 0, len(timed))])

    ticks = by([r for r in sent if r["ts"] is not None], "ts")
    hosts = {t: sorted({r["host"] for r in rows}, key=str.encode) for (t,), rows in ticks.items()}
    expected = Counter((t, len(rows), len(hosts[t]), len(rows) - len(hosts[t])) for (t,), rows in ticks.items())
    assert result(ingested_queries.distinct_hosts_per_tick(spark, odd)) == expected
    assert result(ingested_queries.tick_hosts(spark, odd)) == Counter((t, tuple(h), len(h)) for t, h in hosts.items())

    days = defaultdict(list)
    for ts, n in Counter(r["ts"] for r in timed).items():
        days[day_of(ts)].append(n)
    expected = Counter((d, len(n), sum(c == 7 for c in n), sum(c < 7 for c in n), sum(c > 7 for c in n)) for d, n in days.items())
    assert result(ingested_queries.tick_completeness_by_day(spark, odd)) == expected

    got = ingested_queries.approx_distinct_hosts(spark, odd).collect()
    assert {r["day"]: r["messages"] for r in got} == dict(totals)
    for r in got:
        assert r["hosts_est"] == pytest.approx(sum(d == r["day"] for d, _ in per_day), rel=0.05)


def test_metric_statistics(spark, odd, sent, timed):
    measured = by([r for r in sent if r["x"] is not None], "host")
    values = {h: sorted(r["x"] for r in rows) for (h,), rows in measured.items()}
    spread = {h: statistics.stdev(v) if len(v) > 1 else None for h, v in values.items()}
    expected = [(h, len(v), v[0], v[-1], statistics.fmean(v), spread[h]) for h, v in values.items()]
    close(ingested_queries.host_metric_summary(spark, odd), expected)

    rank = lambda v, p: v[math.ceil(p * len(v)) - 1]
    expected = Counter((h, len(v), *(rank(v, p) for p in (0.5, 0.95, 0.99))) for h, v in values.items())
    assert result(ingested_queries.metric_percentiles(spark, odd)) == expected
    assert {r["host"]: r["q50"] for r in ingested_queries.approx_metric_quantiles(spark, odd).collect()} == {
        h: rank(v, 0.5) for h, v in values.items()
    }

    bucket = lambda x: math.floor(x * 1000 + 0.5) / 1000
    expected = Counter((r["file_date"], r["host"], bucket(r["x"])) for rows in measured.values() for r in rows)
    assert result(ingested_queries.metric_histogram_by_day(spark, odd)) == Counter((*k, n) for k, n in expected.items())

    expected = []
    for (h,), rows in measured.items():
        rows = [r for r in rows if r["ts"] is not None]
        x = [r["x"] for r in rows]
        deviation = statistics.stdev(x) if len(x) > 1 else 0
        for r in rows:
            score = (r["x"] - statistics.fmean(x)) / deviation if deviation else 0
            if abs(score) > 1.5:
                expected.append((r["file_id"], r["line_offset"], h, r["ts"], r["x"], score))
    assert expected
    close(ingested_queries.metric_zscore_outliers(spark, odd, z=1.5), expected)

    expected = []
    for (h,), rows in by([r for r in sent if r["x"] is not None and r["y"] is not None], "host").items():
        x, y = [r["x"] for r in rows], [r["y"] for r in rows]
        varied = len(rows) > 1 and len(set(x)) > 1 and len(set(y)) > 1
        expected.append((h, len(rows), statistics.correlation(x, y) if varied else None))
    close(ingested_queries.metric_correlation(spark, odd), expected)

    means = defaultdict(list)
    busy = [r | {"day": day_of(r["ts"])} for r in timed if r["busy"] is not None]
    for (day, host), rows in by(busy, "day", "host").items():
        means[day].append((-statistics.fmean(r["busy"] for r in rows), host.encode(), host, len(rows)))
    expected = [(d, k + 1, h, -m, n) for d, v in means.items() for k, (m, _, h, n) in enumerate(sorted(v)[:5])]
    close(ingested_queries.top_busy_hosts(spark, odd), expected)


def test_timelines(spark, odd, sent, timed):
    gaps, sessions = [], []
    for (host,), rows in by(timed, "host").items():
        counts = Counter(r["ts"] for r in rows)
        for ts in sorted(counts):
            if sessions and sessions[-1][0] == host and ts - sessions[-1][2] <= 3600:
                _, start, _, ticks, n = sessions.pop()
                sessions.append((host, start, ts, ticks + 1, n + counts[ts]))
            else:
                if sessions and sessions[-1][0] == host:
                    gaps.append((host, sessions[-1][2], ts, ts - sessions[-1][2]))
                sessions.append((host, ts, ts, 1, counts[ts]))
    assert result(ingested_queries.reporting_gaps(spark, odd)) == Counter(gaps)
    assert result(ingested_queries.host_sessions(spark, odd)) == Counter(sessions)

    expected = Counter()
    for (host, ts), rows in by([r for r in sent if r["ts"] is not None], "host", "ts").items():
        first = min((r["file"]["arrival"], r["file_id"], r["line_offset"]) for r in rows)
        expected[(host, ts, len(rows), len({r["value"] for r in rows}), *first[1:])] += 1
    assert result(ingested_queries.dedupe_messages(spark, odd)) == expected


@pytest.mark.parametrize("expected_hosts", [7, 3])
def test_missing_hosts(spark, odd, timed, workdir, expected_hosts):
    at = defaultdict(set)
    for r in timed:
        at[(r["file"]["collector"], r["ts"])].add(r["host"])
    rounds = {ts for (_, ts), hosts in at.items() if 2 * len(hosts) > expected_hosts}
    expected = Counter()
    for (host,), rows in by(timed, "host").items():
        seen = {r["ts"] for r in rows}
        due = {t for t in rounds if t >= min(seen)}
        if due and 2 * len(due & seen) >= len(due):
            expected.update((host, t, max(s for s in seen if s < t)) for t in due - seen)
    given = ingested_lines(tables.log_files(spark, odd), tables.log_lines(spark, odd))
    got = jobs.find_missing_hosts_job(given, f"{workdir}/missing", expected_hosts)
    assert result(got) == expected
    written = [tuple(r[0].split("\t")) for r in spark.read.text(f"{workdir}/missing").collect()]
    assert Counter(written) == Counter(tuple(map(str, r)) for r in expected.elements())


def test_archive(spark, odd):
    archive = pq.read_table(os.path.join(odd, "snapshots.parquet")).to_pylist()
    keyed = [r for r in archive if r["machineIP"] is not None and r["timestamp"] is not None]
    newest = {}
    for (host,), rows in by(keyed, "machineIP").items():
        newest[host] = [r for r in rows if r["timestamp"] == max(q["timestamp"] for q in rows)]
    got = archive_queries.latest_snapshot_per_host(spark, odd).collect()
    assert len(got) == len(newest)
    for r in got:
        cores = lambda q: inner(q, "cpu", "cores")
        state = lambda q: (inner(q, "cpu", "idleTime"), inner(q, "memory", "usedPercent"), len(cores(q)) if cores(q) is not None else None, inner(q, "memory", "ram"))
        assert r["timestamp"] == newest[r["host"]][0]["timestamp"]
        assert tuple(r)[2:] in [state(q) for q in newest[r["host"]]]

    users = defaultdict(set)
    for r in keyed:
        for name in inner(r, "users", "logInUsers") or []:
            if name is not None:
                users[(r["machineIP"], day_of(r["timestamp"]))].add(name)
    expected = Counter((*k, tuple(sorted(v, key=str.encode)), len(v)) for k, v in users.items())
    assert result(archive_queries.logged_in_users(spark, odd)) == expected

    latest = {}
    for (host,), rows in by([r for r in keyed if inner(r, "fileSystems", "fileSystems")], "machineIP").items():
        latest[host] = [r for r in rows if r["timestamp"] == max(q["timestamp"] for q in rows)]
    usage = archive_queries.disk_usage_latest(spark, odd).collect()
    possible, mounts = set(), set()
    for host, rows in latest.items():
        for row in rows:
            seen = set()
            for m in row["fileSystems"]["fileSystems"]:
                if m and m["dirName"] is not None and m["dirName"] not in seen:
                    seen.add(m["dirName"])
                    possible.add((host, row["timestamp"], m["dirName"], m["devName"], m["typeName"], m["totalMB"], m["usedMB"], m["usedPercentage"]))
        if len(rows) == 1:
            mounts |= {(host, name) for name in seen}
    assert {tuple(r) for r in usage} <= possible and mounts <= {(r["host"], r["dir_name"]) for r in usage}
    full = {(r["host"], r["dir_name"], r["used_mb"], r["total_mb"], r["used_fraction"]) for r in usage if (r["total_mb"] or 0) > 0 and (r["used_fraction"] or 0) >= 0.9}
    assert {tuple(r) for r in archive_queries.disk_full_alerts(spark, odd).collect()} == full

    found = defaultdict(list)
    for r in keyed:
        for m in inner(r, "fileSystems", "fileSystems") or []:
            if m and m["dirName"] is not None and (m["totalMB"] or 0) > 0 and m["usedMB"] is not None:
                found[(r["machineIP"], m["dirName"])].append((r["timestamp"], m["usedMB"]))
    growth = archive_queries.mount_growth(spark, odd).collect()
    assert {(r["host"], r["dir_name"]) for r in growth} == set(found)
    for r in growth:
        seen = found[(r["host"], r["dir_name"])]
        assert (r["first_ts"], r["first_used_mb"]) in seen and r["first_ts"] == min(seen)[0]
        assert (r["last_ts"], r["last_used_mb"]) in seen and r["last_ts"] == max(seen)[0]
        assert r["growth_mb"] == r["last_used_mb"] - r["first_used_mb"]
        days = (r["last_ts"] - r["first_ts"]) / 86400
        assert r["mb_per_day"] == (pytest.approx(r["growth_mb"] / days) if days else None)


def test_metric_shift_between_days(spark, workdir):
    """Two hosts: one keeps its distribution, one moves by three quarters of its messages."""
    moves = {"2025-09-01": {"a": [0.1, 0.2], "b": [0.1, 0.1, 0.1, 0.9]}, "2025-09-02": {"a": [0.2, 0.1, 0.2, 0.1], "b": [0.9]}}
    os.makedirs(f"{workdir}/logs/one")
    for day, hosts in moves.items():
        with open(f"{workdir}/logs/one/data.log.{day}", "w") as file:
            file.write("not a message\n")
            for host, values in hosts.items():
                file.writelines(f'{{"machineIP":"{host}","cpu":{{"idleTime":{x}}}}}\n' for x in values)
    days = [dt.date.fromisoformat(d) for d in reversed(moves)]
    got = jobs.metric_shift_job(spark, [f"{workdir}/logs/one"], f"{workdir}/shift", days=days)
    first, second = sorted(days)
    assert result(got) == Counter([("a", first, second, 2, 4, 0.0), ("b", first, second, 4, 1, 0.75)])
    assert "b\t2025-09-01\t2025-09-02\t4\t1\t0.75" in [r[0] for r in spark.read.text(f"{workdir}/shift").collect()]
