"""Log files, reports, the incremental ingest and stream-maintained tables,
on small folders the tests write (contents made up for the tests)."""

import bz2
import datetime as dt
import gzip
import os
import time
import zlib

import pytest
from fleetlens.plans import jobs


def msg(ts, host, idle=0.5):
    return '{"timestamp":%d,"machineIP":"%s","cpu":{"idleTime":%s}}' % (ts, host, idle)


def write(path, lines, codec=None, age_days=0):
    os.makedirs(os.path.dirname(path), exist_ok=True)
    data = "".join(line + "\n" for line in lines).encode()
    data = {None: data, "gz": None, "bz2": None, "deflate": None}[codec] if codec is None else {
        "gz": gzip.compress, "bz2": bz2.compress, "deflate": zlib.compress
    }[codec](data)
    with open(path, "wb") as fh:
        fh.write(data)
    if age_days:
        stamp = time.time() - age_days * 86400
        os.utime(path, (stamp, stamp))


def make_folder(root):
    col = os.path.join(root, "col-a")
    write(f"{col}/data.log.2024-01-01", [msg(1, "10.0.0.1"), msg(1, "10.0.0.2")])
    write(f"{col}/data.log.2024-01-02.gz", [msg(2, "10.0.0.1")], "gz")
    write(f"{col}/data.log.2024-01-03.bz2", [msg(3, "10.0.0.1"), "junk"], "bz2")
    write(f"{col}/data.log.2024-01-04.deflate", [msg(4, "10.0.0.2")], "deflate")
    write(f"{col}/log.log.2024-01-01", ["plain text"])
    write(f"{col}/other.log", [msg(5, "10.0.0.3")])
    write(f"{col}/a.log", [msg(6, "10.0.0.3")])
    write(f"{col}/data.log", [msg(7, "live")])
    write(f"{col}/log.log", ["live text"])
    write(f"{col}/metadata.log", ["k=v"])
    write(f"{col}/syslog.log", ["x"])
    write(f"{col}/sub/data.log.2024-01-05", [msg(8, "nested")])
    write(f"{col}/.data.log.swp", [msg(9, "hidden")])
    return col


def test_jobs(spark, workdir):
    col = make_folder(workdir)
    counts = jobs.count_messages_job(spark, [col], os.path.join(workdir, "c"), [dt.date(2024, 1, 1), dt.date(2024, 1, 2)])
    assert sorted((r["host"], r["n"]) for r in counts.collect()) == [("10.0.0.1", 2), ("10.0.0.2", 1)]
    strict_ok = os.path.join(workdir, "ok")
    write(f"{strict_ok}/data.log.2024-01-01", [msg(5, "a"), msg(3, "a"), msg(3, "b"), msg(4, "a")])
    report = jobs.find_missing_messages_job(spark, strict_ok, os.path.join(workdir, "m"), expected=2)
    assert [r["n"] for r in report.collect()] == [1, 1]
    with open(next(p for p in (os.path.join(workdir, "m", f) for f in os.listdir(os.path.join(workdir, "m"))) if p.endswith(".txt"))) as fh:
        assert fh.read().splitlines() == ["Thu Jan 01 00:00:04 UTC 1970\t1", "Thu Jan 01 00:00:05 UTC 1970\t1"]
    with pytest.raises(Exception):
        jobs.find_missing_messages_job(spark, col, os.path.join(workdir, "m2"))


def write_small_files(root, count):
    for i in range(count):
        write(f"{root}/src/col-a/data-{i}.log.2024-01-01.gz", [msg(1, "a")], "gz")


def table_files(folder):
    return [name for _, _, names in os.walk(folder) for name in names if name.endswith(".parquet")]
