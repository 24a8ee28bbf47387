"""Web archives with a two-level capture index.

Pages are written as WARC files, one gzip member per record.  Of pages with equal
payloads only one is stored; the others are revisits that refer to it.

The index lists captures by URL with the host reversed (``com,example)/path``), so
that a site's pages stand together.  It is sorted over all tasks and written as
shards: compressed blocks of captures, followed by a sparse directory with the first
capture of each block.  A lookup searches the list of shards, one directory and one
block by bisection, and then reads only the record's range of its file.

Files are written through Arrow's file systems, under names that no other attempt of
a task uses; what a lost attempt leaves behind is in no index.

A null page has an empty payload.  Pages may share a URL or lack one, and repeated
rows are stored and found once each.
"""

from __future__ import annotations

import base64
import bisect
import gzip
import hashlib
import json
import re
import uuid
import zlib
from collections.abc import Iterator
from datetime import datetime, timezone
from functools import lru_cache

import pandas as pd
from pyarrow.fs import FileSystem
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fleetlens.llm.storage import for_python, saved

#: Payloads below this size are always stored.
MIN_REVISIT_BYTES = 1000
BLOCK_CAPTURES = 2000
REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"

CAPTURE = "key string, page_id long, file string, offset long, length long"
SHARD = "key string, page_id long, file string, directory long, length long"


def reversed_host_key(url: Column) -> Column:
    """``http://www.a.org:80/x?y`` as ``org,a,www:80)/x?y``; text that is no such URL stays as it is."""
    parts = lambda k: F.regexp_extract(url, r"^[A-Za-z][A-Za-z0-9+.-]*://([^/?#:]*)(:[0-9]*)?(.*)$", k)
    host = F.array_join(F.reverse(F.split(F.lower(parts(1)), r"\.")), ",")
    key = F.when(parts(1) != "", F.concat(host, parts(2), F.lit(")"), parts(3))).otherwise(url)
    return F.regexp_replace(F.coalesce(key, F.lit("")), r"\s", "%20")


def record(page_id: int, url: str | None, payload: bytes, refers_to: int | None, date: str) -> bytes:
    """One page as an uncompressed WARC record; a revisit keeps the HTTP header only."""
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n".encode()
    block = http if refers_to is not None else http + payload
    fields = {
        "WARC-Type": "response" if refers_to is None else "revisit",
        "WARC-Record-ID": f"<urn:page:{page_id}>",
        "WARC-Date": date,
        "WARC-Target-URI": re.sub(r"\s", "%20", url or ""),
        "WARC-Payload-Digest": "sha1:" + base64.b32encode(hashlib.sha1(payload).digest()).decode(),
    }
    if refers_to is not None:
        fields |= {"WARC-Refers-To": f"<urn:page:{refers_to}>", "WARC-Profile": REVISIT_PROFILE}
    fields |= {"Content-Type": "application/http; msgtype=response", "Content-Length": str(len(block))}
    head = "WARC/1.1\r\n" + "".join(f"{k}: {v}\r\n" for k, v in fields.items()) + "\r\n"
    return head.encode() + block + b"\r\n\r\n"


def parsed(data: bytes) -> tuple[dict[str, str], dict[str, str], bytes]:
    """WARC fields, HTTP fields and payload of an uncompressed record."""
    fields = lambda head: dict(line.split(": ", 1) for line in head.decode().split("\r\n")[1:])
    head, _, rest = data.partition(b"\r\n\r\n")
    warc = fields(head)
    http, _, payload = rest[: int(warc["Content-Length"])].partition(b"\r\n\r\n")
    return warc, fields(http), payload


def with_originals(pages: DataFrame) -> DataFrame:
    """``pages`` (page_id, url, html) with ``refers_to``: the largest page_id with the same payload, if that is another page."""
    payload = F.coalesce("html", F.lit("")).cast("binary")
    digests = pages.select("page_id", F.sha1(payload).alias("digest"), F.octet_length(payload).alias("size"))
    large = saved(digests.where(F.col("size") >= MIN_REVISIT_BYTES).drop("size"), "digests")
    originals = large.groupBy("digest").agg(F.max("page_id").alias("original"), F.count("*").alias("n")).where("n > 1")
    revisits = large.join(originals, "digest").where("page_id != original")
    refers = revisits.groupBy("page_id").agg(F.max("original").alias("refers_to"))
    return pages.select("page_id", "url", "html").join(refers, "page_id", "left")


def write_archive(pages: DataFrame, folder: str, date: str | None = None) -> DataFrame:
    """Write ``pages`` and their index into ``folder`` and return the list of index shards."""
    date = date or datetime.now(timezone.utc).strftime("%Y-%m-%dT%H:%M:%SZ")

    def write(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        out = None
        for batch in batches:
            if out is None:
                files, path = FileSystem.from_uri(folder)
                files.create_dir(path, recursive=True)
                name = f"{path}/{uuid.uuid4().hex}.warc.gz"
                out = files.open_output_stream(name, compression=None)
                offset = 0
            rows = []
            for page_id, url, html, refers_to, key in batch.itertuples(index=False):
                refers_to = None if pd.isna(refers_to) else int(refers_to)
                number = -1 if pd.isna(page_id) else int(page_id)
                member = gzip.compress(record(number, url, (html or "").encode("utf-8", "replace"), refers_to, date), 3, mtime=0)
                out.write(member)
                rows.append((key, number, name, offset, len(member)))
                offset += len(member)
            yield pd.DataFrame(rows, columns=["key", "page_id", "file", "offset", "length"])
        if out is not None:
            out.close()

    def index(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        out, directory, waiting = None, [], []

        def write_block(rows: list[tuple]) -> int:
            data = gzip.compress("".join(json.dumps(r) + "\n" for r in rows).encode(), 6, mtime=0)
            directory.append((*rows[0][:2], out.tell(), len(data)))
            out.write(data)

        for batch in batches:
            if out is None:
                files, path = FileSystem.from_uri(folder)
                name = f"{path}/{uuid.uuid4().hex}.index"
                out = files.open_output_stream(name, compression=None)
            waiting += batch.itertuples(index=False, name=None)
            while len(waiting) >= BLOCK_CAPTURES:
                write_block(waiting[:BLOCK_CAPTURES])
                waiting = waiting[BLOCK_CAPTURES:]
        if waiting:
            write_block(waiting)
        if directory:
            start, data = out.tell(), gzip.compress(json.dumps(directory).encode(), 6, mtime=0)
            out.write(data)
            yield pd.DataFrame([(*directory[0][:2], name, start, len(data))], columns=["key", "page_id", "file", "directory", "length"])
        if out is not None:
            out.close()

    keyed = with_originals(for_python(pages)).select("page_id", "url", "html", "refers_to", reversed_host_key(F.col("url")).alias("key"))
    captures = saved(keyed.mapInPandas(write, CAPTURE), "captures")
    order = ["key", "page_id"]
    placed = captures.repartitionByRange(*order).sortWithinPartitions(*order)
    return saved(placed.mapInPandas(index, SHARD), "shards")


class Archive:
    """Finds and reads captures by the shards of an index, given as (key, page_id, file, directory, length)."""

    def __init__(self, shards: list[tuple]):
        self.shards = sorted(((key.encode(), page_id), *rest) for key, page_id, *rest in shards)
        self.files, _ = FileSystem.from_uri(shards[0][2]) if shards else (None, "")
        self.opened = lru_cache(4)(self.files.open_input_file) if shards else None
        self.directory = lru_cache(4)(lambda *place: self._sorted(json.loads(self.data(*place))))
        self.block = lru_cache(4)(lambda *place: self._sorted(map(json.loads, self.data(*place).splitlines())))

    def data(self, file: str, offset: int, length: int) -> bytes:
        return zlib.decompress(self.opened(file).read_at(length, offset), 31)

    @staticmethod
    def _sorted(rows) -> list[tuple]:
        return [((key.encode(), page_id), *rest) for key, page_id, *rest in rows]

    @staticmethod
    def _last_before(rows: list[tuple], wanted: tuple) -> tuple | None:
        """The last row that doesn't come after ``wanted``."""
        at = bisect.bisect_right(rows, wanted, key=lambda r: r[0])
        return rows[at - 1] if at else None

    def find(self, key: str, page_id: int) -> bytes | None:
        """The record of a capture, or None if there is none."""
        wanted = key.encode(), page_id
        shard = self._last_before(self.shards, wanted)
        block = shard and self._last_before(self.directory(*shard[1:]), wanted)
        capture = block and self._last_before(self.block(shard[1], *block[1:]), wanted)
        return self.data(*capture[1:]) if capture and capture[0] == wanted else None


def read_captures(shards: DataFrame, wanted: DataFrame) -> DataFrame:
    """The captures of the pages ``wanted`` (page_id, url), read back from an archive.

    Returns page_id, payload_bytes, payload_digest (hex SHA-1), record_type, refers_to and the payload (null
    for revisits).  There is one shard for each task that wrote the index, so their list is small."""
    listed = [tuple(r) for r in shards.collect()]

    def read(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        archive = Archive(listed)
        for batch in batches:
            rows = []
            for key, page_id in batch.itertuples(index=False):
                found = archive.find(key, page_id)
                if found is None:
                    continue
                warc, http, payload = parsed(found)
                revisit = warc["WARC-Type"] == "revisit"
                digest = base64.b32decode(warc["WARC-Payload-Digest"].removeprefix("sha1:"))
                if not revisit and hashlib.sha1(payload).digest() != digest:
                    raise ValueError(f"the payload of page {page_id} doesn't match its digest")
                number = lambda name: int(warc[name].strip("<>").rpartition(":")[2]) if name in warc else None
                rows.append(
                    (
                        None if page_id < 0 else page_id,
                        int(http["Content-Length"]),
                        digest.hex(),
                        warc["WARC-Type"],
                        number("WARC-Refers-To"),
                        None if revisit else payload,
                    )
                )
            columns = ["page_id", "payload_bytes", "payload_digest", "record_type", "refers_to", "payload"]
            yield pd.DataFrame(rows, columns=columns).astype({"page_id": "Int64", "refers_to": "Int64"})

    keys = wanted.select(reversed_host_key(F.col("url")).alias("key"), F.coalesce("page_id", F.lit(-1)).alias("page_id"))
    # The keys are small, but what they lead to isn't: a stated number of parts keeps them from being put together.
    parts = int(wanted.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    placed = keys.repartitionByRange(parts, "key", "page_id").sortWithinPartitions("key", "page_id")
    columns = "page_id long, payload_bytes long, payload_digest string, record_type string, refers_to long, payload binary"
    return placed.mapInPandas(read, columns)
