"""Copies of the archive for outsiders, with pseudonyms for machines, users and storage."""

from __future__ import annotations

import hashlib

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Bytes of a pseudonym's digest, enough that no two texts share one.
DIGEST_BYTES = 20


def pseudonym(text: Column, kind: str, secret: str) -> Column:
    """A lasting pseudonym of ``text``: its HMAC-SHA-256 under a key made from ``secret`` and ``kind``.

    Without the secret, nobody can work out which text it stands for by trying likely ones."""
    key = hashlib.sha256(f"{kind}\0{secret}".encode("utf-8", "surrogatepass")).digest().ljust(64, b"\0")
    pad = lambda byte: F.lit(bytearray(k ^ byte for k in key))
    inner = F.unhex(F.sha2(F.concat(pad(0x36), text.cast("binary")), 256))
    digest = F.sha2(F.concat(pad(0x5C), inner), 256)
    return F.concat(F.lit(f"{kind}-"), F.left(digest, F.lit(2 * DIGEST_BYTES)))


def pseudonymous(archive: DataFrame, secret: str) -> DataFrame:
    """``archive`` with pseudonyms for hosts, logged-in users, devices and mount points; everything else as it is.

    Equal texts of one kind get the same pseudonym, in every run with the same ``secret``.  Nulls stay null."""
    mount = lambda m: m.withField("devName", pseudonym(m["devName"], "device", secret)).withField(
        "dirName", pseudonym(m["dirName"], "mount", secret)
    )
    users = F.transform("users.logInUsers", lambda u: pseudonym(u, "user", secret))
    return archive.withColumns({
        "machineIP": pseudonym(F.col("machineIP"), "host", secret),
        "fileSystems": F.col("fileSystems").withField("fileSystems", F.transform("fileSystems.fileSystems", mount)),
        "users": F.col("users").withField("logInUsers", users),
    })
