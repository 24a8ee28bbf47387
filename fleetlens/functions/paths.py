"""Dotted lookup paths such as ``cpu.cores[1].idleTime``.

A path is trimmed of surrounding white space and split on ``.``.  Each step is
a key (case-sensitive, not trimmed) or ``key[i]`` with ``i`` a non-negative
decimal integer and nothing after the ``]``.  Empty steps, missing ``]``,
non-integer or negative indexes and text after ``]`` make a path malformed;
such paths are rejected up front with :class:`ValueError` instead of failing
per row.  Paths are query parameters, so they are parsed on the Spark driver
and turned into literal variant paths that Catalyst can fold.
"""

from __future__ import annotations

import re

Step = tuple[str, "int | None"]
Path = tuple[Step, ...]

_INDEXED = re.compile(r"^(?P<key>[^\[\]]+)\[(?P<index>[0-9]+)\]$")
_SURROUNDING_WS = " \t\n\r\f\v"


def parse_path(text: str) -> Path:
    """Parse a dotted path into steps; raise ValueError when it is malformed."""
    if text is None:
        raise ValueError("path is null")
    steps = []
    for part in text.strip(_SURROUNDING_WS).split("."):
        if part == "":
            raise ValueError(f"empty step in path {text!r}")
        if "[" in part:
            m = _INDEXED.match(part)
            if m is None:
                raise ValueError(f"bad index step {part!r} in path {text!r}")
            steps.append((m.group("key"), int(m.group("index"))))
        else:
            steps.append((part, None))
    return tuple(steps)


def is_well_formed(text: str) -> bool:
    """True when :func:`parse_path` accepts the path."""
    try:
        parse_path(text)
    except ValueError:
        return False
    return True


def has_index(text: str) -> bool:
    """True for paths that index into arrays (they contain ``[``)."""
    return "[" in (text or "")


def _quote_key(key: str) -> str:
    if key and "'" not in key:
        return "['" + key + "']"
    if key and '"' not in key:
        return '["' + key + '"]'
    raise ValueError(f"key {key!r} cannot be addressed by a variant path")


def variant_path(path: Path) -> str:
    """Spark variant path literal (``$['cpu']['cores'][1]``) for parsed steps."""
    out = ["$"]
    for key, index in path:
        out.append(_quote_key(key))
        if index is not None:
            out.append(f"[{index}]")
    return "".join(out)


def addressable(path: Path) -> list[tuple[str, "str | None"]]:
    """The path as variant paths, each followed by a key that no variant path can name
    (it holds both kinds of quotes), or by None at the end."""
    parts, run = [], []
    for key, index in path:
        if "'" in key and '"' in key:
            parts.append((variant_path(tuple(run)), key))
            run = []
            if index is not None:
                parts.append((f"$[{index}]", None))
        else:
            run.append((key, index))
    return parts + [(variant_path(tuple(run)), None)] if run or not parts else parts


def has_variant_path(path: Path) -> bool:
    """True when one variant path can name every step."""
    return all(key is None for _, key in addressable(path))


def parent_of(path: Path) -> tuple[Path, "Step | None"]:
    """Split off the last step: (steps before it, last step)."""
    if not path:
        return path, None
    return path[:-1], path[-1]
