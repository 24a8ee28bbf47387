"""Path lookups on a small nested document (made up for the tests)."""

from line_tables import lines_df
from fleetlens.operators import messages as M

DOC = '{"level2":"level2","arr":[{"level4":"inner most"},{"level42":"inner most 2"}],"n":null,"x":1.5}'

CASES = [
    (1, "level2", "level2", "ok"),
    (2, "arr[1].level42", "inner most 2", "ok"),
    (3, "arr[0]", '{"level4":"inner most"}', "ok"),
    (4, "nope", None, "missing"),
    (5, "LEVEL2", None, "missing"),
    (6, "arr[0].level42", None, "missing"),
    (7, "nope.x", None, "invalid"),
    (8, "level2.x", None, "invalid"),
    (9, "arr.level4", None, "invalid"),
    (10, "level2[0]", None, "invalid"),
    (11, "arr[2]", None, "invalid"),
    (12, "n", None, "ok"),
    (13, "n.y", None, "invalid"),
    (14, "  level2 ", "level2", "ok"),
    (15, "x", "1.5", "ok"),
]


def _paths(spark):
    rows = [(pid, path, "string") for pid, path, _, _ in CASES] + [(99, "arr[x]", "double"), (98, "a..b", "double")]
    return spark.createDataFrame(rows, "path_id bigint, path string, value_type string")


def test_select_paths(spark):
    got = {r["path_id"]: r["value"] for r in M.select_paths(lines_df(spark, [DOC]), _paths(spark)).collect()}
    assert 99 not in got and 98 not in got
    for pid, _, value, _ in CASES:
        assert got[pid] == value, pid


def test_check_paths(spark):
    got = {r["path_id"]: r["status"] for r in M.check_paths(lines_df(spark, [DOC]), _paths(spark)).collect()}
    for pid, _, _, status in CASES:
        assert got[pid] == status, pid


def test_path_status_counts(spark):
    lines = lines_df(spark, [DOC, DOC, "not json"])
    got = {(r["path_id"], r["status"]): r["n"] for r in M.path_status_counts(lines, _paths(spark)).collect()}
    assert got[(1, "ok")] == 2 and got[(4, "missing")] == 2 and got[(99, "malformed")] == 2
