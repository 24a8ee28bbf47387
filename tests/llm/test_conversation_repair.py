import hashlib
import itertools
import random

from fleetlens.llm import conversation_repair

#: Made up for the tests: the rows of each conversation as (turn, role, text).
MADE_UP = {
    1: [(0, "system", "Be kind."), (1, "user", "Hello?"), (2, "assistant", "Hi.")],
    2: [(0, "assistant", "Hi."), (3, "user", "cut of"), (4, "user", " \t"), (4, "user", "Well?")],
    3: [(0, "user", "Same."), (1, "assistant", "Yes!"), (2, "user", "Same."), (None, "user", "First")],
    4: [(1, None, None), (2, "tool", "x = 1"), (2, "tool", "x = 1")],
    5: [(0, "system", "Alone.")],
    None: [(7, "user", "Who?"), (8, "user", "Me.")],
}


def rows_of(conversation):
    """Sorted rows with their fault."""
    rows, seen, out = [(t, r or " ", " " if x is None else x) for t, r, x in conversation], set(), []
    for turn, role, text in sorted(rows, key=lambda r: (r[0] is not None, r[0] or 0, r[1:])):
        body = text.strip(" \t\n\x0b\x0c\r")
        fault = "blank" if not body else "duplicate" if (role, text) in seen else "truncated" if body[-1] not in ".!?" else None
        seen.add((role, text))
        out.append((turn, role, text, fault))
    return out


def proper(roles):
    letters = "".join(r[:1] or " " for r in roles)
    letters = letters[1:] if letters[:1] == "s" else letters
    return letters == "ua" * (len(letters) // 2) and bool(letters or not roles)


def best_by_trial(rows):
    """Try every way to treat every row, and every insertion, from the cheapest total on."""
    options = []
    for _, role, text, fault in rows:
        ways = [("D", 3, None)]
        if fault not in ("blank", "duplicate"):
            more = fault == "truncated"
            ways += [("K", more, (role, text)), ("R", 2 + more, ("user", text)), ("R", 2 + more, ("assistant", text))]
        options.append(ways)
    found = []
    for ways in itertools.product(*options):
        for inserted in itertools.product(range(3), repeat=len(ways) + 1):
            for roles in itertools.product(("user", "assistant"), repeat=sum(inserted)):
                new, edits, out = iter(roles), "", []
                for i, count in enumerate(inserted):
                    out += [(next(new), "") for _ in range(count)]
                    edits += "I" * count
                    if i < len(ways):
                        edits += ways[i][0]
                        out += [ways[i][2]] if ways[i][2] else []
                if proper([r for r, _ in out]):
                    found.append((sum(w[1] for w in ways) + 2 * len(roles), edits, "\n".join(f"{r}:{t}" for r, t in out)))
    return min(found)


def expected(conversation):
    rows = rows_of(conversation)
    turns = {t for t, *_ in rows if t is not None}
    faults = [f for *_, f in rows]
    letters = [r[1][:1] for r in rows]
    cost, audit, text = best_by_trial(rows)
    return (
        max(turns) - min(turns) + 1 - len(turns) if turns else 0,
        *(faults.count(f) for f in ("blank", "duplicate", "truncated")),
        sum(a + b not in ("su", "ua", "au") for a, b in zip(letters, letters[1:])),
        cost,
        audit,
        hashlib.sha256(text.encode()).hexdigest(),
    )


def report(spark, conversations):
    rows = [(c, t, r, x, "own") for c, rows in conversations.items() for t, r, x in rows]
    table = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string, digest string").repartition(5)
    ids = spark.createDataFrame([(c,) for c in [*conversations, 99, 99]], "conv_id long")
    return {r[0]: tuple(r)[1:] for r in conversation_repair.repair_report(table, ids).collect()}


def test_repairs_equal_the_best_of_all_edits(spark):
    rng = random.Random(3)
    more = {
        i: [(rng.choice([None, 0, 1, 2, 5]), rng.choice(["system", "user", "assistant", "tool", ""]), rng.choice(["A.", "b", "", "C?"])) for _ in range(rng.randint(1, 3))]
        for i in range(100, 180)
    }
    got = report(spark, MADE_UP | more)
    assert got.pop(99) == (0, 0, 0, 0, 0, 0, "", hashlib.sha256().hexdigest())
    assert got == {c: expected(rows) for c, rows in (MADE_UP | more).items()}


def test_first_of_adjacent_copies_is_kept(spark):
    said = [(0, "user", "Hello?"), (0, "user", "Hello?"), (1, "assistant", "Hi."), (1, "assistant", "Hi."), (1, "assistant", "Hi.")]
    got = report(spark, {c: said for c in range(20)})
    assert {got[c][:7] for c in range(20)} == {(0, 0, 3, 0, 3, 9, "KDKDD")}


def test_long_conversations_and_texts(spark):
    long = [(i, "user", f"Question {i}?") for i in range(3001)] + [(4000, "assistant", "word " * 400_000 + ".")]
    got = report(spark, {1: long})[1]
    assert got[:6] == (999, 0, 0, 0, 3000, 3000)
    assert len(got[6]) == 3002 and got[6].count("R") == 1500 and got[6].count("K") == 1502


def test_blocks_equal_single_rows():
    tables, rng = conversation_repair.Tables(), random.Random(5)
    for length in range(40):
        kinds = bytes(rng.randrange(conversation_repair.KINDS) for _ in range(length))
        costs = tables.end
        for kind in kinds:
            ways = [conversation_repair.edits_of_row(s, kind) for s in range(4)]
            costs = conversation_repair.with_insertions([min(c + costs[to] for _, c, to in way) for way in ways])
        assert tables.repair(kinds)[0] == costs[0]


def test_empty_table(spark):
    empty = spark.createDataFrame([], "conv_id long, turn long, role string, text string")
    assert conversation_repair.repair_report(empty, empty).count() == 0
