"""Repairs against every possible edit of short conversations, and against a shortest path for long ones."""

import hashlib
import random
import re
from itertools import groupby

from aerocast.llm import conversation_repair

BLANK = "\x20\x09\x0a\x0b\x0c\x0d"
SOUND = re.compile("(s?(ua)+)?")


def faults(turns):
    found, seen = [], set()
    for role, text in turns:
        body = text.strip(BLANK)
        found.append("blank" if not body else "duplicate" if (role, text) in seen else None if body[-1] in ".!?" else "truncated")
        seen.add((role, text))
    return found


def every_repair(turns, found, most_inserted=2):
    """All (cost, audit, repaired turns) that put up to two turns before, between and after the given ones."""
    ways = [(0, "", ())]
    new = {"u": ("user", ""), "a": ("assistant", "")}

    def insert(ways):
        last = ways
        for _ in range(most_inserted):
            last = [(c + 3, e + "I", t + (n,)) for c, e, t in last for n in new.values()]
            ways = ways + last
        return ways

    for (role, text), fault in zip(turns, found):
        ways = insert(ways)
        extra = 3 * (fault == "truncated")
        kept = [] if fault in ("blank", "duplicate") else [(0, "K", role), (3, "R", "user"), (3, "R", "assistant")]
        ways = [(c + 4, e + "D", t) for c, e, t in ways] + [(c + k + extra, e + x, t + ((r, text),)) for c, e, t in ways for k, x, r in kept]
        # What began unsoundly never becomes sound.
        ways = [w for w in ways if re.fullmatch("s?(ua)*u?", "".join(r[:1] or "-" for r, _ in w[2]))]
    return [w for w in insert(ways) if SOUND.fullmatch("".join(r[:1] or "-" for r, _ in w[2]))]


def shortest_repair(turns, found):
    """The same by a walk over the turns that keeps the best way into each state."""
    best = {"": (0, "", ())}
    after = lambda state, role: "s" if (state, role) == ("", "s") else "u" if role == "u" and state in ("", "s", "a") else "a" if (state, role) == ("u", "a") else None

    def better(into, state, way):
        if state is not None and (state not in into or way < into[state]):
            into[state] = way

    def insert():
        for _ in range(4):
            for state, (c, e, t) in list(best.items()):
                for role in ("user", "assistant"):
                    better(best, after(state, role[0]), (c + 3, e + "I", t + ((role, ""),)))

    for (role, text), fault in zip(turns, found):
        insert()
        new = {}
        for state, (c, e, t) in best.items():
            better(new, state, (c + 4, e + "D", t))
            if fault not in ("blank", "duplicate"):
                extra = 3 * (fault == "truncated")
                better(new, after(state, role[:1]), (c + extra, e + "K", t + ((role, text),)))
                for other in ("user", "assistant"):
                    better(new, after(state, other[0]), (c + 3 + extra, e + "R", t + ((other, text),)))
        best = new
    insert()
    return min(best[s] for s in ("", "a") if s in best)


def expected(conv_id, rows, repair):
    rows = sorted(rows, key=lambda r: (r[0] is not None, r[0] or 0, r[1], r[2]))
    turns = [(role, text) for _, role, text in rows]
    found = faults(turns)
    numbers = [t for t, _, _ in rows if t is not None]
    gaps = max(numbers) - min(numbers) + 1 - len(set(numbers)) if numbers else 0
    illegal = sum(a[0][:1] + b[0][:1] not in ("su", "ua", "au") for a, b in zip(turns, turns[1:]))
    cost, audit, left = repair(turns, found)
    digest = hashlib.sha256("\n".join(f"{r}:{t}" for r, t in left).encode()).hexdigest()
    return (conv_id, gaps, *map(found.count, ("blank", "duplicate", "truncated")), illegal, cost, audit, digest)


def check(spark, rows, repair, partitions):
    """``rows``: (conv_id, turn, role, text)."""
    conversations = spark.createDataFrame([(*r, "x", 1) for r in rows], "conv_id long, turn long, role string, text string, fault string, row int")
    got = conversation_repair.repair_report(conversations.repartition(partitions)).collect()
    plain = sorted(((c, t, r or " " if r is None else r, " " if x is None else x) for c, t, r, x in rows), key=lambda r: (r[0] is not None, r[0] or 0))
    want = [expected(c, [r[1:] for r in group], repair) for c, group in groupby(plain, key=lambda r: r[0])]
    assert sorted(map(tuple, got), key=str) == sorted(want, key=str)


def test_short_conversations_against_every_repair(spark):
    # Made-up turns with all kinds of faults, unknown and missing roles, missing and repeated turn numbers.
    draw = random.Random(5)
    roles = ["user", "assistant", "system", "user", "assistant", "", "tool", None]
    texts = ["Yes.", "No!", "cut", "so \n", "Why? \t", "", " \n", None, "é.", "Ended. "]
    rows = [(None if c == 0 else c, draw.choice([None, *range(5)]), draw.choice(roles), draw.choice(texts)) for c in range(120) for _ in range(draw.randint(1, 4))]
    check(spark, rows, lambda turns, found: min(every_repair(turns, found)), 5)


def test_long_conversation_parsed_by_many_tasks(spark):
    draw = random.Random(6)
    rows = [(1, t, draw.choice(["user", "assistant", "system"]), draw.choice(["Yes.", "No", ""]) + str(draw.randint(0, 900)) + draw.choice([".", ""])) for t in range(900)]
    rows += [(2, 0, "user", "a" * 2_000_000 + "."), (2, 1, "assistant", "b."), (3, 1, "system", "Only this.")]
    check(spark, rows, shortest_repair, 8)


def test_missing_conversations_and_empty_table(spark):
    none = spark.createDataFrame([], "conv_id long, turn long, role string, text string")
    ids = spark.createDataFrame([(4,), (4,), (None,)], "conv_id long")
    nothing = (0, 0, 0, 0, 0, 0, "", hashlib.sha256().hexdigest())
    assert conversation_repair.repair_report(none).collect() == []
    assert sorted(map(tuple, conversation_repair.repair_report(none, ids).collect()), key=str) == [(4, *nothing), (None, *nothing)]
