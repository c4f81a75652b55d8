"""Conversation repair against a search through all sequences of edits."""

from __future__ import annotations

import hashlib
import heapq
import random
import re

from recordfuse.llm.turn_repair import plan_repairs, repair_report, repaired_turns

GOOD = re.compile("(s?(ua)+)?")


def faults(rows):
    seen, found = set(), []
    for role, text in rows:
        visible = text.strip(" \t\n\v\f\r")
        found.append("blank" if not visible else "duplicate" if (role, text) in seen else "" if visible[-1] in ".!?" else "truncated")
        seen.add((role, text))
    return found


def search(rows):
    """Cost, edits and turns of the cheapest repair, from trying edits in the order of their cost."""
    found, waiting = faults(rows), [(0, "", 0, ())]
    best = None
    while waiting:
        cost, edits, at, made = heapq.heappop(waiting)
        if best and cost > best[0]:
            return best
        initials = "".join(role[:1] or "-" for role, _ in made)
        if at == len(rows) and GOOD.fullmatch(initials):
            best = min(best or (cost, edits, made), (cost, edits, made))
        if not re.fullmatch("s?(ua)*u?", initials):
            continue
        if len(edits) < 2 * len(rows) + 3:
            for role in ("user", "assistant"):
                heapq.heappush(waiting, (cost + 5, edits + "I", at, (*made, (role, ""))))
        if at < len(rows):
            role, text = rows[at]
            heapq.heappush(waiting, (cost + 2, edits + "D", at + 1, made))
            if found[at] not in ("blank", "duplicate"):
                extra = 5 * (found[at] == "truncated")
                heapq.heappush(waiting, (cost + extra, edits + "K", at + 1, (*made, (role, text))))
                for other in ("user", "assistant"):
                    heapq.heappush(waiting, (cost + extra + 1, edits + "R", at + 1, (*made, (other, text))))


def expected(rows):
    """The report of one conversation from its (turn, role, text)."""
    rows = [(t, r or " " if r is None else r, " " if x is None else x) for t, r, x in rows]
    rows.sort(key=lambda r: (r[0] is not None, r[0] or 0, r[1].encode(), r[2].encode()))
    plain = [r[1:] for r in rows]
    found, turns = faults(plain), {t for t, *_ in rows if t is not None}
    cost, edits, made = search(plain)
    illegal = sum((a[0][:1] + b[0][:1]) not in ("su", "ua", "au") for a, b in zip(plain, plain[1:], strict=False))
    digest = hashlib.sha256("\n".join(f"{r}:{t}" for r, t in made).encode()).hexdigest()
    gaps = max(turns) - min(turns) + 1 - len(turns) if turns else 0
    return (gaps, *(found.count(f) for f in ("blank", "duplicate", "truncated")), illegal, cost, edits, digest)


def made_up_conversations(n):
    rng = random.Random(8)
    roles, texts = ["user", "assistant", "user", "assistant", "system", "tool", "", None], ["Yes.", "No!", "Why? ", "cut off", " \n", "", None, "Good. ", "A.", "B.", "C?"]
    return {c: [(rng.choice([None, *range(6)]), rng.choice(roles), rng.choice(texts)) for _ in range(rng.randint(1, 6))] for c in range(n)}


def test_repairs_are_the_cheapest(spark):
    talks = made_up_conversations(400)
    talks[None] = [(0, "user", "No id."), (1, "assistant", "Right.")]
    rows = spark.createDataFrame([(c, *r, 1) for c, talk in talks.items() for r in talk], "conv_id long, turn long, role string, text string, place int")
    every = spark.createDataFrame([(c,) for c in [*talks, 9999]], "conv_id long").repartition(3)
    got = {r[0]: tuple(r)[1:] for r in repair_report(rows.repartition(5), every).collect()}
    assert got.pop(9999) == (0, 0, 0, 0, 0, 0, "", hashlib.sha256(b"").hexdigest())
    assert got == {c: expected(talk) for c, talk in talks.items()}


def test_long_conversation_and_empty_table(spark):
    long = spark.range(30_000).selectExpr("1L conv_id", "id turn", "if(id % 2 = 0, 'user', 'assistant') role", "concat('Turn ', id, '.') text")
    repairs = plan_repairs(long)
    assert [(r.cost, r.audit) for r in repairs.collect()] == [(0, "K" * 30_000)]
    assert repaired_turns(long, repairs).where("role = 'user'").count() == 15_000
    assert plan_repairs(long.where("false")).collect() == [] and repair_report(long, long.where("false")).collect() == []
