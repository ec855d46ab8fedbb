import hashlib
import random
import re

import pytest

from edgewise.llm import conversations
from edgewise.llm.conversations import repair_conversations, repaired_messages

SCHEMA = "conv_id long, turn long, role string, text string"


def cheapest(rows):
    """Cheapest cost, first audit and repaired text, by trying all edits."""
    seen, faults = set(), []
    for role, text in rows:
        shown = text.strip(" \t\n\r\v\f")
        faults.append(2 if not shown or (role, text) in seen else int(shown[-1] not in ".!?"))
        seen.add((role, text))
    best = (4 * len(rows), "D" * len(rows), "")

    def go(at, cost, audit, out, inserts):
        nonlocal best
        initials = "".join(role[:1] for role, _ in out)
        if cost > best[0] or not re.fullmatch(r"(s?(ua)*u?)?", initials):
            return
        if at == len(rows) and re.fullmatch(r"(s?(ua)+)?", initials):
            best = min(best, (cost, audit, "\n".join(f"{role}:{text}" for role, text in out)))
        for role in ("user", "assistant") if inserts < 2 else ():
            go(at, cost + 3, audit + "I", [*out, (role, "")], inserts + 1)
        if at < len(rows):
            go(at + 1, cost + 4, audit + "D", out, 0)
            extra = 3 * (faults[at] == 1)
            if faults[at] < 2:
                go(at + 1, cost + extra, audit + "K", [*out, rows[at]], 0)
                for role in ("user", "assistant"):
                    go(at + 1, cost + extra + 3, audit + "R", [*out, (role, rows[at][1])], 0)

    go(0, 0, "", [], 0)
    return best


@pytest.fixture(scope="module")
def talks():
    """Made-up chat turns with every fault."""
    rng, roles = random.Random(4), ["system", "user", "user", "assistant", "assistant", "tool"]
    return {i: [(rng.choice(roles), rng.choice(["a.", "b!", "c", "", " ", "d?", "e. ", "f."])) for _ in range(rng.randint(1, 6))] for i in range(150)}


def test_repairs_equal_the_cheapest_of_all_edits(spark, talks):
    rows = [(i, turn, *message) for i, talk in talks.items() for turn, message in enumerate(talk)]
    table = spark.createDataFrame(rows, SCHEMA).repartition(5)
    repairs = repair_conversations(table)
    found = {r.conv_id: r for r in repairs.collect()}
    texts = {}
    for r in repaired_messages(table, repairs).orderBy("conv_id", "position").collect():
        texts.setdefault(r.conv_id, []).append(f"{r.role}:{r.text}")
    assert len(found) == len(talks)
    for i, talk in talks.items():
        cost, audit, text = cheapest(talk)
        assert (found[i].cost, found[i].audit) == (cost, audit)
        assert found[i].repaired_sha256 == hashlib.sha256(text.encode()).hexdigest()
        assert "\n".join(texts.get(i, [])) == text


def test_trail_on_disk_gives_the_same_repair(monkeypatch, talks):
    talk = [message for part in talks.values() for message in part]

    def repaired():
        steps, current = conversations._Steps(), conversations._Conversation("x")
        for turn, (role, text) in enumerate(talk):
            current.add(steps, turn, role, text, False)
        return current.row(steps)

    held = repaired()
    monkeypatch.setattr(conversations, "HELD_STEPS", 7)
    assert repaired() == held


def test_odd_rows(spark):
    # Made-up chat turns: nulls in every column, tied turns, and a conversation without messages.
    rows = [
        (None, 0, "user", "Hi."), (None, 1, "assistant", "Yes."), (1, None, None, None), (1, 3, "user", "Go."), (1, 3, "assistant", "Ok."), (1, 9, "user", "Go."),
        (2, None, "user", "A?"), (2, None, "user", "A?"),
    ]
    table = spark.createDataFrame(rows, SCHEMA).selectExpr("*", "'x' as seen", "0 as cost")
    out = {r.conv_id: r for r in repair_conversations(table, expected=spark.createDataFrame([(None,), (1,), (2,), (3,), (3,)], "conv_id long")).collect()}
    assert len(out) == 4 and (out[None].audit, out[None].cost, out[None].gaps) == ("KK", 0, 0)
    assert (out[1].gaps, out[1].blank, out[1].duplicate) == (5, 1, 1)
    assert (out[2].gaps, out[2].duplicate, out[2].audit) == (0, 1, "KDI")
    assert (out[3].audit, out[3].cost, out[3].repaired_sha256) == ("", 0, hashlib.sha256(b"").hexdigest())
    assert repair_conversations(table.limit(0)).count() == 0
