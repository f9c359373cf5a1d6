"""Faults and cheapest repairs of conversations.  All turns here are made up for the tests."""

import heapq
import random
import re

from kettlebell.llm import conversation_repair, queries

MESSAGES = "conv_id long, turn long, role string, text string"


def every_repair_by_cost(turns):
    """The first repair in order of cost and audit, among all sequences of edits."""
    waiting = [(0, "", 0, "")]
    while waiting:
        cost, audit, at, roles = heapq.heappop(waiting)
        if at == len(turns) and re.fullmatch("(s?(ua)+)?", roles):
            return cost, audit
        if not re.fullmatch("(s?(ua)*u?)?", roles):
            continue
        more = [(3, "I", 0, r) for r in "ua"] if len(roles) < len(turns) + 3 else []
        if at < len(turns):
            turn = turns[at]
            more.append((4, "D", 1, ""))
            if turn != "x":
                more += [(3 * turn.isupper(), "K", 1, turn.lower())] + [(3 + 3 * turn.isupper(), "R", 1, r) for r in "ua"]
        for price, letter, used, role in more:
            heapq.heappush(waiting, (cost + price, audit + letter, at + used, roles + role))


def test_cheapest_edits_equal_an_exhaustive_search():
    chosen = random.Random(5)
    for _ in range(400):
        turns = "".join(chosen.choice("suaoSUAOxuaua") for _ in range(chosen.randrange(7)))
        assert conversation_repair.cheapest_edits(turns) == every_repair_by_cost(turns), turns


def test_a_very_long_conversation_is_repaired():
    cost, audit = conversation_repair.cheapest_edits("uau" * 5000)
    assert (cost, set(audit)) == (3 * 5000, {"I", "K"})


def test_faults_are_counted_and_repaired(spark):
    rows = [
        (1, 0, "user", "Hi."), (1, 1, "assistant", "Hello."),
        (2, 0, "system", "Be brief."), (2, 1, "user", "Why?"), (2, 1, "user", "Why?"), (2, 4, "assistant", "Because"),
        (3, 0, "assistant", None), (3, None, None, "No role."), (3, 9, "user", " \t"),
        (4, None, "assistant", "Alone!"),
    ]
    table = spark.createDataFrame(rows, MESSAGES)
    plans = conversation_repair.plan_repairs(table)
    got = {r.conv_id: tuple(r)[1:] for r in plans.collect()}
    # gaps, blank, duplicate, truncated, illegal, cost, audit
    assert got == {
        1: (0, 0, 0, 0, 0, 0, "KK"),
        2: (2, 0, 1, 1, 1, 7, "KKDK"),
        3: (8, 2, 0, 0, 1, 12, "DDD"),
        4: (0, 0, 0, 0, 0, 3, "IK"),
    }
    turns = {}
    for r in conversation_repair.repaired_turns(table, plans).collect():
        turns.setdefault(r.conv_id, []).append((r.step, r.edit, r.role, r.text))
    assert turns == {
        1: [(0, "K", "user", "Hi."), (1, "K", "assistant", "Hello.")],
        2: [(0, "K", "system", "Be brief."), (1, "K", "user", "Why?"), (2, "K", "assistant", "Because")],
        4: [(0, "I", "user", ""), (1, "K", "assistant", "Alone!")],
    }


def test_empty_table_and_digest_of_an_empty_repair(spark):
    assert queries.repair_digests(spark.createDataFrame([], MESSAGES)).count() == 0
    (row,) = queries.repair_digests(spark.createDataFrame([(None, 0, "user", "")], MESSAGES)).collect()
    assert (row.conv_id, row.audit) == (None, "D")
    assert row.repaired_sha256 == "e3b0c44298fc1c149afbf4c8996fb92427ae41e4649b934ca495991b7852b855"
