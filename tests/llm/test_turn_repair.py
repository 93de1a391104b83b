import itertools
import random
import re

from calltrail.llm.turn_repair import cheapest_repair, repair_conversations

SCHEMA = "conv_id long, turn long, role string, text string, extra string"


def repair_by_hand(rows, most_inserted=3):
    """Brute force: every edit of every row with every choice of inserted messages."""
    choices = []
    for role, fault in rows:
        extra = 3 if fault == "truncated" else 0
        kept = [] if fault in ("blank", "duplicate") else [(extra, "K", role or "?"), (3 + extra, "R", "u"), (3 + extra, "R", "a")]
        choices.append([(4, "D", ""), *kept])
    inserted = [(3 * n, "I" * n, "".join(made)) for n in range(most_inserted + 1) for made in itertools.product("ua", repeat=n)]
    best = None
    for edits in itertools.product(inserted, *itertools.chain.from_iterable((choice, inserted) for choice in choices)):
        cost, audit, roles = sum(e[0] for e in edits), "".join(e[1] for e in edits), "".join(e[2] for e in edits)
        if (best is None or (cost, audit) < best) and re.fullmatch("(s?(ua)+)?", roles):
            best = cost, audit
    return best


def test_cheapest_repair_equals_brute_force():
    draw = random.Random(4)
    for _ in range(60):
        rows = tuple((draw.choice("suauat") if draw.random() < 0.95 else "", draw.choice(["", "", "blank", "duplicate", "truncated"]))
                     for _ in range(draw.randint(0, 3)))
        assert cheapest_repair(rows) == repair_by_hand(rows, 2), rows


def test_long_conversations_keep_alternating():
    rows = tuple((role, "") for role in "ua" * 1000)
    assert cheapest_repair(rows) == (0, "K" * 2000)
    assert cheapest_repair(rows[:777] + rows[778:]) == (3, "K" * 777 + "I" + "K" * 1222)


def test_faults_and_messages(spark):
    # Made-up conversations.
    rows = [(1, 0, "system", "Be kind."), (1, 1, "user", "Hello?"), (1, 3, "assistant", "Hi."), (1, 3, "assistant", "Hi."),
            (2, None, "assistant", "Who?"), (2, 5, "user", None), (2, 7, None, "and then"), (None, 0, "user", "Lost."), (3, 1, "user", " \t")]
    table = spark.createDataFrame([(*row, "x") for row in rows], SCHEMA).repartition(4)
    found = {row.conv_id: row for row in repair_conversations(table).collect()}
    assert set(found) == {1, 2, 3, None}
    first = found[1]
    assert (first.gaps, first.blank, first.duplicate, first.truncated, first.illegal, first.cost, first.audit) == (1, 0, 1, 0, 1, 4, "KKKD")
    assert [tuple(m) for m in first.repaired] == [("system", "Be kind."), ("user", "Hello?"), ("assistant", "Hi.")]
    second = found[2]
    assert (second.gaps, second.blank, second.truncated, second.illegal) == (1, 1, 1, 1)
    assert (second.cost, second.audit) == (11, "IKDD")
    assert [tuple(m) for m in second.repaired] == [("user", ""), ("assistant", "Who?")]
    assert (found[None].audit, [tuple(m) for m in found[None].repaired]) == ("KI", [("user", "Lost."), ("assistant", "")])
    assert (found[3].audit, found[3].repaired) == ("D", [])


def test_empty_table(spark):
    assert repair_conversations(spark.createDataFrame([], SCHEMA)).collect() == []
