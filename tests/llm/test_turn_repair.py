"""Conversation repair against a search over whole edit strings. All turns here are made up for the tests."""

from __future__ import annotations

import hashlib
import random

from clubledger.llm import turn_repair as tr

SCHEMA = "conv_id long, turn long, role string, text string"


def cheapest(turns):
    """The least (cost, edits) and the roles they give, keeping the best string for every state."""
    follow = {"": "u", "s": "u", "u": "a", "a": "u"}

    def add(found, state, option):
        found[state] = min(found.get(state, option), option)

    def with_inserted(found):
        for _ in range(2):
            for state, (cost, edits, roles) in list(found.items()):
                add(found, follow[state], (cost + 2, edits + "I", roles + follow[state]))
        return found

    front = with_inserted({"": (0, "", "")})
    for role, fault in turns:
        found = {}
        for state, (cost, edits, roles) in front.items():
            add(found, state, (cost + 3, edits + "D", roles))
            if fault not in ("blank", "duplicate"):
                late = fault == "truncated"
                add(found, follow[state], (cost + 2 + late, edits + "R", roles + follow[state]))
                if role == follow[state] or (role, state) == ("s", ""):
                    add(found, role, (cost + late, edits + "K", roles + role))
        front = with_inserted(found)
    return min(front[state] for state in ("", "a") if state in front)


def test_edits_are_the_cheapest_and_first_in_order_however_a_conversation_is_cut():
    rng = random.Random(8)
    for _ in range(1500):
        codes = "".join(rng.choice("sS1uU2aA3?X4") for _ in range(rng.randint(1, 12)))
        cuts = sorted(rng.sample(range(1, len(codes)), min(rng.randint(0, 3), len(codes) - 1)))
        parts = [codes[a:b] for a, b in zip([0, *cuts], [*cuts, len(codes)])]
        path = tr.crossings([tr.summed_up(part) for part in parts])
        edits = [edit for part, a, b in zip(parts, path, path[1:]) for edit in tr.solve(part, a, b)]
        assert "".join(edits) + tr.ENDINGS[path[-1]][1] == cheapest([tr.read_code(c) for c in codes])[1]


def test_a_long_conversation_is_repaired_across_tasks(spark):
    rng = random.Random(3)
    turns = [(1, i, rng.choice(["user", "assistant", "assistant", "system"]), f"Line {i}.") for i in range(3000)]
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")  # so few rows would share one task
    try:
        edits = tr.repair_turns(spark.createDataFrame(turns, SCHEMA)).orderBy("place", "part").collect()
    finally:
        spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "true")
    assert "".join(r["edit"] for r in edits) == cheapest([(t[2][0], None) for t in turns])[1]
    kept = [r["role"][0] for r in edits if r["edit"] != "D"]
    assert "".join(kept).lstrip("s") == "ua" * (len(kept) // 2)
    assert len({r["place"] >> 33 for r in edits}) > 1


def test_a_report_of_hand_made_faults(spark):
    turns = [(1, 0, "user", "Hello?"), (1, 1, "assistant", "Hello."), (1, 1, "assistant", "Hello."), (1, 4, "user", " \t"),
             (1, 5, "user", "And then"), (2, None, None, None), (3, 7, "assistant", "Alone!")]
    conversations = spark.createDataFrame([(i,) for i in (1, 2, 3, 4, None)], "conv_id long")
    found = {r[0]: tuple(r)[1:] for r in tr.repair_report(spark.createDataFrame(turns, SCHEMA), conversations).collect()}
    digest = lambda text: hashlib.sha256(text.encode()).hexdigest()
    assert found[1] == (2, 1, 1, 1, 2, 9, "KKDDD", digest("user:Hello?\nassistant:Hello."))
    assert found[2] == (0, 1, 0, 0, 0, 3, "D", digest(""))
    assert found[3] == (0, 0, 0, 0, 0, 2, "IK", digest("user:\nassistant:Alone!"))
    assert found[4] == found[None] == (0, 0, 0, 0, 0, 0, "", digest(""))


def test_empty_tables_and_other_columns(spark):
    turns = spark.createDataFrame([(None, None, None, None, 1, 2), (5, 1, "user", "x", 1, 2)], SCHEMA + ", place int, edit int")
    assert sorted(r["edit"] for r in tr.repair_turns(turns).collect()) == ["D", "D"]
    assert tr.repair_turns(turns.limit(0)).count() == 0
