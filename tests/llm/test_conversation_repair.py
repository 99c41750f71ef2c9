"""Repaired conversations cost as little as any set of edits, found by trying them all."""

import hashlib
import random
import re
from itertools import product

from pyspark.sql import functions as F

from salesmart.llm.conversation_repair import AUDIT, conversation_digests, plan_edits, repair_conversations

SOUND = re.compile(r"(s?(ua)+)?")
SCHEMA = "conv_id bigint, turn bigint, role string, text string"


def cheapest(turns):
    """The least (cost, audit) over all edits with up to two inserted turns in a row."""
    inserts = ["", "u", "a", "ua", "au"]
    best = None
    options = []
    for turn in turns:
        extra = 3 if turn.isupper() else 0
        edits = [(4, "D", "")]
        if turn != "x":
            edits += [(extra, "K", turn.lower()), (3 + extra, "R", "u"), (3 + extra, "R", "a")]
        options.append([(3 * len(i) + c, "I" * len(i) + e, i + r) for i in inserts for c, e, r in edits])
    for chosen in product(*options, [(3 * len(i), "I" * len(i), i) for i in inserts]):
        if SOUND.fullmatch("".join(r for _, _, r in chosen)):
            found = sum(c for c, _, _ in chosen), "".join(e for _, e, _ in chosen)
            best = min(best or found, found)
    return best


def test_plans_equal_the_best_of_all_edits():
    rng = random.Random(5)
    cases = ["", *("".join(x) for x in product("suaxUAo", repeat=2)), *("".join(rng.choices("suaSUAxo", k=3)) for _ in range(60))]
    for turns in cases:
        cost, plan = plan_edits(turns)
        assert (cost, plan.translate(AUDIT)) == cheapest(turns), turns


def test_long_conversations_keep_their_order(spark):
    # Made-up chat turns; the answer to every third question is missing.
    rows = [(1, i, "user" if i % 2 == 0 else "assistant", f"Turn {i}.") for i in range(30_000) if i % 6 != 1]
    repairs, mended = repair_conversations(spark.createDataFrame(rows, SCHEMA).repartition(7))
    found = repairs.first()
    assert (found["gaps"], found["cost"], found["audit"]) == (5000, 15_000, "KIKKKK" * 5000)
    texts = []
    for i in range(30_000):
        role = "user" if i % 2 == 0 else "assistant"
        texts.append(f"{role}:" + ("" if i % 6 == 1 else f"Turn {i}."))
    assert conversation_digests(mended).first()["sha256"] == hashlib.sha256("\n".join(texts).encode()).hexdigest()


def test_faults_nulls_repeats_and_clashing_columns(spark):
    # Made-up chat turns.
    rows = [
        (1, None, "system", "Be brief."), (1, 0, "user", "Hi."), (1, 0, "user", "Hi."), (1, 3, "assistant", "Hello"),
        (2, 0, None, None), (2, None, "tool", "x."), (3, 4, "", "Text!"),
    ]
    turns = spark.createDataFrame(rows, SCHEMA).select("*", *(F.lit("mine").alias(c) for c in ("row", "plan", "letter")))
    ids = spark.createDataFrame([(1,), (2,), (3,), (9,)], "conv_id bigint")
    repairs, mended = repair_conversations(turns, ids)
    found = {r["conv_id"]: tuple(r)[1:] for r in repairs.collect()}
    assert found[1] == (2, 0, 1, 1, 1, 7, "KKDK")
    assert found[2] == (0, 1, 0, 0, 1, 8, "DD")
    assert found[9] == (0, 0, 0, 0, 0, 0, "")
    kept = [(r["role"], r["text"]) for r in mended.where("conv_id = 1").orderBy("place").collect()]
    assert kept == [("system", "Be brief."), ("user", "Hi."), ("assistant", "Hello")]


def test_no_conversations(spark):
    repairs, mended = repair_conversations(spark.createDataFrame([], SCHEMA))
    assert repairs.count() == mended.count() == conversation_digests(mended).count() == 0
