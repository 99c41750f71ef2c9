"""Repairs the structure of conversations with the fewest, cheapest edits.

A sound conversation is one optional system turn, then pairs of a user and an assistant turn.
A generalised LR parser reads the turns of a conversation and follows all ways to mend it at
once: a turn can be kept, deleted or given another role, and empty turns can be inserted
before it. Its stack is a graph. Whatever lies below a stack top decides nothing any more, so
equal tops merge, and the cheapest way stays, of equally cheap ones that with the least
audit. The links from top to top then tell which edits led to the end.

Turns are put in order by a range sort and shrink to one letter each before they come
together, so a conversation of any length takes no more room than its audit. Texts are only
ever streamed.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from functools import cache

import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, functions as F

from salesmart.session import stored

WHITE_SPACE = " \t\n\x0b\x0c\r"
ROLES = {"u": "user", "a": "assistant"}
#: For each stack top, the turns that may follow and the top they lead to: nothing yet, a system turn, an open user turn, pairs.
SHIFTS = {"": {"s": "s", "u": "u"}, "s": {"u": "u"}, "u": {"a": "pairs"}, "pairs": {"u": "u"}}
ENDS = ("", "pairs")
INSERT, REROLE, DELETE, TRUNCATED = 3, 3, 4, 3
#: A plan's letters as edits: u and a insert a turn, U and A change a role, K keeps, D deletes.
AUDIT = str.maketrans("uaUA", "IIRR")
LETTERS_AT_ONCE = 4096

Tops = tuple[tuple[str, int, int], ...]


def _inserted(top: str) -> Iterator[tuple[str, str]]:
    """Up to two inserted turns and the top they lead to; more would only add whole pairs."""
    added = ""
    for _ in range(3):
        yield added, top
        role = "a" if top == "u" else "u"
        added, top = added + role, SHIFTS[top][role]


@cache
def advance(tops: Tops, turn: str) -> tuple[Tops, int, dict[str, tuple[str, str]]]:
    """Stack tops after one more turn, what all of them cost more, and for each the top before it and its edits.

    ``tops`` have a cost above the least and a rank among the audits so far. All audits end with
    an edit of the same turn, so none begins another, and their ranks decide for good. Costs
    differ by a few edits at most, so there are few different ``tops`` and each is worked out once.
    """
    best: dict[str, tuple[tuple, str, str]] = {}
    for top, cost, rank in tops:
        for added, at in _inserted(top):
            edits = [("D", at, DELETE)]
            if turn != "x":
                extra = TRUNCATED if turn.isupper() else 0
                if turn.lower() in SHIFTS[at]:
                    edits.append(("K", SHIFTS[at][turn.lower()], extra))
                edits += [(r.upper(), then, REROLE + extra) for r, then in SHIFTS[at].items() if r in ROLES]
            for edit, then, price in edits:
                key = cost + INSERT * len(added) + price, rank, (added + edit).translate(AUDIT)
                if then not in best or key < best[then][0]:
                    best[then] = key, top, added + edit
    least = min(key[0] for key, _, _ in best.values())
    order = sorted({key[1:] for key, _, _ in best.values()})
    after = tuple(sorted((top, key[0] - least, order.index(key[1:])) for top, (key, _, _) in best.items()))
    return after, least, {top: (before, edits) for top, (_, before, edits) in best.items()}


def plan_edits(turns: str) -> tuple[int, str]:
    """The least cost to mend a conversation, and its edits.

    A letter of ``turns`` stands for a turn: the role's initial (o for others), in upper case
    if the text is truncated, or x if the turn must go.
    """
    tops: Tops = (("", 0, 0),)
    total, links = 0, []
    for turn in turns:
        tops, least, moves = advance(tops, turn)
        total += least
        links.append(moves)
    ends = [((cost + INSERT * len(added), rank, added.translate(AUDIT)), top, added)
            for top, cost, rank in tops for added, at in _inserted(top) if at in ENDS]
    (cost, _, _), top, added = min(ends)
    edits = [added]
    for moves in reversed(links):
        top, made = moves[top]
        edits.append(made)
    return total + cost, "".join(reversed(edits))


def _pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Joins the letters of successive turns of a conversation; turns come in order."""
    for batch in batches:
        ids = batch["conv_id"].to_pylist()
        cuts = [i for i in range(1, len(ids)) if ids[i] != ids[i - 1] or i % LETTERS_AT_ONCE == 0]
        starts, ends = [0, *cuts] if ids else [], [*cuts, len(ids)]
        letters = {c: batch[c].to_pylist() for c in ("letter", "initial")}
        first = batch.take(pa.array(starts, pa.int64())).select(["conv_id", "turn", "row"])
        joined = [pa.array(["".join(letters[c][a:b]) for a, b in zip(starts, ends)], pa.string()) for c in letters]
        yield pa.RecordBatch.from_arrays([*first.columns, *joined], ["conv_id", "turn", "row", "letters", "initials"])


def _planned(letters: pd.Series, initials: pd.Series) -> pd.DataFrame:
    plans = letters.map(plan_edits)
    wrong = initials.map(lambda s: sum(a + b not in ("su", "ua", "au") for a, b in zip(s, s[1:])))
    return pd.DataFrame({"cost": plans.str[0].astype("int64"), "plan": plans.str[1], "illegal": wrong.astype("int64")})


def _apply(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Mends turns by their conversation's plan, which comes before them."""
    conversation, plan, at, place = None, "", 0, 0

    def inserted() -> Iterator[tuple]:
        nonlocal at, place
        while at < len(plan) and plan[at] in ROLES:
            yield conversation, place, ROLES[plan[at]], ""
            at, place = at + 1, place + 1

    for batch in batches:
        out: list[tuple] = []
        columns = (batch[c].to_pylist() for c in ("conv_id", "plan", "role", "text"))
        for conv_id, new_plan, role, text in zip(*columns):
            if new_plan is not None:
                conversation, plan, at, place = conv_id, new_plan, 0, 0
                continue
            out += inserted()
            edit, at = plan[at], at + 1
            if edit != "D":
                out.append((conversation, place, role if edit == "K" else ROLES[edit.lower()], text))
                place += 1
            if not plan[at : at + 3].strip("ua"):  # no edit of a turn is left
                out += inserted()
        if out:
            yield pa.RecordBatch.from_arrays([pa.array(x) for x in zip(*out)], ["conv_id", "place", "role", "text"])


def repair_conversations(turns: DataFrame, conv_ids: DataFrame | None = None) -> tuple[DataFrame, DataFrame]:
    """What is wrong with each conversation, and its mended turns.

    ``turns`` has ``conv_id``, ``turn``, ``role`` and ``text``; turns are taken by number, NULL
    first, then as they come. NULL roles and texts count as one space. A turn's first
    fault counts: it is ``blank``, a ``duplicate`` of an earlier role and text, or ``truncated``
    if it doesn't end with a mark that ends a sentence. The first two must be deleted.

    The first table has a row per conversation: ``gaps`` in the numbers of its turns, how many
    have each fault, ``illegal`` neighbours, and the least ``cost`` with its ``audit``, one letter
    per edit (Keep, Rerole, Delete, Insert). Ids of ``conv_ids`` without turns get zeros and an
    empty audit. The second has ``conv_id``, ``place`` from 0, ``role`` and ``text``; the turns of a
    conversation lie in order in one partition.
    """
    kind = dict(turns.dtypes)["conv_id"]
    texts = turns.select("conv_id", F.col("turn").cast("bigint").alias("turn"), *(F.coalesce(c, F.lit(" ")).alias(c) for c in ("role", "text")))
    texts = stored(texts.withColumn("row", F.monotonically_increasing_id()), "turns")
    place = F.struct(F.col("turn").isNotNull(), "turn", "row")
    first = texts.groupBy("conv_id", "role", F.sha2("text", 256)).agg(F.min(place)["row"].alias("row")).select("row", F.lit(True).alias("first"))
    trimmed = texts.select("conv_id", "turn", "row", F.left("role", F.lit(1)).alias("initial"), F.right(F.rtrim("text", F.lit(WHITE_SPACE)), F.lit(1)).alias("last"))
    marked = trimmed.join(first, "row", "left").withColumn(
        "fault", F.expr("CASE WHEN last = '' THEN 'blank' WHEN first IS NULL THEN 'duplicate' WHEN last NOT IN ('.', '!', '?') THEN 'truncated' END")
    )
    marked = stored(marked.selectExpr(
        "conv_id", "turn", "row", "fault", "if(initial = '', '-', initial) AS initial",
        "CASE WHEN fault IN ('blank', 'duplicate') THEN 'x' WHEN fault IS NULL THEN if(initial IN ('s', 'u', 'a'), initial, 'o')"
        " ELSE if(initial IN ('s', 'u', 'a'), upper(initial), 'O') END AS letter",
    ), "marked-turns")
    order = ("conv_id", "turn", "row")
    packed = marked.repartitionByRange(*order).sortWithinPartitions(*order).mapInArrow(
        _pack, f"conv_id {kind}, turn bigint, row bigint, letters string, initials string"
    )
    joined = packed.groupBy("conv_id").agg(F.sort_array(F.collect_list(F.struct("turn", "row", "letters", "initials"))).alias("parts"))
    planned = F.pandas_udf(_planned, "struct<cost bigint, plan string, illegal bigint>")
    plans = joined.select("conv_id", planned(F.array_join("parts.letters", ""), F.array_join("parts.initials", "")).alias("found"))
    counts = marked.groupBy("conv_id").agg(
        F.coalesce(F.max("turn") - F.min("turn") + 1 - F.count_distinct("turn"), F.lit(0)).alias("gaps"),
        *(F.count_if(F.col("fault") == fault).alias(fault) for fault in ("blank", "duplicate", "truncated")),
    )
    repairs = stored(counts.join(plans.select("conv_id", "found.*"), "conv_id"), "repairs")
    dealt = texts.withColumn("plan", F.lit(None).cast("string")).unionByName(repairs.select("conv_id", "plan"), allowMissingColumns=True)
    mended = dealt.repartition("conv_id").sortWithinPartitions("conv_id", F.col("plan").isNull(), "turn", "row").mapInArrow(
        _apply, f"conv_id {kind}, place bigint, role string, text string"
    )
    if conv_ids is not None:
        repairs = conv_ids.select("conv_id").distinct().join(repairs, "conv_id", "left")
    longs = ("gaps", "blank", "duplicate", "truncated", "illegal", "cost")
    audit = F.translate(F.coalesce("plan", F.lit("")), "uaUA", "IIRR").alias("audit")
    return repairs.select("conv_id", *(F.coalesce(c, F.lit(0)).cast("bigint").alias(c) for c in longs), audit), mended


def conversation_digests(mended: DataFrame) -> DataFrame:
    """The SHA-256 of each conversation's ``role:text`` lines, read in the order that ``repair_conversations`` gives."""

    def digests(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        current, digest = None, None
        for batch in batches:
            done = []
            for conv_id, place, role, text in zip(*(batch[c].to_pylist() for c in ("conv_id", "place", "role", "text"))):
                if place == 0:
                    done += [(current, digest.hexdigest())] if digest else []
                    current, digest = conv_id, hashlib.sha256()
                digest.update(f"{chr(10) if place else ''}{role}:{text}".encode())
            if done:
                yield pa.RecordBatch.from_arrays([pa.array(x) for x in zip(*done)], ["conv_id", "sha256"])
        if digest:
            yield pa.RecordBatch.from_arrays([pa.array([current]), pa.array([digest.hexdigest()])], ["conv_id", "sha256"])

    return mended.mapInArrow(digests, f"conv_id {dict(mended.dtypes)['conv_id']}, sha256 string")
