"""Finds benchmark items in documents, with up to a tenth of their characters changed.

An item with an error budget of k is cut into k + 1 pieces, so at least one piece is
unharmed wherever the item occurs. An automaton finds all pieces of many items in one
pass over a text. Each hit names a place for the whole item, which is then verified with
Myers' bit-parallel edit distance. Items are read in blocks of fixed size. Each block is held
against all documents on its own and without a shuffle, so memory doesn't grow with the
number of items.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator
from dataclasses import dataclass
from functools import cache, cached_property
from itertools import batched

import ahocorasick
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession, functions as F

from salesmart.session import stored

ERROR_RATE = 0.1
#: Items whose pieces are sent to all tasks together.
BLOCK_ITEMS = 20_000
MATCHES = "array<struct<item_id:bigint,distance:int,passage:string>>"


def fold(text: str | None) -> str:
    """Lower-case words between single spaces."""
    return " ".join((text or "").lower().split())


@cache
def _places(pattern: str) -> dict[str, int]:
    """For each character, a number with the bits of its places in ``pattern``."""
    masks: dict[str, int] = defaultdict(int)
    for i, c in enumerate(pattern):
        masks[c] |= 1 << i
    return dict(masks)


def edit_distance_within(pattern: str, text: str, most: int) -> tuple[int, int] | None:
    """The smallest edit distance between ``pattern`` and any part of ``text``, and where that part ends.

    Of equal distances the first end counts. None if all are above ``most``. ``pattern`` must not be empty.
    """
    masks = _places(pattern)
    full, last = (1 << len(pattern)) - 1, 1 << (len(pattern) - 1)
    up, down, distance, best = full, 0, len(pattern), None
    for end, c in enumerate(text, 1):
        same = masks.get(c, 0)
        level = (((same & up) + up) ^ up) | same | down
        rises, falls = down | full & ~(level | up), up & level
        if rises & last:
            distance += 1
        elif falls & last:
            distance -= 1
        if distance <= most and (best is None or distance < best[0]):
            best = distance, end
        rises, steady = rises << 1 & full, same | down
        up, down = falls << 1 & full | full & ~(steady | rises), rises & steady
    return best


@dataclass
class ItemMatcher:
    """Folded texts of benchmark items by number."""

    items: dict[int, str]
    error_rate: float = ERROR_RATE

    def __getstate__(self) -> dict:
        return {"items": self.items, "error_rate": self.error_rate}

    @cached_property
    def pieces(self) -> ahocorasick.Automaton:
        """Leads from each piece to its items and to the ever longer parts of them to verify.

        A part of n pieces may have n - 1 errors. If an item has no more errors than its budget,
        halving it again and again leads to an unharmed piece through parts within theirs. What
        lies beside the piece in the smallest part is cut in the same way, into ``signs`` of
        which one must be near; that turns down most chance hits at once.
        """
        where = defaultdict(list)
        for item, text in self.items.items():
            n = int(len(text) * self.error_rate) + 1
            cuts = [len(text) * i // n for i in range(n + 1)]
            for piece in range(n):
                parts, a, b = [], 0, n
                while b - a > 1:
                    parts.append((cuts[a], cuts[b], b - a - 1))
                    middle = (a + b) // 2
                    a, b = (a, middle) if piece < middle else (middle, b)
                first, last, most = parts[-1] if parts else (cuts[piece], cuts[piece + 1], 0)
                beside = text[first : cuts[piece]] + text[cuts[piece + 1] : last]
                signs = [beside[len(beside) * i // (most + 1) : len(beside) * (i + 1) // (most + 1)] for i in range(most + 1)]
                place = item, cuts[piece + 1], signs, (first - most, last + most), parts[:0:-1]
                where[text[cuts[piece] : cuts[piece + 1]]].append(place)
        found = ahocorasick.Automaton()
        for piece, places in where.items():
            found.add_word(piece, places)
        found.make_automaton()
        return found

    def matches(self, text: str | None) -> list[tuple[int, int, str]]:
        """Each item found, with its smallest distance and the folded passage around it."""
        folded, starts = fold(text), defaultdict(set)
        if not folded or not len(self.pieces):
            return []
        for end, places in self.pieces.iter(folded):
            for item, until, signs, (first, last), parts in places:
                start = end + 1 - until
                near = folded[max(0, start + first) : start + last]
                if any(sign in near for sign in signs) and start not in starts.get(item, ()) and all(
                    edit_distance_within(self.items[item][a:b], folded[max(0, start + a - most) : start + b + most], most)
                    for a, b, most in parts
                ):
                    starts[item].add(start)
        found = []
        for item, at in starts.items():
            pattern, best = self.items[item], None
            budget = int(len(pattern) * self.error_rate)
            for start in sorted(at):
                begin = max(0, start - budget)
                hit = edit_distance_within(pattern, folded[begin : start + len(pattern) + budget], budget)
                if hit and (best is None or hit[0] < best[0]):
                    best = hit[0], folded[max(0, begin + hit[1] - len(pattern)) : begin + hit[1]]
                if best and not best[0]:
                    break
            if best:
                found.append((item, *best))
        return sorted(found)


def item_blocks(benchmark: DataFrame) -> Iterator[dict[str, list[int | None]]]:
    """Folded texts of items with the ids that have them, a block at a time.

    A text without an id counts as an item too, and so does each text of an id that has several.
    """
    items = benchmark.where("text IS NOT NULL").groupBy("text").agg(F.array_sort(F.collect_set("item_id")).alias("ids"))
    for block in batched(items.toLocalIterator(), BLOCK_ITEMS):
        texts = defaultdict(set)
        for text, ids in block:
            if folded := fold(text):
                texts[folded] |= set(ids or [None])
        if texts:
            yield {text: sorted(ids, key=lambda i: (i is None, i)) for text, ids in texts.items()}


def block_matches(block: dict[str, list[int | None]], text: str = "text", error_rate: float = ERROR_RATE) -> Column:
    """The items of a block in a text: an array of ``item_id``, ``distance`` and ``passage``."""
    matcher, ids = ItemMatcher(dict(enumerate(block)), error_rate), list(block.values())

    @F.pandas_udf(MATCHES)
    def matches(texts: pd.Series) -> pd.Series:
        return pd.Series(
            [[{"item_id": i, "distance": d, "passage": p} for n, d, p in matcher.matches(t) for i in ids[n]] for t in texts]
        )

    # Python can't read bytes that are not UTF-8; replaced, they count as changed characters.
    return matches(F.make_valid_utf8(text))


def benchmark_matches(docs: DataFrame, benchmark: DataFrame, error_rate: float = ERROR_RATE) -> DataFrame:
    """Every benchmark item in every text: ``doc_id``, ``item_id``, ``distance`` and ``passage``.

    Case and the kind of white space do not matter; changed punctuation counts as errors.
    Items that are NULL or have no words never match, nor do NULL or empty texts. An item that
    occurs several times in a text is given once, with its closest occurrence. Items that
    share an id are given each; items without an id have a NULL ``item_id``.
    """
    schema = f"doc_id {dict(docs.dtypes)['doc_id']}, item_id bigint, distance int, passage string"
    found = docs.sparkSession.createDataFrame([], schema)
    for block in item_blocks(benchmark):
        matches = docs.select("doc_id", F.explode(block_matches(block, "text", error_rate)).alias("match"))
        found = found.unionByName(stored(matches.select("doc_id", "match.*"), "benchmark-matches"))
    return found


def drop_contaminated(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """The documents that hold no benchmark item, with or without an id."""
    for n, block in enumerate(item_blocks(benchmark)):
        docs = (stored(docs, "uncontaminated") if n else docs).where(F.size(block_matches(block)) == 0)
    return docs


def run_decontamination(spark: SparkSession, location: str) -> DataFrame:
    """Every document with a benchmark item: ``doc_id``, ``item_id``, edit ``distance`` and the ``passage`` found."""
    docs = spark.read.parquet(f"{location}/documents.parquet")
    benchmark = spark.read.parquet(f"{location}/benchmark.parquet")
    return benchmark_matches(docs, benchmark)
