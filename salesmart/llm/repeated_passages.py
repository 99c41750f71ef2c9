"""Finds and cuts passages that repeat across documents, by content-defined chunks.

A gear hash rolls over the text, and a chunk ends at each word where it is lowest in some
stretch of words. That depends on nearby bytes alone, so a passage is cut alike wherever
it stands, and an insertion moves no later border. Chunks have a fixed number of words and
may overlap. Chunk and stretch together are no longer than the required length, so each
repeat holds a whole chunk. Chunks are matched by digest. All windows of the required length
around chunks that other documents share are matched by digest too; this settles exactly
how far a repeat goes and whether it is long enough.

Digests are aggregated in part before they are shuffled and joined back to their places,
so a passage may occur in any share of the documents.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window, functions as F
from xxhash import xxh3_64_intdigest

from salesmart.session import stored

#: A repeat must have more than 50 words.
LEAST_WORDS = 51
#: The hash at the end of a word depends on 16 bytes, so on no more than so many words before it.
HASHED_WORDS = 8
GEAR = np.random.default_rng(64).integers(0, 1 << 16, 256).astype(np.uint16)
ROWS_AT_ONCE = 100_000
COMMON = 10_000


def gear_hashes(text: np.ndarray) -> np.ndarray:
    """The 16-bit gear hash at each byte: each step doubles the hash and adds the byte's number."""
    rolled = GEAR[text]
    for span in (1, 2, 4, 8):
        rolled[span:] += rolled[:-span] << np.uint16(span)
    return rolled


def word_ends(text: bytes) -> np.ndarray:
    """Where the words of a text with single spaces end."""
    return np.append(np.flatnonzero(np.frombuffer(text, np.uint8) == 32), len(text)) if text else np.empty(0, np.int64)


def _over_runs(pick: np.ufunc, values: np.ndarray, length: int) -> np.ndarray:
    """The least or greatest value of each run of ``length`` values."""
    span = 1
    while span < length:
        step = min(span, length - span)
        values = pick(values[:-step], values[step:])
        span += step
    return values


def chunk_words(least_words: int) -> int:
    """Words of a chunk: enough that few are shared by chance, while repeats have room for a stretch."""
    return max(1, least_words * 2 // 3)


def chunk_borders(text: bytes, ends: np.ndarray, least_words: int = LEAST_WORDS) -> np.ndarray:
    """Numbers of the words that end a chunk, rising: those with the lowest hash of a stretch, ties included.

    A stretch takes up the words of a shortest repeat that can end a chunk inside it and
    whose hashes don't depend on what stands before it.
    """
    if len(ends) < least_words:
        return np.empty(0, np.int64)
    before = chunk_words(least_words) - 1
    stretch = max(1, least_words - max(before, HASHED_WORDS))
    at = gear_hashes(np.frombuffer(text, np.uint8))[ends - 1]
    lowest = np.pad(_over_runs(np.minimum, at, stretch), stretch - 1)
    borders = np.flatnonzero(at == _over_runs(np.maximum, lowest, stretch))
    return borders[borders >= before]


def chunks(text: bytes, least_words: int = LEAST_WORDS) -> tuple[np.ndarray, list[int]]:
    """First word and digest of each chunk."""
    ends = word_ends(text)
    borders = chunk_borders(text, ends, least_words)
    first = borders - chunk_words(least_words) + 1
    starts = np.append(0, ends[:-1] + 1)[first].tolist() if len(first) else []
    return first, [xxh3_64_intdigest(text[a:b]) for a, b in zip(starts, ends[borders].tolist())]


def windows(text: bytes, near: np.ndarray, words: int = LEAST_WORDS) -> tuple[np.ndarray, list[int]]:
    """First word and digest of each run of ``words`` words that holds a whole chunk which starts in ``near``."""
    ends = word_ends(text)
    marks = np.zeros(len(ends) + 2, np.int64)
    np.add.at(marks, np.maximum(near + chunk_words(words) - words, 0), 1)
    np.add.at(marks, near + 1, -1)
    first = np.flatnonzero(marks.cumsum()[: max(0, len(ends) - words + 1)])
    starts = np.append(0, ends[:-1] + 1)[first].tolist()
    return first, [xxh3_64_intdigest(text[a:b]) for a, b in zip(starts, ends[first + words - 1].tolist())]


def _digests(cut: Callable) -> Callable:
    """Turns documents into ``digest``, ``id``, ``copy`` and ``word`` rows, a bounded number at once."""

    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            near = batch["near"] if "near" in batch.schema.names else [None] * len(batch)
            found, size = [], 0
            for i, copy, text, at in zip(batch["id"].to_pylist(), batch["copy"].to_pylist(), batch["text"], near):
                words = b" ".join((text.as_py() or b"").split())
                first, digests = cut(words, None if at is None else at.values.to_numpy())
                places = (np.full(len(digests), x, np.int64) for x in (i, copy))
                found.append((np.array(digests, np.uint64).view(np.int64), *places, np.asarray(first, np.int32)))
                size += len(digests)
                if size > ROWS_AT_ONCE:
                    yield _batch(found)
                    found, size = [], 0
            if size:
                yield _batch(found)

    return rows


def _batch(found: list[tuple]) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays([pa.array(np.concatenate(x)) for x in zip(*found)], ["digest", "id", "copy", "word"])


def _shared(places: DataFrame) -> DataFrame:
    """The places whose digest occurs in several documents, with ``first``, the smallest id that has it.

    Each place meets at most one row. A digest with more than a ``COMMON``-th of all places is dealt
    into parts below that size, so it can't crowd a task. Whatever the size of the table, fewer
    than ``COMMON`` digests are so common, which makes their list small enough to send to all tasks.
    """
    total = max(places.count(), 1)
    holders = places.groupBy("digest").agg(F.min("id").alias("first"), F.max("id").alias("last"), F.count("*").alias("n"))
    holders = stored(holders.where("first < last").selectExpr("digest", "first", f"cast(ceil(n * {COMMON} / {total}) AS int) AS parts"), "shared-digests")
    common = F.broadcast(holders.where("parts > 1").select("digest", "parts"))
    part = F.expr("coalesce(cast(pmod(xxhash64(id, word), parts) AS int), 0)")
    dealt = places.join(common, "digest", "left").withColumn("part", part).drop("parts")
    met = holders.select("digest", "first", F.explode(F.expr("sequence(0, parts - 1)")).alias("part"))
    return dealt.join(met, ["digest", "part"]).drop("part")


def _passages(docs: DataFrame, least_words: int) -> DataFrame:
    """Repeated passages by ``id`` and ``copy``, a hash of the text that tells rows with one id apart."""
    texts = docs.where("doc_id IS NOT NULL").select(
        F.col("doc_id").alias("id"), F.xxhash64("text").alias("copy"), F.col("text").cast("binary").alias("text")
    )
    schema = "digest bigint, id bigint, copy bigint, word int"
    cut = _digests(lambda text, _: chunks(text, least_words))
    # A document has no more chunks than words, so these lists are smaller than the texts that they join.
    seeds = _shared(stored(texts.mapInArrow(cut, schema), "chunks")).groupBy("id", "copy").agg(F.collect_set("word").alias("near"))
    around = texts.join(seeds, ["id", "copy"]).mapInArrow(_digests(lambda text, near: windows(text, near, least_words)), schema)
    repeats = _shared(stored(around, "windows")).where("first < id")
    # Windows that overlap or touch become one passage.
    in_text = Window.partitionBy("id", "copy").orderBy("word")
    apart = F.coalesce(F.col("word") - F.lag("word").over(in_text) > least_words, F.lit(True))
    numbered = repeats.withColumn("apart", apart.cast("int")).withColumn("passage", F.sum("apart").over(in_text))
    return numbered.groupBy("id", "copy", "passage").agg(
        F.min("word").alias("first_word"), (F.max("word") - F.min("word") + least_words).cast("int").alias("words"),
        F.min("first").alias("first_doc_id"),
    )


def repeated_passages(docs: DataFrame, least_words: int = LEAST_WORDS) -> DataFrame:
    """Passages that a document with a smaller id has too: ``doc_id``, ``first_word``, ``words`` and ``first_doc_id``.

    A passage is a run of words, each in some window of ``least_words`` words that occurs in
    a document with a smaller ``doc_id``. Words are separated by ASCII white space, whose
    kind and amount do not matter. ``first_doc_id`` is the smallest id that has a window of
    the passage. Texts that are NULL, empty or shorter than a window have none, nor have
    rows without a ``doc_id``. Repeats within one document, or among rows that share a
    ``doc_id``, do not count; if their texts differ, each text has its own passages.
    """
    return _passages(docs, least_words).select(F.col("id").alias("doc_id"), "first_word", "words", "first_doc_id")


def without_words(text: str | None, passages: list[dict] | None) -> str | None:
    """``text`` without the words of ``passages``; what lies between other words stays as it is."""
    if text is None or passages is None or not len(passages):
        return text
    data = np.frombuffer(raw := text.encode(), np.uint8)
    inside = (data != 32) & ((data < 9) | (data > 13))
    starts = np.append(np.flatnonzero(inside & ~np.append(False, inside[:-1])), len(raw))
    kept, at = [], 0
    for first, count in sorted((p["first_word"], p["words"]) for p in passages):
        kept.append(raw[at : starts[min(first, len(starts) - 1)]])
        at = starts[min(first + count, len(starts) - 1)]
    return b"".join([*kept, raw[at:]]).decode()


def cut_repeats(docs: DataFrame, least_words: int = LEAST_WORDS) -> DataFrame:
    """``docs`` with each repeated passage cut from all but the first document that has it.

    Documents that consist of such passages alone are dropped. Rows that share a ``doc_id`` but
    not their text are cut each by its own passages. Documents keep their columns, but
    for ``text``, and ``n_chars`` if there is one, which gets the new length. In a text that is
    cut, bytes that are not UTF-8 are replaced.
    """
    cuts = _passages(docs, least_words).groupBy("id", "copy").agg(F.collect_list(F.struct("first_word", "words")).alias("cut words"))
    cuts = cuts.withColumnsRenamed({"id": "cut id", "copy": "cut copy"})

    def shortened(texts: pd.Series, cuts: pd.Series) -> pd.Series:
        return pd.Series([without_words(t, c) for t, c in zip(texts, cuts)], dtype=object)

    # Spark repeats a function in a filter on its result unless the function may differ between calls.
    once = F.pandas_udf(shortened, "string").asNondeterministic()
    hit = F.col("cut words").isNotNull()
    own = (F.col("doc_id") == F.col("cut id")) & (F.xxhash64("text") == F.col("cut copy"))
    rest = docs.join(cuts, own, "left").withColumn("text", F.when(hit, once(F.make_valid_utf8("text"), "cut words")).otherwise(F.col("text")))
    if "n_chars" in docs.columns:
        rest = rest.withColumn("n_chars", F.when(hit, F.length("text").cast("bigint")).otherwise(F.col("n_chars")))
    return rest.where(~hit | F.col("text").rlike(r"[^\x20\x09-\x0D]")).select(*docs.columns)


def run_repeated_passages(spark: SparkSession, location: str) -> DataFrame:
    """Every passage of more than 50 words that an earlier document has too."""
    return repeated_passages(spark.read.parquet(f"{location}/documents.parquet"))
