"""Near-duplicate documents by SimHash fingerprints, found with Golay-code keys.

A fingerprint has 64 bits, taken as a ring of four 16-bit segments. If two fingerprints
differ in at most three bits, there is a segment on which they agree and behind which
the next 23 bits differ in at most two places. The 23 bits are decoded with the perfect
binary Golay code: every codeword within distance four gives one 12-bit index, six at
most, and two words at distance two or less always share one. The untouched segment and
one index make a 28-bit key, so a fingerprint has 24 keys at most and linked fingerprints
meet in at least one of them.

Copies share a fingerprint and are folded before keys are made. Fingerprints that meet
under a key are compared in blocks of bounded size; a block gives no more links than it
has fingerprints, because links inside an already connected set add nothing.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import cache
from itertools import chain, combinations, islice, repeat

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, functions as F
from xxhash import xxh64_intdigest

from salesmart.operators.components import connected_components
from salesmart.session import stored

HASH_SEED = 42
#: Shingles hashed before their bits are added up, which bounds memory for long texts.
HASHES_AT_ONCE = 1 << 16
#: Fingerprints of one key that are compared in one go.
BLOCK_ROWS = 2048
#: x^11 + x^9 + x^7 + x^6 + x^5 + x + 1, which generates the Golay code of length 23.
GOLAY_GENERATOR = 0b101011100011
LARGEST_DISTANCE = 3


def fingerprint(text: bytes | None, shingle_words: int = 3) -> int:
    """The SimHash of a text as an unsigned 64-bit number; 0 if it has no words.

    Words are runs of bytes other than ASCII white space, with A-Z in lower case. A
    shorter text is a single shingle. A bit is set if more than half of all shingles,
    repeats included, have it set in their XXH64.
    """
    words = (text or b"").lower().split()
    if not words:
        return 0
    width = min(shingle_words, len(words))
    shingles = map(b" ".join, zip(*(islice(words, i, None) for i in range(width))))
    hashes = map(xxh64_intdigest, shingles, repeat(HASH_SEED))
    ones, total = np.zeros(64, np.int64), len(words) - width + 1
    for _ in range(0, total, HASHES_AT_ONCE):
        part = np.fromiter(islice(hashes, HASHES_AT_ONCE), ">u8")
        ones += np.unpackbits(part.view(np.uint8).reshape(-1, 8), axis=1).sum(axis=0, dtype=np.int64)
    return int(np.packbits(2 * ones > total).view(">u8")[0])


def _remainder(word: np.ndarray) -> np.ndarray:
    """Remainder of 23-bit words on division by the generator: their error syndrome."""
    word = word.copy()
    for bit in range(22, 10, -1):
        word ^= np.where(word >> bit & 1, GOLAY_GENERATOR << (bit - 11), 0)
    return word


@cache
def _nearby_errors() -> tuple[np.ndarray, np.ndarray]:
    """The syndrome of each 12-bit message, and for each syndrome its error patterns of up to four bits.

    A syndrome has one pattern or six; a single one is repeated to fill the row.
    """
    patterns = np.array([sum(1 << i for i in at) for n in range(5) for at in combinations(range(23), n)])
    of = _remainder(patterns)
    order = np.argsort(of, kind="stable")
    starts = np.searchsorted(of[order], np.arange(2049))
    rows = [np.resize(patterns[order[a:b]], 6) for a, b in zip(starts, starts[1:])]
    return _remainder(np.arange(4096) << 11), np.array(rows)


def golay_keys(fingerprints: np.ndarray) -> np.ndarray:
    """24 keys for each fingerprint (some repeat); at three differing bits or fewer, two rows share a key."""
    syndromes, errors = _nearby_errors()
    bits, keys = fingerprints.astype(np.uint64), []
    for segment in range(4):
        turned = bits if not segment else bits << np.uint64(16 * segment) | bits >> np.uint64(64 - 16 * segment)
        exact = (turned >> np.uint64(48)).astype(np.int64)
        word = (turned >> np.uint64(25)).astype(np.int64) & 0x7FFFFF
        nearby = (word[:, None] ^ errors[syndromes[word >> 11] ^ (word & 0x7FF)]) >> 11
        keys.append((segment << 28) + (exact << 12)[:, None] + nearby)
    return np.hstack(keys)


def link_runs(keys: np.ndarray, fingerprints: np.ndarray, distance: int) -> list[tuple[int, int]]:
    """Row pairs that join all rows of equal, adjacent keys that a chain of small distances joins.

    Each row is compared with those after it in its run, but a pair is returned only if
    the pairs before it do not connect its rows already.
    """
    root, links = np.arange(len(keys)), []

    def find(x: int) -> int:
        while root[x] != x:
            x = root[x]
        return x

    at, step = root[:-1].copy(), 1
    while len(at := at[at + step < len(keys)]) and len(at := at[keys[at] == keys[at + step]]):
        near = at[np.bitwise_count(fingerprints[at] ^ fingerprints[at + step]) <= distance]
        before = len(links)
        for x in near[root[near] != root[near + step]].tolist():
            a, b = find(x), find(x + step)
            if a != b:
                root[max(a, b)] = min(a, b)
                links.append((x, x + step))
        while len(links) > before and (root[root] != root).any():
            root = root[root]
        step += 1
    return links


def _link_batches(distance: int):
    def link(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Rows come sorted by key; the last run of a batch waits for the next batch."""
        held: tuple = (np.empty(0, np.int64), np.empty(0, np.uint64))
        for batch in chain(batches, [None]):
            keys, prints = held
            if batch is not None:
                keys = np.concatenate([keys, batch["bucket"].to_numpy()])
                prints = np.concatenate([prints, batch["print"].to_numpy().view(np.uint64)])
            if not len(keys):
                continue
            end = len(keys) if batch is None else int(np.argmax(keys == keys[-1]))
            held = keys[end:], prints[end:]
            links = np.array(link_runs(keys[:end], prints[:end], distance), np.int64).reshape(-1, 2)
            ends = prints[links].view(np.int64)
            yield pa.RecordBatch.from_arrays([pa.array(ends[:, 0]), pa.array(ends[:, 1])], ["a", "b"])

    return link


def link_fingerprints(prints: DataFrame, distance: int = LARGEST_DISTANCE) -> DataFrame:
    """Links (``a``, ``b``) that connect the distinct fingerprints in ``print`` at ``distance`` or less.

    The links span the same groups as all pairs within the distance would.
    """
    if not 0 <= distance <= LARGEST_DISTANCE:
        raise ValueError(f"the keys find up to {LARGEST_DISTANCE} differing bits, not {distance}")

    @F.pandas_udf("array<bigint>")
    def keys_of(column: pd.Series) -> pd.Series:
        return pd.Series(list(golay_keys(column.to_numpy().view(np.uint64))))

    keyed = stored(prints.select("print", F.explode(F.array_distinct(keys_of("print"))).alias("key")), "keys")
    crowded = keyed.groupBy("key").count().where(F.col("count") > BLOCK_ROWS)
    # A crowded key is dealt into blocks, and a row goes to every pair of blocks that has its own.
    dealt = (
        keyed.join(crowded, "key", "left")
        .withColumn("blocks", F.expr(f"coalesce(cast(ceil(count / {BLOCK_ROWS}) AS int), 1)"))
        .withColumn("own", F.expr("cast(pmod(xxhash64(print), blocks) AS int)"))
        .withColumn("other", F.explode(F.expr("sequence(0, blocks - 1)")))
        .selectExpr("print", "xxhash64(key, least(own, other), greatest(own, other)) AS bucket")
    )
    return (
        dealt.repartition("bucket")
        .sortWithinPartitions("bucket")
        .mapInArrow(_link_batches(distance), "a bigint, b bigint")
    )


def _grouped(docs: DataFrame, shingle_words: int, distance: int) -> DataFrame:
    """``docs`` with ``id`` and ``text``: each row's other columns, its ``print`` and ``component``, and the component's smallest id."""

    @F.pandas_udf("bigint")
    def print_of(texts: pd.Series) -> pd.Series:
        return pd.Series(np.array([fingerprint(t, shingle_words) for t in texts], np.uint64).view(np.int64))

    prints = stored(docs.withColumn("print", print_of(F.col("text").cast("binary"))).drop("text"), "fingerprints")
    lowest = stored(prints.groupBy("print").agg(F.min("id").alias("low")), "distinct-fingerprints")
    groups = connected_components(link_fingerprints(lowest.select("print"), distance))
    lowest = lowest.join(groups, lowest["print"] == groups["node"], "left").select(
        "print", "low", F.coalesce("component", "print").alias("component")
    )
    named = lowest.groupBy("component").agg(F.min("low").alias("component_id"))
    of_print = lowest.join(named, "component").select("print", "component", "component_id")
    return prints.join(of_print, "print")


def near_duplicate_groups(
    docs: DataFrame, shingle_words: int = 3, distance: int = LARGEST_DISTANCE, id_col: str = "doc_id", text_col: str = "text"
) -> DataFrame:
    """One row per document: its id, ``fingerprint`` in hex and ``component_id``.

    ``component_id`` is the smallest id that links of at most ``distance`` differing bits
    reach, the document's own included. Texts that are NULL or have no words get
    fingerprint 0 and link like any other. Repeated rows give repeated rows; a NULL id is
    kept but never names a group that has another id. An empty table gives no rows.
    """
    named = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    return _grouped(named, shingle_words, distance).select(
        F.col("id").alias(id_col), F.lower(F.lpad(F.hex("print"), 16, "0")).alias("fingerprint"), "component_id"
    )


def keep_one_per_group(docs: DataFrame, shingle_words: int = 3, distance: int = LARGEST_DISTANCE) -> DataFrame:
    """``docs`` without near-duplicates: of each group, the document with the smallest ``doc_id`` stays.

    Rows that share a ``doc_id`` but belong to different groups are different documents, so
    each of them can stay. Documents without a ``doc_id`` stay as they are.
    """
    copy = F.xxhash64("text")
    named = docs.where("doc_id IS NOT NULL").select(F.col("doc_id").alias("id"), copy.alias("copy"), "text")
    firsts = _grouped(named, shingle_words, distance).groupBy("component").agg(F.min(F.struct("id", "copy")).alias("first"))
    firsts = firsts.select(F.col("first.id").alias("first id"), F.col("first.copy").alias("first copy"))
    kept = docs.join(firsts, (F.col("doc_id") == F.col("first id")) & (copy == F.col("first copy")))
    # Repeated rows are left once.
    return kept.dropDuplicates(["first id", "first copy"]).select(*docs.columns).unionByName(docs.where("doc_id IS NULL"))


def run_near_duplicates(spark: SparkSession, location: str) -> DataFrame:
    """Fingerprint and near-duplicate group of every document in ``location``."""
    return near_duplicate_groups(spark.read.parquet(f"{location}/documents.parquet"))
