"""Mixes sources to target weights with a van der Corput schedule of equal-word blocks.

Every source's documents are laid end to end in a shuffled order and cut into blocks of
equal word counts; a source that must give more words than it has starts over. The
schedule has a power of two of slots. Reversing the bits of a slot's number gives its
van der Corput point, and the point falls into one source's share of the cumulative
block counts. So each source gets exactly the slots it needs, and every stretch of the
schedule has nearly the target mix. The k-th slot of a source takes its k-th block.

Running totals inside a source are taken in slices of bounded size, so one source may
hold any share of the rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window, functions as F

from salesmart.session import stored

WORD = r"[^\x20\x09-\x0D]+"
BLOCK_WORDS = 1024
MAX_REPEATS = 3
SLICE_ROWS = 1 << 12
#: Neighbouring points of the schedule that look up their source together.
POINTS_AT_ONCE = 1 << 12


def source_targets(sizes: DataFrame, max_repeats: int = MAX_REPEATS) -> DataFrame:
    """``source``, ``source_id``, ``source_size`` and ``target`` words from ``source`` and ``size`` rows.

    Sources weigh 1, 2, 3, 1, ... in code point order, NULL last, and share the sum of all
    sizes. A target stops at ``max_repeats`` times the source's size; what is left over is
    shared by weight among the others. Works on one row per source.
    """
    by_name = Window.orderBy(F.col("source").asc_nulls_last())
    summed = sizes.groupBy("source").agg(F.sum("size").alias("source_size"))
    weighed = summed.withColumn("source_id", F.row_number().over(by_name)).selectExpr(
        "*", "(source_id - 1) % 3 + 1 AS weight", f"{max_repeats} * source_size AS most"
    )
    everything = Window.partitionBy()
    # With sources in the order in which they reach their limit, a source's level is the words
    # per weight left when all before it are full. The highest level is where none overflows.
    filled = Window.orderBy(F.col("most") / F.col("weight"), "source_id")
    before = filled.rowsBetween(Window.unboundedPreceding, -1)
    left = F.sum("source_size").over(everything) - F.coalesce(F.sum("most").over(before), F.lit(0))
    weights = F.sum("weight").over(filled.rowsBetween(0, Window.unboundedFollowing))
    levels = weighed.withColumn("level", left / weights).withColumn("level", F.max("level").over(everything))
    return levels.select(
        "source", "source_id", "source_size", F.least(F.col("most").cast("double"), F.col("weight") * F.col("level")).alias("target")
    )


def words_before(rows: DataFrame, group: str, order: str, bits: int, value: str, ties: list[str]) -> DataFrame:
    """``rows`` with ``before``: the sum of ``value`` over earlier rows of the same ``group``.

    ``order`` is spread evenly over 0 to 2**bits - 1. Its leading bits cut each group into
    slices whose totals are summed first, so no task sorts a whole group.
    """
    slices = (rows.count() // SLICE_ROWS).bit_length()
    sliced = rows.withColumn("slice", F.shiftright(order, max(0, bits - slices)))
    earlier = Window.partitionBy(group).orderBy("slice").rowsBetween(Window.unboundedPreceding, -1)
    totals = sliced.groupBy(group, "slice").agg(F.sum(value).alias("total"))
    totals = totals.select(group, "slice", F.coalesce(F.sum("total").over(earlier), F.lit(0)).alias("slices_before"))
    inside = Window.partitionBy(group, "slice").orderBy(order, *ties).rowsBetween(Window.unboundedPreceding, -1)
    return (
        sliced.join(totals, [group, "slice"])
        .withColumn("before", F.col("slices_before") + F.coalesce(F.sum(value).over(inside), F.lit(0)))
        .drop("slice", "slices_before")
    )


def source_schedule(targets: DataFrame, block_words: int = BLOCK_WORDS) -> DataFrame:
    """One row per slot in use: ``slot``, ``source_id`` and ``block``, the slot's rank in its source."""
    spark = targets.sparkSession
    needs = targets.select("source_id", F.ceil(F.round("target") / block_words).alias("blocks")).where("blocks > 0")
    until = F.sum("blocks").over(Window.orderBy("source_id"))
    shares = needs.select("source_id", until.alias("until"), (until - F.col("blocks")).alias("start"))
    total = shares.agg(F.max("until")).first()[0] or 0
    bits = max(1, (total - 1).bit_length())
    points = spark.range(total).select(F.col("id").alias("point"), F.expr(f"id div {POINTS_AT_ONCE}").alias("stretch"))
    shares = shares.withColumn("stretch", F.explode(F.expr(f"sequence(start div {POINTS_AT_ONCE}, (until - 1) div {POINTS_AT_ONCE})")))
    slots = points.join(shares, "stretch").where("point >= start AND point < until").select(
        "source_id", F.expr(f"cast(conv(reverse(lpad(bin(point), {bits}, '0')), 2, 10) AS bigint)").alias("slot"), F.lit(1).alias("one")
    )
    ranked = words_before(slots, "source_id", "slot", bits, "one", [])
    return ranked.select("slot", "source_id", F.col("before").alias("block"))


def mix_sources(
    docs: DataFrame, block_words: int = BLOCK_WORDS, max_repeats: int = MAX_REPEATS, seed: int = 1
) -> tuple[DataFrame, DataFrame]:
    """The mix as ordered pieces, and one row per document with what the mix takes of it.

    Pieces: ``slot`` (place in the mix), ``source``, ``doc_id``, ``first_word`` and
    ``words``. Documents: ``doc_id``, ``size``, ``source_size``, ``target`` of the source, and
    ``taken``, which counts a word each time that the mix uses it. A source's taken words
    are its target, rounded. Texts that are NULL or have no words have size 0 and are never
    taken. Repeated rows are documents of their own. Reruns give the same mix.
    """
    sizes = docs.select("doc_id", "source", F.coalesce(F.regexp_count("text", F.lit(WORD)), F.lit(0)).cast("bigint").alias("size"))
    sizes = stored(sizes.withColumn("row", F.monotonically_increasing_id()), "sizes")
    targets = stored(source_targets(sizes, max_repeats), "targets")
    named = sizes.withColumnRenamed("source", "own_source")
    rows = named.join(targets, F.expr("own_source <=> source")).drop("own_source")
    shuffled = rows.where("size > 0").withColumn("order", F.shiftrightunsigned(F.xxhash64(F.lit(seed), "doc_id"), 1))
    laid = words_before(shuffled, "source_id", "order", 63, "size", ["doc_id", "size"])
    passes = laid.withColumn("pass", F.explode(F.expr("sequence(0, cast(ceil(round(target) / source_size) AS int))")))
    spans = passes.selectExpr(
        "*", "pass * source_size + before AS start", "least(pass * source_size + before + size, cast(round(target) AS bigint)) AS end"
    ).where("start < end")
    blocks = spans.withColumn("block", F.explode(F.expr(f"sequence(start div {block_words}, (end - 1) div {block_words})")))
    pieces = blocks.selectExpr(
        "row", "doc_id", "source", "source_id", "block",
        f"greatest(start, block * {block_words}) - start AS first_word",
        f"least(end, (block + 1) * {block_words}) - greatest(start, block * {block_words}) AS words",
    )
    mix = stored(pieces.join(source_schedule(targets, block_words), ["source_id", "block"]), "mix")
    taken = mix.groupBy("row").agg(F.sum("words").alias("taken"))
    per_document = rows.join(taken, "row", "left").select(
        "doc_id", "size", "source_size", "target", F.coalesce("taken", F.lit(0)).cast("bigint").alias("taken")
    )
    return mix.select("slot", "source", "doc_id", "first_word", "words"), per_document


def keep_mixed(docs: DataFrame) -> DataFrame:
    """The documents that the mix uses, with ``taken`` words of each.

    Rows that share both ``doc_id`` and text show what is taken of them together; a missing
    ``doc_id`` makes no difference. A column ``taken`` that ``docs`` has already is replaced.
    """
    own = F.struct("doc_id", F.xxhash64("text").alias("copy"))
    _, used = mix_sources(docs.select(own.alias("doc_id"), "source", "text"))
    taken = used.where("taken > 0").groupBy(F.col("doc_id").alias("taken from")).agg(F.sum("taken").alias("taken"))
    return docs.drop("taken").join(taken, own.eqNullSafe(F.col("taken from"))).drop("taken from")


def run_source_mix(spark: SparkSession, location: str) -> DataFrame:
    """Target words of each source and the words that the mix takes of every document."""
    return mix_sources(spark.read.parquet(f"{location}/documents.parquet"))[1]
