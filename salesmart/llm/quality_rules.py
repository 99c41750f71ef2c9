"""Quality rules on text statistics: fixed limits, then outliers of each language and source.

What counts as unusual depends on where a text comes from. So each language and source
gets a robust centre and covariance by the minimum covariance determinant method: start
from medians, take the three quarters of the documents that lie nearest, estimate from
them, and repeat. A document is turned down if its Mahalanobis distance is too large.

Everything is a column expression or an aggregate. Statistics come from one pass over the
texts; all later steps read a table of a few numbers per document.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, functions as F

from salesmart.session import stored

WORD, SPACES = r"[^\\x20\\x09-\\x0D]", r"[\\x20\\x09-\\x0D]+"
LEAST_WORDS = 50
#: Transformed statistics and the smallest standard deviation that counts for each.
MEASURES = {
    "ln(word_chars / n_words)": 0.08,
    "sqrt(n_symbols / word_chars)": 0.05,
    "sqrt(n_repeat_words / n_words)": 0.1,
    "sqrt(n_dup_lines / n_words)": 0.03,
}
STEPS = 4
NEAREST_SHARE = 0.75
#: Medians and limits of the chi-square distribution with four degrees of freedom; one in a million normal rows lies beyond.
MIDDLE_DISTANCE, MOST_DISTANCE = 3.357, 33.38
ACCURACY = 1000

# ``transform(array(x), name -> ...)[0]`` gives x a name, so that it is computed once.
# Each 3-word window is a number whose low bits hold its place and whose high bits are its
# hash; once sorted, windows that occur again stand side by side. In texts of millions of
# words, different windows can share a hash, so their words are compared too: with both
# neighbours, and where those differ, with all windows of that hash.
REPEATED_WORDS = """
if(size(words) < 4, 0L, transform(array({place_bits}), bits -> transform(array(shiftleft(1L, bits) - 1), places ->
  transform(array(array_sort(transform(sequence(0, size(words) - 3), i ->
      shiftleft(shiftrightunsigned(xxhash64(words[i], words[i + 1], words[i + 2]), bits), bits) + i))), sorted ->
    aggregate(
      array_sort(transform(
        filter(sorted, (x, k) ->
          (k > 0 AND {before})
          OR (k < size(sorted) - 1 AND {after})
          OR (((k > 0 AND {hash_before}) OR (k < size(sorted) - 1 AND {hash_after})) AND exists(sorted, y -> y <> x AND {any}))),
        x -> x & places)),
      named_struct('until', 0L, 'total', 0L),
      (seen, at) -> named_struct('until', at + 3, 'total', seen.total + at + 3 - greatest(seen.until, at)),
      seen -> seen.total))[0])[0])[0])
"""


def repeated_words(place_bits: str = "length(bin(size(words)))") -> str:
    """SQL for the number of ``words`` in 3-word windows found twice or more; ``place_bits`` are kept from the hash."""
    before, after = "sorted[greatest(k - 1, 0)]", "sorted[least(k + 1, size(sorted) - 1)]"
    hashes = lambda y: f"shiftright(x, bits) = shiftright({y}, bits)"
    place = lambda x, i: f"words[cast({x} & places AS int) + {i}]"
    same = lambda y: " AND ".join([hashes(y), *(f"{place('x', i)} = {place(y, i)}" for i in range(3))])
    return REPEATED_WORDS.format(
        place_bits=place_bits, before=same(before), after=same(after), hash_before=hashes(before), hash_after=hashes(after), any=same("y")
    )


def text_statistics(docs: DataFrame) -> DataFrame:
    """``doc_id``, ``lang``, ``source`` and the statistics of each text; NULL texts count as empty.

    ``n_words``; ``word_chars``, characters in words; ``n_symbols``, how many of ``#*$%&|<>``;
    ``n_dup_lines``, lines with a word that equal an earlier one; ``n_repeat_words``, words in
    3-word windows that occur more than once.
    """
    words = docs.selectExpr(
        "doc_id", "lang", "source", "coalesce(text, '') AS text", f"array_remove(split(coalesce(text, ''), '{SPACES}'), '') AS words"
    )
    return words.selectExpr(
        "doc_id", "lang", "source",
        "cast(size(words) AS bigint) AS n_words",
        "cast(length(array_join(words, '')) AS bigint) AS word_chars",
        "cast(size(split(text, '[#*$%&|<>]')) - 1 AS bigint) AS n_symbols",
        f"""transform(array(filter(split(text, '\\n'), line -> line rlike '{WORD}')),
            lines -> cast(size(lines) - size(array_distinct(lines)) AS bigint))[0] AS n_dup_lines""",
        f"{repeated_words()} AS n_repeat_words",
    )


def _distance(size: int) -> Column:
    """Squared Mahalanobis distance of ``x0``... from ``m0``... with the Cholesky factor ``l00``, ``l10``...

    Solves the triangular system row by row.
    """
    solved: list[Column] = []
    for i in range(size):
        rest = F.col(f"x{i}") - F.col(f"m{i}") - sum((F.col(f"l{i}{j}") * solved[j] for j in range(i)), F.lit(0.0))
        solved.append(rest / F.col(f"l{i}{i}"))
    return sum((z * z for z in solved), F.lit(0.0))


def _factor(groups: DataFrame, least: list[float]) -> DataFrame:
    """Adds the Cholesky factor of the covariances ``c00``, ``c10``..., each variance raised by its least one."""
    for i in range(len(least)):
        for j in range(i + 1):
            rest = F.col(f"c{i}{j}") - sum((F.col(f"l{i}{k}") * F.col(f"l{j}{k}") for k in range(j)), F.lit(0.0))
            factor = F.sqrt(F.greatest(rest, F.lit(0.0)) + least[i] ** 2) if i == j else rest / F.col(f"l{j}{j}")
            groups = groups.withColumn(f"l{i}{j}", factor)
    return groups


def robust_distances(rows: DataFrame, group: list[str], spreads: list[float]) -> DataFrame:
    """``rows`` with ``distance``, the squared robust Mahalanobis distance within the row's group.

    ``rows`` has the measures ``x0``, ``x1``...; NULL group values are a group like others.
    ``spreads`` are standard deviations added to each measure's own, which keeps groups that are
    small or all alike from turning down every slight difference.
    """
    size = range(len(spreads))
    same = lambda other: [F.col(f"rows.{g}").eqNullSafe(F.col(f"{other}.{g}")) for g in group]
    start = rows.groupBy(*group).agg(*(F.percentile_approx(f"x{i}", 0.5, ACCURACY).alias(f"m{i}") for i in size))
    spread = rows.groupBy(*group).agg(
        *((F.percentile_approx(f"x{i}", 0.84, ACCURACY) - F.percentile_approx(f"x{i}", 0.16, ACCURACY)).alias(f"s{i}") for i in size)
    )
    start = start.alias("rows").join(spread.alias("spread"), same("spread")).select("rows.*", *(f"s{i}" for i in size))
    covariances = {f"c{i}{j}": F.pow(F.col(f"s{i}") / 2, 2) if i == j else F.lit(0.0) for i in size for j in range(i + 1)}
    groups = stored(_factor(start.withColumns(covariances), spreads).drop(*(f"s{i}" for i in size)), "centres")

    def measured(groups: DataFrame) -> DataFrame:
        near = rows.alias("rows").join(groups.alias("groups"), same("groups"))
        return near.select("rows.*", _distance(len(spreads)).alias("distance"))

    for _ in range(STEPS):
        far = measured(groups)
        limits = far.groupBy(*group).agg(F.percentile_approx("distance", NEAREST_SHARE, ACCURACY).alias("limit"))
        near = far.alias("rows").join(limits.alias("limits"), same("limits")).where("distance <= limit").select("rows.*")
        estimates = near.groupBy(*group).agg(
            *(F.avg(f"x{i}").alias(f"m{i}") for i in size),
            *(F.covar_pop(f"x{i}", f"x{j}").alias(f"c{i}{j}") for i in size for j in range(i + 1)),
        )
        groups = stored(_factor(estimates, spreads), "centres")
    far = measured(groups)
    # The nearest rows spread less than all do; the median distance shows by how much.
    middle = far.groupBy(*group).agg(F.percentile_approx("distance", 0.5, ACCURACY).alias("middle"))
    scaled = far.alias("rows").join(middle.alias("middles"), same("middles"))
    return scaled.select("rows.*", F.greatest("middle", F.lit(MIDDLE_DISTANCE)).alias("middle")).withColumn(
        "distance", F.col("distance") * MIDDLE_DISTANCE / F.col("middle")
    ).drop("middle")


def quality_rules(docs: DataFrame) -> DataFrame:
    """The statistics of each document, ``base_failed``, its ``distance`` and whether it is ``kept``.

    A text fails at once if it has fewer than 50 words, or if more than half of its words lie in
    repeated windows; such texts take no part in the estimates and have no distance. Repeated
    rows give repeated rows, and an empty table gives none.
    """
    counted = stored(text_statistics(docs).withColumn(
        "base_failed", F.expr(f"n_words < {LEAST_WORDS} OR 100 * n_repeat_words > 50 * n_words")
    ), "text-statistics")
    fit = counted.where("NOT base_failed").selectExpr("*", *(f"{m} AS x{i}" for i, m in enumerate(MEASURES)))
    fit = robust_distances(fit, ["lang", "source"], list(MEASURES.values())).drop(*(f"x{i}" for i in range(len(MEASURES))))
    judged = fit.withColumn("kept", F.col("distance") <= MOST_DISTANCE)
    return judged.unionByName(counted.where("base_failed").withColumns({"distance": F.lit(None).cast("double"), "kept": F.lit(False)}))


def run_quality_rules(spark: SparkSession, location: str) -> DataFrame:
    """Statistics and verdict for every document."""
    return quality_rules(spark.read.parquet(f"{location}/documents.parquet")).drop("lang", "source")
