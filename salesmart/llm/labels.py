"""Labelled documents to fit small text classifiers on."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, functions as F


def remainder_of_id(parts: int, id_col: str = "doc_id") -> Column:
    """A fixed part number for each id, from the CRC-32 of its decimal text; NULL counts as -1."""
    return F.coalesce(F.crc32(F.col(id_col).cast("string").cast("binary")) % parts, F.lit(-1))


def labelled_sample(docs: DataFrame, labels: DataFrame, label: str, most: int) -> DataFrame:
    """``text``, ``label`` and ``part`` (0 to 3, by id) of up to ``most`` labelled documents.

    The ids are picked by a hash, so the sample is the same in every run. They take 16 bytes
    each and are broadcast, which keeps the texts of all other documents out of the shuffle.
    Bytes that are not UTF-8 are replaced, since Python can't read them.
    """
    picked = (
        labels.where(F.col("doc_id").isNotNull() & F.col(label).isNotNull())
        .select(F.col("doc_id").alias("picked"), F.col(label).cast("int").alias("label"))
        .orderBy(F.xxhash64("picked"), "picked", "label")
        .limit(most)
    )
    part = F.pmod(F.xxhash64(F.lit("part"), "picked"), F.lit(4)).cast("int")
    texts = docs.select("doc_id", F.make_valid_utf8("text").alias("text"))
    return texts.join(F.broadcast(picked), F.col("doc_id") == F.col("picked")).select("text", "label", part.alias("part"))
