"""Reading the source extracts under their declared schemas.

``SourceTables`` is the one handle every job takes. It reads each table once per
handle, checks the stored schema against the declared one, and decides once per
table whether a dimension may be broadcast, by counting its rows against a bound.
"""

from __future__ import annotations

from collections.abc import Iterator
from datetime import date

import pyarrow as pa
import pyarrow.parquet as pq
from py4j.protocol import Py4JJavaError
from pyarrow.fs import FileSystem
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from salesmart.functions.periods import DateWindow
from salesmart.sources.schemas import SOURCE_SCHEMAS, SOURCE_TABLES

DEFAULT_PATH_TEMPLATE = "{location}/{name}.parquet"


class SchemaMismatch(ValueError):
    """A stored table lacks a declared column or stores it under another type."""


def _same_type(stored: T.DataType, declared: T.DataType) -> bool:
    return stored == declared


def check_schema(name: str, stored: T.StructType, declared: T.StructType) -> None:
    found = {f.name: f.dataType for f in stored.fields}
    problems = []
    for f in declared.fields:
        if f.name not in found:
            problems.append(f"missing column {f.name}")
        elif not _same_type(found[f.name], f.dataType):
            problems.append(
                f"column {f.name} is {found[f.name].simpleString()}, declared {f.dataType.simpleString()}"
            )
    if problems:
        raise SchemaMismatch(f"{name}: " + "; ".join(problems))


def read_source(
    spark: SparkSession,
    name: str,
    location: str,
    path_template: str = DEFAULT_PATH_TEMPLATE,
    validate: bool = True,
) -> DataFrame:
    """Reads one source table under its declared schema.

    With ``validate`` the stored schema is read from the file footers first, and a
    missing table, missing column or different type raises instead of giving rows.
    """
    schema = SOURCE_SCHEMAS[name]
    path = path_template.format(location=location, name=name)
    if validate:
        check_schema(name, spark.read.parquet(path).schema, schema)
    return spark.read.schema(schema).parquet(path)


def _columns_of_files(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Column names in the footer of each ``file``."""
    for batch in batches:
        columns = []
        for uri in batch["file"].to_pylist():
            # Hadoop's name for S3 is s3a, Arrow's is s3.
            files, path = FileSystem.from_uri(uri.replace("s3a://", "s3://", 1))
            with files.open_input_file(path) as opened:
                columns.append(pq.ParquetFile(opened).schema_arrow.names)
        yield pa.RecordBatch.from_arrays([batch["name"], batch["file"], pa.array(columns, pa.list_(pa.string()))], ["name", "file", "columns"])


def check_files(spark: SparkSession, tables: dict[str, DataFrame]) -> None:
    """Raises if a file of a table lacks a declared column or stores it under another type than the table's first file.

    Spark compares the types of all files by merging their schemas. That doesn't show missing
    columns, so tasks read the footers for them; Arrow must know the store that holds the files.
    Tables of one file are left out, since reading them checks that file.
    """
    files = {name: found for name, df in tables.items() if len(found := df.inputFiles()) > 1}
    if not files:
        return
    for name, found in files.items():
        try:
            merged = spark.read.option("mergeSchema", "true").parquet(*found).schema
        except Py4JJavaError as error:
            if "CANNOT_MERGE_SCHEMAS" not in str(error):
                raise
            raise SchemaMismatch(f"{name}: files store a column under different types") from error
        check_schema(name, merged, SOURCE_SCHEMAS[name])
    listed = spark.createDataFrame([(name, file) for name, found in files.items() for file in found], "name string, file string")
    declared = spark.createDataFrame([(name, SOURCE_SCHEMAS[name].fieldNames()) for name in files], "name string, declared array<string>")
    footers = listed.mapInArrow(_columns_of_files, "name string, file string, columns array<string>").join(F.broadcast(declared), "name")
    lacking = footers.select("name", "file", F.array_except("declared", "columns").alias("missing")).where(F.size("missing") > 0)
    if problems := lacking.orderBy("name", "file").take(5):
        raise SchemaMismatch("; ".join(f"{r.name}: missing column {', '.join(r.missing)} in {r.file}" for r in problems))


class SourceTables:
    """Lazy, memoised access to the twelve source tables of one location."""

    def __init__(
        self,
        spark: SparkSession,
        location: str,
        path_template: str = DEFAULT_PATH_TEMPLATE,
        validate: bool = True,
        frames: dict[str, DataFrame] | None = None,
    ):
        self.spark = spark
        self.location = location
        self.path_template = path_template
        self.validate = validate
        self._frames: dict[str, DataFrame] = dict(frames or {})

    @classmethod
    def from_frames(cls, spark: SparkSession, frames: dict[str, DataFrame], **kw) -> SourceTables:
        """A handle over DataFrames already in hand, such as test rows or streamed batches."""
        return cls(spark, location="", frames=frames, **kw)

    def with_table(self, name: str, rows: DataFrame) -> SourceTables:
        """The same sources, with one table taken from ``rows``."""
        return SourceTables(self.spark, self.location, self.path_template, self.validate, self._frames | {name: rows})

    def table(self, name: str) -> DataFrame:
        if name not in self._frames:
            if name not in SOURCE_SCHEMAS:
                raise KeyError(name)
            self._frames[name] = read_source(
                self.spark, name, self.location, self.path_template, self.validate
            )
        return self._frames[name]

    def __getattr__(self, name: str) -> DataFrame:
        if name in SOURCE_SCHEMAS:
            return self.table(name)
        raise AttributeError(name)

    def dimension(self, name: str) -> DataFrame:
        """A dimension table. Spark sees its size and picks the join."""
        return self.table(name)

    def business_dates(self) -> DateWindow:
        """Earliest and latest business date: sale delivery dates and return invoice dates."""
        sale = self.table("invoice_headers").select(F.col("delivery_date").alias("d"))
        ret = self.table("return_headers").select(F.col("invoice_date").alias("d"))
        row = sale.unionByName(ret).agg(F.min("d").alias("lo"), F.max("d").alias("hi")).first()
        lo = row["lo"] or date(1970, 1, 1)
        hi = row["hi"] or lo
        return DateWindow(lo, hi)

    def window(self, start: date | None = None, end: date | None = None) -> DateWindow:
        """The given bounds, with a missing one taken from the data's business dates."""
        if start is not None and end is not None:
            return DateWindow(start, end)
        span = self.business_dates()
        return DateWindow(start or span.start, end or span.end)


def load_sources(src: SourceTables) -> DataFrame:
    """One row per source table with the number of rows read, repeats included.

    Every file of every table must hold the declared columns, or the load fails.
    """
    if src.location:
        check_files(src.spark, {name: src.table(name) for name in SOURCE_TABLES})
    counts = None
    for name in SOURCE_TABLES:
        one = src.table(name).agg(F.count(F.lit(1)).alias("row_count")).select(
            F.lit(name).alias("table_name"), F.col("row_count").cast("bigint")
        )
        counts = one if counts is None else counts.unionByName(one)
    return counts
