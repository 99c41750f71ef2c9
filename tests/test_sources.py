"""Tables of several files, of which one departs from the declared schema."""

import os
import tempfile

import pytest
from pyspark.sql import functions as F

from conftest import data_dir
from salesmart.sources.schemas import SOURCE_TABLES
from salesmart.sources.tables import SchemaMismatch, SourceTables, load_sources


@pytest.fixture
def folder():
    """The sample's tables as links, but for products, which the tests write."""
    made = tempfile.mkdtemp(prefix="sources-")
    for name in SOURCE_TABLES:
        if name != "products":
            os.symlink(os.path.join(data_dir("sf0.001"), f"{name}.parquet"), f"{made}/{name}.parquet")
    return made


def write_products(spark, folder, change):
    products = spark.read.parquet(os.path.join(data_dir("sf0.001"), "products.parquet"))
    products.coalesce(1).write.parquet(f"{folder}/products.parquet")
    change(products).coalesce(1).write.mode("append").parquet(f"{folder}/products.parquet")
    return products.count()


def test_files_alike_are_counted_together(spark, folder):
    n = write_products(spark, folder, lambda products: products)
    counts = {r.table_name: r.row_count for r in load_sources(SourceTables(spark, folder)).collect()}
    assert counts["products"] == 2 * n and set(counts) == set(SOURCE_TABLES)


def test_a_column_missing_from_one_file_fails_the_load(spark, folder):
    write_products(spark, folder, lambda products: products.drop("brand"))
    with pytest.raises(SchemaMismatch, match="brand"):
        load_sources(SourceTables(spark, folder))


def test_another_type_in_one_file_fails_the_load(spark, folder):
    write_products(spark, folder, lambda products: products.withColumn("brand", F.lit(1)))
    with pytest.raises(SchemaMismatch, match="products"):
        load_sources(SourceTables(spark, folder))
