"""The five stages in a row, over documents that are made up for the test."""

from __future__ import annotations

import os
import random
import subprocess
import sys
import tempfile
from pathlib import Path

import pytest
from pyspark.sql import functions as F

import corpus_pipeline

DOCUMENTS = "doc_id bigint, text string, lang string, source string, n_chars bigint"
#: Names that the stages might use themselves.
EXTRA = ("taken", "score", "id", "near", "size", "row", "fingerprint", "print", "component_id", "digest", "match", "label")


def prose(rng, words):
    return " ".join("".join(rng.choices("aeionrstlmd", k=rng.randrange(3, 10))) for _ in range(words))


def store(spark, folder, documents, benchmark, labels):
    docs = spark.createDataFrame([(*d, len(d[1] or "")) for d in documents], DOCUMENTS)
    docs = docs.selectExpr("*", *(f"'kept' AS {name}" for name in EXTRA))
    docs.write.parquet(f"{folder}/documents.parquet")
    spark.createDataFrame(benchmark, "item_id bigint, text string").write.parquet(f"{folder}/benchmark.parquet")
    spark.createDataFrame(labels, "doc_id bigint, quality int, toxic int").write.parquet(f"{folder}/labels.parquet")
    return folder


@pytest.fixture(scope="module")
def folder(spark):
    """Ids: 0-299 ordinary, every third of them toxic; 1000s are planted cases; the rest are odd rows."""
    rng = random.Random(5)
    documents = []
    for i in range(300):
        insults = " ".join("zwockel" + prose(rng, 1) for _ in range(4)) if i % 3 == 0 else ""
        documents.append((i, f"{prose(rng, 80)} {insults}", "en", "ab"[i % 2]))
    clean, passage, item = documents[1][1], prose(rng, 70), prose(rng, 25)
    documents += [
        (1000, clean, "en", "a"),
        (1001, f"{prose(rng, 60)} {passage} {prose(rng, 60)}", "en", "a"),
        (1002, f"{prose(rng, 60)}\n{passage}\n{prose(rng, 60)}", "en", "b"),
        (1003, f"{prose(rng, 60)} {item.upper()} {prose(rng, 60)}", "en", "b"),
        (1004, prose(rng, 20_000), None, None),
        (2000, None, None, None), (2001, "", "en", "a"), (2002, " \n\t", "en", "a"), (2003, "one", "en", "a"),
        (None, prose(rng, 30), "en", "a"), (None, None, None, None),
    ]
    documents.append(documents[4])
    labels = [(i, 1, int(i % 3 == 0)) for i in range(300)] + [(5000, None, None)]
    return store(spark, tempfile.mkdtemp(prefix="corpus-"), documents, [(1, item), (2, None), (None, "x"), (3, "")], labels), passage


def test_stages_take_out_planted_cases_alone(spark, folder):
    location, passage = folder
    docs = spark.read.parquet(f"{location}/documents.parquet")
    before, left = docs, {}
    for name, stage in corpus_pipeline.STAGES:
        after = corpus_pipeline.stored(stage(spark, before, location), "stage")
        if name != corpus_pipeline.STAGES[-1][0]:
            assert after.columns == docs.columns
            assert after.where("taken <> 'kept' OR score <> 'kept' OR id <> 'kept'").isEmpty()
        left[name] = {r.doc_id: r.text for r in after.collect()}
        before = after
    gone = lambda a, b: set(left[a]) - set(left[b])
    assert {i for i in range(300) if i in left["toxicity"]} == {i for i in range(300) if i % 3}
    assert {1000, 1001, 1002, 1003, 1004, 2000, 2003, None} <= set(left["toxicity"])
    # Texts without words are copies of each other.
    assert gone("toxicity", "near-duplicates") == {1000, 2001, 2002}
    assert gone("near-duplicates", "repeated passages") <= {2000}
    cut = left["repeated passages"]
    assert passage in cut[1001] and not set(passage.split()[5:-5]) & set(cut[1002].split()[60:-60])
    assert len(cut[1002].split()) == 120
    assert gone("repeated passages", "benchmark decontamination") == {1003}
    assert sum(r.taken for r in before.dropDuplicates(["doc_id"]).collect()) > 0


def test_empty_tables(spark):
    location = store(spark, tempfile.mkdtemp(prefix="corpus-"), [], [], [])
    assert corpus_pipeline.run(spark, location).count() == 0


def test_texts_with_bytes_that_are_not_utf8(spark):
    """The damaged bytes are made up for the test."""
    rng = random.Random(7)
    passage = prose(rng, 70)
    texts = [f"{prose(rng, 60)} {'zwockel ' * (i % 2)}{prose(rng, 20)}" for i in range(40)] + [f"{prose(rng, 60)} {passage} {prose(rng, 60)}" for _ in range(2)]
    location = tempfile.mkdtemp(prefix="corpus-")
    store(spark, location, [(i, text, "en", "a") for i, text in enumerate(texts)], [(1, prose(rng, 25))], [(i, 1, i % 2) for i in range(40)])
    damaged = spark.read.parquet(f"{location}/documents.parquet").withColumn("text", F.expr("cast(concat(X'FFC320', cast(text AS binary)) AS string)"))
    left = {}
    for name, stage in corpus_pipeline.STAGES[:4]:
        damaged = corpus_pipeline.stored(stage(spark, damaged, location), "stage")
        left[name] = {r.doc_id: bytes(r.raw) for r in damaged.selectExpr("doc_id", "cast(text AS binary) AS raw").collect()}
    assert set(left["toxicity"]) == {*range(0, 40, 2), 40, 41} == set(left["benchmark decontamination"])
    # Only the text that is cut changes.
    assert all(left["benchmark decontamination"][i] == b"\xff\xc3 " + texts[i].encode() for i in left["toxicity"] if i != 41)
    assert passage.encode() not in left["repeated passages"][41] and len(left["repeated passages"][41].split()) == 121


def test_runs_where_only_the_driver_has_the_library_on_its_path(spark):
    location = store(spark, tempfile.mkdtemp(prefix="corpus-"), [(1, "one two", "en", "a")], [(1, "x")], [(1, 1, 0)])
    code = """if True:
        import sys
        sys.path.insert(0, sys.argv[1])
        import corpus_pipeline
        from salesmart.session import local_session

        spark = local_session(cores="1", shuffle_partitions=1, checkpoint_dir=sys.argv[2] + "/shared")
        docs = spark.read.parquet(sys.argv[2] + "/documents.parquet")
        assert [r.doc_id for r in corpus_pipeline.drop_toxic(spark, docs, sys.argv[2]).collect()] == [1]
    """
    env = {name: value for name, value in os.environ.items() if name != "PYTHONPATH"}
    root = str(Path(corpus_pipeline.__file__).resolve().parent)
    subprocess.run([sys.executable, "-c", code, root, location], cwd=location, env=env, check=True, timeout=120)
