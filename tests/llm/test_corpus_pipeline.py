"""The corpus pipeline's stages on small tables with odd rows."""

import random

import pytest

import corpus_pipeline
from gaugeline.session import materialize, new_work_dir

DOCS = "doc_id bigint, text string, lang string, source string, n_chars bigint, row_number int"


def prose(seed):
    pick = random.Random(seed)
    return ". ".join(" ".join(f"{pick.choice('abcdefghij')}{pick.choice(['nd', 'ver', 'tone', 'llow'])}{pick.choice('aeiou')}" for _ in range(12)) for _ in range(12))


@pytest.fixture(scope="module")
def folder(spark):
    """Benchmark and labels, made up for the test: documents with 'junkword' are bad."""
    path = new_work_dir(spark, "corpus")
    spark.createDataFrame([(1, prose(900)[:400])], "item_id bigint, text string").write.parquet(f"{path}/benchmark.parquet")
    spark.createDataFrame([(i, i % 2, 0) for i in range(80)], "doc_id bigint, quality int, toxic int").write.parquet(f"{path}/labels.parquet")
    return path


def table(spark, rows):
    """The rows (doc_id, text) as a written table of documents."""
    full = [(i, t, "en", "web", len(t or ""), 7) for i, t in rows]
    return materialize(spark.createDataFrame(full, DOCS).coalesce(2), "docs")


def kept(stage, spark, rows, folder):
    found = stage(spark, table(spark, rows), folder)
    assert found.columns == ["doc_id", "text", "lang", "source", "n_chars", "row_number"]
    return sorted(((r.doc_id, r.text) for r in found.collect()), key=str)


def test_near_copies_are_judged_by_row(spark, folder):
    rows = [(1, prose(1)), (2, prose(1)), (None, prose(1)), (None, prose(2)), (3, prose(3)), (3, prose(4)), (4, None), (5, None), (6, "")]
    texts = [t for _, t in kept(corpus_pipeline.drop_near_copies, spark, rows, folder)]
    assert sorted(texts, key=str) == sorted([prose(1), prose(2), prose(3), prose(4), None, None, ""], key=str)


def test_contaminated_rows_go_whatever_their_id(spark, folder):
    bad = f"{prose(5)} {prose(900)[:400]} {prose(6)}"
    rows = [(1, prose(1)), (2, bad), (None, bad), (1, bad), (None, None), (3, "")]
    assert kept(corpus_pipeline.drop_contaminated, spark, rows, folder) == sorted([(1, prose(1)), (None, None), (3, "")], key=str)


def test_classifier_rejects_rows_whatever_their_id(spark, folder):
    rows = [(i, prose(i) + (" junkword" * 3 if i % 2 == 0 else "")) for i in range(120)] + [(None, prose(1000) + " junkword" * 3), (1, prose(1001) + " junkword" * 3)]
    left = kept(corpus_pipeline.apply_classifier, spark, rows, folder)
    assert sum("junkword" in t for _, t in left) <= 2
    assert len(left) >= 55


def test_whole_pipeline_and_empty_table(spark, folder):
    rows = [(i, prose(i)) for i in range(6)]
    for docs, ids in ((table(spark, rows), set(range(6))), (table(spark, rows).limit(0), set())):
        for _, stage in corpus_pipeline.STAGES:
            docs = materialize(stage(spark, docs, folder), "stage")
        assert {r.doc_id for r in docs.collect()} == ids
