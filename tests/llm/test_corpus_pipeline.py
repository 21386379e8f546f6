"""Stages of the corpus pipeline on rows with repeated and missing ids; all texts are made up for the tests."""

import corpus_pipeline
from ledgerloom.llm import queries
from ledgerloom.llm.common import read
from tests.conftest import data_dir

from .test_operators import prose

SCHEMA = "doc_id long, text string"


def rows_of(df):
    return sorted(map(tuple, df.collect()), key=str)


def test_one_row_of_each_class_stays(spark):
    near = prose(1, 100)
    rows = [(1, near), (1, near), (2, near + " more"), (None, near), (3, prose(2, 50)), (3, prose(3, 50)), (None, prose(4, 50)), (None, prose(4, 50)), (5, None), (None, "")]
    want = [(1, near), (3, prose(2, 50)), (3, prose(3, 50)), (None, prose(4, 50)), (5, None)]
    assert rows_of(corpus_pipeline.keep_distinct(spark, spark.createDataFrame(rows + rows, SCHEMA), "")) == sorted(want, key=str)


def test_leaks_without_an_id_go(spark, tmp_path):
    item = prose(1, 40)
    spark.createDataFrame([(0, item)], "item_id long, text string").write.parquet(f"{tmp_path}/benchmark.parquet")
    rows = [(None, f"{prose(2, 9)} {item}"), (1, item), (1, prose(3, 50)), (None, prose(4, 50)), (None, None)]
    assert rows_of(corpus_pipeline.drop_leaks(spark, spark.createDataFrame(rows, SCHEMA), str(tmp_path))) == sorted(rows[2:], key=str)


def test_columns_named_like_helpers_stay(spark, tmp_path):
    spark.createDataFrame([(0, prose(9, 40))], "item_id long, text string").write.parquet(f"{tmp_path}/benchmark.parquet")
    rows = [(1, prose(1, 50), 7, "a", "b", "c", 8, 50), (1, prose(1, 50), 7, "a", "b", "c", 8, 50), (2, "Write to ann@mail.example now", 7, "a", "b", "c", 8, 50)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, text_key long, email_found string, pii string, row string, least_id long, n_chars long")
    for stage in (corpus_pipeline.keep_distinct, corpus_pipeline.drop_leaks, corpus_pipeline.mask_personal_data):
        docs = stage(spark, docs, str(tmp_path))
    masked = "Write to <EMAIL> now"
    assert rows_of(docs) == [(*rows[0][:7], len(rows[0][1])), (2, masked, *rows[2][2:7], len(masked))]


def test_the_whole_pipeline(spark):
    root = data_dir("sf0.001")
    documents = {r.doc_id: r for r in read(spark, root, "documents").collect()}
    rows = corpus_pipeline.run(spark, root).collect()
    kept = {r.doc_id for r in rows}
    assert len(kept) == len(rows) and kept < set(documents) and len(kept) > len(documents) / 3
    good = {r.doc_id: r.quality for r in read(spark, root, "labels").collect()}
    assert sum(good.get(i) == 0 for i in kept) <= 0.05 * sum(q == 0 for q in good.values())
    leaks = {r.doc_id for r in queries.benchmark_leaks(spark, root).collect()}
    assert leaks and not leaks & kept
    assert all(r.ids for r in rows if documents[r.doc_id].text)
