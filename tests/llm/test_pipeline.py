"""Pipeline stages on rows with missing and repeated ids; all texts are made up for these tests."""

from __future__ import annotations

import random

import corpus_pipeline

SCHEMA = "doc_id bigint, text string, lang string, source string, n_chars bigint"


def documents(spark, rows):
    return spark.createDataFrame([(i, t, "en", "s", len(t)) for i, t in rows], SCHEMA)


def left(df):
    assert df.columns == [c.split()[0] for c in SCHEMA.split(", ")]
    return sorted(((r.doc_id, r.text) for r in df.collect()), key=repr)


def words(seed, n=60):
    return " ".join("".join(random.Random(f"{seed} {k}").choices("aeinrst", k=6)) for k in range(n))


def test_quality_judges_each_row(spark, scratch):
    good, bad = (lambda i: words(i)), (lambda i: " ".join([words(i, 1)] * 60))
    known = [(i, good(i) if i % 2 else bad(i)) for i in range(400)]
    odd = [(None, good("a")), (None, bad("b")), (900, good("c")), (900, bad("d"))]
    spark.createDataFrame([(i, i % 2, 0) for i, _ in known], "doc_id bigint, quality int, toxic int").write.parquet(
        f"{scratch}/labels.parquet")
    found = left(corpus_pipeline.keep_quality(spark, documents(spark, known + odd), scratch))
    assert [r for r in found if r[0] in (None, 900)] == sorted([odd[0], odd[2]], key=repr)


def test_one_of_each_group_of_near_copies_stays(spark, scratch):
    a, b, c, d = map(words, "abcd")
    rows = [(10, a), (11, a), (10, b), (3, b), (None, c), (None, c), (None, d), (7, d)]
    found = left(corpus_pipeline.keep_one_of_near_copies(spark, documents(spark, rows), scratch))
    assert found == sorted([(10, a), (3, b), (None, c), (7, d)], key=repr)


def test_leaks_go_row_by_row(spark, scratch):
    item, a, b = map(words, ("item", "a", "b"))
    spark.createDataFrame([(1, item)], "item_id bigint, text string").write.parquet(f"{scratch}/benchmark.parquet")
    rows = [(None, item), (None, a), (5, f"{b} {item}"), (5, b)]
    found = left(corpus_pipeline.drop_benchmark_leaks(spark, documents(spark, rows), scratch))
    assert found == sorted([(None, a), (5, b)], key=repr)
