"""Joins, grouped averages and named tables with repeated, NULL and padded keys."""

from __future__ import annotations

import math

from pyspark.sql import functions as F

from tessera.operators import relational
from tessera.plans import relational_jobs as rel
from tessera.sources.tables import drop_table, replace_table
from tests.helpers import assert_same_bag, rows


def _employees(spark):
    # Made-up employee rows: repeats, padded names, a NULL dno and a comma in an address.
    return spark.createDataFrame(
        [("Ann", 1, "1 Main St"), ("Ann", 1, "1 Main St"), ("  Bob ", 0, 'Flat "B", 2 Elm'), ("Cy", None, None),
         ("Dee", 5, "x"), ("Éva", 1, None)], "name string, dno int, address string")


def _departments(spark):
    return spark.createDataFrame([("Ops", 1), ("Ops2", 1), ("Zero", 0), ("Null", None), ("Ops", 1)],
                                 "name string, dno int")


def test_join_is_a_bag_with_repeats_on_both_sides(spark):
    got = rows(rel.employee_department_pairs(_employees(spark), _departments(spark)))
    expected = [(1, e, d) for e in ["Ann", "Ann", "Éva"] for d in ["Ops", "Ops2", "Ops"]] + [(0, "  Bob ", "Zero")]
    assert_same_bag(got, expected)


def test_untyped_join_compares_text(spark):
    # Made-up text lines.
    emp = spark.createDataFrame([("A,07,x y",), ("B,7,z",), ("C, 7,w",), ("D,,q",), ("",)], "line string")
    dep = spark.createDataFrame([("Seven,7",), ("Zero7,07",)], "line string")
    assert sorted(rows(rel.untyped_join(emp, dep))) == [("A", "Zero7", "x y"), ("B", "Seven", "z")]


def test_group_average_with_null_key_nan_and_all_null(spark):
    df = spark.createDataFrame([(1, 1.0), (1, 2.0), (1, None), (None, 4.0), (2, None), (3, float("nan")), (3, 1.0)],
                               "key int, value double")
    got = dict(rows(relational.group_average(df, ["key"], "value")))
    assert got[1] == 1.5 and got[None] == 4.0 and got[2] is None and math.isnan(got[3])


def test_table_reload_replaces_contents(spark, scratch):
    drop_table(spark, "never_created_table")
    data = _employees(spark)
    first = replace_table(spark, "emp_t", "name STRING, dno INT, address STRING", f"{scratch}/emp", data, loads=2)
    assert_same_bag(rows(first), rows(data))
    again = replace_table(spark, "emp_t", "name STRING, dno INT, address STRING", f"{scratch}/emp2", data)
    assert_same_bag(rows(again), rows(data))


def test_first_n_per_group(spark):
    df = spark.createDataFrame([(b, i) for b in range(3) for i in range(10)], "block int, line_no int")
    got = rows(relational.first_n(df, 2, ["line_no"], per="block").orderBy("block", "line_no"))
    assert got == [(0, 0), (0, 1), (1, 0), (1, 1), (2, 0), (2, 1)]
    assert rows(relational.first_n(df, 3, ["line_no", "block"])) == [(0, 0), (1, 0), (2, 0)]


def test_headcount_counts_shared_dno_for_each_department(spark, tables):
    got = rel.department_headcount(spark, tables)
    per_dno = dict(rows(got.groupBy("dno").agg(F.max("employees"))))
    employees = rel.load(spark, tables, "employees")
    assert per_dno[14] == employees.where("dno = 14").count()


def test_named_tables_keep_every_text(spark, scratch):
    texts = ["A\rB", "A\nB", "\r\n", "", None, " pad ", '"q"', '""', "a,b", "\\", "\\n", "\\e", "\\N", "\\b\\n\n", "é\t日本", "'", "#x", '"a\nb",\\"']
    rows = [(t, i, t) for i, t in enumerate(texts)] + [(None, None, None), ("", None, "")]
    data = spark.createDataFrame(rows, "name string, dno int, address string")
    found = replace_table(spark, "text_t", "name STRING, dno INT, address STRING", f"{scratch}/t", data, loads=2)
    assert sorted(map(tuple, found.collect()), key=repr) == sorted(rows, key=repr)
    assert spark.sql("SELECT count(*) FROM text_t WHERE name = ''").first()[0] == 2
    drop_table(spark, "text_t")
    assert not spark.catalog.tableExists("text_t") and not spark.catalog.tableExists("text_t_lines")
