"""Field rules for delimited text, validation, quarantine and round trips."""

from __future__ import annotations

import math
import os

import pytest
from pyspark.sql import functions as F

from tessera.functions.text import read_double, read_integer, split_fields
from tessera.sources.centroids import centroid_lines
from tessera.sources.delimited import read_delimited, write_delimited
from tessera.sources.raw_lines import first_invalid, parse_kind, stored_records, with_validity, write_validated
from tests.helpers import assert_same_bag, rows


def _one_col(spark, values):
    return spark.createDataFrame([(v,) for v in values], "t string")


def test_split_drops_trailing_empty_fields(spark):
    lines = ["a,b,,", ",,", "a", "a,,b", "", " , "]
    got = [r[0] for r in _one_col(spark, lines).select(split_fields("t")).collect()]
    assert got == [["a", "b"], [], ["a"], ["a", "", "b"], [], [" ", " "]]


def test_integers_are_strict(spark):
    values = ["7", "-7", "07", " 7", "7 ", "+7", "0x1F", "12.0", "", "-", "\ufeff7", "7\r",
              "2147483648", "9223372036854775807", "9223372036854775808", None]
    df = _one_col(spark, values)
    got = df.select(read_integer(F.col("t"), "int").alias("i"), read_integer(F.col("t"), "bigint").alias("b"))
    ints = [tuple(r) for r in got.collect()]
    assert [i for i, _ in ints] == [7, -7, 7, None, None, None, None, None, None, None, None, None,
                                    None, None, None, None]
    assert [b for _, b in ints][12:15] == [2147483648, 9223372036854775807, None]


def test_doubles_are_finite_decimals_or_nan(spark):
    values = ["1.5", "-0.0", "1e3", "1.0E7", ".5", "12.", "NaN", "nan", "Infinity", "1e400", "12.x",
              "0x1F", "\\N", "-", "", " 1.5", "1.5\r", "+2"]
    got = [r[0] for r in _one_col(spark, values).select(read_double(F.col("t"))).collect()]
    assert got[:6] == [1.5, -0.0, 1000.0, 1.0e7, 0.5, 12.0]
    assert math.copysign(1.0, got[1]) == -1.0
    assert math.isnan(got[6])
    assert got[7:17] == [None] * 10
    assert got[17] == 2.0


def _raw(spark, lines):
    """Made-up raw lines for the tests: (path, line_no, line)."""
    return spark.createDataFrame(lines, "path string, line_no bigint, line string")


def test_parse_points_keeps_one_row_per_non_empty_line(spark):
    raw = _raw(spark, [("points/a.txt", 1, "1.5,2.5"), ("points/a.txt", 2, ""), ("points/a.txt", 3, "1.5"),
                       ("points/a.txt", 4, "1.5,2.5,extra"), ("points/a.txt", 5, '"1.5,2.5"'),
                       ("points/a.txt", 6, "\ufeff1.5,2.5"), ("points/a.txt", 7, "   "),
                       ("edges/e.txt", 1, "1,2")])
    got = rows(parse_kind(raw, "points"))
    assert_same_bag(got, [("points/a.txt", 1, 1.5, 2.5), ("points/a.txt", 3, 1.5, None),
                          ("points/a.txt", 4, 1.5, 2.5), ("points/a.txt", 5, None, None),
                          ("points/a.txt", 6, None, 2.5), ("points/a.txt", 7, None, None)])


def test_parse_adjacency_lists(spark):
    raw = _raw(spark, [("adjacency/a", 1, "1,2,3,2"), ("adjacency/a", 2, "5"), ("adjacency/a", 3, "6,x,7,"),
                       ("adjacency/a", 4, "q,1")])
    got = rows(parse_kind(raw, "adjacency").select("line_no", "id", "adjacent"))
    assert sorted(got) == [(1, 1, [2, 3, 2]), (2, 5, []), (3, 6, [None, 7]), (4, None, [1])]


def test_validation_and_quarantine(spark, scratch):
    raw = _raw(spark, [("employees/e", 1, "Ann,07,1 Main St"), ("employees/e", 2, "Bob,x,2 Main St"),
                       ("employees/e", 3, "Cy,3"), ("departments/d", 1, "Ops,3"), ("departments/d", 2, "Ops,3,"),
                       ("readings/r", 1, "3,NaN"), ("readings/r", 2, "3,1e400"), ("readings/r", 3, ""),
                       ("adjacency/a", 1, "4"), ("adjacency/a", 2, ",,"), ("centroids/c", 1, "1,2")])
    checked = with_validity(raw)
    bad = sorted((r["path"], r["line_no"]) for r in checked.where(~F.col("valid")).collect())
    assert bad == [("adjacency/a", 2), ("employees/e", 2), ("employees/e", 3), ("readings/r", 2),
                   ("readings/r", 3)]
    assert first_invalid(checked)[:2] == ("adjacency/a", 2)
    out = f"{scratch}/validated"
    quarantine = write_validated(raw, out)
    assert quarantine.count() == 5
    employees = stored_records(spark, out, "employees")
    assert rows(employees.select("name", "dno", "address")) == [("Ann", 7, "1 Main St")]
    assert sorted(rows(stored_records(spark, out, "adjacency").select("id", "adjacent"))) == [(4, [])]
    assert rows(stored_records(spark, out, "points")) == []
    with pytest.raises(ValueError, match="adjacency/a:2"):
        write_validated(raw, os.path.join(scratch, "strict"), strict=True)


def test_centroid_file_takes_first_valid_lines(spark):
    raw = _raw(spark, [("centroids/b", 1, "9,9"), ("centroids/a", 2, "NaN,1"), ("centroids/a", 1, "1,1"),
                       ("centroids/a", 3, "2,2,2"), ("centroids/a", 4, "3,3"), ("centroids/a", 5, "4,4,")])
    got = rows(centroid_lines(raw, k=3))
    assert got == [(0, 1.0, 1.0), (1, 3.0, 3.0), (2, 4.0, 4.0)]
    assert len(rows(centroid_lines(raw, k=0))) == 4
    with pytest.raises(ValueError):
        centroid_lines(_raw(spark, [("centroids/a", 1, "x,y")]), k=3)


def test_round_trip_is_bit_exact(spark, scratch):
    values = [(1, 1.5, -0.0), (2, float("nan"), 1e300), (3, None, 5e-324), (3, None, 5e-324),
              (None, 123456789.123456789, -7.25e6)]
    df = spark.createDataFrame(values, "point_id bigint, x double, y double")
    write_delimited(df, f"{scratch}/points")
    back = rows(read_delimited(spark, f"{scratch}/points", "point_id bigint, x double, y double"))

    def bits(r):
        return tuple(None if v is None else (v.hex() if isinstance(v, float) else v) for v in r)

    assert sorted(map(bits, back), key=repr) == sorted(map(bits, values), key=repr)


def test_file_readers_keep_file_order(spark, scratch):
    from tessera.sources.centroids import read_centroids
    from tessera.sources.delimited import write_lines
    from tessera.sources.raw_lines import read_adjacency

    centroid_text = spark.createDataFrame([("bad",), ("5,6",), ("1,NaN",), ("7,8",), ("9,10",)], "line string")
    write_lines(centroid_text.coalesce(1), f"{scratch}/centroids", "line")
    assert rows(read_centroids(spark, f"{scratch}/centroids", k=2)) == [(0, 5.0, 6.0), (1, 7.0, 8.0)]

    adjacency_text = spark.createDataFrame([("3,4,4",), ("5",), ("x,1",)], "line string")
    write_lines(adjacency_text.coalesce(1), f"{scratch}/adjacency", "line")
    got = read_adjacency(spark, f"{scratch}/adjacency").orderBy("path", "block_start", "row")
    assert [(r["id"], r["adjacent"]) for r in got.collect()] == [(3, [4, 4]), (5, []), (None, [1])]


def test_strict_read_names_the_first_bad_line(spark, scratch):
    from tessera.sources.delimited import write_lines

    # Made-up readings lines, one with a bad number and one with an extra field.
    text = spark.createDataFrame([("1,2.5",), ("2,abc",), ("3,4.0,extra",), ("",)], "line string")
    write_lines(text.coalesce(1), f"{scratch}/readings", "line")
    lenient = sorted(rows(read_delimited(spark, f"{scratch}/readings", "key int, value double")),
                     key=lambda r: r[0])
    assert lenient == [(1, 2.5), (2, None), (3, 4.0)]
    with pytest.raises(ValueError, match="2,abc"):
        read_delimited(spark, f"{scratch}/readings", "key int, value double", strict=True)


def test_files_keep_carriage_returns_like_lines(spark, scratch):
    from tessera.sources.raw_lines import read_adjacency

    path = os.path.join(scratch, "crlf.txt")
    with open(path, "wb") as f:
        f.write(b"1,2,\r\n3,4\r\n5,6,,\n")
    df = spark.createDataFrame([("1,2,\r",), ("3,4\r",), ("5,6,,",)], "line string")
    fields = [r[0] for r in df.select(split_fields("line")).collect()]
    assert fields == [["1", "2", "\r"], ["3", "4\r"], ["5", "6"]]
    assert [tuple(r) for r in read_adjacency(spark, path).orderBy("row").select("id", "adjacent").collect()] == [
        (1, [2, None]), (3, [None]), (5, [6])]
