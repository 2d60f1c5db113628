"""Employee/department joins, grouped averages and named-table loads."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.functions.text import field, read_text, split_fields
from tessera.operators import relational
from tessera.plans.tables import SCHEMAS, load
from tessera.session import cut_lineage, new_work_dir, table_path
from tessera.sources.delimited import read_delimited, write_delimited, write_lines
from tessera.sources.raw_lines import lines_of_kind
from tessera.sources.tables import replace_table


def employee_department_pairs(employees: DataFrame, departments: DataFrame) -> DataFrame:
    """``dno, ename, dname`` for every employee/department pair with equal non-null dno."""
    return relational.equi_join(
        employees, departments, "dno", "dno",
        [F.col("l.dno").alias("dno"), F.col("l.name").alias("ename"), F.col("r.name").alias("dname")])


def employee_department_job(spark: SparkSession, employees_path: str, departments_path: str,
                            out_path: str) -> DataFrame:
    """Join the two tables and write one ``dno<TAB>ename dname`` line per pair.

    The pairs are computed once into a Parquet table in the shared folder; the lines are
    written from it and it is returned, so both agree without an executor-side cache.
    """
    employees = spark.read.schema(SCHEMAS["employees"]).parquet(employees_path)
    departments = spark.read.schema(SCHEMAS["departments"]).parquet(departments_path)
    pairs = _stored(spark, employee_department_pairs(employees, departments), "join-pairs")
    write_lines(pairs, out_path, F.concat_ws("\t", F.col("dno").cast("string"),
                                             F.concat_ws(" ", "ename", "dname")))
    return pairs


def _stored(spark: SparkSession, df: DataFrame, purpose: str) -> DataFrame:
    """Write ``df`` once to a new Parquet folder below the shared folder and read it back."""
    path = new_work_dir(spark, purpose)
    df.write.mode("errorifexists").parquet(path)
    return spark.read.parquet(path)


def employee_department_join(spark: SparkSession, tables_dir: str, out_path: str | None = None) -> DataFrame:
    """Inner equi-join of employees and departments on department number."""
    return employee_department_job(spark, table_path(tables_dir, "employees"),
                                   table_path(tables_dir, "departments"),
                                   out_path or new_work_dir(spark, "employee-department"))


EMPLOYEE_DEPARTMENT_JOIN_SQL = """
SELECT e.dno AS dno, e.name AS ename, d.name AS dname
FROM employees e JOIN departments d ON e.dno = d.dno
"""


def join_formatted_lines(spark: SparkSession, tables_dir: str, out_path: str | None = None) -> DataFrame:
    """Employee/department pairs as ``ename dname`` lines written to a text folder."""
    out = out_path or new_work_dir(spark, "join-lines")
    pairs = employee_department_pairs(load(spark, tables_dir, "employees"), load(spark, tables_dir, "departments"))
    lines = cut_lineage(pairs.select(F.concat_ws(" ", "ename", "dname").alias("line")))
    write_lines(lines, out, "line")
    return lines


JOIN_FORMATTED_LINES_SQL = """
SELECT e.name || ' ' || d.name AS line
FROM employees e JOIN departments d ON e.dno = d.dno
"""


def department_headcount(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Employee rows per department (distinct name and dno), zero for empty departments.

    Employees are counted per dno before the join, so a department number holding a
    large share of all employees reaches the join as a single row.
    """
    employees = load(spark, tables_dir, "employees")
    departments = load(spark, tables_dir, "departments").where(F.col("dno").isNotNull()).distinct()
    counts = relational.count_by(employees.where(F.col("dno").isNotNull()), "dno", out="employees")
    return (departments.join(counts, "dno", "left")
            .select(F.col("name").alias("dname"), "dno",
                    F.coalesce("employees", F.lit(0)).cast("bigint").alias("employees")))


DEPARTMENT_HEADCOUNT_SQL = """
SELECT d.name AS dname, d.dno AS dno, CAST(coalesce(c.n, 0) AS BIGINT) AS employees
FROM (SELECT DISTINCT name, dno FROM departments WHERE dno IS NOT NULL) d
LEFT JOIN (SELECT dno, count(*) AS n FROM employees WHERE dno IS NOT NULL GROUP BY dno) c
  ON d.dno = c.dno
"""


def untyped_join(employee_lines: DataFrame, department_lines: DataFrame) -> DataFrame:
    """Join text lines on the department field compared as text: ``ename, dname, address``."""

    def fields(lines: DataFrame, names: list[str]) -> DataFrame:
        parts = split_fields(F.col("line"))
        return (lines.where(F.col("line") != F.lit(""))
                .select(*[read_text(field(parts, i + 1)).alias(n) for i, n in enumerate(names)]))

    employees = fields(employee_lines, ["name", "dno", "address"])
    departments = fields(department_lines, ["name", "dno"])
    return relational.equi_join(employees, departments, "dno", "dno",
                                [F.col("l.name").alias("ename"), F.col("r.name").alias("dname"),
                                 F.col("l.address").alias("address")])


def employee_department_join_untyped(spark: SparkSession, tables_dir: str,
                                     out_path: str | None = None) -> DataFrame:
    """Untyped join of employee and department text lines; writes ``ename,dname,address``."""
    lines = load(spark, tables_dir, "raw_lines")
    pairs = _stored(spark, untyped_join(lines_of_kind(lines, "employees"), lines_of_kind(lines, "departments")),
                    "untyped-pairs")
    write_delimited(pairs, out_path or new_work_dir(spark, "untyped-join"))
    return pairs


EMPLOYEE_DEPARTMENT_JOIN_UNTYPED_SQL = """
WITH e AS (
  SELECT nullif(string_split(rtrim(line, ','), ',')[1], '') AS name,
         nullif(string_split(rtrim(line, ','), ',')[2], '') AS dno,
         nullif(string_split(rtrim(line, ','), ',')[3], '') AS address
  FROM raw_lines WHERE starts_with(path, 'employees/') AND line <> ''),
d AS (
  SELECT nullif(string_split(rtrim(line, ','), ',')[1], '') AS name,
         nullif(string_split(rtrim(line, ','), ',')[2], '') AS dno
  FROM raw_lines WHERE starts_with(path, 'departments/') AND line <> '')
SELECT e.name AS ename, d.name AS dname, e.address AS address
FROM e JOIN d ON e.dno = d.dno
"""


def employee_department_table_join(spark: SparkSession, tables_dir: str,
                                   location: str | None = None) -> DataFrame:
    """Join names through named delimited tables that are dropped, declared and reloaded."""
    base = location or new_work_dir(spark, "tables")
    replace_table(spark, "Employee", "name STRING, dno INT, address STRING", f"{base}/employee",
                  load(spark, tables_dir, "employees"))
    replace_table(spark, "Department", "name STRING, dno INT", f"{base}/department",
                  load(spark, tables_dir, "departments"))
    return spark.sql("""
        SELECT e.name AS ename, d.name AS dname
        FROM Employee e JOIN Department d ON e.dno = d.dno""")


EMPLOYEE_DEPARTMENT_TABLE_JOIN_SQL = """
SELECT e.name AS ename, d.name AS dname
FROM employees e JOIN departments d ON e.dno = d.dno
"""


def grouped_average_job(spark: SparkSession, readings_path: str, out_path: str) -> DataFrame:
    """Mean value per key; writes ``key<TAB>mean`` lines and returns them as read back."""
    readings = spark.read.schema(SCHEMAS["readings"]).parquet(readings_path)
    write_delimited(relational.group_average(readings, ["key"], "value"), out_path, sep="\t")
    return read_delimited(spark, out_path, "key int, mean double", sep="\t")


def grouped_average(spark: SparkSession, tables_dir: str, out_path: str | None = None) -> DataFrame:
    """Mean of the non-null values per key, NULL key included."""
    return grouped_average_job(spark, table_path(tables_dir, "readings"),
                               out_path or new_work_dir(spark, "grouped-average"))


GROUPED_AVERAGE_SQL = """
SELECT key, avg(value) AS mean FROM readings GROUP BY key
"""


def table_load_overwrite(spark: SparkSession, tables_dir: str, table: str = "readings_table",
                         location: str | None = None) -> DataFrame:
    """Declare a delimited table, load the readings into it twice with overwrite, return it."""
    return replace_table(spark, table, "key INT, value DOUBLE", location or new_work_dir(spark, table),
                         load(spark, tables_dir, "readings"), loads=2)


TABLE_LOAD_OVERWRITE_SQL = """
SELECT key, value FROM readings
"""
