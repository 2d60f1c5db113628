"""Ordered centroid side tables.

Every task needs the whole set to assign its points, so the readers bring it to the driver.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tessera.functions.text import field, read_double, split_fields
from tessera.sources.delimited import layout_is_valid
from tessera.sources.raw_lines import FILE_ORDER, LAYOUTS, lines_of_files


def centroid_lines(lines: DataFrame, k: int = 100, order: tuple[str, ...] = ("path", "line_no")) -> DataFrame:
    """The first ``k`` valid ``x,y`` lines in file order as ``cid, cx, cy``.

    ``k = 0`` keeps every valid line. A line is valid when it
    has exactly two fields that both read as doubles other than NaN; invalid lines are
    skipped and do not count. ``cid`` is the 0-based position among the kept lines.
    Raises when no line is valid.
    """
    fields = split_fields(F.col("line"))
    x, y = read_double(field(fields, 1)), read_double(field(fields, 2))
    valid = (lines.where(layout_is_valid(F.col("line"), fields, LAYOUTS["centroids"]))
             .select(*order, x.alias("cx"), y.alias("cy"))
             .where(~F.isnan("cx") & ~F.isnan("cy")))
    ordered = valid.orderBy(*order)
    rows = (ordered.limit(k) if k > 0 else ordered).collect()
    if not rows:
        raise ValueError("no valid centroid line: refusing to return an empty centroid set")
    spark = lines.sparkSession
    table = spark.createDataFrame(
        [(i, float(r["cx"]), float(r["cy"])) for i, r in enumerate(rows)], "cid int, cx double, cy double")
    return table


def read_centroids(spark, path: str, k: int = 100) -> DataFrame:
    """The first ``k`` valid lines of centroid text files (file order) as ``cid, cx, cy``."""
    return centroid_lines(lines_of_files(spark, path), k, order=FILE_ORDER)


def centroid_set(centroid_sets: DataFrame, set_name: str, max_cid: int | None = None) -> DataFrame:
    """Rows of one named set as ``cid, cx, cy`` (optionally only ``cid < max_cid``)."""
    rows = centroid_sets.where(F.col("set_name") == F.lit(set_name))
    if max_cid is not None:
        rows = rows.where(F.col("cid") < F.lit(max_cid))
    return rows.select("cid", "cx", "cy").dropDuplicates(["cid"])

