"""Distance expressions for 2-D points.

Distances are written as ``dx*dx + dy*dy`` (and its square root) rather than ``pow`` or
``hypot``, so every engine that evaluates the same IEEE operations in the same order
produces bit-identical values, which matters when ties decide an assignment.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def squared_distance(x: Column | str, y: Column | str, cx: Column | str, cy: Column | str) -> Column:
    dx = _col(x) - _col(cx)
    dy = _col(y) - _col(cy)
    return dx * dx + dy * dy


def euclidean(x: Column | str, y: Column | str, cx: Column | str, cy: Column | str) -> Column:
    return F.sqrt(squared_distance(x, y, cx, cy))


def is_finite_point(x: Column | str = "x", y: Column | str = "y") -> Column:
    """Both coordinates are finite numbers."""
    # NaN counts as greater than any number.
    return (F.abs(_col(x)) < float("inf")) & (F.abs(_col(y)) < float("inf"))


def is_valid_point(x: Column | str = "x", y: Column | str = "y") -> Column:
    """Both coordinates present and not NaN; only such rows take part in clustering."""
    xc, yc = _col(x), _col(y)
    return xc.isNotNull() & yc.isNotNull() & ~F.isnan(xc) & ~F.isnan(yc)
