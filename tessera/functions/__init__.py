"""Scalar column expressions shared by the operators."""

from tessera.functions.geometry import euclidean, is_valid_point, squared_distance
from tessera.functions.text import (
    delimited_line,
    field,
    format_value,
    read_double,
    read_integer,
    read_text,
    reads_as_double,
    reads_as_integer,
    split_fields,
    tuple_line,
)

__all__ = [
    "delimited_line",
    "euclidean",
    "field",
    "format_value",
    "is_valid_point",
    "read_double",
    "read_integer",
    "read_text",
    "reads_as_double",
    "reads_as_integer",
    "split_fields",
    "squared_distance",
    "tuple_line",
]
