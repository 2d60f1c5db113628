"""Structured Streaming versions of the incremental jobs."""

from tessera.streaming.jobs import (
    grouped_average_stream,
    hourly_in_degree_stream,
    in_degree_stream,
    ingested_quarantine,
    ingested_records,
    kmeans_partials_stream,
    nearest_centroid_stream,
    raw_lines_ingest_stream,
)

__all__ = [
    "grouped_average_stream",
    "hourly_in_degree_stream",
    "in_degree_stream",
    "ingested_quarantine",
    "ingested_records",
    "kmeans_partials_stream",
    "nearest_centroid_stream",
    "raw_lines_ingest_stream",
]
