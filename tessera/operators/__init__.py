"""Relational, degree, clustering, graph, quality and sketch operators over DataFrames."""
