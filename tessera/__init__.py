"""tessera: batch clustering, graph partitioning and relational jobs on Spark DataFrames.

The library is a set of plain functions, DataFrame in and DataFrame out:

* ``tessera.functions`` - column expressions (distances, strict text-field readers, line formats).
* ``tessera.sources``   - text readers and writers, named delimited tables, raw-line validation.
* ``tessera.operators`` - relational, degree, clustering, graph and sketch operators.
* ``tessera.plans``     - end-to-end jobs that read a folder of Parquet tables and run one analysis.
* ``tessera.streaming`` - Structured Streaming versions of the incremental jobs.

``python -m tessera --help`` lists the batch jobs that run from the command line.
"""

__all__ = ["functions", "sources", "operators", "plans", "streaming"]
