"""Jobs that compose the operators. Each takes a Spark session and a data directory.

The data directory contains the tables defined in `sources.tables`. Jobs that write output accept
an `output_dir`, which defaults to a new directory under `spark.checkpoint.dir`. Modules ending in
`_sql` contain reference queries in plain DuckDB SQL, written for clarity rather than scale; the
tests compare each job's output against them.
"""
