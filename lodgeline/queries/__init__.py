"""Built-in jobs and reports over a directory of input tables.

Each is a function of `(spark, data_dir)` that returns a DataFrame. Those that publish tables also take an
`output_dir`, which defaults to a scratch directory that exists for the lifetime of the Spark application.

Where a result can be expressed in plain SQL, a constant next to the function holds a DuckDB reference query. It is
written for clarity rather than scale, and the tests compare the two results.
"""
