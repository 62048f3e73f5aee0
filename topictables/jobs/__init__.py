"""Ready-to-run jobs over a directory of the service's tables.

Each job takes a SparkSession and that directory and returns a DataFrame. Other parameters are optional.
Jobs that write take an `output` directory, which defaults to a new directory under
`spark.checkpoint.dir`. Streaming jobs return once they have processed all available input, and resume
where they left off when rerun with the same `output`.
"""
