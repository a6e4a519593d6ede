"""Named queries. Each takes a SparkSession and the input data directory and returns a DataFrame.

Queries that also write data take an optional `output` directory, which defaults to a new
directory under the session's checkpoint directory.
"""
