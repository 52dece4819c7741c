"""Standard analytics queries, each a function taking a SparkSession and a data directory.

The directory contains ``feed_actions.parquet``, ``message_actions.parquet`` and the other tables
listed in ``inputs``, which also defines the dates and experiment arms these queries use. Queries
that run a job write to a new path under the shared checkpoint directory. The ``*_sql`` modules
provide equivalent DuckDB SQL, and the tests check each query against its reference SQL.
"""
