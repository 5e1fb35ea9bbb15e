"""Ready-made questions: each takes a session and a folder of Parquet tables and returns a DataFrame.

A query that stores something does so in a new warehouse under the session's shared folder.

Where SQL can state a query's result, a constant beside the query does, in DuckDB's dialect and as
plainly as possible. The tests hold the query to it.
"""
