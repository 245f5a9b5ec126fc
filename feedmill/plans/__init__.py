"""Predefined pipelines that run the library's jobs against a data directory.

Every public function takes ``(spark, data_dir)`` and returns a DataFrame. Plans that use a streaming
job or a stored table backfill it from the full input in scratch space and return its output.

Each module has a matching ``<module>_sql`` that defines the expected results in plain DuckDB SQL for the tests.
"""
