"""Batch jobs.

A job is a function of ``(spark, data_dir)`` that returns a DataFrame. Jobs that publish tables
also take an ``output_dir``. Each module has a companion ``<module>_sql.py`` with reference queries
in plain DuckDB SQL, and the tests compare the job output against them.
"""
