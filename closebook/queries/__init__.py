"""Every job and report, exposed as a function of ``(spark, data_dir)``.

``data_dir`` holds the standard tables (see ``schema.TABLE_SCHEMAS``) and is read-only. A query that
writes output runs its job against a new folder under ``spark.checkpoint.dir``, which makes it a
dry run of that job. The ``*_sql`` modules define equivalent DuckDB SQL queries for the tests.
"""
