"""End-to-end jobs over a folder of tables.

Every job takes ``(spark, tables_dir, **options)`` and returns a DataFrame; the
folder holds one Parquet dataset per table (``signal_messages``,
``thrift_messages``, ``key_lines``, ``offset_commits``, ``job_profiles``).
"""
