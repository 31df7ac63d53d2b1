"""Ready-made plans over a table set: each takes ``(spark, tables_dir)``.

A table set is a folder with ``link_lines.parquet``, ``title_lines.parquet``,
``link_records.parquet``, ``link_changes.parquet`` and ``page_flags.parquet``.
"""
