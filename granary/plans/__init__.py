"""End-to-end jobs bound to the project's tables.

Every job takes ``(spark, base_dir)`` with ``base_dir`` the folder holding one Parquet
file per table and returns a DataFrame; jobs that write reports, CSV, landed text or
stream sinks put them in a fresh folder under ``spark.checkpoint.dir``.  Each module
also keeps DuckDB SQL statements of the results that SQL can state.
"""
