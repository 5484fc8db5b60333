"""Jobs and reports over a folder of pipeline tables.

Every function here takes ``(spark, tables_dir)`` -- the folder holding
``recordings.parquet``, ``shard_rows.parquet`` and the other tables named in
:mod:`memoflow.sources.tables` -- and returns a DataFrame.
"""
