"""Jobs and named queries.

Each module holds the batch jobs of one area (they write their outputs) and
query functions of ``(spark, data_dir)`` that read the named Parquet tables in
``data_dir`` and return the result as a lazy DataFrame.
"""
