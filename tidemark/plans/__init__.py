"""End-to-end jobs over a folder of Parquet tables.

Each job takes ``(spark, tables_dir)``: ``tables_dir`` holds one
``<name>.parquet`` per input table.  Jobs return DataFrames; streaming jobs
run their stream to completion in a fresh folder under the session's
checkpoint directory and return the table they wrote.
"""
