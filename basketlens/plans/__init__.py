"""Jobs: read a data folder, run operators, store reports.

Every job takes ``(spark, data_dir)`` where ``data_dir`` holds one Parquet
table per source name, and returns a DataFrame (lazy unless the job stores a
table, in which case it returns the stored table).
"""
