"""End-to-end jobs over a folder of raw tables (one ``<table>.parquet`` each).

Every job is a function ``job(spark, data_dir) -> DataFrame``; jobs that
publish a table also write it under the session's shared work folder.
"""
