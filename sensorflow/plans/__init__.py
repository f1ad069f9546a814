"""Named jobs: each is a function of ``(spark, data_dir)`` returning a DataFrame.

``data_dir`` is the folder holding the raw tables (``sensor_topic.parquet``
and friends).  The jobs only declare plans; nothing runs until the caller
collects or writes the result.
"""
