"""End-to-end jobs. Each public function takes ``(spark, data_dir)`` and returns a DataFrame.

``data_dir`` is a folder holding the input tables as ``<name>.parquet``. Jobs that write tables
take an output folder, defaulting to a fresh folder under the session's shared
``spark.checkpoint.dir``.
"""
