"""End-to-end jobs over named tables; each takes ``(spark, data_dir)``."""
