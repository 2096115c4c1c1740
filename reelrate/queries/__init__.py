"""Predefined queries over a directory of tables. Each is a function that takes ``(spark, data_dir)``."""
