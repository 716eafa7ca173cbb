"""Jobs: each reads the project tables from a folder and composes the operators.

Every job is a function ``(spark, data_dir) -> DataFrame`` so it can be run by
hand, scheduled, or timed.
"""
