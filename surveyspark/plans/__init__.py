"""Query plans: one function per query, each taking ``(spark, data_dir)``."""
