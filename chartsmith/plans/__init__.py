"""Domain jobs: every function named like a report takes ``(spark, data_dir)``."""
