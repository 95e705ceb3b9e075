"""Entry points ``fn(spark, path)`` for every report and job, with default parameters."""
