"""Jobs: each function takes ``(spark, base)`` where ``base`` is the folder of the
stored tables, and returns the job's result DataFrame."""
