"""revlens: review-sentiment analytics on Spark.

Profiling of tables (missing values, group statistics, rule anomalies, IQR
outliers), text cleaning and TF-IDF features, sentiment classifiers and
house-price regressors, scoring of request logs and drift monitoring, in
batch and as Structured Streaming jobs.  Every job is a DataFrame plan.
"""

__all__ = ["session", "sources", "functions", "operators", "plans", "streaming"]
