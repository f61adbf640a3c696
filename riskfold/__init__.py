"""riskfold: customer credit-risk scoring on Spark.

Transactions become one row per customer (aggregates, recency / frequency /
monetary values, most common categories), a proxy high-risk label is derived
by k-means on RFM, features are screened with Weight of Evidence and
Information Value, classifiers are tuned with cross-validation, and customers
or JSON requests (batch or stream) are scored on a 300-850 scale.

Every operator is a function from DataFrame to DataFrame built on the
DataFrame API and ``pyspark.ml``; the ``plans`` package wires them into jobs
that read a folder of tables and write their results.
"""

__version__ = "0.1.0"
