"""Coupon-redemption analytics on Spark.

The package turns raw coupon logs (an online action log kept as CSV text lines,
an offline record log and a log of receipts to score) into usage counts,
merchant rankings, redemption profiles and a redemption model.

Layout:

* ``functions`` - column expressions for the shared rules (missing values,
  compact dates, merchant ids, discounts, distances, labels, report text).
* ``sources`` - scans of the raw logs and the sinks (tables, CSV, text reports).
* ``operators`` - DataFrame-to-DataFrame steps: aggregations, rankings,
  profiles, sketches, features and the model.
* ``plans`` - runnable jobs of the form ``job(spark, data_dir)`` that read the
  tables, write their outputs and return a DataFrame.
* ``streaming`` - Structured Streaming versions of the online jobs.
"""

__version__ = "0.1.0"
