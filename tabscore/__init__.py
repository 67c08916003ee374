"""Feature engineering, scorecard statistics and binary classification on Apache Spark.

The package provides column expressions (``functions``), DataFrame transformations (``operators``),
estimators (``models``), readers and writers (``sources``) and streaming variants (``streaming``).
``plans`` combines them into runnable jobs.
"""

__version__ = "0.1.0"
