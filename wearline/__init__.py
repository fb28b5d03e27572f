"""wearline: remaining-useful-life analytics for equipment telemetry on Apache Spark.

The library turns three kinds of telemetry into labeled tables with an ``RUL``
column (a censored fleet study, run-to-failure cycles and an alarm log),
prepares feature tables, makes reproducible splits and samples, trains
autoencoder, variational and contrastive representations data-parallel across
Spark partitions, and compares the resulting predictors with simple baselines.
Every result is a Spark DataFrame.
"""

__version__ = "0.1.0"
