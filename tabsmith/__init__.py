"""tabsmith: tabular profiling, preparation and modelling as Spark DataFrame jobs.

The library is organised as:

* ``functions``  – column expressions (strict numeric casts, rounding, keyed hashing);
* ``sources``    – reading and writing tables, CSV and zipped CSV deliveries;
* ``operators``  – DataFrame -> DataFrame building blocks (profiles, tiles, splits,
  features, models, metrics, explanations);
* ``streaming``  – Structured Streaming jobs with restart-safe sinks;
* ``plans``      – the credit-limit and churn jobs composed from the above, each a
  function of ``(spark, source_dir)`` returning a DataFrame.
"""

from tabsmith.workspace import Workspace

__all__ = ["Workspace"]
__version__ = "0.1.0"
