"""driftwatch: data-drift analytics and model-failure prediction on Spark.

The library compares many batches of rows with one baseline table at once,
using the Population Stability Index, the two-sample Kolmogorov-Smirnov test
and the Jensen-Shannon distance, and turns those metrics into a failure
probability for a deployed classifier.

Layout:

- ``sources``   declared schemas, readers and writers
- ``functions`` column expressions (cleaning, keyed randomness, statistics)
- ``operators`` DataFrame-in, DataFrame-out building blocks
- ``plans``     end-to-end jobs over named tables, taking ``(spark, data_dir)``
- ``streaming`` Structured Streaming versions of the monitoring jobs
"""

__all__ = ["operators", "sources", "functions", "plans", "streaming"]
