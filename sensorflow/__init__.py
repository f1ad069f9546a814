"""sensorflow: sensor-reading and text analytics as composable Spark DataFrame jobs.

The package turns raw message-topic records, landing-folder text files and
prose files into typed readings, routes, windows, per-sensor running folds,
word counts and store updates.  Every job is a plain function over Spark
DataFrames, so the same logic runs on a laptop in ``local[*]`` mode and on a
cluster reading many terabytes.

Layout:

* ``sources``   – readers for the raw tables, batch and streaming.
* ``functions`` – column expressions (line validation, tokens, number text).
* ``operators`` – DataFrame -> DataFrame building blocks.
* ``sinks``     – payload builders and writers for text, topics, stores.
* ``streaming`` – Structured Streaming forms of the stateful operators.
* ``plans``     – the named jobs, each a function of ``(spark, data_dir)``.
"""

__all__ = ["__version__"]
__version__ = "0.1.0"
