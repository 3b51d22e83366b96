"""geopulse: news-event analytics on Spark.

Turns two daily news feeds (coded events and theme-tagged documents) into
per-country stability and tone indicators, builds time-series features,
fits per-country forecasts, clusters themes and raises threshold alerts.
Every step is a DataFrame transformation; the heavy lifting runs on Spark.

Sub-packages:

* ``sources``   - readers and writers: Parquet tables, archives, CSV, JDBC, HTML links
* ``functions`` - scalar column expressions (parsing, calendar, text)
* ``operators`` - DataFrame-to-DataFrame building blocks (joins, aggregates, windows, models)
* ``plans``     - end-to-end jobs that read a data folder and return the result
* ``streaming`` - incremental versions of the ingest and index jobs
"""

__version__ = "0.1.0"
