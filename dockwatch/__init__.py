"""dockwatch: bike-share station availability analytics on Spark.

The package loads raw station feeds (JSON archives, delimited station lists)
into Parquet tables, finds every period in which a station had no bikes and
turns those outages into time series, rollups, histograms and densities, all
as ordinary Spark DataFrames.

Layout:

* ``functions``  column expressions (time, positions, decimal commas)
* ``sources``    readers and writers: archive lines and files, delimited
                 station lists, stored tables
* ``operators``  reusable distributed building blocks: run detection, NTILE,
                 exact quantiles, histograms, binned densities, intervals
* ``plans``      the analyses themselves, DataFrame in, DataFrame out
* ``streaming``  Structured Streaming versions of ingest and state upkeep
* ``jobs``       one ``(spark, data_dir)`` entry point per named report
"""

__version__ = "0.1.0"
