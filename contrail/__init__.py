"""contrail: flight-booking analytics on Spark.

Every report is a lazy function from DataFrames to a DataFrame, built from
built-in Spark SQL expressions so that Catalyst can prune columns, push filters
into the Parquet scan and plan partial aggregation. Sources read the booking
store and the raw delivered CSV feed; sinks write the CSV reports.

Sub-packages:

* ``functions`` - column expressions (date parsing, Java-style splitting, ids)
* ``sources``   - table readers, the delivered-feed CSV parser, CSV sinks
* ``operators`` - reusable distributed building blocks (pair expansion,
  itinerary folds, top-k, graph iterations, sketches)
* ``plans``     - the reports themselves
* ``streaming`` - Structured Streaming versions of the feed jobs
"""

__version__ = "0.1.0"
