"""riverbed: stream analytics on Spark DataFrames and Structured Streaming.

The package turns topic dumps, files and database tables into the results of a
set of small streaming applications (an election tally, house-price windows, a
location game, sensor monitoring, a message feed, web-shop walkthrough feeds and
word counts). Every operator is a ``DataFrame -> DataFrame`` or
``Column -> Column`` function that works on batch and, where Spark allows it, on
streaming DataFrames alike.

Layout:

* ``riverbed.sources``   -- topic envelopes, files, JDBC tables, Kafka options
* ``riverbed.functions`` -- column expressions (text, JSON, time, geometry)
* ``riverbed.operators`` -- dedup, changelog tables, joins, aggregates, windows,
  reshaping and model training
* ``riverbed.streaming`` -- running, checkpointing and sinking streaming queries
* ``riverbed.plans``     -- one function per application query, taking
  ``(spark, data_dir)`` and returning a DataFrame
"""

__version__ = "0.1.0"
