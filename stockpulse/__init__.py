"""stockpulse: Spark jobs for a stock lookup and trading service.

The service answers stock lookups with a price summary and prices buy and sell
requests from the newest quote.  Every request becomes a JSON event on a topic;
streaming jobs land the events in Parquet tables, and batch reports rank the
most checked, bought and sold stocks.  This package rebuilds each of those
steps as DataFrame transformations so that the same code runs on a laptop and
on a large cluster:

* ``sources``   reading tables, topics and the catalog; publishing events
* ``functions`` column expressions shared by the operators
* ``operators`` DataFrame -> DataFrame transformations (reports, ingest rules,
                request routing, price analytics, data-quality checks)
* ``plans``     named jobs: ``job(spark, data_dir) -> DataFrame``
* ``streaming`` Structured Streaming jobs with checkpointed progress
"""

__version__ = "0.1.0"
