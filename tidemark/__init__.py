"""tidemark: change-data-capture analytics on Spark.

The library lands change streams into an append-only change log, turns the
log plus a bulk baseline into typed changes, a versioned history (type-2
slowly changing dimension) and point-in-time snapshots, replicates message
streams into typed tables, and loads delimited files in bulk or as they
arrive.  Everything is expressed with DataFrames, Spark SQL and Structured
Streaming so that Catalyst plans it and executors run it.

Subpackages:

* ``functions`` - column expressions: JSON envelopes, image merge, type
  conversion, text and time helpers.
* ``operators`` - DataFrame to DataFrame transforms: history, snapshots,
  change capture, shaping, audits.
* ``sources`` - readers for text, delimited shards and streams.
* ``sinks`` - table creation, appends, routing, rejects, views, JDBC.
* ``streaming`` - checkpointed micro-batch jobs.
* ``plans`` - end-to-end jobs over a folder of Parquet tables.
"""

__version__ = "0.1.0"
