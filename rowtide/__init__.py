"""rowtide: change-data-capture replication on Spark DataFrames.

A topic of database row-change messages (one JSON envelope per record) is parsed,
routed from sharded physical tables to logical tables, keyed, versioned and applied
to one replica per logical table.  Every step is a DataFrame transformation, so the
same code serves bounded replays and Structured Streaming micro-batches.

Layout of the package:

- ``sources``    reading the topic (Parquet/Kafka, batch or stream), snapshots, JDBC
- ``functions``  column expressions: table-name routing, type texts, version order
- ``operators``  DataFrame-to-DataFrame steps: parsing, keys, versions, apply, schema
- ``tables``     the replica, side-table, change-log and reject storage on Parquet
- ``streaming``  micro-batch replication and continuous reports
- ``plans``      the named jobs that read a folder of tables and return a result
"""

__all__ = ["__version__"]

__version__ = "0.1.0"
