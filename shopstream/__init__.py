"""shopstream: e-commerce sales synthesis, ingest and analytics on Spark.

The package builds reproducible synthetic sales from customer and product
dimensions with planted trends and bad values, publishes and ingests them as
JSON messages, checks their schema and quality, and computes the breakdowns,
time series and lift scores that locate the planted trends.

Subpackages:

- ``sources``: reading and writing tables, dimension CSV files, message
  folders or Kafka topics, and relational serving tables.
- ``functions``: column expressions shared by the operators (seeded draws,
  UTC calendar arithmetic, JSON kinds, quality tests).
- ``operators``: DataFrame-to-DataFrame building blocks.
- ``plans``: complete jobs over a folder of tables, one per named query.
- ``streaming``: Structured Streaming ingest and live monitors.
"""

__all__ = ["schema"]
