"""seatledger: reserved-seat ticketing analytics on Apache Spark.

The library turns an extract of a cinema chain's booking database and the log
of API requests made against it into DataFrames: sales and occupancy reports
scoped to what each manager may see, data-quality checks, bulk replays of the
booking lifecycle, and the seat-hold and waiting-room rules, in batch and as
Structured Streaming jobs.

Layout:

* ``sources``   reading and publishing tables, the request log, snapshots.
* ``functions`` column-level helpers shared by operators.
* ``operators`` DataFrame-to-DataFrame transforms, one family per module.
* ``plans``     named jobs taking ``(spark, root)``: read tables, run operators.
* ``streaming`` Structured Streaming forms of the stateful operators.
"""

__all__ = ["sources", "functions", "operators", "plans", "streaming"]
