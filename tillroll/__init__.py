"""tillroll: retail invoice-line analytics on Apache Spark.

Loads raw invoice-line exports, profiles their quality, normalises them into
products, customers, invoices and invoice lines, and computes product
rankings, RFM segments, cohort retention and revenue trends.  Every job is a
DataFrame transformation that Spark plans and distributes; money is exact
decimal arithmetic and every ordering has a deterministic tie-break.
"""

__all__ = ["functions", "sources", "operators", "plans", "streaming"]
