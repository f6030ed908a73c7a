"""ledgerflow: load and analyse mobile-money transaction feeds on Apache Spark.

The library turns raw delivered CSV lines into a typed transaction fact table with
deterministic keys, loads it in batch or as a stream, and offers fraud features,
summaries, graph analytics and data-quality checks on top. Every function takes and
returns Spark DataFrames; the caller owns the SparkSession.
"""

__all__ = ["schema", "functions", "sources", "operators", "plans", "streaming"]
