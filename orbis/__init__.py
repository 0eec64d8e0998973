"""orbis: retail popularity and k-center clustering with outliers on Spark.

Two families of work, both expressed as DataFrame plans:

* popularity of products over invoice rows (distinct buyers per product,
  per country, top-N rankings, incremental and streaming upkeep), and
* k-center clustering with outliers over point tables of any dimension
  (distance joins, farthest-first traversal, weighted coresets, radius
  search with greedy ball covering, and scoring of center sets).
"""

__all__ = ["sources", "functions", "operators", "plans", "streaming", "session"]
