"""riskframe: multi-source burnout-risk modelling on Spark.

The library aligns unlike survey sources to one schema with a binary target, profiles and
imputes missing values, ranks correlations, engineers features, splits by class, rebalances
the minority class, trains boosted-tree models with ``pyspark.ml`` and scores typed-in
profiles into risk tiers with factor flags and advice codes.  Every step is a DataFrame plan;
data-dependent choices (fill values, indicator columns, one-hot vocabularies, vote weights)
are taken in a fit step, kept as small tables, and applied as pure projections.
"""

__all__ = ["session", "sources", "functions", "operators", "plans", "streaming"]
