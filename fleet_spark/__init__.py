"""fleet_spark: Spark-native analytics for a rental vehicle fleet.

Two flows run on Spark DataFrames and MLlib:

* profitability and pricing: maintenance invoices become a vehicle master and
  a vehicle-month cost table, then total cost of ownership and estimated profit
  per segment and city; rental listings become rent factors and a rent model.
* segmentation and churn: vehicle-month activity becomes recency, frequency
  and spend features, rule tiers and K-means clusters, churn models and a
  ranked risk list.

Operators are plain functions from DataFrames to DataFrames; reading and
writing stay in ``fleet_spark.sources``; whole jobs live in ``fleet_spark.plans``.
"""

__version__ = "0.1.0"
