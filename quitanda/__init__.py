"""quitanda: a Spark-native retail sales analytics library.

It loads raw order, product, customer, calendar and target tables into a
validated trusted layer, builds monthly sales marts and a regional
best-seller ranking from them, and checks both layers with composable
data-quality rules. Every operator is a plain function over Spark
DataFrames built from native expressions, so Catalyst plans the work and
it scales with the cluster.
"""

__version__ = "0.1.0"
