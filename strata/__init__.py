"""strata: layered batch warehouse jobs on Spark.

Raw customer and order feeds land in a bronze layer, fold into a type-2
slowly changing customer dimension and a surrogate-keyed order fact table
(silver), and roll up into a per-batch sales mart (gold) that a SQL view
serves.  Data-quality suites gate every layer, and publishing is
idempotent: partitions are replaced, dimensions are upserted.

Everything runs as DataFrame / Spark SQL plans over Parquet.
"""

__version__ = "0.1.0"
