"""Sales-analytics and data-quality jobs for an online shop's warehouse, written for Spark.

Raw CSV-shaped tables are exposed as a bronze layer, cleaned into typed and keyed
silver tables, joined into one enriched view and rolled up into gold reports.
A library of data-quality checks returns its violations as DataFrames.
"""

from ledgerline.params import RunParams

__all__ = ["RunParams"]
