"""Bronze layer: raw rows passed through untouched, stamped with the load time.

Bronze is lazy: it is a view over the landing table, so no data moves until a
silver table reads it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame

from ledgerline.params import RunParams


def bronze(raw: DataFrame, params: RunParams) -> DataFrame:
    """Every raw column unchanged, in order, plus ``load_ts`` = the run time."""
    return raw.select(*raw.columns, params.load_ts().alias("load_ts"))


bronze_sales_fact = bronze
bronze_customers = bronze
bronze_products = bronze
bronze_product_category = bronze
