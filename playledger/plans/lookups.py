"""Batches of titles for a client to look up in the catalog API."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import desc

from playledger.operators.windows import add_row_numbers

# Keep batches small so that all records matching the requested names fit on one response page.
NAMES_PER_REQUEST = 10


def build_lookup_batches(
    sales: DataFrame, batch_size: int = NAMES_PER_REQUEST
) -> DataFrame:
    """Assign each title in silver sales the `batch_no` of its lookup request.

    Best sellers come first, so an interrupted fetch covers as much sales volume as possible.
    """
    sales_by_title = sales.where("name IS NOT NULL").groupBy("name")
    totals = sales_by_title.agg(F.sum("global_sales").alias("total_sales"))
    numbered, _ = add_row_numbers(totals, [desc("total_sales"), "name"], "number")
    return numbered.selectExpr(
        f"(number - 1) div {batch_size} + 1 AS batch_no", "name", "total_sales"
    )
