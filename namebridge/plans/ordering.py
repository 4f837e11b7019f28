"""Order-dependent operations that avoid an unpartitioned window over the whole table."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from namebridge.plans.staging import materialize


def running_total(df: DataFrame, value_col: str, *order_by: Column | str) -> DataFrame:
    """Add the ``running_total`` and ``grand_total`` of a column. The ordering must have no ties.

    Each range partition is summed independently. Only the partition totals, one row each, are shuffled to a single
    task and then broadcast.
    """
    partitioned_df = materialize(
        df.repartitionByRange(*order_by).withColumn("_range", F.spark_partition_id())
    )
    totals_df = partitioned_df.groupBy("_range").agg(F.sum(value_col).alias("_total"))
    offsets_df = totals_df.selectExpr(
        "_range",
        "sum(_total) OVER (ORDER BY _range) - _total AS _offset",
        "sum(_total) OVER () AS grand_total",
    )
    cumulative_window = (
        Window.partitionBy("_range")
        .orderBy(*order_by)
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    return (
        partitioned_df.join(F.broadcast(offsets_df), "_range")
        .withColumn(
            "running_total", F.col("_offset") + F.sum(value_col).over(cumulative_window)
        )
        .drop("_range", "_offset")
    )


def top_n_rows(df: DataFrame, n: int, *order_by: Column | str) -> DataFrame:
    """Return the first ``n`` rows with their one-based rank in ``place``. Each task emits at most ``n`` rows."""
    return (
        df.orderBy(*order_by)
        .limit(n)
        .withColumn("place", F.row_number().over(Window.orderBy(*order_by)))
    )
