"""Order-dependent computations spread over many tasks."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.ml.feature import Bucketizer

from stratus.session import materialize


def prior_running_max(
    df: DataFrame,
    order_col: str,
    value_col: str,
    out_col: str,
    buckets: int | None = None,
    relative_error: float = 0.001,
) -> DataFrame:
    """Add ``out_col``: the largest ``value_col`` over rows with a strictly smaller ``order_col``.

    A running maximum over a global order is usually written as a window
    without a partition, which moves every row into one task.  Here:

    1. rows are reduced to one row per distinct order value (a partial
       aggregation, so a value shared by a third of all rows is one row);
    2. those values are cut into ranges of about equal size at approximate
       quantiles (a bounded list of cut points);
    3. each range computes its own running maximum, and the maxima of whole
       earlier ranges (one row per range) are combined by a small window;
    4. the result is joined back to the rows on the order value.
    """
    is_time = dict(df.dtypes)[order_col] in ("timestamp", "timestamp_ntz")
    key_num = (F.unix_micros(order_col) if is_time else F.col(order_col)).cast("double")
    # Written once: it feeds both the quantile pass and the final join.
    per_key = materialize(
        df.groupBy(order_col).agg(F.max(value_col).alias("_key_max")).withColumn("_k", key_num)
    )
    spark = df.sparkSession
    n = buckets or max(int(spark.conf.get("spark.sql.shuffle.partitions", "200")), 1)
    cuts = per_key.approxQuantile("_k", [i / n for i in range(1, n)], relative_error)
    splits = [float("-inf")] + sorted(set(c for c in cuts if c is not None)) + [float("inf")]
    ranged = Bucketizer(splits=splits, inputCol="_k", outputCol="_range", handleInvalid="keep").transform(per_key)

    within = Window.partitionBy("_range").orderBy("_k").rowsBetween(Window.unboundedPreceding, -1)
    ranged = ranged.withColumn("_before_in_range", F.max("_key_max").over(within))
    range_max = ranged.groupBy("_range").agg(F.max("_key_max").alias("_range_max"))
    earlier = Window.orderBy("_range").rowsBetween(Window.unboundedPreceding, -1)
    range_prefix = range_max.select("_range", F.max("_range_max").over(earlier).alias("_before_range"))
    marks = ranged.join(range_prefix, "_range").select(
        order_col,
        F.greatest(F.col("_before_range"), F.col("_before_in_range")).alias(out_col),
    )
    return df.join(marks, order_col, "left")
