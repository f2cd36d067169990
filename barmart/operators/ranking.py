"""Ranks, surrogate keys and medians over groups too large for a single task.

A window function processes each group in one task. These operators use a distributed sort instead,
so they tolerate skew even when one group contains most or all of the rows.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from barmart.operators.joins import join_lookup
from barmart.operators.metrics import symbol_date_window
from barmart.runtime import materialize

# Log-scale histogram: buckets per natural-log unit, and the magnitude below which they stop shrinking.
_BUCKETS_PER_LOG_UNIT = 16
_MIN_BUCKET_MAGNITUDE = 1e-9


def with_running_count(
    df: DataFrame,
    group_columns: Sequence[str],
    order_by: Sequence[Column | str],
    weight: Column | None = None,
) -> DataFrame:
    """Add ``rows_before`` (preceding rows in the group) and ``group_rows`` (total group size).

    Each row counts ``weight`` times (default 1). ``order_by`` must be unique within a group.

    Rows are range-partitioned and materialized so that partition boundaries are stable across
    retries. Each partition computes a local running count and adds the totals of the preceding
    partitions, so the only window spanning a whole group processes one row per partition.
    """
    helper_columns = {
        "_group": F.struct(*group_columns) if group_columns else F.lit(0),
        "_range": F.spark_partition_id(),
        "_weight": F.lit(1) if weight is None else weight,
    }
    partitioned = materialize(
        df.repartitionByRange(*group_columns, *order_by).withColumns(helper_columns)
    )
    range_key = ["_group", "_range"]
    range_sizes = partitioned.groupBy(range_key).agg(F.sum("_weight").alias("_size"))
    return (
        partitioned.join(
            _with_window_running_count(range_sizes, ["_group"], "_range", "_size"),
            range_key,
        )
        .withColumn(
            "rows_before",
            F.col("rows_before") + _sum_preceding("_weight", range_key, order_by),
        )
        .select(*df.columns, "rows_before", "group_rows")
    )


def assign_surrogate_keys(
    bars: DataFrame, max_id: int, column: str = "fact_id"
) -> DataFrame:
    """Assign consecutive ids starting at ``max_id + 1``, ordered by symbol and date.

    The ids depend only on the keys, not on input order or partitioning.
    """
    counts = bars.groupBy("symbol").count()
    offsets = with_running_count(counts, [], ["symbol"], F.col("count"))
    surrogate_id = (
        F.col("rows_before") + F.row_number().over(symbol_date_window()) + max_id
    )
    return (
        bars.join(offsets.select("symbol", "rows_before"), "symbol")
        .withColumn(column, surrogate_id)
        .drop("rows_before")
    )


def exact_median(df: DataFrame, group_columns: Sequence[str], column: str) -> DataFrame:
    """Compute the exact ``median`` of a column of finite doubles per group. Scans ``df`` twice.

    Spark's ``median`` buffers all of a group's values in one task. Instead, a histogram built with
    map-side aggregation locates the buckets containing the middle values, and only those are sorted.
    """
    value = F.col(column)
    log_magnitude = (
        F.log1p(F.abs(value) / _MIN_BUCKET_MAGNITUDE) * _BUCKETS_PER_LOG_UNIT
    )
    bucketed = df.filter(value.isNotNull()).select(
        *group_columns, value, F.floor(F.signum(value) * log_magnitude).alias("_bucket")
    )

    bucket_key = [*group_columns, "_bucket"]
    histogram = _with_window_running_count(
        bucketed.groupBy(bucket_key).count(), group_columns, "_bucket", "count"
    )
    median_buckets = histogram.select(
        *group_columns,
        "_bucket",
        "count",
        (F.floor((F.col("group_rows") - 1) / 2) - F.col("rows_before")).alias("_lower"),
        (F.floor(F.col("group_rows") / 2) - F.col("rows_before")).alias("_upper"),
    ).filter(_contains_median_position(F.lit(0)))

    candidates = join_lookup(
        bucketed, median_buckets.drop("count"), bucket_key, "inner"
    )
    value_counts = candidates.groupBy(*bucket_key, "_lower", "_upper", column).count()
    return (
        with_running_count(value_counts, bucket_key, [column], F.col("count"))
        .filter(_contains_median_position(F.col("rows_before")))
        .groupBy(*group_columns)
        .agg(F.avg(value).alias("median"))
    )


def _contains_median_position(first_position: Column) -> Column:
    """Check if the ``count`` positions from ``first_position`` include ``_lower`` or ``_upper``."""
    return (F.col("_upper") >= first_position) & (
        F.col("_lower") < first_position + F.col("count")
    )


def _with_window_running_count(
    summary: DataFrame,
    group_columns: Sequence[str],
    order_column: str,
    weight_column: str,
) -> DataFrame:
    """Window-based version of :func:`with_running_count` for aggregates with few rows per group."""
    return summary.withColumns(
        {
            "rows_before": _sum_preceding(weight_column, group_columns, [order_column]),
            "group_rows": F.sum(weight_column).over(Window.partitionBy(*group_columns)),
        }
    )


def _sum_preceding(
    column: str, group_columns: Sequence[str], order_by: Sequence[Column | str]
) -> Column:
    preceding_window = (
        Window.partitionBy(*group_columns)
        .orderBy(*order_by)
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    return F.coalesce(F.sum(column).over(preceding_window), F.lit(0))
