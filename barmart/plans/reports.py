"""Reports on the star schema produced by a full refresh."""

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from barmart.functions.dates import month_key
from barmart.operators.metrics import ADJCLOSE_AVERAGE_COLUMNS
from barmart.plans.marts import FACT_TABLE_NAME
from barmart.schemas import QUANTITY


def build_monthly_industry_report(marts: Mapping[str, DataFrame]) -> DataFrame:
    """Count fact rows, up days and rows above each moving average by exchange, industry and month.

    Facts are pre-aggregated by symbol and month before joining the dimensions, which also reduces
    the distinct symbol count to a plain count. Nulls and empty strings form separate groups.
    """
    # Without the cast, Spark would round adjclose to the average's two decimal places to compare them.
    moving_averages = {
        size: F.col(name).cast(QUANTITY)
        for size, name in ADJCLOSE_AVERAGE_COLUMNS.items()
    }
    conditions = {
        "up_rows": F.col("close") > F.col("open"),
        **{
            f"above_{size}": F.col("adjclose") > average
            for size, average in moving_averages.items()
        },
    }
    monthly_counts_df = (
        marts[FACT_TABLE_NAME]
        .groupBy("symbol", "company_id", month_key("date").alias("month"))
        .agg(
            F.count("*").alias("facts"),
            *(F.count_if(c).alias(n) for n, c in conditions.items()),
        )
    )
    trading_days_df = (
        marts["dim_date"]
        .groupBy(month_key("full_date").alias("month"))
        .agg(F.count_if("is_trading_day").cast("int").alias("trading_days"))
    )
    return (
        monthly_counts_df.join(
            marts["dim_symbols"].select("symbol", "exchange").distinct(), "symbol"
        )
        .join(
            marts["dim_company_profile"].select("company_id", "industry"), "company_id"
        )
        .join(F.broadcast(trading_days_df), "month")
        .groupBy("exchange", "industry", "month", "trading_days")
        .agg(
            F.sum("facts").alias("fact_rows"),
            F.count("*").alias("symbol_count"),
            *(F.sum(name).alias(name) for name in conditions),
        )
    )
