"""Streaming jobs for extracts, which may arrive out of order and split across micro-batches.

An observation of a symbol is valid only if all of its rows in that extract agree. A conflicting row
in a later batch can invalidate it, so observations are persisted and the results are derived from
them.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from barmart.functions.dates import date_key
from barmart.operators.history import build_scd2_versions
from barmart.plans.marts import company_attribute_columns
from barmart.plans.tables import COMPANY_ATTRIBUTES
from barmart.sources.table import Table
from barmart.streaming import tables
from barmart.streaming.job import StreamJob, fold_into


class CompanyHistoryStream(StreamJob):
    """Maintains an SCD2 company history with version numbers.

    Versions that took effect before the day of a batch's earliest extract are reused, so only
    observations from that day onward are reprocessed.
    """

    name = "company_history"
    source = "profile_extracts"

    def process(self, batch_df: DataFrame, batch_id: int) -> None:
        observations = self.warehouse.table(tables.COMPANY_OBSERVATIONS)
        state = F.struct(*company_attribute_columns())
        days = _merge_observations(observations, batch_df, batch_id, state)
        if not days:
            return

        table = self.warehouse.table(tables.COMPANY_VERSIONS)
        prior_df = (
            table.read()
            .filter(date_key("effective_date") < days[0])
            .select(
                "symbol",
                *COMPANY_ATTRIBUTES,
                F.col("effective_date").alias("valid_from")
            )
        )
        recent_df = _read_consistent_observations(
            observations, observations.partitions(since=days[0])
        )
        timeline_df = prior_df.unionByName(
            recent_df.withColumnRenamed("extracted_at", "valid_from")
        )
        versions_df = build_scd2_versions(
            timeline_df, "symbol", COMPANY_ATTRIBUTES
        ).withColumns(
            {
                "version": F.row_number().over(
                    Window.partitionBy("symbol").orderBy("valid_from")
                ),
                "is_current": F.isnull("valid_to"),
                "effective_date": F.col("valid_from"),
                "end_date": F.col("valid_to"),
            }
        )
        table.overwrite(versions_df)

    def result(self) -> DataFrame:
        return self.warehouse.table(tables.COMPANY_VERSIONS).read()


class SymbolStream(StreamJob):
    """Maintains the latest listing per symbol. An older extract never overwrites a newer one."""

    name = "symbols"
    source = "symbol_extracts"

    def process(self, batch_df: DataFrame, batch_id: int) -> None:
        observations = self.warehouse.table(tables.LISTING_OBSERVATIONS)
        days = _merge_observations(
            observations, batch_df, batch_id, F.struct("name", "exchange")
        )
        if not days:
            return

        table = self.warehouse.table(tables.CURRENT_SYMBOLS)
        # If the batch is newer than all stored rows, merge with them instead of rereading history.
        in_order = table.read().filter(date_key("last_seen") >= days[0]).isEmpty()
        seen_at = F.col("extracted_at")
        observations_df = _read_consistent_observations(
            observations, days if in_order else None
        ).select(
            "symbol",
            "name",
            "exchange",
            seen_at.alias("first_seen"),
            seen_at.alias("last_seen"),
        )
        listings_df = (
            (observations_df.unionByName(table.read()) if in_order else observations_df)
            .groupBy("symbol")
            .agg(
                F.max(F.struct("last_seen", "name", "exchange")).alias("latest"),
                F.min("first_seen").alias("first_seen"),
            )
            .select("symbol", "first_seen", "latest.*")
        )
        table.overwrite(listings_df)

    def result(self) -> DataFrame:
        return self.warehouse.table(tables.CURRENT_SYMBOLS).read()


def _merge_observations(
    observations: Table, batch_df: DataFrame, batch_id: int, state: Column
) -> list[int]:
    """Merge a batch into the observations table and return its sorted extract date keys."""
    updates_df = batch_df.dropna(subset=["symbol"]).select(
        "symbol", "extracted_at", state.alias("state"), F.lit(False).alias("conflicted")
    )
    has_conflict = F.max("conflicted") | (F.min("state") != F.max("state"))
    aggregations = [F.min("state").alias("state"), has_conflict.alias("conflicted")]
    return fold_into(observations, updates_df, batch_id, aggregations)


def _read_consistent_observations(
    observations: Table, days: list[int] | None = None
) -> DataFrame:
    consistent_df = observations.read(days).filter("NOT conflicted")
    return consistent_df.select("symbol", "extracted_at", "state.*")
