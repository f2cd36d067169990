"""Change detection and point-in-time joins over the vendor's dated extracts."""

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from barmart.operators.dedup import get_consistent_rows
from barmart.operators.joins import join_as_of, join_lookup
from barmart.plans.marts import get_extract_states
from barmart.schemas import STRING, TIMESTAMP, TRACKED_COLUMNS


def build_profile_change_log(extracts: DataFrame) -> DataFrame:
    """Return one row per tracked attribute that changed since the symbol's previous extract."""
    state = F.struct(*TRACKED_COLUMNS)
    prev_state = F.lag(state).over(Window.partitionBy("symbol").orderBy("valid_from"))
    attribute_diffs = (
        F.struct(
            F.lit(name).alias("column_name"),
            F.col("before")[name].alias("old_value"),
            F.col(name).alias("new_value"),
        )
        for name in TRACKED_COLUMNS
    )
    return (
        get_extract_states(extracts)
        .withColumn("before", prev_state)
        .filter(F.col("before") != state)
        .select(
            "symbol",
            F.col("valid_from").alias("extracted_at"),
            F.inline(F.array(*attribute_diffs)),
        )
        .filter(~F.col("old_value").eqNullSafe(F.col("new_value")))
    )


def detect_company_changes(extracts: DataFrame) -> DataFrame:
    """Return the ``symbol`` and ``extracted_at`` of each change to a company's tracked state."""
    return (
        build_profile_change_log(extracts).select("symbol", "extracted_at").distinct()
    )


def detect_listing_changes(extracts: DataFrame) -> DataFrame:
    """Detect listings ``added``, ``removed``, ``moved`` or ``renamed`` between consecutive extracts.

    A symbol with conflicting rows counts as present, but its name and exchange are not compared.
    """
    extracted_at = F.col("extracted_at")
    listing = F.struct("name", "exchange")
    consistent_listing = F.when(F.min(listing) == F.max(listing), F.min(listing))
    symbol_extracts = (
        extracts.dropna(subset=["symbol"])
        .groupBy("symbol", "extracted_at")
        .agg(consistent_listing.alias("listing"))
    )
    # The unpartitioned window sees only one row per extract, regardless of the number of listings.
    extract_times = extracts.select(extracted_at).distinct()
    extract_times = extract_times.withColumns(
        _lag_lead_columns(extracted_at, Window.orderBy(extracted_at), "extract")
    )

    symbol_window = Window.partitionBy("symbol").orderBy(extracted_at)
    no_gap_before = F.col("previous_sighting").eqNullSafe(F.col("previous_extract"))
    no_gap_after = F.col("next_sighting").eqNullSafe(F.col("next_extract"))

    def detect_presence_change(
        change_type: str, condition: Column, changed_at: Column
    ) -> Column:
        null_value = F.lit(None).cast(STRING)
        return F.when(
            condition, _change(changed_at, change_type, null_value, null_value)
        )

    def detect_attribute_change(change_type: str, column: str) -> Column:
        old, new = F.col("before"), F.col("listing")
        is_changed = (
            no_gap_before
            & old.isNotNull()
            & new.isNotNull()
            & ~old[column].eqNullSafe(new[column])
        )
        return F.when(
            is_changed, _change(extracted_at, change_type, old[column], new[column])
        )

    changes = F.array(
        detect_presence_change("added", ~no_gap_before, extracted_at),
        detect_presence_change("removed", ~no_gap_after, F.col("next_extract")),
        detect_attribute_change("moved", "exchange"),
        detect_attribute_change("renamed", "name"),
    )
    return (
        symbol_extracts.withColumns(
            _lag_lead_columns(extracted_at, symbol_window, "sighting")
        )
        .withColumn("before", F.lag("listing").over(symbol_window))
        .transform(join_lookup, extract_times, ["extracted_at"], "inner")
        .select("symbol", F.inline(F.array_compact(changes)))
    )


def join_profiles_as_of(bars: DataFrame, extracts: DataFrame) -> DataFrame:
    """Join each bar to its latest non-conflicting profile extract as of the start of its day."""
    profile_history = get_consistent_rows(extracts, ["symbol", "extracted_at"]).select(
        "symbol",
        "extracted_at",
        F.col("companyname").alias("company_name"),
        "sector",
        "industry",
        "mktcap",
    )
    return join_as_of(
        bars, profile_history, "symbol", F.col("date").cast(TIMESTAMP), "extracted_at"
    )


def _lag_lead_columns(
    timestamp: Column, window: WindowSpec, suffix: str
) -> dict[str, Column]:
    return {
        f"previous_{suffix}": F.lag(timestamp).over(window),
        f"next_{suffix}": F.lead(timestamp).over(window),
    }


def _change(
    changed_at: Column, change_type: str, old_value: Column, new_value: Column
) -> Column:
    return F.struct(
        changed_at.alias("extracted_at"),
        F.lit(change_type).alias("change"),
        old_value.alias("old_value"),
        new_value.alias("new_value"),
    )
