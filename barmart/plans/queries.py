"""Warehouse jobs that read a directory of source tables and write to a temporary warehouse."""

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from barmart.functions.dates import month_key
from barmart.operators.dedup import daily_bars
from barmart.operators.joins import bloom_left_join
from barmart.operators.lookback import Lookback, LookbackMode
from barmart.operators.merge import NOT_IN_SOURCE
from barmart.operators.metrics import CLOSE_METRIC_COLUMNS
from barmart.plans import (
    changes,
    deliveries,
    dimensions,
    facts,
    full,
    marts,
    reports,
    revisions,
    staging,
    tables,
)
from barmart.runtime import materialize
from barmart.sample_runs import BACKFILL_RANGE, FIRST_RUN_TIME, SECOND_RUN_TIME
from barmart.schemas import BAR_KEY, MEASURES, QUANTITY
from barmart.sizing import repartition_by_keys
from barmart.sources.catalog import (
    Sources,
    get_first_delivery,
    get_latest_extract,
    filter_latest_extract_rows,
)
from barmart.sources.stored import TableReader
from barmart.sources.warehouse import Warehouse


def _create_sources_and_warehouse(
    spark: SparkSession, data_dir: str
) -> tuple[Sources, Warehouse]:
    return Sources.in_folder(spark, data_dir), Warehouse.scratch(spark)


def stage_stock_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the bar staging view, deduplicated by symbol and date, including null keys."""
    staging.create_staging_view(Sources.in_folder(spark, data_dir), "stock_history")
    return spark.table("stg_stock_history")


def staged_profiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the profile staging view, which passes its source through unchanged."""
    staging.create_staging_view(Sources.in_folder(spark, data_dir), "company_profile")
    return spark.table("stg_company_profile")


def stage_new_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stage the extracts, which contain an undeclared column, and profile each staged column."""
    sources = Sources.in_folder(spark, data_dir)
    extracts_by_source = {
        "symbols": "symbol_extracts",
        "company_profile": "profile_extracts",
    }
    for name, extract_name in extracts_by_source.items():
        staging.create_staging_view(
            sources.replacing(**{name: sources.locations[extract_name]}), name
        )
    return reduce(
        DataFrame.union,
        (staging.describe_staging(spark, name) for name in extracts_by_source),
    )


def bootstrap_staging(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bootstrap the three empty staging tables twice and describe the resulting tables."""
    sources, warehouse = _create_sources_and_warehouse(spark, data_dir)
    staging.bootstrap_staging(sources, warehouse)
    staging_tables = staging.bootstrap_staging(sources, warehouse)
    return reduce(DataFrame.unionByName, (table.describe() for table in staging_tables))


def load_bar_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the vendor's text lines twice and return the load status of each line."""
    sources, warehouse = _create_sources_and_warehouse(spark, data_dir)
    for _ in range(2):
        staging.load_bar_lines(warehouse, sources["bar_lines"])
    return staging.get_line_statuses(warehouse)


def dim_symbols(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the symbol dimension used by the full refresh."""
    return marts.dim_symbols(Sources.in_folder(spark, data_dir)["symbols"])


def dim_date_calendar(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the 100-year date dimension and return it ordered by date."""
    sources, warehouse = _create_sources_and_warehouse(spark, data_dir)
    dim_date_df = marts.build_dim_date(spark, sources.calendar())
    return warehouse.replace("dim_date", dim_date_df).orderBy("date_key")


def date_spine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the raw row count for every date from the first bar to the last, inclusive."""
    raw_df = Sources.in_folder(spark, data_dir)["stock_history"].dropna(subset=["date"])
    counts_df = raw_df.groupBy(F.col("date").alias("full_date")).agg(
        F.count("*").alias("row_count")
    )
    min_date, max_date = raw_df.agg(F.min("date"), F.max("date")).first()
    if min_date is None:
        return counts_df
    return (
        marts.build_date_spine(spark, min_date, max_date)
        .join(counts_df, "full_date", "left")
        .fillna(0)
    )


def dim_company_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Snapshot all profile extracts into the company dimension, then reload the latest one."""
    sources, warehouse = _create_sources_and_warehouse(spark, data_dir)
    extracts_df = sources["profile_extracts"]
    full.load_profile_extracts(warehouse, extracts_df, FIRST_RUN_TIME)
    return full.load_profile_extracts(
        warehouse, filter_latest_extract_rows(extracts_df), SECOND_RUN_TIME
    )


def profile_figures(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the profile metrics in the full-refresh fact table, using its column names."""
    return marts.get_profile_metrics(
        Sources.in_folder(spark, data_dir)["company_profile"]
    )


def star_join(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join the staged bars to the dimensions of an initial full refresh."""
    return marts.star_join(*_build_star_join_inputs(Sources.in_folder(spark, data_dir)))


def fact_full(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the fact table of an initial full refresh as one query, without writing any tables."""
    return marts.build_full_fact(
        *_build_star_join_inputs(Sources.in_folder(spark, data_dir))
    )


def _build_star_join_inputs(sources: Sources) -> tuple[DataFrame, ...]:
    profiles_df = sources["company_profile"]
    return (
        daily_bars(sources["stock_history"]),
        marts.dim_symbols(sources["symbols"]),
        marts.dim_company_profile(
            marts.build_initial_snapshot(profiles_df, FIRST_RUN_TIME)
        ),
        marts.build_dim_date(sources.spark, sources.calendar()),
        profiles_df,
    )


def refresh_full(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run a full refresh on an empty warehouse and return the stored fact table."""
    return full.refresh_full(
        *_create_sources_and_warehouse(spark, data_dir), FIRST_RUN_TIME
    ).marts[marts.FACT_TABLE_NAME]


def report_stored_marts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report monthly coverage and trends by industry, reading the marts by location only."""
    sources, warehouse = _create_sources_and_warehouse(spark, data_dir)
    full.refresh_full(sources, warehouse, FIRST_RUN_TIME)
    return reports.build_monthly_industry_report(
        full.read_marts(TableReader(spark, warehouse.location))
    )


def refresh_full_second_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run two daily full refreshes and summarize the fact rows referencing each company version."""
    sources, warehouse = _create_sources_and_warehouse(spark, data_dir)
    full.refresh_full(sources, warehouse, FIRST_RUN_TIME)
    stored_marts = full.refresh_full(
        sources.caught_up(), warehouse, SECOND_RUN_TIME
    ).marts
    fact_stats_df = (
        stored_marts[marts.FACT_TABLE_NAME]
        .groupBy("company_id")
        .agg(F.count("*").alias("fact_rows"), F.min("fact_id").alias("min_fact_id"))
    )
    versions_df = stored_marts["dim_company_profile"].drop(*tables.COMPANY_ATTRIBUTES)
    return versions_df.join(fact_stats_df, "company_id", "left").fillna(
        {"fact_rows": 0}
    )


def fact_incremental(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run two daily incremental loads of the fact table only; no dimensions are read."""
    return _load_fact_twice(spark, data_dir, LookbackMode.ROWS)


def fact_incremental_date_key(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run two daily incremental loads of the fact table only, using date-key lookback."""
    return _load_fact_twice(spark, data_dir, LookbackMode.DATE_KEY)


def _load_fact_twice(
    spark: SparkSession, data_dir: str, mode: LookbackMode
) -> DataFrame:
    initial_sources, warehouse = _create_sources_and_warehouse(spark, data_dir)
    fact_table = facts.ensure_fact_table(warehouse)
    for sources, run_time in (
        (initial_sources, FIRST_RUN_TIME),
        (initial_sources.caught_up(), SECOND_RUN_TIME),
    ):
        raw_df = sources["stock_history"]
        profiles_df = sources["company_profile"]
        facts.load_fact(fact_table, raw_df, profiles_df, run_time, Lookback(mode))
    return fact_table.read()


def bars_with_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Enrich each bar with current profile metrics, or nulls if its symbol has no unique profile."""
    sources = Sources.in_folder(spark, data_dir)
    return facts.with_profile(
        daily_bars(sources["stock_history"]), sources["company_profile"]
    )


def dim_date_observed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the date dimension after two loads that only add dates above its high-water mark."""
    sources, warehouse = _create_sources_and_warehouse(spark, data_dir)
    for raw_df in (sources["stock_history"], sources.all_bars()):
        dimensions.load_dates(warehouse, raw_df, LookbackMode.DATE_KEY)
    return warehouse.table(tables.DIM_DATE).read()


def scd1_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the SCD Type 1 symbol dimension after loading listings, then their latest extract."""
    sources, warehouse = _create_sources_and_warehouse(spark, data_dir)
    dimensions.load_symbols(warehouse, sources["symbols"], FIRST_RUN_TIME)
    dimensions.load_symbols(
        warehouse, get_latest_extract(sources["symbol_extracts"]), SECOND_RUN_TIME
    )
    return warehouse.table(tables.DIM_SYMBOL).read()


def scd2_close_insert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the SCD Type 2 company dimension after loading profiles, then their latest extract."""
    sources, warehouse = _create_sources_and_warehouse(spark, data_dir)
    dimensions.load_companies(warehouse, sources["company_profile"], FIRST_RUN_TIME)
    dimensions.load_companies(
        warehouse, get_latest_extract(sources["profile_extracts"]), SECOND_RUN_TIME
    )
    return warehouse.table(tables.DIM_COMPANY).read()


def conform_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each profile as an initial company version, naming the failing column if rejected."""
    sources, warehouse = _create_sources_and_warehouse(spark, data_dir)
    profiles_df = sources["company_profile"]
    accepted_df, rejected_df = dimensions.conform_companies(
        warehouse, profiles_df, FIRST_RUN_TIME
    )
    return accepted_df.unionByName(
        rejected_df.drop("run_time"), allowMissingColumns=True
    )


def merge_changed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the feed twice and return each stored bar with its action from the first merge."""
    sources, warehouse = _create_sources_and_warehouse(spark, data_dir)
    incoming_df = daily_bars(sources["bar_feed"])
    deliveries.init_timestamped_bars(
        warehouse, daily_bars(sources["stock_history"]), FIRST_RUN_TIME
    )
    actions_df = deliveries.upsert_timestamped_bars(
        warehouse, incoming_df, SECOND_RUN_TIME
    )
    deliveries.upsert_timestamped_bars(warehouse, incoming_df, SECOND_RUN_TIME)
    target_df = warehouse.table(tables.TIMESTAMPED_BARS).read()
    joined_df = bloom_left_join(target_df, actions_df, BAR_KEY)
    return joined_df.select(*target_df.columns, "action").fillna(
        {"action": NOT_IN_SOURCE}
    )


def merge_insert_only(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run an insert-only merge of the feed twice and return the rows inserted by either run."""
    sources, warehouse = _create_sources_and_warehouse(spark, data_dir)
    warehouse.table(tables.BARS).append(daily_bars(sources["stock_history"]))
    incoming_df = daily_bars(sources["bar_feed"])
    first_inserts_df, second_inserts_df = (
        deliveries.append_new_bars(warehouse, incoming_df) for _ in range(2)
    )
    return first_inserts_df.unionByName(second_inserts_df)


def merge_latest_delivery(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply the feed to the stored bars as corrections and return the result."""
    sources, warehouse = _create_sources_and_warehouse(spark, data_dir)
    deliveries.init_corrected_bars(warehouse, daily_bars(sources["stock_history"]))
    deliveries.apply_corrections(warehouse, sources["bar_feed"])
    return warehouse.table(tables.CORRECTED_BARS).read().drop("arrived_at")


def identity_key(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign consecutive surrogate keys to historical facts, then to new facts from the feed."""
    sources, warehouse = _create_sources_and_warehouse(spark, data_dir)
    for run_number, source_name in enumerate(("stock_history", "bar_feed"), start=1):
        deliveries.assign_fact_ids(warehouse, sources[source_name], run_number)
    return warehouse.table(tables.FACT_IDS).read()


def materialize_bars_by_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write bars partitioned by month, upsert the feed's first day, and summarize each partition."""
    sources, warehouse = _create_sources_and_warehouse(spark, data_dir)
    table = warehouse.table(tables.BARS)
    month = month_key("date").alias("month")
    table.append(daily_bars(sources["stock_history"]))
    counts_before_df = materialize(
        table.read().groupBy(month).agg(F.count("*").alias("rows_before"))
    )
    rewritten_months = deliveries.upsert_bars_by_max(
        warehouse, get_first_delivery(sources["bar_feed"])
    )
    return (
        table.read()
        .groupBy(month)
        .agg(
            F.count("*").alias("rows_after"),
            F.sum("close").cast(QUANTITY).alias("close_sum"),
        )
        .join(counts_before_df, "month", "left")
        .fillna({"rows_before": 0})
        .select("month", "rows_before", "rows_after", "close_sum")
        .withColumn("rewritten", F.col("month").isin(rewritten_months))
    )


def bar_revision_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write every version of each bar with its validity interval and return the stored table."""
    return revisions.write_bar_versions(*_create_sources_and_warehouse(spark, data_dir))


def profile_change_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every change to a tracked company attribute across the extracts."""
    return changes.build_profile_change_log(
        Sources.in_folder(spark, data_dir)["profile_extracts"]
    )


def listing_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the listings added, removed, moved or renamed across the extracts."""
    return changes.detect_listing_changes(
        Sources.in_folder(spark, data_dir)["symbol_extracts"]
    )


def bars_as_of_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join each closing price in the history and feed to the company profile as of its date."""
    sources = Sources.in_folder(spark, data_dir)
    closes_df = daily_bars(sources.all_bars(), ["close"])
    return changes.join_profiles_as_of(closes_df, sources["profile_extracts"])
