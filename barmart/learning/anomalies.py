"""Rank anomalous bars for review by scoring each against its symbol's peer group."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from barmart.functions.keys import is_filled
from barmart.operators.dedup import get_consistent_columns
from barmart.operators.joins import join_lookup
from barmart.operators.metrics import previous
from barmart.operators.ranking import with_running_count
from barmart.runtime import materialize

REVIEW_THRESHOLD = 8.0

# Minimum spread used to standardise each feature. Features are on a natural log scale.
_MIN_SPREADS = {
    "price_move": 0.005,
    "intraday_move": 0.005,
    "range": 0.005,
    "volume": 0.1,
}

# Upper bounds on the geometric mean close and volume for every tier except the highest.
_PRICE_TIERS = {"penny": 5, "ordinary": 100}
_LOW_VOLUME_THRESHOLD = 100_000

_PEER_GROUP_COLUMNS = ("sector", "price_tier", "liquidity")

# The interquartile range of a normal distribution, in standard deviations.
_NORMAL_IQR = 1.349
_QUARTILE_ACCURACY = 1000


def bar_anomaly_scores(
    bars: DataFrame, profiles: DataFrame, min_score: float = REVIEW_THRESHOLD
) -> DataFrame:
    """Return bars with an anomaly score of at least ``min_score``, ranked by descending score.

    Peer groups are defined by sector, price tier and liquidity. Each group's baseline is the median
    and interquartile range of four features, which are robust to outliers. A bar's ``score`` is its
    largest absolute robust z-score, and ``reason`` names that feature. Bars without a positive
    close are excluded and left to the data quality checks.
    """
    features = materialize(_extract_features(bars, profiles))
    quartiles = (
        F.percentile_approx(name, [0.25, 0.5, 0.75], _QUARTILE_ACCURACY).alias(
            f"normal_{name}"
        )
        for name in _MIN_SPREADS
    )
    baselines = features.groupBy(*_PEER_GROUP_COLUMNS).agg(*quartiles)

    z_scores = {name: _robust_z_score(name) for name in _MIN_SPREADS}
    score = F.col("score")
    reason = F.coalesce(*(F.when(F.col(name) == score, name) for name in z_scores))
    anomalies = materialize(
        join_lookup(features, baselines, _PEER_GROUP_COLUMNS, "inner")
        .withColumns(z_scores)
        .withColumn("score", F.greatest(*z_scores))
        .filter(score >= min_score)
        .select(
            "symbol",
            "date",
            "close",
            *_PEER_GROUP_COLUMNS,
            score,
            reason.alias("reason"),
        )
    )
    ranked = with_running_count(anomalies, [], [score.desc(), "symbol", "date"])
    return ranked.select(
        (F.col("rows_before") + 1).alias("review_rank"), *anomalies.columns
    )


def _extract_features(bars: DataFrame, profiles: DataFrame) -> DataFrame:
    """Compute each bar's features and peer group. Features with invalid inputs are null."""
    log_columns = {
        name: F.log(name) for name in ("open", "high", "low", "volume", "adjclose")
    }
    symbol_window = Window.partitionBy("symbol")
    symbol_means = {
        f"usual_{name}": F.avg(name).over(symbol_window) for name in ("price", "volume")
    }
    price_tier = F.coalesce(
        *(
            F.when(F.exp("usual_price") < limit, tier)
            for tier, limit in _PRICE_TIERS.items()
        ),
        F.lit("high"),
    )
    liquidity = F.when(
        F.exp("usual_volume") >= _LOW_VOLUME_THRESHOLD, "liquid"
    ).otherwise("thin")

    # A stock split changes the raw close but not the adjusted close; bad data usually changes both.
    price_move = F.coalesce(_min_price_move("adjclose"), _min_price_move("price"))
    sectors = get_consistent_columns(profiles, ["sector"]).filter(is_filled("sector"))
    return (
        bars.filter("close > 0")
        .withColumns(log_columns | {"price": F.log("close")})
        .withColumn("price_move", price_move)
        .withColumns(symbol_means)
        .join(sectors, "symbol", "left")
        .select(
            "symbol",
            "date",
            "close",
            "sector",
            "price_move",
            price_tier.alias("price_tier"),
            liquidity.alias("liquidity"),
            (F.col("price") - F.col("open")).alias("intraday_move"),
            (F.col("high") - F.col("low")).alias("range"),
            (F.col("volume") - F.col("usual_volume")).alias("volume"),
        )
    )


def _min_price_move(price_col: str) -> Column:
    """Return whichever of the lag-1 and lag-2 price changes is smaller in magnitude.

    This avoids flagging the reversion after a one-bar spike.
    """
    lag1_move, lag2_move = (
        F.col(price_col) - previous(price_col, lag) for lag in (1, 2)
    )
    return F.when(F.abs(lag2_move) < F.abs(lag1_move), lag2_move).otherwise(lag1_move)


def _robust_z_score(feature: str) -> Column:
    q1, median, q3 = (F.col(f"normal_{feature}")[index] for index in range(3))
    spread = F.greatest((q3 - q1) / _NORMAL_IQR, F.lit(_MIN_SPREADS[feature]))
    return F.abs(F.col(feature) - median) / spread
