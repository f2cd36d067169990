"""Company segmentation: sector classification from descriptions and risk clustering from bars."""

from functools import partial

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from barmart.functions.keys import is_filled
from barmart.functions.prices import clipped, intraday_return
from barmart.learning import ConvergenceError
from barmart.operators.dedup import get_consistent_columns
from barmart.operators.joins import join_lookup
from barmart.runtime import run_concurrently, materialize
from barmart.schemas import STRING

RISK_CLUSTERS = 5
MIN_RISK_BARS = 30
RISK_FEATURES = ("volatility", "log_volume", "log_price")

# A symbol is held out for testing if its hex MD5 digest starts with one of these digits.
_TEST_SPLIT_DIGITS = ("0", "1", "2")

# Log likelihoods are summed as integer multiples of this unit, so sums are order-independent.
_SCORE_UNIT = 1e-9

_KMEANS_STARTS = 4

# K-means has converged once no centroid moves by this many standard deviations.
_KMEANS_TOLERANCE = 1e-3

# A feature whose standard deviation is at most this value is treated as constant.
_ROUNDING_TOLERANCE = 1e-12


def sector_classifier(profiles: DataFrame) -> DataFrame:
    """Train a bag-of-words classifier on full descriptions and predict a sector for each.

    ``split`` is ``unlabelled`` for a company without a sector, else ``train`` or ``test`` by a hash
    of its symbol. Only train rows are used for fitting. The model is complement naive Bayes (Rennie
    et al., 2003), which unlike standard naive Bayes is not biased towards large sectors. It is
    stored as a table with one row per word, however rare, and is joined to the descriptions.
    """
    is_test = F.substring(F.md5("symbol"), 1, 1).isin(*_TEST_SPLIT_DIGITS)
    split = (
        F.when(~is_filled("sector"), "unlabelled")
        .when(is_test, "test")
        .otherwise("train")
    )
    words = F.regexp_extract_all(F.lower("description"), F.lit(r"\p{L}+"), 0)
    companies = materialize(
        get_consistent_columns(profiles, ["sector", "description"])
        .filter(is_filled("description"))
        .select("symbol", split.alias("split"), "sector", words.alias("words"))
    )
    labels_df = companies.drop("words")
    train_df = companies.filter(F.col("split") == "train")
    sector_sizes = train_df.groupBy("sector").agg(
        F.count("*").alias("n"), F.sum(F.size("words"))
    )
    word_totals = {
        sector: total
        for sector, _, total in sector_sizes.orderBy(F.desc("n"), "sector").collect()
    }
    if not word_totals:
        return labels_df.withColumn("predicted_sector", F.lit(None).cast(STRING))

    tokens = companies.select("symbol", F.explode("words").alias("word"))
    scores = F.array(
        *(F.sum(F.col("weights")[index]) for index in range(len(word_totals)))
    )
    best_sectors = (
        join_lookup(
            tokens, _compute_word_weights(train_df, word_totals), ["word"], "inner"
        )
        .groupBy("symbol")
        .agg(F.array_position(scores, F.array_max(scores)).cast("int").alias("choice"))
    )
    # Ties and descriptions with no in-vocabulary words resolve to the more frequent sector.
    predicted = F.element_at(F.lit(list(word_totals)), F.coalesce("choice", F.lit(1)))
    predictions = labels_df.join(best_sectors, "symbol", "left").withColumn(
        "predicted_sector", predicted
    )
    return predictions.drop("choice")


def _compute_word_weights(
    train_df: DataFrame, word_totals: dict[str, int]
) -> DataFrame:
    """Compute each ``word``'s scaled negative log likelihood in the complement of each sector."""
    complement_counts = F.array(
        *(F.count_if(F.col("sector") != sector) for sector in word_totals)
    )
    counts = train_df.select("sector", F.explode("words").alias("word")).groupBy("word")
    counts = materialize(counts.agg(complement_counts.alias("outside")))
    smoothed_total = sum(word_totals.values()) + counts.count()
    weights = (
        F.rint(
            F.log((smoothed_total - total) / (F.col("outside")[index] + 1))
            / _SCORE_UNIT
        )
        for index, total in enumerate(word_totals.values())
    )
    return counts.select("word", F.array(*weights).cast("array<long>").alias("weights"))


def symbol_risk_clusters(
    bars: DataFrame,
    num_clusters: int = RISK_CLUSTERS,
    min_bars: int = MIN_RISK_BARS,
    max_steps: int = 500,
) -> DataFrame:
    """Cluster symbols by standardised volatility, liquidity and price level.

    K-means can converge to a poor local minimum, so the lowest-cost fit of several seeds is used.

    Raises:
        ConvergenceError: If that fit did not converge within ``max_steps`` iterations.
    """
    features_df = materialize(compute_risk_features(bars, min_bars))
    stat_exprs = (
        F.array(F.avg(name), F.stddev_pop(name)).alias(name) for name in RISK_FEATURES
    )
    feature_stats = features_df.agg(*stat_exprs).first().asDict()
    scaled_features = [
        (F.col(name) - mean) / stddev
        for name, (mean, stddev) in feature_stats.items()
        if stddev and stddev > _ROUNDING_TOLERANCE
    ]
    if not scaled_features:
        return features_df.withColumn("cluster", F.lit(0))

    points = features_df.withColumn(
        "features", array_to_vector(F.array(*scaled_features))
    )
    stopping_params = {"maxIter": max_steps + 1, "tol": _KMEANS_TOLERANCE}
    estimators = (
        KMeans(k=num_clusters, predictionCol="cluster", seed=seed, **stopping_params)
        for seed in range(_KMEANS_STARTS)
    )
    models = run_concurrently(
        bars.sparkSession, *(partial(kmeans.fit, points) for kmeans in estimators)
    )
    best_model = min(models, key=lambda model: model.summary.trainingCost)
    if best_model.summary.numIter > max_steps:
        raise ConvergenceError(f"the risk clusters did not settle in {max_steps} steps")
    return best_model.transform(points).drop("features")


def compute_risk_features(bars: DataFrame, min_bars: int = MIN_RISK_BARS) -> DataFrame:
    """Compute intraday volatility, mean log volume and mean log price per symbol.

    Symbols with fewer than ``min_bars`` traded bars are excluded.
    """
    clipped_return = clipped(intraday_return(F.col("open"), F.col("close")))
    return (
        bars.filter("open > 0 AND close > 0 AND volume > 0")
        .groupBy("symbol")
        .agg(
            F.count("*").alias("bars"),
            F.stddev_samp(clipped_return).alias("volatility"),
            F.avg(F.log("volume")).alias("log_volume"),
            F.avg(F.log("close")).alias("log_price"),
        )
        .filter(F.col("bars") >= min_bars)
        .drop("bars")
    )
