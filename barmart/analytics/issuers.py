"""Group listings that belong to the same issuer, such as share classes and warrants."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from barmart.functions.keys import is_filled, normalised_key
from barmart.operators.components import connected_components
from barmart.operators.joins import join_lookup
from barmart.runtime import materialize

LINKING_ATTRIBUTES = ("companyname", "website")


def group_symbols_by_issuer(profiles: DataFrame) -> DataFrame:
    """Group symbols that have ever shared a company name or website, directly or transitively.

    Each symbol is linked only to the minimum symbol with the same value, so a value shared by n
    symbols produces n edges rather than one per pair.
    """
    valid_profiles = profiles.dropna(subset=["symbol"])
    join_keys = ["attribute", "value"]
    values = F.array(*(normalised_key(F.col(name)) for name in LINKING_ATTRIBUTES))
    symbol_attributes = materialize(
        valid_profiles.select(
            F.col("symbol").alias("source"), F.posexplode(values).alias(*join_keys)
        )
        .filter(is_filled("value"))
        .distinct()
    )
    min_symbols = symbol_attributes.groupBy(join_keys).agg(
        F.min("source").alias("target")
    )
    edges = join_lookup(symbol_attributes, min_symbols, join_keys, "inner")
    groups = connected_components(
        valid_profiles.select("symbol").distinct(), edges, "symbol"
    )
    return groups.withColumnsRenamed(
        {"component_id": "issuer_id", "component_size": "group_size"}
    )
