"""Conform incoming rows to a table's schema and constraints."""

from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from barmart.schemas import STRING
from barmart.sources.specs import TableSpec


def conform_rows(rows: DataFrame, spec: TableSpec, run_time: datetime) -> DataFrame:
    """Cast rows to the table schema and record any invalid column in ``rejected_for``.

    Missing columns are filled with their defaults, and strings are never truncated.
    ``rejected_for`` names the first required column that is null or, failing that, the first column
    that exceeds its maximum length, in declaration order. It is null for valid rows.
    """
    input_columns = set(rows.columns)

    def resolve_column(name: str) -> Column:
        if name in input_columns:
            return F.col(name)
        return spec.defaults[name](run_time) if name in spec.defaults else F.lit(None)

    violations = [
        *(F.when(F.col(name).isNull(), name) for name in spec.required),
        *(
            F.when(F.length(name) > max_length, name)
            for name, max_length in spec.widths.items()
        ),
    ]
    conformed = rows.select(
        *(resolve_column(c.name).cast(c.dataType).alias(c.name) for c in spec.schema)
    )
    return conformed.withColumn(
        "rejected_for", F.coalesce(*violations, F.lit(None).cast(STRING))
    )
