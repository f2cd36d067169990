"""Parse raw lines from the vendor's bar files.

Spark's CSV reader flags malformed lines without giving a reason, and it accepts dates and numbers
that the vendor's format does not allow.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from barmart.functions.keys import any_of
from barmart.schemas import MEASURE_TYPES, MEASURES, STOCK_HISTORY_SCHEMA

LOADED = "loaded"
MAX_SYMBOL_LENGTH = 16

_FIELDS = STOCK_HISTORY_SCHEMA.names
_PADDING_CHARS = " \r"
_HEADER_PATTERN = (
    r"(?i)\A"
    + ",".join(f"[{_PADDING_CHARS}]*{name}[{_PADDING_CHARS}]*" for name in _FIELDS)
    + r"\z"
)
_DATE_PATTERN = r"\A(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}\z"
_NUMBER_PATTERN = r"\A-?[0-9]+(\.[0-9]+)?\z"


def parse_bar_lines(lines_df: DataFrame) -> DataFrame:
    """Parse the ``line`` column, adding a ``status`` and the eight typed bar columns.

    Fields are split on commas, with no quote handling, and trimmed; an empty field is a valid
    null. The status is the first match among ``blank``, ``field_count``, ``header``,
    ``bad_symbol``, ``bad_date``, ``bad_number`` and ``loaded``. The bar columns are null unless
    the status is ``loaded``.
    """
    line, fields, trimmed, parsed = (
        F.col(name) for name in ("line", "_fields", "_text", "_typed")
    )

    def is_malformed(name: str) -> Column:
        return trimmed[name].isNotNull() & parsed[name].isNull()

    trim_exprs = [
        _trim_to_null(F.get(fields, index)).alias(name)
        for index, name in enumerate(_FIELDS)
    ]
    parse_exprs = [
        trimmed["symbol"].alias("symbol"),
        F.when(
            trimmed["date"].rlike(_DATE_PATTERN), trimmed["date"].try_cast("date")
        ).alias("date"),
        *(
            F.when(
                trimmed[name].rlike(_NUMBER_PATTERN), trimmed[name].try_cast(data_type)
            ).alias(name)
            for name, data_type in MEASURE_TYPES.items()
        ),
    ]
    status = (
        F.when(_trim_to_null(line).isNull(), "blank")
        .when(F.size(fields) != len(_FIELDS), "field_count")
        .when(line.rlike(_HEADER_PATTERN), "header")
        .when(F.length(trimmed["symbol"]) > MAX_SYMBOL_LENGTH, "bad_symbol")
        .when(is_malformed("date"), "bad_date")
        .when(any_of(is_malformed(name) for name in MEASURES), "bad_number")
        .otherwise(LOADED)
    )
    return (
        lines_df.withColumn("_fields", F.split(line, ",", len(_FIELDS) + 1))
        .withColumn("_text", F.struct(*trim_exprs))
        .withColumn("_typed", F.struct(*parse_exprs))
        .withColumn("status", status)
        .withColumns(
            {name: F.when(F.col("status") == LOADED, parsed[name]) for name in _FIELDS}
        )
        .drop("_fields", "_text", "_typed")
    )


def _trim_to_null(text: Column) -> Column:
    return F.nullif(F.btrim(text, F.lit(_PADDING_CHARS)), F.lit(""))
