"""Array expressions whose cost stays near linear however long a text is."""

import json
from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F

from barmart.llm.frames import let

_BLOCK_CHARACTERS = 256

SubstringFn = Callable[[Column, Column], Column]


def nested_literal(value: object, data_type: str) -> Column:
    """A literal of nested lists and dictionaries."""
    return F.from_json(F.lit(json.dumps(value)), data_type)


def prefix_scan(values: Column, combine: Callable[[Column, Column], Column]) -> Column:
    """Each element combined with all before it, in logarithmically many passes."""

    def one_pass(so_far: Column, power: Column) -> Column:
        gap = F.call_function("shiftleft", F.lit(1), power)
        return F.transform(
            so_far,
            lambda x, i: F.when(i < gap, x).otherwise(
                combine(F.get(so_far, i - gap), x)
            ),
        )

    def all_passes(start: Column) -> Column:
        powers = F.sequence(F.lit(0), F.length(F.bin(F.size(start))) - 1)
        return F.aggregate(powers, start, one_pass)

    return let(values, all_passes)


def with_fast_substring(text: Column, body: Callable[[SubstringFn], Column]) -> Column:
    """Give ``body`` a function for the characters from a start up to an end.

    ``substring`` walks a UTF-8 text from its beginning, so the text is cut into blocks first.
    """

    def block_of(position: Column) -> Column:
        return (position / _BLOCK_CHARACTERS).cast("int")

    def given(blocks: Column) -> Column:
        def cut(start: Column, end: Column) -> Column:
            touched = F.slice(
                blocks, block_of(start) + 1, block_of(end) - block_of(start) + 1
            )
            return F.array_join(touched, "").substr(
                start % _BLOCK_CHARACTERS + 1, end - start
            )

        return body(cut)

    return let(
        F.regexp_extract_all(text, F.lit(f"(?s).{{1,{_BLOCK_CHARACTERS}}}"), 0), given
    )
