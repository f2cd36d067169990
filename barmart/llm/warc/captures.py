"""Group the WARC records of each transaction into one nested row."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from barmart.llm.frames import stage_to_disk
from barmart.llm.warc.reading import RECORD_SCHEMA
from barmart.runtime import release_materialized

_CAPTURE_RECORD_TYPES = ("response", "revisit", "resource")
_RELATED_RECORD_TYPES = ("request", "metadata")


def assemble_captures(records: DataFrame) -> DataFrame:
    """Return one row per capture with ``capture_id``, ``response``, ``requests`` and ``metadata``.

    A capture is a response, revisit or resource record. A request or metadata record belongs to a
    capture if either references the other in ``WARC-Concurrent-To`` or, failing that, if they are
    linked through one intermediate record. Records may appear in any order and in different
    archives. A record linked to several captures is assigned to the one with the smallest ID.

    Orphaned records are preserved in a row with a null response. Duplicate records are removed.
    Other record types and extra columns are ignored.
    """
    record_type = F.col("record_type")
    is_capture = record_type.isin(*_CAPTURE_RECORD_TYPES)
    records = stage_to_disk(
        records.filter(is_capture | record_type.isin(*_RELATED_RECORD_TYPES)).select(
            RECORD_SCHEMA.names
        )
    )
    responses = records.filter(is_capture)
    related_records = records.filter(~is_capture)
    record_struct = F.struct(*RECORD_SCHEMA.names)

    def collect_records(type_name: str) -> Column:
        return F.sort_array(
            F.collect_set(F.when(record_type == type_name, record_struct))
        )

    capture_id = F.coalesce("owner", F.array_min("concurrent_to"), "record_id")
    related_by_capture = (
        related_records.join(
            _resolve_capture_ids(records, responses), "record_id", "left"
        )
        .groupBy(capture_id.alias("capture_id"))
        .agg(
            collect_records("request").alias("requests"),
            collect_records("metadata").alias("metadata"),
        )
    )
    captures = responses.select(
        F.col("record_id").alias("capture_id"), record_struct.alias("response")
    )
    array_columns = ("requests", "metadata")
    return (
        captures.dropDuplicates(["capture_id"])
        .join(related_by_capture, "capture_id", "full")
        .withColumns(
            {
                name: F.coalesce(F.array_distinct(name), F.array())
                for name in array_columns
            }
        )
    )


def get_metadata_field(name: str) -> Column:
    """Extract a field from a capture's metadata records, or null if it is missing."""
    blocks = F.transform("metadata.payload", lambda block: block.cast("string"))
    value = F.regexp_extract(
        F.array_join(blocks, "\n"), rf"(?im)^\Q{name}\E:[ \t]*(.*)", 1
    )
    return F.nullif(value, F.lit(""))


def _resolve_capture_ids(records: DataFrame, responses: DataFrame) -> DataFrame:
    """Map each ``record_id`` to its nearest capture within two hops, as ``owner``.

    Each record propagates only its smallest capture ID. Otherwise, a record that references an
    entire crawl would cause a quadratic blowup in the join.
    """
    references = records.select("record_id", F.explode("concurrent_to").alias("via"))
    links = references.union(references.select("via", "record_id"))
    capture_ids = responses.select(F.col("record_id").alias("via"))
    capture_links = links.join(capture_ids, "via", "left_semi")
    direct_owners = stage_to_disk(
        capture_links.groupBy("record_id").agg(F.min("via").alias("owner"))
    )
    indirect_owners = (
        links.join(direct_owners.withColumnRenamed("record_id", "via"), "via")
        .filter("record_id != owner")
        .select("record_id", "owner")
    )
    owners = stage_to_disk(
        direct_owners.withColumn("hops", F.lit(1))
        .union(indirect_owners.withColumn("hops", F.lit(2)))
        .groupBy("record_id")
        .agg(F.min(F.struct("hops", "owner"))["owner"].alias("owner"))
    )
    release_materialized(direct_owners)
    return owners
