"""Queries that run the corpus operators on tables in a data directory and return compact results."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from barmart.llm import (
    embedding_dedup,
    language,
    packing,
    repeats,
    search,
    sentence_pieces,
    sharding,
    simhash,
    tokens,
)
from barmart.llm.frames import stage_to_disk, to_utf8_bytes
from barmart.llm.piece_model import read_piece_model
from barmart.llm.pii.candidates import BASE_KINDS
from barmart.llm.pii.model import default_span_model
from barmart.llm.pii.redaction import find_personal_data
from barmart.llm.warc.captures import assemble_captures, get_metadata_field
from barmart.llm.warc.reading import read_records
from barmart.llm.warc.writing import PAGE_ID_FIELD, write_archives
from barmart.runtime import new_temp_path

SEQUENCE_TOKENS = 4096
END_OF_DOCUMENT_ID = 1
PACKING_TOKENIZER = "word_bpe_49k.json"
PIECE_MODEL = "piece_bpe_32k.model"
SHARD_BYTES = 16 * 2**20


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read the table at ``<data_dir>/<name>.parquet``."""
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def is_held_out() -> Column:
    """Return true for the 25% of documents held out from language identification training."""
    return F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 4 == 2, F.lit(False))


def sentence_piece_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's SentencePiece ids and whether they decode to the original text."""
    model = read_piece_model(tokens.resolve_tokenizer_path(PIECE_MODEL))
    encoded = sentence_pieces.encode_and_verify(
        read_table(spark, data_dir, "documents"), model
    )
    n_tokens = F.array_size("ids").cast("long").alias("n_tokens")
    return encoded.select("doc_id", "ids", n_tokens, "round_trip")


def embedding_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Link and group embeddings that share a label and have cosine similarity of at least 0.93."""
    embeddings = read_table(spark, data_dir, "embeddings")
    return embedding_dedup.find_near_duplicate_vectors(embeddings, group_column="label")


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language, training on labelled documents that are not held out."""
    documents = read_table(spark, data_dir, "documents").withColumn(
        "held_out", is_held_out()
    )
    dictionaries = language.train_dictionaries(documents.filter("NOT held_out"))
    predictions = language.identify_languages(documents, dictionaries)
    return predictions.select("doc_id", "held_out", "lang_pred", "score", "accepted")


def document_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the documents to shards of at most 16 MiB of text and list each shard's contents."""
    sharded = sharding.assign_shards(
        read_table(spark, data_dir, "documents"), SHARD_BYTES
    )
    output_dir = new_temp_path(spark)
    sharding.write_shards(sharded, output_dir)
    stored = spark.read.schema(sharded.schema).parquet(output_dir)
    return stored.select(
        "doc_id",
        "shard",
        F.length(F.regexp_extract("shard", "h([01]*)", 1)).alias("depth"),
        F.length(to_utf8_bytes("text")).cast("long").alias("n_bytes"),
    )


def archived_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the pages to WARC files, read them back and return one row per capture.

    A revisit record has no payload, so its size and digest come from the response it refers to.
    """
    output_dir = new_temp_path(spark)
    write_archives(read_table(spark, data_dir, "pages"), output_dir)
    captures = stage_to_disk(
        assemble_captures(
            read_records(spark, output_dir, response_payloads=False)
        ).select(
            F.coalesce("response.refers_to", "capture_id").alias("stored_in"),
            get_metadata_field(PAGE_ID_FIELD).cast("long").alias("page_id"),
            "response.payload_bytes",
            F.col("response.payload_sha1").alias("payload_digest"),
            "response.record_type",
            F.size("requests").alias("n_requests"),
        )
    )
    is_revisit = F.col("record_type") == "revisit"
    responses = captures.filter(~is_revisit).select(
        "stored_in",
        F.struct("page_id", "payload_bytes", "payload_digest").alias("stored"),
    )
    return captures.join(responses, "stored_in", "left").select(
        "page_id",
        "stored.payload_bytes",
        "stored.payload_digest",
        "record_type",
        F.when(is_revisit, F.col("stored.page_id")).alias("refers_to"),
        "n_requests",
    )


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove repeats of 200 bytes or more; return per-document counts and a digest of the rest."""
    documents = read_table(spark, data_dir, "documents").select("doc_id", "text")
    n_bytes = F.length(to_utf8_bytes("text")).cast("long")
    return repeats.remove_repeats(documents).select(
        "doc_id",
        n_bytes.alias("n_bytes"),
        (n_bytes - F.length("kept")).alias("n_removed"),
        F.size("removed").cast("long").alias("n_spans"),
        F.sha2("kept", 256).alias("kept_sha256"),
    )


def personal_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's base span counts by kind, a digest of those spans, and all spans."""
    model = default_span_model(spark)
    with_spans = find_personal_data(read_table(spark, data_dir, "documents"), model)
    base_spans = F.filter("pii_spans", lambda span: span["base"])

    def count_base_spans(kind: str) -> Column:
        return F.size(F.filter(base_spans, lambda span: span["kind"] == kind)).cast(
            "long"
        )

    def format_spans(spans: Column) -> Column:
        entries = F.transform(
            spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])
        )
        return F.array_join(entries, ",")

    return with_spans.select(
        "doc_id",
        *(count_base_spans(kind).alias(f"n_{kind}") for kind in BASE_KINDS),
        F.sha2(format_spans(base_spans), 256).alias("base_sha256"),
        format_spans(F.col("pii_spans")).alias("spans"),
    )


def simhash_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's SimHash in hex and the smallest id in its near-duplicate group."""
    groups = simhash.find_near_duplicate_groups(
        read_table(spark, data_dir, "documents")
    )
    return groups.withColumn(
        "fingerprint", F.lower(F.lpad(F.hex("fingerprint"), 16, "0"))
    )


def packed_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pack the documents into 4,096-token sequences and return the position of each piece."""
    pieces = tokens.tokenize_documents(
        read_table(spark, data_dir, "documents"),
        tokens.resolve_tokenizer_path(PACKING_TOKENIZER),
        SEQUENCE_TOKENS,
        END_OF_DOCUMENT_ID,
    )
    checksummed = pieces.withColumn("ids_crc32", F.crc32("ids")).drop("ids")
    return packing.pack_pieces(checksummed, SEQUENCE_TOKENS)


def nearest_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 5 other embeddings by quantised inner product for every 50th embedding."""
    embeddings = read_table(spark, data_dir, "embeddings")
    quantised = embeddings.withColumn(
        "embedding", search.quantise(F.col("embedding"), 256)
    )
    queries = quantised.filter("vec_id % 50 = 0")
    return search.top_inner_products(queries, quantised, 5, exclude_self=True)
