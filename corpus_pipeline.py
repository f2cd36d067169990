"""Pipeline that converts raw documents into packed training sequences.

Each stage takes the Spark session, the previous stage's output and the source data directory. All
stages but the last preserve their input columns. :func:`run` materializes each stage's output as
Parquet and reads it back for the next stage to avoid recomputation. A stage's materialized input
and intermediate tables are deleted as soon as its output is written.

Every stage processes texts without truncation, handles empty input and nulls in any column, and
leaves unrecognized columns unchanged, regardless of their names.
"""

import argparse

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from barmart.llm import language, packing, queries, repeats, simhash, tokens
from barmart.llm.frames import stage_to_disk
from barmart.llm.pii.model import default_span_model
from barmart.llm.pii.redaction import find_personal_data
from barmart.runtime import build_session, release_materialized, scratch_scope


def keep_known_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep documents with an identifiable language and set ``lang`` to the detected language.

    The dictionaries are trained on documents labeled with a ``lang``. Texts that are null, have no
    letters or tie between two languages are dropped. Duplicate rows are all kept or all dropped.
    """
    dictionaries = language.train_dictionaries(docs.filter(~queries.is_held_out()))
    predictions_df = language.identify_languages(_wrap_documents(docs), dictionaries)
    return _unwrap_documents(predictions_df.filter("accepted"), lang=F.col("lang_pred"))


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the document with the lowest ID in each group of near-duplicates.

    At most one copy of a duplicate row is kept, null IDs sort last, and null and empty texts form a
    single group.
    """
    return simhash.drop_near_duplicates(docs)


def remove_repeated_passages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove all repeated passages of at least 200 bytes and update ``n_chars``.

    No rows are dropped, but duplicate texts and duplicate rows end up with empty text. Null texts
    remain null.
    """
    deduped_df = repeats.remove_repeats(_wrap_documents(docs), whole_characters=True)
    return _unwrap_with_text(
        deduped_df, F.when(F.col("text").isNotNull(), F.col("kept").cast("string"))
    )


def redact_personal_data(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Replace PII and secrets with placeholders such as ``[EMAIL]`` and update ``n_chars``.

    Rows are processed independently and none are dropped. Null and empty texts are unchanged.
    """
    model = default_span_model(spark)
    return _unwrap_with_text(
        find_personal_data(_wrap_documents(docs), model), F.col("redacted")
    )


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize documents into chunks of token ``ids`` and assign each a position in a sequence.

    A null or empty text becomes a single end-of-document token, long texts are split, and duplicate
    rows are packed once per occurrence.
    """
    tokenizer_path = tokens.resolve_tokenizer_path(queries.PACKING_TOKENIZER)
    max_tokens = queries.SEQUENCE_TOKENS
    chunks_df = tokens.tokenize_documents(
        docs, tokenizer_path, max_tokens, queries.END_OF_DOCUMENT_ID
    )
    return packing.pack_pieces(
        chunks_df.withColumn("ids_crc32", F.crc32("ids")), max_tokens
    )


STAGES = [
    ("language_id", keep_known_languages),
    ("simhash_near_dedup", drop_near_duplicates),
    ("suffix_array_dedup", remove_repeated_passages),
    ("pii", redact_personal_data),
    ("best_fit_packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Take ``<sf_dir>/documents.parquet`` through all stages and return the packed pieces."""
    docs = queries.read_table(spark, sf_dir, "documents")
    materialized_dfs = []
    for _, stage in STAGES:
        with scratch_scope() as intermediate_dfs:
            docs = stage_to_disk(stage(spark, docs, sf_dir))
            intermediate_dfs.remove(docs)
        release_materialized(*materialized_dfs)
        materialized_dfs = [docs]
    return docs


def main() -> None:
    """Turn a folder's documents into packed training sequences."""
    parser = argparse.ArgumentParser(description=main.__doc__)
    parser.add_argument(
        "--folder", required=True, help="folder that holds documents.parquet"
    )
    parser.add_argument("--output", required=True, help="new folder for the sequences")
    args = parser.parse_args()
    chunks_df = run(build_session("corpus-pipeline"), args.folder)
    packing.assemble_sequences(chunks_df).write.parquet(args.output)


def _wrap_documents(docs: DataFrame) -> DataFrame:
    """Select ID and text, nesting other columns in ``row`` so operators cannot overwrite them."""
    row_without_text = F.struct("*").withField("text", F.lit(""))
    return docs.select("doc_id", "text", row_without_text.alias("row"))


def _unwrap_documents(wrapped_df: DataFrame, **updates: Column) -> DataFrame:
    """Reverse :func:`_wrap_documents`, applying ``updates`` only to the original columns."""
    row = F.col("row")
    original_columns = wrapped_df.schema["row"].dataType.names
    for name, value in ({"text": F.col("text")} | updates).items():
        row = row.withField(name, value) if name in original_columns else row
    return wrapped_df.select(row.alias("row")).select("row.*")


def _unwrap_with_text(wrapped_df: DataFrame, text: Column) -> DataFrame:
    return _unwrap_documents(
        wrapped_df.withColumn("text", text), n_chars=F.length("text").cast("long")
    )


if __name__ == "__main__":
    main()
