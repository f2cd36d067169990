"""Compression-based language identification.

Each language has a raw-content zstandard dictionary built from sample text. A text is compressed
with every dictionary and assigned the language that gives the smallest output.
"""

from collections.abc import Mapping, Sequence

import zstandard
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from barmart.llm.batches import WorkerSingleton, map_texts
from barmart.llm.frames import with_struct_fields

UNDETERMINED = "und"

# A prediction is rejected unless the best dictionary saves this fraction of the runner-up's bytes.
MIN_MARGIN = 0.01

_EXCERPT_CHARACTERS = 512
_OVERSAMPLING = 16

# Compress in blocks, since a long input would match against itself more than the dictionary.
_BLOCK_BYTES = 256

# zstandard stores incompressible blocks raw, giving the same size under every dictionary.
# This padding makes even a single word compressible.
_TAIL_PADDING = bytes(32)

_SPACES = bytes.maketrans(b"\t\n\v\f\r", b"     ")
_IGNORED_BYTES = bytes(
    c for c in range(128) if not (bytes([c]).isalpha() or bytes([c]).isspace())
)


def train_dictionaries(
    examples: DataFrame,
    excerpts_per_language: int = 500,
    max_languages: int = 256,
    *,
    text_column: str = "text",
    label_column: str = "lang",
) -> dict[str, bytes]:
    """Build a dictionary per language from a sample of at most ``excerpts_per_language`` rows.

    Each row contributes up to 512 characters from a hash-based offset, so the result is independent
    of row order. Duplicates count once, and rows with no label or no letters are ignored.

    Raises ``ValueError`` if there are more than ``max_languages`` labels, which limits how much
    data is collected and broadcast.
    """
    pairs = examples.select(label_column, text_column).toDF("language", "text")
    labelled_df = pairs.filter("language IS NOT NULL")
    counts = dict(labelled_df.groupBy("language").count().take(max_languages + 1))
    if len(counts) > max_languages:
        raise ValueError(f"{label_column} has more than {max_languages} values")
    if not counts:
        return {}

    # Sample the texts with the smallest hashes. Filter out hashes far above the cutoff before the
    # shuffle, so that a language does not send all of its rows to one task.
    fractions = F.lit(
        [_OVERSAMPLING * excerpts_per_language / count for count in counts.values()]
    )
    fraction = F.map_from_arrays(F.lit(list(counts)), fractions)[F.col("language")]
    num_offsets = F.greatest(F.length("text") - (_EXCERPT_CHARACTERS - 1), F.lit(1))
    excerpt = F.substring(
        "text", F.pmod(F.hash("text"), num_offsets) + 1, _EXCERPT_CHARACTERS
    )
    sample_key = F.xxhash64("text") / 2.0**64 + 0.5
    sample = (
        labelled_df.filter((sample_key < fraction) & F.col("text").rlike(r"\p{L}"))
        .select(
            "language", sample_key.alias("lot"), excerpt.cast("binary").alias("excerpt")
        )
        .distinct()
        .withColumn(
            "draw", F.row_number().over(Window.partitionBy("language").orderBy("lot"))
        )
        .filter(F.col("draw") <= excerpts_per_language)
        .groupBy("language")
        .agg(F.sort_array(F.collect_list(F.struct("draw", "excerpt")))["excerpt"])
        .collect()
    )
    return _join_lines(
        _drop_foreign_lines(
            {lang: _deduplicate_lines(excerpts) for lang, excerpts in sample}
        )
    )


def identify_languages(
    documents: DataFrame,
    dictionaries: Mapping[str, bytes],
    min_margin: float = MIN_MARGIN,
    *,
    text_column: str = "text",
) -> DataFrame:
    """Classify each document's full text and add ``lang_pred``, ``score`` and ``accepted``.

    The score is the margin: the fraction of the runner-up's bytes that the best dictionary saves.
    With only one language, the baseline is compression without a dictionary. Predictions with a
    margin below ``min_margin`` are returned but not accepted. Ties are broken by language name.

    If a text is null or has no letters, or there are no dictionaries, the result is ``und`` with a
    score of 0 and is not accepted. Identical texts get identical results. No shuffle is needed.
    """
    classifier = WorkerSingleton(
        documents.sparkSession, _LanguageClassifier, dict(dictionaries)
    )

    def classify_batch(texts: list[bytes | None]) -> list[tuple[str, float, bool]]:
        predictions = (
            classifier.get().classify(_normalise_text(text or b"")) for text in texts
        )
        return [
            (
                (UNDETERMINED, 0.0, False)
                if lang is None
                else (lang, margin, margin >= min_margin)
            )
            for lang, margin in predictions
        ]

    prediction = map_texts(
        classify_batch, text_column, "lang_pred string, score double, accepted boolean"
    )
    return with_struct_fields(documents, prediction)


class _LanguageClassifier:
    def __init__(self, dictionaries: Mapping[str, bytes]):
        self._compressors = {
            lang: _build_compressor(content) for lang, content in dictionaries.items()
        }
        self._unaided = _build_compressor(b"")

    def classify(self, text: bytes) -> tuple[str | None, float]:
        """Return the best-matching language for normalised text, and its margin."""
        if not text or not self._compressors:
            return None, 0.0
        starts = range(0, len(text), _BLOCK_BYTES)
        blocks = [
            text[start : start + _BLOCK_BYTES] + _TAIL_PADDING for start in starts
        ]

        def compressed_size(compressor: zstandard.ZstdCompressor) -> int:
            return sum(map(len, map(compressor.compress, blocks)))

        (best_size, best_lang), *others = sorted(
            (compressed_size(c), lang) for lang, c in self._compressors.items()
        )
        runner_up_size = others[0][0] if others else compressed_size(self._unaided)
        return best_lang, max(0.0, 1 - best_size / runner_up_size)


def _build_compressor(content: bytes) -> zstandard.ZstdCompressor:
    # With a target length, the fast strategy stores unmatched bytes as raw literals. Otherwise it
    # would entropy-code them, and the wrong dictionary would compress nearly as well.
    parameters = zstandard.ZstdCompressionParameters(
        strategy=zstandard.STRATEGY_FAST,
        target_length=1,
        window_log=max(len(content).bit_length(), zstandard.WINDOWLOG_MIN),
        hash_log=18,
        min_match=5,
        write_content_size=False,
        write_dict_id=False,
        format=zstandard.FORMAT_ZSTD1_MAGICLESS,
    )
    dictionary = zstandard.ZstdCompressionDict(
        content + _TAIL_PADDING, zstandard.DICT_TYPE_RAWCONTENT
    )
    dictionary.precompute_compress(compression_params=parameters)
    return zstandard.ZstdCompressor(dict_data=dictionary, compression_params=parameters)


def _normalise_text(text: bytes) -> bytes:
    """Lowercase text and strip ASCII digits and punctuation; return empty if it has no letters."""
    decoded = text.decode(errors="ignore")
    if not any(map(str.isalpha, decoded)):
        return b""
    return f" {decoded.lower()} ".encode().translate(_SPACES, _IGNORED_BYTES)


def _deduplicate_lines(excerpts: Sequence[bytes]) -> list[bytes]:
    return list(
        dict.fromkeys(
            filter(None, map(_normalise_text, b"\n".join(excerpts).splitlines()))
        )
    )


def _drop_foreign_lines(
    lines_by_lang: Mapping[str, Sequence[bytes]],
) -> dict[str, Sequence[bytes]]:
    """Drop lines that two-fold cross-validation assigns to another language.

    A foreign quotation in a dictionary would otherwise misclassify every text that contains it. A
    language that would lose at least half of its lines has too little data to validate, so all of
    its lines are kept.
    """
    valid_by_lang: dict[str, list[bytes]] = {lang: [] for lang in lines_by_lang}
    for fold in (0, 1):
        classifier = _LanguageClassifier(
            _join_lines({lang: lines[fold::2] for lang, lines in lines_by_lang.items()})
        )
        for lang, lines in lines_by_lang.items():
            held_out = lines[1 - fold :: 2]
            valid_by_lang[lang] += [
                line for line in held_out if classifier.classify(line)[0] == lang
            ]
    return {
        lang: (
            valid_lines
            if 2 * len(valid_lines) > len(lines_by_lang[lang])
            else lines_by_lang[lang]
        )
        for lang, valid_lines in valid_by_lang.items()
    }


def _join_lines(lines_by_lang: Mapping[str, Sequence[bytes]]) -> dict[str, bytes]:
    return {lang: b"".join(lines) for lang, lines in lines_by_lang.items()}
