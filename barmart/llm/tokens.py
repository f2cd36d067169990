"""Tokenize documents and split long ones into chunks of the training sequence length."""

import os
from collections.abc import Iterable
from itertools import pairwise
from pathlib import Path

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from barmart.llm.batches import WorkerSingleton, WordCache, map_texts, spaces_begin

# Token ids are stored as little-endian unsigned 32-bit integers.
ID_TYPE = np.dtype("<u4")

_CHUNKS_SCHEMA = "array<struct<piece:int,start:long,length:long,ids:binary>>"


def resolve_tokenizer_path(name: str, directory: str | None = None) -> Path:
    """Return the path of a vocabulary file in ``directory``, which defaults to $TOKENIZER_DIR."""
    directory = directory or os.environ.get("TOKENIZER_DIR")
    if not directory:
        raise RuntimeError(f"set TOKENIZER_DIR to the folder that holds {name}")
    return Path(directory, name)


def tokenize_documents(
    documents: DataFrame,
    tokenizer_path: str | Path,
    max_tokens: int,
    end_id: int,
    *,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Tokenize each document, append ``end_id``, and split into chunks of at most ``max_tokens``.

    Each output row has the document id, the zero-based chunk index ``piece``, the token offset
    ``start``, the ``length``, and the ``ids`` packed as :data:`ID_TYPE`. Only a document's last
    chunk can be shorter. Null or empty text yields just ``end_id``. Each input row is treated as a
    separate document regardless of its id, and other columns are ignored. The tokenizer file is
    read on the driver. No shuffle is needed.
    """
    tokenizer_json = Path(tokenizer_path).read_text(encoding="utf-8")
    encoder = WorkerSingleton(documents.sparkSession, _Encoder, tokenizer_json)
    eos_bytes = np.array(end_id, ID_TYPE).tobytes()
    bytes_per_id = ID_TYPE.itemsize

    def split_into_chunks(ids: bytes) -> list[tuple[int, int, int, bytes]]:
        chunk_bytes = max_tokens * bytes_per_id
        chunks = (
            ids[start : start + chunk_bytes]
            for start in range(0, len(ids), chunk_bytes)
        )
        return [
            (i, i * max_tokens, len(chunk) // bytes_per_id, chunk)
            for i, chunk in enumerate(chunks)
        ]

    def tokenize_batch(texts: list[bytes | None]) -> list[list]:
        return [
            split_into_chunks(ids + eos_bytes)
            for ids in encoder.get().encode([text or b"" for text in texts])
        ]

    chunked_df = documents.select(
        id_column,
        map_texts(tokenize_batch, text_column, _CHUNKS_SCHEMA).alias("_pieces"),
    )
    return chunked_df.select(id_column, F.inline_outer("_pieces"))


class _Encoder:
    """Wraps a tokenizer, caching ids per word if it has an end-of-word suffix. Output is identical."""

    _SPACES = bytes.maketrans(b"\t\n\v\f\r", b"     ")
    _PROBE = b" It's one,two  (or\tthree).\r\n\v\fFour... "
    _WORDS_PER_CALL = 256

    def __init__(self, tokenizer_json: str):
        # Spark already runs one task per core.
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        self._tokenizer = Tokenizer.from_str(tokenizer_json)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self.encode = self._encode_each

        if suffix := getattr(self._tokenizer.model, "end_of_word_suffix", None):
            vocabulary = self._tokenizer.get_vocab()
            self._ends_word = np.zeros(max(vocabulary.values()) + 1, bool)
            self._ends_word[
                [
                    token_id
                    for token, token_id in vocabulary.items()
                    if token.endswith(suffix)
                ]
            ] = True
            self._words = WordCache(self._encode_words, _is_word_boundary)
            added_tokens = self._tokenizer.get_added_tokens_decoder().values()
            probes = [self._PROBE, *(token.content.encode() for token in added_tokens)]
            if self._encode_by_word(probes) == self._encode_each(probes):
                self.encode = self._encode_by_word

    def _encode_each(self, texts: list[bytes]) -> list[bytes]:
        decoded = [text.decode(errors="replace") for text in texts]
        encodings = self._tokenizer.encode_batch_fast(decoded, add_special_tokens=False)
        return [np.array(encoding.ids, ID_TYPE).tobytes() for encoding in encodings]

    def _encode_by_word(self, texts: list[bytes]) -> list[bytes]:
        return self._words.encode([text.translate(self._SPACES) for text in texts])

    def _encode_words(self, words: list[bytes]) -> Iterable[bytes]:
        """Encode words, batching the alphabetic ones to amortize the per-call overhead.

        Each word produces at least one end-of-word token, so if the number of those tokens equals
        the number of words, they mark the word boundaries.
        """
        ids_by_word = {}
        alpha_words = [
            word
            for word in words
            if word.decode(errors="replace").lstrip(" ").isalpha()
        ]
        for start in range(0, len(alpha_words), self._WORDS_PER_CALL):
            batch = alpha_words[start : start + self._WORDS_PER_CALL]
            (packed,) = self._encode_each([b" ".join(map(bytes.lstrip, batch))])
            word_ends = np.flatnonzero(self._ends_word[np.frombuffer(packed, ID_TYPE)])
            if len(word_ends) == len(batch):
                offsets = [0, *((word_ends + 1) * ID_TYPE.itemsize).tolist()]
                ids_by_word.update(
                    zip(batch, [packed[begin:end] for begin, end in pairwise(offsets)])
                )
        remaining_words = [word for word in words if word not in ids_by_word]
        ids_by_word.update(zip(remaining_words, self._encode_each(remaining_words)))
        return map(ids_by_word.get, words)


def _is_word_boundary(before: np.ndarray, after: np.ndarray) -> np.ndarray:
    """Flag boundaries before spaces, and between a lowercase letter and a period or comma."""
    is_lowercase = (before >= ord("a")) & (before <= ord("z"))
    return spaces_begin(before, after) | (
        is_lowercase & ((after == ord(".")) | (after == ord(",")))
    )
