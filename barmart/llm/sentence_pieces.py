"""Encode texts to SentencePiece ids and decode them back. Neither operation shuffles."""

import re
from collections.abc import Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from barmart.llm.batches import WorkerSingleton, map_texts, slice_by_size
from barmart.llm.frames import with_struct_fields
from barmart.llm.piece_model import PieceModel
from barmart.llm.transducer import ID_TYPE, Transducer


def encode_texts(
    documents: DataFrame,
    model: PieceModel,
    *,
    text_column: str = "text",
    ids_column: str = "ids"
) -> DataFrame:
    """Add the token ids of each full text, using the shortest path in :mod:`barmart.llm.transducer`.

    The ids match SentencePiece's output, without BOS or EOS tokens. Null text yields null and empty
    text yields an empty array. Ties between paths are broken in favor of the longer last piece.
    """
    transducer = _make_worker_singleton(documents, Transducer, model)
    ids = map_texts(
        lambda texts: _encode_batch(transducer.get(), texts), text_column, "array<int>"
    )
    return documents.withColumn(ids_column, ids)


def encode_and_verify(
    documents: DataFrame, model: PieceModel, *, text_column: str = "text"
) -> DataFrame:
    """Add ``ids`` as in :func:`encode_texts`, and ``round_trip``, true if they decode to the input.

    The check passes unless normalization changed the text; null text always passes. Encoding and
    decoding run in one Python worker, which uses far less memory than chaining two.
    """
    transducer, decoder = (
        _make_worker_singleton(documents, cls, model) for cls in (Transducer, _Decoder)
    )

    def check_round_trip(texts: list[bytes | None]) -> pa.Array:
        ids = _encode_batch(transducer.get(), texts)
        matches = pc.equal(
            decoder.get().decode(ids).cast(pa.binary()), pa.array(texts, pa.binary())
        )
        return pa.StructArray.from_arrays(
            [ids, matches.fill_null(True)], ["ids", "round_trip"]
        )

    result = map_texts(
        check_round_trip, text_column, "ids array<int>, round_trip boolean"
    )
    return with_struct_fields(documents, result)


def decode_ids(
    df: DataFrame,
    model: PieceModel,
    *,
    ids_column: str = "ids",
    text_column: str = "text"
) -> DataFrame:
    """Add the decoded text of each array of token ids by inverting the transducer.

    The result is the normalized form of the original text. A null array decodes to null. Control
    ids produce no output, null or out-of-vocabulary ids decode to the model's unknown token, and
    each invalid UTF-8 byte is replaced with U+FFFD.
    """
    decoder = _make_worker_singleton(df, _Decoder, model)

    @F.arrow_udf("string")
    def decode(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for ids in batches:
            for row_slice in slice_by_size(pc.list_value_length(ids)):
                yield decoder.get().decode(ids[row_slice])

    return df.withColumn(text_column, decode(ids_column))


def _encode_batch(transducer: Transducer, texts: list[bytes | None]) -> pa.Array:
    packed = transducer.encode([text or b"" for text in texts])
    offsets = np.cumsum([0, *map(len, packed)]) // ID_TYPE.itemsize
    ids = np.frombuffer(b"".join(packed), ID_TYPE)
    return pa.ListArray.from_arrays(
        offsets, ids, mask=pa.array([text is None for text in texts])
    )


def _make_worker_singleton(
    df: DataFrame, cls: type, model: PieceModel
) -> WorkerSingleton:
    return WorkerSingleton(
        df.sparkSession, lambda fields: cls(PieceModel(**fields)), vars(model)
    )


class _Decoder:
    _STRAY_BYTE = re.compile(r"[\udc80-\udcff]")

    def __init__(self, model: PieceModel):
        self._model = model
        self._surfaces = pa.array(model.surfaces, pa.binary())
        self._literal_ids = {model.unknown_id, *model.byte_ids}

    def decode(self, sequences: pa.Array) -> pa.Array:
        """Decode each list of token ids to a string."""
        ids = sequences.flatten().fill_null(-1).to_numpy()
        ids = np.where(
            (ids < 0) | (ids >= len(self._surfaces)), self._model.unknown_id, ids
        )
        offsets = np.append(0, np.cumsum(pc.list_value_length(sequences).fill_null(0)))
        joined = pc.binary_join(
            pa.ListArray.from_arrays(offsets, self._surfaces.take(ids)), b""
        )
        texts = [
            self._text(data[self._added_spaces(ids[start:stop]) :])
            for data, (start, stop) in zip(joined.to_pylist(), pairwise(offsets))
        ]
        return pc.if_else(sequences.is_valid(), pa.array(texts, pa.string()), None)

    def _added_spaces(self, ids: np.ndarray) -> int:
        """Count the leading spaces that were inserted by the normalizer."""
        model, num_added = self._model, 0
        for piece_id in ids if model.adds_space or model.collapses_spaces else ():
            surface = model.surfaces[piece_id]
            has_space_marker = (
                surface.startswith(b" ") and piece_id not in self._literal_ids
            )
            num_added += has_space_marker
            if surface and not (
                model.collapses_spaces and has_space_marker and surface == b" "
            ):
                break
        return num_added

    def _text(self, data: bytes) -> str:
        try:
            return data.decode()
        except UnicodeDecodeError:
            return self._STRAY_BYTE.sub("�", data.decode(errors="surrogateescape"))
