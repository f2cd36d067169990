"""Loads the vocabulary and settings for encoding and decoding from a SentencePiece model file."""

from dataclasses import dataclass
from pathlib import Path

from sentencepiece.sentencepiece_model_pb2 import ModelProto, TrainerSpec

_PieceType = ModelProto.SentencePiece


@dataclass(frozen=True)
class PieceModel:
    """A vocabulary and its normalisation settings, with whitespace markers replaced by spaces.

    ``surfaces`` and ``scores`` are indexed by token id; a surface is the bytes an id decodes to.
    ``pieces`` and ``user_symbols`` map text to token id, and user symbols are never split or
    merged. ``byte_ids`` holds the id of every byte, or is empty if the model has no byte fallback.
    """

    is_bpe: bool
    surfaces: list[bytes]
    scores: list[float]
    pieces: dict[str, int]
    user_symbols: dict[str, int]
    byte_ids: list[int]
    unknown_id: int
    rewrite_rules: bytes
    adds_space: bool
    collapses_spaces: bool


def read_piece_model(path: str | Path) -> PieceModel:
    """Read a unigram or BPE model, rejecting settings where we would differ from SentencePiece."""
    proto = ModelProto.FromString(Path(path).read_bytes())
    trainer = proto.trainer_spec
    normaliser = proto.normalizer_spec
    by_type: dict[int, dict[str, int]] = {
        piece_type: {} for piece_type in _PieceType.Type.values()
    }
    for piece_id, piece in enumerate(proto.pieces):
        by_type[piece.type][piece.piece.replace("▁", " ")] = piece_id

    pieces = by_type[_PieceType.NORMAL]
    is_bpe = trainer.model_type == TrainerSpec.BPE
    unsupported = {
        "a word or character vocabulary": not is_bpe
        and trainer.model_type != TrainerSpec.UNIGRAM,
        "spaces at the ends of pieces": trainer.treat_whitespace_as_suffix,
        "no space mark": not normaliser.escape_whitespaces,
        "merges through unused pieces": is_bpe and by_type[_PieceType.UNUSED],
        "merges of characters that are no piece": is_bpe
        and set("".join(pieces)) - pieces.keys(),
    }
    for feature, is_present in unsupported.items():
        if is_present:
            raise ValueError(f"{path} has {feature}, which is not supported")

    def decode_piece(piece: _PieceType) -> bytes:
        if piece.type == _PieceType.BYTE:
            return bytes.fromhex(piece.piece[3:5])
        special_surfaces = {
            _PieceType.CONTROL: "",
            _PieceType.UNKNOWN: trainer.unk_surface,
        }
        return special_surfaces.get(piece.type, piece.piece.replace("▁", " ")).encode()

    return PieceModel(
        is_bpe=is_bpe,
        surfaces=[decode_piece(piece) for piece in proto.pieces],
        scores=[piece.score for piece in proto.pieces],
        pieces=pieces,
        user_symbols=by_type[_PieceType.USER_DEFINED],
        byte_ids=[piece_id for _, piece_id in sorted(by_type[_PieceType.BYTE].items())],
        unknown_id=min(by_type[_PieceType.UNKNOWN].values()),
        rewrite_rules=normaliser.precompiled_charsmap,
        adds_space=normaliser.add_dummy_prefix,
        collapses_spaces=normaliser.remove_extra_whitespaces,
    )
