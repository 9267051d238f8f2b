"""Load the vocabulary and piece scores from a SentencePiece model file."""

from collections.abc import Mapping
from dataclasses import dataclass
from pathlib import Path

from sentencepiece import SentencePieceProcessor

# SentencePiece encodes a space as this character, so it cannot distinguish the two.
SPACE_MARK = "▁"

# Field numbers and model types of the published file format, sentencepiece_model.proto.
_TRAINER, _NORMALIZER = 2, 3
_MODEL_TYPE, _SPACE_AS_SUFFIX, _USER_SYMBOLS, _BYTE_FALLBACK = 3, 24, 31, 35
_CHARACTER_MAP, _DUMMY_PREFIX, _SQUEEZE_SPACES = 2, 3, 4
_UNIGRAM, _BPE = 1, 2


@dataclass(frozen=True)
class PieceModel:
    """A parsed SentencePiece model.

    ``ids`` and ``scores`` cover the normal pieces, keyed by their text with plain spaces.
    ``byte_ids`` are the byte fallback ids for out-of-vocabulary characters, ``surfaces`` holds the
    bytes that each id decodes to, and ``file`` is the serialised model.
    """

    is_bpe: bool
    prefix: str
    ids: Mapping[str, int]
    scores: Mapping[str, float]
    byte_ids: tuple[int, ...]
    surfaces: tuple[bytes, ...]
    file: bytes

    @classmethod
    def load(cls, path: str) -> "PieceModel":
        """Load a lossless unigram or BPE model: one with byte fallback and no normalisation."""
        model_bytes = Path(path).read_bytes()
        sections = _parse_protobuf_fields(model_bytes)
        trainer, normalizer = (
            _parse_protobuf_fields(sections.get(x, b""))
            for x in (_TRAINER, _NORMALIZER)
        )
        model_type = trainer.get(_MODEL_TYPE, _UNIGRAM)
        normalises_text = normalizer.get(_CHARACTER_MAP) or normalizer.get(
            _SQUEEZE_SPACES, True
        )
        if normalises_text or not trainer.get(_BYTE_FALLBACK):
            raise ValueError(
                f"{path} is not lossless: it normalises text or has no byte fallback"
            )
        if (
            model_type > _BPE
            or trainer.get(_USER_SYMBOLS)
            or trainer.get(_SPACE_AS_SUFFIX)
        ):
            raise ValueError(f"{path} is not a plain unigram or BPE model")

        processor = SentencePieceProcessor(model_proto=model_bytes)
        ids, surfaces = {}, []
        for token_id in range(len(processor)):
            piece = processor.id_to_piece(token_id).replace(SPACE_MARK, " ")
            if processor.is_byte(token_id):
                surfaces.append(bytes([int(piece.strip("<>"), 16)]))
            elif processor.is_control(token_id) or processor.is_unknown(token_id):
                surfaces.append(processor.decode([token_id]).encode())
            else:
                surfaces.append(piece.encode())
                ids[piece] = token_id
        scores = {
            piece: processor.get_score(token_id) for piece, token_id in ids.items()
        }
        prefix = " " if normalizer.get(_DUMMY_PREFIX, True) else ""
        byte_ids = sorted(
            filter(processor.is_byte, range(len(surfaces))), key=surfaces.__getitem__
        )
        return cls(
            model_type == _BPE,
            prefix,
            ids,
            scores,
            tuple(byte_ids),
            tuple(surfaces),
            model_bytes,
        )

    def merges(self, piece: str) -> list[tuple[float, int]] | None:
        """Return (score, position) for each BPE merge forming ``piece``, or None if unreachable."""
        boundaries = list(range(len(piece) + 1))
        merges = []
        while len(boundaries) > 2:
            pairs = (
                (piece[a:c], a, b)
                for a, b, c in zip(boundaries, boundaries[1:], boundaries[2:])
            )
            candidates = [
                (-self.scores[pair], a, b)
                for pair, a, b in pairs
                if pair in self.scores
            ]
            if not candidates:
                return None
            cost, start, boundary = min(candidates)
            if merges and -cost > merges[-1][0]:
                raise ValueError(
                    f"the piece {piece!r} is ranked before one of its parts"
                )
            merges.append((-cost, start))
            boundaries.remove(boundary)
        return merges


def _parse_protobuf_fields(message: bytes) -> dict[int, int | bytes]:
    """Parse a protobuf message, keeping the last value for each field number."""
    fields, offset = {}, 0

    def read_varint() -> int:
        nonlocal offset
        byte = message[offset]
        offset += 1
        return byte if byte < 128 else byte - 128 + 128 * read_varint()

    while offset < len(message):
        field_number, wire_type = divmod(read_varint(), 8)
        if wire_type == 0:
            fields[field_number] = read_varint()
        else:
            size = {1: 8, 5: 4}.get(wire_type) or read_varint()
            fields[field_number] = message[offset : offset + size]
            offset += size
    return fields
