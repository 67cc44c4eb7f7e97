"""Lookup tables of a SentencePiece BPE model, shared by encoding, token counting and decoding."""

from functools import lru_cache
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from sentencepiece.sentencepiece_model_pb2 import ModelProto, TrainerSpec

from feedlake.llm.batches import (
    flatten_to_bytes,
    list_offsets,
    to_list_array,
    lengths_to_offsets,
)

# The character that SentencePiece uses to represent a space.
SPACE_MARK = "\N{LOWER ONE EIGHTH BLOCK}"

_PieceType = ModelProto.SentencePiece


class RaggedArray(NamedTuple):
    """Variable-length id sequences, stored as a flat array plus offsets."""

    ids: np.ndarray
    offsets: np.ndarray


class Vocabulary:
    """The vocabulary of a BPE model with byte fallback and no normalization; others are rejected.

    Attributes:
        none: a sentinel id that belongs to no piece.
        spellings: maps each piece that encoding can produce to the ids of its characters.
        merges: maps each mergeable pair of adjacent pieces to the merged piece.
        ranks: the merge rank of each id; lower ranks merge first. `none` ranks last.
    """

    def __init__(self, model: bytes) -> None:
        proto = ModelProto.FromString(model)
        _validate_model(proto)
        texts = [piece.piece.replace(SPACE_MARK, " ") for piece in proto.pieces]
        piece_types = np.array([piece.type for piece in proto.pieces])
        ids = {
            texts[i]: i
            for i in np.flatnonzero(piece_types == _PieceType.NORMAL).tolist()
        }
        byte_pieces = np.flatnonzero(piece_types == _PieceType.BYTE).tolist()
        byte_ids = {int(texts[i].strip("<>"), 16): i for i in byte_pieces}

        self.none = len(texts)
        self.spellings = {
            i: [ids[character] for character in text] for text, i in ids.items()
        }
        self.spellings |= {i: [i] for i in byte_ids.values()}
        self.merges = {
            (ids[text[:split]], ids[text[split:]]): i
            for text, i in ids.items()
            for split in range(1, len(text))
            if text[:split] in ids and text[split:] in ids
        }
        negated_scores = [*(-piece.score for piece in proto.pieces), np.inf]
        self.ranks = np.unique(negated_scores, return_inverse=True)[1]

        self._prefix = " " if proto.normalizer_spec.add_dummy_prefix else ""
        self._byte_ids = np.array([byte_ids[value] for value in range(256)], np.int32)
        self._character_ids = np.full(0x110000, -1, np.int32)
        # Text can be split between two bytes unless they are adjacent in some piece or character.
        self._separable = np.ones((256, 256), bool)
        self._separable[:, 0x80:0xC0] = False
        for text, i in ids.items():
            if len(text) == 1:
                self._character_ids[ord(text)] = i
            encoded = list(text.encode())
            self._separable[encoded[:-1], encoded[1:]] = False

        self._unknown = proto.trainer_spec.unk_id
        self._spoken = piece_types != _PieceType.CONTROL
        overrides = {i: bytes([value]) for value, i in byte_ids.items()}
        overrides[self._unknown] = proto.trainer_spec.unk_surface.encode()
        # The decoded bytes of every id, followed by the variants used at the start of a text.
        self._surfaces = pa.array(
            overrides.get(i, text.removeprefix(prefix).encode())
            for prefix in ("", self._prefix)
            for i, text in enumerate(texts)
        )

    def pre_tokens(self, texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
        """Split texts at boundaries no piece can span; return pre-tokens and per-text offsets."""
        unescaped = pc.replace_substring(texts, SPACE_MARK, " ")
        prefixed = pc.binary_replace_slice(unescaped, 0, 0, self._prefix)
        content, offsets = flatten_to_bytes(
            pc.if_else(pc.equal(unescaped, ""), unescaped, prefixed)
        )
        is_boundary = np.ones(len(content) + 1, bool)
        is_boundary[1:-1] = self._separable.ravel()[
            content[:-1].astype(np.uint16) << 8 | content[1:]
        ]
        is_boundary[offsets] = True
        boundaries = np.flatnonzero(is_boundary)
        buffers = [None, pa.py_buffer(boundaries), pa.py_buffer(content)]
        pre_tokens = pa.Array.from_buffers(
            pa.large_binary(), len(boundaries) - 1, buffers
        )
        return pre_tokens, np.searchsorted(boundaries, offsets)

    def symbols(self, pre_tokens: pa.Array) -> RaggedArray:
        """Map each character to its id, falling back to byte ids if it is out of vocabulary."""
        content, offsets = flatten_to_bytes(pre_tokens)
        code_points = np.frombuffer(
            content.tobytes().decode().encode("utf-32-le"), "<u4"
        )
        is_lead_byte = content & 0xC0 != 0x80
        char_ids = self._character_ids[code_points][np.cumsum(is_lead_byte) - 1]
        keep_mask = is_lead_byte | (char_ids < 0)
        ids = np.where(char_ids < 0, self._byte_ids[content], char_ids)
        return RaggedArray(ids[keep_mask], lengths_to_offsets(keep_mask)[offsets])

    def decode(self, id_lists: pa.ListArray) -> pa.Array:
        """Decode each list of ids to bytes. A null list decodes to empty bytes."""
        raw_ids = id_lists.flatten().fill_null(-1).to_numpy()
        ids = np.where((raw_ids >= 0) & (raw_ids < self.none), raw_ids, self._unknown)
        non_control = self._spoken[ids]
        ids = ids[non_control]
        offsets = lengths_to_offsets(non_control)[list_offsets(id_lists)]
        ids[offsets[:-1][np.diff(offsets) > 0]] += self.none
        return pc.binary_join(to_list_array(self._surfaces.take(ids), offsets), b"")


@lru_cache(maxsize=2)
def vocabulary_of(model: bytes) -> Vocabulary:
    """Return the vocabulary of a serialized model, cached per process."""
    return Vocabulary(model)


def _validate_model(proto: ModelProto) -> None:
    trainer = proto.trainer_spec
    normalizer = proto.normalizer_spec
    checks = {
        "is not a byte-pair model": trainer.model_type != TrainerSpec.BPE,
        "has no byte fallback": not trainer.byte_fallback,
        "puts spaces at the end of pieces": trainer.treat_whitespace_as_suffix,
        "normalizes text": normalizer.precompiled_charsmap
        or normalizer.remove_extra_whitespaces,
        "has user-defined or unused pieces": any(
            piece.type in (_PieceType.USER_DEFINED, _PieceType.UNUSED)
            for piece in proto.pieces
        ),
    }
    if errors := [reason for reason, failed in checks.items() if failed]:
        raise ValueError(f"this SentencePiece model {' and '.join(errors)}")
