"""Load the parts of a SentencePiece model file needed for lattice segmentation.

This package uses a space in place of SentencePiece's ``▁``, which keeps most words plain ASCII.
"""

from __future__ import annotations

import os
from dataclasses import dataclass
from itertools import pairwise
from pathlib import Path

import numpy as np
from sentencepiece import SentencePieceProcessor

DEFAULT_MODEL_FILE = "piece_bpe_32k.model"
SPACE_MARK = "▁"

# A lattice path is a sequence of codes. Each is a piece id plus this offset, or a raw byte if no piece matches.
BYTE_CODES = 256


@dataclass(frozen=True)
class PieceModel:
    """A unigram or BPE model. User-defined symbols are treated as ordinary pieces."""

    proto: bytes
    is_bpe: bool
    pieces: list[tuple[str, int, float]]
    surfaces: list[bytes]
    byte_ids: list[int]
    unknown_id: int
    adds_space: bool

    @classmethod
    def load(cls, path: str | None = None) -> PieceModel:
        """Load a model file, defaulting to ``DEFAULT_MODEL_FILE`` in ``$TOKENIZER_DIR``."""
        return cls.parse(
            Path(
                path or os.path.join(os.environ["TOKENIZER_DIR"], DEFAULT_MODEL_FILE)
            ).read_bytes()
        )

    @classmethod
    def parse(cls, proto: bytes) -> PieceModel:
        """Parse a serialized model into each piece's text, id and score, and the decoded bytes for each id."""
        processor = SentencePieceProcessor(model_proto=proto)
        pieces = []
        surfaces = []
        byte_ids = [processor.unk_id()] * BYTE_CODES
        for piece_id in range(processor.get_piece_size()):
            text = processor.id_to_piece(piece_id).replace(SPACE_MARK, " ")
            if processor.is_byte(piece_id):
                surfaces.append(bytes([int(text.strip("<>"), 16)]))
                byte_ids[surfaces[-1][0]] = piece_id
            elif processor.is_control(piece_id) or processor.is_unknown(piece_id):
                surfaces.append(processor.decode([piece_id]).encode())
            else:
                surfaces.append(text.encode())
                if not processor.is_unused(piece_id):
                    pieces.append((text, piece_id, processor.get_score(piece_id)))
        # BPE scores are integer merge ranks, whereas unigram scores are log probabilities.
        is_bpe = all(score.is_integer() for _, _, score in pieces)
        adds_space = processor.normalize("a").startswith(SPACE_MARK)
        return cls(
            proto, is_bpe, pieces, surfaces, byte_ids, processor.unk_id(), adds_space
        )

    @property
    def code_type(self) -> np.dtype:
        """The smallest big-endian unsigned integer dtype that fits every code."""
        return np.dtype(">u2" if BYTE_CODES + len(self.surfaces) <= 1 << 16 else ">u4")

    def ids_of_codes(self) -> np.ndarray:
        """Return the code-to-id lookup table. Without byte fallback, every byte maps to the unknown id."""
        return np.array([*self.byte_ids, *range(len(self.surfaces))], np.int32)

    def word_breaks(self) -> np.ndarray:
        """Return a mask of the byte pairs that straddle a character boundary and are not adjacent in any piece.

        No piece can span such a boundary, so the segments between them (words) can be encoded independently.
        """
        breaks = np.ones((256, 256), bool)
        breaks[:, 0x80:0xC0] = False
        for pair in {
            pair for text, _, _ in self.pieces for pair in pairwise(text.encode())
        }:
            breaks[pair] = False
        return breaks
