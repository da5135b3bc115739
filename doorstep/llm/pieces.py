"""SentencePiece encoding and decoding. The library parses the model and normalizes text; `lattice` segments it."""

from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.types import StructType
from sentencepiece import SentencePieceProcessor
from sentencepiece.sentencepiece_model_pb2 import ModelProto, TrainerSpec

from doorstep.llm.arrays import Texts, list_array, list_parts
from doorstep.llm.batches import Batches, slice_batches
from doorstep.llm.frames import select_ids_and_texts
from doorstep.llm.lattice import Merges, Segmenter, Vocabulary
from doorstep.llm.words import WordCache

SPACE_MARK = "\N{LOWER ONE EIGHTH BLOCK}"
# In a unigram model, an unknown character gets the lowest piece score minus this penalty.
UNKNOWN_PENALTY = 10.0
ENCODED_SCHEMA = "ids array<int>, lossless boolean"

Piece = ModelProto.SentencePiece


@dataclass(frozen=True)
class PieceModel:
    """A unigram or BPE model whose size depends only on its model file. `SPACE_MARK` is stored as a plain space."""

    serialized: bytes
    vocabulary: Vocabulary
    surfaces: Texts
    adds_space: bool
    keeps_text: bool
    splits_at_spaces: bool

    def encode(self, batches: Batches) -> Iterator[pa.RecordBatch]:
        cache = WordCache(Segmenter(self.vocabulary).segment)
        for batch in slice_batches(batches):
            texts = Texts.of(
                pc.replace_substring(self._normalized(batch["text"]), SPACE_MARK, " ")
            )
            is_space = texts.data == ord(" ")
            ids = cache.tokenize(
                texts, is_space & ~np.roll(is_space, 1) & self.splits_at_spaces
            )
            lossless = pc.equal(self._decoded(ids), batch["text"])
            yield batch.drop_columns("text").append_column("ids", ids).append_column(
                "lossless", lossless
            )

    def decode(self, batches: Batches) -> Iterator[pa.RecordBatch]:
        for batch in slice_batches(batches, "ids"):
            yield pa.record_batch(
                {"doc_id": batch["doc_id"], "text": self._decoded(batch["ids"])}
            )

    def _normalized(self, texts: pa.Array) -> pa.Array:
        if not self.keeps_text:
            return pa.array(
                SentencePieceProcessor(model_proto=self.serialized).normalize(
                    texts.to_pylist()
                )
            )
        if not self.adds_space:
            return texts
        return pc.if_else(
            pc.equal(texts, ""), texts, pc.binary_replace_slice(texts, 0, 0, " ")
        )

    def _decoded(self, id_lists: pa.Array) -> pa.Array:
        ids, offsets = list_parts(id_lists)
        ids = np.where(
            (ids >= 0) & (ids < len(self.surfaces)), ids, self.vocabulary.unknown
        ).astype(np.int32)
        piece_bytes = list_array(
            self.surfaces.to_arrow().cast(pa.binary()).take(ids), offsets
        )
        dummy_prefix = b" " if self.adds_space else b""
        texts = pc.binary_join(piece_bytes, b"").to_pylist()
        return pa.array(
            [
                text.removeprefix(dummy_prefix).decode(errors="replace")
                for text in texts
            ],
            pa.string(),
        )


def load_model(path: str) -> PieceModel:
    """Load a SentencePiece model from a file on the driver. User-defined and unused pieces are not supported."""
    serialized = Path(path).read_bytes()
    proto = ModelProto.FromString(serialized)
    normal_pieces = (
        (piece_id, piece)
        for piece_id, piece in enumerate(proto.pieces)
        if piece.type == Piece.NORMAL
    )
    piece_to_id = {
        piece.piece.replace(SPACE_MARK, " "): piece_id
        for piece_id, piece in normal_pieces
    }
    normalizer = proto.normalizer_spec
    return PieceModel(
        serialized,
        _build_vocabulary(proto, piece_to_id),
        Texts.of(
            pa.array(
                [
                    _decode_piece(piece, proto.trainer_spec.unk_surface)
                    for piece in proto.pieces
                ]
            )
        ),
        adds_space=normalizer.add_dummy_prefix,
        keeps_text=not (
            normalizer.precompiled_charsmap or normalizer.remove_extra_whitespaces
        ),
        splits_at_spaces=" " in piece_to_id
        and not any(" " in piece.lstrip(" ") for piece in piece_to_id),
    )


def encode(
    docs: DataFrame, model: PieceModel, carried: Sequence[str] = ()
) -> DataFrame:
    """Tokenize each text without truncation, returning `doc_id`, token `ids` and a round-trip flag, `lossless`.

    Null and empty texts produce no ids. Encoding is lossy if normalization changes the text, the model cannot
    represent a character, or the text contains a literal `SPACE_MARK`. Tied merges are applied left to right.
    Rows are encoded independently, even with null or duplicate ids. The `carried` columns are passed through
    after `doc_id`; other columns are ignored. Empty input returns an empty DataFrame.
    """
    texts = select_ids_and_texts(docs, *carried)
    schema = StructType(
        [*texts.drop("text").schema, *StructType.fromDDL(ENCODED_SCHEMA)]
    )
    return texts.mapInArrow(model.encode, schema)


def decode(encoded: DataFrame, model: PieceModel) -> DataFrame:
    """Decode each row's token `ids`, returning `doc_id` and `text`.

    Null lists are treated as empty, and control ids decode to empty strings. Null or out-of-vocabulary ids
    decode as the unknown piece, and invalid UTF-8 is replaced with U+FFFD.
    """
    id_lists = encoded.selectExpr(
        "bigint(doc_id) AS doc_id", "CAST(ids AS array<int>) AS ids"
    )
    return id_lists.mapInArrow(model.decode, "doc_id long, text string")


def _build_vocabulary(proto: ModelProto, piece_to_id: dict[str, int]) -> Vocabulary:
    piece_types = [piece.type for piece in proto.pieces]
    trainer = proto.trainer_spec
    is_bpe = trainer.model_type == TrainerSpec.BPE
    if (
        not is_bpe
        and trainer.model_type != TrainerSpec.UNIGRAM
        or trainer.treat_whitespace_as_suffix
    ):
        raise ValueError(
            "only unigram and BPE models whose pieces begin with their space are supported"
        )
    if Piece.USER_DEFINED in piece_types or Piece.UNUSED in piece_types:
        raise ValueError("models with user-defined or unused pieces are not supported")
    scores = np.array([piece.score for piece in proto.pieces])
    unk_id = piece_types.index(Piece.UNKNOWN)
    scores[unk_id] = scores[list(piece_to_id.values())].min() - UNKNOWN_PENALTY
    merges = Merges.trace(piece_to_id, scores, unk_id) if is_bpe else None
    reachable = {
        piece: i
        for piece, i in piece_to_id.items()
        if not is_bpe or merges.is_reachable[i]
    }
    byte_pieces = sorted(
        (piece.piece, i)
        for i, piece in enumerate(proto.pieces)
        if piece.type == Piece.BYTE
    )
    byte_ids = np.array([i for _, i in byte_pieces]) if trainer.byte_fallback else None
    patterns = Texts.of(pa.array(list(reachable)))
    return Vocabulary(
        patterns, np.array(list(reachable.values())), scores, unk_id, byte_ids, merges
    )


def _decode_piece(piece: Piece, unk_surface: str) -> bytes:
    """Return the bytes a piece decodes to. Byte pieces have the form <0x0A>."""
    if piece.type == Piece.BYTE:
        return bytes.fromhex(piece.piece[3:-1])
    return (
        {Piece.CONTROL: "", Piece.UNKNOWN: unk_surface}
        .get(piece.type, piece.piece.replace(SPACE_MARK, " "))
        .encode()
    )
