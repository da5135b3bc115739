import random

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from sentencepiece import SentencePieceProcessor
from sentencepiece.sentencepiece_model_pb2 import ModelProto

from doorstep.llm import pieces, queries, words
from tests.comparing import sort_rows, collect_sorted_rows
from tests.llm.corpus import EDGE_CASE_TEXTS, generate_text, read_documents

FRAGMENTS = [
    " ",
    "  ",
    " " * 17,
    "\n",
    "a",
    "aaaa",
    "the",
    "ing",
    "tion",
    "-",
    "====",
    "é",
    "пре",
    "😀",
    "𒀀",
    "<s>",
    "▁",
]


@pytest.fixture(scope="module")
def model():
    return pieces.load_model(queries.tokenizer_file(queries.PIECE_MODEL))


@pytest.fixture(scope="module")
def library(model):
    return SentencePieceProcessor(model_proto=model.serialized)


def encode_batches(model: pieces.PieceModel, *batches: list[str]) -> list[list[int]]:
    record_batches = [
        pa.record_batch({"doc_id": range(len(texts)), "text": texts})
        for texts in batches
    ]
    return [
        ids
        for batch in model.encode(record_batches)
        for ids in batch["ids"].to_pylist()
    ]


@settings(deadline=None, database=None, max_examples=60)
@given(
    st.lists(
        st.text() | st.lists(st.sampled_from(FRAGMENTS), max_size=30).map("".join),
        min_size=1,
        max_size=20,
    )
)
def test_merge_based_encoding_matches_sentencepiece(model, library, texts):
    assert encode_batches(model, texts) == library.encode(texts)


@pytest.mark.parametrize("model_type", ["UNIGRAM", "BPE"])
@pytest.mark.parametrize("seed", range(4))
def test_encoding_with_random_vocabulary_matches_sentencepiece(
    tmp_path, model_type, seed
):
    """Use random pieces, which may cross word boundaries and whose merge order may differ from their score order."""
    rng = random.Random(seed)
    proto = ModelProto(trainer_spec={"model_type": model_type}, normalizer_spec={})
    proto.pieces.add(piece="<unk>", type="UNKNOWN")
    multi_char_pieces = [
        "".join(rng.choices("aabbc▁", k=rng.randint(2, 5))) for _ in range(150)
    ]
    for piece in dict.fromkeys([*"abc▁", *multi_char_pieces]):
        proto.pieces.add(piece=piece, score=-rng.randrange(1, 640) / 64)
    (tmp_path / "made_up.model").write_bytes(proto.SerializeToString())
    model = pieces.load_model(str(tmp_path / "made_up.model"))
    texts = [
        "".join(rng.choices("aaaabbbbcc  é", k=rng.randrange(60))) for _ in range(300)
    ]
    assert encode_batches(model, texts) == SentencePieceProcessor(
        model_proto=model.serialized
    ).encode(texts)


def test_word_cache_reset_preserves_token_ids(model, library, monkeypatch):
    monkeypatch.setattr(words, "MAX_CACHE_BYTES", 3000)
    texts = [generate_text(seed, 60) for seed in range(6)]
    assert encode_batches(model, *[[text] for text in texts]) == library.encode(texts)


def test_encodes_and_decodes_edge_case_rows(docs, model, library):
    rows = [
        *enumerate([*EDGE_CASE_TEXTS, generate_text(1, 200_000), "a▁b"]),
        (None, " lead"),
        (3, "one"),
    ]
    encoded_df = pieces.encode(docs(rows), model)
    assert collect_sorted_rows(encoded_df) == sort_rows(
        (doc_id, library.encode(text or ""), text != "a▁b") for doc_id, text in rows
    )
    assert collect_sorted_rows(pieces.decode(encoded_df, model)) == sort_rows(
        (doc_id, (text or "").replace("▁", " ")) for doc_id, text in rows
    )
    assert pieces.decode(pieces.encode(docs([]), model), model).isEmpty()


def test_decodes_null_special_and_invalid_token_ids(frame, model, library):
    invalid_utf8_id = library.piece_to_id("<0xFF>")
    id_lists = [
        None,
        [1, *library.encode("hi"), 2],
        [invalid_utf8_id],
        [None],
        [-1],
        [10**6],
    ]
    decoded_df = pieces.decode(
        frame("doc_id long, ids array<int>", *enumerate(id_lists)), model
    )
    assert [text for _, text in collect_sorted_rows(decoded_df)] == [
        "",
        "hi",
        "�",
        "⁇ ",
        "⁇ ",
        "⁇ ",
    ]


def test_piece_encoding_query_matches_sentencepiece(spark, sample, library):
    expected = [
        (doc_id, ids := library.encode(text), True, len(ids))
        for doc_id, text in read_documents(sample)
    ]
    assert collect_sorted_rows(queries.piece_encoding(spark, sample)) == expected
