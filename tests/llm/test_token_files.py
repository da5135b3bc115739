import re
import struct
import zlib
from itertools import accumulate, product

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from tokenizers import Tokenizer

from doorstep.llm import queries
from doorstep.llm.token_files import (
    FileLayout,
    TextEncoder,
    read_shards,
    read_tokens,
    write_tokens,
)
from tests.comparing import collect_sorted_rows
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    get_physical_plan,
    generate_text,
    read_documents,
)

FRAGMENTS = [" ", "\n", "\t", " ", "a", "s", "'", "7", ".", "!", "é", "<|endoftext|>"]


@pytest.fixture(scope="module")
def encoder():
    return TextEncoder.load(queries.tokenizer_file(queries.BYTE_TOKENIZER), end_id=2)


def encode_with_reference_tokenizer(encoder: TextEncoder, texts) -> list[list[int]]:
    tokenizer = Tokenizer.from_str(encoder.definition)
    tokenizer.encode_special_tokens = encoder.specials_as_text
    return [
        [*tokenizer.encode(text or "", add_special_tokens=False).ids, encoder.end_id]
        for text in texts
    ]


@pytest.mark.parametrize(
    "name, specials_as_text, by_words",
    [
        (queries.BYTE_TOKENIZER, False, True),
        (queries.BYTE_TOKENIZER, True, True),
        ("word_bpe_49k.json", False, False),
    ],
)
def test_word_splitting_preserves_token_ids(name, specials_as_text, by_words):
    encoder = TextEncoder.load(queries.tokenizer_file(name), 2, specials_as_text)
    texts = ["".join(parts) for parts in product(FRAGMENTS, repeat=4)]
    (batch,) = encoder.encode(
        [pa.record_batch({"doc_id": range(len(texts)), "text": texts})]
    )
    assert batch["ids"].to_pylist() == encode_with_reference_tokenizer(encoder, texts)
    assert (encoder.token_bytes is not None) == by_words


def test_edge_case_rows_round_trip_in_doc_id_order_across_shards(
    spark, docs, encoder, tmp_path
):
    rows = [
        (None, "no id"),
        (-5, "twice"),
        (-5, "twice"),
        *enumerate([*EDGE_CASE_TEXTS, generate_text(1, 100_000)]),
    ]
    write_tokens(docs(rows[::-1]), encoder, str(tmp_path), shards=4)
    expected_ids = encode_with_reference_tokenizer(encoder, [text for _, text in rows])
    offsets = accumulate(map(len, expected_ids), initial=0)
    assert collect_sorted_rows(read_tokens(spark, str(tmp_path))) == [
        (doc_id, offset, len(token_ids), token_ids)
        for (doc_id, _), offset, token_ids in zip(rows, offsets, expected_ids)
    ]
    files = sorted((tmp_path / "tokens").glob("*.parquet"))
    assert [
        token_ids
        for file in files
        for token_ids in pq.read_table(file)["ids"].to_pylist()
    ] == expected_ids
    assert read_shards(spark, str(tmp_path)).count() == len(files) > 1


def test_empty_input_writes_empty_dataset_that_cannot_be_overwritten(
    spark, docs, encoder, tmp_path
):
    write_tokens(docs([]), encoder, str(tmp_path))
    assert read_tokens(spark, str(tmp_path)).isEmpty()
    with pytest.raises(Exception, match="already exists"):
        write_tokens(docs([]), encoder, str(tmp_path))


@pytest.mark.parametrize(
    "encoding, stored_as",
    [("dictionary", "RLE_DICTIONARY"), ("delta", "DELTA_BINARY_PACKED")],
)
def test_files_match_layout_and_support_pushdown_and_column_pruning(
    spark, docs, encoder, tmp_path, encoding, stored_as
):
    texts = [generate_text(seed, 200) for seed in range(300)]
    layout = FileLayout(encoding, row_group_bytes=50_000, page_documents=10)
    write_tokens(docs(enumerate(texts)), encoder, str(tmp_path), layout, shards=1)
    (file,) = (tmp_path / "tokens").glob("*.parquet")
    metadata = pq.read_metadata(file)
    doc_id_column = metadata.row_group(0).column(0)
    ids_column = metadata.row_group(0).column(3)
    assert metadata.num_row_groups > 1 and stored_as in ids_column.encodings
    assert doc_id_column.has_column_index and ids_column.has_offset_index

    filtered_df = read_tokens(spark, str(tmp_path)).filter("doc_id = 155")
    assert [filtered_df.first().ids] == encode_with_reference_tokenizer(
        encoder, [texts[155]]
    )
    plan = get_physical_plan(filtered_df.select("start", "n_tokens"))
    assert "EqualTo(doc_id,155)" in plan and not re.search("ReadSchema: .*ids", plan)


def test_token_file_digests_query_matches_reference_tokenizer(spark, sample, encoder):
    doc_ids, texts = zip(*read_documents(sample))
    expected_ids = encode_with_reference_tokenizer(encoder, texts)
    assert collect_sorted_rows(queries.token_file_digests(spark, sample)) == [
        (
            doc_id,
            offset,
            len(token_ids),
            zlib.crc32(struct.pack(f"<{len(token_ids)}I", *token_ids)),
        )
        for doc_id, offset, token_ids in zip(
            doc_ids, accumulate(map(len, expected_ids), initial=0), expected_ids
        )
    ]
