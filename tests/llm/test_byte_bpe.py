import base64
import struct
from hashlib import sha256
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
import tiktoken
from hypothesis import given, settings
from hypothesis import strategies as st

from swellhouse.llm import queries
from swellhouse.llm.byte_bpe import RANKS_FILE, SPLIT_PATTERN, ByteBpe, decode, encode
from swellhouse.llm.vocabulary import get_tokenizer_path
from tests.llm.corpora import (
    EDGE_CASE_ROWS,
    documents,
    sort_rows,
    random_text,
    with_conflicting_columns,
)

BYTE_RANKS = {bytes([byte]): byte for byte in range(256)}


@pytest.fixture(scope="module")
def tokenizer() -> ByteBpe:
    return ByteBpe.from_file(get_tokenizer_path(RANKS_FILE))


@pytest.fixture(scope="module")
def library() -> tiktoken.Encoding:
    lines = map(
        bytes.split, Path(get_tokenizer_path(RANKS_FILE)).read_bytes().splitlines()
    )
    ranks = {base64.b64decode(token): int(rank) for token, rank in lines}
    return tiktoken.Encoding(
        "plain", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={}
    )


def compute_digests(
    encoding: tiktoken.Encoding, doc_id: int | None, text: str | None
) -> tuple:
    token_ids = encoding.encode_ordinary(text or "")
    packed = struct.pack(f"<{len(token_ids)}I", *token_ids)
    return (
        doc_id,
        len(token_ids),
        sha256(packed).hexdigest(),
        sha256((text or "").encode()).hexdigest(),
    )


@settings(deadline=None, database=None, derandomize=True)
@given(st.lists(st.text() | st.text("ab= \n'"), min_size=1))
def test_encoding_matches_tiktoken_and_round_trips(tokenizer, library, texts):
    token_ids = tokenizer.encode(pa.array(texts))
    assert token_ids.to_pylist() == [library.encode_ordinary(text) for text in texts]
    assert tokenizer.decode(token_ids).to_pylist() == [text.encode() for text in texts]


def test_pre_token_boundaries_match_tiktoken_across_unicode(tokenizer, library):
    # The contraction becomes a separate pre-token only after a letter or a digit.
    blocks = (
        range(start, start + 256)
        for start in range(0, 0x40000, 256)
        if not 0xD800 <= start < 0xE000
    )
    texts = [
        "".join(f"{chr(code_point)}'s " for code_point in block) for block in blocks
    ]
    assert tokenizer.encode(pa.array(texts)).to_pylist() == [
        library.encode_ordinary(text) for text in texts
    ]


def test_long_pre_tokens_match_tiktoken(tokenizer, library):
    texts = ["a" * 4096, "=" * 1023, random_text(1, 1500).replace(" ", "")]
    assert tokenizer.encode(pa.array(texts)).to_pylist() == [
        library.encode_ordinary(text) for text in texts
    ]


def test_tied_ranks_merge_leftmost_first_and_exact_matches_skip_merging():
    tokenizer = ByteBpe(BYTE_RANKS | {b"aa": 256, b"xyz": 300})
    assert tokenizer.encode(pa.array(["aaa", "xyz", "xyzx"])).to_pylist() == [
        [256, 97],
        [300],
        [120, 121, 122, 120],
    ]


def test_edge_case_rows_match_tiktoken(spark, library):
    encoded_df = queries.tokenize_documents(
        with_conflicting_columns(documents(spark, EDGE_CASE_ROWS))
    ).drop("token_ids")
    assert sort_rows(encoded_df.collect()) == sort_rows(
        compute_digests(library, *row) for row in EDGE_CASE_ROWS
    )


def test_sample_documents_match_tiktoken(spark, data_dir, library):
    rows = pq.read_table(
        f"{data_dir}/documents.parquet", columns=["doc_id", "text"]
    ).to_pylist()
    expected = [compute_digests(library, **row) for row in rows]
    assert sort_rows(queries.bpe_round_trip(spark, data_dir).collect()) == sort_rows(
        expected
    )


def test_unknown_ids_decode_to_null(spark, tokenizer):
    ids_df = spark.createDataFrame(
        [([64],), ([],), (None,), ([64, None],), ([-1],), ([10**6],)], "ids ARRAY<INT>"
    )
    decoded = ids_df.coalesce(1).select(decode("ids", tokenizer)).collect()
    assert [row[0] for row in decoded] == [b"a", b"", None, None, None, None]


def test_invalid_utf8_becomes_replacement_character(spark, tokenizer):
    # Synthetic input with a deliberately invalid UTF-8 byte.
    invalid_df = spark.sql("SELECT string(X'61FF62') AS text")
    assert (
        invalid_df.select(decode(encode("text", tokenizer), tokenizer)).first()[0]
        == "a�b".encode()
    )


def test_empty_input(spark):
    assert queries.tokenize_documents(documents(spark, [])).collect() == []
