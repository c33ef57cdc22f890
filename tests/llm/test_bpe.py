import hashlib
import os
import pickle
import subprocess
import sys
import unicodedata
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
import tiktoken
from hypothesis import given
from hypothesis import strategies as st

from backhaul.llm.bpe import (
    SPLIT_PATTERN,
    SerializableCodec,
    TreeCodec,
    decode_tokens,
    encode_texts,
    read_ranks,
)
from backhaul.llm.queries import RANK_FILE, token_round_trip
from tests.llm.brute_force import sha256
from tests.llm.samples import (
    create_data_dir,
    documents,
    make_edge_case_documents,
    generate_text,
    add_conflicting_columns,
)
from tests.support import collect_records

RANKS = read_ranks(os.path.join(os.environ["TOKENIZER_DIR"], RANK_FILE))
CODEC = TreeCodec(RANKS)
REFERENCE_ENCODING = tiktoken.Encoding(
    "test", pat_str=SPLIT_PATTERN, mergeable_ranks=RANKS, special_tokens={}
)

letter_strings = st.text("aeinrsté", max_size=60)


@given(letter_strings, letter_strings, letter_strings)
def test_join_is_associative_and_matches_encoding_concatenated_text(
    first, second, third
):
    a, b, c = (CODEC.merge(part.encode()) for part in (first, second, third))
    expected = tuple(REFERENCE_ENCODING.encode_ordinary(first + second + third))
    assert (
        CODEC.join(CODEC.join(a, b), c) == CODEC.join(a, CODEC.join(b, c)) == expected
    )
    assert CODEC.merge((first + second + third).encode()) == expected


@given(st.text(" \n\t\x1c\x85 'slt1²a日😀.-"))
def test_encoding_matches_tiktoken_and_round_trips(text):
    ids = CODEC.encode(text)
    assert ids.tolist() == REFERENCE_ENCODING.encode_ordinary(text)
    assert CODEC.decode(pa.array(ids)) == text.encode()


@pytest.mark.parametrize(
    "unit",
    [
        "a",
        "-",
        " ",
        "0",
        "ab",
        " \n",
        "日本",
        "x \t y",
        generate_text(1, 7).replace(" ", ""),
    ],
)
def test_long_repetitive_texts_match_tiktoken_across_chunk_boundaries(unit):
    text = "." + unit * (40_001 // len(unit))
    assert CODEC.encode(text).tolist() == REFERENCE_ENCODING.encode_ordinary(text)


def test_splitting_of_assigned_unicode_characters_matches_tiktoken():
    assigned = [
        char
        for char in map(chr, range(sys.maxunicode))
        if unicodedata.category(char) not in ("Cn", "Cs", "Co")
    ]
    text = "".join(f"{char}'s " for char in assigned[:14_000] + assigned[14_000::9])
    assert CODEC.encode(text).tolist() == REFERENCE_ENCODING.encode_ordinary(text)


def test_edge_case_documents_round_trip_on_spark(spark, tmp_path):
    result_df = token_round_trip(
        spark,
        create_data_dir(
            tmp_path, "documents", documents(spark, make_edge_case_documents())
        ),
    )
    expected_ids = [
        np.array(REFERENCE_ENCODING.encode_ordinary(text or ""), "<u4")
        for _, text, *_ in make_edge_case_documents()
    ]

    assert Counter(map(tuple, result_df.collect())) == Counter(
        (
            doc_id,
            len(token_ids),
            hashlib.sha256(token_ids).hexdigest(),
            sha256(text or ""),
        )
        for (doc_id, text, *_), token_ids in zip(
            make_edge_case_documents(), expected_ids
        )
    )


def test_preserves_extra_columns_and_overwrites_existing_output_columns(spark):
    docs = add_conflicting_columns(documents(spark, [(1, "Hello world")])).selectExpr(
        "*", "0 AS token_ids", "0 AS decoded"
    )
    (row,) = collect_records(decode_tokens(encode_texts(docs, RANKS), RANKS))

    assert list(row) == [*docs.columns, "ids_sha256", "decoded_sha256"]
    assert (row["token_ids"], row["decoded"]) == ([15496, 995], b"Hello world")
    assert (
        decode_tokens(spark.sql("SELECT CAST(NULL AS array<int>) AS token_ids"), RANKS)
        .first()
        .decoded
        == b""
    )
    assert encode_texts(docs.limit(0), RANKS).isEmpty()
    with pytest.raises(IndexError):
        CODEC.decode(pa.array([len(RANKS)]))


def test_broadcast_codec_works_without_package_installed():
    program = "import pickle, sys; sys.modules['backhaul'] = None; print(*pickle.load(sys.stdin.buffer).encode('Hi'))"
    output = subprocess.check_output(
        [sys.executable, "-c", program], input=pickle.dumps(SerializableCodec(RANKS))
    )
    assert list(map(int, output.split())) == REFERENCE_ENCODING.encode_ordinary("Hi")
