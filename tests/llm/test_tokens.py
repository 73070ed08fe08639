from __future__ import annotations

import json
import os
import random
from itertools import pairwise
from pathlib import Path

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from heatsieve.llm.backtracking import BacktrackingEncoder
from heatsieve.llm.tokens import (
    OffsetTable,
    TextEncoder,
    decode_tokens,
    encode_and_decode,
    encode_texts,
)
from heatsieve.llm.vocabulary import Vocabulary
from tests.llm.corpora import (
    add_conflicting_columns,
    make_documents,
    preserves_conflicting_columns,
)
from tests.support.builders import make_dataframe
from tests.support.compare import collect_rows, collect_tuples

TEXT_FRAGMENTS = [
    *[" ", "  ", "\n", "\t", "\x00", "\x1c", "\x85", "\u00a0", "\u200b", "\u3000"],
    *[
        "the",
        "The",
        "ing",
        "aaa",
        "'s",
        "'LL",
        "12",
        "²",
        "!!",
        "</w>",
        "<|endoftext|>",
        "<|",
    ],
    *[
        "ΟΔΟΣ",
        "İ",
        "ß",
        "e\u0301",
        "\u0323",
        "日本",
        "\u1100\u1161",
        "😀",
        "\ua7ce",
        "\u0898",
    ],
]


def get_tokenizer_path(name: str) -> Path:
    return Path(os.environ["TOKENIZER_DIR"]) / f"{name}.json"


@pytest.fixture(scope="module", params=["word_bpe_49k", "byte_bpe_50k"])
def agrees_with_library(request):
    vocabulary = Vocabulary(get_tokenizer_path(request.param))
    encoder = TextEncoder(vocabulary)
    offset_table = OffsetTable(vocabulary)
    reference_tokenizer = Tokenizer.from_file(str(get_tokenizer_path(request.param)))

    def assert_matches_reference(text: str) -> None:
        ids = encoder.encode_all([text.encode()])
        expected = reference_tokenizer.encode(text, add_special_tokens=False).ids
        assert ids.to_pylist() == [expected]
        [decoded] = offset_table.decode_all(ids).to_pylist()
        assert decoded.decode() == reference_tokenizer.decode(
            expected, skip_special_tokens=False
        )

    return assert_matches_reference


@pytest.mark.parametrize("seed", range(30))
def test_backtracking_encoder_matches_standard_bpe(seed):
    """Random merges over a two-letter alphabet force backtracking and produce unreachable tokens."""
    rng = random.Random(seed)
    token_strings = ["a", "b"]
    merges = {}
    while len(token_strings) < 25:
        left, right = (min(rng.choices(range(len(token_strings)), k=2)) for _ in "lr")
        if token_strings[left] + token_strings[right] not in token_strings:
            merges[left, right] = len(token_strings)
            token_strings.append(token_strings[left] + token_strings[right])
    encoder = BacktrackingEncoder({"a": 0, "b": 1}, merges)
    for length in range(1, 60):
        text = "".join(rng.choices("ab", k=length))
        tokens = list(map(token_strings.index, text))
        while candidate_merges := [
            (merges[p], index)
            for index, p in enumerate(pairwise(tokens))
            if p in merges
        ]:
            token, index = min(candidate_merges)
            tokens[index : index + 2] = [token]
        assert encoder.encode(text) == tokens


@settings(max_examples=400, deadline=None, database=None)
@given(
    text=st.lists(
        st.sampled_from(TEXT_FRAGMENTS) | st.text(max_size=4), max_size=20
    ).map("".join)
)
def test_matches_reference_tokenizer_on_arbitrary_text(agrees_with_library, text):
    agrees_with_library(text)


def test_matches_reference_tokenizer_across_unicode_ranges(agrees_with_library):
    code_points = [
        *range(0x3400),
        *range(0xA000, 0xD800, 7),
        *range(0xF900, 0x20000, 11),
    ]
    agrees_with_library(" ".join(f"A{chr(code_point)}b" for code_point in code_points))


def test_edge_case_rows_round_trip_exactly(spark):
    texts = [
        None,
        "",
        " ",
        "".join(TEXT_FRAGMENTS),
        "ab" * 100_000,
        "a word " * 100_000,
        "twice",
        "twice",
    ]
    vocabulary = Vocabulary(get_tokenizer_path("byte_bpe_50k"))
    docs = add_conflicting_columns(
        make_documents(spark, [(None, text) for text in texts]), "token_ids", "decoded"
    )
    rows = collect_rows(decode_tokens(encode_texts(docs, vocabulary), vocabulary))
    assert [row["decoded"] for row in rows] == [row["text"] or "" for row in rows]
    assert len(rows) == len(texts) and preserves_conflicting_columns(rows)
    assert collect_rows(encode_and_decode(docs, vocabulary)) == rows


def test_decoding_skips_unknown_ids_and_replaces_invalid_utf8(spark):
    vocabulary = Vocabulary(get_tokenizer_path("byte_bpe_50k"))
    a_id = vocabulary.alphabet["a"]
    lead_byte_id = vocabulary.alphabet["\xe2"]
    token_sequences = [
        [-1, a_id, None, 10**9, a_id],
        None,
        [],
        [10**9],
        [lead_byte_id, a_id],
    ]
    tokens_df = make_dataframe(
        spark, enumerate(token_sequences), "n int, token_ids array<int>"
    )
    decoded_df = decode_tokens(tokens_df, vocabulary)
    assert [text for _, text in collect_tuples(decoded_df, "n", "decoded")] == [
        "aa",
        "",
        "",
        "",
        "\ufffda",
    ]


def test_rejects_tokenizer_file_with_unsupported_normalizer(tmp_path):
    config = json.loads(get_tokenizer_path("word_bpe_49k").read_text(encoding="utf-8"))
    (tmp_path / "other.json").write_text(
        json.dumps(config | {"normalizer": {"type": "NFKC"}})
    )
    with pytest.raises(ValueError, match="normalizer NFKC"):
        Vocabulary(tmp_path / "other.json")
