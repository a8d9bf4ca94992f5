from __future__ import annotations

import hashlib
import json
import os
from pathlib import Path

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from tests.llm.corpus import documents, make_edge_case_texts, read_sample_rows
from tests.support import assert_same_rows, collect_sorted_rows
from tillhouse.llm import queries
from tillhouse.llm.bpe import BpeCodec, decode, encode
from tillhouse.llm.bpe_trie import MergeRules, TrieEncoder

BYTE_LEVEL_FILE = "byte_bpe_50k.json"
EDGE_CASE_FRAGMENTS = [
    " ",
    "  ",
    "\n",
    "\u00a0",
    "\u2003",
    "\x1c",
    "'s",
    "'LL",
    "</w>",
    "<|endoftext|>",
    "aaa",
    "Σ",
]


def tokenizer_path(name):
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


@pytest.fixture(scope="module", params=[queries.TOKENIZER_FILE, BYTE_LEVEL_FILE])
def codec_and_library(request):
    return BpeCodec(tokenizer_path(request.param)), Tokenizer.from_file(
        tokenizer_path(request.param)
    )


@settings(deadline=None, max_examples=300)
@given(
    st.lists(
        st.lists(st.text(max_size=8) | st.sampled_from(EDGE_CASE_FRAGMENTS)).map(
            "".join
        ),
        min_size=1,
    )
)
def test_encode_and_decode_match_reference_tokenizer(codec_and_library, texts):
    codec, tokenizer = codec_and_library
    expected = [tokenizer.encode(text, add_special_tokens=False).ids for text in texts]
    ids = codec.encode(pa.array(texts))
    assert ids.to_pylist() == expected
    decoded = [
        tokenizer.decode(token_ids, skip_special_tokens=False).encode()
        for token_ids in expected
    ]
    assert codec.decode(ids).to_pylist() == decoded


@given(st.randoms(), st.sets(st.text("ab", min_size=1, max_size=14)))
def test_trie_encoder_matches_merging_by_rank(rng, words):
    tokens, merges = ["a", "b"], []
    for _ in range(15):
        pair = rng.choice(tokens), rng.choice(tokens)
        if "".join(pair) not in tokens:
            tokens.append("".join(pair))
            merges.append(pair)

    def encode_by_rank(parts):
        while pairs := [
            (merges.index(p), pos)
            for pos, p in enumerate(zip(parts, parts[1:]))
            if p in merges
        ]:
            pos = min(pairs)[1]
            parts[pos : pos + 2] = [parts[pos] + parts[pos + 1]]
        return [tokens.index(part) for part in parts]

    encoder = TrieEncoder(
        MergeRules(
            {token: token_id for token_id, token in enumerate(tokens)}, merges, ""
        )
    )
    assert dict(encoder.encode(words)) == {
        word: encode_by_rank(list(word)) for word in words
    }


def test_query_digests_match_reference_tokenizer(spark, medium_data):
    tokenizer = Tokenizer.from_file(tokenizer_path(queries.TOKENIZER_FILE))
    expected = []
    for doc_id, text in read_sample_rows(medium_data, "documents", "doc_id", "text"):
        ids = tokenizer.encode(text, add_special_tokens=False).ids
        outputs = " ".join(map(str, ids)), tokenizer.decode(
            ids, skip_special_tokens=False
        )
        expected.append(
            (
                doc_id,
                len(ids),
                *(hashlib.sha256(output.encode()).hexdigest() for output in outputs),
            )
        )
    assert_same_rows(queries.bpe_round_trip(spark, medium_data).collect(), expected)


def test_byte_level_round_trip_handles_edge_cases(spark):
    codec = BpeCodec(tokenizer_path(BYTE_LEVEL_FILE))
    decoded = decode(
        encode(documents(spark, make_edge_case_texts()), codec), codec
    ).select("doc_id", "decoded")
    assert_same_rows(
        decoded.collect(),
        [(doc_id, text or "") for doc_id, text in make_edge_case_texts()],
    )
    assert encode(documents(spark, []), codec).collect() == []

    invalid_ids = spark.createDataFrame(
        [(None,), ([64, None, -1, 10**6, 65],), ([127],)], "token_ids array<int>"
    )
    assert collect_sorted_rows(decode(invalid_ids, codec), "decoded") == [
        ("",),
        ("ab",),
        ("\ufffd",),
    ]


def test_rejects_tokenizer_that_does_not_split_on_whitespace(tmp_path):
    config = json.loads(Path(tokenizer_path(BYTE_LEVEL_FILE)).read_text())
    config["pre_tokenizer"]["use_regex"] = False
    (tmp_path / "tokenizer.json").write_text(json.dumps(config))
    with pytest.raises(ValueError, match="white space"):
        BpeCodec(str(tmp_path / "tokenizer.json"))
