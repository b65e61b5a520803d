"""Test token encoding, decoding and counting against the `tokenizers` library and naive BPE."""

import hashlib
import json
import os
import random
import struct
from itertools import pairwise
from pathlib import Path

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    collect_by_id,
    documents,
    keeps_awkward_columns,
    make_docs,
    generate_text,
    with_conflicting_columns,
    write_corpus,
)
from tests.support import assert_rows
from tillroll.llm import queries
from tillroll.llm.tokens import backtracking, counting, transducer
from tillroll.llm.tokens.backtracking import BacktrackingEncoder
from tillroll.llm.tokens.coding import TokenCodec, decode_ids, encode_texts
from tillroll.llm.tokens.counting import TokenCounter, compose_prefix_maps, count_tokens
from tillroll.llm.tokens.splitting import WORD_PATTERN, PreTokenizer
from tillroll.llm.tokens.vocabulary import Vocabulary, load_vocabulary, parse_vocabulary

TEXTS = [
    *(text or "" for text in EDGE_CASE_TEXTS),
    generate_text(1, 6000, "de"),
    "".join(generate_text(2, 600).split()).replace(".", ""),
    "!" * 3001 + "-" * 700 + "😂" * 301 + " " * 90 + "\n\n  x",
]


def tokenizer_file(name: str) -> Path:
    return Path(os.environ["TOKENIZER_DIR"], f"{name}.json")


@pytest.fixture(scope="module", params=["word_bpe_49k", "byte_bpe_50k"])
def file(request) -> Path:
    return tokenizer_file(request.param)


@pytest.fixture(scope="module")
def vocabulary(file) -> Vocabulary:
    return parse_vocabulary(file.read_text("utf-8"))


@pytest.fixture(scope="module")
def library(file) -> Tokenizer:
    return Tokenizer.from_file(str(file))


@pytest.fixture(scope="module")
def assert_like_library(vocabulary, library):
    codec = TokenCodec(vocabulary)
    counter = TokenCounter(vocabulary, chunk_bytes=16)

    def compare(texts: list[str]) -> None:
        expected = [
            library.encode(text, add_special_tokens=False).ids for text in texts
        ]
        ids, offsets = codec.encode(texts)
        assert [ids[start:end].tolist() for start, end in pairwise(offsets)] == expected
        decoded = library.decode_batch(expected, skip_special_tokens=False)
        assert codec.decode(ids, offsets) == decoded
        assert counter.count(texts).tolist() == list(map(len, expected))

    return compare


def test_edge_case_and_long_texts_match_library(assert_like_library):
    assert_like_library(TEXTS)


def test_latin_and_sampled_unicode_characters_match_library(assert_like_library):
    code_points = [*range(0x400), *range(0x1FF0, 0x2080), *range(0xE000, 0x20000, 97)]
    assert_like_library([f"a{c}b {c}{c}1 '{c} {c} ." for c in map(chr, code_points)])


@settings(max_examples=150, deadline=None, database=None, derandomize=True)
@given(st.lists(st.text() | st.text("aAbes' \n.1é"), min_size=1, max_size=4))
def test_arbitrary_text_matches_library(assert_like_library, texts):
    assert_like_library(texts)


@pytest.mark.parametrize("seed", range(20))
def test_random_merge_tables_match_naive_bpe(seed):
    def encode_naive_bpe(word: str) -> list[int]:
        ids = [tokens[letter.encode()] for letter in word]
        for left, right, merged in merges:
            for i in range(len(ids)):
                if ids[i : i + 2] == [left, right]:
                    ids[i : i + 2] = [merged]
        return ids

    rng = random.Random(seed)
    tokens, merges = {b"a": 0, b"b": 1}, []
    while len(tokens) < 25:
        left, right = rng.choices(list(tokens), k=2)
        if left + right not in tokens and len(left + right) < 8:
            merges.append((tokens[left], tokens[right], len(tokens)))
            tokens[left + right] = len(tokens)
    vocab = Vocabulary(
        tokens, merges, {}, b"", list(tokens), b"", PreTokenizer([], WORD_PATTERN, [])
    )
    words = ["".join(rng.choices("ab", k=rng.randint(1, 60))) for _ in range(60)]
    expected = list(map(encode_naive_bpe, words))
    encoder = BacktrackingEncoder(vocab)
    assert [encoder.encode(word.encode()) for word in words] == expected
    assert TokenCounter(vocab, chunk_bytes=5).count(words).tolist() == list(
        map(len, expected)
    )


@pytest.mark.parametrize("chunk_bytes", [1, 7, 10_000])
def test_counts_are_independent_of_chunk_and_table_sizes(
    vocabulary, library, monkeypatch, chunk_bytes
):
    monkeypatch.setattr(counting, "_FIRST_LOOKBACK", 1)
    monkeypatch.setattr(counting, "_CHUNKS_AT_ONCE", 500)
    monkeypatch.setattr(transducer, "_MAX_STATES", 50)
    monkeypatch.setattr(transducer, "_SLOT_BITS", 6)
    monkeypatch.setattr(backtracking, "_MEMO_ENTRIES", 20)
    texts = [text[:300] for text in TEXTS]
    expected = [len(library.encode(text, add_special_tokens=False)) for text in texts]
    assert TokenCounter(vocabulary, chunk_bytes).count(texts).tolist() == expected


def test_prefix_scan_matches_sequential_composition():
    rng = np.random.default_rng(0)
    positions = np.concatenate([np.arange(length) for length in (1, 13, 2, 8)])
    exit_states, emitted = rng.integers(4, size=(2, len(positions), 4))
    expected = []
    for chunk, position in enumerate(positions):
        state, total = (0, 0) if position == 0 else expected[-1]
        expected.append((exit_states[chunk, state], total + emitted[chunk, state]))
    compose_prefix_maps(exit_states, emitted, positions)
    assert list(zip(exit_states[:, 0], emitted[:, 0], strict=True)) == expected


@pytest.mark.parametrize(
    "change",
    [
        {"normalizer": {"type": "Strip", "strip_left": True, "strip_right": True}},
        {"pre_tokenizer": {"type": "Whitespace"}},
        {"decoder": {"type": "WordPiece"}},
    ],
)
def test_rejects_unsupported_tokenizer_config(change):
    spec = json.loads(tokenizer_file("word_bpe_49k").read_text("utf-8"))
    with pytest.raises(ValueError):
        parse_vocabulary(json.dumps(spec | change))


@pytest.mark.parametrize("packed", [False, True])
def test_lossless_vocabulary_round_trips_all_texts(spark, packed):
    lossless_vocab = load_vocabulary(spark, tokenizer_file("byte_bpe_50k").as_uri())
    docs = with_conflicting_columns(
        documents(spark, make_docs(EDGE_CASE_TEXTS) * 2), "token_ids", "decoded"
    )
    rows = decode_ids(
        encode_texts(docs, lossless_vocab, packed=packed), lossless_vocab
    ).collect()
    assert [row.decoded for row in rows] == [text or "" for text in EDGE_CASE_TEXTS] * 2
    assert all(map(keeps_awkward_columns, rows))


def test_null_and_unknown_ids_are_skipped(spark, vocabulary, library):
    ids_df = spark.sql(
        "VALUES (0, array(-1, 320, null, 999999, 127)), (1, null), (2, array()) AS t(id, token_ids)"
    )
    expected = [(0, library.decode([320, 127])), (1, ""), (2, "")]
    assert_rows(decode_ids(ids_df.coalesce(1), vocabulary).drop("token_ids"), expected)


def test_count_tokens_preserves_other_columns_and_duplicate_rows(spark):
    docs = with_conflicting_columns(
        documents(spark, make_docs(["Two words"]) * 2), "n_tokens"
    )
    rows = count_tokens(docs, queries.load_word_vocabulary(spark)).collect()
    assert [row.n_tokens for row in rows] == [2, 2] and all(
        map(keeps_awkward_columns, rows)
    )


def test_token_queries_match_library_on_full_texts(spark, tmp_path):
    texts = [*EDGE_CASE_TEXTS, "a " * 2048, "a " * 2049, generate_text(3, 2000) * 200]
    data_dir = write_corpus(tmp_path, documents=make_docs(texts))
    encoded = collect_by_id(queries.bpe_round_trip(spark, data_dir))
    counts = collect_by_id(queries.token_counts(spark, data_dir))
    tokenizer = Tokenizer.from_file(str(tokenizer_file("word_bpe_49k")))
    for doc_id, text in enumerate(text or "" for text in texts):
        ids = tokenizer.encode(text, add_special_tokens=False).ids
        contents = (
            struct.pack(f"<{len(ids)}I", *ids),
            tokenizer.decode(ids, False).encode(),
        )
        digests = [hashlib.sha256(content).hexdigest() for content in contents]
        assert encoded[doc_id] == (doc_id, len(ids), *digests)
        assert counts[doc_id] == (doc_id, len(text.encode()), len(ids), len(ids) > 2048)
