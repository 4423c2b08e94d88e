from __future__ import annotations

import os
import random
import zlib
from collections import Counter
from itertools import accumulate
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from racelake.llm import queries
from racelake.llm.addressable_codes import (
    DirectlyAddressableCodes,
    choose_chunk_widths,
    encode,
)
from racelake.llm.texts import ByteStringArray
from racelake.llm.token_files import TokenFiles, write_tokens
from racelake.llm.tokenizing import TextEncoder
from tests.llm.corpus import (
    collect_row_counts,
    make_docs_df,
    make_edge_case_docs,
    generate_text,
)

EDGE_CASE_FRAGMENTS = [
    *"aAJSsΣİé.,'1 \t\n\x0b\x1c\x85 \u030c\u030a🏁",
    "<|endoftext|>",
    "<|EndOfText|>",
    "'ll",
    "The",
]


def vocabulary(name="word_bpe_49k.json"):
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


@pytest.fixture(scope="module")
def tokenizer():
    return Tokenizer.from_file(vocabulary())


@pytest.fixture(scope="module")
def encoder(spark):
    return TextEncoder(spark, vocabulary(), uncased_words=True)


@settings(deadline=None)
@given(
    st.lists(st.integers(0, 7) | st.integers(0, 2**32 - 1), max_size=60),
    st.integers(1, 40),
    st.randoms(),
)
def test_codes_support_random_access_and_range_reads(values, repeats, rng):
    values = np.array(values * repeats, np.uint32)
    codes = DirectlyAddressableCodes(encode(values))
    indices = np.array(rng.sample(range(len(values)), min(len(values), 20)), np.int64)
    start, stop = sorted(rng.randint(0, len(values)) for _ in range(2))
    assert codes.run(0, len(codes)).tolist() == values.tolist()
    assert codes.run(start, stop).tolist() == values[start:stop].tolist()
    assert codes.take(indices).tolist() == values[indices].tolist()


def test_mostly_small_values_compress_using_multiple_levels():
    values = np.random.default_rng(0).zipf(1.5, 50_000).clip(max=60_000)
    assert len(choose_chunk_widths(values)) > 2
    assert len(encode(values)) < 0.75 * len(values)
    assert (
        DirectlyAddressableCodes(encode(values)).take(np.arange(len(values))).tolist()
        == values.tolist()
    )


@settings(deadline=None, max_examples=500)
@given(
    st.lists(
        st.lists(st.sampled_from(EDGE_CASE_FRAGMENTS)).map("".join) | st.text(),
        min_size=1,
        max_size=4,
    )
)
def test_word_cache_preserves_token_ids(encoder, tokenizer, texts):
    ids, offsets = encoder.encode(ByteStringArray.of(pa.array(texts)))
    actual = [token_ids.tolist() for token_ids in np.split(ids, offsets[1:-1])]
    assert actual == [
        tokenizer.encode(text, add_special_tokens=False).ids for text in texts
    ]


def test_word_cache_rejects_cased_tokenizer(spark):
    with pytest.raises(ValueError, match="independently"):
        TextEncoder(spark, vocabulary("byte_bpe_50k.json"), uncased_words=True)


@pytest.mark.parametrize("name", ["word_bpe_49k.json", "byte_bpe_50k.json"])
def test_round_trip_preserves_edge_cases_and_order(spark, tmp_path, name):
    rng = random.Random(4)
    tokenizer = Tokenizer.from_file(vocabulary(name))
    docs = [
        (i, generate_text(rng, rng.randint(1, 80))) for i in rng.sample(range(500), 120)
    ] + make_edge_case_docs()
    encoder = TextEncoder(
        spark, vocabulary(name), uncased_words=name.startswith("word")
    )
    token_files = write_tokens(
        make_docs_df(spark, docs), str(tmp_path / "a b"), encoder, 7, segment_bytes=2000
    )

    rows = token_files.documents().orderBy("start").collect()
    assert [row.doc_id for row in rows] == sorted(
        (i for i, _ in docs), key=lambda i: (i is None, i)
    )
    assert [row.start for row in rows] == [
        0,
        *accumulate(row.n_tokens for row in rows[:-1]),
    ]
    assert Counter(
        (row.doc_id, *np.frombuffer(row.ids, "<u4").tolist()) for row in rows
    ) == Counter(
        (i, *tokenizer.encode(text or "", add_special_tokens=False).ids, 7)
        for i, text in docs
    )

    stream = [
        (token, row.doc_id)
        for row in rows
        for token in np.frombuffer(row.ids, "<u4").tolist()
    ]
    valid_positions = {0, len(stream) - 1, *rng.sample(range(len(stream)), 300)}
    positions_df = spark.createDataFrame(
        [(p,) for p in [*valid_positions, 0, -1, len(stream), None]], "position LONG"
    )
    assert collect_row_counts(token_files.tokens_at(positions_df), "*") == Counter(
        (p, *stream[p]) for p in valid_positions
    )


def test_empty_corpus_writes_empty_dataset_that_cannot_be_overwritten(
    spark, tmp_path, encoder
):
    assert (
        write_tokens(make_docs_df(spark, []), str(tmp_path), encoder, 1)
        .documents()
        .collect()
        == []
    )
    with pytest.raises(FileExistsError):
        write_tokens(make_docs_df(spark, [(1, "a")]), str(tmp_path), encoder, 1)


def test_tokenized_documents_query_matches_tokenizer_and_ignores_partial_files(
    spark, sample_dir, tmp_path, tokenizer
):
    expected, start = Counter(), 0
    for row in (
        queries.table(spark, sample_dir, "documents").orderBy("doc_id").collect()
    ):
        ids = [*tokenizer.encode(row.text, add_special_tokens=False).ids, 1]
        expected[
            row.doc_id, start, len(ids), zlib.crc32(np.array(ids, "<u4").tobytes())
        ] += 1
        start += len(ids)
    assert (
        collect_row_counts(
            queries.tokenized_documents(spark, sample_dir, str(tmp_path)), "*"
        )
        == expected
    )

    # Simulate the partial file left by an executor that was lost mid-write.
    Path(tmp_path, "tokens", "0000000-lost.dac").write_bytes(b"TOKDAC01 cut")
    assert TokenFiles(spark, str(tmp_path)).documents().count() == len(expected)
