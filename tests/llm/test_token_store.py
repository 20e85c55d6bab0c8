"""Test that bit-packed token files round-trip exactly and match the tokenizers library's IDs."""

import zlib
from itertools import accumulate
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from repostnet.llm import queries, token_shards
from repostnet.llm.byte_pairs import TextEncoder
from repostnet.llm.corpus import tokenizer_file
from repostnet.llm.token_store import read_token_store, write_token_store
from tests import brute_force
from tests.llm.samples import (
    EDGE_CASE_TEXTS,
    make_documents_df,
    generate_text,
    with_conflicting_columns,
)
from tests.support import collect_sorted_rows

FRAGMENTS = [*"ab é.,'s1\n\t 　\x85\x1c风Я", "  ", "\n\n", "<|endoftext|>", " the"]


@pytest.fixture(scope="module")
def vocabulary():
    return tokenizer_file(queries.BYTE_PAIR_VOCABULARY)


@pytest.fixture(scope="module")
def library(vocabulary):
    tokenizer = Tokenizer.from_file(vocabulary)
    return lambda text: tokenizer.encode(text or "", add_special_tokens=False).ids


@pytest.fixture(scope="module")
def encoder(vocabulary):
    return TextEncoder(Path(vocabulary).read_text(encoding="utf-8"))


@pytest.mark.parametrize("bits", range(1, 33))
def test_ids_are_packed_least_significant_bit_first(bits):
    token_ids = np.random.default_rng(bits).integers(1 << bits, size=21)
    packed = token_shards.pack_ids(token_ids, bits).tobytes()
    assert len(packed) == 3 * bits
    assert int.from_bytes(packed, "little") == sum(
        int(token_id) << bits * i for i, token_id in enumerate(token_ids)
    )
    assert token_shards.unpack_ids(packed, bits)[:21].tolist() == token_ids.tolist()
    assert [token_shards.bits_needed(2**bits + delta) for delta in (0, 1)] == [
        bits,
        bits + 1,
    ]


def test_pack_ids_rejects_id_exceeding_bit_width():
    with pytest.raises(ValueError, match="does not fit"):
        token_shards.pack_ids(np.array([8]), 3)


def test_shard_reader_supports_range_reads_and_detects_corruption():
    token_ids = np.random.default_rng(0).integers(32_000, size=150_001)
    sink = pa.BufferOutputStream()
    token_shards.write_shard(
        sink, pa.array([None, 7]), np.array([1, 150_000]), token_ids, 15
    )
    data = bytearray(sink.getvalue())
    assert len(data) < 150_001 * 15 / 8 + 1000
    reader = token_shards.ShardReader(pa.BufferReader(data))
    assert reader.doc_ids.to_pylist() == [None, 7]
    assert reader.document(1).tolist() == token_ids[1:].tolist()
    for start, end in [(0, 0), (4095, 4097), (4096, 8192), (77_777, 150_001)]:
        assert reader.read(start, end).tolist() == token_ids[start:end].tolist()

    data[-50] ^= 1
    assert reader.read(0, 9).tolist() == token_ids[:9].tolist()
    with pytest.raises(ValueError, match="damaged"):
        reader.read(150_000, 150_001)


@settings(deadline=None, max_examples=500, database=None)
@given(
    texts=st.lists(
        st.lists(st.sampled_from(FRAGMENTS), max_size=9).map("".join), max_size=4
    )
)
def test_chunked_encoding_matches_full_text_encoding(encoder, library, texts):
    assert encoder(pa.array(texts, pa.string())).to_pylist() == list(
        map(library, texts)
    )


def test_other_tokenizer_types_fall_back_to_full_text_encoding():
    path = tokenizer_file("word_bpe_49k.json")
    expected = Tokenizer.from_file(path).encode_batch(
        EDGE_CASE_TEXTS[1:], add_special_tokens=False
    )
    actual = TextEncoder(Path(path).read_text(encoding="utf-8"))(
        pa.array(EDGE_CASE_TEXTS[1:])
    )
    assert actual.to_pylist() == [encoding.ids for encoding in expected]


def test_store_round_trips_all_rows_in_doc_id_order(
    spark, vocabulary, library, tmp_path, many_tasks
):
    texts = [*EDGE_CASE_TEXTS, *[generate_text(1, 30_000)] * 2]
    doc_ids = [None, -5, *range(len(EDGE_CASE_TEXTS) - 2), 2**62, 2**62]
    documents_df = make_documents_df(spark, texts[::-1], doc_ids[::-1])
    store_dir = str(tmp_path / "a 100% store")
    manifest_df = write_token_store(
        with_conflicting_columns(documents_df), vocabulary, store_dir, 2, shard_ids=64
    )
    assert manifest_df.count() > 3

    # Simulate an orphaned shard file left by a failed write attempt.
    (Path(store_dir) / "shards/000000-0000-lost.tokens").write_bytes(b"partial")
    encoded = [[*library(text), 2] for text in texts]
    offsets = accumulate(map(len, encoded), initial=0)
    assert collect_sorted_rows(read_token_store(spark, store_dir)) == list(
        zip(doc_ids, offsets, encoded)
    )
    with pytest.raises(FileExistsError):
        write_token_store(documents_df, vocabulary, store_dir, 2)


def test_empty_input_writes_empty_store(spark, vocabulary, tmp_path):
    write_token_store(make_documents_df(spark, []), vocabulary, str(tmp_path), 2)
    assert collect_sorted_rows(read_token_store(spark, str(tmp_path))) == []


def test_corpus_checksums_match_reference(spark, crawl, library):
    expected, offset = [], 0
    for row in sorted(
        brute_force.records(crawl, "documents"), key=lambda row: row["doc_id"]
    ):
        token_ids = np.array([*library(row["text"]), 2], "<u4")
        expected.append((row["doc_id"], offset, len(token_ids), zlib.crc32(token_ids)))
        offset += len(token_ids)
    assert collect_sorted_rows(queries.packed_token_checksums(spark, crawl)) == expected
