"""Test n-best segmentation against exhaustive enumeration, and verify lossless round trips."""

import random
from itertools import islice
from pathlib import Path

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import inline
from sentencepiece import SentencePieceProcessor

from repostnet.llm import pieces, queries
from repostnet.llm.corpus import tokenizer_file
from repostnet.llm.lattice import Lattice
from tests.llm.samples import (
    EDGE_CASE_TEXTS,
    make_documents_df,
    generate_text,
    with_conflicting_columns,
)
from tests.support import in_order, collect_sorted_rows

hypothesis_settings = settings(deadline=None, max_examples=200, database=None)


@pytest.fixture(scope="module")
def model_path():
    return tokenizer_file(queries.PIECE_MODEL)


@pytest.fixture(scope="module")
def model(model_path):
    return SentencePieceProcessor(model_file=model_path)


@pytest.fixture(scope="module")
def scores(model):
    return pieces.log_probabilities(model)


@pytest.fixture(scope="module")
def codec(model_path):
    return pieces.PieceCodec(Path(model_path).read_bytes())


def all_segmentations(model, text):
    if not text:
        yield ()
    for end in range(1, len(text) + 1):
        ids = (model.piece_to_id(text[:end]),)
        if ids == (model.unk_id(),):
            ids = [
                model.piece_to_id(f"<0x{byte:02X}>") for byte in text[0].encode()
            ] * (end == 1)
        if ids:
            yield from ((*ids, *rest) for rest in all_segmentations(model, text[end:]))


def apply_edits(ids, edits):
    for start, end, replacement in reversed(edits):
        ids = ids[:start] + replacement + ids[end:]
    return tuple(ids)


@pytest.mark.parametrize("seed", range(20))
def test_lattice_enumerates_all_paths_in_cost_order(seed):
    rng = random.Random(seed)
    vocabulary = ["a", "b", "aa", "ab", "ba", "aba", "bab"]
    costs = [rng.randint(1, 4) for _ in vocabulary]
    lattice = Lattice(dict(zip(vocabulary, enumerate(costs))), [])
    text = "".join(rng.choices("ab", k=9))

    def enumerate_paths(rest):
        matches = (
            (n, rest[len(piece) :])
            for n, piece in enumerate(vocabulary)
            if rest.startswith(piece)
        )
        return (
            [[n, *tail] for n, suffix in matches for tail in enumerate_paths(suffix)]
            if rest
            else [[]]
        )

    paths = [(cost, ids) for cost, (ids,) in lattice.paths([text])]
    assert sorted(paths) == sorted(
        (sum(costs[n] for n in ids), ids) for ids in enumerate_paths(text)
    )
    assert [cost for cost, _ in paths] == sorted(cost for cost, _ in paths)
    assert lattice.best(text) == (paths[0][1], paths[0][0], paths[1][0] - paths[0][0])


def test_lattice_search_scales_to_many_equal_cost_paths():
    lattice = Lattice({"a": (0, 1), "aa": (1, 2)}, [])
    assert [cost for cost, _ in islice(lattice.paths(["a" * 5000]), 3)] == [5000] * 3


@hypothesis_settings
@given(text=st.text("then in.é\n🫠", max_size=14), n_best=st.integers(1, 9))
def test_n_best_matches_exhaustive_search(codec, model, scores, text, n_best):
    all_scores = {
        ids: sum(scores[n] for n in ids)
        for ids in all_segmentations(model, model.normalize(text))
    }
    best_ids, (ranked,) = codec.encode(pa.array([text]), n_best)
    actual = {
        apply_edits(best_ids[0].as_py(), entry["edits"]): entry["score"]
        for entry in ranked
    }
    assert ranked[0]["edits"] == []
    assert actual == pytest.approx({ids: all_scores[ids] for ids in actual})
    assert list(actual.values()) == pytest.approx(
        sorted(all_scores.values(), reverse=True)[:n_best]
    )


@hypothesis_settings
@given(texts=st.lists(st.text(max_size=20), min_size=1, max_size=4))
def test_text_round_trips_with_codec_and_sentencepiece_decoders(codec, model, texts):
    ids, _ = codec.encode(pa.array(texts), 1)
    assert codec.decode(ids) == [model.decode(row) for row in ids.to_pylist()] == texts


def test_decodes_ids_encoded_by_sentencepiece(codec, model):
    ids = [
        model.encode(" Hello,  wörld 🫠\n", add_bos=True, add_eos=True),
        [model.piece_to_id("<0xFF>")],
    ]
    assert codec.decode(pa.array([*ids, None])) == [" Hello,  wörld 🫠\n", "�", ""]


def test_every_segmentation_decodes_to_original_text(spark, model_path):
    ids = [*range(len(EDGE_CASE_TEXTS)), 4, None]
    texts = [*EDGE_CASE_TEXTS, EDGE_CASE_TEXTS[4], generate_text(1, 30_000)]
    encoded_df = pieces.encode_documents(
        with_conflicting_columns(make_documents_df(spark, texts, ids)), model_path
    )
    assert collect_sorted_rows(encoded_df.select("doc_id", "decodes_back")) == in_order(
        (n, True) for n in ids
    )

    exploded_df = encoded_df.select("doc_id", "ids", inline("segmentations"))
    token_ids_df = exploded_df.select(
        "doc_id", pieces.apply_edits("ids", "edits").alias("ids")
    ).distinct()
    decoded = collect_sorted_rows(pieces.decode_documents(token_ids_df, model_path))
    assert set(decoded) == {(doc_id, text or "") for doc_id, text in zip(ids, texts)}
    assert decoded.count((None, texts[-1])) == pieces.N_BEST
    assert decoded.count((0, "")) == 1


def test_empty_input_returns_no_rows(spark, model_path):
    assert (
        pieces.encode_documents(make_documents_df(spark, []), model_path).count() == 0
    )
