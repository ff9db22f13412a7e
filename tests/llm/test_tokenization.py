from __future__ import annotations

import itertools
import random
import struct

import numpy as np
import pyarrow as pa
import pytest

from tests.llm.texts import (
    DOCS_SCHEMA,
    assert_preserves_extra_columns,
    to_multiset,
    make_edge_case_rows,
    generate_text,
)
from wattshape.llm import jobs
from wattshape.llm.pieces import PieceModel, find_best_state_path
from wattshape.llm.tokenization import (
    decode,
    encode,
    encode_and_verify,
    load_piece_model,
)
from wattshape.sources.tables import load_table

ALPHABETS = (" a", "  .-=", "thein ", "é語😀 \n\r\t▁a\0", "=-*#/", "abc", "ab cx")


def generate_random_texts(count, max_length):
    rng = random.Random(count)
    return [
        "".join(rng.choices(alphabet, k=rng.randint(0, max_length)))
        for alphabet in ALPHABETS
        for _ in range(count)
    ]


@pytest.fixture(scope="module")
def bpe(spark):
    return load_piece_model(spark)


@pytest.fixture(scope="module")
def unigram():
    """Build a synthetic unigram model without byte fallback from hand-encoded protobuf bytes."""

    def serialize_piece(piece, score, piece_type):
        fields = b"\x0a%c%s\x15%s\x18%c" % (
            len(piece.encode()),
            piece.encode(),
            struct.pack("<f", score),
            piece_type,
        )
        return b"\x0a%c%s" % (len(fields), fields)

    rng = random.Random(0)
    pieces = [
        "".join(letters)
        for size in (1, 2, 3, 4)
        for letters in itertools.permutations("abc▁", size)
    ]
    normal_pieces = [
        serialize_piece(piece, -rng.randrange(1 << 10, 1 << 13) / (1 << 10), 1)
        for piece in pieces
    ]
    return PieceModel.from_bytes(
        b"".join(
            [
                serialize_piece("<unk>", 0, 2),
                serialize_piece("<s>", 0, 3),
                serialize_piece("</s>", 0, 3),
                *normal_pieces,
            ]
        )
    )


def test_bpe_encoding_matches_sentencepiece(bpe):
    texts = generate_random_texts(300, 70)
    assert bpe.encode(
        bpe.normalize(pa.array(texts))
    ).to_pylist() == bpe.processor.encode(texts)


def test_decoding_arbitrary_ids_matches_sentencepiece(bpe):
    rng = random.Random(0)
    id_pools = (range(32_000), range(400), (1, 2, 259, 28_705, 35))
    sequences = [
        rng.choices(pool, k=rng.randint(1, 60)) for pool in id_pools for _ in range(200)
    ]
    assert bpe.decode(pa.array(sequences)).to_pylist() == bpe.processor.decode(
        sequences
    )
    edge_cases = pa.array([None, [], [None, -1, 40_000]], pa.list_(pa.int32()))
    assert bpe.decode(edge_cases).to_pylist() == [
        "",
        "",
        bpe.processor.decode([0, 0, 0]),
    ]


@pytest.mark.parametrize("chunk_chars", [32, 101])
def test_bpe_encoding_is_independent_of_chunk_boundaries(frame, bpe, chunk_chars):
    rows = [
        *enumerate(
            [
                *generate_random_texts(4, 400),
                "a" * 333,
                " " * 200,
                generate_text(1, 200),
            ]
        ),
        *make_edge_case_rows(),
    ]
    encoded_df = encode(frame(DOCS_SCHEMA, rows), bpe, chunk_chars)
    expected = [(doc_id, bpe.processor.encode(text or "")) for doc_id, text in rows]
    assert to_multiset(encoded_df, "doc_id", "token_ids", "n_tokens") == to_multiset(
        (*row, len(row[1])) for row in expected
    )


@pytest.mark.parametrize("chunk_chars", [9, 10_000])
def test_unigram_path_scores_match_sentencepiece(frame, unigram, chunk_chars):
    for row in encode(
        frame(DOCS_SCHEMA, list(enumerate(generate_random_texts(4, 150)))),
        unigram,
        chunk_chars,
    ).collect():
        expected = unigram.processor.encode(row.text)
        assert unigram.processor.decode(row.token_ids) == unigram.processor.decode(
            expected
        )
        assert unigram.scores[row.token_ids].sum() == unigram.scores[expected].sum()


@pytest.mark.parametrize("count", range(1, 8))
def test_best_state_path_matches_brute_force(count):
    sizes = [1, *[3] * (count - 1), 1]
    matrices = [
        np.random.default_rng(i).normal(size=shape)
        for i, shape in enumerate(itertools.pairwise(sizes))
    ]

    def score_path(states):
        return sum(
            matrix[transition]
            for matrix, transition in zip(
                matrices, itertools.pairwise(states), strict=True
            )
        )

    assert tuple(find_best_state_path(matrices)) == max(
        itertools.product(*map(range, sizes)), key=score_path
    )


def test_large_document_round_trips(frame, bpe):
    row = decode(
        encode(frame(DOCS_SCHEMA, [(1, generate_text(1, 150_000))]), bpe), bpe
    ).first()
    assert row.decoded == row.text and row.token_ids == bpe.processor.encode(row.text)


def test_handles_empty_input_and_preserves_extra_columns(frame, bpe):
    assert encode_and_verify(frame(DOCS_SCHEMA, []), bpe).collect() == []
    assert_preserves_extra_columns(
        lambda df: encode(df, bpe, 1000),
        frame(DOCS_SCHEMA, make_edge_case_rows()),
        "token_ids",
    )


def test_tokenize_documents_job_matches_sentencepiece(spark, small, bpe):
    rows = (
        jobs.tokenize_documents(spark, small)
        .join(load_table(spark, small, "documents"), "doc_id")
        .collect()
    )
    assert len(rows) == 200
    assert all(
        row.round_trip and row.token_ids == bpe.processor.encode(row.text)
        for row in rows
    )
