import random
import zlib
from collections import defaultdict
from itertools import accumulate
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from statmill.llm.packing import OpenBins, assemble_sequences, pack_pieces
from statmill.llm.queries import TOKENIZER, packed_documents
from statmill.llm.tokens import Encoder, tokenize_into_pieces, resolve_tokenizer_file
from tests.llm.corpus import (
    with_conflicting_columns,
    documents,
    create_df,
    random_text,
    collect_sorted_rows,
)

FRAGMENTS = [
    *" \n\t\r\x0b\x1c\x00\x85\xa0 　'.1é中😀",
    "  ",
    "'s",
    "the",
    " a",
    "<|endoftext|>",
]


@pytest.fixture(scope="module", params=[TOKENIZER, "word_bpe_49k.json"])
def encoder(request):
    return Encoder(Path(resolve_tokenizer_file(request.param)).read_text("utf-8"))


@settings(max_examples=500, deadline=None)
@given(
    texts=st.lists(
        st.lists(st.sampled_from(FRAGMENTS) | st.text(max_size=2)).map("".join)
    )
)
def test_encoder_matches_reference_tokenizer(encoder, texts):
    expected = [
        encoder.tokenizer.encode(text, add_special_tokens=False).ids for text in texts
    ]
    sliced = pa.array(["before", *texts], pa.string())[1:]
    assert [ids.tolist() for ids in encoder.encode(sliced)] == expected


@given(st.lists(st.integers(1, 20)), st.integers(1, 4))
def test_open_bins_matches_naive_best_fit(lengths, max_open_bins):
    bins, free_spaces = OpenBins(20, max_open_bins), []
    for length in lengths:
        space = min((space for space in free_spaces if space >= length), default=20)
        if space < 20:
            free_spaces.remove(space)
        elif len(free_spaces) == max_open_bins and length < 20:
            free_spaces.remove(min(free_spaces))
        free_spaces += [space - length] * (space > length)
        assert bins.place(length)[1] == 20 - space
        assert bins.n_open == len(free_spaces) <= max_open_bins


def assert_gapless(pieces, capacity: int) -> int:
    sequences = defaultdict(list)
    for piece in pieces:
        sequences[piece.sequence_id].append((piece.offset, piece.length))
    for spans in sequences.values():
        offsets, lengths = zip(*sorted(spans))
        assert [*offsets] == [0, *accumulate(lengths)][:-1] and sum(lengths) <= capacity
    return len(sequences)


def test_packed_documents_preserves_all_tokens_with_near_optimal_packing(
    spark, medium_dir
):
    tokenizer = Tokenizer.from_file(resolve_tokenizer_file(TOKENIZER))
    expected = []
    for doc in pq.read_table(f"{medium_dir}/documents.parquet").to_pylist():
        ids, start, piece = (
            [*tokenizer.encode(doc["text"], add_special_tokens=False).ids, 0],
            0,
            0,
        )
        while start < len(ids):
            length = (len(ids) - start) % 2048 or 2048
            checksum = zlib.crc32(np.array(ids[start : start + length], "<u4"))
            expected.append((doc["doc_id"], piece, start, length, checksum))
            start, piece = start + length, piece + 1
    pieces = packed_documents(spark, medium_dir).collect()
    assert sorted(piece[:5] for piece in pieces) == sorted(expected)
    assert (
        assert_gapless(pieces, 2048)
        <= 1.005 * sum(piece.length for piece in pieces) / 2048
    )


def test_sharded_packing_is_dense_and_independent_of_input_partitioning(spark):
    rng = random.Random(0)
    rows = [(n, 0, rng.randint(1, 100)) for n in range(8000)]
    pieces = create_df(spark, rows, "doc_id bigint, piece int, length bigint")
    packed = pack_pieces(pieces, 100, open_bins=128)
    assert (
        assert_gapless(packed.collect(), 100) < 1.04 * sum(row[2] for row in rows) / 100
    )
    assert len({piece.sequence_id >> 32 for piece in packed.collect()}) > 2
    assert collect_sorted_rows(
        pack_pieces(pieces.repartition(3), 100, open_bins=128)
    ) == collect_sorted_rows(packed)


def test_edge_case_documents_round_trip_through_packing(spark):
    rows = [
        (1, None),
        (2, ""),
        (None, "no id"),
        (4, "twice"),
        (4, "twice"),
        (5, random_text(20_000, 1)),
    ]
    pieces = tokenize_into_pieces(
        with_conflicting_columns(documents(spark, rows)),
        resolve_tokenizer_file(TOKENIZER),
        64,
        50256,
    )
    packed = pack_pieces(with_conflicting_columns(pieces), 64)
    sequences = {
        row.sequence_id: np.frombuffer(row.ids, "<u4")
        for row in assemble_sequences(packed).collect()
    }
    tokens_by_doc = defaultdict(list)
    for piece in packed.orderBy("piece").collect():
        tokens_by_doc[piece.doc_id] += sequences[piece.sequence_id][piece.offset :][
            : piece.length
        ].tolist()
    tokenizer = Tokenizer.from_file(resolve_tokenizer_file(TOKENIZER))
    for doc_id, token_ids in tokens_by_doc.items():
        texts = [
            f"{text or ''}<|endoftext|>" for row_id, text in rows if row_id == doc_id
        ]
        assert tokenizer.decode(token_ids, skip_special_tokens=False) == "".join(texts)
    assert len(tokens_by_doc) == 5


def test_pack_pieces_accepts_empty_input_and_rejects_oversized_pieces(spark):
    assert pack_pieces(
        tokenize_into_pieces(
            documents(spark, []), resolve_tokenizer_file(TOKENIZER), 8, 0
        ),
        8,
    ).isEmpty()
    with pytest.raises(ValueError, match="1 pieces"):
        pack_pieces(
            create_df(spark, [(1, 0, 9)], "doc_id bigint, piece int, length bigint"), 8
        )


def test_encoder_matches_reference_tokenizer_on_long_repetitive_text(encoder):
    texts = [" " * 99_000 + "a", "\n" * 150_000, "ab" * 100_000]
    expected = [
        encoder.tokenizer.encode(text, add_special_tokens=False).ids for text in texts
    ]
    assert [ids.tolist() for ids in encoder.encode(pa.array(texts))] == expected
