import math
import os
import random
import zlib
from collections import defaultdict
from itertools import accumulate
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from ledgerspark.llm import queries
from ledgerspark.llm.packing import assemble_sequences, best_fit_decreasing, pack_pieces
from ledgerspark.llm.tokens import CachingEncoder, tokenize_into_pieces
from tests.llm.support import (
    assert_conflicting_columns_preserved,
    sorted_rows,
    random_words,
    sample,
    table,
    texts,
    with_conflicting_columns,
)

FRAGMENTS = [
    *" \n\t\r.,;:!?'\xa0\x85\u2009\x1c\0",
    *"éß×÷語😀",
    "  ",
    "it",
    "'s",
    "The",
    "12",
    "<|endoftext|>",
]


def tokenizer_file(name=queries.TOKENIZER):
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


@pytest.fixture(scope="module")
def ids_of():
    tokenizer = Tokenizer.from_file(tokenizer_file())
    return lambda text: [*tokenizer.encode(text or "", add_special_tokens=False).ids, 2]


@pytest.fixture(scope="module", params=[queries.TOKENIZER, "word_bpe_49k.json"])
def encoders(request):
    tokenizer_json = Path(tokenizer_file(request.param)).read_text(encoding="utf-8")
    return CachingEncoder(tokenizer_json), Tokenizer.from_str(tokenizer_json)


def sequence_sizes(pieces, capacity):
    sequences = defaultdict(list)
    for piece in pieces:
        sequences[piece.sequence_id].append((piece.offset, piece.length or 0))
    for spans in map(sorted, sequences.values()):
        assert [offset for offset, _ in spans] == [
            0,
            *accumulate(length for _, length in spans[:-1]),
        ]
        assert sum(spans[-1]) <= capacity
    return [sum(max(spans)) for spans in sequences.values()]


@settings(deadline=None, database=None, max_examples=300)
@given(
    st.lists(
        st.lists(st.sampled_from(FRAGMENTS) | st.text(max_size=2), max_size=14).map(
            "".join
        ),
        min_size=1,
    )
)
def test_caching_encoder_matches_reference_tokenizer(encoders, input_texts):
    encoder, tokenizer = encoders
    ids, offsets = encoder.encode(pa.array(input_texts))
    expected = [
        tokenizer.encode(text, add_special_tokens=False).ids for text in input_texts
    ]
    assert [part.tolist() for part in np.split(ids, offsets[1:-1])] == expected


@pytest.mark.parametrize("seed", range(5))
def test_best_fit_decreasing_matches_linear_search(seed):
    sizes = np.random.default_rng(seed).integers(0, 51, 300)
    bin_loads = []
    for size in sorted(sizes, reverse=True):
        candidates = [load for load in bin_loads if load + size <= 50]
        if candidates:
            bin_loads.remove(max(candidates))
        bin_loads.append(max(candidates, default=0) + size)
    assert sorted(np.bincount(best_fit_decreasing(sizes, 50)[0], sizes)) == sorted(
        bin_loads
    )


def test_documents_round_trip_through_packed_sequences(spark, ids_of):
    rows = [
        (1, None),
        (2, ""),
        (3, "a" + " a" * 62),
        (4, "a" + " a" * 63),
        (5, " ".join(random_words(0, 30_000))),
    ]
    rows += [(6, "twice"), (6, "twice"), (None, "nameless")]
    packed_df = pack_pieces(
        tokenize_into_pieces(
            with_conflicting_columns(texts(spark, rows)), tokenizer_file(), 2, 64
        ),
        64,
    )
    sequences = {
        seq_id: np.frombuffer(ids, "<u4").tolist()
        for seq_id, ids, *_ in assemble_sequences(packed_df).collect()
    }
    actual = [
        (p.doc_id, p.piece, p.start, sequences[p.sequence_id][p.offset :][: p.length])
        for p in packed_df.collect()
    ]
    expected = []
    for doc_id, ids in ((doc_id, ids_of(text)) for doc_id, text in rows):
        ends = range(len(ids), 0, -64)[::-1]
        expected += [
            (doc_id, n, max(end - 64, 0), ids[max(end - 64, 0) : end])
            for n, end in enumerate(ends)
        ]
    assert sorted_rows(actual) == sorted_rows(expected)


def test_merging_underfilled_bins_reduces_waste_from_small_partitions(spark):
    rng = random.Random(0)
    lengths = [None, 0, 100, *(rng.randint(1, 12) for _ in range(1_500))]
    pieces_df = with_conflicting_columns(
        table(spark, "number long, length long", enumerate(lengths))
    )
    merged = pack_pieces(pieces_df, 100, nearly_full=0.9, partition_pieces=20).collect()
    unmerged = pack_pieces(
        pieces_df, 100, nearly_full=0.0, partition_pieces=20
    ).collect()
    assert sorted((row.number, row.length) for row in merged) == list(
        enumerate(lengths)
    )
    min_bins = math.ceil(sum(filter(None, lengths)) / 100)
    assert len(sequence_sizes(merged, 100)) - min_bins < 0.6 * (
        len(sequence_sizes(unmerged, 100)) - min_bins
    )
    assert_conflicting_columns_preserved(merged)


def test_merging_terminates_when_no_pieces_can_share_a_bin(spark):
    packed = pack_pieces(
        table(spark, "length long", [(60,)] * 50), 100, partition_pieces=5
    ).collect()
    assert sequence_sizes(packed, 100) == [60] * 50


def test_raises_on_out_of_range_piece_lengths(spark):
    with pytest.raises(ValueError, match="2 pieces"):
        pack_pieces(table(spark, "length long", [(101,), (-1,), (5,)]), 100)


def test_packed_pieces_has_high_utilization_on_sample_data(spark, medium_data, ids_of):
    tokens_by_doc = {
        doc["doc_id"]: np.array(ids_of(doc["text"]), "<u4")
        for doc in sample(medium_data)
    }
    pieces = queries.packed_pieces(spark, medium_data).collect()
    assert all(
        p.ids_crc32 == zlib.crc32(tokens_by_doc[p.doc_id][p.start : p.start + p.length])
        for p in pieces
    )
    sizes = sequence_sizes(pieces, 1024)
    assert (
        sum(sizes) == sum(map(len, tokens_by_doc.values())) > 0.97 * 1024 * len(sizes)
    )


def test_empty_input_returns_no_rows(spark):
    assert queries.build_sequence_layout(texts(spark, [])).collect() == []
