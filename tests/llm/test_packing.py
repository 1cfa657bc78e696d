"""Tests that packed chunks reproduce the tokenizer's ids exactly and follow Hilbert curve order."""

from collections import defaultdict
from itertools import pairwise, product

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import example, given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from tests.llm import corpus
from tests.llm.corpus import to_multiset, generate_text, table
from tillworks.llm.hilbert import hilbert_keys
from tillworks.llm.packing import assemble_sequences, pack_documents
from tillworks.llm.tokens import TextEncoder, resolve_tokenizer_path

WORDS = "word_bpe_49k.json"
BYTES = "byte_bpe_50k.json"
END, LENGTH = 2, 512


def unpack_token_ids(packed: bytes) -> tuple:
    return tuple(np.frombuffer(packed, "<u4").tolist())


@pytest.fixture(scope="module")
def encoder() -> TextEncoder:
    return TextEncoder(resolve_tokenizer_path(WORDS))


@pytest.fixture(scope="module")
def pieces(spark, encoder):
    docs = corpus.with_conflicting_columns(
        table(spark, corpus.make_edge_case_documents()), "ids", "start"
    )
    return pack_documents(docs, encoder, END, LENGTH)


@pytest.mark.parametrize("dimensions, bits", [(1, 4), (2, 4), (3, 3), (6, 2)])
def test_hilbert_curve_visits_every_cell_in_unit_steps(dimensions, bits):
    cells = np.array(list(product(range(2**bits), repeat=dimensions)))
    keys = hilbert_keys(cells, bits)
    assert sorted(keys) == list(range(len(cells)))
    assert (np.abs(np.diff(cells[np.argsort(keys)], axis=0)).sum(axis=1) == 1).all()


@pytest.mark.parametrize("name, by_word", [(WORDS, True), (BYTES, False)])
def test_encoder_matches_tokenizer_on_random_text(name, by_word):
    tokenizer = Tokenizer.from_file(resolve_tokenizer_path(name))
    encoder = TextEncoder(resolve_tokenizer_path(name), remembered_bytes=2000)
    fragments = st.sampled_from(
        [" ", "\n", "\x0b", "'s", "\u0301", "Σ", "\x85", "<|endoftext|>"]
    )
    fragments |= st.sampled_from(
        ["Word", "É", "İ", "\x1c", ". ", "?", ", ", "<|ENDOFTEXT|>"]
    )

    @settings(deadline=None, max_examples=300, database=None)
    @given(st.lists(st.lists(fragments | st.text(max_size=4)).map("".join)))
    @example(["İ. aİ, É. <|ENDOFTEXT|>"])
    def assert_encodings_match(texts):
        encoded = encoder.encode(pa.array(["left out", *texts])[1:]).to_pylist()
        for text, packed in zip(texts, encoded, strict=True):
            ids = np.frombuffer(packed, encoder.dtype)
            assert ids.tolist() == tokenizer.encode(text, add_special_tokens=False).ids

    assert encoder.by_word == by_word
    assert_encodings_match()


def test_chunks_reassemble_into_document_token_ids(pieces):
    tokenizer = Tokenizer.from_file(resolve_tokenizer_path(WORDS))
    ids_by_doc = defaultdict(tuple)
    for chunk in pieces.orderBy("start").collect():
        doc_key = chunk.doc_position, chunk.doc_id, chunk.doc_tokens
        assert (chunk.start, chunk.length) == (
            len(ids_by_doc[doc_key]),
            len(unpack_token_ids(chunk.ids)),
        )
        ids_by_doc[doc_key] += unpack_token_ids(chunk.ids)
    assert all(len(ids) == num_tokens for (_, _, num_tokens), ids in ids_by_doc.items())
    assert to_multiset(
        (doc_id, ids) for (_, doc_id, _), ids in ids_by_doc.items()
    ) == to_multiset(
        (doc_id, (*tokenizer.encode(text or "", add_special_tokens=False).ids, END))
        for doc_id, text, _ in corpus.make_edge_case_documents()
    )


def test_sequences_are_contiguous_and_only_last_is_padded(pieces):
    token_stream = ()
    for chunk in pieces.orderBy("sequence_id", "offset").collect():
        assert (chunk.sequence_id, chunk.offset) == divmod(len(token_stream), LENGTH)
        assert 0 < chunk.length <= LENGTH - chunk.offset
        token_stream += unpack_token_ids(chunk.ids)
    sequences = (
        assemble_sequences(pieces, 40_000, LENGTH).orderBy("sequence_id").collect()
    )
    padding = (40_000,) * (-len(token_stream) % LENGTH)
    assert (
        unpack_token_ids(b"".join(row.ids for row in sequences))
        == token_stream + padding
    )
    assert sum(row.tokens for row in sequences) == len(token_stream)


def test_packing_is_independent_of_partitioning(
    spark, encoder, pieces, many_partitions
):
    docs = table(spark, corpus.make_edge_case_documents()[::-1]).repartition(7)
    assert to_multiset(pack_documents(docs, encoder, END, LENGTH)) == to_multiset(
        pieces
    )


def test_packing_groups_documents_by_topic(spark, encoder):
    topics = [
        "red green blue",
        "one two three",
        "cat dog bird",
        "sun rain snow",
        "run walk swim",
    ]
    rows = [
        (n, f"{topics[n % 5]} " * 300 + generate_text(n, 1), "a") for n in range(100)
    ]
    first_chunks = pack_documents(table(spark, rows), encoder, END).filter("start = 0")
    ordered_chunks = first_chunks.orderBy("sequence_id", "offset").collect()
    assert all(a.curve_key <= b.curve_key for a, b in pairwise(ordered_chunks))
    assert sum(a.doc_id % 5 == b.doc_id % 5 for a, b in pairwise(ordered_chunks)) >= 85


def test_empty_input_produces_no_sequences(spark, encoder):
    assert assemble_sequences(
        pack_documents(table(spark, []), encoder, END), 0
    ).isEmpty()
