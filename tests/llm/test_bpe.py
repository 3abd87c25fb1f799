"""Tests for the BPE trie encoder and byte decoder, using the `tokenizers` library as the reference."""

import hashlib

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from tests.llm.support import (
    EDGE_CASE_TEXTS,
    collect_sorted_by_id,
    documents,
    random_text,
)
from tillstream.llm.bpe import ByteDecoder, TrieEncoder, decode_texts, encode_texts
from tillstream.llm.chunks import ChunkEncoder
from tillstream.llm.queries import bpe_round_trip, read_corpus
from tillstream.llm.vocabulary import (
    BYTE_BPE,
    WORD_BPE,
    read_tokenizer_json,
    tokenizer_path,
)

text_fragments = (
    st.text(max_size=6)
    | st.text("ab=-0 .,\n's\u00a0\u2003\u0085é", max_size=30)
    | st.just("<|endoftext|>")
)


@pytest.fixture(scope="module")
def library():
    return Tokenizer.from_file(tokenizer_path(BYTE_BPE))


@pytest.fixture(scope="module")
def encoder():
    return ChunkEncoder(
        TrieEncoder(read_tokenizer_json(tokenizer_path(BYTE_BPE))).encode_chunks
    )


@pytest.fixture(scope="module")
def decoder():
    return ByteDecoder(read_tokenizer_json(tokenizer_path(BYTE_BPE)))


@settings(deadline=None, database=None, max_examples=500)
@given(
    texts=st.lists(
        st.lists(text_fragments, max_size=5).map("".join), min_size=1, max_size=4
    )
)
def test_encoder_matches_reference_on_arbitrary_text(library, encoder, texts):
    assert encoder(pa.array(texts)).to_pylist() == [
        library.encode(text).ids for text in texts
    ]


def test_encoder_matches_reference_on_single_and_doubled_tokens(library, encoder):
    tokens = [
        library.decode([token_id]) for token_id in range(library.get_vocab_size())
    ]
    texts = tokens + [token + token.lstrip() for token in tokens]
    assert encoder(pa.array(texts)).to_pylist() == [
        encoding.ids for encoding in library.encode_batch(texts)
    ]


@settings(deadline=None, database=None, max_examples=300)
@given(ids=st.lists(st.integers(94, 255) | st.integers(0, 50_300), max_size=12))
def test_decoder_matches_reference_on_arbitrary_ids(library, decoder, ids):
    assert decoder(pa.array([ids], pa.list_(pa.int32())))[0].as_py() == library.decode(
        ids, skip_special_tokens=False
    )


def test_edge_case_and_long_texts_round_trip(spark, library):
    texts = [*EDGE_CASE_TEXTS, random_text(100_000), "ab" * 20_000]
    path = tokenizer_path(BYTE_BPE)
    rows = collect_sorted_by_id(
        decode_texts(encode_texts(documents(spark, texts), path), path)
    )
    assert [(row.token_ids, row.decoded_text) for row in rows] == [
        (library.encode(text or "").ids, text or "") for text in texts
    ]
    invalid_ids_df = spark.createDataFrame(
        [(0, None), (1, [64, None, -3, 10**6, 65])], "id int, token_ids array<bigint>"
    )
    assert [
        row.decoded_text
        for row in collect_sorted_by_id(decode_texts(invalid_ids_df, path))
    ] == ["", "ab"]
    with pytest.raises(ValueError):
        encode_texts(documents(spark, texts), tokenizer_path(WORD_BPE))


def test_sample_corpus_digests_match_reference(spark, sample_data, library):
    data_dir = str(sample_data / "sf0.001")
    for doc, row in zip(
        collect_sorted_by_id(read_corpus(spark, data_dir)),
        collect_sorted_by_id(bpe_round_trip(spark, data_dir)),
        strict=True,
    ):
        ids = library.encode(doc.text).ids
        digests = [
            hashlib.sha256(text.encode()).hexdigest()
            for text in (",".join(map(str, ids)), doc.text)
        ]
        assert tuple(row) == (doc.doc_id, len(ids), *digests)
