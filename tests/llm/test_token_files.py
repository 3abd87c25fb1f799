"""Exact round-trip tests for the range coder and token files."""

import itertools
import zlib

import numpy as np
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
from tillstream.llm.library_encoder import library_encoder
from tillstream.llm.queries import read_corpus, token_file_index
from tillstream.llm.range_coder import (
    BLOCK_IDS,
    MAX_ID,
    CorruptBlockError,
    decode_blocks,
    encode_blocks,
)
from tillstream.llm.token_files import read_token_files, write_token_files
from tillstream.llm.vocabulary import (
    BYTE_BPE,
    WORD_BPE,
    read_tokenizer_json,
    tokenizer_path,
)

RNG = np.random.default_rng(0)
BLOCKS = {
    "constant": np.full(BLOCK_IDS, 7),
    "all distinct": RNG.permutation(50_000)[:BLOCK_IDS],
    "order 0": RNG.choice(
        1000, BLOCK_IDS, p=np.append(np.full(2, 0.45), np.full(998, 0.1 / 998))
    ),
    "order 1": np.resize(RNG.permutation(64), BLOCK_IDS),
    "order 2": np.resize(
        np.column_stack((np.zeros(32, int), 1 + RNG.permutation(32))), BLOCK_IDS
    ),
    "surprise": np.append(np.zeros(BLOCK_IDS - 40, int), RNG.integers(MAX_ID, size=40)),
    "single": np.array([MAX_ID]),
}


@settings(deadline=None, database=None, max_examples=40)
@given(
    st.lists(
        st.lists(st.integers(0, 3) | st.integers(0, 70_000), min_size=1, max_size=200),
        max_size=5,
    )
)
def test_arbitrary_blocks_round_trip(blocks):
    assert [ids.tolist() for ids in decode_blocks(encode_blocks(blocks))] == blocks


def test_blocks_are_independent_and_compress_at_each_context_order():
    encoded = dict(zip(BLOCKS, encode_blocks(list(BLOCKS.values()))))
    for name, ids in BLOCKS.items():
        assert encode_blocks([ids]) == [encoded[name]]
        assert decode_blocks([encoded[name]])[0].tolist() == ids.tolist()
    bits_per_id = {name: 8 * len(block) / BLOCK_IDS for name, block in encoded.items()}
    assert (
        bits_per_id["constant"] < 0.1
        and bits_per_id["order 0"] < 4
        and bits_per_id["order 1"] < 1
        and bits_per_id["order 2"] < 1
    )


def test_rejects_corrupt_blocks_and_invalid_input():
    (block,) = encode_blocks([np.arange(50)])
    # Deliberately corrupted copies of the block.
    for corrupted in [
        block[:-1],
        b"",
        *(
            block[:pos] + bytes([block[pos] ^ 1]) + block[pos + 1 :]
            for pos in range(len(block))
        ),
    ]:
        with pytest.raises(CorruptBlockError):
            decode_blocks([corrupted])
    for ids in ([], [-1], [MAX_ID + 1], [0] * (BLOCK_IDS + 1)):
        with pytest.raises(ValueError):
            encode_blocks([ids])


def test_encoder_matches_reference_on_each_edge_case_text():
    path = tokenizer_path(WORD_BPE)
    encode = library_encoder(read_tokenizer_json(path))
    tokenizer = Tokenizer.from_file(path)
    char_samples = [
        f"a{chr(code_point)}b {chr(code_point)}" for code_point in range(0x250)
    ]
    for text in [*filter(None, EDGE_CASE_TEXTS), " ".join(char_samples)]:
        assert encode(pa.array([text])).to_pylist() == [
            tokenizer.encode(text, add_special_tokens=False).ids
        ]


@pytest.mark.parametrize("name", [WORD_BPE, BYTE_BPE])
def test_token_files_match_reference_in_doc_id_order(spark, tmp_path, name):
    texts = [
        *EDGE_CASE_TEXTS,
        random_text(120_000),
        *(random_text(300, seed) for seed in range(40)),
        "twice",
        "twice",
    ]
    doc_ids = [None, *range(len(texts) - 3, 0, -1), -5, -5]
    write_token_files(
        documents(spark, texts, doc_ids),
        str(tmp_path / "ids"),
        tokenizer_path(name),
        end_id=2,
    )
    rows = read_token_files(spark, str(tmp_path / "ids")).orderBy("start").collect()

    tokenizer = Tokenizer.from_file(tokenizer_path(name))
    sorted_docs = sorted(
        zip(doc_ids, texts), key=lambda row: (row[0] is not None, row[0])
    )
    expected = [
        (doc_id, [*tokenizer.encode(text or "", add_special_tokens=False).ids, 2])
        for doc_id, text in sorted_docs
    ]
    assert [(row.doc_id, row.ids) for row in rows] == expected
    assert [row.start for row in rows] == list(
        itertools.accumulate((len(row.ids) for row in rows[:-1]), initial=0)
    )


def test_sample_corpus_index_matches_reference(spark, sample_data):
    data_dir = str(sample_data / "sf0.001")
    tokenizer = Tokenizer.from_file(tokenizer_path(WORD_BPE))
    offset = 0
    for doc, row in zip(
        collect_sorted_by_id(read_corpus(spark, data_dir)),
        collect_sorted_by_id(token_file_index(spark, data_dir)),
        strict=True,
    ):
        ids = np.array(
            [*tokenizer.encode(doc.text, add_special_tokens=False).ids, 2], "<u4"
        )
        assert tuple(row) == (doc.doc_id, offset, len(ids), zlib.crc32(ids))
        offset += len(ids)
