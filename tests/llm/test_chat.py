"""Exact round-trip tests for chat formatting. All conversations are synthetic."""

import hashlib
import json

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.llm.support import EDGE_CASE_TEXTS, collect_sorted_by_id, random_text
from tillstream.llm.chat import (
    ChatFormat,
    format_conversations,
    parse_turns,
    unpack_tokens,
)
from tillstream.llm.chat_audit import audit_conversations, conversation_digests
from tillstream.llm.rank_encoder import RankEncoder
from tillstream.llm.vocabulary import (
    BYTE_BPE,
    load_tokenizer,
    read_tokenizer_json,
    tokenizer_path,
)

SCHEMA = "conv_id bigint, turn bigint, role string, text string"
ADVERSARIAL_FRAGMENTS = [
    "</s>",
    "<s>",
    "[INST]",
    "[/INST]",
    "<|endoftext|>",
    "\\",
    "<",
    "[",
    "/s>",
    "<\\/s>",
    " ",
    "\n",
    "ok",
    "😀",
]
adversarial_text = st.lists(st.sampled_from(ADVERSARIAL_FRAGMENTS), max_size=6).map(
    "".join
)


@pytest.fixture(scope="module")
def chat():
    return ChatFormat(read_tokenizer_json(tokenizer_path(BYTE_BPE)))


def render_and_encode(chat, turns, train_on_end=False):
    rendered = chat.render(turns, True, ["assistant"], train_on_end)
    return rendered.text, *next(chat.encode([rendered]))


def expected_digests(turns):
    loss_text = "".join(text for role, text in turns if role == "assistant")
    transcript = "".join(f"{role}\n{text}\n" for role, text in turns)
    transcript_digest, loss_digest = (
        hashlib.sha256(text.encode()).hexdigest() for text in (transcript, loss_text)
    )
    return len(turns), transcript_digest, len(loss_text), loss_digest


@settings(deadline=None, database=None, max_examples=300)
@given(
    turns=st.lists(
        st.tuples(
            st.sampled_from(["user", "assistant"]) | adversarial_text, adversarial_text
        ),
        min_size=1,
        max_size=5,
    )
)
def test_adversarial_text_cannot_inject_turns_or_shift_loss_mask(chat, turns):
    formatted, ids, mask = render_and_encode(chat, turns)
    assert chat.decode(ids) == formatted and parse_turns(formatted) == turns
    assert ids.tolist() == chat.tokenizer.encode(formatted).ids
    assert sum(
        token_id >= chat.tokenizer.token_to_id("<|endoftext|>") for token_id in ids
    ) == 1 + 3 * len(turns)
    assert chat.loss_texts(ids, mask) == [
        text for role, text in turns if role == "assistant" and text
    ]


@pytest.mark.parametrize(
    "unit, times",
    [("a", 8000), (" ", 8000), ("ab", 600_000), (" ", 1_100_000), ("手机", 5000)],
)
def test_encoding_of_very_long_words_matches_reference(chat, unit, times):
    formatted, ids, mask = render_and_encode(
        chat, [("user", "go"), ("assistant", f"{unit * times}!")]
    )
    assert np.array_equal(ids, chat.tokenizer.encode(formatted).ids)
    assert chat.loss_texts(ids, mask) == [f"{unit * times}!"]


@pytest.mark.parametrize("reverse_ids", [False, True])
def test_rank_encoder_matches_reference_regardless_of_token_id_order(reverse_ids):
    config = json.loads(read_tokenizer_json(tokenizer_path(BYTE_BPE)))
    if reverse_ids:
        vocabulary = config["model"]["vocab"]
        vocabulary |= {
            token: 50_255 - token_id
            for token, token_id in vocabulary.items()
            if token_id <= 50_255
        }
    encoder, tokenizer = RankEncoder(
        tokenizer_json := json.dumps(config)
    ), load_tokenizer(tokenizer_json)
    for text in [*EDGE_CASE_TEXTS[1:], random_text(2000)]:
        assert (
            encoder(text).tolist()
            == tokenizer.encode(text, add_special_tokens=False).ids
        )


def test_train_on_end_includes_end_token_in_loss_mask(chat):
    _, ids, mask = render_and_encode(
        chat,
        [("user", "hi"), ("assistant", "hello"), ("assistant", "")],
        train_on_end=True,
    )
    assert chat.loss_texts(ids, mask) == ["hello</s>", "</s>"]


def test_turn_order_is_deterministic_with_nulls_ties_and_duplicates(spark):
    rows = [
        (1, None, "assistant", "last"),
        (1, 2, "user", "b"),
        (1, 2, "assistant", "a"),
        (1, 2, "assistant", "a"),
    ]
    rows += [
        (1, -600, None, None),
        (None, 0, "user", "orphan"),
        (2, 0, "assistant", random_text(60_000)),
    ]
    rows += [(3, turn, "assistant", text) for turn, text in enumerate(EDGE_CASE_TEXTS)]
    actual = collect_sorted_by_id(
        audit_conversations(
            spark.createDataFrame(rows, SCHEMA).selectExpr("*", "1 AS part"),
            tokenizer_path(BYTE_BPE),
        )
    )
    assert [tuple(row)[:5] for row in actual] == [
        (None, *expected_digests([("user", "orphan")])),
        (
            1,
            *expected_digests(
                [
                    ("", ""),
                    ("assistant", "a"),
                    ("assistant", "a"),
                    ("user", "b"),
                    ("assistant", "last"),
                ]
            ),
        ),
        (2, *expected_digests([("assistant", random_text(60_000))])),
        (3, *expected_digests([("assistant", text or "") for text in EDGE_CASE_TEXTS])),
    ]
    assert audit_conversations(
        spark.createDataFrame([], SCHEMA), tokenizer_path(BYTE_BPE)
    ).isEmpty()


def test_long_conversation_chunks_concatenate_to_full_encoding(spark, chat):
    turns = [
        (("user", "assistant")[turn % 2], random_text(9, turn)) for turn in range(100)
    ]
    turns_df = spark.createDataFrame(
        [(5, turn, *message) for turn, message in enumerate(turns, 20)], SCHEMA
    )
    formatted_df = format_conversations(
        turns_df, tokenizer_path(BYTE_BPE), part_turns=16, piece_chars=300
    )
    chunks = formatted_df.orderBy("part", "piece").collect()
    _, ids, mask = render_and_encode(chat, turns)
    assert len(chunks) > 20
    assert [
        pair for chunk in chunks for pair in zip(chunk.token_ids, chunk.loss_mask)
    ] == list(zip(ids, mask))
    assert tuple(conversation_digests(formatted_df, tokenizer_path(BYTE_BPE)).first())[
        1:5
    ] == expected_digests(turns)

    binary_df = format_conversations(
        turns_df, tokenizer_path(BYTE_BPE), part_turns=16, piece_chars=300, binary=True
    )
    unpacked = [
        unpack_tokens(row.token_ids, row.loss_mask)
        for row in binary_df.orderBy("part", "piece").collect()
    ]
    assert [pair for chunk in unpacked for pair in zip(*chunk)] == list(zip(ids, mask))
