"""Language identification by cross-parsing (Ziv and Merhav, 1993).

Each language has a reference text. A document is greedily parsed into phrases, each consisting of the longest
match in the reference plus the next byte. The phrase count times the logarithm of the reference length estimates
the document's cross-entropy in that language. The language with the lowest estimate is predicted.
"""

import itertools
from collections.abc import Iterator
from dataclasses import dataclass
from operator import itemgetter

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillstream.llm.batches import (
    to_byte_buffer,
    map_batches,
    lengths_to_offsets,
    iter_rows,
    to_struct_array,
    segment_sums,
    text_function,
)
from tillstream.llm.chunks import lazy_per_worker
from tillstream.llm.steps import settle, with_struct_fields
from tillstream.operators.keyed import skew_safe_join, top_n_per_key

UNDETERMINED = "und"
MAX_MODEL_BYTES = 128 << 20
# Texts are split into segments of this size for vectorized parsing. Each segment starts a new phrase in every language.
SEGMENT_BYTES = 256

_EXCERPT_CHARS = 128
_MIN_TEXTS = 64
_LANES = 1 << 13
_SPACE = ord(" ")
_LETTER_TABLE = bytes(
    byte if byte >= 0x80 or chr(byte).isalpha() else _SPACE for byte in range(256)
)


def normalize_letters(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Lowercase the texts and collapse each run of ASCII non-letters to one space. Return the bytes and offsets."""
    data, offsets = to_byte_buffer(pc.utf8_lower(texts))
    data = np.frombuffer(data.tobytes().translate(_LETTER_TABLE), np.uint8)
    after_space = np.append(True, data == _SPACE)
    after_space[offsets] = True
    drop_mask = after_space[:-1] & (data == _SPACE)
    return data[~drop_mask], offsets - np.searchsorted(
        np.flatnonzero(drop_mask), offsets
    )


def build_suffix_automaton(reference: bytes) -> np.ndarray:
    """Build the minimal suffix automaton of `reference` and return its (state, byte, next state) transitions.

    Uses the online construction of Blumer et al. (1985). Paths from state 0 are exactly the substrings of the text.
    """
    transitions = [{}]
    suffix_links = [-1]
    depths = [0]
    last = 0
    for byte in reference:
        state, last = last, len(transitions)
        transitions.append({})
        suffix_links.append(0)
        depths.append(depths[state] + 1)
        while state >= 0 and byte not in transitions[state]:
            transitions[state][byte] = last
            state = suffix_links[state]
        if state < 0:
            continue
        suffix_links[last] = next_state = transitions[state][byte]
        if depths[next_state] > depths[state] + 1:
            transitions.append(dict(transitions[next_state]))
            suffix_links.append(suffix_links[next_state])
            depths.append(depths[state] + 1)
            suffix_links[next_state] = suffix_links[last] = len(transitions) - 1
            while state >= 0 and transitions[state][byte] == next_state:
                transitions[state][byte] = suffix_links[last]
                state = suffix_links[state]
    return np.array(
        [
            (state, *edge)
            for state, edges in enumerate(transitions)
            for edge in edges.items()
        ],
        "<i4",
    ).reshape(-1, 3)


@dataclass(frozen=True)
class LanguageModel:
    """Trained model for one language: its reference length and the packed output of `build_suffix_automaton`."""

    name: str
    reference_bytes: int
    automaton: bytes


class _Parser:
    """Cross-parser for one language, backed by a dense transition table. Missing transitions reset to state 0."""

    def __init__(self, model: LanguageModel):
        states, symbols, next_states = (
            np.frombuffer(model.automaton, "<i4").reshape(-1, 3).T
        )
        alphabet, columns = np.unique(symbols, return_inverse=True)
        self._column_of = np.full(256, len(alphabet), np.uint8)
        self._column_of[alphabet] = np.arange(len(alphabet))
        self._width = np.intp(len(alphabet) + 1)
        self._table = np.zeros(
            (next_states.max() + 1) * self._width, np.min_scalar_type(next_states.max())
        )
        self._table[states * self._width + columns] = next_states
        self.bits_per_phrase = np.log2(model.reference_bytes + 1)

    def count_phrases(self, segments: np.ndarray, lengths: np.ndarray) -> np.ndarray:
        """Count the phrases in each column of `segments`, ignoring bytes beyond that segment's length."""
        columns = np.frombuffer(
            segments.tobytes().translate(self._column_of), np.uint8
        ).reshape(segments.shape)
        state = np.zeros(len(lengths), self._table.dtype)
        phrase_counts = np.zeros(len(lengths), np.int16)
        for step in range(lengths.max()):
            phrase_counts += (state == 0) & (step < lengths)
            state = self._table.take(state * self._width + columns[step])
        return phrase_counts


def parsers_of(languages: tuple[LanguageModel, ...]) -> list[_Parser]:
    """Build one parser per language model for use with `count_phrases`."""
    return list(map(_Parser, languages))


def count_phrases(texts: pa.Array, parsers: list[_Parser]) -> np.ndarray:
    """Return a matrix of phrase counts with one row per language and one column per text."""
    data, offsets = normalize_letters(texts)
    segment_counts = -(-np.diff(offsets) // SEGMENT_BYTES)
    text_indices = np.repeat(np.arange(len(texts)), segment_counts)
    segment_offsets = lengths_to_offsets(segment_counts)
    starts = (
        offsets[text_indices]
        + (np.arange(len(text_indices)) - segment_offsets[text_indices]) * SEGMENT_BYTES
    )
    lengths = np.minimum(offsets[text_indices + 1] - starts, SEGMENT_BYTES).astype(
        np.int16
    )
    windows = np.lib.stride_tricks.sliding_window_view(
        np.pad(data, (0, SEGMENT_BYTES)), SEGMENT_BYTES
    )
    phrase_counts = np.zeros((len(parsers), len(starts)), np.int64)
    for batch_start in range(0, len(starts), _LANES):
        batch_slice = slice(batch_start, batch_start + _LANES)
        segments = np.ascontiguousarray(windows[starts[batch_slice]].T)
        phrase_counts[:, batch_slice] = [
            parser.count_phrases(segments, lengths[batch_slice]) for parser in parsers
        ]
    return np.array([segment_sums(row, segment_offsets) for row in phrase_counts])


def _predict(texts: pa.Array, names: list[str], parsers: list[_Parser]) -> pa.Array:
    if not parsers:
        return to_struct_array(
            lang_pred=pa.repeat(UNDETERMINED, len(texts)), score=np.zeros(len(texts))
        )
    weights = np.array([[parser.bits_per_phrase] for parser in parsers])
    bits = count_phrases(texts, parsers) * weights
    # Base-2 softmax: each extra phrase relative to the best language halves a language's contribution.
    confidence = 1 / np.exp2((bits.min(axis=0) - bits) / weights.mean()).sum(axis=0)
    has_letter = pc.match_substring_regex(texts, r"\pL")
    return to_struct_array(
        lang_pred=pc.if_else(
            has_letter, pa.array(names).take(bits.argmin(axis=0)), UNDETERMINED
        ),
        score=pc.if_else(has_letter, confidence, 0.0),
    )


def _build_language_models(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    for name, rows in itertools.groupby(iter_rows(batches), itemgetter(0)):
        reference, _ = normalize_letters(
            pa.array([" ".join(excerpt for _, excerpt in rows)])
        )
        automaton = build_suffix_automaton(reference.tobytes()).tobytes()
        yield pa.record_batch(
            {
                "name": [name],
                "reference_bytes": [len(reference)],
                "automaton": [automaton],
            }
        )


def train_language_models(
    labelled_df: DataFrame,
    reference_chars: int = 32_768,
    label_col: str = "lang",
    text_col: str = "text",
) -> tuple[LanguageModel, ...]:
    """Build each label's automaton from a sample of at most `reference_chars` characters of its texts.

    Distinct excerpts are sampled by hash across many texts, so row order and duplicate rows do not affect the
    result. Rows with a null label or no letters are ignored. The model is checked against `MAX_MODEL_BYTES`
    before it is collected and broadcast.
    """
    max_excerpts = -(-reference_chars // _EXCERPT_CHARS)
    texts_df = (
        labelled_df.select(
            F.col(label_col).cast("string").alias("name"), F.col(text_col).alias("text")
        )
        .filter(F.isnotnull("name") & F.col("text").rlike(r"\p{L}"))
        .withColumn("draw", F.xxhash64("text"))
    )
    # Sample about `max_excerpts` distinct texts per language, or all of them if the language has few.
    stride = F.expr(
        f"greatest(count(DISTINCT draw) div {max(max_excerpts, _MIN_TEXTS)}, 1) AS stride"
    )
    strides_df = settle(texts_df.groupBy("name").agg(stride))
    excerpts = F.regexp_extract_all(
        "text", F.lit(rf"(?s)\p{{L}}.{{0,{_EXCERPT_CHARS - 1}}}"), 0
    )
    sample_df = skew_safe_join(texts_df, strides_df, ["name"], "inner").filter(
        "draw % stride = 0"
    )
    sample_df = sample_df.select("name", F.explode(excerpts).alias("text"))
    sample_df = top_n_per_key(
        sample_df.distinct(), ["name"], [F.xxhash64("text"), "text"], max_excerpts
    )
    sorted_df = (
        sample_df.repartition("name")
        .sortWithinPartitions("name", "rank")
        .select("name", "text")
    )
    models_df = settle(
        map_batches(
            sorted_df,
            _build_language_models,
            "name string, reference_bytes bigint, automaton binary",
        )
    )
    if (
        models_df.agg(F.sum(F.octet_length("automaton"))).first()[0] or 0
    ) > MAX_MODEL_BYTES:
        raise ValueError(
            "the model is too large to broadcast; use fewer labels or a lower reference_chars"
        )
    return tuple(
        LanguageModel(name, size, bytes(automaton))
        for name, size, automaton in sorted(models_df.collect())
    )


def identify_languages(
    docs_df: DataFrame, languages: tuple[LanguageModel, ...], text_col: str = "text"
) -> DataFrame:
    """Add `lang_pred` and a `score` from 0 to 1, computed over each full text without a shuffle.

    Predictions depend only on the text, so duplicate rows get the same result. Ties resolve to the first language
    by name. Null texts and texts with no letters get `und` with score 0, as do all texts if `languages` is empty.
    Existing columns with the same names are overwritten.
    """
    names = [model.name for model in languages]
    get_parsers = lazy_per_worker(parsers_of, languages)
    predict = text_function(
        lambda texts: _predict(texts, names, get_parsers()),
        "lang_pred string, score double",
        2 << 20,
    )
    return with_struct_fields(docs_df, predict(text_col))
