"""Identify languages by cross-parsing entropy (Ziv and Merhav, 1993).

Each text is greedily parsed into the longest phrases that occur in a language's training text. A
suffix automaton of the training text finds them in one pass. Each phrase costs the bits needed to
encode its position in the training text, and the language with the lowest total cost is predicted.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hearthledger.llm.corpus import prepare_texts
from hearthledger.llm.words import (
    iter_blocks,
    counts_to_offsets,
    flatten_bytes,
    concat_ranges,
    segment_sums,
)
from hearthledger.operators.skew import rank_within_groups

UNDETERMINED = "und"
MAX_LANGUAGES = 256

_PASSAGE_CHARS = 128
_CHUNK_BYTES = 256
_WARMUP_BYTES = 64
# The byte used to pad a text's last chunk, and the symbol for bytes outside a language's alphabet.
_PADDING = 0
_UNKNOWN = 0
_MODEL_SCHEMA = "lang string, size bigint, edges binary"
_EDGE_DTYPE = np.dtype([("source", "<i4"), ("byte", "u1"), ("target", "<i4")])
_RESULT_SCHEMA = "doc_id bigint, lang_pred string, score double, bits_per_byte double"


def fit(
    labelled_docs: DataFrame, sample_docs: int = 1024, passages: int = 512
) -> DataFrame:
    """Train one suffix automaton per ``lang`` on labelled documents with at least one letter.

    For each language, up to ``sample_docs`` documents are sampled by hash and split into passages
    of 128 characters. Up to ``passages`` distinct passages are used for training, which limits each
    automaton to 7 MB with the defaults. More than ``MAX_LANGUAGES`` languages raise ``ValueError``.
    """
    has_letter = F.col("text").rlike(r"\p{L}")
    texts = prepare_texts(labelled_docs, "lang").withColumn(
        "lang", F.col("lang").cast("string")
    )
    texts = texts.filter((F.col("lang") != UNDETERMINED) & has_letter)
    doc_counts = dict(texts.groupBy("lang").count().take(MAX_LANGUAGES + 1))
    if len(doc_counts) > MAX_LANGUAGES:
        raise ValueError(
            f"lang has more than the {MAX_LANGUAGES} values that can be learned"
        )
    # Downsample each language, however common, to about twice the sample size before the shuffle.
    count_map = F.map_from_arrays(
        F.lit(list(doc_counts)), F.lit(list(doc_counts.values()))
    )
    bucket = F.pmod(
        F.xxhash64("doc_id"), count_map.cast("map<string, bigint>")[F.col("lang")]
    )
    sampled_df = rank_within_groups(
        texts.filter(bucket < 2 * sample_docs),
        ["lang"],
        [bucket, "doc_id"],
        sample_docs,
    )
    passage_array = F.regexp_extract_all(
        "text", F.lit(f"(?s).{{1,{_PASSAGE_CHARS}}}"), 0
    )
    passages_df = (
        sampled_df.select("lang", F.explode(passage_array).alias("text"))
        .filter(has_letter)
        .distinct()
    )
    training_df = rank_within_groups(
        passages_df, ["lang"], [F.xxhash64("text"), "text"], passages
    )
    return training_df.groupBy("lang").applyInArrow(_train_language, _MODEL_SCHEMA)


def predict(docs: DataFrame, model: DataFrame) -> DataFrame:
    """Return ``lang_pred``, ``score`` and cross entropy (``bits_per_byte``) for each document.

    Only letters are scored, after lowercasing. The score is the probability of the predicted
    language, taking each language's likelihood as ``2 ** -bits``; ties are broken alphabetically.
    A literal encoding of the text is included as a baseline, so unseen scripts score near 0. Texts
    that are null or have no letters get ``und`` with score 0, as do all texts if the model is empty.
    """
    automata = sorted(
        tuple(row) for row in model.select("lang", "size", "edges").collect()
    )
    broadcast_automata = docs.sparkSession.sparkContext.broadcast(automata)

    def predict_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return (
            _identify_languages(block, broadcast_automata.value)
            for block in iter_blocks(batches, 4 << 20)
        )

    return prepare_texts(docs).mapInArrow(predict_batches, _RESULT_SCHEMA)


def build_suffix_automaton(text: bytes) -> list[dict[int, int]]:
    """Return the transitions of the suffix automaton, whose paths are the substrings of ``text``."""
    edges, links, lengths, last = [{}], [-1], [0], 0

    def add_state(transitions: dict[int, int], link: int, length: int) -> int:
        edges.append(transitions)
        links.append(link)
        lengths.append(length)
        return len(edges) - 1

    for byte in text:
        state = last
        last = add_state({}, 0, lengths[last] + 1)
        while state >= 0 and byte not in edges[state]:
            edges[state][byte], state = last, links[state]
        if state < 0:
            continue
        target = links[last] = edges[state][byte]
        if lengths[target] > lengths[state] + 1:
            clone = add_state(dict(edges[target]), links[target], lengths[state] + 1)
            while state >= 0 and edges[state].get(byte) == target:
                edges[state][byte], state = clone, links[state]
            links[target] = links[last] = clone
    return edges


def _train_language(passages: pa.Table) -> pa.Table:
    letters, _ = _extract_letters(passages.sort_by("rank")["text"].combine_chunks())
    automaton = enumerate(build_suffix_automaton(letters.tobytes()))
    edges = np.array(
        [(state, *edge) for state, outgoing in automaton for edge in outgoing.items()],
        _EDGE_DTYPE,
    )
    return pa.table(
        {
            "lang": passages["lang"][:1],
            "size": [len(letters)],
            "edges": [edges.tobytes()],
        }
    )


def _extract_letters(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return lowercased letter runs as UTF-8, bounded by single spaces, and byte counts per text."""
    data, offsets = flatten_bytes(
        pc.binary_join_element_wise("", pc.utf8_lower(texts), "", " ")
    )
    is_letter = (data >= ord("a")) & (data <= ord("z"))
    non_ascii = np.flatnonzero(data >= 0x80)
    characters = np.frombuffer(
        data[non_ascii].tobytes().decode().encode("utf-32-le"), "<U1"
    )
    is_letter[non_ascii] = np.char.isalpha(characters)[
        np.cumsum(data[non_ascii] >= 0xC0) - 1
    ]
    keep_mask = is_letter | np.roll(is_letter, 1)
    keep_mask[offsets[:-1]] = True
    return np.where(is_letter, data, np.uint8(ord(" ")))[keep_mask], segment_sums(
        keep_mask, offsets
    )


def _identify_languages(
    block: pa.RecordBatch, automata: list[tuple[str, int, bytes]]
) -> pa.RecordBatch:
    """Predict each text's language with a vectorised parse over fixed-size chunks."""
    letters, lengths = _extract_letters(block["text"])
    chunk_counts = -(-lengths // _CHUNK_BYTES)
    remaining_bytes = (
        np.repeat(lengths, chunk_counts) - concat_ranges(0, chunk_counts) * _CHUNK_BYTES
    )
    chunks = np.full((len(remaining_bytes), _CHUNK_BYTES), _PADDING, np.uint8)
    chunks[np.arange(_CHUNK_BYTES) < remaining_bytes[:, None]] = letters
    columns = np.ascontiguousarray(chunks.T)
    is_continuation = concat_ranges(0, chunk_counts) > 0

    # An unknown byte costs the same in every language, and more than any phrase.
    literal_bits = 8 + math.log2(max((size for _, size, _ in automata), default=1))
    bits = np.zeros((max(len(automata), 1), len(block)))
    for lang_index, (_, size, edges) in enumerate(automata):
        phrase_counts, literal_counts = cross_parse(
            columns, np.frombuffer(edges, _EDGE_DTYPE), is_continuation
        )
        bits[lang_index] = segment_sums(
            phrase_counts * math.log2(size) + literal_counts * literal_bits,
            counts_to_offsets(chunk_counts),
        )

    has_prediction = (lengths > 1) & bool(automata)
    min_bits = bits.min(axis=0)
    candidate_bits = np.vstack([bits, literal_bits + 8 * lengths])
    labels = pa.array([*(lang for lang, _, _ in automata), UNDETERMINED])
    return pa.record_batch(
        {
            "doc_id": block["doc_id"],
            "lang_pred": labels.take(
                np.where(has_prediction, bits.argmin(axis=0), len(automata))
            ),
            "score": has_prediction
            * np.exp2(-np.logaddexp2.reduce(min_bits - candidate_bits)),
            "bits_per_byte": pa.array(min_bits / lengths, mask=~has_prediction),
        }
    )


def cross_parse(
    columns: np.ndarray, edges: np.ndarray, is_continuation: np.ndarray | bool = False
) -> tuple[np.ndarray, np.ndarray]:
    """Count the longest matches and unknown bytes that start in each column of bytes.

    A column flagged by ``is_continuation`` continues the previous one, and the counts exactly match
    a parse of the whole text. Parses from different start positions converge quickly, so the state
    at a chunk boundary is estimated from the preceding bytes. The few columns with a wrong estimate
    are then reparsed sequentially.
    """
    byte_to_symbol, table = _transitions(edges)
    symbols = byte_to_symbol[columns]
    root_states = np.zeros(columns.shape[1], np.int32)
    is_continuation = np.broadcast_to(is_continuation, root_states.shape)
    start_states = (
        np.roll(_traverse_batch(table, root_states, symbols[-_WARMUP_BYTES:])[0], 1)
        * is_continuation
    )
    end_states, phrase_counts = _traverse_batch(table, start_states, symbols)
    for i in np.flatnonzero(is_continuation & (start_states != np.roll(end_states, 1))):
        while (
            i < len(end_states)
            and is_continuation[i]
            and start_states[i] != end_states[i - 1]
        ):
            start_states[i] = end_states[i - 1]
            end_states[i], phrase_counts[i] = _traverse_sequence(
                table.data, int(start_states[i]), symbols[:, i].tobytes()
            )
            i += 1
    return phrase_counts, (symbols == _UNKNOWN).sum(axis=0, dtype=np.int32)


def _traverse_batch(
    table: np.ndarray, row_offsets: np.ndarray, symbols: np.ndarray
) -> tuple[np.ndarray, ...]:
    """Run the automaton on each column of symbols; return final row offsets and phrase counts."""
    phrase_counts = np.zeros_like(row_offsets)
    for step_symbols in symbols:
        entries = table.take(row_offsets + step_symbols)
        row_offsets = entries >> 1
        phrase_counts += entries & 1
    return row_offsets, phrase_counts


def _traverse_sequence(
    table: memoryview, row_offset: int, symbols: bytes
) -> tuple[int, int]:
    phrase_count = 0
    for symbol in symbols:
        entry = table[row_offset + symbol]
        row_offset = entry >> 1
        phrase_count += entry & 1
    return row_offset, phrase_count


def _transitions(edges: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Build the byte-to-symbol lookup and a flattened state-by-symbol transition table.

    Each entry is twice the next state's row offset, plus 1 if a new phrase starts. A phrase starts
    at the root and wherever a state has no matching edge, in which case the root's edge is used.
    """
    alphabet = np.unique(edges["byte"])
    padding_symbol = len(alphabet) + 1
    width = len(alphabet) + 2
    byte_to_symbol = np.full(256, _UNKNOWN, np.uint8)
    byte_to_symbol[alphabet], byte_to_symbol[_PADDING] = (
        np.arange(1, padding_symbol),
        padding_symbol,
    )

    table = np.ones((edges["target"].max() + 1, width), np.int32)
    root_edges = edges[edges["source"] == 0]
    other_edges = edges[edges["source"] > 0]
    table[0, byte_to_symbol[root_edges["byte"]]] = root_edges["target"] * width * 2 + 1
    table[1:] = table[0]
    table[other_edges["source"], byte_to_symbol[other_edges["byte"]]] = (
        other_edges["target"] * width * 2
    )
    table[:, padding_symbol] = np.arange(len(table)) * width * 2
    return byte_to_symbol, table.ravel()
