"""Encode texts on executors, using a tokenizer file that only needs to exist on the driver."""

from __future__ import annotations

import hashlib
import os
from collections.abc import Callable
from importlib.metadata import version
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import sentencepiece
import tokenizers
from pyspark.sql import SparkSession

from hearthledger.llm.words import to_binary_array, flatten_bytes, hash_spans

BLOCK_BYTES = 2 << 20

Encode = Callable[[pa.Array], pa.ListArray]

_LIBRARIES = {".json": "tokenizers", ".model": "sentencepiece"}
_MAX_FILE_BYTES = 256 << 20
_REMEMBERED_BYTES = 32 << 20
_TEXTS_PER_CALL = 256
_TOKEN_IDS_TYPE = pa.list_(pa.uint32())
_PROBE_TEXT = "It's  a Test,\n of.\nthe   \u00a0 x: 12 3 é \u0301 ΟΔΟΣ 中 文 <|endoftext|> 's !! ?\t end "


class Tokenizer:
    """A tokenizer loaded from a ``.json`` (tokenizers) or ``.model`` (sentencepiece) file.

    A bare file name is resolved against ``folder``, which defaults to the ``TOKENIZER_DIR``
    environment variable. Texts are encoded without truncation, padding or added special tokens.
    Special tokens that appear in a text get the library's default handling.

    Set ``wordwise`` if the tokenizer never merges a word with the whitespace, comma or full stop
    after it, which is true of those that pre-tokenize with a GPT-2 or CLIP pattern. A worker then
    encodes each distinct word once, producing the same ids several times faster. This is validated
    on a probe text, and a mismatch raises ``ValueError``.

    Attributes:
        digest: Fingerprint of the file contents and the library version.
    """

    def __init__(
        self, file: str, folder: str | None = None, wordwise: bool = False
    ) -> None:
        path = Path(folder or os.environ.get("TOKENIZER_DIR", ""), file)
        if path.suffix not in _LIBRARIES:
            raise ValueError(f"{path} is neither a .json nor a .model file")
        if path.stat().st_size > _MAX_FILE_BYTES:
            raise ValueError(f"{path} is too large to send to every executor")
        self._library = _LIBRARIES[path.suffix]
        self._wordwise = wordwise
        self._content = path.read_bytes()
        library_version = f"{self._library} {version(self._library)}\n".encode()
        self.digest = hashlib.sha256(library_version + self._content).hexdigest()
        if wordwise:
            encode = _load_encoder(self._library, self._content)
            probe = pa.array([_PROBE_TEXT])
            if not _CachingWordEncoder(encode)(probe).equals(encode(probe)):
                raise ValueError(f"{path} cannot be applied word by word")

    def loader(self, spark: SparkSession) -> Callable[[], Encode]:
        """Broadcast the tokenizer and return a function that each task calls once for an encoder.

        The encoder maps non-null texts to lists of token ids.
        """
        broadcast = spark.sparkContext.broadcast({"content": self._content})
        library, wordwise = self._library, self._wordwise

        def get_encoder() -> Encode:
            # Workers reuse their copy of a broadcast value across tasks, so cache the encoder in it.
            worker_state = broadcast.value
            if "encode" not in worker_state:
                os.environ["TOKENIZERS_PARALLELISM"] = "false"
                encode = _load_encoder(library, worker_state["content"])
                worker_state["encode"] = (
                    _CachingWordEncoder(encode) if wordwise else encode
                )
            return worker_state["encode"]

        return get_encoder


def _load_encoder(library: str, content: bytes) -> Encode:
    if library == "sentencepiece":
        encode_batch = sentencepiece.SentencePieceProcessor(
            model_proto=content, num_threads=1
        ).encode
    else:
        model = tokenizers.Tokenizer.from_buffer(content)
        model.no_truncation()
        model.no_padding()

        def encode_batch(texts: list[str]) -> list[list[int]]:
            return [
                encoding.ids
                for encoding in model.encode_batch_fast(texts, add_special_tokens=False)
            ]

    def encode(texts: pa.Array) -> pa.ListArray:
        batches = (
            texts.slice(i, _TEXTS_PER_CALL)
            for i in range(0, len(texts), _TEXTS_PER_CALL)
        )
        chunks = [
            pa.array(encode_batch(batch.to_pylist()), _TOKEN_IDS_TYPE)
            for batch in batches
        ]
        return pa.chunked_array(chunks, _TOKEN_IDS_TYPE).combine_chunks()

    return encode


class _CachingWordEncoder:
    """Encodes the distinct words in each block, caching roughly the first million words seen."""

    def __init__(self, encode: Encode) -> None:
        self._encode = encode
        self._words = pa.array([b""])
        self._ids = pa.array([[]], _TOKEN_IDS_TYPE)
        # Sorted word hashes and their cache rows. A trailing sentinel keeps searches in bounds.
        self._hashes = np.full(1, 2**64 - 1, np.uint64)
        self._rows = np.zeros(1, np.int32)

    def __call__(self, texts: pa.Array) -> pa.ListArray:
        data, text_bounds = flatten_bytes(texts)
        split_offsets = _find_split_offsets(data, text_bounds)
        dict_encoded = pc.dictionary_encode(to_binary_array(data, split_offsets))
        ids = self._ids_of(dict_encoded.dictionary).take(dict_encoded.indices)
        offsets = ids.offsets.take(np.searchsorted(split_offsets, text_bounds))
        return pa.ListArray.from_arrays(offsets, ids.values)

    def _ids_of(self, words: pa.Array) -> pa.ListArray:
        data, bounds = flatten_bytes(words)
        hashes = hash_spans(data, bounds[:-1], bounds[1:])
        order = np.argsort(hashes)
        positions = np.searchsorted(self._hashes, hashes[order])
        rows = self._rows[positions]
        is_cached = pc.equal(self._words.take(rows), words.take(order)).to_numpy(
            zero_copy_only=False
        )
        misses = order[~is_cached]
        new_ids = self._encode(words.take(misses).cast(pa.string()))
        ids = pa.concat_arrays([self._ids.take(rows[is_cached]), new_ids])
        if self._words.nbytes + self._ids.nbytes < _REMEMBERED_BYTES:
            new_rows = len(self._words) + np.arange(len(misses))
            self._hashes = np.insert(
                self._hashes, positions[~is_cached], hashes[misses]
            )
            self._rows = np.insert(self._rows, positions[~is_cached], new_rows)
            self._words = pa.concat_arrays([self._words, words.take(misses)])
            self._ids = pa.concat_arrays([self._ids, new_ids])
            pa.default_memory_pool().release_unused()
        return ids.take(np.argsort(np.concatenate([order[is_cached], misses])))


def _find_split_offsets(data: np.ndarray, text_bounds: np.ndarray) -> np.ndarray:
    """Return the byte offsets of text boundaries and unambiguous word boundaries.

    A word ends before a space or line feed that follows printable ASCII or U+00C0 to U+07FF (UTF-8
    lead bytes 0xC3 to 0xDF), and before a comma or full stop that follows an ASCII letter.
    """
    is_printable = (data > 0x20) & (data < 0x7F)
    is_printable[1:] |= (data[:-1] >= 0xC3) & (data[:-1] <= 0xDF)
    is_letter = ((data | 0x20) >= ord("a")) & ((data | 0x20) <= ord("z"))
    is_space = (data == ord(" ")) | (data == ord("\n"))
    is_punctuation = (data == ord(",")) | (data == ord("."))
    is_split = np.zeros(len(data) + 1, bool)
    is_split[1:-1] = (
        is_printable[:-1] & is_space[1:] | is_letter[:-1] & is_punctuation[1:]
    )
    is_split[text_bounds] = True
    return np.flatnonzero(is_split)
