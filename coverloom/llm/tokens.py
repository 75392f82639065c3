"""Tokenize text using a vocabulary file from the ``tokenizers`` library.

Byte-level BPE never merges across word boundaries, and most words repeat. Each task therefore splits its texts into
words, encodes each distinct word once, and reassembles the token ids of each text. The result is identical to
encoding the full texts. Other tokenizer types fall back to full-text encoding.
"""

from __future__ import annotations

import os
import re
from collections.abc import Iterable, Iterator
from pathlib import Path

import numpy as np
import pyarrow as pa
from tokenizers import Tokenizer, pre_tokenizers

from coverloom.errors import MissingInputError
from coverloom.llm.arrays import (
    concatenated,
    to_binary_array,
    lengths_to_offsets,
    split_batches,
)

DEFAULT_VOCABULARY = "byte_bpe_50k.json"
# Bytes of text to buffer before deduplicating and encoding its words.
BUFFER_BYTES = 2**25
_WORDS_PER_PHRASE = 32
_PHRASES_PER_CALL = 512


def read_vocabulary(tokenizer_file: str | None = None) -> str:
    """Read a tokenizer file, defaulting to ``DEFAULT_VOCABULARY`` in ``$TOKENIZER_DIR``.

    The content is serialized with the tasks, so the file only needs to exist on the driver.
    """
    path = Path(
        tokenizer_file or Path(os.environ.get("TOKENIZER_DIR", ""), DEFAULT_VOCABULARY)
    )
    if not path.is_file():
        raise MissingInputError(
            f"No tokenizer at {path}; pass tokenizer_file or set TOKENIZER_DIR"
        )
    return path.read_text(encoding="utf-8")


def _word_starts(data: np.ndarray) -> np.ndarray:
    """Return a mask over byte offsets (end included) marking a subset of the byte-level pre-tokenizer's splits."""
    prev_byte, curr_byte = data[:-1], data[1:]
    after_letter = ((prev_byte | 0x20) - ord("a")) < 26
    # Visible ASCII characters and two-byte characters from U+00C0 onwards are never whitespace.
    after_visible = (prev_byte - 0x21) < 0x5E
    after_visible[1:] |= (data[:-2] - 0xC3) < 0x1D
    starts = np.zeros(len(data) + 1, bool)
    starts[1:-1] = after_visible & ((curr_byte == ord(" ")) | (curr_byte == ord("\n")))
    starts[1:-1] |= after_letter & ((curr_byte == ord(".")) | (curr_byte == ord(",")))
    return starts


def _encodes_by_word(tokenizer: Tokenizer) -> bool:
    """Return whether encoding word by word gives the same token ids as encoding the full text."""
    splitter = tokenizer.pre_tokenizer
    is_standard = (
        isinstance(splitter, pre_tokenizers.ByteLevel)
        and splitter.use_regex
        and not splitter.add_prefix_space
    )
    spans_words = any(
        token.lstrip
        or token.rstrip
        or token.single_word
        or re.search("[^!-~]|[.,]", token.content)
        for token in tokenizer.get_added_tokens_decoder().values()
    )
    return is_standard and tokenizer.normalizer is None and not spans_words


class _Encoder:
    def __init__(self, vocabulary: str):
        # Spark already runs one task per core.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        self._tokenizer = Tokenizer.from_str(vocabulary)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        token_to_id = self._tokenizer.get_vocab()
        self._token_bytes = np.zeros(max(token_to_id.values()) + 1, np.int32)
        self._token_bytes[list(token_to_id.values())] = [
            len(token) for token in token_to_id
        ]

    def encode(
        self, text_arrays: list[pa.Array]
    ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield the flattened token ids and per-text offsets for each array of texts."""
        return (
            self._by_word(text_arrays)
            if _encodes_by_word(self._tokenizer)
            else map(self._whole, text_arrays)
        )

    def _whole(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        encodings = self._tokenizer.encode_batch_fast(
            texts.fill_null("").to_pylist(), add_special_tokens=False
        )
        ids = pa.array([encoding.ids for encoding in encodings], pa.list_(pa.int32()))
        return ids.values.to_numpy(), ids.offsets.to_numpy()

    def _by_word(
        self, text_arrays: list[pa.Array]
    ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        words, text_offset_arrays = [], []
        for data, offsets in map(concatenated, text_arrays):
            is_start = _word_starts(data)
            is_start[offsets] = True
            starts = np.flatnonzero(is_start)
            words.append(to_binary_array(data, starts))
            text_offset_arrays.append(np.searchsorted(starts, offsets))

        dict_encoded = pa.concat_arrays(words).dictionary_encode()
        ids_by_word = self._distinct_words(dict_encoded.dictionary)
        for start, text_offsets in zip(
            lengths_to_offsets([len(chunk) for chunk in words]), text_offset_arrays
        ):
            ids = ids_by_word.take(dict_encoded.indices.slice(start, text_offsets[-1]))
            yield ids.values.to_numpy(), ids.offsets.to_numpy()[text_offsets]

    def _distinct_words(self, words: pa.Array) -> pa.ListArray:
        """Return each word's token ids. Words that cannot merge are batched into phrases to reduce tokenizer calls."""
        data, offsets = concatenated(words)
        is_phrase_start = ~_word_starts(data)[offsets]
        is_phrase_start[::_WORDS_PER_PHRASE] = True
        phrases = to_binary_array(data, offsets[is_phrase_start]).cast(pa.string())
        batch_starts = range(0, max(len(phrases), 1), _PHRASES_PER_CALL)
        ids = np.concatenate(
            [
                self._whole(phrases.slice(start, _PHRASES_PER_CALL))[0]
                for start in batch_starts
            ]
        )
        return pa.ListArray.from_arrays(
            np.searchsorted(lengths_to_offsets(self._token_bytes[ids]), offsets), ids
        )


def _buffer_batches(
    batches: Iterable[pa.RecordBatch],
) -> Iterator[list[pa.RecordBatch]]:
    buffer, buffered_bytes = [], 0
    for batch in split_batches(batches):
        buffer.append(batch)
        buffered_bytes += batch.nbytes
        if buffered_bytes >= BUFFER_BYTES:
            yield buffer
            buffer, buffered_bytes = [], 0
    if buffer:
        yield buffer


def encode_batches(
    batches: Iterable[pa.RecordBatch], vocabulary: str, end_id: int
) -> Iterator[tuple[pa.RecordBatch, np.ndarray, np.ndarray]]:
    """Tokenize the ``text`` column, yielding each sub-batch with its token ids and offsets in input order.

    The only special token added is ``end_id`` after each text, so a null or empty text encodes to just that id.
    """
    encoder = None
    for buffer in _buffer_batches(batches):
        encoder = encoder or _Encoder(vocabulary)
        for batch, (ids, offsets) in zip(
            buffer, encoder.encode([batch["text"] for batch in buffer])
        ):
            yield batch, np.insert(ids, offsets[1:], end_id), offsets + np.arange(
                len(offsets)
            )
