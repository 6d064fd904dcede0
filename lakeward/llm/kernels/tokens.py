"""Tokenizes documents into token ids, serialized as little-endian unsigned 32-bit integers."""

from __future__ import annotations

import os
from collections.abc import Iterable, Iterator, Sequence
from itertools import accumulate, pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer

from lakeward.llm.kernels.memory import release_unused_memory

ID_BYTES = 4
# Splitting text into words takes several times its size in memory, so limit how much is split at once.
_BATCH_TEXT_BYTES = 4 << 20
_SLICE_BYTES = _BATCH_TEXT_BYTES // 8
# Size limit of the cache of token ids per word. A larger cache means fewer misses.
_REMEMBERED_BYTES = 24 << 20
_WORDS_PER_CALL = 256
_SEPARATOR = " ~ "
_PIECES_PER_BATCH = 1024
_PIECE_SCHEMA = pa.schema(
    {
        "doc_id": "int64",
        "piece": "int32",
        "start": "int64",
        "length": "int64",
        "ids": "binary",
    }
)


def serialize_ids(ids: Sequence[int]) -> bytes:
    return np.array(ids, "<u4").tobytes()


class Encoder:
    """Encodes texts as serialized token ids."""

    def __init__(self, definition: str):
        self._tokenizer = Tokenizer.from_str(definition)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self._separator = self._ids(_SEPARATOR)
        self._remembered: list[tuple[pa.Array, pa.Array]] = []

    def whole(self, texts: pa.Array | pa.ChunkedArray) -> Iterator[bytes]:
        return (serialize_ids(self._ids(text.as_py())) for text in texts)

    def word_by_word(self, texts: pa.ChunkedArray) -> Iterator[bytes]:
        """Encode texts by tokenizing each distinct word once, reusing ids cached from earlier texts."""
        words = pc.ascii_split_whitespace(texts)
        word_counts = pc.list_value_length(words).to_pylist()
        words = pc.list_flatten(words).dictionary_encode()
        words = words.combine_chunks()
        release_unused_memory()
        ids = self._word_ids(words.dictionary)
        for start, end in pairwise(accumulate(word_counts, initial=0)):
            text_token_ids = ids.take(words.indices[start:end])
            yield text_token_ids.buffers()[2][
                : text_token_ids.total_values_length
            ].to_pybytes()

    def _word_ids(self, words: pa.Array) -> pa.Array:
        """Return the token ids of each of the distinct ``words``, encoding and caching any cache misses."""
        # The most frequent words were cached first, so evict the newest entries.
        while (
            sum(keys.nbytes + ids.nbytes for keys, ids in self._remembered)
            > _REMEMBERED_BYTES
        ):
            del self._remembered[len(self._remembered) // 2 :]
        hit_indices = pc.index_in(
            pa.chunked_array([keys for keys, _ in self._remembered], words.type), words
        )
        cached_ids = pa.chunked_array(
            [ids for _, ids in self._remembered], pa.binary()
        ).filter(hit_indices.is_valid())
        hit_indices = hit_indices.drop_null().to_numpy()
        miss_indices = np.delete(np.arange(len(words)), hit_indices)
        new_words = words.take(miss_indices)
        starts = range(0, len(new_words) + 1, _WORDS_PER_CALL)
        new_ids = pa.concat_arrays(
            [
                self._together(new_words.slice(start, _WORDS_PER_CALL))
                for start in starts
            ]
        )
        self._remembered.append((new_words, new_ids))
        order = np.empty(len(words), np.int32)
        order[np.append(hit_indices, miss_indices)] = np.arange(len(words))
        return pa.concat_arrays([*cached_ids.chunks, new_ids]).take(order)

    def _together(self, words: pa.Array) -> pa.Array:
        """Encode ``words`` in a single tokenizer call, which halves the cost.

        Falls back to one call per word if any word's token ids include the separator's id.
        """
        ids = np.array(self._ids(_SEPARATOR.join([*words.to_pylist(), ""])), "<u4")
        separator_indices = np.flatnonzero(np.isin(ids, self._separator))
        if len(separator_indices) != len(words):
            return pa.array(self.whole(words), pa.binary())
        offsets = np.append(
            0, (separator_indices - np.arange(len(separator_indices))) * ID_BYTES
        ).astype(np.int32)
        buffers = [
            None,
            pa.py_buffer(offsets),
            pa.py_buffer(np.delete(ids, separator_indices)),
        ]
        return pa.Array.from_buffers(pa.binary(), len(words), buffers)

    def _ids(self, text: str) -> list[int]:
        return self._tokenizer.encode_batch_fast([text], add_special_tokens=False)[
            0
        ].ids


def cut_pieces(
    batches: Iterable[pa.RecordBatch],
    definition: str,
    word_by_word: bool,
    end_id: int,
    capacity: int,
) -> Iterator[pa.RecordBatch]:
    """Tokenize each ``(doc_id, text)`` row, append ``end_id`` and split into pieces of at most ``capacity`` tokens."""
    # A task has one core, but by default the tokenizer starts a thread for every core on the machine.
    os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
    yield from _pieces(batches, Encoder(definition), word_by_word, end_id, capacity)
    release_unused_memory()


def _pieces(
    batches: Iterable[pa.RecordBatch],
    encoder: Encoder,
    word_by_word: bool,
    end_id: int,
    capacity: int,
) -> Iterator[pa.RecordBatch]:
    encode = encoder.word_by_word if word_by_word else encoder.whole
    pieces = []
    for docs in _rebatch(batches):
        for doc_id, encoded in zip(
            docs["doc_id"].to_pylist(), encode(docs["text"]), strict=True
        ):
            ids = encoded + serialize_ids([end_id])
            for piece_index, start in enumerate(
                range(0, len(ids) // ID_BYTES, capacity)
            ):
                piece_bytes = ids[start * ID_BYTES : (start + capacity) * ID_BYTES]
                pieces.append(
                    (
                        doc_id,
                        piece_index,
                        start,
                        len(piece_bytes) // ID_BYTES,
                        piece_bytes,
                    )
                )
            if len(pieces) >= _PIECES_PER_BATCH:
                yield pa.record_batch(list(zip(*pieces, strict=True)), _PIECE_SCHEMA)
                pieces = []
    if pieces:
        yield pa.record_batch(list(zip(*pieces, strict=True)), _PIECE_SCHEMA)


def _rebatch(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.Table]:
    """Regroup rows into tables of about ``_BATCH_TEXT_BYTES``, regardless of the input batch size."""
    buffer, buffered_bytes = [], 0
    for batch in batches:
        rows_per_slice = 1 + len(batch) * _SLICE_BYTES // max(batch.nbytes, 1)
        for start in range(0, len(batch), rows_per_slice):
            buffer.append(batch.slice(start, rows_per_slice))
            if (
                buffered_bytes := buffered_bytes + buffer[-1].nbytes
            ) >= _BATCH_TEXT_BYTES:
                yield pa.Table.from_batches(buffer)
                buffer, buffered_bytes = [], 0
    if buffer:
        yield pa.Table.from_batches(buffer)
