"""Tokenize documents and split the token ids into pieces that fit a training sequence."""

import json
import os
from itertools import chain
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import col
from tokenizers import Tokenizer
from tokenizers.pre_tokenizers import ByteLevel

from accesslens.llm.arrays import (
    Batches,
    concat_bytes,
    sizes_to_offsets,
    slice_by_bytes,
    concat_ranges,
    split_bytes,
)
from accesslens.llm.columns import text_or_empty

_PIECES = "doc_id bigint, piece int, start bigint, length bigint, ids binary"
_PORTION_BYTES = 2 << 20
_REMEMBERED_BYTES = 32 << 20
_ENCODED_AT_ONCE = 1 << 14
_WORDS_AT_ONCE = 200


def tokenize_pieces(
    docs: DataFrame, tokenizer_file: str, capacity: int, eos_id: int
) -> DataFrame:
    """Tokenize `docs` (doc_id, text), append `eos_id`, and split any over `capacity` tokens.

    Returns `doc_id`, the zero-based `piece` index, the piece's `start` and `length` in tokens, and
    its `ids` as little-endian 32-bit integers. Only a document's first piece can be shorter than
    `capacity`. A null text is treated as empty and yields just `eos_id`. Every row is encoded, even
    with a null or duplicate doc_id, and other columns are ignored. Special token strings inside
    a text are encoded as ordinary text.

    `tokenizer_file` is a `tokenizers` JSON file. It is broadcast, so executors need no local copy.
    """
    if capacity < 1:
        raise ValueError(f"capacity must be positive, got {capacity}")
    tokenizer_json = Path(tokenizer_file).read_text(encoding="utf-8")
    tokenizer_broadcast = docs.sparkSession.sparkContext.broadcast(
        (tokenizer_json, _get_token_byte_lengths(tokenizer_json))
    )

    def encode(batches: Batches) -> Batches:
        encoder = _CachingEncoder(*tokenizer_broadcast.value, eos_id)
        for batch in batches:
            for chunk in slice_by_bytes(batch["text"], _PORTION_BYTES):
                yield _split_into_pieces(
                    batch["doc_id"][chunk],
                    encoder.encode(batch["text"][chunk]),
                    capacity,
                )

    texts = docs.select(col("doc_id").cast("bigint"), text_or_empty().alias("text"))
    return texts.mapInArrow(encode, _PIECES)


def _get_token_byte_lengths(tokenizer_json: str) -> np.ndarray | None:
    """Return each token's byte length by id, or None unless the tokenizer is plain byte-level BPE.

    In such a tokenizer, no token spans a visible character and the whitespace that follows it.
    """
    config = json.loads(tokenizer_json)
    pre_tokenizer = config.get("pre_tokenizer") or {}
    model = config["model"]
    is_plain_bpe = (
        (pre_tokenizer.get("type"), model.get("type")) == ("ByteLevel", "BPE")
        and pre_tokenizer.get("use_regex", True)
        and not (pre_tokenizer.get("add_prefix_space") or config.get("normalizer"))
        and not any(
            map(
                model.get,
                ("continuing_subword_prefix", "end_of_word_suffix", "dropout"),
            )
        )
        and all(token["special"] for token in config.get("added_tokens", []))
        and model["vocab"].keys() >= set(ByteLevel.alphabet())
    )
    if not is_plain_bpe:
        return None
    return np.bincount(
        list(model["vocab"].values()), list(map(len, model["vocab"]))
    ).astype(int)


class _CachingEncoder:
    """A text encoder that caches each distinct word's token ids when `token_sizes` is given."""

    def __init__(
        self, tokenizer_json: str, token_sizes: np.ndarray | None, eos_id: int
    ):
        # Spark already runs a task on every core.
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        self.tokenizer = Tokenizer.from_str(tokenizer_json)
        self.tokenizer.encode_special_tokens = True
        self.tokenizer.no_truncation()
        self.tokenizer.no_padding()
        self.token_sizes = token_sizes
        self.end = _ids_to_bytes([[eos_id]])
        self.words = self.ids = pa.array([], pa.binary())

    def encode(self, texts: pa.Array) -> pa.Array:
        """Return the token ids of each text, followed by the EOS id."""
        if self.token_sizes is None:
            return pc.binary_join_element_wise(self._tokenize(texts), self.end[0], b"")
        data, offsets = concat_bytes(texts)
        word_offsets = np.sort(
            np.concatenate([offsets, _find_word_ends(data)]), kind="stable"
        )
        words = split_bytes(data, word_offsets).dictionary_encode()
        encodings = pa.concat_arrays([self._recall(words.dictionary), self.end])
        text_ends = np.searchsorted(word_offsets, offsets[1:])
        indices = np.insert(words.indices.to_numpy(), text_ends, len(encodings) - 1)
        ids, id_offsets = concat_bytes(encodings.take(indices))
        return split_bytes(
            ids, id_offsets[np.append(0, text_ends + np.arange(1, len(text_ends) + 1))]
        )

    def _recall(self, distinct_words: pa.Array) -> pa.Array:
        """Look up the token ids of `distinct_words`, encoding only the cache misses."""
        if self.words.nbytes + self.ids.nbytes > _REMEMBERED_BYTES:
            self.words, self.ids = self.words[:0], self.ids[:0]
        input_indices = pc.index_in(self.words, distinct_words).fill_null(-1).to_numpy()
        cache_indices = np.full(len(distinct_words), -1)
        cache_indices[input_indices[input_indices >= 0]] = np.flatnonzero(
            input_indices >= 0
        )
        if len(cache_misses := distinct_words.filter(cache_indices < 0)):
            cache_indices[cache_indices < 0] = len(self.words) + np.arange(
                len(cache_misses)
            )
            self.words = pa.concat_arrays([self.words, cache_misses])
            self.ids = pa.concat_arrays([self.ids, self._tokenize_words(cache_misses)])
            pa.default_memory_pool().release_unused()
        return self.ids.take(cache_indices)

    def _tokenize_words(self, words: pa.Array) -> pa.Array:
        """Return the token ids of each word.

        Words are concatenated where that is safe, which tokenizes twice as fast. The ids are then
        split back into words using the token byte lengths.
        """
        data, offsets = concat_bytes(words)
        is_run_start = ~np.isin(offsets, _find_word_ends(data))
        is_run_start[::_WORDS_AT_ONCE] = True
        ids, _ = concat_bytes(self._tokenize(split_bytes(data, offsets[is_run_start])))
        token_starts = sizes_to_offsets(self.token_sizes[ids.view("<u4")])
        return split_bytes(ids, 4 * np.searchsorted(token_starts, offsets))

    def _tokenize(self, texts: pa.Array) -> pa.Array:
        texts = texts.cast(pa.string())
        encoded_chunks = []
        for chunk in slice_by_bytes(texts, _ENCODED_AT_ONCE):
            encodings = self.tokenizer.encode_batch_fast(
                texts[chunk].tolist(), add_special_tokens=False
            )
            encoded_chunks.append(
                _ids_to_bytes([encoding.ids for encoding in encodings])
            )
        return pa.concat_arrays(encoded_chunks)


def _find_word_ends(data: np.ndarray) -> np.ndarray:
    """Return the offsets where a space or newline follows a visible ASCII character."""
    preceding = np.flatnonzero((data[1:] == ord(" ")) | (data[1:] == ord("\n")))
    return preceding[(data[preceding] > ord(" ")) & (data[preceding] <= ord("~"))] + 1


def _ids_to_bytes(id_lists: list[list[int]]) -> pa.Array:
    ids = np.fromiter(chain.from_iterable(id_lists), "<u4")
    return split_bytes(
        ids.view(np.uint8), 4 * sizes_to_offsets(list(map(len, id_lists)))
    )


def _split_into_pieces(
    doc_ids: pa.Array, encoded: pa.Array, capacity: int
) -> pa.RecordBatch:
    ids, offsets = concat_bytes(encoded)
    token_counts = np.diff(offsets) // 4
    piece_counts = -(-token_counts // capacity)
    rows = np.repeat(np.arange(len(piece_counts)), piece_counts)
    piece = concat_ranges(0, piece_counts)
    ends = token_counts[rows] - (piece_counts[rows] - 1 - piece) * capacity
    lengths = np.minimum(ends, capacity)
    return pa.record_batch(
        {
            "doc_id": doc_ids.take(rows),
            "piece": piece.astype(np.int32),
            "start": ends - lengths,
            "length": lengths,
            "ids": split_bytes(ids, 4 * sizes_to_offsets(lengths)),
        }
    )
