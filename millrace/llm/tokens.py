"""Batch tokenization of text columns, using a per-word cache of token ids."""

import json
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer

from millrace.llm.texts import Texts, counts_to_offsets, list_array

CACHE_BYTES = 48 * 1024 * 1024
CHUNKS_PER_CALL = 512


def _build_letter_end_table() -> np.ndarray:
    """Build a lookup table of byte pairs that end an ASCII alphanumeric or a two-byte UTF-8 letter."""
    table = np.zeros((256, 256), bool)
    table[:, [byte for byte in range(128) if chr(byte).isalnum()]] = True
    table[
        tuple(
            zip(
                *(
                    chr(code_point).encode()
                    for code_point in range(0x80, 0x800)
                    if chr(code_point).isalpha()
                )
            )
        )
    ] = True
    return table


_ENDS_LETTER = _build_letter_end_table()
_STARTS_NEW_TOKEN = bytes(byte < 128 and not chr(byte).isalnum() for byte in range(256))


class Encoder:
    """Caching encoder for a ``tokenizers`` file. Adds no special tokens and treats their strings as plain text.

    Plain byte-level BPE never merges a letter with the ASCII space or punctuation after it, so texts are split at
    those boundaries and each distinct chunk is encoded once and cached. For other tokenizers, each text is one chunk.
    """

    def __init__(self, tokenizer_file: str):
        self._definition = Path(tokenizer_file).read_text(encoding="utf-8")
        config = json.loads(self._definition)
        pre_tokenizer = config["pre_tokenizer"] or {}
        self._cuts_words = (
            (pre_tokenizer.get("type"), pre_tokenizer.get("add_prefix_space"))
            == ("ByteLevel", False)
            and pre_tokenizer.get("use_regex", True)
            and not config["normalizer"]
            and all(token["special"] for token in config["added_tokens"])
        )
        self._tokenizer = None
        self._known = pa.record_batch(
            [[], []],
            pa.schema({"chunk": pa.large_binary(), "ids": pa.list_(pa.uint32())}),
        )

    def _chunk_bounds(self, texts: Texts) -> np.ndarray:
        is_boundary = np.zeros(len(texts.data) + 1, bool)
        is_boundary[texts.bounds] = True
        if self._cuts_words:
            positions = np.flatnonzero(
                texts.translated(_STARTS_NEW_TOKEN)[2:].view(bool)
            )
            is_boundary[
                2
                + positions[
                    _ENDS_LETTER[texts.data[positions], texts.data[positions + 1]]
                ]
            ] = True
        return np.flatnonzero(is_boundary)

    def _tokenize(self, chunks: pa.Array) -> pa.ListArray:
        if self._tokenizer is None:
            self._tokenizer = Tokenizer.from_str(self._definition)
            self._tokenizer.encode_special_tokens = True
            self._tokenizer.no_truncation()
            self._tokenizer.no_padding()
        ids, counts = [], []
        for start in range(0, len(chunks), CHUNKS_PER_CALL):
            batch = [
                chunk.decode(errors="replace")
                for chunk in chunks[start : start + CHUNKS_PER_CALL].to_pylist()
            ]
            encoded = self._tokenizer.encode(
                batch, is_pretokenized=True, add_special_tokens=False
            )
            ids += encoded.ids
            counts += np.bincount(
                np.array(encoded.word_ids, int), minlength=len(batch)
            ).tolist()
        return list_array(np.array(ids, np.uint32), counts_to_offsets(counts))

    def encode(self, column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return a flat array of token ids and the offsets that delimit each text."""
        texts = Texts.of(column)
        bounds = self._chunk_bounds(texts)
        buffers = [None, pa.py_buffer(bounds), pa.py_buffer(texts.data)]
        chunks = pa.Array.from_buffers(
            pa.large_binary(), len(bounds) - 1, buffers
        ).dictionary_encode()

        # Build the hash table on the batch's chunks (the smaller side) and probe it with the cached chunks.
        batch_indices = pc.index_in(self._known["chunk"], chunks.dictionary)
        cache_indices = np.full(len(chunks.dictionary), -1)
        cache_indices[batch_indices.drop_null().to_numpy()] = np.flatnonzero(
            batch_indices.is_valid()
        )
        uncached = chunks.dictionary.filter(cache_indices < 0)
        cache_indices[cache_indices < 0] = len(self._known) + np.arange(len(uncached))
        cache = pa.concat_batches(
            [
                self._known,
                pa.record_batch({"chunk": uncached, "ids": self._tokenize(uncached)}),
            ]
        )
        # Frequent words tend to be cached first, so evict the newer half when the cache is full.
        self._known = cache if cache.nbytes <= CACHE_BYTES else cache[: len(cache) // 2]

        ids = cache["ids"].take(cache_indices).take(chunks.indices)
        return (
            ids.flatten().to_numpy(),
            ids.offsets.to_numpy()[np.searchsorted(bounds, texts.bounds)],
        )
