"""Split texts at guaranteed byte-level BPE token boundaries and cache the result of each chunk.

Most chunks are previously seen words, so caching avoids nearly all of the tokenization work without
changing the output tokens.
"""

from __future__ import annotations

import json
import os
import re
import string
from collections.abc import Callable, Sequence
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from martspark.llm.arrays import pack_binary_array, mix_hash64, unpack_binary_array

# An optional space followed by UTF-8 encoded Latin-1 letters. The pre-tokenizer never splits this.
LATIN_WORD_PATTERN = re.compile(
    rb" ?(?:[A-Za-z]++|\xc3[\x80-\x96\x98-\xb6\xb8-\xbf])++"
)

# Lead bytes of all UTF-8 whitespace characters.
_WHITESPACE_LEAD_BYTES = b"\t\n\v\f\r \xc2\xe1\xe2\xe3"
_PUNCTUATION = b".,;:!?"
_SLOT_BITS = 22


def resolve_tokenizer_path(name: str, directory: str | None = None) -> str:
    """Return the path of a vocabulary file in ``directory`` (default: ``$TOKENIZER_DIR``)."""
    return os.path.join(directory or os.environ["TOKENIZER_DIR"], name)


def read_byte_bpe(path: str) -> dict:
    """The description in a ``tokenizers`` file, which must be of a plain byte-level BPE."""
    spec = json.loads(Path(path).read_text(encoding="utf-8"))
    model = spec["model"]
    pre_tokenizer = spec["pre_tokenizer"] or {}
    unsupported = (
        "dropout",
        "continuing_subword_prefix",
        "end_of_word_suffix",
        "ignore_merges",
    )
    is_supported = (
        model["type"] == "BPE"
        and not any(map(model.get, unsupported))
        and spec["normalizer"] is None
        and pre_tokenizer.get("type") == "ByteLevel"
        and pre_tokenizer.get("use_regex", True)
        and not pre_tokenizer["add_prefix_space"]
        and all(map(_is_self_contained, spec["added_tokens"]))
    )
    if not is_supported:
        raise ValueError(f"{path} is not a plain byte-level BPE tokenizer")
    return spec


def build_byte_alphabet() -> str:
    """Return the byte-to-character mapping of a byte-level vocabulary, indexed by byte value.

    Visible Latin-1 characters map to themselves; other bytes get code points starting at 256.
    """
    extra_code_points = iter(range(256, 512))
    is_visible = [chr(byte).isprintable() and byte != 32 for byte in range(256)]
    return "".join(
        chr(byte if is_visible[byte] else next(extra_code_points))
        for byte in range(256)
    )


class ChunkCache:
    """Applies ``compute`` to text chunks, caching results for up to ``capacity`` short chunks."""

    _LONGEST_KEPT = 24

    def __init__(
        self,
        compute: Callable[[list[bytes]], list[bytes]],
        special_tokens: Sequence[bytes],
        capacity: int = 690_000,
    ) -> None:
        self._compute, self._capacity = compute, capacity
        # Empty slots point to entry 0, a sentinel that never matches a chunk.
        self._entries = np.zeros(2**_SLOT_BITS, np.int32)
        self._known = self._results = pa.array([b""], pa.binary())
        unsafe_lead_bytes = _WHITESPACE_LEAD_BYTES + bytes(
            token[0] for token in special_tokens
        )
        self._solid = bytes(byte not in unsafe_lead_bytes for byte in range(256))
        self._letter = bytes(bytes([byte]).isalpha() for byte in range(256))
        # An apostrophe may start a contraction, and special tokens must never be split.
        safe_punctuation = set(string.punctuation.encode()).difference(
            b"'", *special_tokens
        )
        self._punctuation = bytes(byte in safe_punctuation for byte in range(256))

    def apply(
        self, texts: pa.BinaryArray, dtype: np.dtype
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated chunk results and each text's offsets into them."""
        data, offsets = unpack_binary_array(texts)
        boundaries = self._cuts(data, offsets)
        chunks = pack_binary_array(data, boundaries).dictionary_encode()
        results, result_offsets = unpack_binary_array(
            self._look_up(chunks.dictionary).take(chunks.indices)
        )
        return (
            results.view(dtype),
            result_offsets[np.searchsorted(boundaries, offsets)] // dtype.itemsize,
        )

    def _cuts(self, data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """Return the byte offsets of the chunk boundaries.

        Texts are split before a word's leading space, between a letter and punctuation, and after
        a newline that follows punctuation.
        """
        raw = data.tobytes()
        is_safe_start, is_letter, is_punctuation = (
            np.frombuffer(raw.translate(table), bool)
            for table in (self._solid, self._letter, self._punctuation)
        )
        is_boundary = np.zeros(len(data) + 1, bool)
        is_boundary[:-2] = (data[:-1] == ord(" ")) & is_safe_start[1:]
        is_boundary[1:-1] |= is_letter[:-1] & is_punctuation[1:]
        # Also split between a Latin-1 letter and punctuation. Every character with lead byte 0xC3
        # is a letter, except the multiplication and division signs.
        lead_indices = np.flatnonzero((data[:-2] == 0xC3) & is_punctuation[2:])
        trail_bytes = data[lead_indices + 1]
        is_boundary[
            lead_indices[
                (trail_bytes >> 6 == 2) & (trail_bytes != 0x97) & (trail_bytes != 0xB7)
            ]
            + 2
        ] = True
        is_boundary[2:-1] |= (
            is_punctuation[:-2] & (data[1:-1] == ord("\n")) & is_safe_start[2:]
        )
        is_boundary[offsets] = True
        return np.flatnonzero(is_boundary)

    def _look_up(self, chunks: pa.BinaryArray) -> pa.BinaryArray:
        """Return the results for distinct chunks, converting only cache misses to Python objects.

        Entries are never evicted. Frequent chunks tend to appear early, so they still get a slot.
        """
        slots = _compute_cache_slots(chunks)
        entries = self._entries.take(slots)
        is_miss = pc.not_equal(self._known.take(entries), chunks)
        misses = chunks.filter(is_miss)
        computed = pa.array(
            self._compute(misses.to_numpy(zero_copy_only=False).tolist()), pa.binary()
        )
        miss_indices = np.flatnonzero(is_miss.to_numpy(zero_copy_only=False))
        order = np.arange(len(chunks))
        order[miss_indices] = len(chunks) + np.arange(len(misses))
        results = pa.concat_arrays([self._results.take(entries), computed]).take(order)

        is_cacheable = pc.binary_length(misses).to_numpy() <= self._LONGEST_KEPT
        free_capacity = self._capacity + 1 - len(self._known)
        if len(
            to_cache := np.flatnonzero(is_cacheable & (entries[miss_indices] == 0))[
                :free_capacity
            ]
        ):
            self._entries[slots[miss_indices[to_cache]]] = len(self._known) + np.arange(
                len(to_cache)
            )
            self._known = pa.concat_arrays([self._known, misses.take(to_cache)])
            self._results = pa.concat_arrays([self._results, computed.take(to_cache)])
        return results


def _compute_cache_slots(chunks: pa.BinaryArray) -> np.ndarray:
    """Hash each non-empty chunk to a cache slot using its length and first and last eight bytes."""
    data, offsets = unpack_binary_array(chunks)
    sizes = np.diff(offsets).astype(np.uint64)
    windows = np.ndarray(len(data) + 9, "<u8", np.pad(data, 8), strides=(1,))
    excess_bits = 8 * (8 - np.minimum(sizes, 8))
    prefix = windows[offsets[:-1] + 8] << excess_bits
    suffix = windows[offsets[1:]] >> excess_bits
    return (
        mix_hash64(mix_hash64(prefix) + suffix + sizes) >> (64 - _SLOT_BITS)
    ).astype(np.intp)


def _is_self_contained(added_token: dict) -> bool:
    """Check that an added token fits in one chunk, is not a word and ignores adjacent text."""
    content = added_token["content"].encode()
    return (
        set(content).isdisjoint(b" \n" + _PUNCTUATION)
        and not LATIN_WORD_PATTERN.fullmatch(content)
        and not any(map(added_token.get, ("lstrip", "rstrip", "single_word")))
    )
