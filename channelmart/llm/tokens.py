"""Turning texts into token ids inside tasks."""

import json
import os
from collections.abc import Callable
from functools import cached_property
from itertools import chain
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer
from tokenizers.pre_tokenizers import ByteLevel

from channelmart.llm import ragged
from channelmart.llm.words import GOLDEN_GAMMA, read_packed_bytes

DEFAULT_FILE = "byte_bpe_50k.json"
CACHE_SLOT_BITS = 21
MAX_CACHED_IDS = 1 << 24
_CHUNKS_PER_TEXT = 64


class Vocabulary:
    """A tokenizer file, read where the job is submitted and sent along with its tasks.

    Without ``path`` it is ``DEFAULT_FILE`` in the folder that ``TOKENIZER_DIR`` names. The string of a special
    token inside a text becomes that token, unless ``specials_as_text`` is set.
    """

    def __init__(self, path: str | None = None, specials_as_text: bool = False):
        self.definition = Path(
            path or os.path.join(os.environ["TOKENIZER_DIR"], DEFAULT_FILE)
        ).read_text("utf-8")
        self.specials_as_text = specials_as_text
        self.size = max(self.tokenizer().get_vocab().values()) + 1
        self.dtype = np.dtype("<u2" if self.size <= 1 << 16 else "<u4")
        self.token_bytes = _token_bytes(json.loads(self.definition), self.size)

    def tokenizer(self) -> Tokenizer:
        tokenizer = Tokenizer.from_str(self.definition)
        tokenizer.encode_special_tokens = self.specials_as_text
        tokenizer.no_truncation()
        tokenizer.no_padding()
        return tokenizer

    def check_id(self, token_id: int) -> None:
        if not 0 <= token_id < self.size:
            raise ValueError(f"the vocabulary has no id {token_id}")


class Encoder:
    """Gives the ids that the tokenizer gives each whole text, without added special tokens.

    A byte-level tokenizer never joins a word with the white space or punctuation after it. So texts are cut
    there, and only chunks that the task does not remember go through the tokenizer. Others get whole texts.
    """

    def __init__(self, vocabulary: Vocabulary):
        # A task has one core, so the tokenizer's own threads would only take time from other tasks.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        self._vocabulary = vocabulary
        self._tokenizer = vocabulary.tokenizer()
        self._cache = _ChunkCache(vocabulary.dtype)

    def encode(
        self, texts: pa.Array, end_id: int | None = None
    ) -> tuple[np.ndarray, np.ndarray]:
        """The ids of all texts, each followed by ``end_id`` if given, and the bounds of each text's ids."""
        ids, bounds = (
            self._whole(texts)
            if self._vocabulary.token_bytes is None
            else self._by_chunks(texts)
        )
        if end_id is None:
            return ids, bounds
        return np.insert(ids, bounds[1:], end_id), bounds + np.arange(len(bounds))

    def _whole(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        encode = self._tokenizer.encode_batch_fast
        ids = [
            encode([text], add_special_tokens=False)[0].ids
            for text in texts.cast(pa.large_string()).to_pylist()
        ]
        return np.fromiter(
            chain.from_iterable(ids), self._vocabulary.dtype
        ), ragged.sizes_to_bounds(list(map(len, ids)))

    def _by_chunks(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        data, text_bounds = ragged.from_arrow(texts)
        is_cut = _safe_split_points(data)
        is_cut[text_bounds] = True
        cuts = np.flatnonzero(is_cut)
        if self._cache.is_full():
            self._cache = _ChunkCache(self._vocabulary.dtype)
        encoded = self._cache.look_up(data, cuts, self._encode_chunks)
        ids, chunk_bounds = ragged.from_arrow(encoded, self._vocabulary.dtype)
        return ids, chunk_bounds[np.searchsorted(cuts, text_bounds)]

    def _encode_chunks(self, chunks: pa.Array) -> pa.Array:
        """Encode chunks many to a text where it is safe to join them, and part the ids by the bytes they stand for."""
        data, bounds = ragged.from_arrow(chunks)
        is_text_bound = ~_safe_split_points(data)[bounds]
        is_text_bound[::_CHUNKS_PER_TEXT] = True
        ids, _ = self._whole(ragged.to_arrow(data, bounds[is_text_bound]))
        return ragged.to_arrow(
            ids,
            np.searchsorted(
                ragged.sizes_to_bounds(self._vocabulary.token_bytes[ids]), bounds
            ),
        )


class Decoder:
    """Gives the text that some ids stand for, special tokens included. It can be sent along with a job's tasks.

    The ids of a byte-level tokenizer are looked up in a table of their bytes. Others go through the tokenizer.
    """

    def __init__(self, vocabulary: Vocabulary):
        definition = json.loads(vocabulary.definition)
        is_plain = (
            vocabulary.token_bytes is not None
            and (definition["decoder"] or {}).get("type") == "ByteLevel"
        )
        self._vocabulary = vocabulary
        self._spellings = _spellings(definition, vocabulary.size) if is_plain else None

    def decode(self, ids: np.ndarray) -> str:
        if self._spellings is None:
            return self._tokenizer.decode(ids.tolist(), skip_special_tokens=False)
        return (
            ragged.from_arrow(self._spellings.take(ids))[0]
            .tobytes()
            .decode(errors="replace")
        )

    @cached_property
    def _tokenizer(self) -> Tokenizer:
        return self._vocabulary.tokenizer()


class _ChunkCache:
    """The ids of chunks met before. A chunk of up to 15 bytes is its own key, and has one slot that it can be in."""

    def __init__(self, dtype: np.dtype):
        self._slots = np.zeros((1 << CACHE_SLOT_BITS, 3), np.uint64)
        self._ids = bytearray()
        self._bounds = bytearray(8)
        self._dtype = dtype

    def is_full(self) -> bool:
        return len(self._ids) > MAX_CACHED_IDS * self._dtype.itemsize

    def look_up(
        self, data: np.ndarray, cuts: np.ndarray, encode: Callable[[pa.Array], pa.Array]
    ) -> pa.Array:
        """The ids, as bytes, of the chunks between the cuts. ``encode`` is asked once for each that is missing."""
        padded = np.pad(data, (0, 16))
        starts = cuts[:-1]
        sizes = np.diff(cuts)
        head = read_packed_bytes(padded, starts, sizes)
        tail = read_packed_bytes(padded[8:], starts, sizes - 8) << 8 | np.minimum(
            sizes, 16
        ).view(np.uint64)
        slots = (
            (head * GOLDEN_GAMMA + tail) * GOLDEN_GAMMA >> 64 - CACHE_SLOT_BITS
        ).view(np.int64)
        stored_head, stored_tail, entries = self._slots.take(slots, axis=0).T
        missing = np.flatnonzero((stored_head != head) | (stored_tail != tail))

        new = pc.dictionary_encode(ragged.to_arrow(data, cuts).take(missing))
        entries[missing] = self._append(encode(new.dictionary)) + new.indices.to_numpy()
        short = missing[sizes[missing] < 16]
        self._slots[slots[short]] = np.column_stack(
            [head[short], tail[short], entries[short]]
        )
        stored = ragged.to_arrow(
            np.frombuffer(self._ids, np.uint8), np.frombuffer(self._bounds, np.int64)
        )
        return stored.take(entries.astype(np.int32))

    def _append(self, encoded: pa.Array) -> int:
        """Store the ids of further chunks, and return the first one's number."""
        first, (ids, bounds) = len(self._bounds) // 8 - 1, ragged.from_arrow(encoded)
        self._bounds += (bounds[1:] + len(self._ids)).tobytes()
        self._ids += ids.tobytes()
        return first


def _safe_split_points(data: np.ndarray) -> np.ndarray:
    """For each place between bytes, both ends included: whether a byte-level tokenizer surely splits there."""
    before = data[:-2]
    last = data[1:-1]
    following = data[2:]
    # In UTF-8, all white space beyond ASCII has one of these as its last byte but one.
    may_be_space = (last > 0x7F) & (
        (before == 0x80) | (before == 0x81) | (before == 0x9A) | (before == 0xC2)
    )
    space_follows = (
        ((following == ord(" ")) | (following == ord("\n")))
        & (last > ord(" "))
        & ~may_be_space
    )
    mark_follows = (
        ((following == ord(".")) | (following == ord(",")))
        & (last >= ord("a"))
        & (last <= ord("z"))
    )
    is_cut = np.zeros(len(data) + 1, bool)
    is_cut[2:-1] = space_follows | mark_follows
    return is_cut


def _spellings(definition: dict, size: int) -> pa.Array:
    """Each id's bytes. A byte-level vocabulary writes the unprintable ones, in order, as the letters from U+0100 on."""
    unprintable = sorted(set(range(256)) - set(map(ord, ByteLevel.alphabet())))
    as_byte = dict(enumerate(unprintable, start=256))
    vocabulary = definition["model"]["vocab"].items()
    spelled = {
        number: token.translate(as_byte).encode("latin-1", "replace")
        for token, number in vocabulary
    }
    spelled |= {
        token["id"]: token["content"].encode() for token in definition["added_tokens"]
    }
    return pa.array(
        [spelled.get(number, b"") for number in range(size)], pa.large_binary()
    )


def _token_bytes(definition: dict, size: int) -> np.ndarray | None:
    """How many bytes of text each id stands for, if the tokenizer is a plain byte-level one."""
    model = definition["model"]
    splitter = definition["pre_tokenizer"] or {}
    added = definition["added_tokens"]
    is_plain = (
        definition["normalizer"] is None
        and splitter.get("type") == "ByteLevel"
        and splitter.get("use_regex", True)
        and not splitter["add_prefix_space"]
        and not any(
            model.get(option)
            for option in ("dropout", "continuing_subword_prefix", "end_of_word_suffix")
        )
        and all(letter in model["vocab"] for letter in ByteLevel.alphabet())
        and not any(
            token[option]
            for token in added
            for option in ("lstrip", "rstrip", "single_word")
        )
        and not any(mark in token["content"] for token in added for mark in " \n.,")
    )
    if not is_plain:
        return None
    lengths = np.zeros(size, np.int32)
    lengths[list(model["vocab"].values())] = [len(token) for token in model["vocab"]]
    lengths[[token["id"] for token in added]] = [
        len(token["content"].encode()) for token in added
    ]
    return lengths
