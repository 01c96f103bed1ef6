"""Turning texts into token ids with a `tokenizers` file, encoding each distinct word only once."""

from __future__ import annotations

import json
import os
import re
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer

from fleetledger.llm.arrays import sizes_to_offsets, list_sizes
from fleetledger.llm.tasks import iter_slices
from fleetledger.llm.words import TextBuffer

DEFAULT_TOKENIZER = "byte_bpe_50k.json"

_REMEMBERED_WORDS = 600_000
_MAX_CACHED_WORD_BYTES = 64
_BYTES_PER_BATCH = 1 << 16
_TOKEN_IDS_TYPE = pa.list_(pa.uint32())
# The bytes that come before the last one in the UTF-8 of white space beyond ASCII.
_UNICODE_SPACE_PREFIX_BYTES = b"\xc2\x80\x81\x9a\xa0"


def default_tokenizer_path() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], DEFAULT_TOKENIZER)


class Encoder:
    """Gives the ids of `Tokenizer.encode(text, add_special_tokens=False)`.

    A byte-level tokenizer never joins white space to what is before it, nor punctuation to a letter
    before it. Its texts are cut there, and a word's ids are remembered. Any other tokenizer gets
    whole texts. The file is read where the encoder is made, so executors needn't have it.
    """

    def __init__(self, path: str):
        self._definition = Path(path).read_text("utf-8")
        self._by_word = _supports_word_splitting(json.loads(self._definition))
        self._tokenizer: Tokenizer | None = None
        self._memory = _WordCache()

    def encode(self, texts: TextBuffer) -> tuple[np.ndarray, np.ndarray]:
        """The ids of all texts end to end, and the bounds of each text's."""
        cuts = self._cuts(texts)
        buffers = [None, pa.py_buffer(cuts), pa.py_buffer(texts.data)]
        words = pa.Array.from_buffers(
            pa.large_binary(), len(cuts) - 1, buffers
        ).dictionary_encode()
        ids = self._look_up(words.dictionary).take(words.indices)
        bounds = sizes_to_offsets(list_sizes(ids))[np.searchsorted(cuts, texts.bounds)]
        return ids.flatten().to_numpy(), bounds

    def _cuts(self, texts: TextBuffer) -> np.ndarray:
        cut = np.zeros(len(texts.data) + 1, bool)
        if self._by_word and texts.data:
            data = np.frombuffer(texts.data, np.uint8)
            before, after = data[:-1], data[1:]
            solid = before > 0x20
            solid[1:] &= (before[1:] < 0x80) | ~texts.flags(
                _UNICODE_SPACE_PREFIX_BYTES
            )[:-2]
            letter = (before | 0x20) - np.uint8(ord("a")) < 26
            spaced = solid & ((after == ord(" ")) | (after == ord("\n")))
            cut[1:-1] = spaced | letter & (after > 0x20) & (after < ord("A"))
        cut[texts.bounds] = True
        return np.flatnonzero(cut)

    def _look_up(self, words: pa.Array) -> pa.ListArray:
        """The ids of each of some distinct words."""
        known, recalled = self._memory.recall(words)
        new = words.filter(~known)
        encoded = (
            self._tokenize(*part) for part in iter_slices([new], _BYTES_PER_BATCH)
        )
        ids = pa.concat_arrays([recalled, *encoded])
        self._memory.add(new, ids[len(recalled) :])
        return ids.take(
            np.where(known, known.cumsum(), len(recalled) + (~known).cumsum()) - 1
        )

    def _tokenize(self, words: pa.Array) -> pa.ListArray:
        if self._tokenizer is None:
            # A task has one core.
            os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
            self._tokenizer = Tokenizer.from_str(self._definition)
            self._tokenizer.no_truncation()
            self._tokenizer.no_padding()
        texts = TextBuffer.of(words).decoded()
        found = self._tokenizer.encode_batch_fast(texts, add_special_tokens=False)
        return pa.array([encoding.ids for encoding in found], _TOKEN_IDS_TYPE)


class _WordCache:
    """The ids of a bounded number of short words, in flat arrays and not an object for each.

    Entries are in order of arrival, after the empty word. A sorted list of hashes points to them.
    """

    def __init__(self):
        self._words = pa.array([b""], pa.large_binary())
        self._ids = pa.array([[]], _TOKEN_IDS_TYPE)
        self._hashes = TextBuffer.of(self._words).hashes()
        self._entries = np.zeros(1, np.int32)

    def recall(self, words: pa.Array) -> tuple[np.ndarray, pa.ListArray]:
        """Which of the words are remembered, byte for byte, and the ids of those."""
        places = np.searchsorted(self._hashes, TextBuffer.of(words).hashes())
        entries = self._entries.take(places, mode="clip")
        known = np.asarray(pc.equal(self._words.take(entries), words))
        return known, self._ids.take(entries[known])

    def add(self, words: pa.Array, ids: pa.ListArray) -> None:
        short = pc.less_equal(pc.binary_length(words), _MAX_CACHED_WORD_BYTES)
        words = words.filter(short)
        ids = ids.filter(short)
        if not len(words):
            return
        if len(self._words) > _REMEMBERED_WORDS:
            # Common words tend to be met first.
            self._keep_first(_REMEMBERED_WORDS // 2)
        hashes, which = np.unique(TextBuffer.of(words).hashes(), return_index=True)
        places = np.searchsorted(self._hashes, hashes)
        self._hashes = np.insert(self._hashes, places, hashes)
        self._entries = np.insert(self._entries, places, len(self._words) + which)
        self._words = pa.concat_arrays([self._words, words])
        self._ids = pa.concat_arrays([self._ids, ids])

    def _keep_first(self, count: int) -> None:
        kept = self._entries < count
        self._hashes, self._entries = self._hashes[kept], self._entries[kept]
        self._words, self._ids = self._words[:count], self._ids[:count]


def _supports_word_splitting(definition: dict) -> bool:
    """Whether cutting texts as `Encoder` does leaves their ids as they are."""
    splitter = definition.get("pre_tokenizer") or {}
    added = definition["added_tokens"]
    return (
        splitter.get("type") == "ByteLevel"
        and splitter.get("use_regex", True)
        and not splitter["add_prefix_space"]
        and definition.get("normalizer") is None
        and not definition["model"].get("dropout")
        and all(re.fullmatch(r"<\|[A-Za-z_]+\|>", token["content"]) for token in added)
        and not any(
            token["lstrip"] or token["rstrip"] or token["single_word"]
            for token in added
        )
    )
