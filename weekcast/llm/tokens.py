"""Token ids of whole texts, with each distinct word of a batch encoded only once."""

from __future__ import annotations

import os
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer, pre_tokenizers

# Spark runs a task on every core; the library's own threads would only compete with them.
os.environ["TOKENIZERS_PARALLELISM"] = "false"

#: Bytes of text encoded together: the more, the fewer words come up again; memory grows with it.
BLOCK_BYTES = 8 << 20

# No token crosses the border before a space that a word follows, in tokenizers with GPT-style or word patterns.
_WORD_START = r"( [^\t-\r \x{85}\p{Z}])"
# Words of Latin or Cyrillic letters with plain punctuation, and two such words with a line feed between them.
# Tokens cross no border between letters, punctuation and line feed. Dotted capital I has two letters as its lower case.
_LETTERS = r"[A-Za-zÀ-ÖØ-öø-įı-ɏЀ-ҁҊ-ԣ]+"
_PLAIN = rf"\A ?{_LETTERS}[.,;:!?]*(?:\n{_LETTERS}[.,;:!?]*)?\z"

# Byte-level vocabularies spell printable Latin-1 bytes as themselves and the rest from U+0100 on.
_PRINTABLE = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
_SPELLED = dict(zip(sorted(set(range(256)) - set(_PRINTABLE)), range(256, 512)))


def tokenizer_file(name: str, folder: str | None = None) -> str:
    """Path of a vocabulary file in ``folder``, by default the one that TOKENIZER_DIR names."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


@lru_cache(maxsize=2)
def shared_encoder(path: str, end_id: int | None = None) -> TextEncoder:
    """One encoder for all tasks that a Python worker runs, as loading a vocabulary takes a while."""
    return TextEncoder(path, end_id)


class Ragged:
    """Sequences of numbers, stored end to end."""

    def __init__(self, values: np.ndarray, sizes: np.ndarray):
        self.values, self.sizes = values, sizes
        self.starts = np.cumsum(sizes) - sizes

    def take(self, places: np.ndarray) -> Ragged:
        """The sequences at ``places``, in that order."""
        sizes = self.sizes[places]
        shift = self.starts[places] - (np.cumsum(sizes) - sizes)
        return Ragged(self.values[np.arange(sizes.sum()) + np.repeat(shift, sizes)], sizes)

    def joined(self, offsets: np.ndarray) -> Ragged:
        """Neighbours joined: one sequence for those between each two offsets."""
        ends = np.append(0, np.cumsum(self.sizes))[offsets]
        return Ragged(self.values, np.diff(ends))


class TextEncoder:
    """Encodes texts to the ids that a byte-level BPE tokenizer gives.

    Texts are cut into words, and words into runs of letters and punctuation, by Arrow; the tokenizer sees each
    distinct one once for every ``block_bytes`` of text. Nothing is kept from one block to the next.
    """

    def __init__(self, path: str, end_id: int | None = None, block_bytes: int = BLOCK_BYTES):
        self.tokenizer = Tokenizer.from_file(path)
        self.merges = Tokenizer(self.tokenizer.model)  # merges alone: no normalizer, no text pattern
        self.merges.pre_tokenizer = pre_tokenizers.Split("|", "isolated")
        self.bar = self.merges.encode("|").ids[0]
        one, other = self.tokenizer.encode_batch([" A", "a"], add_special_tokens=False)
        self.folds = one.ids == other.ids  # case and spaces do not matter
        self.end = b"" if end_id is None else np.uint32(end_id).astype("<u4").tobytes()
        self.block_bytes = block_bytes

    def encode(self, texts: pa.Array | list[str | None]) -> list[bytes]:
        """Ids of each text as little-endian unsigned 32-bit integers; a null text counts as empty."""
        texts = pc.fill_null(pa.array(texts, pa.string()) if isinstance(texts, list) else texts, "")
        blocks = np.cumsum(pc.binary_length(texts).to_numpy(zero_copy_only=False), dtype=np.int64) // self.block_bytes
        cuts = [0, *(np.flatnonzero(np.diff(blocks)) + 1).tolist(), len(texts)]
        return [ids for start, end in zip(cuts, cuts[1:]) if end > start for ids in self._block(texts[start:end])]

    def _block(self, texts: pa.Array) -> list[bytes]:
        # A private-use character that no text holds stands for the borders between words.
        mark = next(mark for mark in map(chr, range(0xF0000, 0x110000)) if not pc.any(pc.match_substring(texts, mark)).as_py())
        words = pc.split_pattern(pc.replace_substring_regex(texts, _WORD_START, mark + r"\1"), mark)
        coded = words.flatten().dictionary_encode()
        found = self._words(coded.dictionary).take(coded.indices.to_numpy())
        found = found.joined(_offsets(words))
        data, ends = found.values.astype("<u4").tobytes(), 4 * (found.starts + found.sizes)
        return [data[start:end] + self.end for start, end in zip((4 * found.starts).tolist(), ends.tolist())]

    def _words(self, words: pa.Array) -> Ragged:
        """Ids of each word."""
        plain = pc.match_substring_regex(words, _PLAIN)
        others = self.tokenizer.encode_batch_fast(words.filter(pc.invert(plain)).to_pylist(), add_special_tokens=False)
        others = [one.ids for one in others]
        runs = self._plain_words(words.filter(plain))
        both = Ragged(np.concatenate([runs.values, *[np.array(ids, np.uint32) for ids in others]]),
                      np.concatenate([runs.sizes, np.array([len(ids) for ids in others], np.int64)]))
        plain = plain.to_numpy(zero_copy_only=False)
        return both.take(np.where(plain, np.cumsum(plain) - 1, len(runs.sizes) + np.cumsum(~plain) - 1))

    def _plain_words(self, words: pa.Array) -> Ragged:
        """Ids of words that ``_PLAIN`` describes, from the merges of their distinct runs."""
        if not len(words):
            return Ragged(np.empty(0, np.uint32), np.empty(0, np.int64))
        if self.folds:
            words = pc.utf8_lower(pc.replace_substring(words, " ", ""))
        words = pc.replace_substring_regex(words, r"([.,;:!?]+)", r"|\1")
        words = pc.split_pattern(pc.replace_substring(words, "\n", "|" if self.folds else "|\n|"), "|")
        coded = words.flatten().dictionary_encode()
        runs = pc.binary_join(pa.ListArray.from_arrays([0, len(coded.dictionary)], coded.dictionary), "|")[0].as_py()
        spelled = runs.encode().decode("latin-1").translate(_SPELLED)
        ids = np.array(self.merges.encode_batch_fast([spelled], add_special_tokens=False)[0].ids, np.uint32)
        bars = np.flatnonzero(ids == self.bar)
        found = Ragged(np.delete(ids, bars), np.diff(bars, prepend=-1, append=len(ids)) - 1)
        return found.take(coded.indices.to_numpy()).joined(_offsets(words))


def _offsets(lists: pa.ListArray) -> np.ndarray:
    """Where each list starts among the flattened values, and where the last one ends."""
    offsets = lists.offsets.to_numpy()
    return offsets - offsets[0]
