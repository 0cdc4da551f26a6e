"""Token ids of whole texts, with each distinct word encoded once per Python worker."""

from __future__ import annotations

import os
import re
from functools import lru_cache
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

CHUNK = re.compile(r"[ \n]+(?![^ \n])|[ \n]?[^ \n]+").findall


def BYTE_LEVEL(text: str) -> list[str]:
    """Splits where byte-level BPE splits too, whatever stands around: before a single blank or
    line break that follows other text.

    The blank that begins a chunk is left out, and a chunk that begins with neither blank nor line
    break is marked by a carriage return.
    """
    if "  " in text or "\n " in text or " \n" in text or "\n\n" in text:
        return [c[1:] if c[0] == " " and c[1:2] != "\n" else c if c[0] == "\n" else "\r" + c for c in CHUNK(text)]
    if not text:
        return []
    chunks = text.replace("\n", " \n").split(" ")
    if chunks[0]:
        chunks[0] = "\r" + chunks[0]
        return chunks
    return chunks[1:]


#: For vocabularies that drop white space.
WORD_LEVEL = str.split
#: White space and control characters on which the splitters and the tokenizer may disagree.
UNUSUAL = r"[\x00-\x09\x0B-\x1F\x85\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]"
MOST_WORDS = 1_500_000
#: Most words are Latin letters and perhaps a stop, which both kinds of tokenizer separate.
LATIN = "A-Za-zÀ-ÖØ-öø-ÿ"
SIMPLE = re.compile(f"(\r?)([{LATIN}]+)([.,]?)").fullmatch


def byte_letters() -> dict[int, str]:
    """How byte-level vocabularies spell letters beyond ASCII: each UTF-8 byte as the character of
    that number, or from 256 on if it has no visible one."""
    hidden = [b for b in range(256) if not (33 <= b <= 126 or 161 <= b <= 172 or b >= 174)]
    spelled = {b: chr(256 + hidden.index(b)) if b in hidden else chr(b) for b in range(256)}
    return {c: "".join(spelled[b] for b in chr(c).encode()) for c in range(0xC0, 0x100)} | {32: spelled[32]}


SPELLING = byte_letters()


class _Index(dict):
    """Numbers words in the order in which they first appear."""

    def __init__(self) -> None:
        self.new: list[str] = []

    def __missing__(self, word: str) -> int:
        number = self[word] = len(self)
        self.new.append(word)
        return number


def spread(starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """All positions from each start over its size."""
    before = np.cumsum(sizes) - sizes
    return np.repeat(starts - before, sizes) + np.arange(sizes.sum())


class TextEncoder:
    """Encodes texts with a tokenizer file of the tokenizers library.

    The ids equal those of encoding each whole text at once without adding special tokens:
    ``split`` cuts a text only where the tokenizer cuts it too, and texts with unusual white space, or
    in which a special token is written out, are encoded whole.
    """

    def __init__(self, path: str, split) -> None:
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_file(path)
        special = [re.escape(t.content) for t in self.tokenizer.get_added_tokens_decoder().values()]
        self.whole = "|".join([UNUSUAL, *special])
        self.model = self.tokenizer.model
        self.stops = {stop: self.tokenizer.encode(stop, add_special_tokens=False).ids[0] for stop in ".,"}
        self.split = split
        self._clear()

    def _clear(self) -> None:
        self.index, self.ids = _Index(), np.zeros(0, np.uint32)
        self.starts, self.sizes = np.zeros(0, np.int64), np.zeros(0, np.int64)

    def _source(self, chunk: str) -> str:
        """The text that a chunk of ``split`` stands for."""
        if self.split is WORD_LEVEL or chunk[:1] == "\n":
            return chunk
        return chunk[1:] if chunk[:1] == "\r" else " " + chunk

    def _simple(self, found: list, start: str, letters: str, stop: str) -> list[int]:
        """Ids of a simple word from the tokenizer's model, past its text normalisation; a word
        before a stop may be known without it."""
        if stop:
            number = self.index.get(start + letters, -1)
            known = len(self.starts)
            if 0 <= number < known:
                ids = self.ids[self.starts[number] : self.starts[number] + self.sizes[number]].tolist()
            elif 0 <= number < known + len(found):
                ids = found[number - known]
            else:
                ids = self._simple(found, start, letters, "")
            return [*ids, self.stops[stop]]
        letters = letters.lower() if self.split is WORD_LEVEL else letters if start else " " + letters
        return [t.id for t in self.model.tokenize(letters.translate(SPELLING))]

    def _learn(self) -> None:
        found: list = []
        for word in self.index.new:
            simple = SIMPLE(word)
            found.append(self._simple(found, *simple.groups()) if simple else None)
        other = [i for i, ids in enumerate(found) if ids is None]
        texts = [self._source(self.index.new[i]) for i in other]
        for i, e in zip(other, self.tokenizer.encode_batch(texts, add_special_tokens=False), strict=True):
            found[i] = e.ids
        sizes = np.fromiter(map(len, found), np.int64, len(found))
        flat = np.fromiter(chain.from_iterable(found), np.uint32, int(sizes.sum()))
        self.starts = np.concatenate([self.starts, len(self.ids) + np.cumsum(sizes) - sizes])
        self.sizes = np.concatenate([self.sizes, sizes])
        self.ids = np.concatenate([self.ids, flat])
        self.index.new = []

    def encode(self, texts: pa.Array, end_id: int) -> tuple[np.ndarray, np.ndarray]:
        """Ids of all texts (null: empty), each followed by ``end_id``, and the n+1 bounds."""
        if len(self.index) > MOST_WORDS:
            self._clear()
        texts = pc.fill_null(texts, "")
        whole = np.asarray(pc.match_substring_regex(texts, self.whole))
        words, counts = [], np.zeros(len(texts), np.int64)
        for i, text in enumerate(texts.to_pylist()):
            found = ["\r" * (self.split is BYTE_LEVEL) + text] if whole[i] else self.split(text)
            words += found
            counts[i] = len(found)
        codes = np.fromiter(map(self.index.__getitem__, words), np.int64, len(words))
        if self.index.new:
            self._learn()
        sizes = self.sizes[codes]
        ends = np.concatenate([[0], np.cumsum(sizes)])[np.cumsum(counts)]
        return np.insert(self.ids[spread(self.starts[codes], sizes)], ends, end_id), np.concatenate([[0], ends + np.arange(1, len(texts) + 1)])


@lru_cache(2)
def encoder(path: str, split) -> TextEncoder:
    """The worker's encoder for a tokenizer file."""
    return TextEncoder(path, split)


def tokenizer_file(name: str) -> str:
    """Path of a tokenizer in the folder that the environment variable TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)
