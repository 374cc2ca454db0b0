"""Token ids of whole texts, exactly as a tokenizer file gives them, at corpus speed.

Sub-word tokenizers of the byte-pair kind never merge across a space that precedes a
non-space character.  Texts are therefore cut there, each distinct chunk is encoded once
by the tokenizers library, and its ids are reused.  Texts that hold a special string of the
tokenizer go through the library whole.
"""

from __future__ import annotations

import json
import os
import re
from array import array
from collections.abc import Callable, Iterator
from itertools import islice
from unicodedata import is_normalized

import regex
from pyspark import TaskContext

REMEMBERED_CHUNKS = 300_000
_BOUNDARY = re.compile(r" (?=\S)")
_encoders: dict[tuple, object] = {}

# The split rule of byte-level vocabularies, and the letter that stands for each byte in them:
# printable characters of Latin-1 for themselves, the rest from U+0100 on.
_BYTE_LEVEL_WORDS = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
_PRINTABLE = {*range(33, 127), *range(161, 173), *range(174, 256)}
_BYTE_LETTERS = {b: 256 + i for i, b in enumerate(b for b in range(256) if b not in _PRINTABLE)}
_SPACE = chr(_BYTE_LETTERS[32])
_STOPS = frozenset(".,;:!?")


def _word_rule(definition: dict) -> tuple[regex.Pattern | None, bool]:
    """The pattern that finds the words a tokenizer merges, and whether it lowers their case.

    None stands for tokenizers of another build, which encode each chunk themselves.
    """
    split = definition["pre_tokenizer"] or {}
    steps = [n["type"] for n in (definition["normalizer"] or {}).get("normalizers", [])]
    if split.get("type") == "ByteLevel" and split["use_regex"] and not split["add_prefix_space"] and not definition["normalizer"]:
        return regex.compile(_BYTE_LEVEL_WORDS), False
    parts = split.get("pretokenizers", [])
    if [p["type"] for p in parts] == ["Split", "ByteLevel"] and steps == ["NFC", "Replace", "Lowercase"]:
        if parts[0]["behavior"] == "Removed" and parts[0]["invert"] and not parts[1]["use_regex"]:
            return regex.compile(parts[0]["pattern"]["Regex"]), True
    return None, False


def read_tokenizer(folder: str | None, name: str) -> str:
    """The definition in tokenizer file ``name``; the folder defaults to ``TOKENIZER_DIR``."""
    with open(os.path.join(folder or os.environ["TOKENIZER_DIR"], name), encoding="utf-8") as f:
        return f.read()


def load_tokenizer(definition: str):
    """A tokenizer that works in the calling thread only, as Spark tasks share the cores."""
    if TaskContext.get() is not None:
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
    from tokenizers import Tokenizer

    return Tokenizer.from_str(definition)


def per_process(kind: Callable, *args):
    """One object of ``kind`` for these arguments in each Python worker, kept between tasks."""
    key = (kind, *args)
    if key not in _encoders:
        _encoders[key] = kind(*args)
    return _encoders[key]


def release() -> None:
    """Drop the objects kept in this worker; later stages of a job run in the same processes."""
    _encoders.clear()


class Encoder:
    """Encodes texts to little-endian unsigned 32-bit ids, remembering each distinct chunk.

    ``describe`` turns the ids of a chunk into what is remembered of it (the ids themselves
    by default).  At most ``REMEMBERED_CHUNKS`` chunks are kept between calls.
    """

    def __init__(self, definition: str, describe: Callable[[bytes], object] = bytes):
        self.tokenizer = load_tokenizer(definition)
        self.special = tuple(t.content for t in self.tokenizer.get_added_tokens_decoder().values())
        self.describe = describe
        self.pattern, self.lower = _word_rule(json.loads(definition))
        self.chunks: dict[str, object] = {}
        self.words: dict[str, bytes] = {}

    def _whole(self, text: str) -> bytes:
        return array("I", self.tokenizer.encode(text, add_special_tokens=False).ids).tobytes()

    def _merge(self, word: str) -> bytes:
        if word.isascii() and word.removeprefix(" ").isalpha():
            letters = word.replace(" ", _SPACE)
        else:
            letters = word.encode().decode("latin-1").translate(_BYTE_LETTERS)
        return array("I", [t.id for t in self.tokenizer.model.tokenize(letters)]).tobytes()

    def _word(self, word: str) -> bytes:
        ids = self.words.get(word)
        if ids is None:
            self.words[word] = ids = self._merge(word)
        return ids

    def ids(self, chunk: str) -> bytes:
        """The ids of one chunk: its words are merged one by one."""
        if self.pattern is None:
            return self._whole(chunk)
        if self.lower:
            if not chunk.isascii() and ("\u03a3" in chunk or not is_normalized("NFC", chunk)):
                return self._whole(chunk)  # lower case of a capital sigma depends on its place
            chunk = chunk.lower().removeprefix(" ")
        letters = chunk.removeprefix(" ")
        if letters.isalpha():
            return self._word(chunk)
        if letters[-1:] in _STOPS and letters[:-1].isalpha():
            return self._word(chunk[:-1]) + self._word(chunk[-1])
        return b"".join(map(self._word, self.pattern.findall(chunk)))

    def values(self, texts: list[str]) -> Iterator[list]:
        """For each text, what is remembered of its chunks, in order."""
        for known in (self.chunks, self.words):
            if len(known) > REMEMBERED_CHUNKS:  # those met last go: common ones come early
                for text in list(islice(reversed(known), len(known) // 2)):
                    del known[text]
        for text in texts:
            if any(s in text for s in self.special):
                yield [self.describe(self._whole(text))]
                continue
            head, *tail = text.split(" ")
            found = list(map(self.chunks.get, tail))
            if None in found:
                new = [i for i, v in enumerate(found) if v is None]
                # White space at the end of a chunk may belong to a longer run of white space.
                if any(tail[i] != tail[i].strip() or not tail[i] for i in new):
                    head, *tail = _BOUNDARY.split(text)
                    found, new = [None] * len(tail), range(len(tail))
                for i in new:
                    chunk = tail[i]
                    found[i] = self.chunks.get(chunk)
                    if found[i] is None:
                        found[i] = self.describe(self.ids(" " + chunk))
                        if chunk and chunk == chunk.strip():
                            self.chunks[chunk] = found[i]
            yield [self.describe(self.ids(head)), *found]

    def encode(self, texts: list[str]) -> Iterator[bytes]:
        return map(b"".join, self.values(texts))
