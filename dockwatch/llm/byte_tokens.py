"""Byte-level BPE token ids of whole texts, and the bytes that each token stands for."""

from __future__ import annotations

import os
import re
from array import array
from collections.abc import Callable
from functools import lru_cache

import regex

#: Words whose ids a worker process remembers, about 150 bytes each.
REMEMBERED = 700_000

#: How byte-level tokenizers cut text into words before they merge bytes.
WORDS = regex.compile(r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+")

#: A space that does not lead a word. Without one, every space of a text begins a new word.
LOOSE_SPACE = re.compile(rb" (?=[\t-\r\x1c-\x20]|\xc2[\x85\xa0]|\xe1\x9a\x80|\xe2\x80|\xe2\x81\x9f|\xe3\x80\x80|$)")

#: Marks that often follow a word; no token spans both.
MARKS = ",.;:!?"


def vocabulary_file(name: str, folder: str | None = None) -> bytes:
    """The content of a tokenizer file, read by the caller so that executors need no copy of it."""
    with open(os.path.join(folder or os.environ["TOKENIZER_DIR"], name), "rb") as file:
        return file.read()


@lru_cache
def byte_letters() -> str:
    """The letter that stands for each byte in a byte-level vocabulary: printable ones for themselves, the others from U+0100 on."""
    printable = [33 <= b <= 126 or 161 <= b <= 172 or b >= 174 for b in range(256)]
    return "".join(chr(b) if own else chr(256 + printable[:b].count(False)) for b, own in enumerate(printable))


class _Remembered(dict):
    """Values that are worked out when their key is first asked for."""

    def __init__(self, work: Callable):
        self._work = work

    def __missing__(self, key):
        value = self[key] = self._work(key)
        return value


class ByteTokenizer:
    """Encodes texts word by word: words seen before are looked up, only new ones reach the tokenizer.

    ``plain`` makes the names of special tokens inside a text ordinary text;
    otherwise they become those tokens, as the tokenizer's own ``encode`` does.
    """

    def __init__(self, definition: bytes, plain: bool = False, remembered: int = REMEMBERED):
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_buffer(definition)
        self._model, self._remembered = self.tokenizer.model, remembered
        self._special = [] if plain else [token.content.encode() for token in self.tokenizer.get_added_tokens_decoder().values()]
        self._letters = dict(enumerate(byte_letters()))
        self._words = _Remembered(self._word)
        self._spaced = _Remembered(self._after_space)

    def _word(self, word: str) -> bytes:
        tokens = self._model.tokenize(word.encode().decode("latin-1").translate(self._letters))
        return array("I", [token.id for token in tokens]).tobytes()

    def _after_space(self, part: bytes) -> bytes:
        """The ids of a space and what stands between it and the next one."""
        text = part.decode()
        word = text.rstrip(MARKS)
        if not word.isalpha():
            return self._joined(" " + text)
        return self._word(" " + word) if word == text else self._spaced[word.encode()] + self._words[text[len(word):]]

    def _joined(self, text: str) -> bytes:
        return b"".join(map(self._words.__getitem__, WORDS.findall(text)))

    def encode(self, texts: list[bytes]) -> list[bytes]:
        """The ids of each text (in UTF-8) as 32-bit numbers."""
        if len(self._words) + len(self._spaced) > self._remembered:
            self._words.clear()
            self._spaced.clear()
        out = []
        for text in texts:
            if any(name in text for name in self._special):
                out.append(array("I", self.tokenizer.encode(text.decode(), add_special_tokens=False).ids).tobytes())
            elif LOOSE_SPACE.search(text):
                out.append(self._joined(text.decode()))
            else:
                first, *rest = text.split(b" ")
                out.append(b"".join([self._joined(first.decode()), *map(self._spaced.__getitem__, rest)]))
        return out

    def token_bytes(self) -> list[bytes]:
        """The bytes of every token, by id."""
        byte_of = {letter: b for b, letter in enumerate(byte_letters())}
        special = {i: token.content.encode() for i, token in self.tokenizer.get_added_tokens_decoder().items()}
        size = self.tokenizer.get_vocab_size()
        return [special[i] if i in special else bytes(map(byte_of.__getitem__, self.tokenizer.id_to_token(i))) for i in range(size)]


@lru_cache(maxsize=1)
def byte_tokenizer(definition: bytes, plain: bool = False, remembered: int = REMEMBERED) -> ByteTokenizer:
    """One tokenizer for each worker process."""
    return ByteTokenizer(definition, plain, remembered)
