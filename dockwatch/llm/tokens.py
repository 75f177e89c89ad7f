"""Token ids of whole texts, by a public tokenizer file."""

from __future__ import annotations

import os
import re
import struct
from functools import lru_cache

import pyarrow as pa

#: Words whose ids a worker process remembers, about 150 bytes each.
REMEMBERED = 700_000


def tokenizer_file(name: str = "word_bpe_49k.json", folder: str | None = None) -> str:
    """The content of a tokenizer file, read by the caller so that executors need no copy of it."""
    with open(os.path.join(folder or os.environ["TOKENIZER_DIR"], name), encoding="utf-8") as file:
        return file.read()


#: A plain word and the marks after it, which never share a token.
MARKED = re.compile(rb"([a-z0-9]+)([!#$%&*+,.:;?|]+)")


def _packed(ids: list[int]) -> bytes:
    return struct.pack(f"<{len(ids)}I", *ids)


class WordTokenizer:
    """Encodes texts word by word, for tokenizers that fold case and whose tokens never cross white space.

    Most words of a corpus have been seen before, with other marks or another
    case, so only new ones reach the tokenizer and the others are looked up.
    """

    def __init__(self, definition: str):
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        from tokenizers import Tokenizer

        self._tokenizer = Tokenizer.from_str(definition)
        self._known: dict[bytes, bytes] = {}

    def encode(self, texts: list[bytes]) -> list[bytes]:
        """Each text's ids as little-endian 32-bit numbers."""
        # Special tokens such as <|endoftext|> are the one thing in which case counts.
        split = [(text if b"<|" in text else text.lower()).split() for text in texts]
        if len(self._known) > REMEMBERED:
            self._known.clear()
        new = set().union(*split).difference(self._known)
        marked = {word: found.groups() for word in new if (found := MARKED.fullmatch(word))}
        parts = new.difference(marked).union(*marked.values()).difference(self._known)
        # Plain lower-case words need neither folding nor splitting and go straight to the model.
        plain = [part for part in parts if part.isalpha() and part.islower()]
        tokenize = self._tokenizer.model.tokenize
        self._known.update((part, _packed([token.id for token in tokenize(part.decode())])) for part in plain)
        others = list(parts.difference(plain))
        found = self._tokenizer.encode_batch_fast([part.decode() for part in others], add_special_tokens=False)
        self._known.update(zip(others, [_packed(x.ids) for x in found]))
        self._known.update((word, self._known[plain] + self._known[marks]) for word, (plain, marks) in marked.items())
        return [b"".join(map(self._known.__getitem__, words)) for words in split]


@lru_cache(maxsize=2)
def word_tokenizer(definition: str) -> WordTokenizer:
    """One tokenizer for each worker process."""
    return WordTokenizer(definition)


def encoded(column: pa.Array, definition: str, batch: int = 256) -> list[bytes]:
    """The ids of a column of texts; a null text has none."""
    texts = column.fill_null("").cast(pa.large_binary()).to_pylist()
    tokenizer = word_tokenizer(definition)
    return [ids for i in range(0, len(texts), batch) for ids in tokenizer.encode(texts[i:i + batch])]
