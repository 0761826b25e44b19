"""Token ids of whole texts from a tokenizer file, with a cache of words.

The pre-tokenizers of the supported files (byte-level and word-end BPE) never
join a character with white space that follows it.  So a text can be cut
before each run of white space, and the pieces encoded one by one give the
ids of the whole text.  Most pieces repeat, so few of them reach the encoder.
A new piece is mostly a known word with other punctuation after it; nor do
they join a letter with that, so words and punctuation are kept as well.
"""

from __future__ import annotations

import os
import re
from array import array
from functools import lru_cache
from itertools import islice

import numpy as np

#: Characters that Python takes for white space and the tokenizers do not.
SEPARATORS = re.compile("[\x1c-\x1f]")
PIECES = re.compile(r"\s*\S+|\s+")
#: Punctuation that starts a token of its own after a letter; the apostrophe of contractions does not.
MARKS = "!\"#$%&()*+,-./:;<=>?@[\\]^_`{|}~"


def tokenizer_file(name: str, folder: str | None = None) -> str:
    """Path of a tokenizer file; the folder defaults to ``TOKENIZER_DIR``."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


def pieces_of(text: str) -> list[str]:
    """Cut a text before each run of white space; all pieces together are the text."""
    flat = text.replace("\n", " ")
    if "\0" not in text and " ".join(flat.split()) == flat:  # single blanks only: the fast way
        return text.replace(" ", "\0 ").replace("\n", "\0\n").split("\0")
    return [text] if SEPARATORS.search(text) else PIECES.findall(text)


def is_latin(text: str) -> bool:
    """Whether all characters are below U+0100, where normal form and lower case hold no surprises."""
    return text.isascii() or max(text) < "\u0100"


class TextEncoder:
    """Encodes texts to little-endian unsigned 32-bit ids."""

    def __init__(self, path: str, cached: int = 250_000):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"  # Spark runs one task per core already
        from tokenizers import Tokenizer
        from tokenizers.pre_tokenizers import ByteLevel, CharDelimiterSplit, Sequence

        self.tokenizer = Tokenizer.from_file(path)
        #: Names of special tokens; a text that holds one is encoded whole, as they are found before words are.
        self.names = [t.content for t in self.tokenizer.get_added_tokens_decoder().values()]
        #: A control character that merges with nothing, so that it can stand between pieces.
        self.glue = "\x01" if self.encode_one(" ") else " \x01 "
        (self.mark,) = np.frombuffer(self.encode_one(self.glue), "<u4").tolist()
        #: The same merges for single words, one a line, which need neither normalizing nor splitting.
        self.plain = Tokenizer(self.tokenizer.model)
        self.plain.pre_tokenizer = Sequence([CharDelimiterSplit("\n"), ByteLevel(add_prefix_space=False, use_regex=False)])
        self.folds = self.encode_one(" A") == self.encode_one("a")  # case and white space don't count
        self.cached = cached
        self.ids: dict[str, bytes] = {"": b""}
        self.parts: dict[str, bytes] = {"": b""}

    def encode_one(self, text: str) -> bytes:
        return array("I", self.tokenizer.encode(text, add_special_tokens=False).ids).tobytes()

    def encode(self, texts: list[str]) -> list[bytes]:
        if len(self.ids) > self.cached:  # frequent pieces were met early
            self.ids = dict(islice(self.ids.items(), self.cached // 2))
        if len(self.parts) > 2 * self.cached:
            self.parts = dict(islice(self.parts.items(), self.cached))
        whole = {i: self.encode_one(t) for i, t in enumerate(texts) if any(name in t for name in self.names)}
        cut = [[] if i in whole else pieces_of(t) for i, t in enumerate(texts)]
        codes = [list(map(self.ids.get, pieces)) for pieces in cut]
        gaps = [[i for i, c in enumerate(code) if c is None] if None in code else [] for code in codes]
        self.learn({pieces[i] for pieces, gap in zip(cut, gaps, strict=True) for i in gap})
        for pieces, code, gap in zip(cut, codes, gaps, strict=True):
            for i in gap:
                code[i] = self.ids[pieces[i]]
        return [whole.get(i, b"".join(code)) for i, code in enumerate(codes)]

    def cut(self, piece: str) -> tuple[str, str]:
        """A piece's word and the punctuation after it, which have the ids of the piece one after the other."""
        word = piece.rstrip(MARKS)
        if not word or word[-1] >= "\u0100" or not word[-1].isalpha():
            word = piece
        marks = piece[len(word):]
        return (word.lstrip(" \n").lower() if self.folds and is_latin(word) else word), marks

    def learn(self, new: set[str]) -> None:
        """Encode unseen pieces, their unseen parts many in one call."""
        cut = {p: self.cut(p) for p in new}
        parts = {part for both in cut.values() for part in both if part not in self.parts}
        alone = {p for p in parts if "\x01" in p or p[0] == "'" or p[-1:].isspace() or len(p) > 200}
        self.parts |= {p: self.encode_one(p) for p in alone}
        parts -= alone
        words = {p for p in parts if (p[1:] if p[0] == " " else p).isalpha() and is_latin(p)}
        self.encode_parts(self.plain, list(words), "\n\x01\n")
        self.encode_parts(self.tokenizer, list(parts - words), self.glue)
        known = self.parts
        self.ids |= {p: known[word] + known[marks] for p, (word, marks) in cut.items()}

    def encode_parts(self, tokenizer, parts: list[str], glue: str, together: int = 2000) -> None:
        for at in range(0, len(parts), together):
            some = parts[at:at + together]
            (code,) = tokenizer.encode_batch_fast([glue.join(some)], add_special_tokens=False)
            ids = np.array(code.ids, "<u4")
            ends = (4 * np.flatnonzero(ids == self.mark)).tolist()
            data = ids.tobytes()
            self.parts |= {p: data[a:b] for p, a, b in zip(some, [0, *[e + 4 for e in ends]], [*ends, len(data)], strict=True)}


@lru_cache(maxsize=2)
def encoder(path: str) -> TextEncoder:
    """One encoder per file and worker process, so that its cache serves many tasks."""
    return TextEncoder(path)
