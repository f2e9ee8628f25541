"""Token ids of whole texts, one cached word at a time.

The tokenizers library encodes about a megabyte a second and core.  Nearly all
pieces (words with the space before them, numbers, punctuation) of a text were
seen before, so an Encoder keeps their ids and merges only new ones.  The ids
are those that the library gives for the whole text; tests compare the two.
Texts in Latin letters are split here.  Words with other characters, and whole
texts with special token strings or control characters, go to the library.
"""

from __future__ import annotations

import json
import os
import re
import struct
from collections.abc import Callable
from dataclasses import dataclass

import tiktoken
from tokenizers import Tokenizer

CACHED_PIECES = 600_000
WORD_END = "</w>"
# Stands for the end of a word in the merge table; texts that hold it go to the library.
END_MARK = b"\0"

_LETTERS = "A-Za-zÀ-ÖØ-öø-ÿ"
_SUFFIXES = "'s|'t|'re|'ve|'m|'ll|'d"
# How both kinds of tokenizer split a text of these characters into pieces.
PLAIN = re.compile("[\t\n\r -~À-ÿ]*")
SPACED_PIECES = re.compile(rf"{_SUFFIXES}| ?[{_LETTERS}]+| ?[0-9]+| ?[^\s0-9{_LETTERS}]+|\s+(?!\S)|\s+")
ENDED_PIECES = re.compile(rf"{_SUFFIXES}|[{_LETTERS}]+|[0-9]|[^\s0-9{_LETTERS}]+")
# Other texts are cut into words with the white space before them; no token crosses these cuts.
WORDS = re.compile(r" ?\S+|\s+(?!\S)|\s+")
CONTROLS = re.compile("[\0\x1c-\x1f]")


class Cache(dict):
    """A dict that makes missing values, and starts anew when it is full."""

    def __init__(self, make: Callable, limit: int = CACHED_PIECES):
        super().__init__()
        self.make, self.limit = make, limit

    def __missing__(self, key):
        if len(self) >= self.limit:
            self.clear()
        value = self[key] = self.make(key)
        return value


@dataclass(frozen=True)
class Vocabulary:
    """A tokenizer file in the form that workers get: its text and its merge table."""

    text: str
    ranks: dict[bytes, int]
    word_ends: bool
    specials: tuple[str, ...]

    @property
    def id_bytes(self) -> int:
        return 2 if max(self.ranks.values()) + len(self.specials) < 1 << 16 else 4


def _byte_letters() -> dict[str, int]:
    """The letter that byte-level vocabularies write for each byte: itself if it prints, else the next from 256 on."""
    prints = [b for b in range(256) if 33 <= b <= 126 or 161 <= b <= 255 and b != 173]
    others = [b for b in range(256) if b not in set(prints)]
    return {chr(b): b for b in prints} | {chr(256 + i): b for i, b in enumerate(others)}


def load_vocabulary(path: str | None = None, name: str = "byte_bpe_50k.json") -> Vocabulary:
    """Read a byte-level BPE file of the tokenizers library.

    path is the file; without it, `name` is looked up in the folder that the
    environment variable TOKENIZER_DIR names.  Files whose ids do not follow
    the order of their merges are refused, as their merge table would need more
    than the ids.
    """
    with open(path or os.path.join(os.environ["TOKENIZER_DIR"], name), encoding="utf-8") as f:
        text = f.read()
    spec = json.loads(text)
    model, specials = spec["model"], tuple(t["content"] for t in spec["added_tokens"])
    ends = model.get("end_of_word_suffix") == WORD_END
    vocab = {t: i for t, i in model["vocab"].items() if t not in specials}
    merged = ["".join(m.split(" ") if isinstance(m, str) else m) for m in model["merges"]]
    first = len(vocab) - len(merged)
    if model["type"] != "BPE" or any(vocab.get(t) != first + i for i, t in enumerate(merged)):
        raise ValueError("the tokenizer file is not a byte-level BPE with ids in the order of its merges")
    byte = _byte_letters()
    ranks = {}
    for token, i in vocab.items():
        ended = ends and token.endswith(WORD_END)
        core = token.removesuffix(WORD_END) if ended else token
        ranks[bytes(byte[c] for c in core) + END_MARK * ended] = i
    return Vocabulary(text, ranks, ends, specials)


class Encoder:
    """Whole texts to token ids, as little-endian unsigned 32-bit integers."""

    def __init__(self, vocabulary: Vocabulary):
        self.vocabulary = vocabulary
        self.merges = tiktoken.Encoding("merges", pat_str=".+", mergeable_ranks=vocabulary.ranks, special_tokens={})
        self.library: Tokenizer | None = None
        self.pieces = Cache(self._piece)
        self.words = Cache(self._by_library)

    def _by_library(self, text: str) -> bytes:
        if self.library is None:
            self.library = Tokenizer.from_str(self.vocabulary.text)
        ids = self.library.encode(text, add_special_tokens=False).ids
        return struct.pack(f"<{len(ids)}I", *ids)

    def _piece(self, piece: str) -> bytes:
        ids = self.merges._encode_single_piece(piece.encode() + END_MARK * self.vocabulary.word_ends)
        return struct.pack(f"<{len(ids)}I", *ids)

    def whole(self, text: str) -> bool:
        """Whether only the library can tell how to split this text."""
        return CONTROLS.search(text) is not None or any(s in text for s in self.vocabulary.specials)

    def encode(self, text: str | None) -> bytes:
        """The ids of a text; none for an empty or missing one."""
        if not text:
            return b""
        if self.whole(text):
            return self._by_library(text)
        if PLAIN.fullmatch(text):
            return b"".join(map(self.pieces.__getitem__, self.split(text)))
        return b"".join([b"".join(map(self.pieces.__getitem__, self.split(word))) if PLAIN.fullmatch(word)
                         else self.words[word] for word in WORDS.findall(text)])

    def split(self, text: str) -> list[str]:
        """The pieces of a text of plain characters."""
        return ENDED_PIECES.findall(text.lower()) if self.vocabulary.word_ends else SPACED_PIECES.findall(text)
