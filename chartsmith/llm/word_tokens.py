"""Fast token ids for a byte-pair vocabulary whose words do not depend on their neighbours."""

from __future__ import annotations

import json
import re
from unicodedata import normalize

import numpy as np
import regex
import tiktoken
from tokenizers import Tokenizer

WORD_END = "</w>"
MARK = "\x01"
# How the character classes of a split pattern read in ``re``, for texts without the
# characters in _RARE: digits other than decimals, and scripts in which classes may differ.
CLASSES = {r"[\p{L}]": r"[^\W\d_]", r"[\p{N}]": r"\d", r"[^\s\p{L}\p{N}]": r"(?:[^\w\s]|_)"}
_RARE = re.compile("[\xb2\xb3\xb9\xbc-\xbe؀-᷿⁰-↏①-\U0010ffff]")
# Blank to Python but not to the definition; the mark; a letter whose lower case depends on its place.
_UNUSUAL = re.compile("[\x1c-\x1f\x01Σ]")


def _byte_of() -> dict[str, int]:
    """The byte behind each printable stand-in of a byte-level vocabulary."""
    printable = [*range(33, 127), *range(161, 173), *range(174, 256)]
    others = [b for b in range(256) if b not in printable]
    return {chr(b): b for b in printable} | {chr(256 + i): b for i, b in enumerate(others)}


class WordTokenizer:
    """Encodes text as a ``tokenizers`` definition with word-end tokens does.

    The definition must compose and lower-case text, drop white space and split words from
    the rest by its own pattern; its merge ranks then go through a faster encoder, with a mark
    in place of the word end.  The few texts with unusual characters go through ``tokenizers``.
    """

    def __init__(self, definition: str):
        spec = json.loads(definition)
        self.reference = Tokenizer.from_str(definition)
        pattern = next(p["pattern"]["Regex"] for p in spec["pre_tokenizer"]["pretokenizers"] if p["type"] == "Split")
        self.split = self.split_plain = regex.compile(pattern).findall
        for ours, theirs in CLASSES.items():
            pattern = pattern.replace(ours, theirs)
        if r"\p" not in pattern:
            self.split_plain = re.compile(pattern).findall
        byte_of, ranks = _byte_of(), {}
        special = {t["content"] for t in spec["added_tokens"]}
        for token, rank in spec["model"]["vocab"].items():
            if token not in special:
                ends = token.endswith(WORD_END)
                ranks[bytes(byte_of[c] for c in token.removesuffix(WORD_END)) + MARK.encode() * ends] = rank
        ranks.setdefault(MARK.encode(), max(spec["model"]["vocab"].values()) + 1 + len(special))
        self.merge = tiktoken.Encoding("words", pat_str=rf"[^{MARK}]*{MARK}", mergeable_ranks=ranks, special_tokens={})

    def encode(self, text: str) -> bytes:
        """Ids of the text as little-endian unsigned 32-bit integers."""
        if _UNUSUAL.search(text):
            ids = self.reference.encode(text, add_special_tokens=False).ids
        else:
            split = self.split_plain if text.isascii() or not _RARE.search(text) else self.split
            ids = self.merge.encode_ordinary(MARK.join([*split(normalize("NFC", text).lower()), ""]))
        return np.array(ids, "<u4").tobytes()
