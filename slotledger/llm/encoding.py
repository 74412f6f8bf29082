"""Token ids of many texts with a ``tokenizers`` vocabulary file.

A tokenizer first cuts a text into pieces (words, numbers, punctuation, white space) and then
encodes each by itself. So texts are cut here, with the vocabulary's own rule, and each piece
is encoded once per worker, by the vocabulary's model, and looked up after that. The rule is
spelled out for Latin letters. Texts with other characters or with special tokens in them, and
vocabularies with another rule, pass through the whole tokenizer.
"""

from __future__ import annotations

import functools
import json
import os
import re
from array import array
from collections.abc import Iterator

#: Pieces that one worker remembers before it starts anew.
REMEMBERED = 500_000

#: Latin letters, numbers and white space up to U+024F; everything else there is a mark.
_LETTERS, _NUMBERS, _SPACES = "A-Za-zªµºÀ-ÖØ-öø-ɏ", "0-9²³¹¼-¾", "\t-\r \x85\xa0"
_ENDINGS = "'s|'t|'re|'ve|'m|'ll|'d"
#: Pieces of vocabularies that keep white space, and of those that drop it.
KEEPING = re.compile(f"{_ENDINGS}| ?[{_LETTERS}]+| ?[{_NUMBERS}]+| ?[^{_SPACES}{_LETTERS}{_NUMBERS}]+"
                     f"|[{_SPACES}]+(?![^{_SPACES}])|[{_SPACES}]+")
DROPPING = re.compile(f"{_ENDINGS}|[{_LETTERS}]+|[{_NUMBERS}]|[^{_SPACES}{_LETTERS}{_NUMBERS}]+")
#: Characters beyond that, and U+0130, whose lower case has a combining mark.
_FOREIGN = re.compile("[^\0-įı-ɏ]")
#: The second rule as vocabulary files state it.
_DROPPING_RULE = rf"{_ENDINGS}|[\p{{L}}]+|[\p{{N}}]|[^\s\p{{L}}\p{{N}}]+"


def _byte_letters() -> dict[int, str]:
    """The letter that byte-level vocabularies write for each byte.

    Printable characters of Latin-1 stand for themselves, the other bytes for those from U+0100 on.
    """
    plain = {*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)}
    others = (b for b in range(256) if b not in plain)
    return {b: chr(b) for b in plain} | {b: chr(256 + i) for i, b in enumerate(others)}


class PieceEncoder:
    """Encodes texts to little-endian unsigned 32-bit ids, without added special tokens."""

    def __init__(self, path: str):
        # One task, one core: the library's own threads would compete with other tasks.
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_file(path)
        with open(path, encoding="utf-8") as f:
            spec = json.load(f)
        steps = spec["pre_tokenizer"].get("pretokenizers", [spec["pre_tokenizer"]])
        normal = [n["type"] for n in (spec["normalizer"] or {}).get("normalizers", [])]
        bytewise = steps[-1]["type"] == "ByteLevel" and not steps[-1]["add_prefix_space"]
        self.pieces = None
        if bytewise and len(steps) == 1 and steps[0]["use_regex"] and spec["normalizer"] is None:
            self.pieces = KEEPING
        elif bytewise and len(steps) == 2 and normal == ["NFC", "Replace", "Lowercase"] and (
                steps[0].get("pattern"), steps[0].get("behavior"), steps[0].get("invert")) == ({"Regex": _DROPPING_RULE}, "Removed", True):
            self.pieces = DROPPING
        self.special = [t["content"] for t in spec["added_tokens"]]
        self.letters = _byte_letters()
        self.known: dict[str, bytes] = {}

    def in_pieces(self, text: str) -> bool:
        """Whether the rule for pieces covers this text."""
        return (self.pieces is not None and (text.isascii() or not _FOREIGN.search(text))
                and not any(s in text for s in self.special))

    def _piece_ids(self, piece: str) -> bytes:
        mapped = piece.encode().decode("latin-1").translate(self.letters)
        return array("I", [t.id for t in self.tokenizer.model.tokenize(mapped)]).tobytes()

    def encode(self, texts: list[str | None]) -> Iterator[bytes]:
        """The ids of each text as bytes; a null text has none."""
        known = self.known
        for text in texts:
            text = text or ""
            if not self.in_pieces(text):
                ids = self.tokenizer.encode_batch_fast([text], add_special_tokens=False)[0].ids
                yield array("I", ids).tobytes()
                continue
            pieces = self.pieces.findall(text if self.pieces is KEEPING else text.lower())
            new = set(pieces).difference(known)
            if len(known) + len(new) > REMEMBERED:
                known.clear()
                new = set(pieces)
            for piece in new:
                known[piece] = self._piece_ids(piece)
            yield b"".join(map(known.__getitem__, pieces))


@functools.cache
def piece_encoder(path: str) -> PieceEncoder:
    """The encoder of this worker process; workers are reused between tasks."""
    return PieceEncoder(path)
