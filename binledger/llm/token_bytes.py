"""The bytes of a byte-level vocabulary's tokens, and fast encoding of many short stretches of text."""

from __future__ import annotations

import json
import os
from itertools import chain

import numpy as np

from binledger.llm.textbytes import blank_cuts

#: Bytes that the tokenizer gets in one piece; it keeps notes on every token of a piece.
PIECE_BYTES = 64_000


def _byte_level_characters() -> dict[str, int]:
    """The byte that each character of a byte-level vocabulary stands for.

    Printable bytes stand for themselves; the others follow in order from U+0100.
    """
    plain = [*range(33, 127), *range(161, 173), *range(174, 256)]
    others = [b for b in range(256) if b not in plain]
    return {chr(b): b for b in plain} | {chr(256 + i): b for i, b in enumerate(others)}


class Tokens:
    """The bytes of every token of a vocabulary, end to end."""

    def __init__(self, tokens: list[bytes]):
        self.size = np.array([len(t) for t in tokens], np.int64)
        self.start = np.cumsum(self.size) - self.size
        self.data = np.frombuffer(b"".join(tokens), np.uint8)

    def joined(self, ids: np.ndarray) -> np.ndarray:
        """The bytes of the tokens ``ids``."""
        size = self.size[ids]
        ends = np.cumsum(size)
        return self.data[np.arange(ends[-1] if len(ends) else 0) + np.repeat(self.start[ids] - (ends - size), size)]


def flat(lists: list[list[int]]) -> tuple[np.ndarray, np.ndarray]:
    """(all ids, number of ids of each list)."""
    sizes = np.fromiter(map(len, lists), np.int64, len(lists))
    return np.fromiter(chain.from_iterable(lists), np.int64, int(sizes.sum())), sizes


class ByteLevelTokenizer:
    """A byte-level tokenizer, given as JSON. With ``plain``, special tokens inside a text are ordinary text."""

    def __init__(self, tokenizer_json: str, plain: bool = False):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"  # Spark runs a task on each core
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_str(tokenizer_json)
        self.tokenizer.encode_special_tokens = plain
        parsed, byte_of = json.loads(tokenizer_json), _byte_level_characters()
        entries = [b""] * self.tokenizer.get_vocab_size(with_added_tokens=True)
        for token, i in parsed["model"]["vocab"].items():
            entries[i] = bytes(byte_of.get(c, 0) for c in token)
        for token in parsed["added_tokens"]:
            entries[token["id"]] = token["content"].encode()
        self.tokens = Tokens(entries)

    def encode(self, stretches: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
        """(ids of all stretches, number of ids of each).

        Stretches that may stand beside each other without changing each other's tokens are encoded in one piece.
        """
        text = b"".join(stretches)
        size = np.fromiter(map(len, stretches), np.int64, len(stretches))
        ends = np.cumsum(size)
        data = np.frombuffer(text, np.uint8)
        free = np.zeros(len(data) + 1, bool)
        free[blank_cuts(data, np.array([0, len(data)]))] = True
        starts = ends - size
        new_piece = ~free[starts] | (np.diff(starts // PIECE_BYTES, prepend=-1) > 0)
        cuts = [*starts[new_piece].tolist(), len(text)]
        pieces = [text[a:b].decode() for a, b in zip(cuts, cuts[1:], strict=False)]
        ids = np.concatenate([np.array(e.ids, np.int64) for e in map(self._encode, pieces)]) if pieces else np.zeros(0, np.int64)
        last = np.searchsorted(np.cumsum(self.tokens.size[ids]), ends, "right")
        return ids, np.diff(last, prepend=0)

    def _encode(self, piece: str):
        return self.tokenizer.encode_batch_fast([piece], add_special_tokens=False)[0]
