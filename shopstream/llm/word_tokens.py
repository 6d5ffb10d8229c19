"""Token ids of texts under a lower-casing BPE tokenizer that marks word ends.

Such a tokenizer drops white space and merges inside words only, so the ids of a text are those of its
words. Each distinct word is encoded once and kept in a bounded cache.
"""

from __future__ import annotations

import json
import re
from array import array

import numpy as np
import pyarrow as pa

from shopstream.llm.words import split_words

CACHED_WORDS = 200_000
WORD_END = b"\xff"  # never part of UTF-8 text
# Words of ASCII and accented Latin letters: lower-casing maps them letter by letter, and Unicode
# composition leaves them as they are. Other words take the tokenizer's own, slower way.
PLAIN = re.compile(r"[!-~À-ÖØ-öø-ÿ]+").fullmatch


def _byte_of() -> dict[str, int]:
    """The byte that each printable stand-in of a byte-level vocabulary means."""
    printable = [*range(33, 127), *range(161, 173), *range(174, 256)]
    others = [b for b in range(256) if b not in printable]
    return {chr(b): b for b in printable} | {chr(256 + i): b for i, b in enumerate(others)}


class WordIds:
    """Ids equal to those that the tokenizers library gives for ``model``, the tokenizer's JSON."""

    def __init__(self, model: str):
        import regex
        import tiktoken
        from tokenizers import Tokenizer

        spec = json.loads(model)
        end, byte = spec["model"]["end_of_word_suffix"], _byte_of()
        special = {t["content"] for t in spec["added_tokens"]}
        ranks = {bytes(map(byte.__getitem__, t.removesuffix(end))) + WORD_END * t.endswith(end): i
                 for t, i in spec["model"]["vocab"].items() if t not in special}
        self.merge = tiktoken.Encoding("words", pat_str=".+", mergeable_ranks=ranks, special_tokens={})._encode_single_piece
        self.pieces = regex.compile(spec["pre_tokenizer"]["pretokenizers"][0]["pattern"]["Regex"]).findall
        self.tokenizer = Tokenizer.from_str(model)
        self.tokenizer.encode_special_tokens = True  # their names in a text are ordinary text
        self.known: dict[str, bytes] = {}

    def _word(self, text: str) -> bytes:
        if PLAIN(text):
            ids = [i for piece in self.pieces(text.lower()) for i in self.merge(piece.encode() + WORD_END)]
        else:
            ids = self.tokenizer.encode(text, add_special_tokens=False).ids
        return array("I", ids).tobytes()

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """All token ids of a column of texts, and where each text's ids start (and the last one's end)."""
        words = split_words(texts)
        if len(self.known) > CACHED_WORDS:
            self.known.clear()
        packed = []
        for word in words.distinct.to_pylist():
            ids = self.known.get(word)
            if ids is None:
                ids = self.known[word] = self._word(word)
            packed.append(ids)
        vocabulary = np.frombuffer(b"".join(packed), "<u4")
        sizes = np.fromiter(map(len, packed), np.int64, len(packed)) // 4
        first = np.cumsum(sizes) - sizes
        lengths = sizes[words.ids]
        ends = np.concatenate([[0], np.cumsum(lengths)])
        places = np.repeat(first[words.ids] - ends[:-1], lengths) + np.arange(ends[-1])
        return vocabulary[places], ends[words.starts]
