"""Token ids of whole texts under a tokenizer whose tokens never span white space.

A text's ids are its words' ids in order, so each word is encoded once and then looked up.
"""

from __future__ import annotations

import functools
import gc
import json
import re
from collections.abc import Iterator
from pathlib import Path

import numpy as np
import pyarrow as pa
from tokenizers import Tokenizer

from gaugeline.llm.shingling import string_buffers

SLICE_BYTES = 4 << 20
KEPT_WORDS = 600_000  # a worker keeps between one and two times so many words
# Letters whose lower case and normal form are certain, or marks that no contraction uses.
_PLAIN = re.compile(r"[a-zÀ-ÖØ-öø-ÿ]+|[!-&(-/:-@\[-`{-~]+")
# A full stop or comma between a letter and white space is a run of marks by itself.
_STOP = re.compile(rb"(?<=[a-z])([.,])(?=[ \t-\r]|$)")
_PLAIN_PATTERN = "'s|'t|'re|'ve|'m|'ll|'d|[\\p{L}]+|[\\p{N}]|[^\\s\\p{L}\\p{N}]+"


class WordEncoder:
    """Ids of white-space words as little-endian unsigned 32-bit bytes."""

    def __init__(self, tokenizer_file: str, kept_words: int = KEPT_WORDS):
        self.kept_words = kept_words
        definition = Path(tokenizer_file).read_text()
        self.whole = Tokenizer.from_str(definition)
        self.recent: dict[bytes, bytes] = {}
        self.older: dict[bytes, bytes] = {}
        self.plain = self._without_splitting(json.loads(definition))
        if self.plain:
            vocabulary = self.plain.get_vocab()
            self.ends_word = np.zeros(max(vocabulary.values()) + 1, bool)
            self.ends_word[[i for piece, i in vocabulary.items() if piece.endswith("</w>")]] = True

    @staticmethod
    def _without_splitting(definition: dict) -> Tokenizer | None:
        """The same model for text that is already lower case and split, or None.

        It saves most of the time for plain words. It applies only to tokenizers that split
        text into runs of letters and of marks and end each run with a word-end token.
        """
        steps = (definition.get("pre_tokenizer") or {}).get("pretokenizers", [])
        pattern = steps[0].get("pattern", {}).get("Regex") if steps else None
        if pattern != _PLAIN_PATTERN or definition["model"].get("end_of_word_suffix") != "</w>":
            return None
        definition["normalizer"] = None
        definition["pre_tokenizer"] = {"type": "Sequence", "pretokenizers": [{"type": "WhitespaceSplit"}, *steps[1:]]}
        return Tokenizer.from_str(json.dumps(definition))

    def words(self, text: bytes) -> list[bytes]:
        """White-space words of a text, in lower case and without the stop that ends them."""
        if self.plain and b"<|" not in text:  # special tokens are matched before lower case
            text = _STOP.sub(rb" \1", text.lower())
        return text.split()

    def _encode(self, words: list[bytes]) -> Iterator[tuple[bytes, bytes]]:
        plain, rest = [], []
        for word in words:
            text = word.decode("utf-8")
            if self.plain and _PLAIN.fullmatch(text):
                plain.append((word, text.lower()))
            else:
                rest.append((word, text))
        for start in range(0, len(rest), 10_000):
            part = rest[start:start + 10_000]
            found = self.whole.encode_batch_fast([text for _, text in part], add_special_tokens=False)
            for (word, _), tokens in zip(part, found, strict=True):
                yield word, np.array(tokens.ids, "<u4").tobytes()
        # Plain words end with their only word-end token, so many are encoded as one text.
        for start in range(0, len(plain), 20_000):
            part = plain[start:start + 20_000]
            joined = [" ".join([text for _, text in part[i:i + 100]]) for i in range(0, len(part), 100)]
            ids = np.concatenate([np.array(e.ids, "<u4") for e in self.plain.encode_batch_fast(joined, add_special_tokens=False)])
            ends = ((np.flatnonzero(self.ends_word[ids]) + 1) * 4).tolist()
            data = ids.tobytes()
            for (word, _), first, last in zip(part, [0, *ends[:-1]], ends, strict=True):
                yield word, data[first:last]

    def learn(self, words: set[bytes]) -> dict[bytes, bytes]:
        """A dictionary that holds all the words."""
        missing = words.difference(self.recent)
        if len(self.recent) + len(missing) > self.kept_words:
            self.older, self.recent = self.recent, {}
            missing = words
        found = {w: self.older[w] for w in missing if w in self.older}
        self.recent.update(found)
        gc.disable()  # else it walks through all words again and again; there are no cycles here
        try:
            self.recent.update(self._encode(list(missing.difference(found))))
        finally:
            gc.enable()
        return self.recent


@functools.lru_cache(maxsize=2)
def word_encoder(tokenizer_file: str, kept_words: int = KEPT_WORDS) -> WordEncoder:
    """One encoder for each Python worker and tokenizer, with the words it has met."""
    return WordEncoder(tokenizer_file, kept_words)


def token_ids(column: pa.Array, tokenizer_file: str, kept_words: int = KEPT_WORDS) -> Iterator[bytes]:
    """Each text's ids as little-endian unsigned 32-bit bytes; null texts have none."""
    encoder = word_encoder(tokenizer_file, kept_words)
    data, offsets = string_buffers(column)
    data = memoryview(data)
    first, count = 0, len(column)
    while first < count:
        last = int(np.searchsorted(offsets, offsets[first] + SLICE_BYTES, side="right")) - 1
        last = min(max(last, first + 1), count)
        texts = [encoder.words(bytes(data[offsets[i]:offsets[i + 1]])) for i in range(first, last)]
        ids = encoder.learn(set().union(*texts))
        for words in texts:
            yield b"".join(map(ids.__getitem__, words))
        first = last
