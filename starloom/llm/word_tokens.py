"""Encoding text with a tokenizer whose tokens never span words.

White space ends a word for such a tokenizer and leaves no token, so a text's ids are
the ids of its words put together. A corpus repeats its words, so each distinct word
is encoded once per Python worker, in batches, and looked up from then on.
"""

from __future__ import annotations

import functools
import re
import struct

from starloom.llm.corpus import by_size

# Control characters that Python's str.split() takes for white space and tokenizers do not.
_SEPARATORS = re.compile("[\x1c-\x1f]")
# Latin letters, then ASCII punctuation other than an apostrophe. Normalisation leaves them alone.
_PLAIN = re.compile(r"([A-Za-z\u00c0-\u00d6\u00d8-\u00f6\u00f8-\u012f\u0131-\u02af]+)([!-&(-/:-@\[-`{-~]*)")
_PROBES = ("Don't stop", "ab, CD.ef 12x3 (y)", "a-b_c \t\n d'", "x!! *** &&& y", "Ünëçø, ÆŁ...")


def _byte_letters() -> dict[int, str]:
    """How byte-level vocabularies write bytes: printable ones as they are, the rest from U+0100 on."""
    printable = {*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)}
    others = (b for b in range(256) if b not in printable)
    return {b: chr(0x100 + i) for i, b in enumerate(others)}


class WordEncoder:
    """Ids of texts, as little-endian unsigned 32-bit integers in bytes.

    ``path`` names a ``tokenizers`` file. Special strings inside texts are handled as
    that library does by default. Texts are split at white space, and plain words also
    between letters and punctuation, where the tokenizer splits them itself. Tokenizers
    that join these parts are refused.

    ``max_words`` bounds the memory for words seen before; beyond it the encoder
    forgets them and starts again, which changes no result.
    """

    def __init__(self, path: str, max_words: int = 600_000, batch_chars: int = 1 << 20):
        from tokenizers import Tokenizer

        self._tokenizer = Tokenizer.from_file(path)
        self._max_words = max_words
        self._batch_chars = batch_chars
        self._words: dict[str, bytes] = {}
        self._parts: dict[str, bytes] = {}
        special = [t.content for t in self._tokenizer.get_added_tokens_decoder().values()]
        if any(_PLAIN.fullmatch(t) or re.search(r"\s", t) for t in special) or any(
            self._encode([text])[0] != self.ids([text])[0] for text in _PROBES
        ):
            raise ValueError(f"{path} has tokens that span words")

    def _encode(self, texts: list[str]) -> list[bytes]:
        """Batches of about equal size, straight through the library."""
        import numpy as np

        out = []
        for start, end in by_size(texts, self._batch_chars):
            batch = self._tokenizer.encode_batch_fast(texts[start:end], add_special_tokens=False)
            out += [np.array(e.ids, dtype="<u4").tobytes() for e in batch]
        return out

    def _letters(self, word: str) -> bytes:
        """Ids of a word of Latin letters, from the tokenizer's merges alone."""
        written = word.lower()
        if not written.isascii():
            written = written.encode().decode("latin-1").translate(_BYTE_LETTERS)
        ids = [t.id for t in self._tokenizer.model.tokenize(written)]
        return struct.pack(f"<{len(ids)}I", *ids)

    def _learn(self, words: set[str]) -> None:
        known, parts, others = self._words, self._parts, []
        for word in words:
            plain = _PLAIN.fullmatch(word)
            if not plain:
                others.append(word)
                continue
            letters, marks = plain.groups()
            ids = parts.get(letters)
            if ids is None:
                ids = parts[letters] = self._letters(letters)
            if marks:
                if marks not in parts:
                    parts[marks] = self._encode([marks])[0]
                ids += parts[marks]
            known[word] = ids
        known.update(zip(others, self._encode(others)))

    def ids(self, texts: list[str | None]) -> list[bytes]:
        """The ids of each text; none for a text that is null or empty."""
        out: list[bytes] = []
        texts = [t or "" for t in texts]
        for start, end in by_size(texts, self._batch_chars):
            split = [self._split(t) for t in texts[start:end]]
            words = set().union(*split)
            unseen = words.difference(self._words)
            if len(self._words) + len(unseen) > self._max_words:
                self._words, self._parts, unseen = {}, {}, words
            self._learn(unseen)
            get = self._words.__getitem__
            out += [b"".join(map(get, x)) for x in split]
        return out

    @staticmethod
    def _split(text: str) -> list[str]:
        if _SEPARATORS.search(text):
            return re.findall(r"(?:[^\s]|[\x1c-\x1f])+", text)
        return text.split()


_BYTE_LETTERS = _byte_letters()


@functools.lru_cache(maxsize=2)
def word_encoder(path: str) -> WordEncoder:
    """The encoder of this Python process for ``path``."""
    return WordEncoder(path)
