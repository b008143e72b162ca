"""Byte-level BPE ids of whole texts, with each distinct word encoded once per worker."""

from __future__ import annotations

import functools
import os
import re

import numpy as np

from loanrisk.llm.worker_memory import keep_only

# Unicode white space, as the byte-level split pattern sees it.
_SPACE = r"\t-\r \x85\xa0  -     　"
# Pieces end where the tokenizer's own split pattern always ends one: before white
# space (a single space stays with the word after it), and between a Latin word
# and common punctuation.
_PIECES = re.compile(
    rf" ?[A-Za-z\xc0-\xd6\xd8-\xf6\xf8-ɏ]+(?![^{_SPACE},.;:!?#%&*$|)])"
    rf"| ?[^{_SPACE}]+|[{_SPACE}]+(?![^{_SPACE}])|[{_SPACE}]+"
)
_MAX_CACHED = 1_500_000


class ByteTokens:
    """Encodes texts to little-endian id bytes with a ``tokenizers`` byte-level BPE.

    A text is cut where the tokenizer itself would cut it, and only pieces not
    met before go through the library.  Texts that spell out a special token are
    encoded whole.
    """

    def __init__(self, tokenizer_json: str):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_str(tokenizer_json)
        vocab = self.tokenizer.get_vocab()
        self.dtype = np.dtype("<u2") if max(vocab.values()) < 1 << 16 else np.dtype("<u4")
        self.starts_word = np.zeros(max(vocab.values()) + 1, bool)
        self.starts_word[[i for token, i in vocab.items() if token.startswith("Ġ")]] = True
        self.special = [t.content for t in self.tokenizer.get_added_tokens_decoder().values()]
        self.cache: dict[str, bytes] = {}

    def _whole(self, text: str) -> bytes:
        return np.array(self.tokenizer.encode(text, add_special_tokens=False).ids, self.dtype).tobytes()

    def _learn(self, pieces: set[str]) -> None:
        spaced = [p for p in pieces if p[0] == " " and len(p) > 1 and not p.isspace()]
        for at in range(0, len(spaced), 8192):
            words = spaced[at : at + 8192]
            ids = np.array(self.tokenizer.encode("".join(words), add_special_tokens=False).ids, self.dtype)
            bounds = (np.append(np.flatnonzero(self.starts_word[ids]), len(ids)) * self.dtype.itemsize).tolist()
            data = ids.tobytes()
            self.cache.update(zip(words, [data[a:b] for a, b in zip(bounds, bounds[1:])], strict=True))
        for piece in pieces.difference(spaced):
            self.cache[piece] = self._whole(piece)

    def encode(self, texts: list[str | None]) -> list[bytes]:
        """Id bytes of each text; a null or empty text has none."""
        keep_only(self.cache, _MAX_CACHED)
        out: list[bytes] = []
        for text in texts:
            if not text:
                out.append(b"")
            elif any(s in text for s in self.special):
                out.append(self._whole(text))
            else:
                pieces = _PIECES.findall(text)
                unknown = set(pieces).difference(self.cache)
                if unknown:
                    self._learn(unknown)
                out.append(b"".join(map(self.cache.__getitem__, pieces)))
        return out


@functools.lru_cache(maxsize=2)
def byte_tokens(tokenizer_json: str) -> ByteTokens:
    """One encoder per worker process and tokenizer."""
    return ByteTokens(tokenizer_json)
