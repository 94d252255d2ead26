"""Token ids of whole texts from a public tokenizer file, with repeated words remembered.

No token of the supported tokenizers crosses the border between two chunks of a text,
so a text's ids are the ids of its chunks in a row, and a chunk that came up before needs
no second encoding.  The memory of chunks is bounded: it has a recent and an older half,
and when the recent one is full, the older one is given up.  What is forgotten is encoded
again when it comes up.  A text that holds the name of a special token is encoded in one
piece, as the tokenizer looks for such names across chunks.

Most new chunks are plain: Latin letters, digits and printable ASCII signs.  Where the tokenizer
cuts them is known, so their pieces go straight to its model, which spares most of the work of a
whole call.  Pieces are remembered too, as many new chunks differ only in the signs after a word.
"""

from __future__ import annotations

import functools
import os
import re
from array import array
from collections.abc import Callable

import numpy as np

# What a byte-level tokenizer splits at: a word with the space before it, or white space.
_WITH_SPACE = re.compile(r" ?\S+|\s+(?!\S)|\s+")
# Control characters that Python counts as white space and the tokenizers do not.
_UNCLEAR = "\x1c\x1d\x1e\x1f"
# Chunks of this length or more are rare and would fill the memory, so they are encoded each time.
_REMEMBERED_LENGTH = 100
_PLAIN = re.compile(r" ?[!-~À-ÿ]+").fullmatch
_LETTERS = "A-Za-zÀ-ÖØ-öø-ÿ"
_ENDINGS = "'(?:[stmd]|re|ve|ll)"
# The pieces of a plain chunk: with a space in front and whole numbers, or single digits.
_PIECES_WITH_SPACE = re.compile(f" ?[{_LETTERS}]+| ?[0-9]+|{_ENDINGS}| ?[^{_LETTERS}0-9 ]+| +").findall
_PIECES = re.compile(f"[{_LETTERS}]+|[0-9]|{_ENDINGS}|[^{_LETTERS}0-9]+").findall


def _byte_letters() -> dict[int, str]:
    """The letters that byte-level models write for the characters of plain chunks."""
    from tokenizers.pre_tokenizers import ByteLevel

    written = ByteLevel(add_prefix_space=False, use_regex=False).pre_tokenize_str
    return {code: written(chr(code))[0][0] for code in [*range(0x20, 0x7F), *range(0xC0, 0x100)]}


class _Memory(dict):
    """Ids of chunks by chunk; ``find`` gives those that are missing."""

    def __init__(self, find: Callable[[str], bytes]):
        super().__init__()
        self._find = find

    def __missing__(self, chunk: str) -> bytes:
        found = self._find(chunk)
        if len(chunk) < _REMEMBERED_LENGTH:
            self[chunk] = found
        return found


class TextEncoder:
    """Encodes texts to arrays of ids (unsigned 16 bit for vocabularies up to 65,536).

    ``keeps_spaces``: whether the tokenizer encodes white space (byte-level) or drops it.
    """

    def __init__(self, path: str, keeps_spaces: bool, remembered: int = 250_000):
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        from tokenizers import Tokenizer

        self._tokenizer = Tokenizer.from_file(path)
        names = [t.content for t in self._tokenizer.get_added_tokens_decoder().values()]
        self._unclear = [*_UNCLEAR, *names]
        self.dtype = np.dtype("<u2" if self._tokenizer.get_vocab_size() <= 1 << 16 else "<u4")
        self._split = _WITH_SPACE.findall if keeps_spaces else str.split
        self._pieces = _PIECES_WITH_SPACE if keeps_spaces else lambda chunk: _PIECES(chunk.lower())
        self._piece_ids = functools.lru_cache(remembered)(self._model_ids(self._tokenizer.model))
        self._remembered = remembered
        self._recent = _Memory(self._find)
        self._older: dict[str, bytes] = {}

    def _model_ids(self, model) -> Callable[[str], bytes]:
        tokenize, dtype, letters = model.tokenize, self.dtype.char, _byte_letters()
        space = letters[ord(" ")]

        def ids(piece: str) -> bytes:
            # Only the space is written differently in ASCII.
            piece = piece.replace(" ", space) if piece.isascii() else piece.translate(letters)
            return array(dtype, [t.id for t in tokenize(piece)]).tobytes()
        return ids

    def _encode(self, texts: list[str]) -> list[bytes]:
        found = self._tokenizer.encode_batch_fast(texts, add_special_tokens=False)
        return [array(self.dtype.char, e.ids).tobytes() for e in found]

    def _find(self, chunk: str) -> bytes:
        """The ids of a chunk that did not come up lately."""
        found = self._older.get(chunk)
        if found is not None:
            return found
        if len(chunk) < _REMEMBERED_LENGTH and (chunk.isascii() and chunk.isprintable() or _PLAIN(chunk)):
            return b"".join(map(self._piece_ids, self._pieces(chunk)))
        return self._encode([chunk])[0]

    def __call__(self, text: str | None) -> np.ndarray:
        if not text:
            return np.zeros(0, self.dtype)
        if any(map(text.__contains__, self._unclear)):
            return np.frombuffer(self._encode([text])[0], self.dtype)
        if len(self._recent) > self._remembered:
            self._older, self._recent = self._recent, _Memory(self._find)
        return np.frombuffer(b"".join(map(self._recent.__getitem__, self._split(text))), self.dtype)


@functools.lru_cache(maxsize=2)
def text_encoder(path: str, keeps_spaces: bool) -> TextEncoder:
    """One encoder per worker process, shared by the tasks that it runs."""
    return TextEncoder(path, keeps_spaces)
