"""Token ids of whole texts, from a tokenizer file of the ``tokenizers`` library."""

from __future__ import annotations

import os
import re
import string
import struct
from collections.abc import Callable, Iterable, Iterator

import numpy as np

from tidewater.llm.shared import kept

#: Words whose ids stay known, at least; up to twice as many are held.
_KNOWN_WORDS = 150_000

#: Lower-case Latin letters that Unicode normalisation leaves as they are.
_PLAIN = "a-z\xdf-\xf6\xf8-\xff"
_is_plain = re.compile(f"[{_PLAIN}]+").fullmatch
_MARKS = string.punctuation.encode()


def tokenizer_file(name: str, folder: str | None = None) -> str:
    """Path of a vocabulary file in ``folder``, by default the one TOKENIZER_DIR names."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


class _Known(dict):
    """Results of a function, made when first asked for.

    When full, it starts anew but keeps what it held to look in, so results in frequent use are never made again."""

    def __init__(self, make: Callable[[bytes], bytes], most: int = _KNOWN_WORDS):
        super().__init__()
        self._make, self._most, self._before = make, most, {}

    def __missing__(self, key: bytes) -> bytes:
        value = self._before.get(key)
        if value is None:
            value = self._make(key)
        if len(self) >= self._most:
            self._before = dict(self)
            self.clear()
        self[key] = value
        return value


class TextEncoder:
    """Encodes whole texts, asking the tokenizer's model once for each distinct word.

    That is exact for byte-level tokenizers that ignore case and white space and never
    join letters with punctuation into one token; ``__init__`` refuses others.  Ids of words are
    kept between calls, up to a fixed number of words."""

    def __init__(self, path: str):
        from tokenizers import Tokenizer
        from tokenizers.pre_tokenizers import ByteLevel

        self._tokenizer = Tokenizer.from_file(path)
        self._model = self._tokenizer.model
        self._code = "H" if self._tokenizer.get_vocab_size() <= 1 << 16 else "I"
        self.dtype = np.dtype(f"<{self._code}")
        self._known = _Known(self._ids)
        self._letters = _Known(self._letter_ids)
        self._marks = _Known(lambda marks: self._whole(marks.decode()))
        split = ByteLevel(add_prefix_space=False, use_regex=False).pre_tokenize_str
        letters = [chr(code) for code in range(256) if re.match(f"[{_PLAIN}]", chr(code))]
        self._as_bytes = str.maketrans({letter: split(letter)[0][0] for letter in letters if ord(letter) > 127})
        for sample in ("One  two,\nthree.Four", "".join(letters) + "!", "It's \u00c9t\u00e9-5 (No)"):
            if b"".join(map(self._ids, sample.encode().split())) != self._whole(sample):
                raise ValueError(f"{path}: its tokens depend on case or white space, or join letters and punctuation")

    def _packed(self, ids: list[int]) -> bytes:
        return struct.pack(f"<{len(ids)}{self._code}", *ids)

    def _whole(self, text: str) -> bytes:
        return self._packed(self._tokenizer.encode(text, add_special_tokens=False).ids)

    def _ids(self, word: bytes) -> bytes:
        """Ids of text without white space."""
        letters = word.rstrip(_MARKS)
        ids = self._letters[letters.lower()]
        if not ids:  # not plain letters
            return self._whole(word.decode())
        return ids + self._marks[word[len(letters):]] if len(letters) < len(word) else ids

    def _letter_ids(self, letters: bytes) -> bytes:
        """Ids of plain letters, straight from the model; nothing for other text."""
        text = letters.decode()
        if not letters.isalpha():  # not ASCII letters alone
            text = text.lower()
            if not _is_plain(text):
                return b""
            text = text.translate(self._as_bytes)
        return self._packed([token.id for token in self._model.tokenize(text)])

    def encode(self, texts: Iterable[bytes], end_id: int | None = None) -> Iterator[np.ndarray]:
        """Ids of each UTF-8 text in turn, with ``end_id`` appended."""
        end = b"" if end_id is None else np.array([end_id], dtype=self.dtype).tobytes()
        for text in texts:
            yield np.frombuffer(b"".join(map(self._known.__getitem__, text.split())) + end, dtype=self.dtype)


def encoder(path: str) -> TextEncoder:
    """The encoder of a file, loaded once in each Python worker and kept until other work begins there."""
    return kept(path, lambda: TextEncoder(path))
