"""Fast ids of whole texts from a tokenizer file."""

from __future__ import annotations

import os
import re
import string
from array import array
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

# White space as tokenizers define it; Python's own class has four control characters more.
SPACE = r"\t-\r \x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000"
CHUNKS = re.compile(f"[{SPACE}]*[^{SPACE}]+|[{SPACE}]+")
# Without these, single spaces and line breaks are all the white space there is, and words part at spaces.
OTHER_SPACE = ["  ", " \n", "\n ", *(chr(c) for c in range(1 << 16) if re.match(f"[{SPACE}]", chr(c)) and chr(c) not in " \n")]
UNEVEN = "^[ \n]|" + "|".join(OTHER_SPACE)
PUNCTUATION = string.punctuation.replace("'", "")


def tokenizer_path(name: str, folder: str | None = None) -> str:
    """Path of a tokenizer file; the folder defaults to the environment's ``TOKENIZER_DIR``."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


class TextEncoder(dict):
    """Encodes texts word by word and remembers the words, since natural text repeats them.

    Byte-level and word-level BPE split a text wherever white space follows other
    characters, so a text has exactly the ids of its words (each with the white space
    before it) in a row.  The memory maps a word, with a line break but without a
    space before it, to the bytes of its ids; it holds at most ``remember`` words and starts afresh when full.
    Strings of special tokens inside a text are ordinary text.
    """

    def __init__(self, path: str, remember: int = 1_000_000):
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_file(path)
        self.tokenizer.encode_special_tokens = True
        self.remember = remember
        self.kind = "H" if self.tokenizer.get_vocab_size() <= 1 << 16 else "I"
        self.dtype = np.dtype(self.kind).newbyteorder("<")
        split = self.tokenizer.pre_tokenizer.pre_tokenize_str
        self.tokenize = self.tokenizer.model.tokenize
        self.marks = lru_cache(10_000)(self._ids)
        self.line = self._ids("\n")
        self.lower = self.tokenizer.normalizer is not None
        # How the model spells a space before a word, and each letter up to U+00FF.
        self.space = split(" a")[0][0][:-1]
        self.spelling = {c: split(chr(c))[0][0] for c in range(128, 256) if chr(c).isalpha()}

    def _ids(self, text: str) -> bytes:
        return array(self.kind, self.tokenizer.encode(text, add_special_tokens=False).ids).tobytes()

    def __missing__(self, word: str) -> bytes:
        if word.isascii() and word.isalpha():
            ids = self._spelt(self.space + (word.lower() if self.lower else word))
        else:
            before, line, after = word.partition("\n")
            if before and after:  # words parted by a line break are remembered apart
                return self[before] + self[line + after]
            start, bare = (self.line, after) if line else (b"", word)
            stem = bare.rstrip(PUNCTUATION)
            if not stem.isalpha() or not stem.isascii() and max(stem) > "\xff":
                ids = self._ids(word if line and not before else " " + word)
            elif stem != bare:  # letters and marks are pre-tokens of their own
                ids = self[word[:len(stem) - len(bare)]] + self.marks(bare[len(stem):])
            else:
                spelt = (stem.lower() if self.lower else stem).translate(self.spelling)
                ids = start + self._spelt(spelt if line else self.space + spelt)
        if len(self) >= self.remember:
            self.clear()
        self[word] = ids
        return ids

    def _spelt(self, word: str) -> bytes:
        return array(self.kind, [t.id for t in self.tokenize(word)]).tobytes()

    def encode(self, text: str) -> np.ndarray:
        if any(map(text.__contains__, OTHER_SPACE)):
            ids = [self[x[1:]] if x[0] == " " and x[1:2] != "\n" else self._ids(x) for x in CHUNKS.findall(text)]
        else:
            first, *words = text.split(" ")
            ids = [self._ids(first), *map(self.__getitem__, words)]
        return np.frombuffer(b"".join(ids), self.dtype)

    def encode_all(self, texts: pa.Array) -> list[bytes]:
        """The ids of each text, as :meth:`encode` gives them; a NULL text has none.

        Each different word of all the texts is looked up once, so long batches are cheaper.
        """
        texts, line, nothing = texts.cast(pa.large_string()).fill_null(""), *pa.array(["\n", ""], pa.large_string())
        uneven = pc.match_substring_regex(texts, UNEVEN)
        even = pc.replace_substring(pc.if_else(uneven, nothing, texts), "\n", " \n")
        for _ in range(2):  # line breaks in a row stay together; the second pass joins pairs of them
            even = pc.replace_substring(even, "\n \n", "\n\n")
        # The first word has no space before it either, so it is looked up as the first of a line.
        words = pc.split_pattern(pc.binary_join_element_wise(line, even, nothing), " ")
        found = words.values.dictionary_encode()
        known = pa.array(map(self.__getitem__, found.dictionary.to_numpy(zero_copy_only=False)), pa.large_binary())
        ids = known.take(found.indices)
        ends = np.frombuffer(ids.buffers()[1], np.int64)[words.offsets.to_numpy()].tolist()
        data = memoryview(ids.buffers()[2] or b"")
        out = [bytes(data[a + len(self.line):b]) for a, b in zip(ends, ends[1:])]
        for i in np.flatnonzero(uneven.to_numpy(zero_copy_only=False)).tolist():
            out[i] = self.encode(texts[i].as_py()).tobytes()
        return out


@lru_cache(maxsize=2)
def text_encoder(path: str) -> TextEncoder:
    """One encoder for each worker process, kept from task to task."""
    return TextEncoder(path)
