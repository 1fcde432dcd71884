"""Letter runs of many texts as arrays, each distinct word handled once per batch."""

from __future__ import annotations

from dataclasses import dataclass
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

#: Longer letter runs are read as several words.
LONGEST = 24
_BASE = 0x100000001B3


@lru_cache(maxsize=1)
def is_letter() -> np.ndarray:
    return np.array([chr(c).isalpha() for c in range(0x110000)])


def text_keys(texts: list[str]) -> np.ndarray:
    """The key that ``Letters.keys`` gives each (short, lower-case) letter sequence."""
    out = []
    for text in texts:
        key = 0
        for c in text:
            key = (key * _BASE + ord(c)) & (1 << 64) - 1
        out.append(key & (1 << 63) - 1)
    return np.array(out, "i8")


@dataclass
class Letters:
    """The lower-cased letters of the distinct words of some texts, end to end."""

    codes: np.ndarray  # of each letter
    place: np.ndarray  # of each letter in its run, from 0
    word: np.ndarray  # index of each letter's word
    words: int
    use: np.ndarray  # the words of all texts, in order
    bounds: np.ndarray  # offsets of each text in ``use``

    @classmethod
    def of(cls, texts: pa.StringArray) -> Letters:
        split = pc.ascii_split_whitespace(texts.fill_null(""))
        coded = split.flatten().dictionary_encode()
        bounds = np.asarray(split.offsets) - split.offsets[0].as_py()
        distinct = coded.dictionary
        joined = pc.binary_join(pa.ListArray.from_arrays(pa.array([0, len(distinct)], "i4"), distinct), "\n")[0].as_py()
        codes = np.frombuffer(joined.lower().encode("utf-32-le"), "u4")
        letter = is_letter()[codes]
        at = np.flatnonzero(letter)
        first = np.concatenate(([True], np.diff(at) > 1))[: len(at)]
        run = np.flatnonzero(first)
        place = (np.arange(len(at)) - np.repeat(run, np.diff(run, append=len(at)))) % LONGEST
        return cls(codes[at].astype("u8"), place, np.cumsum(codes == 10)[at], len(distinct), np.asarray(coded.indices), bounds)

    def keys(self, longest: int):
        """For 1, 2, ... letters: keys of the sequences that end at each letter. Only those at
        letters whose ``place`` is that number less one, or more, lie within one run."""
        key, power = np.zeros(len(self.codes), "u8"), 1
        for n in range(1, longest + 1):
            key[n - 1 :] += self.codes[: len(self.codes) - n + 1] * np.uint64(power)
            power = power * _BASE & (1 << 64) - 1
            yield n, (key & np.uint64((1 << 63) - 1)).view("i8")

    def sequences(self, longest: int):
        """For 1, 2, ... letters: where such sequences within one run end, and their keys."""
        at, key, power = np.arange(len(self.codes)), np.zeros(len(self.codes), "u8"), 1
        for n in range(1, longest + 1):
            inside = self.place[at] >= n - 1
            at, key = at[inside], key[inside]
            if not len(at):
                return
            key += self.codes[at - n + 1] * np.uint64(power)
            power = power * _BASE & (1 << 64) - 1
            yield n, at, (key & np.uint64((1 << 63) - 1)).view("i8")

    def per_text(self, values: np.ndarray) -> np.ndarray:
        """Sums, for each text, of values given per distinct word."""
        total = np.concatenate((np.zeros((1, *values.shape[1:])), np.cumsum(values[self.use], axis=0)))
        return total[self.bounds[1:]] - total[self.bounds[:-1]]
