"""Byte-pair encoding and decoding by forced boundaries.

A byte pair that occurs inside no vocabulary token can never be merged, so a word may be
cut there and its fragments encoded on their own. The ids of a text are the fragments' ids
in order. Words repeat, so each distinct word of a batch is encoded once.

The vocabulary file is a byte-level BPE in the ``tokenizers`` JSON format with word-end
marks, whose pre-tokenizer drops white space (so words are independent of each other).
"""

from __future__ import annotations

import json
import os
import re
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from featurelake.llm.common import LongTable

#: Outside these, case, composition and class of a character are left to the library.
_NOT_PLAIN = "[^!-~À-ÿ]"
_PLAIN_PRE_TOKEN = re.compile("'s|'t|'re|'ve|'m|'ll|'d|[a-zß-öø-ÿ]+|[0-9]|[^a-zß-öø-ÿ0-9\n]+")
_NONE = np.int32(2**31 - 1)


def byte_characters() -> dict[int, str]:
    """The character that stands for each byte in byte-level vocabularies: itself if printable."""
    shown = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    hidden = [b for b in range(256) if b not in shown]
    return {b: chr(b) for b in shown} | {b: chr(256 + i) for i, b in enumerate(hidden)}


class FragmentCodec:
    """Encodes and decodes with one vocabulary file.

    The fragments of many words are merged side by side in arrays: each pass merges, in
    every fragment, the pair that the vocabulary ranks first there.
    """

    def __init__(self, path: str):
        from tokenizers import Tokenizer

        with open(path, encoding="utf-8") as file:
            spec = json.load(file)
        model, library = spec["model"], Tokenizer.from_file(path)
        vocab, end = model["vocab"], model["end_of_word_suffix"]
        if not end:
            raise ValueError(f"{path} has no word-end marks; its words can't be encoded apart")
        self._normalize = library.normalizer.normalize_str
        self._split = library.pre_tokenizer.pre_tokenize_str
        self.added = {t["content"]: t["id"] for t in spec["added_tokens"]}
        self._added = "(" + "|".join(map(re.escape, self.added)) + ")"
        tokens = {i: t for t, i in (vocab | self.added).items()}
        self._token = pa.array([tokens.get(i, "") for i in range(max(tokens) + 1)])

        shown = byte_characters()
        self._byte_of = {ord(c): b for b, c in shown.items()}
        self._id = np.array([[vocab[shown[b]], vocab[shown[b] + end]] for b in range(256)], "i4")
        self.joined = np.zeros((256, 256), bool)  # byte pairs inside some token
        for token in vocab:  # with its word-end mark, too, as a text may spell it out
            for text in {token, token.removesuffix(end)}:
                inside = [self._byte_of[ord(c)] for c in text]
                self.joined[inside[:-1], inside[1:]] = True
        merges = [m if isinstance(m, list) else m.split(" ") for m in model["merges"]]
        self._merged = np.array([vocab[a + b] for a, b in merges], "i4")
        pairs = np.array([vocab[a] << 32 | vocab[b] for a, b in merges], "i8")
        self._rank = LongTable(pairs, np.arange(len(pairs)), _NONE)

    def _merge(self, ids: np.ndarray, first: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Merge each fragment (``first`` marks its start); the ids left and where each began."""
        out = np.full(len(ids), -1, "i4")
        at = np.arange(len(ids))
        while len(ids):
            starts = np.flatnonzero(first)
            ranks = np.full(len(ids), _NONE, "i4")
            inside = np.flatnonzero(~first[1:])
            ranks[inside] = self._rank.get(ids[inside].astype("i8") << 32 | ids[inside + 1])
            best = np.repeat(np.minimum.reduceat(ranks, starts), np.diff(starts, append=len(ids)))
            done = best == _NONE
            out[at[done]] = ids[done]
            hit = (ranks == best) & ~done
            if (twice := hit[1:] & hit[:-1]).any():  # in a run like "aaa", every second pair from its start
                run = np.flatnonzero(hit & ~np.concatenate(([False], twice)))
                where = np.flatnonzero(hit)
                hit[where] = (where - run[np.searchsorted(run, where, "right") - 1]) % 2 == 0
            ids[hit] = self._merged[ranks[hit]]
            keep = ~done
            keep[1:] &= ~hit[:-1]
            ids, first, at = ids[keep], first[keep], at[keep]
        at = np.flatnonzero(out >= 0)
        return out[at], at

    def _pre_tokens(self, word: str) -> bytes:
        """The word's pre-tokens as bytes, each with a line feed after it."""
        return b"".join(p.translate(self._byte_of).encode("latin-1") + b"\n" for p, _ in self._split(self._normalize(word)))

    def _words(self, words: pa.StringArray) -> tuple[np.ndarray, np.ndarray]:
        """Ids of the words, end to end, and where each word ends."""
        odd = pc.match_substring_regex(words, _NOT_PLAIN)
        if pc.any(odd).as_py():
            order = np.argsort(np.asarray(odd), kind="stable")
            plain, other = words.filter(pc.invert(odd)), words.filter(odd).to_pylist()
        else:
            order, plain, other = None, words, []
        lines = b""
        if len(plain):
            text = pc.binary_join(pa.ListArray.from_arrays(pa.array([0, len(plain)], "i4"), plain), "\n")[0].as_py()
            lines = _PLAIN_PRE_TOKEN.sub("\\g<0>\n", text.lower()).encode() + b"\n"
        # every pre-token ends in a line feed, and every word in one more
        data = np.frombuffer(lines + b"".join(self._pre_tokens(w) + b"\n" for w in other), "u1")
        feed = data == 10
        before = np.concatenate(([True], feed[:-1]))
        chars = np.flatnonzero(~feed)
        first = before[chars]
        first[1:] |= ~self.joined[data[chars[:-1]], data[chars[1:]]]
        ids, at = self._merge(self._id[data[chars], feed[chars + 1].astype("i1")], first)
        ends = np.searchsorted(chars[at], np.flatnonzero(feed & before))
        if order is None:
            return ids, ends
        sizes = np.empty(len(ends), "i8")
        starts = np.empty(len(ends), "i8")
        sizes[order], starts[order] = np.diff(ends, prepend=0), ends - np.diff(ends, prepend=0)
        return ids[spans(starts, sizes)], np.cumsum(sizes)

    def encode(self, texts: pa.StringArray) -> tuple[np.ndarray, np.ndarray]:
        """Ids of the texts, end to end, and the offsets between which each text's ids lie."""
        # only ASCII white space separates here; all of it is dropped by the pre-tokenizer
        words = pc.ascii_split_whitespace(texts)
        bounds = np.asarray(words.offsets) - words.offsets[0].as_py()
        coded = words.flatten().dictionary_encode()
        if not len(coded):
            return np.empty(0, "i4"), np.zeros(len(texts) + 1, "i8")
        distinct, use = coded.dictionary, np.asarray(coded.indices)
        ids, ends = self._words(distinct)
        starts = np.concatenate(([0], ends[:-1]))
        if self.added and pc.any(has := pc.match_substring_regex(distinct, self._added)).as_py():
            for i in np.flatnonzero(np.asarray(has)):  # added tokens are found before all else
                parts = [p for p in re.split(self._added, distinct[i].as_py()) if p]
                own = [[self.added[p]] if p in self.added else self._words(pa.array([p]))[0] for p in parts]
                starts[i] = len(ids)
                ids = np.concatenate([ids, *own]).astype("i4")
                ends[i] = len(ids)
        sizes = (ends - starts)[use]
        return ids[spans(starts[use], sizes)], np.concatenate(([0], np.cumsum(sizes)))[bounds]

    def decode(self, ids: np.ndarray, offsets: np.ndarray) -> pa.StringArray:
        """For each text, the vocabulary entries of its ids joined by spaces."""
        return pc.binary_join(pa.ListArray.from_arrays(pa.array(offsets, "i4"), self._token.take(pa.array(ids))), " ")


def spans(starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Positions ``start .. start + size - 1`` of every span, end to end."""
    ends = np.cumsum(sizes)
    return np.arange(ends[-1] if len(ends) else 0) + np.repeat(starts - ends + sizes, sizes)


@lru_cache(maxsize=2)
def codec(path: str) -> FragmentCodec:
    """One codec per vocabulary and Python worker."""
    return FragmentCodec(path)


def default_vocabulary() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


def row_slices(batches: Iterator[pa.RecordBatch], column: str, most_bytes: int = 24 << 20) -> Iterator[pa.RecordBatch]:
    """Batches cut so that the texts of each hold ``most_bytes`` at most, or one longer text."""
    for batch in batches:
        ends = np.cumsum(np.asarray(pc.binary_length(batch[column]).fill_null(0)))
        start = 0
        while start < len(batch):
            end = max(start + 1, int(np.searchsorted(ends, (ends[start - 1] if start else 0) + most_bytes, "right")))
            yield batch.slice(start, end - start)
            start = end


def encode_texts(docs: DataFrame, keys: list[Column], text: Column, vocabulary: str | None = None, decoded: bool = False) -> DataFrame:
    """Ids of every whole text: ``keys``, ``ids`` (little-endian unsigned 32-bit integers)
    and, if asked for, ``decoded``. A null or empty text has no ids and decodes to an empty
    text. Rows are independent: repeated rows and keys give a row each.
    """
    path = vocabulary or default_vocabulary()
    rows = docs.select(*keys, F.coalesce(text.cast("string"), F.lit("")).alias("decoded"))
    names = rows.columns[:-1]
    schema = rows.select(*names, F.lit(b"").alias("ids"), *["decoded"] * decoded).schema

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        use = codec(path)
        for batch in row_slices(batches, "decoded", 12 << 20):
            ids, offsets = use.encode(batch["decoded"])
            raw = pa.LargeBinaryArray.from_buffers(
                pa.large_binary(), len(batch), [None, pa.py_buffer(offsets.astype("i8") * 4), pa.py_buffer(ids.astype("<u4"))]
            )
            out = [batch[n] for n in names] + [raw.cast(pa.binary())]
            yield pa.RecordBatch.from_arrays(out + [use.decode(ids, offsets)] * decoded, names=schema.names)

    return rows.mapInArrow(run, schema)


def token_digests(docs: DataFrame, vocabulary: str | None = None) -> DataFrame:
    """Per document: the number of ids, and SHA-256 of the ids and of the decoded text."""
    encoded = encode_texts(docs, [docs["doc_id"]], docs["text"], vocabulary, decoded=True)
    return encoded.select(
        "doc_id",
        (F.length("ids") / 4).cast("long").alias("n_tokens"),
        F.sha2("ids", 256).alias("ids_sha256"),
        F.sha2(F.col("decoded").cast("binary"), 256).alias("decoded_sha256"),
    )
