"""Packing by powers of two: sequences that never cross documents and need no padding.

A document's length in tokens is a sum of powers of two. It is cut into pieces of these
lengths, longest first, so every piece fills a sequence of its own. Sequences of equal length
form a bucket and are numbered without gaps there, so a batch takes neighbours of one bucket
and all its sequences are equally long.
"""

from __future__ import annotations

import json
import os
import zlib
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from featurelake.llm.common import saved
from featurelake.llm.tokens import byte_characters, row_slices, spans

#: How byte-level vocabularies split a text before merging bytes.
WORDS = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""


class ByteLevelEncoder:
    """Ids of whole texts as the ``tokenizers`` library gives them for a byte-level vocabulary
    file, by the several times faster ``tiktoken``. Added tokens are recognised in texts."""

    def __init__(self, path: str):
        import tiktoken
        from tokenizers import Tokenizer

        with open(path, encoding="utf-8") as file:
            spec = json.load(file)
        vocab, byte_of = spec["model"]["vocab"], {c: b for b, c in byte_characters().items()}
        pairs = [m if isinstance(m, list) else m.split(" ") for m in spec["model"]["merges"]]
        merged = [vocab[a + b] for a, b in pairs]
        if merged != sorted(merged):
            raise ValueError(f"the ids of {path} don't follow the order of its merges")
        added = {t["content"]: t["id"] for t in spec["added_tokens"]}
        ranks = {bytes(byte_of[c] for c in token): i for token, i in vocab.items() if token not in added}
        self._fast = tiktoken.Encoding(path, pat_str=WORDS, mergeable_ranks=ranks, special_tokens=added)
        self._library = Tokenizer.from_file(path)
        self._library.no_truncation()
        self._library.no_padding()

    def encode(self, text: str) -> list[int]:
        try:
            return self._fast.encode(text, allowed_special="all")
        except ValueError:  # a million blanks in a row are too much for its pattern search
            return self._library.encode(text, add_special_tokens=False).ids


@lru_cache(maxsize=2)
def encoder(path: str) -> ByteLevelEncoder:
    """One encoder per vocabulary and Python worker."""
    return ByteLevelEncoder(path)


def binary_lengths(tokens: int, size: int) -> list[int]:
    """Powers of two up to ``size`` that add up to ``tokens``, longest first."""
    rest = tokens % size
    return [size] * (tokens // size) + [1 << b for b in reversed(range(rest.bit_length())) if rest >> b & 1]


def cut_documents(docs: DataFrame, size: int, separator: int, vocabulary: str) -> DataFrame:
    """Every document's ids and the separator after them, cut into binary lengths."""
    rows = docs.select("doc_id", F.coalesce(docs["text"].cast("string"), F.lit("")).alias("text"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        use = encoder(vocabulary)
        for batch in row_slices(batches, "text", 4 << 20):
            length, total, pieces, crc = [], [], [], []
            for text in batch["text"]:
                ids = np.array([*use.encode(text.as_py()), separator], "<u4")
                cuts = binary_lengths(len(ids), size)
                raw, at = memoryview(ids).cast("B"), 0
                for n in cuts:
                    crc.append(zlib.crc32(raw[at : at + 4 * n]))
                    at += 4 * n
                length += cuts
                pieces.append(len(cuts))
                total.append(len(ids))
            length, pieces = np.array(length, "i8"), np.array(pieces)
            ends, doc = np.cumsum(length), np.repeat(np.arange(len(batch)), pieces)
            start = ends - length - (np.cumsum(total) - total)[doc]
            columns = [batch["doc_id"].take(pa.array(doc)), spans(np.zeros(len(batch), "i8"), pieces), start, length, np.array(crc, "i8"), np.array(total, "i8")[doc]]
            yield pa.RecordBatch.from_arrays([pa.array(c) for c in columns], ["doc_id", "piece", "start", "length", "ids_crc32", "doc_tokens"])

    return rows.mapInArrow(run, "doc_id long, piece long, start long, length long, ids_crc32 long, doc_tokens long")


def numbered_sequences(pieces: DataFrame) -> DataFrame:
    """Number the rows of each ``length`` without gaps: ``bucket_place``, and over all lengths
    ``sequence_id``, which counts the shorter lengths first.

    A length may hold most rows, so rows are counted and numbered in groups by hash. Only one
    count per length and group goes to the driver. ``pieces`` should be a saved table.
    """
    spark = pieces.sparkSession
    groups = max(8, int(spark.conf.get("spark.sql.shuffle.partitions")))
    grouped = pieces.withColumn("group", F.pmod(F.xxhash64("doc_id", "start", "ids_crc32"), F.lit(groups)))
    counted = sorted(tuple(r) for r in grouped.groupBy("length", "group").count().collect())
    firsts, total, shorter = [], 0, {}
    for length, group, count in counted:
        firsts.append((length, group, total, total - shorter.setdefault(length, total)))
        total += count
    table = spark.createDataFrame(firsts, "length long, group long, first long, first_place long")
    within = Window.partitionBy("length", "group").orderBy("doc_id", "start", "ids_crc32")
    ranked = grouped.withColumn("rank", F.row_number().over(within) - 1).join(F.broadcast(table), ["length", "group"])
    return ranked.select(
        *pieces.columns, (F.col("first") + F.col("rank")).alias("sequence_id"), (F.col("first_place") + F.col("rank")).alias("bucket_place")
    )


def binary_sequences(docs: DataFrame, size: int = 2048, separator: int = 1, vocabulary: str | None = None) -> DataFrame:
    """All documents (``doc_id``, ``text``) in sequences whose lengths are powers of two.

    A row per piece, which is a sequence: doc_id, piece, start (the document's ids before it),
    length, ids_crc32 (of its ids as little-endian unsigned 32-bit integers), doc_tokens,
    sequence_id, offset (always 0) and bucket_place. A null or empty text gives a piece that
    holds the separator alone. Repeated rows are packed as often as they occur; an empty table
    gives no rows. ``size`` is a power of two.
    """
    if size < 1 or size & (size - 1):
        raise ValueError(f"{size} is no power of two")
    path = vocabulary or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    pieces = saved(cut_documents(docs, size, separator, path), "binary-pieces")
    return numbered_sequences(pieces).withColumn("offset", F.lit(0).cast("long"))
