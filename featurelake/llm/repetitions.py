"""Periodic stretches of words, found with a dictionary of basic factors.

The dictionary names every stretch of 1, 2, 4, ... words, so that equal stretches have equal
names; a name of 2n words is the pair of names of its halves. Inside a run of period q, a
stretch of at least q words comes again exactly q words later. For every power of two L, the
next occurrence of each stretch of L words at a distance of L/2 to L words therefore proposes a
period, and neighbouring positions with the same proposal belong to the same run. As the
stretch is shorter than two periods, runs of three periods or more are always found.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from featurelake.llm.tokens import row_slices

RUNS = "array<struct<start:long,length:long,period:long>>"


def occurrences(keys: np.ndarray, at: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Of stretches that occur again: their positions, ascending, their names from 0, and how
    far the next occurrence is (0: there is none)."""
    order = np.argsort(keys, kind="stable")
    place, same = at[order], np.diff(keys[order]) == 0
    again = np.concatenate((same, [False])) | np.concatenate(([False], same))
    name = np.cumsum(np.concatenate(([0], ~same)))[again]
    distance = np.where(np.concatenate((same, [False])), np.diff(place, append=0), 0)[again]
    back = np.argsort(place[again], kind="stable")
    return place[again][back], name[back], distance[back]


def find_runs(words: np.ndarray, text: np.ndarray, shortest: int, periods: int) -> np.ndarray:
    """Start, length and smallest period of every maximal run with ``periods`` (3 or more)
    periods and ``shortest`` words at least, in many texts at once.

    ``words`` holds the number of each word, and ``text`` that of its text, in ascending order.
    Stretches that don't occur again within their text are dropped at each level, so prose is
    soon done with.
    """
    found = [np.empty((0, 3), "i8")]
    size, at = 1, np.arange(len(words))
    keys = text.astype("i8") * (int(words.max(initial=0)) + 1) + words
    while len(at):
        at, name, distance = occurrences(keys, at)
        near = np.flatnonzero((distance > size // 2) & (distance <= size))
        i, d = at[near], distance[near]
        first = np.flatnonzero(np.concatenate(([True], (np.diff(i) != 1) | (np.diff(d) != 0)))[: len(i)])
        last = np.append(first[1:], len(i))[: len(first)] - 1
        length = i[last] - i[first] + d[first] + size
        found.append(np.column_stack((i[first], length, d[first]))[length >= np.maximum(shortest, periods * d[first])])
        # a stretch of twice the size is named by its halves, which both occur again
        half = np.searchsorted(at, at + size)
        whole = at[np.minimum(half, len(at) - 1)] == at + size if len(at) else np.empty(0, bool)
        keys = name[whole] * (int(name.max(initial=0)) + 1) + name[half[whole]]
        at, size = at[whole], 2 * size
    runs = np.concatenate(found)
    return runs[np.lexsort((runs[:, 2], runs[:, 0]))]


def repeated_words(runs: np.ndarray, words: int) -> np.ndarray:
    """Marks every word that some run holds after its first period."""
    change = np.zeros(words + 1, "i8")
    np.add.at(change, runs[:, 0] + runs[:, 2], 1)
    np.add.at(change, runs[:, 0] + runs[:, 1], -1)
    return np.cumsum(change)[:-1] > 0


def periodic_runs(docs: DataFrame, shortest: int = 24, periods: int = 3) -> DataFrame:
    """The runs in every whole text of ``docs`` (``doc_id``, ``text``).

    Words are separated by ASCII white space. A run is a stretch of at least ``shortest`` words
    and ``periods`` (3 or more) times its smallest period, which no neighbouring word extends.

    Per row: doc_id, n_words, ``runs`` (start, length and period in words, by start and then
    period) and ``collapsed``, the words joined by single spaces without those that a run
    repeats. Null, empty and blank texts have no words and collapse to an empty text. Rows are
    independent: repeated ones give equal results, and an empty table gives no rows.
    """
    if periods < 3:
        raise ValueError("runs of fewer than three periods can't be found this way")
    rows = docs.select("doc_id", F.coalesce(docs["text"].cast("string"), F.lit("")).alias("text"))
    schema = rows.select("doc_id", F.lit(0).cast("long").alias("n_words"), F.lit(None).cast(RUNS).alias("runs"), F.col("text").alias("collapsed")).schema

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in row_slices(batches, "text", 4 << 20):
            split = pc.ascii_split_whitespace(batch["text"])
            bounds = np.asarray(split.offsets) - split.offsets[0].as_py()
            flat = split.flatten()
            real = np.asarray(pc.not_equal(flat, ""))
            offsets = np.concatenate(([0], np.cumsum(real)))[bounds]
            coded = flat.filter(pa.array(real)).dictionary_encode()
            sizes = np.diff(offsets)
            runs = find_runs(np.asarray(coded.indices).astype("i8"), np.repeat(np.arange(len(batch)), sizes), shortest, periods)
            gone = repeated_words(runs, len(coded))
            kept = np.concatenate(([0], np.cumsum(~gone)))[offsets]
            collapsed = pc.binary_join(pa.ListArray.from_arrays(pa.array(kept, "i4"), coded.filter(pa.array(~gone)).dictionary_decode()), " ")
            per_text = np.searchsorted(runs[:, 0], offsets)
            own = np.repeat(offsets[:-1], np.diff(per_text))
            fields = [pa.array(c) for c in (runs[:, 0] - own, runs[:, 1], runs[:, 2])]
            listed = pa.ListArray.from_arrays(pa.array(per_text, "i4"), pa.StructArray.from_arrays(fields, ["start", "length", "period"]))
            yield pa.RecordBatch.from_arrays([batch["doc_id"], pa.array(sizes.astype("i8")), listed, collapsed], ["doc_id", "n_words", "runs", "collapsed"])

    return rows.mapInArrow(run, schema)
