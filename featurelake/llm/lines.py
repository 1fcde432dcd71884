"""Removal of repeated passages by overlapping windows of three lines or three sentences.

Every three consecutive lines are a window, and so are every three consecutive sentences, so
that passages are also found inside long lines and across other line breaks. A window that
occurs again, in the same or in another document, is removed there; the first occurrence, by
doc_id and position, stays.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from featurelake.llm.common import HashFilter, saved

WINDOW = 3
#: Characters in a window of sentences, at least. A few common short ones in a row ("Yes. Of
#: course. Thank you.") are no passage.
PASSAGE = 40
#: Parts of a text, which together are the whole text: up to a sentence's end or a line's.
PARTS = r"""\s*+[^\n]+?(?:[.!?\u2026]["'\u201d\u2019\u00bb)\]]*(?=[ \t])|[\u3002\uff01\uff1f])|\s*+[^\n]+|\s+"""


def sentences(text: Column | str) -> Column:
    """The text cut at line ends and sentence ends; blanks belong to the sentence after them."""
    return F.regexp_extract_all(text, F.lit(PARTS), F.lit(0))


def windows_of(parts: str, by_line: bool) -> Column:
    """The windows of hashed lines that aren't blank, or of hashed sentences that are long enough."""

    def window(i: Column) -> Column:
        part = [F.get(parts, i + k) for k in range(WINDOW)]
        keys, sizes = [p["key"] for p in part], [p["size"] for p in part]
        counts = sum(sizes[1:], sizes[0]) >= (1 if by_line else PASSAGE)
        return F.when(counts, F.struct(F.xxhash64(*keys, F.lit(by_line)).alias("a"), F.hash(*keys).alias("b"), i.alias("at"), F.lit(by_line).alias("by_line")))

    starts = F.when(F.size(parts) >= WINDOW, F.sequence(F.lit(0), F.size(parts) - WINDOW)).otherwise(F.array().cast("array<int>"))
    return F.filter(F.transform(starts, window), lambda w: w.isNotNull())


def repeated_parts(docs: DataFrame) -> DataFrame:
    """What to remove: ``doc_id`` and ``row_key`` (which identify a document), ``lines`` and
    ``sentences``, the positions of repeated ones."""

    def hashed(parts: Column) -> Column:
        trimmed = F.transform(parts, lambda p: F.btrim(p, F.lit(" \t\r\n")))
        return F.transform(trimmed, lambda p: F.struct(F.xxhash64(p).alias("key"), F.length(p).alias("size")))

    texts = docs.select(docs["doc_id"].cast("long").alias("doc_id"), F.coalesce(docs["text"].cast("string"), F.lit("")).alias("text"))
    parts = texts.select("doc_id", row_key("doc_id", "text"), hashed(F.split("text", "\n")).alias("lines"), hashed(sentences("text")).alias("sentences"))
    both = F.concat(windows_of("lines", True), windows_of("sentences", False))
    texts = saved(parts.select("doc_id", "row_key", both.alias("windows")), "text-windows")
    # only windows that may be repeated get a row of their own
    repeated = texts.select(F.explode("windows.a").alias("a")).groupBy("a").count().filter("count > 1").select("a")
    windows = saved(texts.mapInArrow(those_in(HashFilter(repeated)), "doc_id long, row_key long, a long, b int, at int, by_line boolean"), "repeated-windows")
    # repeated rows are one document: their windows have the same place, so none comes later
    place = F.struct(F.col("doc_id").isNull().alias("none"), "doc_id", "row_key", "at")
    first = windows.groupBy("a", "b").agg(F.min(place).alias("first"), F.count("*").alias("n")).filter("n > 1").drop("n")
    first = saved(first, "first-windows")  # so that a window found everywhere can be split over tasks
    # within a document, a window may overlap its own first occurrence, which stays
    same = F.col("doc_id").eqNullSafe(F.col("first.doc_id")) & (F.col("row_key") == F.col("first.row_key"))
    start = F.when(same, F.greatest("at", F.col("first.at") + WINDOW)).otherwise(F.col("at"))
    later = windows.join(first, ["a", "b"]).filter(place > F.col("first"))
    covered = later.select("doc_id", "row_key", "by_line", start.alias("start"), (F.col("at") + WINDOW - 1).alias("end")).filter("start <= end")

    def positions(chosen: Column) -> Column:
        return F.array_sort(F.array_distinct(F.flatten(F.collect_set(F.when(chosen, F.sequence("start", "end"))))))

    return covered.groupBy("doc_id", "row_key").agg(positions(F.col("by_line")).alias("lines"), positions(~F.col("by_line")).alias("sentences"))


def those_in(filter: HashFilter):
    """A function that gives the windows of texts, of which the filter lets some pass, as rows."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            windows = batch["windows"]
            found = windows.flatten()
            text = np.repeat(np.arange(len(batch)), np.asarray(pc.list_value_length(windows)))
            passed = np.flatnonzero(filter.may_hold(np.asarray(found.field("a"))))
            keys = [batch[c].take(pa.array(text[passed])) for c in ("doc_id", "row_key")]
            names = ["a", "b", "at", "by_line"]
            yield pa.RecordBatch.from_arrays([*keys, *(found.field(c).take(pa.array(passed)) for c in names)], ["doc_id", "row_key", *names])

    return run


def row_key(doc_id: str, text: str) -> Column:
    """With the doc_id, this tells documents apart; repeated rows share it."""
    return F.xxhash64(doc_id, text).alias("row_key")


def without_ranges(text: str, ranges: list[tuple[int, int]]) -> str:
    """The text without these ranges of characters; what stood on different lines stays so."""
    merged = []
    for start, end in sorted(ranges):
        if merged and start <= merged[-1][1]:
            merged[-1][1] = max(end, merged[-1][1])
        else:
            merged.append([start, end])
    kept, at = [], 0
    for start, end in merged:
        kept.append(text[at:start])
        at, gone = end, text[start:end]
        if text[end : end + 1] == "\n":
            at += start == 0
        elif end < len(text) and (start == 0 or "\n" in gone):
            blank = gone[: len(gone) - len(gone.lstrip())]
            kept.append("" if start == 0 else blank if "\n" in blank else "\n")
            while text[at : at + 1] in (" ", "\t"):
                at += 1
    return "".join([*kept, text[at:]])


@F.arrow_udf(StringType())
def without_parts(text: pa.Array, lines: pa.Array, sentences: pa.Array, sizes: pa.Array) -> pa.Array:
    """Texts without the lines and sentences at these positions; ``sizes`` are those of all sentences."""

    def ranges(sizes, gone, before: int) -> list[tuple[int, int]]:
        found, wanted, end = [], set(gone), -before
        for i, size in enumerate(sizes):
            start, end = end, end + size + before
            if i in wanted:
                found.append((max(start, 0), end))
        return found

    def cut(text: str | None, lines, sentences, sizes) -> str | None:
        if text is None or lines is None:
            return text
        by_line = ranges(map(len, text.split("\n")), lines, 1) if len(lines) else []
        return without_ranges(text, by_line + (ranges(sizes, sentences, 0) if len(sentences) else []))

    columns = [c.to_pylist() for c in (text, lines, sentences, sizes)]
    return pa.array([cut(*row) for row in zip(*columns, strict=True)], pa.string())


def remove_repeated_lines(docs: DataFrame, counts: str | None = "line_dedup") -> DataFrame:
    """The documents, all columns kept, with repeated passages of three lines or sentences cut
    from ``text``, and a struct named by ``counts`` (none if null), which replaces any column of
    that name: n_lines, n_removed (lines in repeated windows of lines) and n_sentences
    (sentences in repeated windows of sentences, which can be in the same lines).

    A text with fewer than three lines and three sentences stays as it is, as does a null text.
    A copy of an earlier document keeps an empty text. Repeated rows (equal doc_id and text)
    are one document and share a result. Windows of blank lines are ignored. An empty table
    gives no rows.
    """
    rows = docs.select(F.struct(*[docs[c] for c in docs.columns]).alias("row"))
    text = F.coalesce(F.col("row.text").cast("string"), F.lit(""))
    keyed = rows.select("row", F.col("row.doc_id").cast("long").alias("id"), text.alias("body")).select("row", "id", row_key("id", "body"))
    repeated = saved(repeated_parts(docs).withColumnRenamed("row_key", "key"), "repeated-parts")
    # most texts repeat nothing; those pass without a shuffle
    concerned = HashFilter(repeated.select("key")).column("row_key")
    same = F.col("id").eqNullSafe(F.col("doc_id")) & (F.col("row_key") == F.col("key"))
    joined = keyed.filter(concerned).join(repeated, same, "left").unionByName(keyed.filter(~concerned), allowMissingColumns=True)
    found = F.col("lines").isNotNull()
    sizes = F.when(F.size("sentences") > 0, F.transform(sentences("row.text"), F.length))
    cut = without_parts(F.when(found, F.col("row.text")), F.col("lines"), F.col("sentences"), sizes)
    kept = F.when(~found, F.col("row.text")).otherwise(cut)
    columns = [kept.alias(c) if c == "text" else F.col("row").getField(c).alias(c) for c in docs.columns if c != counts]
    if counts is None:
        return joined.select(*columns)
    sums = F.struct(
        F.coalesce(F.size(F.split("row.text", "\n")), F.lit(0)).alias("n_lines"),
        F.coalesce(F.when(found, F.size("lines")), F.lit(0)).alias("n_removed"),
        F.coalesce(F.when(found, F.size("sentences")), F.lit(0)).alias("n_sentences"),
    )
    return joined.select(*columns, sums.alias(counts))
