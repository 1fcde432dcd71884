"""Line dedup against a direct search, on texts put together from a few made-up sentences."""

import re

import numpy as np
import pytest

from featurelake.llm import common, lines

SENTENCES = [f"Sentence number {i} is long enough to count." for i in range(12)] + ["Yes.", "No!", "", "  ", "line without an end"]


def direct_search(docs: list[tuple[int | None, str]]) -> dict[int, tuple[set, set]]:
    """Positions of lines and of sentences in windows of three that came earlier."""
    first, gone = {}, {i: (set(), set()) for i in range(len(docs))}
    order = sorted(range(len(docs)), key=lambda i: (docs[i][0] is None, docs[i][0] or 0))
    for at_least, cut in ((1, lambda t: t.split("\n")), (lines.PASSAGE, lambda t: [m[0] for m in re.finditer(lines.PARTS, t)])):
        for i in order:
            parts = [p.strip(" \t\r\n") for p in cut(docs[i][1])]
            for at in range(len(parts) - 2):
                window = tuple(parts[at : at + 3])
                if sum(map(len, window)) < at_least:
                    continue
                seen = first.setdefault((at_least, window), (i, at))
                start = max(at, seen[1] + 3) if seen[0] == i else at
                if seen != (i, at):
                    gone[i][at_least > 1].update(range(start, at + 3))
    return gone


@pytest.mark.parametrize("bits", [27, 7])
def test_windows_equal_a_direct_search(spark, monkeypatch, bits):
    monkeypatch.setattr(common, "FILTER_BITS", bits)  # with few bits, the filter lets nearly all pass
    rng = np.random.default_rng(4)
    docs = []
    for i in range(120):
        parts = rng.choice(SENTENCES, rng.integers(0, 14))
        docs.append((i * 3 if i else None, "".join(f"{p}{rng.choice([' ', ' ', chr(10)])}" for p in parts)))
    rows = lines.repeated_parts(spark.createDataFrame(docs, "doc_id long, text string")).collect()
    got = {r.doc_id: (set(r.lines), set(r.sentences)) for r in rows}
    want = {docs[i][0]: found for i, found in direct_search(docs).items() if found[0] or found[1]}
    assert got == want and len(want) > 20


def test_a_window_in_every_document_stays_once(spark):
    notice = "Read this notice first.\nIt stands on every page.\nThen go on."
    docs = spark.range(3000).selectExpr("id as doc_id", f"concat('Page ', id, '\n', '{notice}') as text".replace("\n", "\\n"), "id as line_dedup")
    cut = lines.remove_repeated_lines(docs, counts=None)
    assert cut.columns == ["doc_id", "text", "line_dedup"]
    assert cut.filter("text like '%notice%'").count() == 1 and cut.filter("line_dedup = doc_id and text like 'Page %'").count() == 3000
