"""Licence notices found through a positional index of their rarest words.

Templates are word sequences with phrases that must be there. The index posts each template
under several rare words of these phrases, rarity being judged by how many documents hold a
word, with their positions. Each text's licence words are looked up from the rarest, and their
postings are intersected by where the template would start. What is left counts if all key
phrases stand in their places and enough of the template's rarity is found around them.
"""

from __future__ import annotations

from collections.abc import Iterator
from math import log

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Short phrases whose every place counts, with their labels.
PHRASES = {"cc by": "cc-by", "general public license": "gpl", "all rights reserved": "reserved"}

#: Openings of common notices, which may be worded a little differently: label, words, and the phrases without which it isn't one.
NOTICES = [
    ("mit", "released under the mit license", ["mit license"]),
    ("mit", "permission is hereby granted free of charge to any person obtaining a copy of this software", ["free of charge", "copy of this software"]),
    ("apache-2.0", "licensed under the apache license version 2 0", ["apache license", "2 0"]),
    ("gpl-2.0", "licensed under the gnu general public license version 2", ["gnu general public license", "version 2"]),
    ("gpl-3.0", "licensed under the gnu general public license version 3", ["gnu general public license", "version 3"]),
    ("lgpl", "licensed under the gnu lesser general public license", ["lesser general public license"]),
    ("mpl-2.0", "subject to the terms of the mozilla public license v 2 0", ["mozilla public license"]),
    ("bsd", "redistribution and use in source and binary forms with or without modification are permitted", ["source and binary forms"]),
    ("cc-by-nc", "licensed under cc by nc 4 0", ["cc by nc"]),
    ("cc-by-sa", "licensed under cc by sa 4 0", ["cc by sa"]),
]

#: Usual names and sentences that tell a licence by themselves, all words in place.
NAMES = {
    "mit": ["mit license", "mit licence", "license mit", "mit licensed", "this permission notice shall be included in all copies or substantial portions of the software"],
    "apache-2.0": [
        "apache license 2 0", "apache license version 2 0", "apache license v2 0", "apache license v 2 0", "apache 2 0", "apache software license 2 0",
        "apache software license version 2 0", "apache org licenses license 2 0", "each contributor hereby grants to you a perpetual worldwide non exclusive no charge royalty free irrevocable copyright license",
    ],
    "lgpl": ["lesser general public license", "library general public license", "lgpl", "lgplv2", "lgplv3"],
    "mpl-2.0": ["mozilla public license 2 0", "mozilla public license version 2 0", "mozilla public license v2 0", "mozilla public license v 2 0", "mpl 2 0", "mozilla org mpl 2 0"],
    "bsd": [
        "bsd license", "bsd licence", "bsd licensed", "license bsd", "bsd style license", "bsd 2 clause", "bsd 3 clause", "2 clause bsd", "3 clause bsd", "new bsd license",
        "redistributions of source code must retain the above copyright notice", "redistributions in binary form must reproduce the above copyright notice",
    ],
    "cc-by": ["creative commons attribution 4 0", "creative commons attribution 3 0", "creative commons attribution license", "creativecommons org licenses by 4 0", "creativecommons org licenses by 3 0"],
    "cc-by-nc": ["cc by nc", "creative commons attribution noncommercial", "creative commons attribution non commercial", "creativecommons org licenses by nc"],
    "cc-by-sa": ["cc by sa", "creative commons attribution sharealike", "creative commons attribution share alike", "creativecommons org licenses by sa"],
} | {
    f"gpl-{n}.0": [
        f"gnu general public license version {n}", f"gnu general public license v{n}", f"gnu general public license v{n} 0", f"gnu general public license {n} 0", f"gnu gpl version {n}", f"gpl version {n}",
        f"gpl v{n}", f"gplv{n}", f"gpl {n} 0", f"gnu general public license as published by the free software foundation either version {n}",
        f"gnu general public license as published by the free software foundation version {n}", f"version {n} of the gnu general public license",
    ]
    for n in (2, 3)
}
NOTICES += [(label, text, [text]) for label, texts in NAMES.items() for text in texts]

#: Words under which a template is posted, at most.
POSTED = 3
#: Share of a template's rarity that has to stand in place.
ENOUGH = 0.7

#: Characters that end a word become spaces, and A-Z small letters.
_WORDS = bytes(b if b >= 128 or chr(b).isdigit() else ord(chr(b).lower()) if chr(b).isalpha() else 32 for b in range(256))


def words_of(text: bytes) -> list[bytes]:
    """Runs of ASCII letters, digits and non-ASCII characters, A-Z lower-cased."""
    return text.translate(_WORDS).split()


class NoticeIndex:
    """Finds templates in word lists. ``rarity`` gives each template word's inverse document frequency."""

    def __init__(self, rarity: dict[bytes, float]):
        full = [(label, phrase, [phrase]) for phrase, label in PHRASES.items()]
        self.rarity, self.templates, self.postings = rarity, [], {}
        for number, (label, text, keys) in enumerate([*full, *NOTICES]):
            words = text.encode().split()
            fixed = [(f" {text} ".index(f" {k} "), k.encode().split()) for k in keys]
            fixed = [(text[:at].count(" "), key) for at, key in fixed]
            weight = sum(rarity[w] for w in words)
            # key phrases must be there, so their rarest words lead to every place
            rare = sorted((*self.rank(w), at + i) for at, key in fixed for i, w in enumerate(key))[:POSTED]
            for order, (_, word, position) in enumerate(rare):
                self.postings.setdefault(word, []).append((number, position, order))
            self.templates.append((label, words, fixed, weight, number < len(full), len(rare)))

    def rank(self, word: bytes) -> tuple[float, bytes]:
        """Orders words from the rarest."""
        return -self.rarity[word], word

    def proposals(self, words: list[bytes]) -> Iterator[tuple[int, int]]:
        """Templates, and where they would start, of which all posted words stand in place.

        The text's licence words are looked up from the rarest. A template's rarest word opens
        it, and each further one leaves only the starts that fit its own places, too.
        """
        starts: dict[int, set[int]] = {}
        met: dict[int, int] = {}
        for word in sorted(self.postings.keys() & set(words), key=self.rank):
            places = None
            for number, position, order in self.postings[word]:
                if met.get(number, 0) != order or (order and not starts[number]):
                    continue
                if places is None:
                    places, at = [], -1
                    for _ in range(words.count(word)):
                        at = words.index(word, at + 1)
                        places.append(at)
                here = {at - position for at in places}
                starts[number] = starts[number] & here if order else here
                met[number] = order + 1
        for number, found in starts.items():
            if met[number] == self.templates[number][5]:
                yield from ((number, start) for start in found)

    def scan(self, text: bytes) -> tuple[int, list[int], set[str], set[str], float]:
        """Number of words, places of phrases, their labels, labels of notices, best share found."""
        words = words_of(text)
        places, base, more, best = [], set(), set(), 0.0
        for number, start in self.proposals(words):
            label, template, fixed, weight, phrase, _ = self.templates[number]
            if any(start + k < 0 or words[start + k : start + k + len(key)] != key for k, key in fixed):
                continue
            here = [words[start + i] == w if 0 <= start + i < len(words) else False for i, w in enumerate(template)]
            share = sum(self.rarity[w] for w, hit in zip(template, here, strict=True) if hit) / weight
            if share < ENOUGH:
                continue
            best = max(best, share)
            (base if phrase else more).add(label)
            if phrase:
                places.append(start)
        return len(words), places, base, more, best


def word_rarity(docs: DataFrame) -> dict[bytes, float]:
    """Inverse document frequency, over all documents, of the words in the templates."""
    known = {w for text in [*PHRASES, *(t for _, t, _ in NOTICES)] for w in text.encode().split()}

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found, total = dict.fromkeys(known, 0), 0
        for batch in batches:
            total += len(batch)
            for text in batch["text"].to_pylist():
                for word in known.intersection(words_of(text or b"")):
                    found[word] += 1
        yield pa.RecordBatch.from_arrays([pa.array([*found, b""]), pa.array([*found.values(), total])], ["word", "n"])

    rows = docs.select(docs["text"].cast("string").cast("binary").alias("text")).mapInArrow(count, "word binary, n long")
    counts = {bytes(w): n for w, n in rows.groupBy("word").sum("n").collect()}
    total = counts.get(b"", 0)
    return {w: log((total + 1) / (counts.get(w, 0) + 1)) + 1e-3 for w in known}


def scan_licenses(docs: DataFrame) -> DataFrame:
    """Licence phrases and notices of every whole text, a row per document.

    Returns doc_id, n_words, n_base (places of the base phrases), first_word and last_word (the
    first and last such place, or null), base_labels, labels (with those of notices; both
    comma-joined, empty if none) and score (share of the best template found, 0 if none). A
    null text is empty; repeated rows each keep a row.
    """
    index = NoticeIndex(word_rarity(docs))
    schema = "doc_id long, n_words long, n_base long, first_word long, last_word long, base_labels string, labels string, score double"

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for text in batch["text"].to_pylist():
                n, places, base, more, best = index.scan(text or b"")
                rows.append((n, len(places), min(places, default=None), max(places, default=None), ",".join(sorted(base)), ",".join(sorted(base | more)), best))
            kinds = [pa.int64()] * 4 + [pa.string()] * 2 + [pa.float64()]
            columns = [pa.array([r[i] for r in rows], kind) for i, kind in enumerate(kinds)]
            yield pa.RecordBatch.from_arrays([batch["doc_id"], *columns], [c.split()[0] for c in schema.split(", ")])

    return docs.select(docs["doc_id"].cast("long").alias("doc_id"), docs["text"].cast("string").cast("binary").alias("text")).mapInArrow(run, schema)
