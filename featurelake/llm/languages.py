"""Language identification by unigram pieces, summed over all segmentations.

Each language gives every piece of a fixed public vocabulary a probability. A word's
likelihood is the sum over all ways to cut it into pieces, which the forward algorithm
finds; a text's is the product over its words. Probabilities are learned by
expectation-maximisation from labelled texts.
"""

from __future__ import annotations

import json
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from featurelake.llm.common import LongTable, among_smallest, saved
from featurelake.llm.letters import Letters, text_keys
from featurelake.llm.tokens import byte_characters, default_vocabulary, row_slices

#: Labelled texts learned from, per language, and passes over them.
LEARNED, PASSES = 400, 3
_UNKNOWN = 1e-7  # probability of a letter that is no piece


def letter_pieces(vocabulary: str) -> list[str]:
    """The vocabulary's pieces that are letters only, without word-end marks."""
    byte = {c: b for b, c in byte_characters().items()}
    with open(vocabulary, encoding="utf-8") as file:
        model = json.load(file)["model"]
    found = set()
    for token in model["vocab"]:
        text = bytes(byte[c] for c in token.removesuffix(model["end_of_word_suffix"] or "")).decode("utf-8", "ignore")
        if text.isalpha() and text == text.lower():
            found.add(text)
    return sorted(found)


class PieceModel:
    """``chances[piece, language]``; the last row is for unknown letters. ``pieces`` holds their
    keys, and ``longest`` the letters of the longest one."""

    def __init__(self, pieces: np.ndarray, longest: int, chances: np.ndarray):
        self.table = LongTable(pieces, np.arange(len(pieces)), -1)
        self.longest = longest
        self.chances = chances

    def _cuts(self, letters: Letters):
        """For each number of letters, the letters where such a piece ends, by place, and its row."""
        steps = [[] for _ in range(int(letters.place.max(initial=-1)) + 1)]
        for n, at, keys in letters.sequences(self.longest):
            piece = self.table.get(keys)
            if n == 1:
                piece[piece < 0] = len(self.chances) - 1
            at, piece = at[piece >= 0], piece[piece >= 0]
            order = np.argsort(letters.place[at], kind="stable")
            at, piece = at[order], piece[order]
            first = np.searchsorted(letters.place[at], np.arange(len(steps) + 1))
            for place in np.flatnonzero(np.diff(first)):
                span = slice(first[place], first[place + 1])
                steps[place].append((n, at[span], piece[span]))
        return steps

    def forward(self, letters: Letters, steps) -> np.ndarray:
        """Likelihood of each run up to each letter, over all segmentations."""
        total = np.zeros((len(letters.codes), self.chances.shape[1]))
        for place, ends in enumerate(steps):
            for n, at, piece in ends:
                chance = self.chances[piece]
                total[at] += chance if n == place + 1 else chance * total[at - n]
        return total

    def score(self, texts: pa.StringArray) -> tuple[np.ndarray, np.ndarray]:
        """Log-likelihood of each text in every language, and whether it has a letter."""
        letters = Letters.of(texts)
        total = self.forward(letters, self._cuts(letters))
        last = np.flatnonzero(np.concatenate((letters.place[1:] == 0, [True]))[: len(letters.place)])
        values = np.zeros((letters.words, self.chances.shape[1] + 1))
        for k in range(self.chances.shape[1]):
            values[:, k] = np.bincount(letters.word[last], np.log(np.maximum(total[last, k], 1e-300)), letters.words)
        values[:, -1] = np.bincount(letters.word[last], minlength=letters.words)
        sums = letters.per_text(values)
        return sums[:, :-1], sums[:, -1] > 0.5

    def expected(self, words: pa.StringArray, counts: np.ndarray, language: np.ndarray) -> np.ndarray:
        """How often each piece is used in words of known language: ``[piece, language]``."""
        letters = Letters.of(words)
        steps = self._cuts(letters)
        total = self.forward(letters, steps)
        last = np.concatenate((letters.place[1:] == 0, [True]))[: len(letters.place)]
        rest = np.zeros_like(total)  # likelihood of what follows each letter
        rest[last] = 1
        found = np.zeros_like(self.chances)
        weight = np.zeros((letters.words, self.chances.shape[1]))
        texts = np.repeat(np.arange(len(words)), np.diff(letters.bounds))
        np.add.at(weight, (letters.use, language[texts]), counts[texts])
        run = np.flatnonzero(last)[np.searchsorted(np.flatnonzero(last), np.arange(len(last)))]
        for place in range(len(steps) - 1, -1, -1):
            for n, at, piece in steps[place]:
                after = self.chances[piece] * rest[at]
                before = total[at - n] if n <= place else 1.0
                share = before * after / np.maximum(total[run[at]], 1e-300) * weight[letters.word[at]]
                for k in range(share.shape[1]):
                    found[:, k] += np.bincount(piece, share[:, k], len(found))
                if n <= place:
                    rest[at - n] += after
        return found


def learn(texts: DataFrame, vocabulary: str | None = None) -> tuple[list[str], PieceModel | None]:
    """Languages and their model, from ``text`` and non-null ``lang``.

    Reads up to ``LEARNED`` different whole texts of each language, chosen by hash.
    """
    texts_of_pieces = letter_pieces(vocabulary or default_vocabulary())
    pieces, longest = text_keys(texts_of_pieces), max(map(len, texts_of_pieces))
    known = texts.filter("lang is not null and text is not null").select("lang", "text", F.xxhash64("text").alias("hash"))
    sizes = known.groupBy("lang").agg(F.approx_count_distinct("hash").alias("texts"))  # a row per language
    few = known.join(F.broadcast(sizes), "lang").filter(among_smallest(F.col("hash"), LEARNED, F.col("texts"))).select("lang", "hash", "text").distinct()
    picked = Window.partitionBy("lang").orderBy("hash", "text")
    sample = few.withColumn("n", F.row_number().over(picked)).filter(F.col("n") <= LEARNED)
    words = sample.select("lang", F.explode(F.split("text", r"\s+")).alias("word")).groupBy("lang", "word").count()
    words = saved(words, "language-words")
    languages = sorted(r.lang for r in words.select("lang").distinct().collect())
    if not languages:
        return [], None
    model = PieceModel(pieces, longest, np.full((len(pieces) + 1, len(languages)), 1 / len(pieces)))
    for _ in range(PASSES):
        sent = texts.sparkSession.sparkContext.broadcast(model.chances)

        def count(batches: Iterator[pa.RecordBatch], sent=sent) -> Iterator[pa.RecordBatch]:
            use, found = PieceModel(pieces, longest, sent.value), np.zeros_like(sent.value)
            for batch in batches:
                language = np.searchsorted(languages, batch["lang"].to_numpy(zero_copy_only=False).astype(str))
                found += use.expected(batch["word"], np.asarray(batch["count"]), language)
            at = np.flatnonzero(found)
            yield pa.RecordBatch.from_arrays([pa.array(at), pa.array(found.ravel()[at])], ["at", "n"])

        used = np.zeros(model.chances.size)
        for at, n in words.mapInArrow(count, "at long, n double").groupBy("at").sum("n").collect():
            used[at] = n
        used = used.reshape(model.chances.shape) + 0.05
        model.chances = used / used.sum(0)
        model.chances[-1] = _UNKNOWN
    return languages, model


def identify(docs: DataFrame, languages: list[str], model: PieceModel | None, keys: list[Column]) -> DataFrame:
    """``keys``, ``lang_pred`` and ``score``, its probability among the languages, per row.

    ``und`` with score 0 if the text is null or has no letter, or if no language was learned.
    """
    sent = docs.sparkSession.sparkContext.broadcast(model)

    @F.arrow_udf("lang_pred string, score double")
    def predict(texts: pa.Array) -> pa.Array:
        names, scores = [np.empty(0, object)], [np.empty(0)]
        for part in row_slices([pa.RecordBatch.from_arrays([texts], ["text"])], "text", 1 << 20):
            if sent.value is None:
                names.append(np.full(len(part), "und", object))
                scores.append(np.zeros(len(part)))
                continue
            likely, known = sent.value.score(part["text"])
            chance = np.exp(likely - likely.max(1, keepdims=True))
            names.append(np.where(known, np.array(languages, object)[chance.argmax(1)], "und"))
            scores.append(np.where(known, 1 / chance.sum(1), 0.0))
        return pa.StructArray.from_arrays([pa.array(np.concatenate(names), pa.string()), pa.array(np.concatenate(scores))], ["lang_pred", "score"])

    # the texts alone go to Python, and only the predictions come back
    found = docs.select(*keys, predict(docs["text"].cast("string")).alias("found"))
    return found.select(*found.columns[:-1], "found.*")


def predicted_languages(docs: DataFrame) -> DataFrame:
    """Per document doc_id, held_out, lang_pred and score, learned from the rows not held out
    (those whose CRC-32 of the doc_id is no multiple of 5). Repeated rows each keep a row."""
    held_out = F.coalesce(F.crc32(docs["doc_id"].cast("string").cast("binary")) % 5 == 0, F.lit(False))
    languages, model = learn(docs.filter(~held_out).select(docs["text"].cast("string").alias("text"), "lang"))
    return identify(docs, languages, model, [docs["doc_id"], held_out.alias("held_out")])
