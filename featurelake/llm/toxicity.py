"""Toxicity scores by weak supervision.

Voters are word beginnings that stand out in texts labelled toxic, and patterns of writing.
A generative label model learns, from how the voters agree on a sample, how often each is
right and which of them repeat each other, and gives every sampled text a probability. A
linear classifier over the word beginnings is trained on these and scores all texts.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType

from featurelake.llm.common import LongTable, saved
from featurelake.llm.letters import Letters
from featurelake.llm.tokens import row_slices

#: Labelled texts learned from, at most; they are chosen by a hash of their id.
LEARNED = 16_000
#: Word beginnings that vote, and their lengths in letters.
VOTERS, SHORTEST, LONGEST = 600, 3, 8
#: Evidence a beginning needs to vote; less is common by chance among 100,000 beginnings.
GAIN = 12.0
#: Share of the labelled texts with a beginning that must be toxic for it to vote.
PRECISE = 0.85
#: Share of the toxic texts that must have it; copies of one text don't make a voter.
SUPPORT = 0.02

#: Bytes of text read at a time; the arrays made from them take many times as much memory.
READ_BYTES = 1 << 20

#: Patterns that vote: insults addressed to the reader, shouting, and runs of marks.
PATTERNS = [
    r"(?i)\b(you|you're|your) (are |all )?(a |an |such )?\w+ (idiot|moron|loser|clown)",
    r"(\b[A-Z]{4,}\b\W+){6}",
    r"[!?]{3,}",
]


def beginnings(letters: Letters) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Keys of word beginnings and the words they are from, for one length after another."""
    for n, keys in letters.keys(LONGEST):
        if n >= SHORTEST:
            at = np.flatnonzero(letters.place == n - 1)
            yield keys[at], letters.word[at]


def text_features(letters: Letters, table: LongTable) -> tuple[np.ndarray, np.ndarray]:
    """Pairs of a text and a feature that it has, without repeats."""
    word, feature = [], []
    for keys, words in beginnings(letters):
        found = table.get(keys)
        word.append(words[found >= 0])
        feature.append(found[found >= 0].astype("i8"))
    return in_texts(letters, np.concatenate(word), np.concatenate(feature))


def in_texts(letters: Letters, word: np.ndarray, feature: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Pairs of a text and a feature, without repeats, for words and the features they have."""
    order = np.argsort(word, kind="stable")
    word, feature = word[order], feature[order]
    first, count = np.searchsorted(word, np.arange(letters.words)), np.bincount(word, minlength=letters.words)
    places = np.flatnonzero(count[letters.use])
    used = letters.use[places]
    size = count[used]
    at = np.repeat(first[used] - np.cumsum(size) + size, size) + np.arange(size.sum())
    text = np.searchsorted(letters.bounds, np.repeat(places, size), "right") - 1
    pairs = np.unique(text.astype("i8") << 32 | feature[at])
    return pairs >> 32, pairs & (1 << 32) - 1


def count_beginnings(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """In how many texts with and without ``toxic`` > 0 each word beginning is, a few texts and
    one length at a time. A beginning comes again with other texts."""
    for batch in row_slices(batches, "text", READ_BYTES):
        letters, toxic = Letters.of(batch["text"]), np.asarray(batch["toxic"].fill_null(0)) > 0
        for found, words in beginnings(letters):
            keys, at = np.unique(found, return_inverse=True)
            text, key = in_texts(letters, words, at)
            with_, all_ = np.bincount(key[toxic[text]], minlength=len(keys)), np.bincount(key, minlength=len(keys))
            yield pa.RecordBatch.from_arrays([pa.array(keys), pa.array(with_), pa.array(all_ - with_)], ["key", "toxic", "other"])


@dataclass
class ToxicityModel:
    features: np.ndarray  # keys of word beginnings
    weights: np.ndarray
    base: float

    def score(self, texts: pa.StringArray) -> np.ndarray:
        text, feature = text_features(Letters.of(texts), LongTable(self.features, np.arange(len(self.features)), -1))
        return 1 / (1 + np.exp(-np.clip(self.base + np.bincount(text, self.weights[feature], len(texts)), -50, 50)))


def label_model(votes: np.ndarray, words: int, share: float, passes: int = 25) -> np.ndarray:
    """Probability that each row is toxic, from 0/1 votes alone and the share of toxic rows.

    The first ``words`` voters are word beginnings, the others patterns. A voter without a vote
    abstains, but that no word voted at all counts as a vote of its own.

    Rates of voting on toxic and on other rows are estimated by expectation-maximisation.
    Voters that still go together within the two classes repeat each other: each one's
    weight is divided by the correlations it has with all voters.
    """
    start = votes[:, :words].sum(1)
    votes = np.hstack([votes, (start == 0)[:, None]]).astype("f4")
    toxic = np.where(start > 0, 1 - 0.5 ** np.minimum(start, 10), 0.01)
    weight = np.ones(votes.shape[1])
    for turn in range(passes):
        right = (toxic @ votes + 0.5) / (toxic.sum() + 1)
        wrong = ((1 - toxic) @ votes + 0.05) / ((1 - toxic).sum() + 1)
        if turn % 5 == 0:
            left = votes - np.outer(toxic, right) - np.outer(1 - toxic, wrong)
            left = (left / np.maximum(np.sqrt((left**2).sum(0)), 1e-6)).astype("f4")
            related = np.abs(left.T @ left)
            weight = 1 / np.maximum(np.where(related > 0.2, related, 0).sum(0), 1)
        odds = np.log(share / (1 - share)) + votes @ (weight * np.log(right / wrong))
        odds += np.where(start > 0, np.log((1 - right[-1]) / (1 - wrong[-1])), 0)
        toxic = 1 / (1 + np.exp(-np.clip(odds, -30, 30)))
    return toxic


def linear_classifier(rows: np.ndarray, chance: np.ndarray, ridge: float = 0.3, passes: int = 12) -> tuple[np.ndarray, float]:
    """Weights and base of a logistic regression on probabilities, by Newton's method."""
    x = np.hstack([rows, np.ones((len(rows), 1))]).astype("f4")
    w = np.zeros(x.shape[1])
    penalty = np.full(x.shape[1], ridge)
    penalty[-1] = 1e-6
    for _ in range(passes):
        p = 1 / (1 + np.exp(-np.clip(x @ w, -30, 30)))
        slope = x.T @ (chance - p) - penalty * w
        curve = (x.T * (p * (1 - p) + 1e-6)).astype("f4") @ x + np.diag(penalty)
        w += np.linalg.solve(curve, slope)
    return w[:-1], float(w[-1])


def learn(docs: DataFrame, labels: DataFrame) -> ToxicityModel:
    """Learn from ``text`` of documents and ``toxic`` (0 or 1) of ``labels``, joined by doc_id.

    Takes up to ``LEARNED`` labelled texts; a doc_id with several labels is toxic if one says
    so. Without toxic examples, the model scores everything 0.
    """
    known = labels.filter("toxic is not null and doc_id is not null").groupBy("doc_id").agg(F.max("toxic").alias("toxic"))
    known = known.join(docs.select("doc_id"), "doc_id", "left_semi")  # labels may cover many more documents
    picked = known.orderBy(F.xxhash64("doc_id"), "doc_id").limit(LEARNED)
    texts = docs.select("doc_id", docs["text"].cast("string").alias("text"))
    sample = saved(texts.join(F.broadcast(picked), "doc_id").select("text", "toxic"), "labelled-texts")

    n_toxic, n_other = sample.agg(
        F.coalesce(F.sum((F.col("toxic") > 0).cast("long")), F.lit(0)), F.coalesce(F.sum((F.col("toxic") <= 0).cast("long")), F.lit(0))
    ).first()
    if not n_toxic:
        return ToxicityModel(np.empty(0, "i8"), np.empty(0), -50.0)
    seen = sample.mapInArrow(count_beginnings, "key long, toxic long, other long").groupBy("key").agg(F.sum("toxic").alias("toxic"), F.sum("other").alias("other"))
    share = n_toxic / (n_toxic + n_other)
    own = F.col("toxic") / (F.col("toxic") + F.col("other"))
    # how much likelier the labels are if this beginning matters, as a logarithm
    gain = F.col("toxic") * F.log(own / share) + F.when(own < 1, F.col("other") * F.log((1 - own) / (1.000001 - share))).otherwise(0)
    chosen = seen.filter((own > PRECISE) & (gain > GAIN) & (F.col("toxic") >= SUPPORT * n_toxic)).orderBy(-gain, "key").limit(VOTERS)
    features = np.array([r.key for r in chosen.select("key").collect()], "i8")

    def vote(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table = LongTable(features, np.arange(len(features)), -1)
        for batch in row_slices(batches, "text", READ_BYTES):
            votes = np.zeros((len(batch), len(features) + len(PATTERNS)), "u1")
            votes[text_features(Letters.of(batch["text"]), table)] = 1
            for k, pattern in enumerate(PATTERNS):
                votes[:, len(features) + k] = np.asarray(pc.match_substring_regex(batch["text"].fill_null(""), pattern))
            yield pa.RecordBatch.from_arrays([pa.array([v.tobytes() for v in np.packbits(votes, axis=1)])], ["votes"])

    rows = [np.frombuffer(r.votes, "u1") for r in sample.mapInArrow(vote, "votes binary").collect()]
    votes = np.unpackbits(np.array(rows), axis=1)[:, : len(features) + len(PATTERNS)]
    chance = label_model(votes, len(features), n_toxic / (n_toxic + n_other + 1.0))
    weights, base = linear_classifier(votes[:, : len(features)], chance)
    return ToxicityModel(features, weights, base)


def score_texts(docs: DataFrame, model: ToxicityModel, keys: list[Column]) -> DataFrame:
    """``keys`` and ``score`` (0 to 1) of every whole text; a null text scores as an empty one."""

    @F.arrow_udf(DoubleType())
    def score(texts: pa.Array) -> pa.Array:
        parts = row_slices([pa.RecordBatch.from_arrays([texts], ["text"])], "text", READ_BYTES)
        return pa.array(np.concatenate([np.empty(0), *(model.score(part["text"]) for part in parts)]))

    # the texts alone go to Python, and only their scores come back
    return docs.select(*keys, score(docs["text"].cast("string")).alias("score"))


def toxicity_scores(docs: DataFrame, labels: DataFrame, threshold: float = 0.3) -> DataFrame:
    """Per document doc_id, held_out, score and predicted (1 from ``threshold`` on), learned from
    the labels not held out (CRC-32 of the doc_id leaves another rest than 2 by 4)."""
    held_out = F.coalesce(F.crc32(F.col("doc_id").cast("string").cast("binary")) % 4 == 2, F.lit(False))
    model = learn(docs, labels.filter(~held_out))
    scores = score_texts(docs, model, [docs["doc_id"], held_out.alias("held_out")])
    return scores.withColumn("predicted", (F.col("score") >= threshold).cast("int"))
