"""Document quality without hand-made labels.

Several rough labellers vote good, bad or nothing on every document.  An
expectation-maximisation over the counts of all vote patterns estimates how
far each labeller can be trusted, and gives every pattern a probability of
being good.  A linear model on hashed character trigrams is then trained on
these probabilities, and so also judges what no labeller looks for.
"""

from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from brigade.llm.words import buffers, text_slices, word_hashes

LABELLERS = ("symbols", "capitals", "repeated_words", "stutter", "repeated_lines", "bars", "shouting", "word_length")
# For each labeller: a document is good below (or above, if the first is larger) the first bound, bad beyond the second.
BOUNDS = {"symbols": (0.01, 0.04), "capitals": (0.12, 0.3), "repeated_words": (0.45, 0.65), "stutter": (0.02, 0.1), "repeated_lines": (0.2, 0.45), "bars": (0.02, 0.15), "shouting": (0.05, 0.25), "word_length": (1.8, 2.5)}
SYMBOLS, UPPER, LETTER, BAR, SHOUT, LINE = (np.zeros(256, bool) for _ in range(6))
SYMBOLS[list(b"#$%&*+<=>@\\^_`{|}~")] = True
UPPER[65:91] = True
LETTER[65:91] = LETTER[97:123] = True
BAR[ord("|")] = SHOUT[ord("!")] = LINE[10] = True
# What is assumed of a labeller before any vote: it blames this share of good documents, as if
# seen on so many.  A small corpus can't tell a rare kind of junk from one labeller's errors.
BLAMED = 0.005
PRIOR_DOCUMENTS = 20_000
USUAL_WORD = 6.0  # bytes of a word with the space after it
BUCKETS = 2048
FIT_DOCUMENTS = 4000  # documents that the linear model is trained on


def measures(texts: pa.Array) -> np.ndarray:
    """One row for each text, one column for each labeller; not a number where it has nothing to say."""
    data, offsets = buffers(texts)
    sizes = np.diff(offsets)
    count = lambda kind: np.diff(np.concatenate(([0], np.cumsum(kind[data], dtype=np.int64)))[offsets])
    hashes, rows = word_hashes(texts)
    words = np.diff(rows)
    row_of = np.repeat(np.arange(len(words)), words)
    order = np.lexsort((hashes, row_of))
    fresh = np.append(True, (hashes[order][1:] != hashes[order][:-1]) | (row_of[order][1:] != row_of[order][:-1])) if len(order) else np.zeros(0, bool)
    distinct = np.bincount(row_of[order][fresh], minlength=len(words))
    lines = [t.as_py().split("\n") if n else [] for t, n in zip(texts, count(LINE), strict=True)]
    with np.errstate(divide="ignore", invalid="ignore"):
        columns = {
            "symbols": count(SYMBOLS) / sizes,
            "capitals": count(UPPER) / count(LETTER),
            "repeated_words": np.where(words >= 20, 1 - distinct / words, np.nan),
            "stutter": np.where(words >= 5, np.bincount(row_of[1:][(hashes[1:] == hashes[:-1]) & (row_of[1:] == row_of[:-1])], minlength=len(words)) / words, np.nan),
            "repeated_lines": np.array([1 - len(set(own)) / len(own) if len(own) > 2 else np.nan for own in lines]),
            "bars": count(BAR) / words,
            "shouting": count(SHOUT) / words,
            "word_length": np.where(words >= 10, np.abs(sizes / words - USUAL_WORD), np.nan),
        }
    return np.stack([columns[name] for name in LABELLERS], axis=1)


def votes(measured: np.ndarray) -> np.ndarray:
    """1 for good, 0 for bad, 2 for no vote."""
    good, bad = (np.array([BOUNDS[name][k] for name in LABELLERS]) for k in (0, 1))
    return np.where(np.isnan(measured) | ~np.isfinite(measured), 2, np.where(measured <= good, 1, np.where(measured >= bad, 0, 2)))


def pattern(voted: np.ndarray) -> np.ndarray:
    """Each row of votes as one number."""
    return voted @ (3 ** np.arange(len(LABELLERS)))


def trust(patterns: np.ndarray, counts: np.ndarray, turns: int = 100) -> np.ndarray:
    """The probability that a document with each vote pattern is good.

    Labellers are taken as independent given the quality.  The first guess is
    that one bad vote makes a document doubtful and two make it bad.
    """
    voted = patterns[:, None] // 3 ** np.arange(len(LABELLERS)) % 3
    good = np.where((voted < 2).any(axis=1), 0.95 * 0.2 ** (voted == 0).sum(axis=1), 0.5)
    for _ in range(turns):
        odds = np.log((good @ counts + 1) / ((1 - good) @ counts + 1)) * np.ones(len(patterns))
        for k in range(voted.shape[1]):
            for vote in (0, 1):
                mine = voted[:, k] == vote
                any_vote = voted[:, k] < 2
                # Half of the bad documents get a good vote to begin with, and nearly all good ones.
                expected = BLAMED if vote == 0 else 1 - BLAMED
                given_good = (good[mine] @ counts[mine] + expected * PRIOR_DOCUMENTS) / (good[any_vote] @ counts[any_vote] + PRIOR_DOCUMENTS)
                given_bad = ((1 - good[mine]) @ counts[mine] + 2) / ((1 - good[any_vote]) @ counts[any_vote] + 4)
                odds[mine] += np.log(given_good / given_bad)
        updated = 1 / (1 + np.exp(-np.clip(odds, -30, 30)))
        if np.abs(updated - good).max() < 1e-6:
            break
        good = updated
    return good


def trigrams(texts: pa.Array) -> np.ndarray:
    """Each text's hashed character trigrams as a unit vector, and a constant."""
    data, offsets = buffers(texts)
    codes = data.astype(np.uint32)
    hashed = np.zeros(len(codes), np.uint32)
    if len(codes) > 2:
        hashed[:-2] = (codes[:-2] * np.uint32(0x9E3779B1) + codes[1:-1] * np.uint32(0x85EBCA77) + codes[2:] * np.uint32(0xC2B2AE3D)) >> np.uint32(21)
    out = np.zeros((len(texts), BUCKETS + 1), np.float32)
    for k, (start, stop) in enumerate(zip(offsets[:-1].tolist(), offsets[1:].tolist(), strict=True)):
        if stop - start > 2:
            own = np.sqrt(np.bincount(hashed[start : stop - 2], minlength=BUCKETS))
            out[k, :-1] = own / np.linalg.norm(own)
    out[:, -1] = 1
    return out


def fit_linear(rows: np.ndarray, good: np.ndarray, turns: int = 300, rate: float = 4.0) -> np.ndarray:
    """Weights of a logistic model for soft labels, both classes weighing the same."""
    weights, speed = np.zeros(rows.shape[1], np.float32), np.zeros(rows.shape[1], np.float32)
    balance = good / max(good.sum(), 1) + (1 - good) / max((1 - good).sum(), 1)
    balance /= max(balance.sum(), 1e-9)
    for _ in range(turns):
        p = 1 / (1 + np.exp(-np.clip(rows @ weights, -30, 30)))
        speed = 0.9 * speed - rate * (((p - good) * balance) @ rows + 1e-5 * weights).astype(np.float32)
        weights += speed
    return weights


class QualityModel(NamedTuple):
    """``good``: for each vote pattern, the probability of being good; ``weights``: the linear scorer's."""

    good: np.ndarray
    weights: np.ndarray


def _texts(docs: DataFrame) -> DataFrame:
    return docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.coalesce(F.col("text").cast("string"), F.lit("")).alias("text"))


def fit(docs: DataFrame, fit_documents: int = FIT_DOCUMENTS) -> QualityModel:
    """Estimate the labellers' accuracies and train the linear scorer; no hand-made labels are read.

    Vote patterns are counted over all documents; the linear model is trained
    on about ``fit_documents`` of them, picked by a hash of doc_id.
    """
    docs = _texts(docs)

    def count(batches):
        total = np.zeros(3 ** len(LABELLERS), np.int64)
        for batch in batches:
            for part in text_slices(batch, 0):
                total += np.bincount(pattern(votes(measures(part.column(0)))), minlength=len(total))
        seen = np.flatnonzero(total)
        yield pa.record_batch([pa.array(seen), pa.array(total[seen])], ["pattern", "documents"])

    counted = docs.select("text").mapInArrow(count, "pattern long, documents long").groupBy("pattern").agg(F.sum("documents").alias("documents"))
    rows = counted.orderBy("pattern").collect()  # at most 3 ** 8 patterns
    good = np.full(3 ** len(LABELLERS), 0.5)
    if rows:
        patterns = np.array([r["pattern"] for r in rows])
        good[patterns] = trust(patterns, np.array([r["documents"] for r in rows], float))
    total = sum(r["documents"] for r in rows)

    def sample(batches):
        for batch in batches:
            for part in text_slices(batch, 0):
                found = trigrams(part.column(0)).astype(np.float16)
                label = good[pattern(votes(measures(part.column(0))))]
                yield pa.record_batch([pa.array([r.tobytes() for r in found], pa.binary()), pa.array(label)], ["grams", "good"])

    share = min(1_000_000, int(1_000_000 * fit_documents / max(total, 1)) + 1)
    chosen = docs.where(F.pmod(F.xxhash64("doc_id", F.lit("quality")), F.lit(1_000_000)) < share).select("text")
    fitted = chosen.mapInArrow(sample, "grams binary, good double").collect()
    weights = np.zeros(BUCKETS + 1, np.float32)
    if fitted:
        grams = np.frombuffer(b"".join(r["grams"] for r in fitted), np.float16).reshape(len(fitted), -1).astype(np.float32)
        weights = fit_linear(grams, np.array([r["good"] for r in fitted]))
    return QualityModel(good, weights)


def score(docs: DataFrame, model: QualityModel, threshold: float = 0.5) -> DataFrame:
    """``doc_id, voted_good, score, keep`` for every row, repeated ones too.

    ``voted_good`` is the labellers' joint probability that the document is
    good, ``score`` the linear model's, and ``keep`` whether it reaches the
    threshold.  Null and empty texts get no votes and are scored like any other.
    """
    good, weights = model

    def run(batches):
        for batch in batches:
            for part in text_slices(batch, 1):
                texts = part.column(1)
                scores = 1 / (1 + np.exp(-np.clip(trigrams(texts) @ weights, -30, 30).astype(float)))
                columns = [part.column(0), pa.array(good[pattern(votes(measures(texts)))]), pa.array(scores), pa.array(scores >= threshold)]
                yield pa.record_batch(columns, ["doc_id", "voted_good", "score", "keep"])

    return _texts(docs).mapInArrow(run, "doc_id long, voted_good double, score double, keep boolean")


def quality(docs: DataFrame, threshold: float = 0.5, fit_documents: int = FIT_DOCUMENTS) -> DataFrame:
    """Every row of ``docs`` scored by a model fitted on ``docs``."""
    return score(docs, fit(docs, fit_documents), threshold)
