"""Toxicity scores from a learned lexicon that also matches misspelled terms.

The lexicon is learned from labelled documents: word beginnings that are many
times as frequent in toxic documents as in others.  It is kept as a trie.  A
Levenshtein automaton runs over the trie, so that one pass over a word finds
every term that the word holds, exactly or with one edit.  What a hit counts
for depends on the words around it: inside quotation marks, or near a word of
reporting, a term is being quoted rather than used.
"""

import math
import re
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from brigade.llm.words import text_slices

LETTERS = re.compile(r"[^\W\d_]+")
LOOKALIKES = str.maketrans("013457@$!", "oieasta" + "si")
QUOTES = re.compile(r'["“”«»]')
# Words that announce somebody else's words.
REPORTING = frozenset("said says quote quoted quoting wrote called so-called".split())
WINDOW = 6  # words on each side that tell quotation from abuse
QUOTED_WEIGHT = 0.25
FUZZY_FROM = 5  # shortest term that may be matched with an edit
ENDING = 2  # letters that may follow such a match, as in a plural
SHORTEST, LONGEST = 4, 10  # letters of a learned beginning
MAX_LABELLED = 10_000  # labelled documents that the model is fitted on
MAX_TERMS = 300
MAX_USES = 4  # of one beginning in one document, so that a repetitive text does not decide alone
CACHE_WORDS = 100_000
CACHE_STATES = 50_000


class TermAutomaton:
    """Levenshtein automaton over a trie of terms, with states built as words need them.

    A state is the set of (trie node, edits so far) that the letters read XX
    """

    def __init__(self, terms: list[str]):
        self.children: list[dict[str, int]] = [{}]
        self.ends: list[int] = [0]  # length of the term that ends at a node
        for term in terms:
            node = 0
            for letter in term:
                if letter not in self.children[node]:
                    self.children[node][letter] = len(self.children)
                    self.children.append({})
                    self.ends.append(0)
                node = self.children[node][letter]
            self.ends[node] = len(term)
        self.steps: dict[frozenset, dict[str, frozenset]] = {}
        self.start = frozenset([(0, 0)])

    def step(self, state: frozenset, letter: str) -> frozenset:
        """The state after one more letter of the word."""
        out = set()
        for node, edits in state:
            below = self.children[node]
            if letter in below:
                out.add((below[letter], edits))
            if not edits and node:
                out.add((node, 1))  # a letter too many
                for child in below.values():
                    out.add((child, 1))  # another letter
                    if letter in self.children[child]:
                        out.add((self.children[child][letter], 1))  # a missing letter
        return frozenset(out)

    def find(self, word: str) -> int:
        """2 if the word begins with a term, 1 if it begins with one but for an edit and has a short ending at most, else 0."""
        if len(self.steps) > CACHE_STATES:
            self.steps.clear()
        state, near = self.start, -1  # near: how many letters the last term with an edit took
        for at, letter in enumerate(word, 1):
            known = self.steps.setdefault(state, {})
            if letter not in known:
                known[letter] = self.step(state, letter)
            state = known[letter]
            if not state:
                break
            for node, edits in state:
                if self.ends[node] and not edits:
                    return 2
                if self.ends[node] >= FUZZY_FROM:
                    near = at
        if near >= 0 and len(word) - near <= ENDING:
            return 1
        # The last letter of a term may be the missing one.
        return int(any(not edits and any(self.ends[child] >= FUZZY_FROM for child in self.children[node].values()) for node, edits in state))


@dataclass
class ToxicityModel:
    """Terms, and a logistic model over what they find in a text."""

    terms: list[str]
    weights: np.ndarray = field(default_factory=lambda: np.array([-4.0, 0, 0, 0, 0]))

    def __post_init__(self):
        self.automaton = TermAutomaton(self.terms)
        self.known: dict[str, int] = {}

    def __reduce__(self):
        return ToxicityModel, (self.terms, self.weights)

    def match(self, token: str) -> int:
        """2, 1 or 0 for a piece of text between white space, as in ``TermAutomaton.find``."""
        if token not in self.known:
            if len(self.known) >= CACHE_WORDS:
                self.known.clear()
            lower = token.lower()
            best = max(map(self.automaton.find, LETTERS.findall(lower)), default=0)
            if not best and (plain := lower.translate(LOOKALIKES)) != lower:
                best = min(1, max(map(self.automaton.find, LETTERS.findall(plain)), default=0))
            self.known[token] = best
        return self.known[token]

    def features(self, text: str) -> list[float]:
        """Constant, exact hits, hits with an edit, length, hits by length."""
        tokens = text.split()
        known = self.known
        found = [known[t] if t in known else self.match(t) for t in tokens]
        exact = fuzzy = 0.0
        if any(found):
            marks = None
            for at, kind in enumerate(found):
                if not kind:
                    continue
                if marks is None:  # quotation marks before each token
                    marks = np.concatenate(([0], np.cumsum([len(QUOTES.findall(t)) for t in tokens])))
                near = tokens[max(0, at - WINDOW) : at + WINDOW + 1]
                before = marks[at] - marks[max(0, at - WINDOW)] + len(QUOTES.findall(tokens[at].split(LETTERS.findall(tokens[at])[0])[0] if LETTERS.search(tokens[at]) else ""))
                inside = before % 2 == 1 and marks[min(len(tokens), at + WINDOW + 1)] - marks[at] > 0
                share = QUOTED_WEIGHT if inside or any(t.strip(".,:;").lower() in REPORTING for t in near) else 1.0
                if kind == 2:
                    exact += share
                else:
                    fuzzy += share
        size = len(tokens)
        return [1.0, math.log1p(exact), math.log1p(fuzzy), math.log1p(size) / 5, 20 * exact / (size + 20)]

    def score(self, texts: list[str | None]) -> np.ndarray:
        rows = np.array([self.features(t or "") for t in texts]).reshape(-1, len(self.weights))
        return 1 / (1 + np.exp(-np.clip(rows @ self.weights, -30, 30)))


def fit_logistic(rows: np.ndarray, labels: np.ndarray, penalty: float = 0.05, turns: int = 30) -> np.ndarray:
    """Weights of a logistic model by Newton's method; the first column is the constant."""
    weights = np.zeros(rows.shape[1])
    ridge = np.full(rows.shape[1], penalty)
    ridge[0] = 1e-6
    for _ in range(turns):
        p = 1 / (1 + np.exp(-np.clip(rows @ weights, -30, 30)))
        slope = rows.T @ (p - labels) + ridge * weights
        curve = (rows * (p * (1 - p))[:, None]).T @ rows + np.diag(ridge + 1e-9)
        change = np.linalg.solve(curve, slope)
        weights -= np.clip(change, -5, 5)
        if np.abs(change).max() < 1e-8:
            break
    return weights


def _beginnings(labelled: DataFrame) -> DataFrame:
    """``stem, toxic_uses, other_uses, toxic_docs`` of every word beginning."""

    def run(batches):
        counts: dict[str, list[int]] = {}
        for batch in batches:
            for text, toxic in ((t, y) for part in text_slices(batch, 0) for t, y in zip(part.column(0).to_pylist(), part.column(1).to_pylist(), strict=True)):
                own: dict[str, int] = {}
                for word in LETTERS.findall((text or "").lower()):
                    own[word] = own.get(word, 0) + 1
                stems: dict[str, int] = {}
                for word, uses in own.items():
                    for size in range(SHORTEST, min(LONGEST, len(word)) + 1):
                        stems[word[:size]] = stems.get(word[:size], 0) + uses
                for stem, uses in stems.items():
                    uses = min(uses, MAX_USES)
                    row = counts.setdefault(stem, [0, 0, 0])
                    row[1 - toxic] += uses
                    row[2] += toxic
        keys = list(counts)
        for at in range(0, len(keys), 50_000):
            part = keys[at : at + 50_000]
            columns = zip(*(counts[k] for k in part), strict=True)
            yield pa.record_batch([pa.array(part, pa.string()), *(pa.array(c, pa.int64()) for c in columns)], ["stem", "toxic_uses", "other_uses", "toxic_docs"])

    rows = labelled.select("text", "toxic").mapInArrow(run, "stem string, toxic_uses long, other_uses long, toxic_docs long")
    return rows.groupBy("stem").agg(*(F.sum(c).alias(c) for c in ("toxic_uses", "other_uses", "toxic_docs")))


def learn_terms(labelled: DataFrame) -> list[str]:
    """The word beginnings that tell toxic documents from others, best first.

    A beginning is kept if its uses are at least eight times as dense in toxic
    documents and the evidence outweighs the number of beginnings tried.  Of
    beginnings that contain one another, the best stays.
    """
    stems = _beginnings(labelled)
    words = labelled.groupBy("toxic").agg(F.sum(F.length("text") + 1).alias("size"), F.count("*").alias("docs")).collect()
    toxic = sum(r["docs"] for r in words if r["toxic"])
    size = {r["toxic"]: r["size"] or 1 for r in words}
    if len(size) < 2:
        return []
    ratio = (F.col("toxic_uses") / size[1]) / ((F.col("other_uses") + 0.5) / size[0])
    best = (
        stems.where(F.col("toxic_docs") >= max(3, toxic // 100))
        .withColumn("gain", F.col("toxic_uses") * F.log(ratio))
        .where((ratio >= 8) & (F.col("gain") >= 12))
        .orderBy(F.desc("gain"), F.desc(F.length("stem")), "stem")
        .limit(20 * MAX_TERMS)
        .collect()
    )
    terms: list[str] = []
    for row in best:
        if len(terms) < MAX_TERMS and not any(row["stem"].startswith(t) or t.startswith(row["stem"]) for t in terms):
            terms.append(row["stem"])
    return terms


def fit(labelled: DataFrame, max_labelled: int = MAX_LABELLED) -> ToxicityModel:
    """Learn the model from rows ``doc_id, text, toxic`` (0 or 1; other labels are ignored).

    At most about ``max_labelled`` rows are used, picked by a hash of doc_id.
    Without both kinds of label every score is near 0 or 1, as the labels are.
    """
    labelled = labelled.where("toxic in (0, 1)").select("doc_id", F.coalesce("text", F.lit("")).alias("text"), F.col("toxic").cast("int").alias("toxic"))
    count = labelled.count()
    if count > max_labelled:
        share = int(1_000_000 * max_labelled / count)
        labelled = labelled.where(F.pmod(F.xxhash64(F.col("doc_id"), F.lit("toxicity")), F.lit(1_000_000)) < share)
    model = ToxicityModel(learn_terms(labelled))

    def run(batches):
        for batch in batches:
            rows = [model.features(t) for part in text_slices(batch, 0) for t in part.column(0).to_pylist()]
            yield pa.record_batch([pa.array(rows, pa.list_(pa.float64())), batch.column(1)], ["features", "toxic"])

    seen = labelled.select("text", "toxic").mapInArrow(run, "features array<double>, toxic int").collect()
    if not seen:
        return model
    rows, labels = np.array([r["features"] for r in seen]), np.array([r["toxic"] for r in seen], float)
    if labels.min() == labels.max():
        return ToxicityModel(model.terms, np.array([-6.0 if labels[0] == 0 else 6.0, 0, 0, 0, 0]))
    return ToxicityModel(model.terms, fit_logistic(rows, labels))


def toxicity(docs: DataFrame, model: ToxicityModel, threshold: float = 0.5) -> DataFrame:
    """``doc_id, score, predicted`` for every row; null and empty texts are scored as empty."""

    def run(batches):
        for batch in batches:
            for part in text_slices(batch, 1):
                scores = model.score(part.column(1).to_pylist())
                yield pa.record_batch([part.column(0), pa.array(scores), pa.array((scores >= threshold).astype(np.int32))], ["doc_id", "score", "predicted"])

    return docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text")).mapInArrow(run, "doc_id long, score double, predicted int")


def without_toxic(docs: DataFrame, model: ToxicityModel, threshold: float = 0.5) -> DataFrame:
    """The rows of ``docs``, all columns, whose text scores below the threshold."""
    text = docs.columns.index("text")

    def run(batches):
        for batch in batches:
            for part in text_slices(batch, text):
                yield part.filter(pa.array(model.score(part.column(text).to_pylist()) < threshold))

    return docs.mapInArrow(run, docs.schema)
