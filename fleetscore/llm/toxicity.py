"""Score toxicity by the nearest labelled examples under exact TF-IDF cosine similarity.

A bounded sample of labelled documents forms the index. A term's TF-IDF weight grows with how
surely its frequency differs between toxic and other examples, so the many neutral words of a
long text do not drown the few that matter; it is zero where chance explains the difference. No
number of terms is set, and three toxic examples can be enough for a word to count. Examples
lie in blocks, and each term knows its largest weight per block; these bound the similarity
that a block can offer, so a search reads the most promising blocks first, then only those that
can still improve on the neighbours it has. The neighbours vote with their similarity as
weight, against the share of toxic examples, which prevails where a text has only faintly
telling terms. An isotonic fit on leave-one-out votes turns the vote into a probability.
"""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Callable, Iterable

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from fleetscore.llm.common import ensure_checkpoints, measure_rows
from fleetscore.llm.decontaminate import TO_SPACE

NEIGHBOURS = 50
BLOCK = 256
NEAR_BLOCKS = 1
COMMON = 10  # a term in more than one of so many examples is read as a plain row of weights
# Chi-square values: below the first (0.1 % by chance) a term weighs nothing, from the second on its full TF-IDF.
CHANCE, CERTAIN = 10.8, 25.0
PRIOR = 10.0  # weight of the overall share in a vote; two neighbours by a surely telling term weigh about as much
CACHED_QUERIES = 50_000
ROUNDING = 1e-9
EVIDENCE = T.ArrayType(
    T.StructType(
        [
            T.StructField("example", T.StringType()),
            T.StructField("similarity", T.DoubleType()),
            T.StructField("toxic", T.IntegerType()),
        ]
    )
)

Vector = dict[int, float]


def terms_of(text: bytes | None) -> list[bytes]:
    return (text or b"").decode().lower().encode().translate(TO_SPACE).split()


def positions(starts: np.ndarray, stops: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """All whole numbers of the ranges ``starts`` to ``stops``, one range after the other, and the ranges' lengths."""
    sizes = stops - starts
    return np.repeat(stops - np.cumsum(sizes), sizes) + np.arange(sizes.sum()), sizes


class BlockMaxIndex:
    """Examples in blocks; a term's postings lie together, cut into one run per block, each with its largest weight."""

    def __init__(self, vectors: list[Vector]) -> None:
        self.rows: dict[int, np.ndarray] = {}  # common terms' weights in all examples, made when first read
        self.size, self.n_blocks = len(vectors), -(-len(vectors) // BLOCK)
        terms = np.array([term for vector in vectors for term in vector], int)
        order = np.argsort(terms, kind="stable")
        terms = terms[order]
        self.examples = np.repeat(np.arange(self.size), [len(vector) for vector in vectors])[order]
        self.weights = np.array([weight for vector in vectors for weight in vector.values()], float)[order]
        place = terms * self.n_blocks + self.examples // BLOCK
        starts = np.flatnonzero(np.diff(place, prepend=-1))
        self.run_blocks = self.examples[starts] // BLOCK
        self.run_largest = np.maximum.reduceat(self.weights, starts) if len(starts) else self.weights
        self.n_terms = int(terms[-1]) + 1 if len(terms) else 0
        self.term_runs = np.searchsorted(terms[starts], np.arange(self.n_terms + 1))
        self.term_ends = np.searchsorted(terms, np.arange(self.n_terms + 1)).tolist()

    def search(self, query: Vector, k: int) -> list[tuple[float, int]]:
        """The k most similar examples with any similarity, as (cosine, example), best first; of equal ones the first."""
        known = [term for term in query if term < self.n_terms]
        if not known:
            return []
        runs, sizes = positions(self.term_runs[known], self.term_runs[np.array(known) + 1])
        weights, blocks = np.repeat([query[term] for term in known], sizes), self.run_blocks[runs]
        bounds = np.bincount(blocks, weights * self.run_largest[runs], self.n_blocks)
        # Alike examples lie in neighbouring blocks, so whole ranges of blocks are read.
        best = int(np.argmax(bounds))
        start, stop = max(0, best - NEAR_BLOCKS), best + NEAR_BLOCKS + 1
        scores, least = self.read(query, known, start, stop, k)
        open_blocks = np.flatnonzero(bounds >= least * (1 - ROUNDING))
        if open_blocks[0] < start or open_blocks[-1] >= stop:
            scores, least = self.read(query, known, min(start, open_blocks[0]), max(stop, open_blocks[-1] + 1), k)
        near = np.flatnonzero((scores > 0) & (scores >= least))
        near = near[np.argsort(-scores[near], kind="stable")][:k]
        return list(zip(scores[near].tolist(), near.tolist(), strict=True))

    def read(self, query: Vector, known: list[int], start: int, stop: int, k: int) -> tuple[np.ndarray, float]:
        """Exact similarities of the examples in blocks ``start`` to ``stop``, zero elsewhere, and the k-th largest."""
        scores, limits = np.zeros(self.size), (start * BLOCK, stop * BLOCK)
        for term in known:
            first, last = self.term_ends[term : term + 2]
            if (last - first) * COMMON > self.size:
                if term not in self.rows:
                    self.rows[term] = np.zeros(self.size)
                    self.rows[term][self.examples[first:last]] = self.weights[first:last]
                scores[slice(*limits)] += query[term] * self.rows[term][slice(*limits)]
                continue
            a, b = np.searchsorted(self.examples[first:last], limits)
            scores[self.examples[first + a : first + b]] += query[term] * self.weights[first + a : first + b]
        own = scores[slice(*limits)]
        return scores, float(np.partition(own, len(own) - k)[len(own) - k]) if len(own) > k else 0.0


def isotonic(votes: np.ndarray, labels: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Vote -> probability as the points of a non-decreasing line, by pooling neighbours that fall."""
    pools: list[list[float]] = []
    for vote, label in sorted(zip(votes.tolist(), labels.tolist(), strict=True)):
        pools.append([vote, label, 1.0])
        while len(pools) > 1 and pools[-2][1] * pools[-1][2] >= pools[-1][1] * pools[-2][2]:
            vote, label, n = pools.pop()
            pools[-1] = [pools[-1][0] + vote, pools[-1][1] + label, pools[-1][2] + n]
    return np.array([v / n for v, _, n in pools]), np.array([(y + 0.1) / (n + 1.0) for _, y, n in pools])


class ToxicityModel:
    """Vocabulary, index and calibration; small enough to send to every executor."""

    def __init__(self, terms: list[tuple[str, float]], examples: list[tuple[str, int, list[str], list[int]]]) -> None:
        """``terms``: (term, weight); ``examples``: (id, label, terms, counts)."""
        self.ids = {term.encode(): i for i, (term, _) in enumerate(terms)}
        self.weights = [weight for _, weight in terms]
        vectors = [self.vector(words, counts)[0] for _, _, words, counts in examples]
        silent = [label for (_, label, _, _), v in zip(examples, vectors, strict=True) if not v]
        self.without_terms = (sum(silent) + 0.1) / (len(silent) + 1.0)
        # Examples led by the same term share blocks, which keeps most blocks' bounds low.
        told = sorted(
            ((max(v, key=v.get), example[0], example[1], v) for example, v in zip(examples, vectors, strict=True) if v),
            key=lambda x: x[:2],
        )
        self.names, self.labels = [x[1] for x in told], np.array([x[2] for x in told], int)
        self.index = BlockMaxIndex([x[3] for x in told])
        self.share = (sum(x[1] for x in examples) + 0.1) / (len(examples) + 1.0)
        self.line = np.zeros(1), np.full(1, self.without_terms)

    def vector(self, terms: Iterable[str | bytes], counts: Iterable[int]) -> tuple[Vector, float]:
        """The terms' weights as a vector of length one, and their length before."""
        ids = [self.ids.get(t.encode() if isinstance(t, str) else t) for t in terms]
        weights = {i: (1 + math.log(n)) * self.weights[i] for i, n in zip(ids, counts, strict=True) if i is not None}
        norm = math.sqrt(sum(w * w for w in weights.values()))
        return {t: w / norm for t, w in weights.items()}, norm

    def vote_without(self, name: str, terms: list[str], counts: list[int]) -> float | None:
        """The vote on an example by all others; None for one without terms."""
        vector, strength = self.vector(terms, counts)
        others = [n for n in self.index.search(vector, NEIGHBOURS + 1) if self.names[n[1]] != name]
        return self.vote(others, strength) if vector else None

    def vote(self, neighbours: list[tuple[float, int]], strength: float) -> float:
        toxic = sum(s for s, e in neighbours if self.labels[e])
        return (strength * toxic + PRIOR * self.share) / (strength * sum(s for s, _ in neighbours) + PRIOR)

    def score(self, counts: dict[bytes, int]) -> tuple[float, list[tuple[str, float, int]]]:
        vector, strength = self.vector(counts, counts.values())
        neighbours = self.index.search(vector, NEIGHBOURS)
        if not neighbours:
            return self.without_terms, []
        evidence = [(self.names[e], s, int(self.labels[e])) for s, e in neighbours[:3]]
        return float(np.interp(self.vote(neighbours, strength), *self.line)), evidence


def fit(
    docs: DataFrame, labels: DataFrame, key: str = "doc_id", text: str = "text", max_examples: int = 20_000
) -> ToxicityModel:
    """Learn from ``labels`` (``key``, ``toxic``), of which at most ``max_examples`` random ones serve as examples.

    Null labels are ignored; of several labels of one key the higher counts.
    """
    ensure_checkpoints(docs.sparkSession)
    chosen = labels.dropna(subset=[key, "toxic"]).groupBy(key).agg(F.max("toxic").alias("label"))
    chosen = chosen.orderBy(F.xxhash64(key), key).limit(max_examples)  # bounded, so it may be broadcast

    def start() -> Callable[[bytes | None], tuple]:
        def count(body: bytes | None) -> tuple:
            counts = Counter(terms_of(body))
            return [t.decode() for t in counts], list(counts.values())

        return count

    # Copies of one text would make all its words look telling, so each text counts once.
    labelled = docs.select(key, text).join(F.broadcast(chosen), key)
    labelled = labelled.groupBy(text).agg(F.min(key).alias(key), F.max("label").alias("label"))
    kinds = {"terms": T.ArrayType(T.StringType()), "counts": T.ArrayType(T.LongType())}
    examples = measure_rows(labelled, [text], kinds, start, [key, "label"]).checkpoint()
    n, toxic = examples.agg(F.count("*"), F.coalesce(F.sum("label"), F.lit(0))).first()
    both, found, share = F.col("both"), F.col("n"), toxic / max(n, 1)
    # Chi-square of the two-by-two table (term present or not, toxic or not), corrected for small counts.
    gap = F.greatest(F.abs(both - found * share) - 0.5, F.lit(0.0))
    chi_square = F.try_divide(gap * gap * n, found * (n - found) * (share * (1 - share)))
    certainty = F.least(F.pow(chi_square / CERTAIN, 2), F.lit(1.0))
    terms = (
        examples.select("label", F.explode("terms").alias("term"))
        .groupBy("term")
        .agg(F.count("*").cast("double").alias("n"), F.sum("label").cast("double").alias("both"))
        .where(chi_square >= CHANCE)
        .select("term", ((F.log((n + 1) / (found + 1)) + 1) * certainty).alias("weight"))
        .orderBy("term")
        .collect()
    )
    known = {row["term"] for row in terms}

    def restrict(words: list[str], counts: list[int]) -> tuple:
        told = [(w, n) for w, n in zip(words, counts, strict=True) if w in known]
        return [w for w, _ in told], [n for _, n in told]

    telling = measure_rows(examples, ["terms", "counts"], kinds, lambda: restrict)
    telling = telling.select(F.col(key).cast("string").alias("name"), "label", "terms", "counts").checkpoint()
    model = ToxicityModel([tuple(row) for row in terms], sorted(map(tuple, telling.collect())))
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def judge() -> Callable[..., tuple]:
        model = shared.value
        return lambda name, words, counts: (model.vote_without(name.decode(), words, counts),)

    votes = measure_rows(telling, ["name", "terms", "counts"], {"vote": T.DoubleType()}, judge, ["label"]).dropna().collect()
    if votes:
        model.line = isotonic(np.array([row["vote"] for row in votes]), np.array([row["label"] for row in votes]))
    return model


def score(docs: DataFrame, model: ToxicityModel, text: str = "text", carry: list[str] | None = None) -> DataFrame:
    """``docs`` with ``score`` (0 to 1) and ``evidence``, the three nearest examples.

    A text without any term of the vocabulary, an empty or null one included, scores as
    such examples do and has no evidence.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def start() -> Callable[[bytes | None], tuple]:
        model, known = shared.value, {}

        def measure(body: bytes | None) -> tuple:
            words = terms_of(body)
            counts = Counter(w for w in words if w in model.ids)
            query = tuple(sorted(counts.items()))
            if query not in known:
                if len(known) >= CACHED_QUERIES:
                    known.clear()
                known[query] = model.score(counts)
            return known[query]

        return measure

    return measure_rows(docs, [text], {"score": T.DoubleType(), "evidence": EVIDENCE}, start, carry)
