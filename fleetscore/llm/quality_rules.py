"""Quality rules whose cutoffs are proven, on labelled documents, to reject few good ones.

Each rule rejects a document when one of its rates (symbols per letter, shouted words,
repeated lines ...) lies above a cutoff. Cutoffs are chosen per stratum, a language by
default, from a fixed grid. The lenient end of the grid is tested first; testing stops at
the first cutoff whose exact binomial test cannot rule out a false-rejection rate above
the rule's share of ``max_false_rejection``. That fixed order needs no correction within
a rule; the error rate is divided over all strata and rules. With probability
``1 - error_rate`` every stratum loses at most ``max_false_rejection`` of its good
documents to the cutoffs. A stratum with too few labels gets no cutoff.
"""

from __future__ import annotations

import math

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from fleetscore.llm.common import measure_rows
from fleetscore.session import run_dir

WHITE = b" \t\n\r\x0b\x0c"
CONTINUATION = bytes(range(0x80, 0xC0))
SYMBOLS = b"#*$%&|<>"
CAPITALS = bytes(range(ord("A"), ord("Z") + 1))

MEASURES = dict.fromkeys(
    ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "n_lines", "n_capitals", "n_shouts"],
    T.LongType(),
)
RATES = {
    "symbols": ("n_symbols", "word_chars"),
    "repeated_lines": ("n_dup_lines", "n_lines"),
    "repeated_words": ("n_repeat_words", "n_words"),
    "capitals": ("n_capitals", "word_chars"),
    "shouts": ("n_shouts", "n_words"),
}
CUTOFFS = [0.01, 0.02, 0.03, 0.05, 0.075, 0.1, 0.15, 0.2, 0.25, 0.3, 0.4, 0.5, 0.6, 0.7, 0.8, 0.9]
# Rejecting one good document outweighs catching this many bad ones.
GOOD_DOCUMENT_WORTH = 20


def repeated_words(words: list[bytes]) -> int:
    """Words that lie in a three-word window found at least twice."""
    if len(words) < 4:
        return 0
    index = {word: i for i, word in enumerate(set(words))}
    ids = np.fromiter(map(index.__getitem__, words), np.int64, len(words))
    pairs = ids[:-2] * len(index) + ids[1:-1]
    if len(index) > 2_000_000:  # the cube of the vocabulary would leave 64 bits
        pairs = np.unique(pairs, return_inverse=True)[1]
    _, which, count = np.unique(pairs * len(index) + ids[2:], return_inverse=True, return_counts=True)
    again = count[which] > 1
    hit = np.zeros(len(words), bool)
    for offset in range(3):
        hit[offset : offset + len(again)] |= again
    return int(hit.sum())


def measure_text(text: bytes | None) -> tuple[int, ...]:
    """The counts named in MEASURES; a null text has none."""
    text = text or b""
    words = text.split()
    lines = [line for line in text.split(b"\n") if line.strip()]
    without = lambda dropped: len(text) - len(text.translate(None, dropped))
    return (
        len(words),
        len(text.translate(None, WHITE + CONTINUATION)),
        without(SYMBOLS),
        len(lines) - len(set(lines)),
        repeated_words(words),
        len(lines),
        without(CAPITALS),
        text.count(b"!"),
    )


def measure(docs: DataFrame, text: str = "text", carry: list[str] | None = None) -> DataFrame:
    """``docs`` with the counts in MEASURES and ``base_failed`` (too short, or mostly repetition)."""
    counted = measure_rows(docs, [text], MEASURES, lambda: measure_text, carry)
    repeats = F.col("n_repeat_words") * 100 > F.col("n_words") * 50
    return counted.withColumn("base_failed", (F.col("n_words") < 50) | repeats)


def rate(rule: str) -> Column:
    part, whole = RATES[rule]
    return F.coalesce(F.try_divide(F.col(part), F.col(whole)), F.lit(0.0))


def cutoffs_below(value: Column) -> Column:
    return F.size(F.filter(F.array(*map(F.lit, CUTOFFS)), lambda cutoff: value > cutoff))


def tail_probability(k: int, n: int, p: float) -> float:
    """P(X <= k) for X ~ Binomial(n, p), for k below the mean; 1 otherwise."""
    if k >= n * p:
        return 1.0
    term = math.exp(
        math.lgamma(n + 1) - math.lgamma(k + 1) - math.lgamma(n - k + 1) + k * math.log(p) + (n - k) * math.log1p(-p)
    )
    total = term
    while k > 0 and term > total * 1e-17:
        term *= k * (1 - p) / ((n - k + 1) * p)
        total += term
        k -= 1
    return total


def choose_cutoff(good: np.ndarray, bad: np.ndarray, risk: float, error: float) -> float | None:
    """The certified cutoff that catches most; ``good[i]`` counts documents above exactly i cutoffs."""
    n, best, chosen = int(good.sum()), 0, None
    for i in reversed(range(len(CUTOFFS))):
        lost, caught = int(good[i + 1 :].sum()), int(bad[i + 1 :].sum())
        if tail_probability(lost, n, risk) > error:
            break
        if caught - GOOD_DOCUMENT_WORTH * lost > best:
            best, chosen = caught - GOOD_DOCUMENT_WORTH * lost, CUTOFFS[i]
    return chosen


def fit_cutoffs(
    measured: DataFrame,
    labels: DataFrame,
    stratum: str = "lang",
    key: str = "doc_id",
    max_false_rejection: float = 0.05,
    error_rate: float = 0.05,
) -> DataFrame:
    """One row per stratum with a cutoff, or null, for each rule.

    ``labels`` holds ``key`` and ``quality`` (1 good, 0 bad). Documents without a label,
    and those that the base rules reject, take no part; of several labels of one key the
    higher counts. Counting is one distributed aggregation to at most strata x rules x
    grid rows.
    """
    quality = labels.where(F.col("quality").isNotNull()).groupBy(key).agg(F.max("quality").alias("good"))
    above = [F.struct(F.lit(rule).alias("rule"), cutoffs_below(rate(rule)).alias("passed")) for rule in RATES]
    counts = (
        measured.where(~F.col("base_failed"))
        .select(key, F.coalesce(stratum, F.lit("")).alias("stratum"), F.array(*above).alias("rates"))
        .join(quality, key)
        .select("stratum", "good", F.inline("rates"))
        .groupBy("stratum", "rule", "passed")
        .agg(F.sum((F.col("good") == 1).cast("long")).alias("good"), F.sum((F.col("good") != 1).cast("long")).alias("bad"))
        .checkpoint()
    )
    tests = max(1, counts.select("stratum").distinct().count()) * len(RATES)

    def choose(group: pd.DataFrame) -> pd.DataFrame:
        row: dict = {"stratum": group["stratum"].iloc[0]}
        for rule in RATES:
            own = group[group["rule"] == rule]
            good, bad = (np.bincount(own["passed"], own[c], len(CUTOFFS) + 1) for c in ("good", "bad"))
            row[rule] = choose_cutoff(good, bad, max_false_rejection / len(RATES), error_rate / tests)
        return pd.DataFrame([row])

    chosen = counts.groupBy("stratum").applyInPandas(choose, "stratum string, " + ", ".join(f"{r} double" for r in RATES))
    folder = run_dir(measured.sparkSession, "quality_cutoffs")  # as files, so that Spark knows how few they are and sends them to the documents
    chosen.write.parquet(folder)
    return measured.sparkSession.read.parquet(folder)


def judge(measured: DataFrame, cutoffs: DataFrame, stratum: str = "lang") -> DataFrame:
    """``measured`` with ``failed_rules`` and ``kept``; a stratum without cutoffs keeps what passes the base rules."""
    limits = cutoffs.select(F.col("stratum").alias("rule_stratum"), F.struct(*RATES).alias("rule_limits"))
    joined = measured.join(limits, F.coalesce(stratum, F.lit("")) == F.col("rule_stratum"), "left")
    failed = F.array_compact(
        F.array(*(F.when(rate(rule) > F.col(f"rule_limits.{rule}"), F.lit(rule)) for rule in RATES))
    )
    return (
        joined.withColumn("failed_rules", failed)
        .withColumn("kept", ~F.col("base_failed") & (F.size("failed_rules") == 0))
        .drop("rule_stratum", "rule_limits")
    )
