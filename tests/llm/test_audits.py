"""Operators that audit a corpus: manifests, source divergence and fingerprints, against plain versions."""

import random
import re
from collections import Counter, defaultdict
from hashlib import sha256

import numpy as np
import pytest
from pyspark.sql import functions as F

from fleetscore.llm import divergence, fingerprints, merkle


def digest(*parts: str) -> str:
    return sha256("".join(parts).encode()).hexdigest()


def plain_tree(level: list[str]) -> tuple[str, list[str]]:
    """The root, and of each leaf the siblings from the bottom up."""
    siblings, under = [""] * len(level), [[i] for i in range(len(level))]
    while len(level) > 1:
        for i, leaves in enumerate(under):
            start = i - i % 3
            for leaf in leaves:
                siblings[leaf] += "".join(level[start:i] + level[i + 1 : start + 3])
        level = [digest(*level[i : i + 3]) for i in range(0, len(level), 3)]
        under = [sum(under[i : i + 3], []) for i in range(0, len(under), 3)]
    return level[0], siblings


@pytest.mark.parametrize("n", [1, 2, 3, 4, 9, 10, 28, 100])
def test_log_places_follow_from_subtree_sizes(n):
    leaves = [sha256(str(i).encode()).digest() for i in range(n)]
    levels = merkle.levels_above(n)
    log = merkle.append_nodes(leaves, levels)
    assert log[-1].hex() == plain_tree([leaf.hex() for leaf in leaves])[0]
    places = [merkle.log_place(level, i, n, levels) for level in range(levels + 1) for i in range(-(-n // 3**level))]
    assert sorted(places) == list(range(len(log)))
    assert [log[merkle.log_place(0, i, n, levels)] for i in range(n)] == leaves


@pytest.mark.parametrize("block_levels", [1, 2, 7])
def test_manifest_equals_plain_trees(spark, block_levels):
    # Small blocks give trees of several layers. Ids repeat or are null, and so do whole rows; a source may be null or empty.
    sizes = {None: 5, "": 1, "b": 40, "a": 3, "é": 10}
    rows = [(None if i == 0 else i // 2, source, f"text {i // 3}", "old") for source, n in sizes.items() for i in range(n)]
    docs = spark.createDataFrame(rows, "doc_id long, source string, text string, root string").repartition(4)
    leaves = docs.withColumn("leaf", merkle.leaf_digest("doc_id", "source", "text"))
    found = merkle.prove_rows(leaves, block_levels=block_levels).withColumn("folded", merkle.fold(F.col("leaf"), F.col("proof"))).collect()

    encode = lambda value: "-" if value is None else f"{len(str(value).encode())}:{value}"
    trees = defaultdict(list)
    for doc_id, source, text, _ in rows:
        trees[source].append((doc_id is not None, doc_id or 0, digest(encode(doc_id), encode(source), encode(text))))
    names = sorted(trees, key=lambda name: (name is not None, (name or "").encode()))
    inner = {name: plain_tree([leaf for *_, leaf in sorted(trees[name])]) for name in names}
    root, upper = plain_tree([inner[name][0] for name in names])
    want = Counter(
        (leaf, inner[name][0], root, own + above)
        for name, above in zip(names, upper, strict=True)
        for (*_, leaf), own in zip(sorted(trees[name]), inner[name][1], strict=True)
    )
    steps = lambda proof: "".join(step["before"] + step["after"] for step in proof)
    assert Counter((r["leaf"], r["subroot"], r["root"], steps(r["proof"])) for r in found) == want
    assert all(r["folded"] == root for r in found)


def test_manifest_of_nothing_and_an_altered_row(spark):
    docs = spark.createDataFrame([(i, "s", f"text {i}") for i in range(7)], "doc_id long, source string, text string")
    leaves = docs.withColumn("leaf", merkle.leaf_digest("doc_id", "text"))
    assert merkle.prove_rows(leaves.limit(0)).count() == 0
    altered = merkle.leaf_digest("doc_id", F.when(F.col("doc_id") == 3, F.lit("other")).otherwise(F.col("text")))
    proven = merkle.prove_rows(leaves).where(merkle.fold(altered, F.col("proof")) == F.col("root"))
    assert sorted(r["doc_id"] for r in proven.collect()) == [0, 1, 2, 4, 5, 6]


def plain_audit(rows: list[tuple], top: int) -> Counter:
    counts, in_docs, out = defaultdict(Counter), defaultdict(Counter), Counter()
    for text, lang, source in rows:
        words = re.findall(r"[^\x00-\x40\x5B-\x60\x7B-\x7F]+", text or "")
        words = ["".join(chr(ord(c) + 32) if "A" <= c <= "Z" else c for c in word) for word in words]
        counts[lang or "", source or ""].update(words)
        in_docs[lang or ""].update(set(words))
    apart = lambda p, q: (p - q) * (p - q) // q
    for lang, found in in_docs.items():
        kept = [word for word, n in found.items() if n >= 3]
        sources = [s for of, s in counts if of == lang]
        groups = {s: counts[lang, s] for s in sources} | {None: sum((counts[lang, s] for s in sources), Counter())}
        total = {s: sum(own[w] for w in kept) + len(kept) for s, own in groups.items()}
        price = {s: {w: 1 + 10**9 * (own[w] + 1) // total[s] for w in kept} for s, own in groups.items()}
        for s in sources:
            pairs = [(sum(apart(price[s][w], price[o][w]) for w in kept), o) for o in sources if o != s]
            terms = [(apart(price[s][w], price[None][w]), w) for w in kept if counts[lang, s][w] and price[s][w] > price[None][w]]
            for part, items, most in (("pair", pairs, None), ("term", terms, top)):
                items.sort(key=lambda item: (-item[0], item[1].encode()))
                out.update((lang, s, part, item, value, rank + 1) for rank, (value, item) in enumerate(items[:most]))
    return out


@pytest.mark.parametrize("tile", [2, 64])
def test_divergence_equals_plain_sums(spark, monkeypatch, tile):
    monkeypatch.setattr(divergence, "GROUPS_PER_TILE", tile)
    monkeypatch.setattr(divergence, "WORDS_PER_BLOCK", 20)
    rng = random.Random(1)
    vocabulary = ["the", "The", "é", "É", "x1y", "ſ", *(f"{a}{b}" for a in "abcdefgh" for b in "klmnop")]
    rows = [(" ".join(rng.choices(vocabulary, [200 / (i + 1) for i in range(len(vocabulary))], k=rng.randrange(60))), rng.choice(["en", "de", None]), f"s{rng.randrange(7)}") for _ in range(150)]
    rows += [(None, "en", "silent"), ("", "en", None), ("lone words only", "fr", "a"), (None, "fr", "b"), ("-- 12", None, "")]
    docs = spark.createDataFrame(rows, "text string, lang string, source string").withColumn("n", F.lit("old")).repartition(4)
    assert Counter(map(tuple, divergence.audit_sources(docs, top_words=9).collect())) == plain_audit(rows, 9)
    assert divergence.audit_sources(docs.limit(0)).count() == 0


def test_entropy_of_windows_equals_plain_entropy():
    rng = np.random.default_rng(2)
    texts = [bytes(rng.integers(97, 97 + k, n, np.uint8)) for k, n in ((1, 40), (3, 200), (26, 500), (5, 7))]
    data, starts, counts = fingerprints.lay_out(texts)
    levels = fingerprints.entropy_levels(data)
    for text, start, n in zip(texts[:3], starts, counts, strict=False):
        for i in range(n):
            share = np.array(list(Counter(text[i : i + fingerprints.WINDOW]).values())) / fingerprints.WINDOW
            exact = -(share * np.log2(share)).sum() / np.log2(fingerprints.WINDOW) * (fingerprints.LEVELS - 1)
            assert abs(levels[start + i] - exact) <= 1


def test_fingerprints_tell_edited_from_other_texts(spark):
    rng = random.Random(4)
    word = lambda: "".join(rng.choices("abcdefghijklmnop", k=rng.randrange(2, 9)))
    bodies = [" ".join(word() for _ in range(n)) for n in [60] * 20 + [900] * 20 + [60_000]]
    edited = [body[: len(body) * 3 // 4] + " ".join(word() for _ in range(len(body) // 24)) for body in bodies]
    rows = [(i, *pair, "old") for i, pair in enumerate(zip(bodies, edited, strict=True))] + [(-1, None, "", "old"), (-2, "short", "short", "old"), (-3, "aaaa", "", "old")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, edited string, near string").repartition(3)
    docs = docs.join(docs.select((F.col("doc_id") - 1).alias("doc_id"), F.col("text").alias("other")), "doc_id", "left")
    rarity = fingerprints.fit_rarity(docs)
    assert sorted(rarity) == list(range(fingerprints.LEVELS))
    columns = {"text": "print", "edited": "edited_print", "other": "other_print"}
    made = fingerprints.fingerprint_texts(docs, rarity, columns, {"near": ("text", "edited"), "far": ("text", "other")})
    found = {r["doc_id"]: r for r in made.collect()}
    assert min(found[i]["near"] for i in range(len(bodies))) > 0.5
    assert max(found[i]["far"] for i in range(len(bodies))) < 0.2
    assert (found[-1]["print"], found[-1]["near"], found[-2]["near"], found[-3]["near"]) == ("", 1.0, 1.0, 0.0)
    assert found[3]["other_print"] == found[4]["print"]
    assert fingerprints.fingerprint_texts(docs.limit(0), rarity, columns).count() == 0
