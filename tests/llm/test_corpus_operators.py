"""Operators that relate documents to each other."""

import hashlib
import io
import random
import zlib
from itertools import combinations

import numpy as np
import pytest
from pyspark.sql import functions as F

from fleetscore.llm import mixture, ngram_join, queries, shuffle_shards, stages, warc
from fleetscore.llm.components import connected_components


def test_components_of_paths_stars_and_loops(spark):
    edges = [(i, i + 1) for i in range(30)] + [(100, i) for i in range(101, 140)] + [(7, 7), (200, 201), (201, 200)]
    found = {r[0]: r[1] for r in connected_components(spark.createDataFrame(edges, "a long, b long")).collect()}
    assert found == {**dict.fromkeys(range(31), 0), **dict.fromkeys(range(100, 140), 100), 200: 200, 201: 200}


def plain_components(bodies: list[str | None], n: int, percent: int) -> dict[int, int]:
    sets = []
    for body in bodies:
        words = (body or "").lower().split()
        sets.append({tuple(words[i : i + n]) for i in range(max(1, len(words) - n + 1))} if words else set())
    root = list(range(len(bodies)))
    for a, b in combinations(range(len(bodies)), 2):
        if sets[a] and 100 * len(sets[a] & sets[b]) >= percent * len(sets[a] | sets[b]):
            low, high = sorted((root[a], root[b]))
            root = [low if r == high else r for r in root]
    return dict(enumerate(root))


@pytest.mark.parametrize("tile_shingles", [2_000_000, 900])
def test_similarity_join_equals_all_pairs(texts, tile_shingles):
    rng = random.Random(5)
    bodies: list[str | None] = [None, "", " ", "a", "A", "one two", "one two three"]
    for size in (6, 13, 20, 60, 300):
        for _ in range(3):
            words = [f"w{rng.randrange(10**6)}" for _ in range(size)]
            for _ in range(8):
                bodies.append(" ".join(words))
                for _ in range(rng.randint(0, max(1, size // 60))):
                    words[rng.randrange(len(words))] = f"w{rng.randrange(10**6)}"
                words = words + ["end"] * rng.randint(0, 1)
    rows = ngram_join.link_documents(texts(*bodies), n=4, percent=85, tile_shingles=tile_shingles).collect()
    assert {r["doc_id"]: r["component_id"] for r in rows} == plain_components(bodies, 4, 85)


def test_similarity_join_of_nothing(texts):
    assert ngram_join.link_documents(texts("a").limit(0)).count() == 0


def test_one_row_of_each_group_stays(spark, tmp_path):
    one, two, three = (" ".join(f"{name}{i}" for i in range(40)) for name in "abc")
    rows = [(5, one), (5, one), (3, one), (None, two), (None, two), (None, three), (8, three), (5, "another text under a used id")]
    spark.createDataFrame(rows, "doc_id long, text string").repartition(3).write.parquet(f"{tmp_path}/documents")
    docs = spark.read.parquet(f"{tmp_path}/documents")
    kept = [tuple(r) for r in stages.keep_one_of_each_group(spark, docs, "").collect()]
    assert sorted(kept, key=str) == sorted([(3, one), (None, two), (8, three), (5, "another text under a used id")], key=str)


def test_communication_matrix_has_exact_margins_and_means():
    rows, shards = np.array([40, 0, 7, 53]), np.array([30, 30, 40])
    drawn = [shuffle_shards.communication_matrix(rows, shards, seed) for seed in range(400)]
    assert all((m.sum(1) == rows).all() and (m.sum(0) == shards).all() and (m >= 0).all() for m in drawn)
    assert np.mean(drawn, axis=0) == pytest.approx(np.outer(rows, shards) / 100, abs=0.4)


@pytest.mark.parametrize("n", [1, 2, 5, 1000])
def test_keyed_permutation(n):
    assert sorted(shuffle_shards.permute(np.arange(n), n, 9).tolist()) == list(range(n))


@pytest.mark.parametrize("from_files", [False, True])
def test_shuffle_places_every_row_once(spark, tmp_path, from_files):
    rows = spark.range(1003).selectExpr("if(id % 3 = 0, null, id) as id", "'x' as shard").repartition(7)
    if from_files:
        rows.write.parquet(f"{tmp_path}/rows")
        rows = spark.read.parquet(f"{tmp_path}/rows")
    dealt = shuffle_shards.shuffle_into_shards(rows, 10, from_files=from_files).collect()
    assert sorted(r["id"] or 0 for r in dealt) == sorted(i if i % 3 else 0 for i in range(1003))
    sizes = [sum(r["shard"] == s for r in dealt) for s in range(10)]
    assert sorted(sizes) == [100] * 7 + [101] * 3
    assert {(r["shard"], r["slot"]) for r in dealt} == {(s, i) for s in range(10) for i in range(sizes[s])}
    assert shuffle_shards.shuffle_into_shards(rows.limit(0), 10).count() == 0


def test_shard_checksums_tell_a_lost_text(spark, tmp_path, monkeypatch):
    docs = spark.createDataFrame([(i, f"text {i}") for i in range(50)], "doc_id long, text string")
    docs.write.parquet(f"{tmp_path}/documents.parquet")
    found = {r["doc_id"]: r["text_crc32"] for r in queries.shuffled_shards(spark, str(tmp_path)).collect()}
    assert found == {i: zlib.crc32(f"text {i}".encode()) for i in range(50)}
    shuffle, lost = shuffle_shards.shuffle_into_shards, F.when(F.col("doc_id") != 7, F.col("text"))
    monkeypatch.setattr(shuffle_shards, "shuffle_into_shards", lambda *rows, **how: shuffle(*rows, **how).withColumn("text", lost))
    after = {r["doc_id"]: r["text_crc32"] for r in queries.shuffled_shards(spark, str(tmp_path)).collect()}
    assert after == found | {7: 0}


def test_archives_round_trip_and_repeat_exactly(spark, tmp_path):
    page = "<p>" + "é" * 80
    rows = [(5, "http://a.test/", page), (3, None, page), (9, "http://b.test/x y\n", page), (4, "u", "tiny"), (6, "u", "tiny"), (7, "u", None)]
    rows += [(i, f"http://c.test/{i}", f"{i} " * 50) for i in range(20, 400)]
    pages, contents = spark.createDataFrame(rows, "page_id long, url string, html string"), []
    for run, partitions in enumerate((2, 5)):
        folder = tmp_path / str(run)
        warc.write_archives(pages.repartition(partitions), str(folder), shard_bytes=20_000, file_bytes=3_000)
        contents.append({p.name: p.read_bytes() for p in folder.glob("*.warc.gz")})
    assert contents[0] == contents[1] and len(contents[0]) > 4
    found = {r["page_id"]: r for r in warc.read_archives(spark, str(folder)).collect()}
    assert {i: (r["record_type"], r["refers_to"]) for i, r in found.items() if i < 10} == {
        3: ("response", None), 5: ("revisit", 3), 9: ("revisit", 3), 4: ("response", None), 6: ("response", None), 7: ("response", None)
    }
    assert all(bytes(found[i]["payload"]).decode() == (html or "") for i, _, html in rows if found[i]["refers_to"] is None)
    assert all(found[i]["payload_bytes"] == len((html or "").encode()) for i, _, html in rows)


def test_payload_lost_before_writing_is_noticed():
    # A record made up for the test: its headers describe a payload that is not there.
    page = {"page_id": 1, "url": "http://a.test/", "html": b"", "digest": hashlib.sha256(b"whole").hexdigest(), "n_bytes": 5, "refers_to": None}
    date = "2026-01-01T00:00:00Z"
    with pytest.raises(ValueError, match="payload"):
        list(warc.parse_records(io.BytesIO(warc.record(page, date))))
    (head, payload), = warc.parse_records(io.BytesIO(warc.record(page | {"html": b"whole"}, date)))
    assert (head["Payload-Bytes"], payload) == ("5", b"whole")


def test_shortage_goes_to_siblings_before_ancestors(spark):
    leaves = spark.createDataFrame([("a", "x", 10), ("a", "y", 100), ("b", "z", 1000)], "top string, leaf string, n_tokens long")
    found = mixture.leaf_budgets(leaves, ["top", "leaf"], {}, 100, 1).collect()
    assert {r["leaf"]: r["budget"] for r in found} == {"x": 10, "y": 40, "z": 50}
    found = mixture.leaf_budgets(leaves, ["top", "leaf"], {"top": {"a": 3}}, 400, 1).collect()
    assert {r["leaf"]: r["budget"] for r in found} == {"x": 10, "y": 100, "z": 290}


def test_mixture_meets_budgets_by_whole_epochs_and_a_prefix(spark):
    rows = [(i, "w " * (1 + i % 5), "small" if i < 20 else "large") for i in range(1020)] + [(5000, None, "large"), (5001, "w", None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string")
    mixed = mixture.mix_to_weights(docs, {"source": "source"}, {"source": {"unknown": 0}}, budget=300).collect()
    tokens = {name: sum(len((r["text"] or "").split()) for r in mixed if r["source"] == name) for name in ("small", "large", None)}
    assert tokens[None] == 0 and 145 < tokens["small"] <= 150 and 145 < tokens["large"] <= 150
    copies = [sum(r["doc_id"] == i for r in mixed) for i in range(20)]
    assert set(copies) == {2, 3} and sum(r["doc_id"] == 5000 for r in mixed) == 1


def test_only_named_nodes_shift_the_mixture(spark):
    leaves = [("en", "hot", 700), ("en", "a", 70), ("de", "b", 30), ("other", "c", 200)]
    leaves = spark.createDataFrame(leaves, "lang string, source string, n_tokens long")
    found = mixture.leaf_budgets(leaves, ["lang", "source"], {"lang": {"en": 3, "de": 0.5}}, 1000, 40, by_size=True).collect()
    assert {r["source"]: r["budget"] for r in found} == pytest.approx({"hot": 800 * 6 / 7 * 10 / 11, "a": 800 * 6 / 7 / 11, "b": 800 / 7, "c": 200})


def test_mixed_sources_keep_what_no_target_changes(spark):
    # Crawls and licensed sources already have their target shares; languages without a target keep theirs.
    sizes = {("src1", "xx"): 397, ("src2", "xx"): 13, ("src3", None): 190, ("src10", "xx"): 371, ("src11", "yy"): 29}
    rows = [(source, lang) for (source, lang), n in sizes.items() for _ in range(n)]
    docs = spark.createDataFrame([(i, "word", *row) for i, row in enumerate(rows)], "doc_id long, text string, source string, lang string")
    assert sorted(r["doc_id"] for r in stages.mix_sources(spark, docs, "").collect()) == list(range(len(rows)))


@pytest.mark.parametrize("percent", [80, 85])
@pytest.mark.parametrize("union", [7, 30, 60, 90, 150, 220, 400, 1500])
def test_sets_at_the_threshold_share_a_key(percent, union):
    rng = np.random.default_rng(union)
    for _ in range(200):
        found, commonness = np.unique(rng.integers(0, 2**64, union, np.uint64)), rng.integers(0, 4, 1024).astype(np.uint8)
        odd = rng.permutation(union)[: union * (100 - percent) // 100]
        cut = rng.integers(0, len(odd) + 1)
        keys = [ngram_join.segment_keys(np.delete(found, part), percent, commonness) for part in (odd[:cut], odd[cut:])]
        assert len(np.intersect1d(*keys))


def test_texts_with_a_common_footer_share_no_key(texts):
    rng, footer = random.Random(8), " all rights reserved by the owners of this site"
    bodies = [" ".join(f"w{rng.randrange(10**7)}" for _ in range(20 + i % 80)) + footer for i in range(600)]
    commonness = ngram_join.count_ngrams(texts(*bodies), "text", 4)
    hashes = ngram_join.WordHashes()
    keys = [ngram_join.segment_keys(ngram_join.shingles(body.encode(), 4, hashes), 85, commonness) for body in bodies]
    assert len(np.unique(np.concatenate(keys))) == sum(map(len, keys))


def test_shuffle_sends_no_text_to_python_and_samples_no_rows(spark, tmp_path, capsys):
    spark.range(50).selectExpr("id", "'text' as text").write.parquet(f"{tmp_path}/rows")
    shuffle_shards.shuffle_into_shards(spark.read.parquet(f"{tmp_path}/rows"), 10, from_files=True).explain()
    plan = capsys.readouterr().out
    assert "MapInArrow" not in plan and "rangepartitioning" not in plan
    assert plan.count("ArrowEvalPython") == 1
