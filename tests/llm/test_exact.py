"""Operators with exactly defined results, against plain computations over small tables."""

import math
import os
import random
import re
import zlib
from collections import Counter, defaultdict

import numpy as np
import pytest
import xxhash
from pyspark.sql import functions as F
from tokenizers import Tokenizer

import corpus_pipeline
from carrierlake.llm import backoff, components, decontamination, neighbours, packing, sharding, simhash
from tests.llm.rows import DOCUMENTS, documents, odd_texts, text

LOWER = bytes.maketrans(bytes(range(65, 91)), bytes(range(97, 123)))


@pytest.fixture(scope="module")
def texts():
    return odd_texts(random.Random(1))


@pytest.fixture(scope="module")
def docs(spark, texts):
    return documents(spark, texts).repartition(3).cache()


@pytest.fixture(scope="module")
def empty(spark):
    return spark.createDataFrame([], DOCUMENTS)


def words(t):
    return (t or "").encode().translate(LOWER).split()


def test_shards_are_gapless_and_growth_moves_rows_only_into_the_new_one(docs, empty, texts):
    for n in (1, 5, 16):
        rows = sharding.place_documents(docs, sharding.even_tree(n), sharding.even_tree(n + 1)).collect()
        slots = defaultdict(list)
        for r in rows:
            slots[r["shard"]].append(r["slot"])
            assert r["grown_shard"] in (r["shard"], n)
            assert r["size"] == len((texts[r["doc_id"]] or "").encode()) + 1
        assert all(sorted(s) == list(range(len(s))) for s in slots.values())
    assert sharding.place_documents(empty, sharding.even_tree(3)).count() == 0


def test_a_heavier_shard_takes_rows_in_proportion_and_only_into_itself(spark):
    tree = {"r0": {"a": {0: 1.0, 1: 1.0}, "b": {2: 2.0}}, "r1": {"c": {3: 0.0, 4: 4.0}}}
    heavier = {"r0": {"a": {0: 1.0, 1: 3.0}, "b": {2: 2.0}}, "r1": {"c": {3: 0.0, 4: 4.0}}}
    ids = spark.range(20000).select(sharding.shard_of(F.col("id"), tree).alias("a"), sharding.shard_of(F.col("id"), heavier).alias("b"))
    moves = Counter(tuple(r) for r in ids.collect())
    assert all(a == b or b == 1 for a, b in moves)
    share = Counter()
    for (a, _), n in moves.items():
        share[a] += n / 20000
    assert share[3] == 0 and all(abs(share[s] - w / 8) < 0.015 for s, w in {0: 1, 1: 1, 2: 2, 4: 4}.items())


def fingerprint(t):
    w = words(t)
    hashes = [xxhash.xxh64_intdigest(b" ".join(w[i:i + 4]), 42) for i in range(max(1, len(w) - 3))] if w else []
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def test_near_duplicates_equal_a_comparison_of_all_pairs(docs, empty, texts):
    marks = [fingerprint(t) for t in texts]
    group = list(range(len(marks)))
    for i in range(len(marks)):
        for j in range(i):
            if (marks[i] ^ marks[j]).bit_count() <= 4:
                a, b = sorted((group[i], group[j]))
                group = [a if g == b else g for g in group]
    rows = {r["doc_id"]: (r["fingerprint"], r["component_id"]) for r in simhash.near_duplicates(docs).collect()}
    assert rows == {i: (f"{m:016x}", group[i]) for i, m in enumerate(marks)}
    kept = simhash.keep_one_of_each(docs)
    assert kept.columns == docs.columns and {r["doc_id"] for r in kept.collect()} == set(group)
    assert simhash.near_duplicates(empty).count() == 0


def test_crowded_keys_link_all_near_fingerprints(spark):
    rng = random.Random(3)
    marks = {0}
    while len(marks) < 300:
        mark = rng.choice(sorted(marks))
        for bit in rng.sample(range(64), rng.randint(1, 4)):
            mark ^= 1 << bit
        marks.add(mark)
    marks = {mark - (1 << 64) if mark >> 63 else mark for mark in marks}
    links = simhash.near_links(spark.createDataFrame([(m,) for m in marks], "mark long"), 4)
    assert links.count() < 20 * len(marks)
    found = components.connected_components(links)
    assert found.count() == 300 and {r["component"] for r in found.collect()} == {min(marks)}


def test_components_of_chains_and_stars(spark):
    links = [(i, i + 1) for i in range(0, 40)] + [(100, i) for i in range(101, 150)] + [(7, 7), (None, 3)]
    found = dict(components.connected_components(spark.createDataFrame(links, "a long, b long")).collect())
    assert found == {**dict.fromkeys(range(41), 0), **dict.fromkeys(range(100, 150), 100)}


def test_contamination_equals_a_search_for_every_window(spark, texts, empty):
    rng = random.Random(2)
    items = [text(rng, 4) for _ in range(6)] + ["one two three", "Alpha!", None, "..", text(rng, 4)]
    items[5] = items[4]
    hit = [f"{texts[0]} {items[0]} {texts[1]}", items[1].upper(), " ".join(items[4].split()[3:15]), "so one, TWO-three one two three",
           "alpha alpha beta", " ".join(items[2].split()[5:19] + items[2].split()[2:17])]
    all_texts = texts + hit
    bench = spark.createDataFrame([(i if i != 10 else 3, t, 1) for i, t in enumerate(items)], "item_id int, text string, n_words int")
    split = re.compile("[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")
    lower = {i: i + 32 for i in range(65, 91)}
    windows = defaultdict(set)
    for i, t in enumerate(items):
        w = split.findall((t or "").translate(lower))
        n = min(13, len(w))
        for a in range(len(w) - n + 1 if n else 0):
            windows[tuple(w[a:a + n])].add(str(i if i != 10 else 3))
    expected = {}
    for i, t in enumerate(all_texts):
        w, covered, found = split.findall((t or "").translate(lower)), set(), set()
        for n in {len(k) for k in windows}:
            for a in range(len(w) - n + 1):
                if tuple(w[a:a + n]) in windows:
                    covered |= set(range(a, a + n))
                    found |= windows[tuple(w[a:a + n])]
        expected[i] = (len(w), len(covered), sorted(found), bool(covered) and 20 * len(covered) >= len(w))
    table = documents(spark, all_texts)
    rows = decontamination.contamination(table, bench).collect()
    assert {r["doc_id"]: (r["n_words"], r["n_hit"], r["item_ids"], r["contaminated"]) for r in rows} == expected
    left = decontamination.remove_contaminated(table, bench)
    assert {r["doc_id"] for r in left.collect()} == {i for i, e in expected.items() if not e[3]}
    assert decontamination.contamination(empty, bench).count() == 0
    assert decontamination.contamination(table, bench.limit(0)).where("n_hit > 0").count() == 0


def test_contamination_runs_no_python(docs, spark):
    bench = spark.createDataFrame([(1, "one two three")], "item_id int, text string")
    plan = decontamination.contamination(docs, bench)._jdf.queryExecution().toString()
    assert not re.search("Python|Pandas|Arrow", plan)


def test_packed_sequences_give_back_the_tokenizers_ids(docs, empty, texts):
    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    tokenizer, capacity = Tokenizer.from_file(path), 256
    packed = packing.pack_documents(docs, path, capacity, with_ids=True).cache()
    held = {r["sequence_id"]: r["ids"] for r in packing.sequences(packed).collect()}
    assert all(len(ids) <= capacity for ids in held.values())
    room = []
    for length in sorted((r["length"] for r in packed.collect()), reverse=True):
        best = min((r for r in room if r >= length), default=capacity)
        if best in room:
            room.remove(best)
        room.append(best - length)
    assert len(held) <= len(room)  # best fit over single pieces
    back = defaultdict(dict)
    for r in packed.collect():
        own = held[r["sequence_id"]][r["offset"]:r["offset"] + r["length"]]
        assert zlib.crc32(np.array(own, dtype="<u4").tobytes()) == r["ids_crc32"]
        back[r["doc_id"]][r["start"]] = own
    for i, t in enumerate(texts):
        ids = tokenizer.encode(t or "", add_special_tokens=False).ids + [1]
        assert [x for _, part in sorted(back[i].items()) for x in part] == ids
        assert len(back[i]) == -(-len(ids) // capacity)
    assert packing.pack_documents(empty, path).count() == 0


def test_the_pipelines_last_table_holds_the_tokens(spark):
    rows = corpus_pipeline.packed(spark, documents(spark, ["One two three.", "Four."]), "").collect()
    assert len(rows) == 2 and all(len(r["ids"]) == r["length"] > 1 for r in rows)


def test_plans_place_every_piece_once():
    rng = random.Random(4)
    for _ in range(50):
        capacity = rng.choice([1, 7, 64])
        counts = {rng.randint(1, capacity): rng.randint(1, 40) for _ in range(12)}
        used = defaultdict(set)
        for length, _, count, first, offset, per in packing.plan_sequences(counts, capacity).itertuples(index=False):
            for i in range(count):
                place = set(range(offset + i % per * length, offset + (i % per + 1) * length))
                assert not place & used[first + i // per] and max(place) < capacity
                used[first + i // per] |= place
        assert sum(map(len, used.values())) == sum(k * n for k, n in counts.items())
        assert all(u == set(range(len(u))) for u in used.values())


def test_language_model_equals_a_plain_count_and_sums_to_one(docs, empty, texts):
    learn = F.col("doc_id") % 4 != 1
    rows = {r["doc_id"]: r for r in backoff.score_documents(docs, learn).collect()}
    tokens = {i: [*words(t), None] for i, t in enumerate(texts)}
    single, pairs = Counter(), Counter()
    for i, w in tokens.items():
        if i % 4 != 1:
            single.update(w)
            pairs.update(zip([None, *w], w))
    mass, often = sum(single.values()) + len(single) + 1, Counter(pairs.values())
    factor = backoff.good_turing([often[r] for r in range(1, 7)])

    def alone(w):
        return (single[w] + 1) / mass

    followers = defaultdict(list)
    for h, w in pairs:
        followers[h].append(w)

    def held(h, w):
        return factor[min(pairs[h, w], 6)] * pairs[h, w] / (single[h] + backoff.KEPT_BACK)

    weight = {h: (1 - sum(held(h, w) for w in ws)) / (1 - sum(map(alone, ws))) for h, ws in followers.items()}

    def probability(h, w):
        return held(h, w) if (h, w) in pairs else weight.get(h, 1) * alone(w)

    for h in [None, *list(followers)[:20], b"never seen"]:
        assert math.isclose(sum(probability(h, w) for w in [*single, b"unknown"]), 1)
    for i, w in tokens.items():
        r = rows[i]
        assert (r["n_tokens"], r["n_known"], r["train_tokens"]) == (len(w), sum(single[x] > 0 for x in w), sum(single.values()))
        assert math.isclose(r["base_score"], sum(math.log10(alone(x)) for x in w), rel_tol=1e-9)
        assert math.isclose(r["score"], sum(math.log10(probability(h, x)) for h, x in zip([None, *w], w)), rel_tol=1e-9)
    assert backoff.score_documents(empty, learn).count() == 0


def test_nearest_vectors_with_copies_ties_and_odd_rows(spark):
    rng = np.random.default_rng(5)
    vectors = rng.normal(size=(900, 8)).round(2).tolist()
    vectors[100:400] = [vectors[0]] * 300
    bad = [None, [0.0] * 8, [float("nan")] * 8, [float("inf")] + [1.0] * 7, [None] + [1.0] * 7, [1.0, 2.0], []]
    rows = [(i, v, i) for i, v in enumerate(vectors + bad)]
    table = spark.createDataFrame(rows, "vec_id long, embedding array<double>, score int")
    found = defaultdict(list)
    for r in neighbours.nearest_neighbours(table, F.col("vec_id") % 20 == 0, 5).orderBy("query_id", "rank").collect():
        found[r["query_id"]].append((r["vec_id"], r["score"]))
    matrix, right = np.array(vectors), 0
    assert set(found) == set(range(0, 900, 20))
    for q, near in found.items():
        scores = (matrix @ matrix[q]).round(9)
        true = [i for i in np.lexsort((np.arange(900), -scores)) if i != q][:5]
        right += len(set(true) & {i for i, _ in near})
        assert near == sorted(near, key=lambda x: (-round(x[1], 9), x[0])) and len(near) == 5
        assert all(math.isclose(s, matrix[i] @ matrix[q], rel_tol=1e-9) for i, s in near)
    assert right >= 0.9 * 5 * len(found)
    assert neighbours.nearest_neighbours(table.limit(0), F.col("vec_id") % 20 == 0).count() == 0


def test_ties_go_to_the_smaller_id_and_searching_some_parts_finds_most(spark, monkeypatch):
    """Vectors of few small numbers tie often; those around 40 centres are found though not all parts are searched."""
    def nearest(vectors, parts):
        table = spark.createDataFrame([(i, v) for i, v in enumerate(vectors.tolist())], "vec_id long, embedding array<double>")
        rows = neighbours.nearest_neighbours(table, F.col("vec_id") % 20 == 0, 10, parts).orderBy("query_id", "rank").collect()
        scores = vectors[::20] @ vectors.T
        scores[np.arange(len(scores)), np.arange(0, len(vectors), 20)] = -np.inf
        best = np.argsort(-scores, axis=1, kind="stable")[:, :10]
        return np.array([r["vec_id"] for r in rows]).reshape(best.shape), best

    rng = np.random.default_rng(12)
    found, best = nearest(rng.integers(1, 4, (900, 4)).astype(float), 1)
    assert (found == best).all()
    searched = []
    built = neighbours.Router.__init__
    monkeypatch.setattr(neighbours.Router, "__init__", lambda self, *a: (built(self, *a), searched.append(self.probes))[0])
    found, best = nearest(rng.normal(size=(40, 16))[np.arange(3000) % 40] * 2 + rng.normal(size=(3000, 16)) / 2, 16)
    assert searched[0] < 12
    assert np.mean([len(set(f) & set(b)) for f, b in zip(found, best, strict=True)]) >= 9
