"""Hash trees, collocations and exact vector search against plain versions."""

import collections
import hashlib
import math
import random
import re
import zlib

import numpy as np
import pytest
from pyspark.sql import functions as F

from chainsieve.llm import collocations, merkle, top_k
from tests.conftest import data_dir


def digest(*parts):
    return hashlib.sha256("".join(parts).encode()).hexdigest()


def leaf(row):
    field = lambda v: "-" if v is None else f"{len(str(v).encode())}:{v}"
    return digest(*map(field, row))


def climb(nodes, places):
    """The root over ``nodes`` and the siblings of each place, as [left, right] pairs."""
    paths = [[] for _ in places]
    while len(nodes) > 1:
        for i, place in enumerate(places):
            run = place - place % 3
            paths[i].append(("".join(nodes[run:place]), "".join(nodes[place + 1:run + 3])))
        places = [p // 3 for p in places]
        nodes = [digest(*nodes[i:i + 3]) for i in range(0, len(nodes), 3)]
    return nodes[0], paths


def plain_check(rows, change):
    sources = collections.defaultdict(list)
    for row in rows:
        sources[row[1]].append(row)
    names = sorted(sources, key=lambda s: (s is not None, (s or "").encode()))
    trees = []
    for name in names:
        own = sorted(sources[name], key=lambda r: (r[0] is not None, r[0] or 0, leaf(r)))
        trees.append((own, *climb([leaf(r) for r in own], list(range(len(own))))))
    root, upper = climb([t[1] for t in trees], list(range(len(trees))))
    out = []
    for (own, subroot, paths), above in zip(trees, upper):
        for row, path in zip(own, paths):
            seen = leaf(change(row))
            for left, right in path + above:
                seen = digest(left, seen, right)
            proof = digest(*[left + right for left, right in path + above])
            out.append((row[0], leaf(row), subroot, root, proof, seen, seen == root))
    return out


def without_breaks(row):
    return row[:4] + ((row[4] or "").replace("\n", "") if row[4] is not None and zlib.crc32(str(row[0]).encode()) % 2 == 0 else row[4],)


DOCS = "doc_id long, source string, lang string, n_chars long, text string, tree string, node string"


@pytest.mark.parametrize("levels", [1, 2, 7])
def test_changed_rows_fail_against_the_hash_trees(spark, levels):
    rows = [(i * 7 % 101, ["hot", "hot", "é", None, "b"][i % 5], "en", i, f"line {i}\nnext") for i in range(101)]
    rows += [(200, "lone", None, None, None), (201, "b", "", 0, ""), (201, "b", "", 0, ""), (None, None, "fr", 1, "x\ny")]
    docs = spark.createDataFrame([r + ("t", "n") for r in rows], DOCS)
    cut = F.when(F.crc32(F.col("doc_id").cast("string")) % 2 == 0, F.replace("text", F.lit("\n"), F.lit(""))).otherwise(F.col("text"))
    got = merkle.verify_rows(docs, {"text": cut}, height=levels)
    key = lambda r: tuple(map(str, r))
    assert sorted(map(tuple, got.collect()), key=key) == sorted(plain_check(rows, without_breaks), key=key)


def test_every_leaf_folds_to_its_root():
    leaves = [digest(str(i)) for i in range(11)]
    root, paths = climb(leaves, list(range(11)))
    assert [merkle.folded_root(leaf, path) for leaf, path in zip(leaves, paths)] == [root] * 11
    assert merkle.folded_root(leaves[1], paths[0]) != root


def test_hash_trees_of_an_empty_table(spark):
    assert merkle.verify_rows(spark.createDataFrame([], DOCS)).count() == 0


def plain_collocations(docs, top, least):
    counts, n = collections.defaultdict(collections.Counter), collections.Counter()
    for text, lang in docs:
        lang = lang or "und"
        text = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
        for piece in re.split(r"[.,;:!?\x0A-\x0D]", text):
            words = re.findall(r"[^\x20\x09]+", piece)
            n[lang] += len(words)
            for size in range(1, 5):
                counts[lang].update(tuple(words[i:i + size]) for i in range(len(words) - size + 1))
    out = []
    for lang, f in counts.items():
        frequent = {p: a for p, a in f.items() if 2 <= len(p) and a >= least}
        absorbed = {p[i:i + size] for p, a in frequent.items() for size in range(2, len(p)) for i in range(len(p) - size + 1)
                    if 100 * a >= 80 * f[p[i:i + size]]}
        rows = []
        for p, a in frequent.items():
            score, k = min((2000000 * a // (f[p[:k]] + f[p[k:]]), k) for k in range(1, len(p)))
            if p not in absorbed:
                rows.append((-score, -a, " ".join(p).encode(), f[p[:k]], f[p[k:]]))
        for rank, (score, a, phrase, l, r) in enumerate(sorted(rows)[:top], 1):
            out.append((lang, rank, phrase.decode(), -a, l, r, n[lang], -score))
    return sorted(out)


PHRASE_DOCS = "text string, lang string, phrase string, f long"


def test_collocations_equal_a_plain_count(spark):
    draw = random.Random(3)
    words = ["the", "The", "new", "york", "città", "of", "a", "b", "don't", "x\t", " ", "end.", "so,", "\n", "日本", "ÀB"]
    texts = [" ".join(draw.choices(words, range(16, 0, -1), k=draw.randint(0, 60))) for _ in range(600)]
    docs = [(t, draw.choice(["en", "en", "de", None])) for t in texts]
    docs += [(None, "en"), ("", None), ("new york " * 3000, "fr"), (".,;", "fr"), ("alone", "xx"), ("new york", "und")]
    table = spark.createDataFrame([d + ("p", 1) for d in docs], PHRASE_DOCS).repartition(5)
    for options in ({}, {"sent_hashes": 50, "chunk_bytes": 4000, "counters": 64}):
        got = collocations.collocations(table, top=40, min_count=12, **options)
        assert sorted(map(tuple, got.collect())) == plain_collocations(docs, 40, 12)


def test_collocations_of_given_texts(spark):
    docs = spark.read.parquet(f"{data_dir('odd')}/documents.parquet")
    got = collocations.collocations(docs)
    assert sorted(map(tuple, got.collect())) == plain_collocations([(r.text, r.lang) for r in docs.collect()], 2000, 30)


def test_collocations_of_an_empty_table(spark):
    assert collocations.collocations(spark.createDataFrame([], PHRASE_DOCS)).count() == 0


def test_a_full_summary_loses_no_frequent_hash():
    draw = np.random.default_rng(5)
    hashes = np.append(draw.integers(0, 100_000, 60_000), np.repeat(np.arange(50), 40)).astype(np.uint64)
    draw.shuffle(hashes)
    summary = collocations.Summary(40, counters=300)
    for some in np.array_split(hashes, 97):
        summary.add(*np.unique(some, return_counts=True))
    frequent, n = np.unique(hashes, return_counts=True)
    assert set(frequent[n >= 40]) <= set(summary.survivors())
    assert summary.taken_off < 40 and summary.counters < len(hashes)


VECTORS = "vec_id long, embedding array<double>, rank int, score string"


def plain_search(rows, k):
    clean = {i: [math.floor(64 * x) for x in v] for i, v in rows
             if i is not None and v is not None and all(x is not None and math.isfinite(x) for x in v)}
    out = []
    for q in (i for i in clean if i % 20 == 0):
        scores = sorted((-sum(a * b for a, b in zip(clean[q], v)), i) for i, v in clean.items() if i != q)
        out += [(q, rank, i, -s) for rank, (s, i) in enumerate(scores[:k], 1)]
    return sorted(out)


@pytest.mark.parametrize("size", [1.0, 3e3, 1e6])
def test_best_partners_equal_a_plain_search(spark, size):
    draw = np.random.default_rng(2)
    rows = [(i, (draw.normal(size=5) * size).tolist()) for i in range(300)]
    rows += [(i, [0.5, 0.25, -1.0, 0.0, 2.0]) for i in range(300, 420)]
    rows += [(420, None), (440, [1.0, None]), (441, [math.nan] * 5), (460, [math.inf]), (480, []), (None, [1.0]),
             (500, [1.0]), (501, [-4.0, 1.0, 1.0, 1.0, 1.0, 9.0, 9.0]), (300, [0.5, 0.25, -1.0, 0.0, 2.0])]
    docs = spark.createDataFrame([r + (1, "s") for r in rows], VECTORS).repartition(7)
    got = top_k.top_products(docs, lambda i: i % 20 == 0, k=9, query_block=8)
    assert sorted(map(tuple, got.collect())) == plain_search(rows, 9)


def test_search_with_few_or_no_partners(spark):
    few = [(0, [1.0, 2.0]), (1, [-1.0, 0.5]), (20, [0.0, 0.0])]
    got = top_k.top_products(spark.createDataFrame([r + (1, "s") for r in few], VECTORS), lambda i: i % 20 == 0)
    assert sorted(map(tuple, got.collect())) == plain_search(few, 20)
    assert top_k.top_products(spark.createDataFrame([], VECTORS), lambda i: i % 20 == 0).count() == 0
    alone = spark.createDataFrame([(0, [1.0], 1, "s")], VECTORS)
    assert top_k.top_products(alone, lambda i: i % 20 == 0).count() == 0
