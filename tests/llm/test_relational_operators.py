"""Dedup, quality, sharding, mixing and chat rendering on small tables with odd rows."""

import collections
import hashlib
import re

import pytest
from pyspark.sql import functions as F

from chainsieve.llm import chat, exact_dedup, mixture, quality, sharding

SCHEMA = "doc_id long, text string, source string, row string, id string, name string"


def table(spark, rows):
    """Documents with columns whose names the operators use themselves."""
    return spark.createDataFrame([(i, t, s, "r", "i", "n") for i, t, s in rows], SCHEMA)


ODD = [(5, "a  b", "x"), (3, "a\tb", "x"), (3, "a\tb", "x"), (9, None, None), (8, "", "y"), (None, "a b", "x"),
       (7, "word " * 3000, "y"), (6, "word " * 3000 + "end", None), (2, "b a", "z")]


def test_exact_duplicates_of_odd_rows(spark):
    got = {(r.id, r.text_sha256): (r.keep_id, r.group_size, r.kept)
           for r in exact_dedup.exact_duplicates(table(spark, ODD), block_bytes=64).collect()}
    groups = collections.defaultdict(set)
    for i, t, _ in ODD:
        groups[re.sub("[\x20\x09-\x0d]+", " ", t or "")].add(i)
    want = {}
    for text, ids in groups.items():
        least = min(i for i in ids if i is not None)
        for i in ids:
            want[i, hashlib.sha256(text.encode()).hexdigest()] = (least, len(ids), i == least)
    assert got == want


def test_exact_duplicates_do_not_rest_on_the_hash(spark):
    weak = lambda c: F.xxhash64(c) % 3
    docs = table(spark, ODD)
    key = lambda df: sorted(map(str, df.collect()))
    assert key(exact_dedup.exact_duplicates(docs, block_bytes=16, mark=weak)) == key(exact_dedup.exact_duplicates(docs))


def test_drop_exact_duplicates_keeps_columns_and_one_row(spark):
    kept = exact_dedup.drop_exact_duplicates(table(spark, ODD))
    assert kept.columns == ["doc_id", "text", "source", "row", "id", "name"]
    assert sorted(r.doc_id for r in kept.collect()) == [2, 3, 6, 7, 8]


@pytest.mark.parametrize("operator", [
    exact_dedup.exact_duplicates, sharding.interleaved_shards, mixture.mixing_plan, mixture.mixed_documents])
def test_empty_tables_give_empty_results(spark, operator):
    assert operator(table(spark, [])).count() == 0


def test_sources_of_one_row_spread_over_the_shuffled_order(spark):
    # Hashes draw the places, so the order must not follow the ids.
    rows = table(spark, [(i, f"text {i}", f"source {i}") for i in range(400)] + [(1000 + i, "big", "big") for i in range(400)])
    found = sharding.interleaved_shards(rows, shards=8).collect()
    counts = collections.Counter(r.shard for r in found)
    large = collections.Counter(r.shard for r in found if r.source == "big")
    assert set(counts.values()) == {100} and all(25 <= large[k] <= 75 for k in range(8))


def brute_counts(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", text or "")
    windows = [tuple(words[i:i + 3]) for i in range(len(words) - 2)]
    often = collections.Counter(windows)
    covered = {i + k for i, w in enumerate(windows) if often[w] > 1 for k in range(3)}
    lines = [x for x in (text or "").split("\n") if re.search(r"[^\x20\x09-\x0D]", x)]
    return (len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text or "")), len(lines) - len(set(lines)), len(covered))


def test_quality_counts_equal_a_plain_count(spark):
    texts = [None, "", "a b a b a b", "x\nx\n \n\nx | y #1", "é ü é ü é ü ñ", "one two three " * 40, " lead and trail "]
    docs = table(spark, [(i, t, "s") for i, t in enumerate(texts)])
    got = quality.quality_report(docs, docs.select("doc_id")).orderBy("id").collect()
    assert [(r.n_words, r.word_chars, r.n_symbols, r.n_dup_lines, r.n_repeat_words) for r in got] == list(map(brute_counts, texts))
    assert [r.kept for r in got] == [False] * len(texts)


def test_quality_prefers_texts_like_the_trusted_ones(spark):
    good = [" ".join(f"good{(i * 7 + k * k) % 97}" for k in range(80)) for i in range(40)]
    junk = [" ".join(f"junk{(i * 5 + k * k) % 89}" for k in range(80)) for i in range(40)]
    docs = table(spark, [(i, t, "s") for i, t in enumerate(good + junk)])
    got = quality.quality_report(docs, docs.where("doc_id < 20").select("doc_id")).collect()
    assert {r.id for r in got if r.kept} == set(range(40))


def test_shards_are_even_gapless_and_mixed(spark):
    docs = table(spark, [(i, f"t{i}", "big" if i % 3 else "small") for i in range(1000)] + [(None, None, None)] * 2)
    got = sharding.interleaved_shards(docs, shards=7).collect()
    slots = collections.defaultdict(list)
    for r in got:
        slots[r.shard].append(r.slot)
    assert all(sorted(s) == list(range(len(s))) for s in slots.values())
    assert max(map(len, slots.values())) - min(map(len, slots.values())) <= 1
    small = collections.Counter(r.shard for r in got if r.source == "small")
    assert max(small.values()) - min(small.values()) <= 2
    assert sorted(map(str, got)) == sorted(map(str, sharding.interleaved_shards(docs.repartition(5), shards=7).collect()))


def test_targets_share_what_full_sources_leave(spark):
    sizes = {"a": 10, "b": 1000, "c": 400, None: 50}
    got = {r.source: r.target for r in mixture.source_targets(
        spark.createDataFrame(list(sizes.items()), "source string, source_size long")).collect()}
    weights, total = dict(zip(["a", "b", "c", None], [5, 2, 1, 5])), 1.5 * sum(sizes.values())
    want, free = {}, dict(weights)
    while free:
        left = total - sum(want.values())
        share = {s: left * w / sum(free.values()) for s, w in free.items()}
        over = [s for s in free if share[s] > 2 * sizes[s]]
        want |= {s: 2 * sizes[s] for s in over} if over else share
        free = {s: w for s, w in free.items() if s not in want}
    assert got == pytest.approx(want)


def test_mixture_meets_targets_in_order(spark):
    docs = table(spark, [(i, "w " * (i % 17), f"s{i % 4}") for i in range(800)] + [(None, None, None)])
    plan = mixture.mixing_plan(docs).collect()
    taken = collections.Counter()
    for r in plan:
        taken[r.source] += r.taken
        assert r.taken <= 2 * r.size and all(0 <= t <= 1 for t in r.times)
    assert all(abs(taken[r.source] - r.target) <= 17 for r in plan)
    assert mixture.mixed_documents(docs).count() == sum(len(r.times) for r in plan)


def test_mixing_plan_sorts_all_sources_together(spark):
    docs = table(spark, [(i, "w " * (i % 17), f"s{i % 4}") for i in range(300)] + [(None, "a b", None), (307, "w " * 7, "s3")])
    plan = mixture.mixing_plan(docs).collect()
    reads = sorted((place, time, r.id) for r in plan for place, time in zip(r.places, r.times, strict=True))
    assert [place for place, _, _ in reads] == list(range(len(reads)))
    assert [time for _, time, _ in reads] == sorted(time for _, time, _ in reads)
    assert [i for _, _, i in reads] == [r.doc_id for r in mixture.mixed_documents(docs).collect()]


def test_due_time_inverts_the_schedule(spark):
    t, slope = 0.3, -0.5
    done = (1 - slope) * t + slope * t * t
    assert spark.range(1).select(mixture.due_time(F.lit(done), F.lit(slope))).first()[0] == pytest.approx(t)


def test_snapshots_collapse_into_the_longest_conversation(spark):
    # Chat turns made up for this test.
    long = [("user", "hi"), ("assistant", "hello"), ("user", None)]
    logs = {1: long[:1], 2: long, 3: long[:2], 4: long, 5: [("user", "other <|im_end|>")], 6: [(None, "hi")]}
    rows = [(c, n, r, t) for c, turns in logs.items() for n, (r, t) in enumerate(turns)]
    df = spark.createDataFrame(rows + rows[:2] + [(None, 0, "user", "lost")], "conv_id long, turn long, role string, text string")
    got = {r.conv_id: (r.n_turns, r.text) for r in chat.chat_texts(df).collect()}
    assert {c: n for c, (n, _) in got.items()} == {2: 3, 5: 1, 6: 1}
    assert got[2][1] == "<|im_start|>user\nhi<|im_end|>\n<|im_start|>assistant\nhello<|im_end|>\n<|im_start|>user\n<|im_end|>\n"
    assert got[5][1].count("<|im_end|>") == 1


def test_quality_verdicts_do_not_depend_on_the_size_of_the_table(spark):
    texts = [" ".join(f"{'junk' if i % 4 == 0 else 'good'}{(i * 7 + k * k) % 97}" for k in range(80)) for i in range(60)]
    once = [(i, t, "s") for i, t in enumerate(texts)]
    many = [(i + 100 * copy, t, "s") for copy in range(10) for i, t, _ in once]

    def verdicts(rows):
        docs = table(spark, rows)
        report = quality.quality_report(docs, docs.where("doc_id % 100 < 30 and doc_id % 4 != 0").select("doc_id"))
        return {(r.id % 100, r.kept, round(r.score, 9)) for r in report.collect()}

    assert verdicts(once) == verdicts(many)
