"""Encoding, joins, passages, personal data and the language model against plain versions."""

import collections
import itertools
import os
import random
import re

import numpy as np
import pyarrow as pa
import pytest
import tiktoken

from chainsieve.llm import byte_bpe, jaccard_join, language_model, personal_data, substring_dedup
from chainsieve.llm.arrays import text_slices

PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
RANKS = os.path.join(os.environ.get("TOKENIZER_DIR", ""), "byte_bpe_multi_50k.tiktoken")
WORD = re.compile(r"[^\x20\x09-\x0D]+")


def table(spark, texts, first=0):
    return spark.createDataFrame([(first + i, t, "x") for i, t in enumerate(texts)], "doc_id long, text string, id string")


@pytest.fixture(scope="module")
def vocabulary():
    if not os.path.exists(RANKS):
        pytest.skip("needs a tokenizer folder")
    with open(RANKS) as f:
        return byte_bpe.Vocabulary.from_text(f.read())


def test_encoding_equals_the_reference_tokenizer(vocabulary):
    known = tiktoken.Encoding("own", pat_str=PATTERN, mergeable_ranks=vocabulary.ranks, special_tokens={})
    parts = ["'", "s", "t", "re", "ll", "ve", " ", "  ", "\n", "a", "B", "é", "日本", "1", "٣", "!", "́", " ", "😀", "<|endoftext|>"]
    draw = random.Random(4)
    texts = ["".join(draw.choices(parts, k=draw.randint(0, 14))) for _ in range(5000)] + [None, "", "x" * 3000, " " * 3000, "'s"]
    encoder = byte_bpe.Encoder(vocabulary)
    for row, stop, data, offsets in text_slices(pa.array(texts, pa.string()), 5000):
        ids, counts = encoder.encode(data, offsets)
        for text, own in zip(texts[row:stop], np.split(ids, np.cumsum(counts)[:-1])):
            assert own.tolist() == known.encode_ordinary(text or "")


def test_encoded_rows_decode_to_their_texts(spark):
    texts = ["plain words", None, "", "naïve 'll  café\n", "plain words"]
    encoded = byte_bpe.encode_texts(table(spark, texts), RANKS)
    assert [len(r.ids) == len(r.starts) for r in encoded.collect()] == [True] * 5
    assert [bytes(r.bytes).decode() for r in byte_bpe.decode_ids(encoded, RANKS).orderBy("id").collect()] == [t or "" for t in texts]
    whole = byte_bpe.round_trip(table(spark, texts), RANKS).orderBy("id").collect()
    assert [(r.ids, bytes(r.bytes).decode()) for r in whole] == [(r.ids, t or "") for r, t in zip(encoded.orderBy("id").collect(), texts)]
    assert byte_bpe.encode_texts(table(spark, []), RANKS).count() == 0


def variants(seed, groups, copies):
    """Texts with near copies: some words of each copy are replaced."""
    draw, out = random.Random(seed), []
    for g in range(groups):
        base = [f"w{g}x{draw.randint(0, 400)}" for _ in range(draw.randint(3, 120))]
        for _ in range(copies):
            words = list(base)
            for _ in range(draw.randint(0, 4)):
                words[draw.randrange(len(words))] = f"n{draw.randint(0, 9999)}"
            out.append(" ".join(words))
    return out


def brute_groups(texts):
    sets = []
    for t in texts:
        w = WORD.findall((t or "").translate({c: c + 32 for c in range(65, 91)}))
        sets.append({tuple(w[i:i + 5]) for i in range(len(w) - 4)} if len(w) > 4 else {tuple(w)} - {()})
    root = list(range(len(texts)))
    for i, j in itertools.combinations(range(len(texts)), 2):
        both = len(sets[i] & sets[j])
        if both and 100 * both >= 75 * len(sets[i] | sets[j]) and root[i] != root[j]:
            a, b = sorted((root[i], root[j]))
            root = [a if r == b else r for r in root]
    return [(len(s), r) for s, r in zip(sets, root)]


@pytest.mark.parametrize("block", [1024, 6])
def test_near_duplicates_equal_all_pairs(spark, monkeypatch, block):
    monkeypatch.setattr(jaccard_join, "BLOCK", block)
    monkeypatch.setattr(jaccard_join, "SKETCH_BLOCK", block)
    texts = [None, "", " ", "One two", "one TWO", "a b c d e"] + variants(1, 12, 9)
    got = jaccard_join.near_duplicate_groups(table(spark, texts)).orderBy("id").collect()
    assert [(r.n_shingles, r.component_id) for r in got] == brute_groups(texts)


def test_near_duplicates_with_added_and_cut_text_equal_all_pairs(spark):
    draw, texts = random.Random(23), []
    for group in range(60):
        words = [f"w{draw.randrange(10 ** 6)}" for _ in range(draw.randrange(40, 160))]
        texts += [" ".join(words)] * (4 if group % 2 else 1)  # copies make the shared text common
        for _ in range(draw.randrange(1, 3)):
            change = round(len(words) * draw.uniform(0.1, 0.3))
            more = [f"x{draw.randrange(10 ** 6)}" for _ in range(change)]
            texts.append(" ".join(draw.choice([words + more, more + words, words[change:], words[:-change]])))
    got = jaccard_join.near_duplicate_groups(table(spark, texts)).orderBy("id").collect()
    assert [(r.n_shingles, r.component_id) for r in got] == brute_groups(texts)


def test_members_of_a_large_group_travel_few_times(spark, monkeypatch):
    sent, links = [], jaccard_join._links

    def counted(tasks, key, near):
        sent.append((key, tasks.count()))
        return links(tasks, key, near)

    monkeypatch.setattr(jaccard_join, "_links", counted)
    monkeypatch.setattr(jaccard_join, "BLOCK", 64)
    words = [f"w{i}" for i in range(200)]
    texts = [" ".join(words[:i % 200] + [f"n{i}"] + words[i % 200 + 1:]) for i in range(600)]
    got = jaccard_join.near_duplicate_groups(table(spark, texts)).collect()
    assert {r.component_id for r in got} == {0}
    assert sum(n for key, n in sent if key == "component") < 4 * len(texts)


def test_candidate_groups_do_not_grow_along_chains_of_texts(spark):
    # Each text overlaps the next ones, so that neighbouring groups always have members in common.
    words = [f"w{i}" for i in range(700)]
    starts = range(0, 640, 3)
    docs = table(spark, [" ".join(words[i:i + 60]) for i in starts]).selectExpr("doc_id as id", "text")
    known, common = jaccard_join._common_first(docs, 5)
    place = {r.node: 3 * r.id for r in known.collect()}
    groups = jaccard_join._candidate_groups(docs, common, known.select("node", "n_shingles"), 5, 75).collect()
    assert {r.node for r in groups} == set(place)
    assert all(abs(place[r.hub] - place[r.node]) < 60 for r in groups)


def test_sketches_keep_similar_sets_and_drop_most_others():
    draw = np.random.default_rng(5)
    sets = []
    for size in (3, 7, 60, 64, 65, 900, 1030, 40_000):
        base = draw.integers(0, 2 ** 64, size, np.uint64)
        grown = np.concatenate([base, draw.integers(0, 2 ** 64, size // 3, np.uint64)])
        sets += [np.unique(x) for x in (base, grown, base[size // 4:], draw.integers(0, 2 ** 64, size, np.uint64))]
    sizes = np.array([len(s) for s in sets])
    maybe = jaccard_join.maybe_similar([jaccard_join._sketch(s) for s in sets], sizes)
    common = np.array([[len(np.intersect1d(a, b)) for b in sets] for a in sets])
    similar = 100 * common >= 75 * (sizes[:, None] + sizes - common)
    assert (maybe | ~similar).all() and (maybe == maybe.T).all()
    large = sizes > 500
    assert not (maybe & (common == 0))[np.ix_(large, large)].any()


def test_near_duplicates_of_an_empty_table(spark):
    assert jaccard_join.near_duplicate_groups(table(spark, [])).count() == 0
    kept = jaccard_join.drop_near_duplicates(table(spark, ["a b c", "A b c", "d"]))
    assert kept.columns == ["doc_id", "text", "id"] and sorted(r.doc_id for r in kept.collect()) == [0, 2]


def test_passages_of_earlier_documents_go(spark):
    draw = random.Random(9)
    shared = [f"s{i}" for i in range(70)]
    texts = [None, "", "a " * 200, "a " * 90]
    for i in range(30):
        own = [f"d{i}w{k}" for k in range(draw.randint(0, 60))]
        cut = draw.randint(0, 30)
        texts.append(" ".join(own + shared[cut:cut + draw.randint(40, 70)] + own[:20]))
    words = [WORD.findall(t or "") for t in texts]
    first, want = {}, []
    for i, w in enumerate(words):
        windows = [tuple(w[k:k + 50]) for k in range(len(w) - 49)]
        gone = {k + j for k, x in enumerate(windows) if first.get(x, i) < i for j in range(50)}
        for x in windows:
            first.setdefault(x, i)
        want.append((len(w), len(gone), " ".join(x for k, x in enumerate(w) if k not in gone)))
    got = substring_dedup.without_repeats(table(spark, texts)).orderBy("id").collect()
    assert [(r.n_words, r.n_removed, r.kept_text) for r in got] == want
    assert all(sum(s.end - s.start for s in r.removed) == r.n_removed for r in got)
    assert substring_dedup.without_repeats(table(spark, [])).count() == 0


def test_numbers_of_any_length_are_read():
    text = "0" * 5000 + ".1.1.1 and " + "9" * 6000 + ".1.1.1 and 0.00.1.255"
    assert [(s, e) for s, e, kind in personal_data.rule_spans(text) if kind == 1] == [(0, 5006), (11022, 11032)]


def test_rule_spans_equal_plain_patterns():
    def plain(text):
        out = [(m.start(), m.end(), 0) for m in re.finditer(r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", text)]
        out += [(m.start(), m.end(), 1) for m in re.finditer(r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)", text)
                if all(int(p) <= 255 for p in m[0].split("."))]
        for m in re.finditer(r"[0-9]([\x20-]?[0-9])+", text):
            digits = re.sub("[ -]", "", m[0])
            if 12 <= len(digits) <= 19 and personal_data.luhn(digits):
                out.append((m.start(), m.end(), 2))
        out += [(m.start(), m.end(), 3) for m in re.finditer(r"\+[0-9][\x20().0-9-]+[0-9]", text)
                if 9 <= len(re.sub("[^0-9]", "", m[0])) <= 15]
        return sorted(out, key=lambda s: (s[0], s[2]))
    draw = random.Random(3)
    for _ in range(20_000):
        text = "".join(draw.choices("ab_@@..--+ 0123456()é%", k=draw.randint(0, 26)))
        assert personal_data.rule_spans(text) == plain(text)
    assert personal_data.luhn("4539578763621486") and not personal_data.luhn("4539578763621487")


def test_tagger_finds_numbers_written_loosely(spark):
    # Phone numbers and addresses made up for this test.
    draw = random.Random(8)
    phone = lambda: f"+1 ({draw.randint(200, 999)}) 555-{draw.randint(1000, 9999)}"
    filler = lambda: " ".join(draw.choices(["some", "words", "about", "nothing", "page", "line"], k=draw.randint(8, 20)))
    texts = [f"{filler()} {phone()} {filler()}" if i % 2 else f"{filler()} u{i}@mail{i % 7}.example.org {filler()}" for i in range(600)]
    loose = [f"{filler()} {phone()[1:]} {filler()}" for _ in range(40)]
    got = personal_data.personal_data(table(spark, texts + loose + [None, ""])).orderBy("id").collect()
    assert all(len([s for s in r.spans if s.by_rule]) == 1 for r in got[:600])
    assert sum(any(s.kind == "phone" for s in r.spans) for r in got[600:640]) >= 30
    assert [r.spans for r in got[640:]] == [[], []]


def test_tagger_finds_addresses_without_digit_or_at_sign(spark):
    # Names and addresses made up for this test.
    draw = random.Random(9)
    name = lambda: "".join(draw.choices("abcdefghijklmnoprstuvw", k=draw.randint(4, 8)))
    filler = lambda: " ".join(draw.choices(["some", "words", "about", "nothing", "page", "line"], k=draw.randint(12, 20)))
    texts = [f"{filler()} {name()}.{name()}@{name()}.example.org {filler()}" for _ in range(600)]
    loose = [f"{name()}.{name()}(at){name()}.example.org" for _ in range(40)]
    got = personal_data.personal_data(table(spark, texts + [f"{filler()} {a} {filler()}" for a in loose])).orderBy("id").collect()
    assert sum(any(s.kind == "email" and not s.by_rule for s in r.spans) for r in got[600:]) >= 30


def test_language_model_grows_with_the_corpus(spark):
    own = lambda n: (language_model.symbols_of(spark.range(3000).selectExpr("id * 64 as key", f"{n} as n")).numbers
                     >= language_model.CLASSES).sum()
    assert 192 - 1 <= own(10) < own(100_000) < own(400_000)


def test_language_model_beats_word_frequencies(spark):
    draw, texts = random.Random(6), []
    for i in range(600):
        words = [f"{'ab'[i % 2]}{draw.randint(0, 30)}" for _ in range(60)]
        texts.append(" ".join(words))
    got = language_model.text_scores(table(spark, texts + [None, ""])).collect()
    held = [r for r in got if r.held_out]
    assert held and sum(r.score for r in held) > sum(r.base_score for r in held) + 5 * len(held)
    assert all(r.n_tokens == 1 for r in got if r.id >= 600)
    assert language_model.text_scores(table(spark, [])).count() == 0


def test_symbol_probabilities_sum_to_one():
    model = language_model.LogBilinear(np.full(9, 1 / 9))
    before = np.zeros((language_model.CONTEXT, 9), np.int64)
    assert (10 ** model.log10_probabilities(np.arange(9), before)).sum() == pytest.approx(1, abs=1e-5)
