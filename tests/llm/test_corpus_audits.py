"""Token counts, source divergence and filter interactions against brute force, on rows made up for the tests."""

import random
import re
from collections import Counter, defaultdict
from itertools import permutations

import numpy as np
import pytest
from tokenizers import Tokenizer

from tillroll.llm.filter_interactions import text_filter_orders
from tillroll.llm.source_divergence import sort_pointers, source_divergence
from tillroll.llm.token_counts import default_byte_tokenizer, with_token_counts

# masks, found and rank: columns whose names the operators use too.
SCHEMA = "doc_id long, text string, lang string, source string, masks int, found int, rank int"


def lower(text):
    return re.sub("[A-Z]", lambda m: m[0].lower(), text or "")


@pytest.fixture(scope="module")
def rows():
    rng = random.Random(11)
    vocabulary = ["abcdefgh", "abcdefghi", "abcdefghabcdefgh", "Ab", "it's", "日本", "Été", "12", "a1b", "x" * 40, "x" * 41]
    vocabulary += ["".join(rng.choices("etaoinsr", k=rng.randint(1, 12))) for _ in range(80)]
    texts = [" ".join(rng.choices(vocabulary, k=rng.randint(1, 60))) for _ in range(150)]
    texts += [" ".join(rng.choices(vocabulary, k=250)) + rng.choice(["", " #", " & B"]) for _ in range(40)]
    texts += [" ".join(str(k * n) for k in range(220)) for n in range(5)] * 3
    texts += [None, "", " \n", "SHOUTED", "x" * 70_000, "<|endoftext|>", "a<|endoftext|> b", texts[0], texts[0]]
    named = [(t, rng.choice(["en", "de", None]), rng.choice(["a", "b", "ç", None])) for t in texts]
    named += [("alone", "fr", "a"), (None, "xx", None), (None, "xx", "b")]
    out = [(k, t, lang, source, 1, 1, 1) for k, (t, lang, source) in enumerate(named)]
    return out + [out[3], (None, "text without an id", "en", "a", 1, 1, 1), (None, "text without an id", "en", "a", 1, 1, 1)]


@pytest.fixture(scope="module")
def documents(spark, rows):
    return spark.createDataFrame(rows, SCHEMA).repartition(3).cache()


@pytest.fixture(scope="module")
def none(spark):
    return spark.createDataFrame([], SCHEMA)


def test_token_counts_equal_the_tokenizer(documents, rows, none):
    tokenizer = Tokenizer.from_file(default_byte_tokenizer())
    expected = Counter((d, len((t or "").encode()), n, n > 512) for d, t, n in
                       ((r[0], r[1], len(tokenizer.encode(r[1] or "", add_special_tokens=False).ids)) for r in rows))
    assert Counter(tuple(r) for r in with_token_counts(documents).collect()) == expected
    assert with_token_counts(none).count() == 0


def test_token_counts_of_random_characters(spark):
    # Made-up strings of marks, spaces, contractions and letters of many scripts.
    rng = random.Random(2)
    parts = ["'s", "'ll", "'LL", "'", "''", " ", "  ", "\n", "\t", "\r\n", "a", "B", "7", "!", "é", "é", "日", "😀", "　", "ß", "\x1f", "\x85"]
    points = [*range(0xD800), *range(0xE000, 0x20000)]
    texts = ["".join(rng.choice(parts) if rng.random() < 0.9 else chr(rng.choice(points))
                     for _ in range(rng.randint(1, 40))) for _ in range(3000)]
    tokenizer = Tokenizer.from_file(default_byte_tokenizer())
    found = with_token_counts(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")).collect()
    assert {r.doc_id: r.n_tokens for r in found} == {
        k: len(e.ids) for k, e in enumerate(tokenizer.encode_batch(texts, add_special_tokens=False))}


def test_pointers_are_sorted_by_whole_terms():
    rng = random.Random(1)
    terms = ["".join(rng.choices("ab", k=rng.choice([1, 7, 8, 9, 16, 17, 30]))).encode() for _ in range(500)] * 2
    data, sizes = np.frombuffer(b" ".join(terms), np.uint8), np.array([len(t) for t in terms])
    order, opens = sort_pointers(data, np.cumsum(sizes + 1) - sizes - 1, sizes)
    assert order.tolist() == sorted(range(1000), key=lambda k: (terms[k], k))
    assert opens.tolist() == [k == 0 or terms[order[k]] != terms[order[k - 1]] for k in range(1000)]


def test_source_divergence_equals_brute_force(documents, rows, none):
    groups, docs, counts = set(), Counter(), Counter()
    for _, text, lang, source, *_ in rows:
        lang, source = lang or "", source or ""
        groups.add((lang, source))
        terms = re.findall(r"[^\x00-\x40\x5B-\x60\x7B-\x7F]+", lower(text))
        docs.update((lang, t) for t in set(terms))
        counts.update((lang, source, t) for t in terms)
    kept = defaultdict(list)
    for (lang, term), n in docs.items():
        if n >= 10:
            kept[lang].append(term)

    def shares(own, terms):
        total = sum(own[t] for t in terms) + 2 * len(terms)
        return {t: 1 + 10**9 * (own[t] + 2) // total for t in terms}

    def distance(p, q):
        return (p - q) ** 2 // (p + q)

    share = {(lang, source): shares({t: counts[lang, source, t] for t in kept[lang]}, kept[lang]) for lang, source in groups}
    expected = set()
    for lang, source in groups:
        own, others = share[lang, source], [s for x, s in groups if x == lang]
        overall = shares({t: sum(counts[lang, s, t] for s in others) for t in kept[lang]}, kept[lang])
        pairs = [(-sum(distance(own[t], share[lang, s][t]) for t in own), s.encode()) for s in others if s != source]
        typical = [(-distance(own[t], overall[t]), t.encode()) for t in own if counts[lang, source, t] and own[t] > overall[t]]
        for part, found in (("pair", sorted(pairs)), ("term", sorted(typical)[:10])):
            expected |= {(lang, source, part, item.decode(), -value, k + 1) for k, (value, item) in enumerate(found)}
    assert {tuple(r) for r in source_divergence(documents).collect()} == expected
    assert source_divergence(none).count() == 0


def test_filter_orders_equal_brute_force(spark, documents, rows, none):
    rng = random.Random(3)
    labels = [(k, rng.choice([0, 1, None]), rng.choice([0, 1, None])) for k in range(0, 200, 2)]
    marks = {k: (q == 1, t == 1) for k, q, t in labels}
    first = {}
    for k, text, *_ in rows:
        if k is not None:
            first[text or ""] = min(k, first.get(text or "", k))
    failing = []
    for k, text, lang, *_ in rows:
        text = text or ""
        words = re.findall(r"[^\x20\x09-\x0D]+", text)
        failing.append((lang or "", {
            *("A" if len(words) < 200 else ""), *("B" if 100 * len(set(words)) < 50 * len(words) else ""),
            *("C" if 100 * len(re.findall("[A-Z]", text)) > 3 * len(text) else ""), *("D" if re.search("[#$%&*|]", text) else ""),
            *("E" if k is not None and first[text] < k else "")}, *marks.get(k, (False, False))))
    expected, shapley = {}, Counter()
    for order in map("".join, permutations("ABCDE")):
        for part in {p for p, *_ in failing}:
            left = [(f, good, toxic) for p, f, good, toxic in failing if p == part]
            everything = left
            for step, letter in enumerate(order, 1):
                gone = [x for x in left if letter in x[0]]
                left = [x for x in left if letter not in x[0]]
                fails = sum(letter in f for f, *_ in everything)
                expected[part, order, step] = (len(left), len(gone), fails - len(gone), sum(f == {letter} for f, *_ in everything),
                                               sum(good for _, good, _ in gone), sum(toxic for *_, toxic in gone))
                shapley[part, letter] += len(gone)
    found = text_filter_orders(documents, spark.createDataFrame(labels + labels[:5], "doc_id long, quality int, toxic int")).collect()
    assert {(r.part, r.filter_order, r.step): tuple(r)[3:-1] for r in found} == expected and len(found) == len(expected)
    assert all(r.shapley == shapley[r.part, r.filter_order[r.step - 1]] for r in found)
    assert text_filter_orders(none, spark.createDataFrame([], "doc_id long, quality int, toxic int")).count() == 0
