"""Corpus operators against brute force and exact round trips, on small rows made up for the tests."""

import math
import random
import re
import time
import zlib
from collections import Counter

import numpy as np
import pytest
from tokenizers import Tokenizer

from tillroll.llm import entropy_coding, language, page_text, scoring
from tillroll.llm import near_duplicates as near_duplicates_module
from tillroll.llm.near_duplicates import near_duplicates
from tillroll.llm.packing import pack_documents, pack_shard
from tillroll.llm.phrase_index import contamination, find_phrases, write_index
from tillroll.llm.quotations import reply_ordered
from tillroll.llm.repeated_passages import remove_repeated_passages
from tillroll.llm.token_files import read_token_files, write_token_files
from tillroll.llm.tokens import END_ID, TextEncoder, default_tokenizer
from tillroll.llm.vector_search import top_inner_products

SCHEMA = "doc_id long, text string, lang string, run int"  # run: a column whose name an operator uses too


def lower(text):
    return re.sub("[A-Z]", lambda m: m[0].lower(), text or "")


def sentence(rng, words=400, n=12):
    return " ".join(f"w{rng.randrange(words)}" for _ in range(n)).capitalize() + "."


@pytest.fixture(scope="module")
def rows():
    """Random texts with exact copies, near copies, a shared passage and odd rows."""
    rng = random.Random(5)
    texts = [" ".join(sentence(rng) for _ in range(rng.randint(1, 9))) for _ in range(120)]
    for k in range(40):
        words = texts[k].split()
        for _ in range(rng.randint(0, 4)):
            words[rng.randrange(len(words))] = "changed"
        texts.append(" ".join(words))
    passage = " ".join(sentence(rng) for _ in range(6))
    texts += [f"{sentence(rng)}\n{passage}\n{sentence(rng)}" for _ in range(5)]
    texts += [None, "", "  \n", "one", "one", "x" * 70_000, "don't É é 日本 ΣΑΣ.", sentence(rng, n=5_000), "123 456"]
    return [(k, t, "en", 1) for k, t in enumerate(texts)]


@pytest.fixture(scope="module")
def documents(spark, rows):
    return spark.createDataFrame(rows, SCHEMA).repartition(3).cache()


@pytest.fixture(scope="module")
def none(spark):
    return spark.createDataFrame([], SCHEMA)


def shingles(text, n):
    words = re.findall(r"[^\x20\x09-\x0D]+", lower(text))
    return {tuple(words[k:k + n]) for k in range(max(1, len(words) - n + 1))} if words else set()


def test_near_duplicates_equal_brute_force(documents, rows, none):
    sets = {d: shingles(t, 4) for d, t, *_ in rows}
    parent = {d: d for d in sets}

    def root(x):
        while parent[x] != x:
            x = parent[x]
        return x

    for a in sets:
        for b in range(a):
            if sets[a] and sets[b] and 100 * len(sets[a] & sets[b]) >= 80 * len(sets[a] | sets[b]):
                x, y = root(a), root(b)
                parent[max(x, y)] = min(x, y)
    found = near_duplicates(documents, 4).collect()
    assert {r.doc_id: (r.n_shingles, r.component_id, r.kept) for r in found} == \
        {d: (len(s), root(d), root(d) == d) for d, s in sets.items()}
    assert near_duplicates(none).count() == 0


def test_chains_of_near_duplicates_are_followed_in_blocks(spark, monkeypatch):
    # Made-up chain: each text is near the next ones only, so a bucket's smallest document is far from most of it.
    rng = random.Random(12)
    words = [f"w{rng.randrange(10**6)}" for _ in range(300)]
    texts = []
    for _ in range(150):
        words[rng.randrange(300)] = f"w{rng.randrange(10**6)}"
        texts.append(" ".join(words))
    rng.shuffle(texts)
    monkeypatch.setattr(near_duplicates_module, "BLOCK_BYTES", 60_000)  # a few blocks
    found = near_duplicates(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string"), 4).collect()
    assert {r.component_id for r in found} == {0} and sum(r.kept for r in found) == 1


def test_repeated_passages_stay_in_their_first_document(documents, rows, none):
    found = {r.doc_id: r for r in remove_repeated_passages(documents).collect()}
    passage = rows[160][1].split("\n")[1]
    assert passage in found[160].text and found[160].n_removed == 0
    for k in range(161, 165):
        first, _, last = rows[k][1].split("\n")
        assert found[k].text.split("\n") == [first, last] and found[k].run == 1
    assert found[165].text is None and found[166].text == ""
    assert remove_repeated_passages(none).count() == 0


def test_texts_of_one_id_are_cut_each_for_itself(spark):
    # Made-up rows that share an id, and columns named like the operator's own.
    rng = random.Random(21)
    passage, other = (" ".join(sentence(rng) for _ in range(4)) for _ in range(2))
    rows = [(1, passage), (2, f"Ééé.\n{passage}\nEnd."), (2, f"{other} 日本 {other[:9]}"), (None, passage)]
    table = spark.createDataFrame([(d, t, 7, 8) for d, t in rows], "doc_id long, text string, spans int, Key int")
    found = sorted(map(tuple, remove_repeated_passages(table).collect()), key=str)
    assert found == sorted([(1, passage, 7, 8, 0), (2, "Ééé.\nEnd.", 7, 8, 2), (2, rows[2][1], 7, 8, 0), (None, passage, 7, 8, 0)], key=str)


def test_repeated_speech_and_unspaced_text_are_found(spark):
    # Made-up speech and random Chinese characters between differing sentences of one line.
    rng = random.Random(8)
    def speech(n):
        return " ".join(f'"{sentence(rng)}"' for _ in range(n))
    def chinese(n):
        return "".join("「" + "".join(chr(rng.randrange(0x4E00, 0x9F00)) for _ in range(12)) + "。」" for _ in range(n))
    rows = []
    for make, gap in ((speech, " "), (chinese, "")):
        passage = make(5)
        rows += [(gap.join([a, passage, b]), gap.join([a, b])) for a, b in ((make(1), make(1)) for _ in range(2))]
    found = remove_repeated_passages(spark.createDataFrame([(k, t) for k, (t, _) in enumerate(rows)], "doc_id long, text string"))
    assert {r.doc_id: r.text for r in found.collect()} == {k: whole if k % 2 == 0 else rest for k, (whole, rest) in enumerate(rows)}


def test_contamination_equals_brute_force(spark, documents, rows):
    items = [(1, rows[3][1]), (2, " ".join(rows[9][1].split()[2:20])), (3, "one"), (10, None), (11, "nowhere to be found")]
    windows = {}
    pattern = r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+"
    for item, text in items:
        words = re.findall(pattern, lower(text))
        n = min(13, len(words))
        for k in range(len(words) - n + 1 if words else 0):
            windows.setdefault(tuple(words[k:k + n]), set()).add(str(item))
    found = {r.doc_id: r for r in contamination(documents, spark.createDataFrame(items, "item_id long, text string")).collect()}
    for doc, text, *_ in rows:
        words, hit, names = re.findall(pattern, lower(text)), set(), set()
        for n in {len(w) for w in windows}:
            for k in range(len(words) - n + 1):
                if own := windows.get(tuple(words[k:k + n])):
                    names |= own
                    hit |= set(range(k, k + n))
        r = found[doc]
        assert (r.n_words, r.n_hit, r.item_ids) == (len(words), len(hit), sorted(names))
        assert r.contaminated == (len(hit) > 0 and 20 * len(hit) >= len(words))


def test_proximity_finds_words_near_their_place(spark, tmp_path):
    texts = spark.createDataFrame([(1, "the quick brown fox jumps"), (2, "the quick very brown fox"), (3, "fox brown")], "doc_id long, text string")
    write_index(texts, str(tmp_path / "index"))
    items = spark.createDataFrame([("a", "quick brown fox")], "item_id string, text string")
    assert find_phrases(spark, str(tmp_path / "index"), items).count() == 1
    assert find_phrases(spark, str(tmp_path / "index"), items, slop=1).count() == 2


def test_text_ids_equal_the_tokenizer():
    # Made-up strings of capitals that change their length, loose accents, odd spaces, special tokens and many scripts.
    rng = random.Random(6)
    parts = ["'s", "'LL", "'", " ", "\n", "a", "B", "12", "!", "é", "e\u0301", "\u0301", "日", "😀", "\u3000", "\x1f", "\x85", "ŞEHRİ.", "İ,",
             "ΑΣ", "Σ", "<|endoftext|>"]
    points = [*range(0xD800), *range(0xE000, 0x20000)]
    texts = ["".join(rng.choice(parts) if rng.random() < 0.9 else chr(rng.choice(points)) for _ in range(rng.randint(0, 40)))
             for _ in range(5000)]
    content = open(default_tokenizer(), encoding="utf-8").read()
    found = [np.frombuffer(ids, "<u4").tolist() for ids in TextEncoder(content).encode([None, *texts])]
    assert found == [[], *(e.ids for e in Tokenizer.from_str(content).encode_batch(texts, add_special_tokens=False))]


def test_packing_holds_each_id_once(documents, rows, none):
    tokenizer = Tokenizer.from_file(default_tokenizer())
    ids = {d: np.array(tokenizer.encode(t or "", add_special_tokens=False).ids + [END_ID], "<u4").tobytes() for d, t, *_ in rows}
    pieces = pack_documents(documents, capacity=256).collect()
    whole, filled = {}, Counter()
    for p in sorted(pieces, key=lambda p: (p.doc_id, p.start)):
        assert p.start * 4 == len(whole.get(p.doc_id, b"")) and len(p.ids) == 4 * p.length
        whole[p.doc_id] = whole.get(p.doc_id, b"") + p.ids
    for p in sorted(pieces, key=lambda p: (p.sequence_id, p.offset)):
        assert p.offset == filled[p.sequence_id]
        filled[p.sequence_id] += p.length
    assert whole == ids and max(filled.values()) == 256
    assert pack_documents(none).count() == 0


@pytest.mark.parametrize("seed", range(30))
def test_shards_are_packed_whole_with_little_padding(seed):
    rng = random.Random(seed)
    sizes = [rng.randint(1, rng.choice([5, 90, 300])) for _ in range(rng.randint(0, 80))]
    seen, padding = Counter(), 0
    for sequence in pack_shard(sizes, 64):
        used = sum(n for _, _, n in sequence)
        padding += 64 - used if used & (used - 1) else 0
        seen.update((doc, k) for doc, start, n in sequence for k in range(start, start + n))
    assert seen == Counter((doc, k) for doc, n in enumerate(sizes) for k in range(n)) and padding <= 64


def test_token_files_round_trip(spark, documents, rows, none, tmp_path):
    tokenizer = Tokenizer.from_file(default_tokenizer())
    write_token_files(documents, str(tmp_path / "store"))
    start = 0
    for r in sorted(read_token_files(spark, str(tmp_path / "store")).collect(), key=lambda r: r.doc_id):
        ids = tokenizer.encode(rows[r.doc_id][1] or "", add_special_tokens=False).ids + [END_ID]
        assert (r.start, r.ids) == (start, np.array(ids, "<u4").tobytes())
        start += len(r.ids) // 4
    write_token_files(none, str(tmp_path / "empty"))
    assert read_token_files(spark, str(tmp_path / "empty")).count() == 0


def test_entropy_coding_starts_at_any_checkpoint():
    symbols = np.minimum(np.random.default_rng(2).zipf(1.4, 1_200_000), 40_000).astype(np.uint32)
    model = entropy_coding.Model(entropy_coding.scaled_frequencies(np.bincount(symbols)))
    words, checkpoints = entropy_coding.encode(symbols, model)
    step = entropy_coding.CHECKPOINT_STEPS * entropy_coding.LANES
    assert (entropy_coding.decode_from(words, checkpoints, len(symbols), model, 2) == symbols[2 * step:]).all()
    assert (entropy_coding.decode(words, checkpoints, len(symbols), model) == symbols).all()


def test_base_scores_are_exact_and_pairs_help(spark, documents, rows, none):
    tokens = {d: re.findall(r"[^\x20\x09-\x0D]+", lower(t)) + [None] for d, t, *_ in rows}
    kept = {d for d in tokens if zlib.crc32(str(d).encode()) % 7 == 2}
    counts = Counter(w for d, words in tokens.items() if d not in kept for w in words)
    total = sum(counts.values())
    found = {r.doc_id: r for r in scoring.score_documents(documents).collect()}
    for d, words in tokens.items():
        r = found[d]
        assert (r.held_out, r.n_tokens, r.n_known, r.train_tokens) == (d in kept, len(words), sum(counts[w] > 0 for w in words), total)
        assert math.isclose(r.base_score, sum(math.log10((counts[w] + 1) / (total + len(counts) + 1)) for w in words), rel_tol=1e-9)
    assert sum(r.score for r in found.values()) > sum(r.base_score for r in found.values())
    assert scoring.score_documents(none).count() == 0


@pytest.mark.parametrize("broadcast", [None, 100])
def test_pair_scores_equal_exact_counts(spark, documents, rows, monkeypatch, broadcast):
    if broadcast:  # several rounds of small slices
        monkeypatch.setattr(scoring, "BROADCAST_BYTES", broadcast)
        monkeypatch.setattr(scoring, "SLICE_WORDS", 3_000)
    tokens = {d: re.findall(r"[^\x20\x09-\x0D]+", lower(t)) + [None] for d, t, *_ in rows}
    learned = [words for d, words in tokens.items() if not scoring.is_held_out(d)]
    counts = Counter(w for words in learned for w in words)
    pairs = Counter(p for words in learned for p in zip(words, words[1:]))
    scale = sum(counts.values()) + len(counts) + 1
    apart = []
    for r in scoring.score_documents(documents).collect():
        words = tokens[r.doc_id]
        single = [(counts[w] + 1) / scale for w in words]
        exact = math.log10(single[0]) + sum(
            math.log10((pairs[a, b] + scoring.PRIOR * p) / (counts[a] + scoring.PRIOR)) for a, b, p in zip(words, words[1:], single[1:]))
        apart.append((r.score - exact) / len(words))
    # Counts are rounded down by less than a quarter, and few unseen pairs seem seen.
    assert max(map(abs, apart)) < 0.3 and abs(sum(apart) / len(apart)) < 0.03


def test_rare_pairs_of_a_large_corpus_count(spark):
    # Made-up texts: one word very often, and a pair that occurs twice beside it.
    learned = [k for k in range(20) if not scoring.is_held_out(k)][:3]
    asked = [k for k in range(99) if scoring.is_held_out(k)][:2]
    texts = ["often " * 600_000, "rare pair", "rare pair", "rare pair", "pair rare"]
    rows = spark.createDataFrame(list(zip(learned + asked, texts)), "doc_id long, text string")
    found = {r.doc_id: r for r in scoring.score_documents(rows).collect()}
    seen, unseen = (found[k] for k in asked)
    assert math.isclose(seen.base_score, unseen.base_score) and seen.score > unseen.score + 2


def test_page_text_leaves_out_everything_around_the_article(spark):
    page = ("<html><head><title>T</title><script>var a='</p>'</script></head><body><nav><ul><li><a href=/x>Menu</a></li></ul></nav>"
            "<div class='ad'>Buy this</div><article><h1>Head &amp; line {0}</h1><p>First <b>bold\n text.<br><p>Second <a href=y>link</a>.</article>"
            "<footer>About us</footer></body></html>")
    pages = spark.createDataFrame([(k, page.format(k)) for k in range(30)] + [(30, None), (31, ""), (32, "<p")], "page_id long, html string")
    found = {r.page_id: r.text for r in page_text.extract_text(pages, page_text.train(pages)).collect()}
    assert found[7] == "Head & line 7\n\nFirst bold text.\n\nSecond link."
    assert (found[30], found[31]) == ("", "")


def test_page_text_of_bare_and_unmarked_pages(spark):
    # Made-up pages: text without any block, and a table in which no author marked the main text.
    marked = "<body><nav><a href=x>Menu</a></nav><article><h1>Title {0}</h1><p>Some text of it.</p></article><footer>About</footer></body>"
    pages = [(k, marked.format(k)) for k in range(20)] + [
        (20, "Just &lt; text"), (21, "<body>Hello <b>big</b> world.<br>And more.<div class=menu><a href=1>Home</a></div>Last words.</body>")]
    table = spark.createDataFrame(pages, "page_id long, html string")
    found = {r.page_id: r.text for r in page_text.extract_text(table, page_text.train(table)).collect()}
    assert found[3] == "Title 3\n\nSome text of it."
    assert (found[20], found[21]) == ("Just < text", "Hello big world. And more.\n\nLast words.")
    bare = spark.createDataFrame([(1, "<nav>Menu</nav><p>One</p><div class=ads>Buy</div><div>Two</div>")], "page_id long, html string")
    assert page_text.extract_text(bare, page_text.train(bare)).first().text == "One\n\nTwo"
    assert page_text.extract_text(bare.limit(0), page_text.train(bare.limit(0))).count() == 0


@pytest.mark.parametrize("part", ["<a ", "<!", "<a '", "<span>a", "<li><span></b>"])
def test_broken_markup_takes_linear_time(part):
    # Made-up broken pages of two megabytes; comparing each tag with all others would take hours.
    begin = time.monotonic()
    page_text.parse(part * (2_000_000 // len(part)))
    assert time.monotonic() - begin < 60


def test_vector_search_equals_brute_force(spark):
    rng = np.random.default_rng(3)
    vectors = rng.integers(-9, 9, (900, 6))
    vectors[100:400] = vectors[100]  # one vector many times
    table = spark.createDataFrame([(k, v.tolist()) for k, v in enumerate(vectors)] + [(900, None), (901, [1, 2])], "vec_id long, vector array<long>")
    table = table.union(table.where("vec_id % 30 = 0"))  # repeated rows count once
    found = top_inner_products(table, table.where("vec_id % 50 = 0")).collect()
    for query in range(0, 900, 50):
        scores = vectors @ vectors[query]
        best = sorted((-int(s), k) for k, s in enumerate(scores) if k != query)[:5]
        own = sorted((r for r in found if r.query_id == query), key=lambda r: r["rank"])
        assert [(-r.score, r.vec_id) for r in own] == best


def test_replies_follow_what_they_quote(spark):
    # A made-up exchange in which the third message answers the first.
    messages = spark.createDataFrame([
        (1, 0, "user", "How are you?\nAnd the weather?"), (1, 1, "assistant", "> How  are you?\nFine."),
        (1, 2, "user", "> and the weather?\nTell me."), (1, 3, None, "> Fine.\n> > How are you?\nGood."),
        (1, 4, "user", "> never said\nHello"), (2, None, "user", None), (3, 0, "user", "> Fine.\nx")],
        "conv_id long, turn long, role string, text string")
    found = {(r.conv_id, r.turn): r for r in reply_ordered(messages.union(messages)).collect()}
    assert {k: (r.reply_to, r.thread, r.depth, r.text) for k, r in found.items()} == {
        (1, 0): (None, 0, 0, "How are you?\nAnd the weather?"), (1, 1): (0, 0, 1, "Fine."), (1, 2): (0, 0, 1, "Tell me."),
        (1, 3): (1, 0, 2, "Good."), (1, 4): (None, 4, 0, "Hello"), (2, None): (None, None, None, ""), (3, 0): (None, 0, 0, "x")}


def test_replies_use_deeper_quotes_and_the_latest_original(spark):
    # Made-up exchanges: only a deeper quote is left, and a short message comes twice.
    messages = spark.createDataFrame([
        (1, 0, "user", "Where to?"), (1, 1, "assistant", "North."), (1, 2, "user", ">> Where to?\nSouth."),
        (1, 3, "user", "> North.\n>> South.\nNo."), (2, 0, "user", "ok"), (2, 1, "assistant", "Well."), (2, 2, "user", "ok"),
        (2, 3, "assistant", "> ok\nDone."), (2, 4, "user", "> ok\nok")], "conv_id long, turn long, role string, text string")
    found = {(r.conv_id, r.turn): r.reply_to for r in reply_ordered(messages).collect()}
    assert {k: v for k, v in found.items() if v is not None} == {(1, 2): 0, (1, 3): 1, (2, 3): 2, (2, 4): 2}


def test_long_threads_are_followed_to_their_beginning(spark):
    # A made-up exchange in which each message quotes the one before, but for every 700th.
    n = 1_500
    text = [f"line {k}" if k % 700 == 0 else f"> line {k - 1}\nline {k}" for k in range(n)]
    messages = spark.createDataFrame([(1, k, "user", t) for k, t in enumerate(text)], "conv_id long, turn long, role string, text string")
    found = {r.turn: (r.thread, r.depth, r.text) for r in reply_ordered(messages).collect()}
    assert found == {k: (k - k % 700, k % 700, f"line {k}") for k in range(n)}


def test_language_of_unseen_texts(spark, none):
    # Made-up sentences from the commonest words of two languages.
    words = {"en": "the of and to in that is was for with this from have which".split(),
             "de": "der die und das nicht von mit sich auf eine werden auch nach bei".split()}
    rng = random.Random(4)
    rows = [(k, " ".join(rng.choices(words[lang], k=9)), lang) for k in range(200) for lang in words]
    model = language.train(spark.createDataFrame(rows[:200], "doc_id long, text string, lang string"))
    found = language.identify(spark.createDataFrame(rows[200:] + [(1, None, "en"), (2, "12 !", "en")], "doc_id long, text string, lang string"), model).collect()
    assert all(r.lang_pred == r.lang and 0 < r.lang_score <= 1 for r in found[:-2])
    assert model.predict(["", "the", None, "12", "und"])[0] == ["und", "en", "und", "und", "de"]


def test_language_probabilities_equal_brute_force():
    # Made-up weights: each text's n-grams are counted one by one.
    rng = np.random.default_rng(5)
    model = language.LanguageModel(["a", "b", "c"], np.log([0.5, 0.3, 0.2]), np.log(rng.dirichlet(np.ones(1 << language.BUCKET_BITS), 3)))
    texts = ["x", "Two words", "é 1-2 b", "日本 語"]
    names, scores = model.predict(texts)
    for text, name, score in zip(texts, names, scores):
        spaced = "".join(c if c.isalpha() else " " for c in f" {text.lower()} ")
        total = model.prior.copy()
        for n in (1, 2, 3):
            for gram in (spaced[k:k + n] for k in range(len(spaced) - n + 1)):
                if gram.strip():
                    key = 0
                    for c in gram:
                        key = (key * 0x01000193 + ord(c)) % 2**32
                    total += model.weights[:, ((key ^ n) * 0x9E3779B1) % 2**32 >> 32 - language.BUCKET_BITS]
        assert name == model.languages[total.argmax()] and math.isclose(score, 1 / np.exp(total - total.max()).sum(), rel_tol=1e-9)


def test_undetermined_language(spark, none):
    words = {"en": "the of and".split(), "de": "der die und".split()}
    rows = [(k, " ".join(v), lang) for k in range(5) for lang, v in words.items()]
    model = language.train(spark.createDataFrame(rows, "doc_id long, text string, lang string"))
    found = language.identify(spark.createDataFrame([(1, None, "en"), (2, "12 !", "en")], "doc_id long, text string, lang string"), model).collect()
    assert [(r.lang_pred, r.lang_score) for r in found[-2:]] == [("und", 0.0)] * 2
    assert language.identify(none, language.train(none)).count() == 0
