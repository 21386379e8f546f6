"""Operators for training data against brute force, exact round trips and held-out accuracy.

All texts, names, numbers and pages here are made up for the tests.
"""

import base64
import collections
import math
import os
import random
import re

import numpy as np
import pytest
import tiktoken
from pyspark.sql import functions as F

from ledgerloom.llm import ann, bpe, chat, decontam, dedup, html, lm, multi_index, pii, quality, repeats, spelling, urls

WORDS = [a + b for a in ("ba", "ko", "mi", "tu", "re", "so") for b in ("la", "ne", "po", "ri", "du", "sha")]


def prose(seed: int, n: int) -> str:
    rng = random.Random(seed)
    return " ".join(rng.choice(WORDS) for _ in range(n))


def documents(spark, texts):
    """Documents with an extra column whose name an operator might use itself."""
    return spark.createDataFrame([(i, t, "x") for i, t in enumerate(texts)], "doc_id long, text string, n string")


def bag(text):
    w = re.findall(r"[^\W_]+", (text or "").lower())
    return collections.Counter(tuple(w[i : i + 5]) for i in range(len(w) - 4))


def alike(a, b):
    shared = sum((a & b).values())
    return shared / max(sum(a.values()) + sum(b.values()) - shared, 1)


# -- personal data -----------------------------------------------------------
PRIVATE = [
    "write to ann.lee@mail.example.com, or a@b.c_d@e.fg today",
    "host 10.0.0.255 and 10.0.0.256 and 1.2.3.4.5",
    "card 4111 1111 1111 1111 or 4111 1111 1111 1112",
    "call +1 (212) 555-0199 or +12",
    "IBAN GB82 WEST 1234 5698 7654 32, not GB82 WEST 1234 5698 7654 33",
    'token = "65f8700754a1d8161928a1d0cca87ca77d009e4f"',
    "x" * 200_000 + "@",
    "7" * 100_000,
    "äö🎉 a@b.cd",
    "",
    None,
]


def found_pii(spark, texts):
    rows = pii.find_pii(documents(spark, texts)).orderBy("doc_id").collect()
    return [[(s.kind, (t or "")[s.start : s.end]) for s in r.pii] for r, t in zip(rows, texts)]


def test_pii_spans(spark):
    assert found_pii(spark, PRIVATE) == [
        [("email", "ann.lee@mail.example.com"), ("email", "a@b.c"), ("email", "_d@e.fg")],
        [("ip", "10.0.0.255"), ("ip", "1.2.3.4")],
        [("card", "4111 1111 1111 1111")],
        [("phone", "+1 (212) 555-0199")],
        [("iban", "GB82 WEST 1234 5698 7654 32")],
        [("secret", "65f8700754a1d8161928a1d0cca87ca77d009e4f")],
        [],
        [],
        [("email", "a@b.cd")],
        [],
        [],
    ]


def test_pii_context_reaches_over_neighbours(spark):
    a, b, c = "123-45-6789", "987-65-4321", "555-44-3333"
    key, other = "k3" * 20, "q7" * 20
    texts = [f"SSN: {a}, {b}", f"{a} (SSN)", f"SSN {a} is Ann's, {b} is Bob's", "ssn\n" + f"{a}\n" * 50, f"{a}, {b}, {c}, {a}, {b} (SSNs)", f"part {a}, {b}"]
    texts += [f"token: {key}, {other}", f"{key} (api key)", f"{key} is no key"]
    found = [[value for _, value in spans] for spans in found_pii(spark, texts)]
    assert found == [[a, b], [a], [a, b], [a] * 50, [a, b, c, a, b], [], [key, other], [key], []]


def test_pii_mask_keeps_all_else(spark):
    texts = ["mail 4111 1111 1111 1111@x.com now", "nothing here", None]
    masked = pii.mask_pii(documents(spark, texts)).orderBy("doc_id")
    assert masked.columns == ["doc_id", "text", "n"]
    assert [r.text for r in masked.collect()] == ["mail <CARD> now", "nothing here", None]


# -- benchmark leaks ---------------------------------------------------------
def test_leaks_equal_brute_force(spark):
    items = [prose(i, 12 + 5 * i) for i in range(8)] + ["too short", None, prose(3, 27)]
    edited = items[6].split()
    edited[20] = "other"
    texts = [prose(90, 60) + " " + items[i] + " " + prose(91, 9) for i in range(8)]
    texts += [items[4], " ".join(edited), " ".join(edited[:30]), prose(92, 400), "", None, items[2].upper().replace(" ", ", ")]
    want = {}
    for d, text in enumerate(texts):
        w = (text or "").lower().replace(",", "").split()
        for i, item in enumerate(items):
            n = len((item or "").split())
            for start in range(len(w) - n + 1) if n >= 5 else ():
                score = alike(bag(" ".join(w[start : start + n])), bag(item))
                if score >= 0.8:
                    want[d, i] = max(score, want.get((d, i), 0))
    benchmark = spark.createDataFrame(list(enumerate(items)), "item_id long, text string")
    got = {(r.doc_id, r.item_id): r.similarity for r in decontam.find_leaks(documents(spark, texts), benchmark).collect()}
    assert got == pytest.approx(want) and len(want) > 10
    assert decontam.find_leaks(documents(spark, texts), benchmark.limit(0)).count() == 0


def test_leaks_in_documents_shorter_than_the_item(spark):
    items = [prose(i, 24 + 9 * i) for i in range(8)]
    texts = [" ".join(item.split()[a:b]) for item in items for a, b in ((1, None), (0, -1), (2, -1), (0, -4), (0, -12))]
    want = {(d, i): alike(bag(t), bag(x)) for d, t in enumerate(texts) for i, x in enumerate(items) if alike(bag(t), bag(x)) >= 0.8}
    benchmark = spark.createDataFrame(list(enumerate(items)), "item_id long, text string")
    got = {(r.doc_id, r.item_id): r.similarity for r in decontam.find_leaks(documents(spark, texts), benchmark).collect()}
    assert got == pytest.approx(want) and len(want) > 24


def test_a_benchmark_larger_than_a_filter(spark, monkeypatch):
    monkeypatch.setattr(decontam, "MAX_FILTER_KEYS", 100)
    items = spark.createDataFrame([(i, prose(i, 40)) for i in range(5)], "item_id long, text string")
    texts = [f"{prose(50 + i, 30)} {prose(i, 40)}" for i in range(5)] + [prose(99, 80)]
    assert {(r.doc_id, r.item_id) for r in decontam.find_leaks(documents(spark, texts), items).collect()} == {(i, i) for i in range(5)}


# -- nearest neighbours ------------------------------------------------------
def test_search_finds_nearly_all_and_breaks_ties_by_id(spark):
    rng = np.random.default_rng(1)
    x = rng.normal(size=(1500, 16)).round(3)
    x[100:200] = x[100]
    rows = [(i, [float(a) for a in v]) for i, v in enumerate(x)]
    odd = [(2000, None), (2020, [0.0] * 16), (2040, [float("nan")] * 16), (2060, [None] * 16)]
    table = spark.createDataFrame(rows + odd, "vec_id long, embedding array<double>")
    got = collections.defaultdict(list)
    for r in ann.search(table, F.col("vec_id") % 20 == 0, 20).orderBy("query_id", "rank").collect():
        got[r.query_id].append(r.vec_id)
    assert sorted(got) == list(range(0, 1500, 20)) and {len(v) for v in got.values()} == {20}
    hits = 0
    for q, ids in got.items():
        score = (x * x[q]).sum(axis=1)
        best = [i for i in np.lexsort((np.arange(1500), -score)) if i != q][:20]
        hits += len(set(best) & set(ids))
        if 100 <= q < 200:
            assert ids == best
    assert hits >= 0.9 * 20 * len(got)
    assert ann.search(table.limit(0), F.lit(True)).count() == 0


# -- near-duplicates ---------------------------------------------------------
def test_classes_equal_brute_force(spark):
    base = prose(1, 150).split()
    texts = []
    for i in range(40):  # edited copies, of which not all are close to each other
        copy, rng = list(base), random.Random(i)
        for _ in range(i % 6):
            copy[rng.randrange(150)] = f"edit{i}"
        texts.append(" ".join(copy))
    texts += [prose(50 + i, 80) for i in range(20)] + ["a b", "a b", "a  b", "", "", None, "the same " * 50, "the same " * 50]
    bags = [bag(t) or collections.Counter([t or ""]) for t in texts]
    root = list(range(len(texts)))
    for _ in texts:
        for i in range(len(texts)):
            for j in range(i):
                if alike(bags[i], bags[j]) >= 0.8:
                    root[i] = root[j] = min(root[i], root[j])
    got = {r.doc_id: r.class_id for r in dedup.classify(documents(spark, texts)).collect()}
    assert [got[i] for i in range(len(texts))] == root
    assert dedup.classify(documents(spark, texts).limit(0)).count() == 0


def test_signatures_agree_as_often_as_bags_are_alike():
    a, b = np.arange(1000), np.arange(200, 1200)
    elements, owner = np.concatenate([a, b]), np.repeat([0, 1], 1000)
    agree = np.mean([np.equal(*dedup.signatures(elements + 5000 * k, owner, 2)).mean() for k in range(40)])
    assert abs(agree - 800 / 1200) < 0.05


# -- byte-level BPE ----------------------------------------------------------
def test_bpe_equals_tiktoken_and_decodes(spark):
    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")
    tokens = bpe.load_ranks(path)
    with open(path, "rb") as lines:
        ranks = {base64.b64decode(a): int(b) for a, b in map(bytes.split, lines)}
    wanted = tiktoken.Encoding("test", pat_str=bpe.PRE_TOKENS, mergeable_ranks=ranks, special_tokens={})
    rng = random.Random(3)
    texts = ["".join(rng.choice("ab 1'sé \n\t\x1c\x85　½漢🎉_-.!D<|>") for _ in range(rng.randrange(60))) for _ in range(300)]
    texts += [prose(1, 20_000), "", "<|endoftext|>"]
    rows = documents(spark, texts + [None]).select("doc_id", bpe.encode(F.col("text"), tokens).alias("ids")).select("*", bpe.decode(F.col("ids"), tokens).alias("back"))
    for row, text in zip(rows.orderBy("doc_id").collect(), texts + [""]):
        assert row.ids == wanted.encode_ordinary(text) and bytes(row.back) == text.encode()


# -- chat windows ------------------------------------------------------------
def test_chat_windows_read_back_and_keep_the_budget(spark):
    rng = random.Random(5)
    rows = []
    for c in range(12):
        roles = ["system"] * (c % 2) + ["user", "assistant"] * (5 * c)
        rows += [(c, t, r, prose(100 * c + t, rng.randrange(90)) + rng.choice(["", "<|im_end|>", "<||im_start|>", "<"])) for t, r in enumerate(roles)]
    rows += [(99, 0, "user", None), (99, 1, None, "x"), (99, 1, None, "x"), (99, 2, "assistant", "y" * 50_000)]
    table = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string")
    windows = chat.format_windows(table, budget=400, history=60)
    read, loss = collections.defaultdict(list), collections.defaultdict(str)
    for r in chat.read_turns(windows).orderBy("conv_id", "window").collect():
        read[r.conv_id] += [(t.role, t.text) for t in r.turns]
        loss[r.conv_id] += "".join(t.text for t in r.turns if t.target)
    for c in {r[0] for r in rows}:
        turns = [(r[2] or "", r[3] or "") for r in rows if r[0] == c]
        assert read[c] == turns and loss[c] == "".join(t for r, t in turns if r == "assistant")
    for w in windows.collect():
        own = [t for t in w.turns if not t.repeated]
        size = len(re.findall(r"[^\W_]+|[^\w\s]", "".join(w.text[t.start : t.end] + " " for t in w.turns))) + 4 * len(w.turns)
        assert size <= 400 or len(own) == 1
        assert (w.turns[0].role == "system") == (w.conv_id % 2 == 1 and w.conv_id != 99)
    assert any(t.repeated and t.role != "system" for w in windows.collect() for t in w.turns)


def test_a_long_system_turn_leaves_room_in_the_budget(spark):
    rows = [(1, 0, "system", "rule " * 330)] + [(1, t, ["user", "assistant"][t % 2], "word " * (5 + t % 9)) for t in range(1, 60)]
    windows = chat.format_windows(spark.createDataFrame(rows, "conv_id long, turn long, role string, text string"), budget=400, history=60).collect()
    assert all(sum(len(w.text[t.start : t.end].split()) + chat.TURN_OVERHEAD for t in w.turns) <= 400 for w in windows)
    assert sum(not t.repeated for w in windows for t in w.turns) == 60


# -- URLs --------------------------------------------------------------------
def test_url_verdicts(spark):
    rules = [urls.Rule("allow", "org", "/"), urls.Rule("block", "example.org", "/es/")]
    cases = {
        "https://WWW.Example.org/es/1?q#f": ("www.example.org", "/es/1", "example.org/es/", "block"),
        "http://example.org/en": ("example.org", "/en", "org/", "allow"),
        "http://notexample.org/es/": ("notexample.org", "/es/", "org/", "allow"),
        "http://org?x": ("org", "", None, "allow"),
        "http://bad7.net/a": ("bad7.net", "/a", None, "block"),
        "http://good7.net/a": ("good7.net", "/a", None, "allow"),
        "no url": ("", "", None, "allow"),
        None: ("", "", None, "allow"),
    }
    pages = spark.createDataFrame(list(enumerate(cases)), "page_id long, url string")
    hosts = spark.createDataFrame([(f"bad{i}.net",) for i in range(50)] + [(None,)], "host string")
    got = {r.page_id: tuple(r)[1:] for r in urls.judge_urls(pages, hosts, rules).collect()}
    assert [got[i] for i in range(len(cases))] == list(cases.values())


def test_many_hosts_are_judged_in_parts(spark):
    pages = spark.range(3000).select(F.col("id").alias("page_id"), F.concat(F.lit("http://h"), F.col("id") % 900, F.lit(".net/")).alias("url"))
    hosts = spark.range(0, 900, 7).select(F.concat(F.lit("h"), "id", F.lit(".net")).alias("host"))
    got = {r.page_id: r.verdict for r in urls.judge_urls(pages, hosts, [], max_keys=300).collect()}
    assert got == {i: "allow" if i % 900 % 7 else "block" for i in range(3000)}


def test_hosts_that_copy_articles(spark):
    def page(seed):
        return f"<nav>{seed}</nav><p class=x>{prose(seed, 60)} <b>bold</b></p><P>{prose(seed + 1, 20)}</P>"

    rows = [(f"http://own.example/{i}", page(10 * i)) for i in range(9)]
    rows += [(f"http://copy.example/{i}", page(10 * i if i < 2 else 1000 * i)) for i in range(4)]
    # Copies within a host, short pages and null pages are no copies of other hosts.
    rows += [(f"http://self.example/{i}", page(7)) for i in range(5)] + [(f"http://short{i}.example/", "<p>Hello</p>") for i in range(3)]
    rows += [("http://null.example/", None), (None, None)]
    pages = spark.createDataFrame(rows, "url string, html string")
    assert [r.host for r in urls.copying_hosts(pages).collect()] == ["copy.example"]
    assert urls.copying_hosts(pages.limit(0)).count() == 0


def test_cascade_is_exact(spark):
    universe = spark.range(20_000).select(F.concat(F.lit("host"), "id").alias("key"), (F.col("id") % 7 == 0).alias("listed"))
    levels = urls.build_cascade(universe)
    assert len(levels) > 1
    assert universe.filter(urls.is_listed(F.col("key"), levels) != F.col("listed")).count() == 0


# -- pages -------------------------------------------------------------------
def test_main_text_of_odd_pages():
    page = """<html><head><title>T</title><script>var a="</p>";</script></head><body><nav>menu</nav><div class="cookie-notice">ok</div>
      <article><h1>One &amp; two</h1><p>a<br>b&nbsp; c<p>d <b>e</b><form>f</form><ul><li>g<li>h</ul><section class="comments"><p>hi</p></section></article><footer>x"""
    assert html.main_text(page) == "One & two\n\na b c\n\nd e\n\ng\n\nh"
    assert html.main_text("") == "" and html.main_text("plain") == "plain"
    assert html.main_text("<div>" * 50_000 + "deep") == "deep"


def test_an_articles_own_title_and_a_form_around_it_stay():
    body = "<p>One.</p><form><h3>Reply</h3><p>Your name</p></form>"
    assert html.main_text(f"<header><h1>Site</h1></header><article><header><h1>Title</h1></header>{body}</article>") == "Title\n\nOne."
    assert html.main_text(f"<form id=page><header><h1>Site</h1></header><article>{body}</article></form>") == "One."
    assert html.main_text("<form><h1>Title</h1><p>One.</p></form>") == "Title\n\nOne."
    assert html.main_text("<p>One.</p><form class=newsletter><h1>News</h1><p>Mail</p></form>") == "One."


def test_an_articles_own_sections_stay_whatever_their_names():
    def article(name):
        return html.main_text(f"<article><p>One.</p><section class='{name}'><h2>Two</h2><p>Three.</p></section></article>")

    assert {article(n) for n in ("related-work", "notice-of-appeal", "share-prices wide", "menu_planning")} == {"One.\n\nTwo\n\nThree."}
    assert {article(n) for n in ("related", "related-posts", "wide comments", "comment-list", "ad-slot-3", "cookie-notice", "share_buttons")} == {"One."}
    assert html.main_text("<p>One.</p><div class=related-work>Two</div>") == "One."


def test_recurring_boxes_go_and_shared_paragraphs_stay(spark):
    box, quote = "<div><span>Read our other sites</span></div>", "<p>A sentence that all pages quote.</p>"
    rows = [(i, f"http://a.example/{i}", f"<main>{box}<p>{prose(i, 30)}</p>{quote}</main>") for i in range(30)]
    rows += [(99, None, None)]
    got = {r.page_id: r.text for r in html.extract_text(spark.createDataFrame(rows, "page_id long, url string, html string")).collect()}
    assert got == {i: f"{prose(i, 30)}\n\nA sentence that all pages quote." for i in range(30)} | {99: ""}


def test_boxes_of_a_copied_page_stay(spark):
    page = f"<article><p>{prose(1, 30)}</p><ul><li>one</li><li>two</li></ul></article>"
    rows = [(i, f"http://a.example/{i}", page if i < 15 else f"<article><p>{prose(i, 30)}</p></article>") for i in range(30)]
    got = {r.page_id: r.text for r in html.extract_text(spark.createDataFrame(rows, "page_id long, url string, html string")).collect()}
    assert {got[i] for i in range(15)} == {f"{prose(1, 30)}\n\none\n\ntwo"}


def test_a_section_box_goes_on_a_large_host(spark):
    box = "<div><span>More from this section</span></div>"
    rows = [(i, f"http://a.example/{i}", f"<main>{box if i < 12 else ''}<p>{prose(i, 30)}</p></main>") for i in range(120)]
    got = {r.page_id: r.text for r in html.extract_text(spark.createDataFrame(rows, "page_id long, url string, html string")).collect()}
    assert got == {i: prose(i, 30) for i in range(120)}


# -- language model ----------------------------------------------------------
def test_scores_equal_brute_force(spark):
    texts = [prose(i, 40) for i in range(30)] + [prose(1, 40), "", None, "never seen words"]
    split = [["<s>", *(t or "").split(), "</s>"] for t in texts]
    words = collections.Counter(w for s in split for w in s)
    pairs = collections.Counter(p for s in split for p in zip(s, s[1:]))
    total = sum(words.values()) - words["<s>"]
    got = {r.doc_id: r for r in lm.score_documents(documents(spark, texts)).collect()}
    for i, s in enumerate(split):
        want = 0
        for (a, b), n in collections.Counter(zip(s, s[1:])).items():
            others = pairs[a, b] - n
            want += n * math.log(others / words[a] if others else 0.4 * words[b] / total)
        assert got[i].log_score == pytest.approx(want, rel=1e-5) and got[i].n_words == len(s) - 1
    assert lm.score_documents(documents(spark, texts).limit(0)).count() == 0


def test_frequent_pairs_and_rare_words_in_many_shards(spark, monkeypatch):
    monkeypatch.setattr(lm, "PAIRS_PER_SHARD", 50_000)
    monkeypatch.setattr(lm, "COMMON_WORDS", 4)
    table = documents(spark, ["ba la " * 5000] * 40 + ["ka mo"] * 2 + ["zu"])
    # Of each word's 200,000 places, the other 39 documents have so many before the same next word.
    want = math.log(39 / 43) + 5000 * math.log(39 * 5000 / 200_000) + 4999 * math.log(39 * 4999 / 200_000) + math.log(39 / 200_000)
    got = {r.doc_id: r.log_score for r in lm.score_documents(table).collect()}
    assert {round(got[i], 3) for i in range(40)} == {round(want, 3)}
    assert got[40] == got[41] == pytest.approx(math.log(1 / 43) + 2 * math.log(1 / 2))
    total = 40 * 10_001 + 2 * 3 + 2
    assert got[42] == pytest.approx(math.log(0.4 * 1 / total) + math.log(0.4 * 43 / total))


# -- quality -----------------------------------------------------------------
def test_quality_on_held_out_documents(spark):
    def text(i):
        good = "\n".join(prose(10 * i + k, 12).capitalize() + "." for k in range(5))
        junk = "\n".join(f"{WORDS[(i + k) % 36]} | " * 9 for k in range(5))
        return good if i % 3 else good.split("\n")[0] + "\n" + junk

    table = documents(spark, [text(i) for i in range(240)] + ["", None, " \n "])
    labels = spark.createDataFrame([(i, int(i % 3 > 0)) for i in range(160)], "doc_id long, label int")
    scores = [r[0] for r in table.orderBy("doc_id").select(quality.score(F.col("text"), quality.train(table, labels))).collect()]
    assert all((scores[i] >= quality.ACCEPT) == (i % 3 > 0) for i in range(160, 240))
    # No empty text is labelled, so they score as any document does.
    assert scores[240:] == pytest.approx([2 / 3] * 3, abs=0.01)
    blank = labels.union(spark.createDataFrame([(240, 0), (241, 0), (242, 0)], "doc_id long, label int"))
    assert table.filter("doc_id = 240").select(quality.score(F.col("text"), quality.train(table, blank))).first()[0] < quality.ACCEPT
    unlabelled = quality.train(table, labels.limit(0))
    assert 0 <= table.limit(1).select(quality.score(F.col("text"), unlabelled)).first()[0] <= 1


def test_training_skips_only_the_texts_that_do_not_fit(spark, monkeypatch):
    monkeypatch.setattr(quality, "TRAINING_CHARS", 30_000)
    texts = [prose(i, 40) if i % 2 else "| " * 40 for i in range(60)]
    labels = spark.createDataFrame([(i, i % 2) for i in range(90)], "doc_id long, label int")
    with_long = quality.train(documents(spark, texts + ["long " * 10_000] * 30), labels)
    without = quality.train(documents(spark, texts), labels)
    assert all(np.array_equal(with_long[k], without[k]) for k in without)


def test_marginals_equal_brute_force():
    rng = np.random.default_rng(0)
    unary, pairwise = rng.normal(size=(7, 2)), rng.normal(size=(2, 2))
    got, pairs = quality.marginals(unary, pairwise, np.array([4, 7]))
    for start, end in ((0, 4), (4, 7)):
        total, mass = 0, np.zeros((end - start, 2))
        for code in range(2 ** (end - start)):
            path = [code >> k & 1 for k in range(end - start)]
            weight = math.exp(sum(unary[start + k, y] for k, y in enumerate(path)) + sum(pairwise[a, b] for a, b in zip(path, path[1:])))
            total += weight
            mass[range(end - start), path] += weight
        assert np.allclose(got[start:end], mass / total)
    assert pairs.sum() == pytest.approx(5)


# -- vectors of the same label -------------------------------------------------
def test_vector_links_equal_brute_force(spark):
    rng = np.random.default_rng(5)
    centres = rng.normal(size=(300, 16))
    vectors = [centres[i % 300] + 0.12 * rng.normal(size=16) for i in range(1500)]
    vectors[7] = vectors[3]  # copies
    rows = [(i, [float(x) for x in v], i % 2) for i, v in enumerate(vectors)]
    # Made-up rows that link with nothing, though some equal row 0.
    first = rows[0][1]
    odd = [(2000, first, None), (2001, None, 0), (2002, [0.0] * 16, 0), (2003, [float("nan"), *first[1:]], 0), (2004, first[:5], 0), (2005, [None, *first[1:]], 0)]
    table = spark.createDataFrame(rows + odd, "vec_id long, embedding array<double>, label int").withColumn("id", F.lit("x"))
    got = {r.vec_id: (r.n_links, r.component_id, r.kept) for r in multi_index.link_vectors(table).collect()}

    unit = np.stack([np.array(v) / np.linalg.norm(v) for _, v, _ in rows])
    near = (unit @ unit.T >= 0.93) & (np.arange(1500)[:, None] % 2 == np.arange(1500) % 2)
    np.fill_diagonal(near, False)
    assert near.sum() > 500
    assert sum(got[i][0] for i in range(1500)) >= 0.98 * near.sum()
    assert all(got[i][0] <= near[i].sum() for i in range(1500))
    root, before = np.arange(1500), None
    while before is None or (before != root).any():
        before, root = root, np.minimum(root, np.where(near, root, 1500).min(axis=1))
    assert np.mean([got[i][1] == root[i] for i in range(1500)]) >= 0.98
    assert got[7][1] == got[3][1] and got[3][0] >= 1
    assert all(got[i] == (0, i, True) for i, *_ in odd)


def test_vector_links_of_a_large_group_and_of_nothing(spark):
    rng = np.random.default_rng(6)
    group = rng.normal(size=8) + 0.01 * rng.normal(size=(5000, 8))
    table = spark.createDataFrame([(i, [float(x) for x in v], 1) for i, v in enumerate(group)], "vec_id long, embedding array<float>, label int")
    got = multi_index.link_vectors(table)
    assert got.filter("component_id = 0").count() == 5000
    assert 0.99 * 4999 * 5000 <= got.agg(F.sum("n_links")).first()[0] <= 4999 * 5000
    assert multi_index.link_vectors(table.limit(0)).count() == 0
    assert multi_index.link_vectors(table.limit(3).withColumn("label", F.lit(None).cast("int"))).filter("kept").count() == 3


# -- periodic runs ---------------------------------------------------------------
def runs_by_hand(words):
    """Every stretch with a lag between equal words, the least lag first."""
    found = {}
    for lag in range(1, len(words) // 4 + 1):
        start = 0
        while start + lag < len(words):
            end = start
            while end + lag < len(words) and words[end] == words[end + lag]:
                end += 1
            if end + lag - start >= max(6, 4 * lag):
                found.setdefault((start, end + lag), lag)
            start = end + 1
    return sorted((s, e - s, lag) for (s, e), lag in found.items())


def test_periodic_runs_equal_brute_force(spark):
    rng = random.Random(3)
    texts = [None, "", " \t\n", "a " * 5, "a " * 6, "a b " * 7, "a b c " * 4 + "a b", "x " + "a b a b " * 30 + "a a a a a a a b", "tick " * 50_000]
    for _ in range(300):
        parts = [[rng.choice("abcd") for _ in range(rng.randint(1, 9))] * rng.randint(1, 7) for _ in range(rng.randint(1, 6))]
        texts.append("  ".join(w for p in parts for w in p))
    rows = documents(spark, texts).select("doc_id", repeats.find_runs(F.col("text")).alias("found")).collect()
    assert len(rows) == len(texts)
    for row in rows:
        words = re.findall(r"[^\x20\x09-\x0D]+", texts[row.doc_id] or "")
        want = [(0, 50_000, 1)] if len(words) == 50_000 else runs_by_hand(words)
        assert [tuple(r) for r in row.found.runs] == want
        dropped = {i for start, length, period in want for i in range(start + period, start + length)}
        assert row.found.collapsed == " ".join(w for i, w in enumerate(words) if i not in dropped)
        assert row.found.n_words == len(words)


# -- spelling variants -------------------------------------------------------------
def one_apart(a, b):
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) == 1
    a, b = sorted((a, b), key=len)
    return len(b) - len(a) == 1 and any(b[:i] + b[i + 1 :] == a for i in range(len(b)))


def test_spelling_variants_equal_brute_force(spark):
    rng = random.Random(4)
    stems = ["".join(rng.choice("aeiounrst") for _ in range(rng.randint(7, 10))) for _ in range(60)] + ["straße" * 2, "ÀÉÎaaaa", "aaaaaaa", "aaaaaaaa"]
    written = []
    for stem in stems:
        written += [stem] * rng.choice([2, 30, 400])
        for _ in range(6):
            i = rng.randrange(len(stem))
            slip = rng.choice([stem[:i] + stem[i + 1 :], stem[:i] + "é" + stem[i + 1 :], stem[:i] + "o" + stem[i:]])
            written += [slip.title() if i % 2 else slip] * rng.choice([1, 2, 3, 25])
    rng.shuffle(written)
    texts = [None, "", "12 short"] + [", ".join(written[i : i + 50]) for i in range(0, len(written), 50)]
    got = {r.word: (r.form, r.root, r.n, r.n_near, r.form_n) for r in spelling.group_variants(documents(spark, texts)).collect()}

    small = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
    counts = collections.Counter(w for w in (w.translate(small) for w in written) if len(w) >= 7)
    counts = {w: n for w, n in counts.items() if n >= 2}
    near = {w: [x for x in counts if one_apart(w, x)] for w in counts}
    form = {}
    for word, others in near.items():
        best = min(others, key=lambda x: (-counts[x], x), default=None)
        form[word] = best if best and counts[best] >= 10 * counts[word] else None

    def root(word):
        return root(form[word]) if form[word] else word

    assert sum(f is not None for f in form.values()) > 30
    assert got == {w: (form[w], root(w), n, len(near[w]), counts.get(form[w])) for w, n in counts.items()}


def test_no_words_have_no_variants(spark):
    assert spelling.group_variants(documents(spark, [None, "", "a b c"])).count() == 0
