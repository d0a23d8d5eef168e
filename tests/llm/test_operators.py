"""Text operators on small built rows: brute-force versions, round trips, held-out accuracy and odd rows."""

from __future__ import annotations

import random
import re
import zlib
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest

from chalkline.llm import blocks, class_lm, decontaminate, html_text, licences, near_dedup, packing, pii, quality_net, quality_rules, samples, toxicity
from chalkline.llm.blocks import slices

WORD = re.compile(r"[^\x20\x09-\x0D]+")
DOCS = "doc_id long, text string, source string, n_words string, items int"


def prose(rng, n, words=400):
    return " ".join(f"w{int(words * rng.random() ** 2)}{rng.choice(['', '', ',', '.'])}" for _ in range(n))


def build(spark, texts):
    """Rows with extra columns, two of them named like columns of the operators."""
    return spark.createDataFrame([(i, t, "s", "x", 1) for i, t in enumerate(texts)], DOCS)


@pytest.fixture(scope="module")
def texts():
    """Texts made up for the tests: prose, edited copies, repeated rows and odd ones."""
    rng = random.Random(4)
    base = [prose(rng, rng.randint(5, 150)) for _ in range(40)]
    edited = []
    for t in base[:12]:
        for k in range(4):
            w = t.split()
            for _ in range(k * max(1, len(w) // 40)):
                w[rng.randrange(len(w))] = "changed"
            edited.append(" ".join(w))
    return base + edited + [None, "", " \n\t", "one", "ONE", "é ü", "a b", "a b", "the " * 3000, "x" * 5000]


def test_near_duplicates_equal_brute_force(spark, texts):
    sets = []
    for t in texts:
        w = WORD.findall((t or "").lower())
        sets.append(set(zip(w, w[1:])) if len(w) > 1 else {tuple(w)} if w else set())
    group = list(range(len(texts)))
    for a in range(len(texts)):
        for b in range(a):
            if sets[a] and 100 * len(sets[a] & sets[b]) >= 80 * len(sets[a] | sets[b]):
                low, high = sorted((group[a], group[b]))
                group = [low if g == high else g for g in group]
    rows = {r.doc_id: r for r in near_dedup.near_duplicates(build(spark, texts), width=2).collect()}
    assert [rows[i].component_id for i in range(len(texts))] == group
    assert [rows[i].n_shingles for i in range(len(texts))] == [len(s) for s in sets]
    kept = near_dedup.keep_first(build(spark, texts).unionByName(build(spark, texts)), width=2).collect()
    assert sorted(r.doc_id for r in kept) == sorted(set(group))


def test_passages_equal_brute_force(spark, texts):
    items = [texts[3], "one", None, "", " ".join(texts[5].split()[2:9]), texts[3]]
    word = re.compile(r"[a-z0-9\x80-\U0010ffff]+")
    patterns = {}
    for k, t in enumerate(items):
        w = word.findall((t or "").lower())
        for i in range(max(1, len(w) - 12) if w else 0):
            patterns.setdefault(tuple(w[i:i + 13]), set()).add(k)
    bench = spark.createDataFrame(list(enumerate(items)), "item_id long, text string")
    for block in (decontaminate.BLOCK_SUFFIXES, 10):  # also in several blocks
        found = {r.doc_id: r for r in decontaminate.find_passages(build(spark, texts), bench, block=block).collect()}
        for i, t in enumerate(texts):
            w, hit, named = word.findall((t or "").lower()), set(), set()
            for p, ids in patterns.items():
                for at in range(len(w) - len(p) + 1):
                    if tuple(w[at:at + len(p)]) == p:
                        hit.update(range(at, at + len(p)))
                        named |= ids
            assert (found[i].n_words, set(found[i]["items"])) == (len(w), named)
            assert {x for s in found[i].stretches for x in range(s.start, s.end)} == hit
    kept = decontaminate.drop_contaminated(build(spark, texts), bench)
    assert kept.columns == build(spark, texts).columns and 3 not in {r.doc_id for r in kept.collect()}


def test_packing_places_every_token_once(spark, texts):
    rows = packing.pack_documents(build(spark, texts), size=64).collect()
    places = {}
    for r in rows:
        places.setdefault(r.sequence_id, []).append((r.offset, r.length))
    for own in places.values():
        at = 0
        for offset, length in sorted(own):
            assert offset == at
            at += length
        assert at <= 64
    assert {r.doc_id for r in rows} == set(range(len(texts)))
    assert len(places) <= packing.fewest_sequences(np.array([r.length for r in rows]), 64) * 1.02 + 1


def test_cached_encoding_equals_the_tokenizer():
    import os

    folder = os.environ.get("TOKENIZER_DIR")
    if not folder:
        pytest.skip("TOKENIZER_DIR is not set")
    from tokenizers import Tokenizer

    whole = Tokenizer.from_file(os.path.join(folder, "byte_bpe_50k.json"))
    whole.encode_special_tokens = True
    with open(os.path.join(folder, "byte_bpe_50k.tiktoken"), "rb") as f:
        encoder = packing.Encoder(f.read())
    odd = ["", " ", "a  b", "a \n b\n\n c ", "don't  we'll x  y", "été  <|endoftext|> 12 34", "\t\tx\r\n", " 日本 語　x", "a " * 300]
    for _ in range(2):  # the second time from memory
        for part in slices(pa.array(odd)):
            ids, borders = encoder.encode(part)
            for i, t in enumerate(odd):
                assert ids[borders[i]: borders[i + 1]].tolist() == whole.encode(t, add_special_tokens=False).ids, t


def test_lower_bound_and_best_fit():
    rng = np.random.default_rng(1)
    for _ in range(50):
        lengths = rng.integers(1, 101, int(rng.integers(1, 60)))
        bins, offsets, room = packing.best_fit(lengths, 100)
        assert (np.bincount(bins, lengths) == 100 - room).all() and len(room) >= packing.fewest_sequences(lengths, 100)
    assert packing.fewest_sequences(np.array([60, 60, 60]), 100) == 3


def test_personal_data():
    text = "mail a.b+c@mail7.example.com, call +1 (499) 555-6503 or 10.0.0.255 not 10.0.0.256; card 4111 1111 1111 1111"  # made up for the test
    assert [(pii.KINDS[k], text[a:b]) for a, k, b in pii.pattern_spans(text)] == [
        ("email", "a.b+c@mail7.example.com"), ("phone", "+1 (499) 555-6503"), ("ip", "10.0.0.255"), ("card", "4111 1111 1111 1111")]
    around = [prose(random.Random(k), 60) for k in range(30)]
    tagger = pii.Tagger().fit(*pii.labelled_windows(around))
    windows, labels = pii.labelled_windows(around, 600, seed=77)  # spans not trained on
    assert (tagger.decode(windows) == labels)[windows > 0].mean() > 0.93


def test_tagger_gradients_are_right():
    tagger = pii.Tagger()
    tagger.p = {k: v.astype(np.float64) for k, v in tagger.p.items()}
    windows, labels = pii.labelled_windows([], 3)

    def loss():
        scores = tagger._scores(windows)[0]
        ahead = scores[0]
        for t in range(1, len(scores)):
            ahead = np.log(np.exp(ahead[:, :, None] + tagger.p["moves"]).sum(1)) + scores[t]
        y = labels.T
        own = np.take_along_axis(scores, y[:, :, None].astype(int), 2).sum((0, 2)) + tagger.p["moves"][y[:-1], y[1:]].sum(0)
        return (np.log(np.exp(ahead).sum(1)) - own).sum() / labels.size

    exact = tagger.gradients(windows, labels)
    for name, value in tagger.p.items():
        at = np.unravel_index(np.abs(exact[name]).argmax(), value.shape)
        value[at] += 1e-5
        up = loss()
        value[at] -= 2e-5
        down = loss()
        value[at] += 1e-5
        assert abs((up - down) / 2e-5 - exact[name][at]) < 1e-4 + 0.02 * abs(exact[name][at]), name


def _accuracy(rows, labels):
    held = [r for r in rows if r.held_out]
    return np.mean([r.predicted == labels[r.doc_id] for r in held])


def test_quality_and_toxicity_on_held_out_documents(spark):
    rng = random.Random(8)
    good = [prose(rng, rng.randint(20, 200)) for _ in range(160)]
    junk = [" ".join(w + "###" for w in prose(rng, rng.randint(20, 200)).split()) for _ in range(80)]
    insults = [f"vile{rng.choice('abcdefgh')}{rng.choice('xyz')}" for _ in range(30)]  # made-up toxic words with one stem
    toxic = [" ".join(w if rng.random() > 0.05 else rng.choice(insults) for w in prose(rng, 150).split()) for _ in range(80)]
    docs = build(spark, good + junk + toxic)
    quality = [1] * 160 + [0] * 80 + [1] * 80
    poison = [0] * 240 + [1] * 80
    labels = spark.createDataFrame([(i, q, t) for i, (q, t) in enumerate(zip(quality, poison, strict=True))], "doc_id long, quality int, toxic int")
    assert _accuracy(quality_net.score_quality(docs, labels).collect(), quality) > 0.95
    assert _accuracy(toxicity.score_toxicity(docs, labels).collect(), poison) > 0.95


def test_class_model(spark, texts):
    import math
    tokens = {i: WORD.findall((t or "").lower()) for i, t in enumerate(texts)}
    held = {i for i in tokens if zlib.crc32(str(i).encode()) % 7 == 2}
    counts = Counter(w for i, ws in tokens.items() if i not in held for w in [*ws, None])
    n, v = sum(counts.values()), len(counts)
    for words in (class_lm.BROADCAST_WORDS, 20):  # also with most counts joined by a shuffle
        rows = {r.doc_id: r for r in class_lm.score_documents(build(spark, texts), broadcast_words=words, seeds=10, classes=3).collect()}
        for i, ws in tokens.items():
            base = sum(math.log10((counts[w] + 1) / (n + v + 1)) for w in [*ws, None])
            r = rows[i]
            assert (r.held_out, r.n_tokens, r.n_known, r.train_tokens) == (i in held, len(ws) + 1, sum(counts[w] > 0 for w in [*ws, None]), n)
            assert abs(r.base_score - base) < 1e-6 * (1 + abs(base)) and r.score < 0


def test_exchange_finds_alternating_classes():
    pairs = np.zeros((9, 9))
    pairs[1:5, 5:9] = pairs[5:9, 1:5] = 50  # two kinds of words that follow each other
    own = class_lm.exchange(pairs, 2, 9)
    assert len(set(own[1:5])) == 1 and len(set(own[5:9])) == 1 and own[1] != own[5]


def test_words_beyond_the_seeds_join_their_class(spark):
    """Two kinds of words take turns in texts made up for the test; only four of the forty are exchanged one by one."""
    rng = random.Random(1)
    def word(kind):
        return f"{kind}{int(20 * rng.random() ** 1.5)}"
    texts = [" ".join(word("ab"[k % 2]) for k in range(60)) for _ in range(80)] + ["rare", None, ""]
    counts = Counter(w for t in texts for w in (t or "").split())
    docs = build(spark, texts)
    names = sorted(counts)
    hashes = np.array([blocks.hash_words(next(slices(pa.array([w])))).hashes[0] for w in names])
    order = np.argsort(hashes)
    symbol, moves = class_lm.cluster(docs.select("text"), hashes[order], np.array([counts[w] for w in names])[order], seeds=4, classes=2)
    classes = {names[k]: c for k, c in zip(order, symbol, strict=True)}
    assert classes["rare"] == 3 and {classes[w] for w in names if w[0] == "a"} != {classes[w] for w in names if w[0] == "b"}
    assert len(set(classes.values())) == 3 and moves.sum() == sum(counts.values()) + len(texts)
    scored = class_lm.score_documents(docs, seeds=4, classes=2).filter("held_out and n_tokens > 2").groupBy().sum("score", "base_score").first()
    assert scored[0] > scored[1] + 0.25 * 59 * 5  # knowing the kind of the next word is worth about 0.3 a word


def test_page_text():
    page = """<html><head><title>T</title></head><body><nav><a href="/">Home</a></nav><div class="ad">Buy this, now.</div>
    <article><h1>A  title</h1><p>First &amp; best,<b> bold</b> text.<p>Second,\n of two. <div class="comments"><p>Nice, very nice, indeed!</p></div>
    <script>var t = "</p>";</script></article><footer>&copy; somebody</footer>"""
    assert html_text.main_text(page) == "A title\nFirst & best, bold text.\nSecond, of two."
    assert [html_text.main_text(p) for p in (None, "", "<p", "<!--")] == ["", "", "", ""]
    assert html_text.main_text("just text, no tags.") == "just text, no tags."


def test_names_do_not_hide_the_article():
    long = "A sentence of the text, which is made up, goes on for a while. " * 5
    one = long.strip()
    menu = "<nav><a href='/'>Home</a></nav><div class='ad'>Buy this, now.</div>"
    assert html_text.main_text(f"<body>{menu}<div class='has-sidebar'><article><p>{long}</article></div>") == one
    page = f"<body>{menu}<article><p>{long}<h2 id='social-policy'>Policy</h2><p>{long}<section id='related-work'><h2>Work</h2><p>{long}</section></article>"
    assert html_text.main_text(page) == "\n".join([one, "Policy", one, "Work", one])
    assert html_text.main_text(f"<body>{menu}<article><h1>One</h1><p>{long}</article><article><h1>Two</h1><p>{long}</article>") == f"One\n{one}\nTwo\n{one}"


def test_comments_adverts_and_notices_of_any_length_are_left_out():
    """Pages made up for the test."""
    long = "A sentence of the text, which is made up, goes on for a while. " * 5
    other = "Readers say a lot, and they say it well; so do adverts, and notices about cookies do too. " * 12
    text = f"<h1>Title</h1><p>{long}</p><p>Short.</p>"
    want = f"Title\n{long.strip()}\nShort."
    for start, end in (("<section id='comments'><h2>Comments</h2>", "</section>"), ("<div class='cookie-notice'>", "</div>"), ("<div class='notice'>", "</div>"),
                       ("<div class=advert>", "</div>"), ("<ol class='comment-list'><li>", "</li></ol>"), ("<article class='comment-body'>", "</article>"), ("<div class='ad'>", "</div>")):
        for n in (1, 4):
            more = f"{start}<p>{other[: 120 if n == 1 else None]}</p>{end}" * n
            assert html_text.main_text(f"<body><article>{text}{more}</article>") == want, start
            assert html_text.main_text(f"<body><article>{text}</article>{more}") == want, start
            assert html_text.main_text(f"<body><div class='post'>{text}</div>{more}") == want, start
    assert html_text.main_text(f"<body class='ad-free'><div class='has-comments'>{text}</div></body>") == want
    assert html_text.main_text(f"<div class='notice'>{text}</div>") == want
    assert html_text.main_text(f"<article><p>{long}<a href=\"foo>more</a></p></article>") == f"{long.strip()} more"


def test_long_labelled_texts_are_learned_from(spark):
    text = "".join(chr(97 + k % 26) * 100 for k in range(1000))
    docs, labels = build(spark, [text, "short", None, ""]), spark.createDataFrame([(i, i % 2) for i in range(4)], "doc_id long, quality int")
    rows = {r.doc_id: r for r in samples.labelled_sample(docs, labels, "quality", 97, 10, 5000).collect()}
    assert rows[1].text == "short" and rows[3].text == "" and 2 not in rows
    pieces = rows[0].text.split(" ")
    assert len(pieces) == 10 and all(len(p) == 500 and p in text for p in pieces) and text.startswith(pieces[0]) and text.endswith(pieces[-1])


def test_licences(spark):
    docs = build(spark, ["some words\nLICENSED under the apache license version 2.0\nmore", "Released under the MIT License.", "no licence here, none at all", None, ""])
    assert [r.licences for r in licences.find_licences(docs).orderBy("doc_id").collect()] == [["Apache-2.0"], ["MIT"], [], [], []]


def test_licence_texts_headers_and_notices_inside_lines(spark):
    full = dict(licences.TEMPLATES[len(licences.NOTICES):])
    header = licences.GNU_HEADER.format("program", "General Public License", "2").replace(" the terms", "\n# the terms")
    made_up = ["Copyright 2020 Foo. Released under the MIT License. See LICENSE for details", f"some code\n# {header}\nmore code",
               "MIT License\n\nCopyright (c) 2020 Foo\n\n" + full["MIT"], "words before " * 50 + " ".join(full["BSD-2-Clause"].split()) + " words after" * 50,
               *(full[k] for k in sorted(full))]
    rows = licences.find_licences(build(spark, made_up)).orderBy("doc_id").collect()
    assert [r.licences for r in rows] == [["MIT"], ["GPL-2.0"], ["MIT"], ["BSD-2-Clause"], *([k] for k in sorted(full))]
    assert [r.notices[0].line for r in rows[:4]] == [1, 2, 5, 1]


def test_rules_verdict_does_not_depend_on_their_order(texts):
    for part in slices(pa.array(texts, pa.string())):
        want = quality_rules.cascade(part, quality_rules.RULES)
        assert (quality_rules.cascade(part, quality_rules.RULES[::-1]) == want).all() and want.any() and not want.all()


@pytest.mark.parametrize("empty", [True, False])
def test_odd_and_empty_tables(spark, empty):
    """Null ids, null texts and repeated rows return a row each; empty tables return none."""
    rows = [] if empty else [(None, "a text of some words", "s", "x", 1), (5, None, None, None, None), (5, "", "s", "x", 1), (5, "again and again", "s", "x", 1), (5, "again and again", "s", "x", 1)]
    docs = spark.createDataFrame(rows, DOCS)
    labels = spark.createDataFrame([] if empty else [(5, 1, 0), (None, 0, 1), (7, None, None)], "doc_id long, quality int, toxic int")
    bench = spark.createDataFrame([] if empty else [(None, "again and again"), (1, None)], "item_id long, text string")
    pages = spark.createDataFrame([] if empty else [(None, None, None, 1)] * 5, "page_id long, url string, html string, text int")
    for frame in (near_dedup.near_duplicates(docs), decontaminate.contamination(docs, bench), pii.find_personal_data(docs), class_lm.score_documents(docs),
                  quality_net.score_quality(docs, labels), toxicity.score_toxicity(docs, labels), quality_rules.filter_quality(docs), licences.find_licences(docs),
                  html_text.extract_text(pages), packing.pack_documents(docs), pii.mask_personal_data(docs), quality_net.keep_good(docs, labels)):
        assert frame.count() == (0 if empty else 5) or "predicted" not in frame.columns and frame.columns == docs.columns
