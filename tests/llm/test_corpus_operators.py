"""Corpus operators against plain-Python versions, on rows made up for the tests.

All names, numbers, credentials and insults below are invented.
"""

import hashlib
import itertools
import math
import random
import re
import time
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F
from scour.llm.components import connected_components
from scour.llm.fingerprints import PIECE, compare_with_edits, differing, digests, likeness, sketch
from scour.llm.main_text import main_text, minimum_cut
from scour.llm.mixing import mix_sources, take_copies
from scour.llm.near_copies import BITS, covering_masks, fingerprint, keep_one_of_each, near_copy_groups, near_links
from scour.llm.neighbours import nearest_neighbours
from scour.llm.packing import pack_documents
from scour.llm.pseudonyms import pseudonymise
from scour.llm.secret_scan import find_secrets, trigram_query, written
from scour.llm.toxicity import Tagger, fit_tagger, toxicity

DOCS = "doc_id long, text string, source string, lang string, size int, score string"
WORDS = "red green blue river stone cloud paper light window garden winter summer".split()


def _docs(spark, n=300, seed=1):
    """Texts of 0 to 60 words; some are null, empty or repeated, one is very long, one row occurs twice."""
    draw = random.Random(seed)
    rows = []
    for i in range(n):
        text = " ".join(draw.choice(WORDS) + str(draw.randint(0, 40)) for _ in range(draw.randint(0, 60)))
        if i % 40 == 7:
            text = None
        if i % 25 == 3 and i > 25:
            text = rows[3][1]
        rows.append((i, text, draw.choice(["a", "a", "b", "c", None]), "en", None, "clash"))
    rows.append((n, " ".join(["long"] + WORDS * 900), "b", None, 1, None))
    return spark.createDataFrame([*rows, rows[5]], DOCS)


@pytest.fixture(scope="module")
def docs(spark):
    return _docs(spark).persist()


def _size(text):
    return len(re.findall(r"[^\x20\x09-\x0D]+", text or ""))


def test_mix_meets_targets(docs):
    rows = mix_sources(docs).collect()
    assert len(rows) == docs.count()
    sizes = Counter()
    for r in docs.collect():
        sizes[r["source"]] += _size(r["text"])
    order = sorted(sizes, key=lambda s: (s is None, s or ""))
    weight = {s: (5, 2, 1)[i % 3] for i, s in enumerate(order)}
    target, open_, left = {}, set(order), float(sum(sizes.values()))
    while True:
        level = left / sum(weight[s] for s in open_)
        full = {s for s in open_ if weight[s] * level > 3 * sizes[s]}
        if not full:
            break
        target |= {s: 3.0 * sizes[s] for s in full}
        left, open_ = left - sum(3.0 * sizes[s] for s in full), open_ - full
    target |= {s: weight[s] * level for s in open_}
    taken = Counter()
    for r in rows:
        assert r["source_size"] == sizes[r["doc"]["source"]] and r["target"] == pytest.approx(target[r["doc"]["source"]])
        assert 0 <= r["copies"] <= 3
        taken[r["doc"]["source"]] += r["size"] * r["copies"]
    longest = max(r["size"] for r in rows)
    assert all(abs(taken[s] - target[s]) <= longest for s in sizes)
    assert take_copies(mix_sources(docs)).columns == docs.columns


def test_masks_cover_every_three_bits():
    masks = covering_masks(3)
    assert len(masks) == 15
    for bits in itertools.combinations(range(BITS), 3):
        changed = sum(1 << b for b in bits)
        assert any(not m & changed for m in masks)


def test_near_links_join_what_all_pairs_join(spark):
    draw = random.Random(3)
    fps = {draw.getrandbits(63) for _ in range(60)}
    for f in list(fps):
        for _ in range(draw.randint(0, 6)):
            fps.add(f := f ^ sum({1 << draw.randrange(63) for _ in range(draw.randint(1, 4))}))
    fps = sorted(fps)
    root = {f: f for f in fps}
    for _ in fps:
        for a, b in itertools.combinations(fps, 2):
            if (a ^ b).bit_count() <= 3 and root[a] != root[b]:
                root[a] = root[b] = min(root[a], root[b])
        if all(root[a] == root[b] for a, b in itertools.combinations(fps, 2) if (a ^ b).bit_count() <= 3):
            break
    df = spark.createDataFrame([(f,) for f in fps], "fp long")
    got = {r["node"]: r["root"] for r in connected_components(near_links(df)).collect()}
    assert {f: got.get(f, f) for f in fps} == root


def test_near_copies_keep_the_smallest_id(spark, docs):
    groups = near_copy_groups(docs).collect()
    assert len(groups) == docs.count()
    kept = keep_one_of_each(docs)
    assert kept.columns == docs.columns
    assert sorted(r["doc_id"] for r in kept.collect()) == sorted({r["component_id"] for r in groups})
    assert fingerprint(None) == fingerprint(" \n") == 0 and fingerprint("One two") == fingerprint("one\ttwo")


def test_components_of_a_long_chain(spark):
    links = spark.range(200).select(F.col("id").alias("a"), (F.col("id") + 1).alias("b"))
    assert {r["root"] for r in connected_components(links).collect()} == {0}


def test_packing_keeps_all_words_and_limits(docs):
    rows = pack_documents(docs, capacity=128, per_source=2, block_rows=100).collect()
    bins, words = {}, Counter()
    for r in rows:
        words[r["doc_id"]] += r["n_words"]
        if r["bin_id"] is not None:
            bins.setdefault(r["bin_id"], []).append(r)
    sizes, texts = Counter(), {}
    for d in docs.collect():
        sizes[d["doc_id"]] += _size(d["text"])
        texts[d["doc_id"]] = d["text"]
    assert words == sizes
    for held in bins.values():
        assert sum(r["n_words"] for r in held) <= 128
        assert sorted(r["place"] for r in held) == list(range(len(held)))
        assert max(Counter(r["source"] for r in held).values()) <= 2
        assert len({texts[r["doc_id"]] for r in held}) == len(held)
    assert sum(sizes.values()) / (128 * len(bins)) > 0.85


def test_pseudonyms_keep_format_and_links(spark):
    texts = ["+1 (456) 555-2186 and 4709559030084884", "(456) 555-2186; 4709-5590-3008-4884", "1987-02-28 28.02.1987 02/28/1987", "1234567890123456 999.1.1.1 02/30/1999", "me@example.org 10.20.30.40", "", None]
    df = spark.createDataFrame([(i, t) for i, t in enumerate(texts)], "i int, t string")
    new = {r["i"]: r["n"] for r in df.select("i", pseudonymise(F.col("t"), "key").alias("n")).collect()}
    phone, card = re.fullmatch(r"\+1 (\([2-9]\d\d\) [2-9]\d\d-\d{4}) and (\d{16})", new[0]["text"]).groups()
    assert new[1]["text"] == f"{phone}; {'-'.join(card[i : i + 4] for i in range(0, 16, 4))}"
    assert sum(int(c) if i % 2 else sum(divmod(int(c) * 2, 10)) for i, c in enumerate(card)) % 10 == 0
    year, month, day = new[2]["text"].split()[0].split("-")
    assert new[2]["text"] == f"{year}-{month}-{day} {day}.{month}.{year} {month}/{day}/{year}"
    assert new[3] == (texts[3], 0) and new[5] == ("", 0) and new[6] == (None, 0)
    assert new[4]["n_replaced"] == 2 and "me@" not in new[4]["text"] and "10.20.30.40" not in new[4]["text"]


def test_pseudonyms_of_numbers_beside_others(spark):
    # Made-up numbers and well-known test cards; {} stands for the value to replace.
    card, phone = "4111 1111 1111 1111", "+1 (555) 123-4567"
    beside = {
        card: ["{}", "{} 12/27", "{} 123", "1 {}", "12 34 {} 5678", "{} 12-", "1111 {}"],
        "4111111111111111": ["{}", "{} 123", "{} 12/27"], "5500005555555559": ["{}", "{} 12/27"], "4012888888881881": ["{}", "1 {}"],
        "378282246310005": ["{}", "{} 1234"], "3782 822463 10005": ["{}", "7 {} 1234"], "41111111 11111111": ["{}", "{} 1234567"],
        phone: ["{}", "{} 12", "{} 4567 89"], "+49 30 1234 5678": ["{}", "{} 4111-"], "+44 20 7946 0958": ["{}", "{}, 12"],
    }
    rows = [(value, around, around.format(value)) for value, texts in beside.items() for around in texts]
    rows += [("", "", f"{card} 2027-01-09"), ("", "", f"{card} 123-45-6789"), ("", "", f"{phone} {card}"), ("", "", f"+49 30 1234 567 {card}")]
    new = {}
    for r in spark.createDataFrame(rows, "value string, around string, t string").select("*", pseudonymise(F.col("t"), "key").alias("n")).collect():
        if r["value"]:
            alone = new.setdefault(r["value"], r["n"]["text"])
            assert alone != r["value"] and r["n"]["text"] == r["around"].format(alone), r
        else:
            assert r["n"]["n_replaced"] == 2 and not re.search("1111 1111|2027-01-09|6789|4567", r["n"]["text"]), r


def test_pseudonyms_in_long_runs_of_digits(spark):
    card = "4111 1111 1111 1111"
    texts = ["7" * 200_000, "3 " * 100_000, f"{'8 ' * 50_000}x {card}", "a@" + "b." * 50_000 + "c", f"{card} 12-", f"{card}-"]
    df = spark.createDataFrame(list(enumerate(texts)), "i int, t string")
    new = {r["i"]: r["n"] for r in df.select("i", pseudonymise(F.col("t"), "key").alias("n")).collect()}
    assert all(len(new[i]["text"]) == len(texts[i]) for i in (0, 1, 2, 4, 5))
    assert new[2]["text"].startswith("8 " * 50_000 + "x ") and card not in new[2]["text"] and new[3]["text"].endswith("@" + "b." * 50_000 + "c")
    written = {new[i]["text"][-19:] if i == 2 else new[i]["text"][:19] for i in (2, 4, 5)}
    assert len(written) == 1 and card not in written


def test_pseudonyms_of_different_numbers_differ(spark):
    numbers = spark.range(3000).select(F.format_string("(2%02d) 2%02d-0000", F.col("id") % 100, (F.col("id") / 100).cast("int")).alias("t"))
    new = numbers.select(pseudonymise(F.col("t"), "key")["text"].alias("t"))
    assert new.distinct().count() == 3000


def test_secrets_equal_a_plain_search(spark):
    draw = random.Random(5)
    parts = ["password", "Token", " = ", ": ", "secret", "api_key", "AKIA", "ABCD1234", "é", "0123abcdef", "=", "'", "x", " ", "passwd:"]
    texts = [None, "", *["".join(draw.choice(parts) for _ in range(draw.randint(0, 25))) for _ in range(800)]]
    rules = [(r"((?i:password|passwd|secret|token|api_?key))[\"']?\x20*[:=]\x20*[\"']?([A-Za-z0-9+/_.=-]+)", 2, 12, "assign"), (r"AKIA[A-Z0-9]+", 0, 18, "access"), (r"[0-9a-f]+", 0, 16, "hex")]
    df = spark.createDataFrame(list(enumerate(texts)), "doc_id int, text string")
    for r in find_secrets(df).select("id", written(F.col("spans")).alias("found")).collect():
        spans = [(m.start(), i, m.end(), kind) for i, (p, g, n, kind) in enumerate(rules) for m in re.finditer(p, texts[r["id"]] or "") if len(m[g]) >= n]
        assert r["found"] == ",".join(f"{k}:{a}:{b}" for a, _, b, k in sorted(spans))
    assert trigram_query("abcd|x[ab]yz") == [["abc", "bcd"], ["ayz", "xay"], ["byz", "xby"]] and trigram_query("[a-z]+") == []


def test_main_text_of_a_page():
    page = """<html><head><title>x</title></head><body class="has-sidebar"><header><a href=/>Site</a></header><nav><a>Home</a> <a>News</a></nav>
    <div class="cookie-notice">We use cookies. Please accept them all now.</div><div class="post-content"><h1>Title &amp; more</h1><p>First   paragraph
    with <a href=x>a link</a>, long enough to be content.<p>Short one.<div class="ad">Buy now, great offers for everyone in town.</div><script>"<p>no</p>"</script></div>
    <section id=comments><p>I think that this is a great article, thanks for it!</p></section><footer>&copy; me"""
    assert main_text(page) == "Title & more\nFirst paragraph with a link, long enough to be content.\nShort one."
    assert main_text(None) == main_text("") == main_text("<p></p>") == ""


@pytest.mark.parametrize(
    "around",
    [
        "<form id=aspnetForm><article>{}</article></form>",
        '<div class="content sidebar-right">{}</div>',
        '<div class="article share-enabled">{}</div>',
        '<div class="banner-top layout"><article>{}</article></div>',
        '<article class="ad free">{}</article>',
        '<article class="post comments-open">{}</article>',
    ],
)
def test_main_text_survives_misleading_names(around):
    paragraphs = [f"Paragraph {i} tells at some length what happened by the river in the {w} that year." for i, w in enumerate(WORDS[:5])]
    menu = "<nav><a href=/>Home</a> <a href=/n>News</a></nav><div class=sidebar><div class=content><p>Read our other stories about the weather.</div></div>"
    comments = "<section class=comments><p>I was there too, and it was not like that at all.<p>Thanks for writing this.</section>"
    page = menu + around.format("".join(f"<p>{p}</p>" for p in paragraphs)) + comments + "<footer>All rights reserved.</footer>"
    assert main_text(page) == "\n".join(paragraphs)


def test_comments_may_be_longer_than_the_article():
    comments = "".join(f"<article class=comment><p>Reader {i} found this hard to believe and says so at length.</article>" for i in range(40))
    assert main_text(f"<main><p>The bridge opened on Monday after two years of work.</p></main><div id=comments>{comments}</div>") == "The bridge opened on Monday after two years of work."


def test_long_pages_are_cut_in_time():
    draw = random.Random(3)
    rows = [f"<p>Sentence {i} of the long report is here.</p>" if draw.random() < 0.7 else f"<li><a href=/{i}>Link {i}</a></li>" for i in range(20_000)]
    began = time.process_time()
    text = main_text(f"<div>{''.join(rows)}</div>")
    assert time.process_time() - began < 5 and text.count("Sentence") > 12_000


def test_minimum_cut_is_cheapest():
    draw = random.Random(7)
    for _ in range(60):
        n = draw.randint(1, 8)
        gains = [draw.uniform(-3, 3) for _ in range(n)]
        edges = [(a, b, draw.uniform(0, 2)) for a, b in itertools.combinations(range(n), 2) if draw.random() < 0.5]

        def cost(labels):
            return sum(abs(g) for g, x in zip(gains, labels) if (g > 0) != x) + sum(c for a, b, c in edges if labels[a] != labels[b])

        assert cost(minimum_cut(gains, edges)) == pytest.approx(min(map(cost, itertools.product([False, True], repeat=n))))


def test_toxic_texts_are_found(spark):
    draw = random.Random(9)
    rows = []
    for i in range(400):
        words = [draw.choice(WORDS) for _ in range(draw.randint(5, 80))]
        if i % 4 == 0:
            words[draw.randrange(len(words))] = draw.choice(["blorgface", "blorging", "Snarfel!", "snarfels"])
        rows.append((i, " ".join(words), int(i % 4 == 0)))
    df = spark.createDataFrame([*rows, (400, None, 0), (401, "", None)], "doc_id long, text string, toxic int")
    tagger = fit_tagger(df, df.where("doc_id % 5 <> 0").select("doc_id", "toxic"))
    for r in df.select("text", "toxic", toxicity(tagger, F.col("text")).alias("found")).collect():
        assert (r["found"]["score"] >= 0.5) == (r["toxic"] == 1)
        assert all(re.match("blorg|snarfel", r["text"][a:b].lower()) for a, b in r["found"]["spans"])
    assert fit_tagger(df, df.where("toxic = 0")) .levels == {}


def test_samples_of_labels_keep_the_shares_of_all(spark):
    # A tenth is toxic; all toxic texts and a tenth of the clean ones hold the made-up word.
    rows = [(i, "river grumblo" if i % 10 == 0 or i % 100 < 10 else "river stone", int(i % 10 == 0)) for i in range(2000)]
    df = spark.createDataFrame(rows, "doc_id long, text string, toxic int")
    every, some = (fit_tagger(df, df.select("doc_id", "toxic"), **most) for most in ({}, {"max_toxic": 200, "max_clean": 200}))
    assert abs(every.levels["grumblo"] - some.levels.get("grumblo", -1)) <= 1


def test_forward_backward_equals_all_labellings():
    tagger = Tagger({}, np.linspace(-2, 2, 16), 0.7)
    levels = (3, 9, 15, 6)
    weights = {y: math.exp(sum(tagger.weights[k] * t for k, t in zip(levels, y)) + 0.7 * sum(a * b for a, b in zip(y, y[1:]))) for y in itertools.product((0, 1), repeat=4)}
    total = sum(weights.values())
    log_z, marginals, pairs = tagger.run(levels)
    assert log_z == pytest.approx(math.log(total))
    assert marginals == pytest.approx([sum(w for y, w in weights.items() if y[i]) / total for i in range(4)])
    assert pairs == pytest.approx(sum(w * sum(a * b for a, b in zip(y, y[1:])) for y, w in weights.items()) / total)


def test_nearest_vectors(spark):
    draw = np.random.default_rng(1)
    x = draw.standard_normal((3000, 16)) * draw.uniform(0.5, 2, (3000, 1))
    x[100:400] = x[100]
    odd = [(3001, None), (3002, [0.0] * 16), (3003, [float("nan")] * 16), (3004, [None] * 16), (3005, [1.0]), (3006, [])]
    rows = [(i, [float(v) for v in x[i]]) for i in range(3000)]
    df = spark.createDataFrame([*rows, rows[20], *odd], "vec_id long, embedding array<double>")
    got = {}
    for r in nearest_neighbours(df, df.where("vec_id % 20 = 0"), k=10, block_rows=1000).orderBy("query_id", "rank").collect():
        got.setdefault(r["query_id"], []).append(r["vec_id"])
    assert sorted(got) == list(range(0, 3000, 20))
    hits = 0
    for i, found in got.items():
        scores = (x * x[i]).sum(axis=1)
        scores[i] = -np.inf
        hits += len(set(np.lexsort((np.arange(3000), -scores))[:10]) & set(found))
    assert hits / (10 * len(got)) >= 0.9


def test_fingerprints_tell_differences(docs):
    rows = {(r["doc_id"], r["text"] or "") for r in docs.collect()}
    order = sorted(rows, reverse=True)
    got = {r["doc_id"]: r for r in compare_with_edits(docs).collect()}
    assert len(got) == len(order)

    def alike(a, b):
        a, b = (set(re.findall(PIECE, text, re.ASCII)) for text in (a, b))
        return len(a & b) / len(a | b) if a | b else 1.0

    prints = {}
    for (i, text), (_, following) in zip(order, order[1:] + order[:1]):
        third = len(text) // 3
        edited = text[: len(text) - third] + following[:third]
        assert hashlib.sha256(got[i]["edited"].encode()).digest() == hashlib.sha256(edited.encode()).digest()
        assert got[i]["near_edited"] == pytest.approx(alike(text, edited)) and got[i]["near_next"] == pytest.approx(alike(text, following))
        assert prints.setdefault(text, got[i]["fingerprint"]) == got[i]["fingerprint"]


def _likeness(spark, pairs):
    keys = spark.createDataFrame(pairs, "a string, b string").select(digests(F.col("a")).alias("a"), digests(F.col("b")).alias("b"))
    return [r[0] for r in keys.select(likeness(F.col("a"), F.col("b"), sketch(F.col("a")), sketch(F.col("b")))).collect()]


def test_likeness_counts_the_whole_text_alike(spark):
    draw = random.Random(3)
    opening, one, other = (" ".join(draw.choice(WORDS) + str(draw.randint(0, 999)) for _ in range(n)) for n in (12, 100, 100))
    unbroken = "".join(draw.choice("abcdefghijklmnopqrstuvwxyz") for _ in range(900))
    shared, front, front_unbroken, short = _likeness(spark, [(opening + one, opening + other), (one, "x" + one), (unbroken, "x" + unbroken), (one[:60], "x" + one[:60])])
    assert shared < 0.2 and front > 0.9 and front_unbroken > 0.9 and short > 0


def test_stuck_sketches_are_compared_again(spark):
    # Digests with equal upper bits share their cells in sketches of any size.
    same_cells = [(1 << 40) + i for i in (1, 2, 4, 8)]
    many = spark.range(1).select(*[F.transform(F.sequence(F.lit(n), F.lit(n + 9999)), lambda i: F.xxhash64(i)).alias(c) for c, n in (("a", 0), ("b", 5000))])
    few = spark.createDataFrame([(same_cells[:2], same_cells[2:])], "a array<long>, b array<long>")
    for keys, n in ((many, 10_000), (few, 4)):
        assert keys.select(F.size(differing(F.col("a"), F.col("b"), sketch(F.col("a")), sketch(F.col("b"))))).first()[0] == n
