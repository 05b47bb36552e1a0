"""Operators that look across documents, and those that learn from them."""

import os
import random
import time
from zlib import crc32

import numpy as np
import pytest

import corpus_pipeline
from tillroll.llm import html_blocks, packing, quality, simhash, url_rules
from tillroll.sources.tables import read_table

DOCUMENTS = "doc_id long, text string, extra string"


def test_token_ids_match_the_tokenizer():
    from tokenizers import Tokenizer

    folder = os.environ["TOKENIZER_DIR"]
    reference = Tokenizer.from_file(os.path.join(folder, "byte_bpe_50k.json"))
    ids = packing.TokenIds(os.path.join(folder, "byte_bpe_50k.tiktoken"))
    rng = random.Random(1)
    pieces = ["don't", " ", "  ", "\n", "\t", "é", "日本", "word", "<|endoftext|>", "12", "3.5", "²", "!", "'s", "\x1c", "\x85", "\r\n", "🙂"]
    for _ in range(3000):
        text = "".join(rng.choice(pieces) for _ in range(rng.randint(0, 10)))
        found = np.frombuffer(ids.of(text), "<u4").tolist()
        assert found == reference.encode(text, add_special_tokens=False).ids, text


def test_token_ids_of_long_white_space():
    from tokenizers import Tokenizer

    folder = os.environ["TOKENIZER_DIR"]
    reference = Tokenizer.from_file(os.path.join(folder, "byte_bpe_50k.json"))
    ids = packing.TokenIds(os.path.join(folder, "byte_bpe_50k.tiktoken"))
    for space in (" " * 1_000_000, "\n" * 1_000_000, "\r\n \t" * 5_000, "\n" * 10_001 + "\u3000"):
        for text in (f"one{space}two two", space, f"{space}<|endoftext|>{space}!", f"a b{space}"):
            found = np.frombuffer(ids.of(text), "<u4").tolist()
            assert found == reference.encode(text, add_special_tokens=False).ids


def test_packing_is_gapless_and_tight(spark, monkeypatch):
    monkeypatch.setattr(packing, "ITEMS_PER_TASK", 20)
    rng = random.Random(2)
    texts = ["word " * rng.choice([3, 10, 20, 45, 70, 300]) for _ in range(400)] + [None, "", "word " * 127]
    frame = spark.createDataFrame([(i, text, "x") for i, text in enumerate(texts)], DOCUMENTS).repartition(6)
    rows = packing.pack_documents(frame.unionByName(frame.limit(0)), capacity=128).collect()
    ids = packing.TokenIds(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken"))
    pieces = {}
    for row in rows:
        pieces.setdefault(row.doc_id, []).append(row)
    assert len(pieces) == len(texts)
    for doc_id, found in pieces.items():
        whole, start = ids.of(texts[doc_id] or "") + b"\0\0\0\0", 0
        for number, piece in enumerate(sorted(found, key=lambda p: p.piece)):
            assert (piece.piece, piece.start) == (number, start)
            assert piece.length == 128 or number == 0
            assert piece.ids_crc32 == crc32(whole[4 * start : 4 * (start + piece.length)])
            start += piece.length
        assert 4 * start == len(whole)
    sequences = {}
    for row in rows:
        sequences.setdefault(row.sequence_id, []).append((row.offset, row.length))
    for places in sequences.values():
        end = 0
        for offset, length in sorted(places):
            assert offset == end
            end += length
        assert end <= 128
    assert len(sequences) <= 1.06 * sum(row.length for row in rows) / 128
    assert packing.pack_documents(frame.limit(0)).count() == 0


def test_close_fingerprints_match_all_pairs(spark):
    rng = random.Random(3)
    centres = [rng.getrandbits(64) for _ in range(20)] + [0, 2**64 - 1]
    values = set(centres)
    for centre in centres:
        for flips in (1, 1, 2, 2, 3):
            values.add(centre ^ sum(1 << b for b in rng.sample(range(64), flips)))
    signed = [v - 2**64 if v >= 2**63 else v for v in values]
    found = {frozenset(pair) for pair in simhash.close_fingerprints(spark.createDataFrame([(v,) for v in signed], "bits long")).collect()}
    mask = 2**64 - 1
    expected = {frozenset((a, b)) for a in signed for b in signed if a < b and ((a ^ b) & mask).bit_count() <= 2}
    assert found == expected


def test_components_of_chains_and_stars(spark):
    chain = [(i, i + 1) for i in range(100, 160)]
    star = [(7, i) for i in range(20, 40)]
    pairs = spark.createDataFrame(chain + star + [(5, 6), (6, 5)], "a long, b long")
    found = dict(simhash.connected(pairs).collect())
    assert found == {**{i: 100 for i in range(101, 161)}, **{i: 7 for i in range(20, 40)}, 6: 5}
    assert simhash.connected(pairs.limit(0)).count() == 0


def test_near_duplicate_groups(spark):
    text = " ".join(f"word{i % 97}x{i}" for i in range(3000))
    texts = [text, text.upper(), text + " tail", "quite another text here", None, "", "  \n"]
    frame = spark.createDataFrame([(i + 10, t, "x") for i, t in enumerate(texts)], DOCUMENTS)
    frame = frame.unionByName(frame.where("doc_id = 10"))
    found = {row.doc_id: row for row in simhash.near_duplicates(frame).collect()}
    assert found[10].fingerprint == found[11].fingerprint == simhash.fingerprint(text).hex()
    assert found[11].component_id == 10 and found[13].component_id == 13
    assert {found[i].component_id for i in (14, 15, 16)} == {14} and found[14].fingerprint == "0" * 16
    kept = simhash.drop_near_duplicates(frame)
    ids = sorted(row.doc_id for row in kept.collect())
    assert kept.columns == frame.columns and ids == sorted({row.component_id for row in found.values()})


def test_one_row_of_each_group_stays_whatever_the_ids(spark):
    text = " ".join(f"word{i % 97}x{i}" for i in range(3000))
    rows = [(None, text), (None, text), (None, text.upper()), (1, "one text of its own"), (1, "quite another text here"), (1, "Quite another text here"), (2, "one text of its own")]
    kept = simhash.drop_near_duplicates(spark.createDataFrame([(*row, "x") for row in rows], DOCUMENTS)).collect()
    assert sorted(row.text.lower() for row in kept) == ["one text of its own", "quite another text here", text]


def plain_verdict(url, rules):
    _, found, rest = (url or "").partition("://")
    host = next((rest[:i] for i, c in enumerate(rest) if c in "/?#"), rest) if found else ""
    path = rest[len(host) :].split("#")[0].split("?")[0] if found else ""
    host = "".join(c.lower() if "A" <= c <= "Z" else c for c in host)
    fitting = [r for r in rules if (host == r[0] or host.endswith("." + r[0])) and path.startswith(r[1])]
    best = max(fitting, key=lambda r: len(r[0] + r[1]), default=None)
    return host, path, best and best[0] + best[1], best[2] if best else "allow"


def test_url_rules_match_a_plain_check(spark):
    rng = random.Random(4)
    hosts = ["example.com", "www.example.com", "a.www.Example.com", "com", "xcom", "example.net", "net", "b.org", "", "ww.example.com", "example.com.net"]
    paths = ["/en/1", "/en/", "/en", "/fr/", "/es/x?y=/en/", "", "?a=/en/", "#/en/", "/", "/En/"]
    urls = [f"https://{rng.choice(hosts)}{rng.choice(paths)}" for _ in range(600)]
    urls += [None, "", "nothing", "://example.com/en/", "a://b://c/en/"] + ["http://hot.example.com/en/1"] * 500
    pages = spark.createDataFrame([(i, url, "x", "y") for i, url in enumerate(urls)], "page_id long, url string, host string, key string")
    rules = spark.createDataFrame(url_rules.RULES, "host string, path string, verdict string")
    found = {row.page_id: tuple(row)[1:] for row in url_rules.judge_urls(pages, rules).collect()}
    assert found == {i: plain_verdict(url, url_rules.RULES) for i, url in enumerate(urls)}
    assert url_rules.judge_urls(pages.limit(0), rules).count() == 0
    assert {row.verdict for row in url_rules.judge_urls(pages, rules.limit(0)).collect()} == {"allow"}


def test_quality_is_learned(spark, data_root):
    folder = os.path.join(data_root, "sf0.1")
    documents, labels = read_table(spark, folder, "documents"), read_table(spark, folder, "labels")
    scored = quality.score_quality(documents, labels).where("held_out").join(labels, "doc_id")
    rows = scored.select("predicted", "quality").collect()
    right = {q: [row.predicted == q for row in rows if row.quality == q] for q in (0, 1)}
    assert all(sum(x) / len(x) > 0.8 for x in right.values())
    odd = spark.createDataFrame([(1, None, "x"), (1, "", "x"), (None, "a", None)], DOCUMENTS)
    assert [row.score for row in quality.score_quality(odd, labels.limit(0)).collect()] == [0.5] * 3


def test_a_repeated_id_gives_one_training_example(spark, monkeypatch):
    seen = []
    monkeypatch.setattr(quality, "_trained", lambda vectors, features, labels: seen.append((features.tolist(), labels.tolist())))
    rows = [(i % 2, f"text number {i}", "x") for i in range(50)] + [(i, "some words", "x") for i in range(2, 12)]
    labels = spark.createDataFrame([(i, i % 2) for i in range(12)], "doc_id long, quality int")
    frame = spark.createDataFrame(rows, DOCUMENTS)
    for documents in (frame, frame.orderBy("text", ascending=False)):
        quality.train_quality(documents, labels)
    assert len(seen[0][1]) == sum(crc32(str(i).encode()) % 3 != 1 for i in range(12)) and seen[0] == seen[1]


PAGE = """<html><head><title>T</title><style>p{}</style></head><body><header><a href=/>Site</a></header>
<nav class="menu"><a>Home</a></nav><div class="cookie-notice">We use cookies.</div><script>var t="</p>";</script>
<div id="content"><h1>Big &amp; small</h1><p>First <b>para</b>graph
of the   story,<br>with words.<p>Second paragraph, which is longer than the first one was.<div class="advert">Buy now!</div></div>
<aside class=sidebar><p>Popular stories of the week.</p></aside><div class="comments"><p>I liked this, thank you.</p></div>
<form><label>Email</label><input></form><!-- <p>no --><footer>2020</footer></body></html>"""


def test_main_text_of_pages(spark, data_root):
    pages = read_table(spark, os.path.join(data_root, "sf0.01"), "pages")
    labeller = html_blocks.train_labeller(pages)
    rows = [(1, "u", PAGE, "x"), (2, None, None, "x"), (3, "u", "", "x"), (4, "u", "<<p", "x")]
    found = {row.page_id: row for row in html_blocks.extract_text(spark.createDataFrame(rows, "page_id long, url string, html string, text string"), labeller).collect()}
    assert found[1].text == "Big & small First paragraph of the story, with words. Second paragraph, which is longer than the first one was."
    assert found[1].n_chars == len(found[1].text) and found[2].text == found[3].text == ""


# Made-up pages in layouts that training pages do not have.  Article text is marked by a plus sign.
LAYOUTS = [
    """<div class="topbar"><ul><li><a href=x>Home</a></li><li><a href=y>News</a></li></ul></div><article class="{name}"><h1>+The river in spring</h1>
    <p>+The river rises when the snow melts in the hills above the town.</p><h2>+What to bring</h2><ul><li>+Warm boots</li><li>+A map of the valley</li></ul>
    <table><tr><th>+Month</th><th>+Level</th></tr><tr><td>+March</td><td>+2.4 metres</td></tr></table><blockquote><p>+Nobody remembers so much water.</p>
    </blockquote><pre>+level = rain + snow</pre><figure><img src=a><figcaption>+The bridge in March</figcaption></figure></article>
    <div id="disqus_thread"><p>Great article, thanks for sharing!</p></div><footer><p>Copyright 2024 The Valley Post</p></footer>""",
    """<header><a href=/>Valley</a></header><main id="{name}"><h1>+How to bake rye bread</h1><ol><li>+Mix flour and water</li><li>+Wait for a day</li></ol>
    <h3>+Notes</h3><dl><dt>+Rye</dt><dd>+A dark grain that likes poor soil.</dd></dl><p>+The crust should sound hollow.</p></main>
    <aside><h3>Popular</h3><ul><li><a href=z>Ten soups</a></li></ul></aside><div class="newsletter {name}"><p>Sign up for our letter.</p></div>""",
]


def test_articles_keep_their_lists_tables_and_quotes(spark, data_root):
    labeller = html_blocks.train_labeller(read_table(spark, os.path.join(data_root, "sf0.1"), "pages"))
    pages = [html_blocks.blocks_of(layout.format(name=name)) for layout in LAYOUTS for name in ("post", "x12", "story-body", "Qzt_main", "c-4f")]
    judged = [(block.text[0] == "+", chance >= 0.5) for page, chances in zip(pages, labeller.chances(pages), strict=True) for block, chance in zip(page, chances, strict=True)]
    right = sum(truth and chosen for truth, chosen in judged)
    assert right >= 0.95 * sum(truth for truth, _ in judged) and right >= 0.95 * sum(chosen for _, chosen in judged)


def test_broken_markup_is_read_in_one_pass():
    assert [block.text for block in html_blocks.blocks_of("<p>One</p>two <a three<!-- four")] == ["One", "two <a three"]
    for page in ("<a " * 300_000, "<i>x" * 50_000, "<i><p>x" * 50_000, "<!-- x" * 100_000):
        start = time.process_time()
        html_blocks.blocks_of(page)
        assert time.process_time() - start < 20


def test_hidden_elements_without_closing_tags_end():
    def texts(page):
        return [block.text for block in html_blocks.blocks_of(page)]

    assert texts('<p>One <svg class="i" />two</p><p>Three</p><svg><text>no</text></svg><p>Four</p>') == ["One", "two", "Three", "Four"]
    head = "<head><meta charset=utf-8><title>No</title><style>p{}</style><script>var a = '<p>';</script>"
    assert texts(f"<html>{head}<p>One</p><div>Two</div></html>") == ["One", "Two"]
    assert html_blocks.blocks_of(f"<html>{head}<p>One</p>")[0].path == ("html", "p")


def test_labeller_gradients():
    blocks = html_blocks.blocks_of(PAGE.replace('div id="content"', "article"))
    labels = html_blocks.labelled(blocks)
    labeller = html_blocks.BlockLabeller()
    pages, truth = [blocks, blocks[:4]], [labels, labels[:4]]
    loss, grads = labeller.gradients(pages, truth)
    for name, grad in grads.items():
        at = tuple(n // 2 for n in grad.shape)
        labeller.weights[name][at] += 1e-5
        assert (labeller.gradients(pages, truth)[0] - loss) / 1e-5 == pytest.approx(grad[at], abs=1e-4), name
        labeller.weights[name][at] -= 1e-5


def test_pipeline_stages_keep_the_columns(spark, data_root):
    folder = os.path.join(data_root, "sf0.01")
    docs = read_table(spark, folder, "documents")
    columns = docs.columns
    for _, stage in corpus_pipeline.STAGES[:-1]:
        before = docs.count()
        docs = stage(spark, docs, folder).checkpoint()
        assert docs.columns == columns and 0 < docs.count() <= before
    assert docs.where("n_chars <> char_length(text)").count() == 0
    packed = corpus_pipeline.run(spark, folder)
    assert {row.doc_id for row in packed.select("doc_id").collect()} == {row.doc_id for row in docs.select("doc_id").collect()}


def test_pipeline_stages_take_odd_rows(spark, data_root):
    folder = os.path.join(data_root, "sf0.001")
    rows = [(None, None, None, None, None), (1, "", "en", "s", 0), (1, "", "en", "s", 0), (2, "a " * 50_000, "en", "s", 100_000)]
    for odd in (rows, []):
        docs = spark.createDataFrame(odd, "doc_id long, text string, lang string, source string, n_chars long")
        for _, stage in corpus_pipeline.STAGES:
            result = stage(spark, docs, folder)
            assert result.count() >= 0 if odd else result.count() == 0
