"""Phrase counts, web archives and conversation tries against plain versions."""

import gzip
import hashlib
import random
import re
from collections import Counter, defaultdict

import pytest
from pyspark.errors import PythonException

from tillroll.llm import collocations, prefix_trie, web_archive


def plain_collocations(rows, least, top):
    counts, totals = Counter(), Counter()
    for lang, text in rows:
        lang = lang or "und"
        folded = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
        for piece in re.split("[.,;:!?\n\x0b\x0c\r]", folded):
            words = re.findall("[^ \t]+", piece)
            totals[lang] += len(words)
            for size in range(1, 5):
                for i in range(len(words) - size + 1):
                    counts[lang, tuple(words[i : i + size])] += 1
    kept = defaultdict(list)
    candidates = {key: a for key, a in counts.items() if len(key[1]) > 1 and a >= least}
    for (lang, words), a in candidates.items():
        longer = [
            b for (other, more), b in candidates.items()
            if other == lang and len(more) > len(words) and any(more[i : i + len(words)] == words for i in range(len(more)))
        ]
        if any(100 * b >= 80 * a for b in longer):
            continue
        cuts = [(counts[lang, words[:k]], counts[lang, words[k:]]) for k in range(1, len(words))]
        score, _, left, right = min((2000000 * a // (x + y), k, x, y) for k, (x, y) in enumerate(cuts))
        kept[lang].append((-score, -a, " ".join(words).encode(), left, right))
    return {
        (lang, rank, phrase.decode(), -a, left, right, totals[lang], -score)
        for lang, found in kept.items()
        for rank, (score, a, phrase, left, right) in enumerate(sorted(found)[:top], start=1)
    }


def test_slices_of_a_text_meet_at_its_pieces(monkeypatch):
    monkeypatch.setattr(collocations, "_BYTES_AT_ONCE", 7)
    slices = list(collocations._word_lists("One two, three four. Five\tsix seven"))
    assert len(slices) > 1 and sum(slices, []) == b"one two . three four . five six seven".split()


def test_collocations_match_plain_counts(spark):
    rng = random.Random(5)
    words = ["the", "The", "a", "ÉTÉ", "b\x1cc", "new", "york", "new york city", "x", "\x00"]
    rows = [
        (rng.choice(["en", "en", "de", None]), "".join(rng.choice(words) + rng.choice([" ", " ", "  ", "\t", ", ", "\n", "."]) for _ in range(rng.randint(0, 60))))
        for _ in range(200)
    ] + [("en", None), ("en", ""), ("xx", "one"), (None, "new york " * 400)]
    frame = spark.createDataFrame([(i, "s", *row) for i, row in enumerate(rows)], "word long, prefix string, lang string, text string").repartition(5)
    found = {tuple(row) for row in collocations.collocations(frame, least=12, top=25).collect()}
    assert found == plain_collocations(rows, 12, 25)
    assert collocations.collocations(frame.limit(0)).count() == 0


def test_archived_pages_come_back(spark, tmp_path):
    long, short = "é" * 60 + "WARC/1.1\r\n\r\n\r\n", "x" * 99
    pages = [
        (3, "http://a.example/x?y#z", long), (2, "http://b.example", long), (9, None, long), (4, "no address\r\nX: y", short), (5, "", short),
        (6, "http://c.example/", None), (7, "http://c.example/", ""), (None, "http://d.example", "y" * 100), (8, "http://e.example", "y" * 100), (8, "http://e.example", "y" * 100),
    ]
    frame = spark.createDataFrame([(*page, "kept") for page in pages], "page_id long, url string, html string, digest string").repartition(3)
    rows = web_archive.archive_pages(frame, str(tmp_path / "archive")).collect()
    expected = set()
    for page_id, _, html in pages:
        body = (html or "").encode()
        same = [p for p, _, h in pages if (h or "").encode() == body and p is not None]
        revisit = len(body) >= 100 and page_id != min(same)
        expected.add((page_id, len(body), hashlib.sha256(body).hexdigest(), "revisit" if revisit else "response", min(same) if revisit else None))
    assert len(rows) == len(expected) and {tuple(row) for row in rows} == expected
    captures = {row.capture_id: row for row in web_archive.read_captures(spark, str(tmp_path / "archive")).collect()}
    stored = {bytes(row.response.payload).decode() for row in captures.values() if row.record_type == "response"}
    assert stored == {html or "" for _, _, html in pages}
    assert all(row.request and row.metadata for row in captures.values())
    assert web_archive.archive_pages(frame.limit(0), str(tmp_path / "none")).count() == 0


def made_up_record(kind, record_id, block=b"", **more):
    headers = {"WARC-Type": kind, "WARC-Record-ID": record_id, **{k.replace("_", "-"): v for k, v in more.items()}, "Content-Length": str(len(block))}
    return b"WARC/1.0\r\n" + "".join(f"{k}: {v}\r\n" for k, v in headers.items()).encode() + b"\r\n" + block + b"\r\n\r\n"


def test_records_from_elsewhere_are_joined(spark, tmp_path):
    """Archives made up for the test: parts of a capture lie in two files, and
    either side names the other."""
    http = {"Content_Type": "application/http"}
    one = [made_up_record("warcinfo", "<i>"), made_up_record("request", "<q1>", b"GET / HTTP/1.1\r\n\r\n", **http), made_up_record("metadata", "<m2>", b"a: b\r\n", WARC_Concurrent_To="<r2>")]
    two = [made_up_record("response", "<r1>", b"HTTP/1.1 200 OK\r\n\r\n\xff\x00", WARC_Concurrent_To="<q1>", **http), made_up_record("response", "<r2>", b"HTTP/1.1 404 No\r\n\r\n", **http)]
    (tmp_path / "one.warc.gz").write_bytes(b"".join(gzip.compress(record) for record in one))
    (tmp_path / "two.warc").write_bytes(b"".join(two))
    rows = {row.capture_id: row for row in web_archive.read_captures(spark, str(tmp_path)).collect()}
    assert rows["<r1>"].request.http_head == "GET / HTTP/1.1" and rows["<r1>"].metadata is None
    assert bytes(rows["<r1>"].response.payload) == b"\xff\x00"
    assert rows["<r2>"].request is None and rows["<r2>"].metadata.fields == "a: b\r\n"
    (tmp_path / "cut.warc").write_bytes(two[0][:-9])
    with pytest.raises(PythonException, match="ends within a record"):
        web_archive.read_records(spark, str(tmp_path)).count()


def plain_trie(conversations):
    members = defaultdict(list)
    for conv_id, turns in conversations.items():
        for depth in range(len(turns) + 1):
            members[turns[:depth]].append(conv_id)
    nodes = set()
    for node, convs in members.items():
        below = [other for other in members if other[: len(node)] == node]
        ends = ",".join(str(c) for c in sorted(convs) if len(conversations[c]) == len(node))
        nodes.add((
            min(convs), len(node), min(members[node[:-1]]) if node else None, len(convs), sum(len(o) == len(node) + 1 for o in below),
            sum(not any(len(more) == len(o) + 1 and more[:-1] == o for more in below) for o in below),
            sum((len(members[o]) - 1) * len(o[-1][1]) for o in below if o), hashlib.sha256(ends.encode()).hexdigest(),
        ))
    return nodes


@pytest.mark.parametrize("turns_per_shard", [7, 60, 10**6])
def test_trie_matches_plain_nodes(spark, turns_per_shard):
    """Chats made up for the test, with many shared beginnings and copies."""
    rng = random.Random(turns_per_shard)
    conversations = {
        i * 7 - 20: tuple((rng.choice(["user", ""]), rng.choice(["hé", "a", ""])) for _ in range(rng.choice([0, 1, 2, 3, 5, 9, 40]))) for i in range(90)
    }
    conversations.update({1000 + i: (("user", "same"),) * 5 for i in range(40)})
    rows = [(c, None if turn == 0 else turn, role or None, text or None, 1) for c, turns in conversations.items() for turn, (role, text) in enumerate(turns)]
    rng.shuffle(rows)
    frame = spark.createDataFrame([*rows, (None, 1, "user", "lost", 1)], "conv_id long, turn long, role string, text string, depth int")
    everyone = spark.createDataFrame([(c,) for c in conversations], "conv_id long")
    found = prefix_trie.prefix_trie(frame, everyone, turns_per_shard).collect()
    assert len(found) == len({tuple(row) for row in found})
    assert {tuple(row) for row in found} == plain_trie(conversations)


def test_trie_of_nothing_and_of_turnless_conversations(spark):
    nothing = spark.createDataFrame([], "conv_id long, turn long, role string, text string")
    assert prefix_trie.prefix_trie(nothing).count() == 0
    rows = prefix_trie.prefix_trie(nothing, spark.createDataFrame([(5,), (10,)], "conv_id long")).collect()
    assert [tuple(row) for row in rows] == [(5, 0, None, 2, 0, 1, 0, hashlib.sha256(b"5,10").hexdigest())]
