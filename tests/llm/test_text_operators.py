"""Operators that judge each text on its own, against plain restatements.

The credentials, addresses and numbers in these texts are made up for the tests.
"""

import hashlib
import random
import re
import time

import pytest

from tillroll.llm import compression, decontamination, licenses, personal_data, secret_scan, stretches
from tillroll.llm.texts import plain_words

PLAIN_WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")


def lowered(text):
    return "".join(c.lower() if "A" <= c <= "Z" else c for c in text)


def joined(rng, pieces, most):
    return "".join(rng.choice(pieces) for _ in range(rng.randint(0, most)))


def documents(spark, texts):
    rows = [(i, text, "x", i) for i, text in enumerate(texts)]
    return spark.createDataFrame(rows, "doc_id long, text string, n_words string, score long")


def by_id(frame):
    return {row.doc_id: row for row in frame.collect()}


def test_plain_words_match_their_pattern():
    rng = random.Random(1)
    for _ in range(500):
        text = joined(rng, ["Ab", "z9", "É", "ß", "日本", "_", "`", "{", " ", "\n", "\x7f", "-", " "], 12)
        assert [w.decode() for w in plain_words(text)] == PLAIN_WORD.findall(lowered(text))


def test_secret_automaton_finds_what_each_pattern_finds():
    patterns = [
        (re.compile(secret_scan.BASE_RULES[0].pattern, re.I | re.A), lambda m: len(m[2]) >= 8),
        (re.compile(r"AKIA[A-Z0-9]+"), lambda m: len(m[0]) >= 16),
        (re.compile(r"[0-9a-f]+"), lambda m: len(m[0]) >= 32),
    ]
    spans = secret_scan.SecretAutomaton((*secret_scan.BASE_RULES, *secret_scan.MORE_RULES)).scan()
    rng = random.Random(2)
    pieces = [
        "password", "PassWD", "secret", "token", "api_key", "apikey", "AKIA", "AKIAAKIA", "=", ":", " ", "'", '"', "abc",
        "0123456789abcdef" * 2, "0123456789abcdef", "ABCDEFGHIJKL", "x" * 7, "x" * 8, "é", "日", "-", "+", "\n", "tok", "pass",
    ]
    for _ in range(5000):
        text = joined(rng, pieces, 14)
        plain = sorted((m.start(), i, m.end()) for i, (p, ok) in enumerate(patterns) for m in p.finditer(text) if ok(m))
        assert [x for x in spans(text) if x[1] < 3] == plain, text


def test_more_secret_rules(spark):
    key = "-----BEGIN RSA PRIVATE KEY-----"
    found = by_id(secret_scan.scan_secrets(documents(spark, [f"é {key}", "gh" + "p_" + "A1" * 18, None, ""])))
    assert found[0].spans == f"private_key:2:{2 + len(key)}"
    assert found[1].spans == "github:0:40"
    assert found[2].spans == found[3].spans == "" and found[2].base_sha256 == hashlib.sha256(b"").hexdigest()


def test_rule_that_could_lose_matches_is_refused():
    with pytest.raises(ValueError, match="complete match"):
        secret_scan.SecretAutomaton((secret_scan.Rule("bad", "ab(cd)?"),))


def test_compression_counts_match_plain_ones():
    rng = random.Random(3)
    for _ in range(500):
        words = [rng.choice("abcde"[: rng.randint(1, 5)]) for _ in range(rng.randint(0, 40))]
        windows = [tuple(words[i : i + 5]) for i in range(len(words) - 4)]
        inside = {i + k for i, w in enumerate(windows) if windows.count(w) > 1 for k in range(5)}
        assert compression.repeated_window_words(words) == len(inside)


def test_compression_verdicts(spark):
    rng = random.Random(4)
    syllables = ["ba", "ne", "ti", "ro", "su", "mel", "kan", "dor", "vi", "lo", "qua", "zer"]
    prose = " ".join("".join(rng.choice(syllables) for _ in range(rng.randint(1, 4))) for _ in range(3000))
    noise = "".join(rng.choice("".join(map(chr, range(33, 127)))) + ("" if rng.random() < 0.9 else " ") for _ in range(5000))
    # Nine hundred distinct words that differ only in a counter repeat no window, yet compress to little.
    counted = " ".join(f"itemnumberinthelist{i:04d}" for i in range(900))
    found = by_id(compression.compression_quality(documents(spark, [prose, noise, counted, "A a\nA a\n\n b #|", None, prose + counted])))
    assert found[0].kept and not found[0].base_failed
    assert not found[1].kept and not found[1].base_failed
    assert not found[2].kept and not found[2].base_failed
    assert (found[3].n_words, found[3].word_chars, found[3].n_symbols, found[3].n_dup_lines) == (6, 7, 2, 1)
    assert found[4].n_words == 0 and found[4].base_failed and not found[4].kept and found[4].ratio is None
    assert not found[5].kept


def test_license_phrases_match_a_plain_search():
    scan = licenses._scanner(licenses.NOTICES)
    rng = random.Random(5)
    phrases = {"cc-by": ["cc", "by"], "gpl": ["general", "public", "license"], "reserved": ["all", "rights", "reserved"]}
    vocabulary = ["CC", "BY", "general", "Public", "license", "all", "rights", "reserved", "x", "copyright"]
    for _ in range(1000):
        text = " ".join(rng.choice(vocabulary) for _ in range(rng.randint(0, 25)))
        words = text.lower().split()
        places = [(i, label) for label, p in phrases.items() for i in range(len(words)) if words[i : i + len(p)] == p]
        n_words, n_base, first, last, base, labels, score = next(iter(scan(iter([text]))))
        assert (n_words, n_base, base) == (len(words), len(places), ",".join(sorted({x for _, x in places})))
        assert (first, last) == (min(places)[0], max(places)[0]) if places else (first, last) == (None, None)
        assert set(base.split(",")) <= {*labels.split(","), ""} and 0 <= score <= 1


def test_template_regions():
    automaton = licenses.TokenAutomaton("a [b [c]] {2} d")
    accepted = ["a d", "a b d", "a b c d", "a x d", "a x y d", "a b c x y d"]
    for text in accepted:
        assert automaton.end(text.encode().split(), 0) == len(text.split()), text
    for text in ["a", "a x y z d", "a b c x y z d", "b d"]:
        assert automaton.end(text.encode().split(), 0) is None, text
    with pytest.raises(ValueError, match="start with a word"):
        licenses.TokenAutomaton("{3} a").first_words()


MIT = """Copyright (c) 2020 Made-up Holder

Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated
documentation files (the “Software”), to deal in the Software without restriction, including without limitation the
rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell copies of the Software, and to permit
persons to whom the Software is furnished to do so, subject to the following conditions:

The above copyright notice and this permission notice shall be included in all copies or substantial portions of the
Software.

THE SOFTWARE IS PROVIDED "AS IS", WITHOUT WARRANTY OF ANY KIND, EXPRESS OR IMPLIED, INCLUDING BUT NOT LIMITED TO THE
WARRANTIES OF MERCHANTABILITY, FITNESS FOR A PARTICULAR PURPOSE AND NONINFRINGEMENT. IN NO EVENT SHALL THE AUTHORS OR
COPYRIGHT HOLDERS BE LIABLE FOR ANY CLAIM, DAMAGES OR OTHER LIABILITY, WHETHER IN AN ACTION OF CONTRACT, TORT OR
OTHERWISE, ARISING FROM, OUT OF OR IN CONNECTION WITH THE SOFTWARE OR THE USE OR OTHER DEALINGS IN THE SOFTWARE."""


def test_altered_licenses_are_refused(spark):
    """The altered terms are made up for the test."""
    texts = [
        MIT, "Words before. " + MIT.replace("THE AUTHORS OR\nCOPYRIGHT HOLDERS", "MADE-UP HOLDER") + " Words after.",
        MIT.replace("without restriction,", "without restriction, except that commercial use is forbidden,"),
        MIT.replace("to use, copy, modify", "to use, copy"), MIT[:400],
        "Copyright of the song lies with its writer. " + "It is an ordinary sentence. " * 300 + "All rights reserved.",
    ]
    found = by_id(licenses.license_notices(documents(spark, texts)))
    assert [found[i].labels for i in range(6)] == ["mit", "mit", "", "", "", "reserved"]


def test_whole_templates_accept_their_own_wording():
    """Each template, its optional and replaceable regions left out."""
    scan = licenses._scanner(licenses.NOTICES)
    for label, markup in licenses.NOTICES:
        while "[" in markup:
            markup = re.sub(r"\[[^\[\]]*\]", " ", markup)
        assert label in next(iter(scan(iter([re.sub(r"\{[^}]*\}", " ", markup)]))))[5].split(",")


def test_copyright_holders_of_any_length(spark):
    header = "Copyright (c) 1992, 1993 The Regents of the University of California. All rights reserved."
    texts = [header, header + " More text. All rights reserved.", "copyright of one and copyright 2 all rights reserved", "copyright only"]
    found = by_id(licenses.license_notices(documents(spark, texts)))
    assert [found[i].labels for i in range(4)] == ["copyright,reserved"] * 3 + [""]
    assert [found[i].score for i in range(3)] == [1, pytest.approx(1 - 2 / found[1].n_words), pytest.approx(5 / 9)]


def plain_overlap(items, text):
    words, hit, ids = PLAIN_WORD.findall(lowered(text)), set(), set()
    for item, item_text in items:
        item_words = PLAIN_WORD.findall(lowered(item_text or ""))
        size = min(13, len(item_words))
        windows = {tuple(item_words[i : i + size]) for i in range(len(item_words) - size + 1)} if size else set()
        for i in range(len(words) - size + 1):
            if tuple(words[i : i + size]) in windows:
                hit.update(range(i, i + size))
                ids.add(str(item))
    digest = hashlib.sha256(",".join(sorted(ids)).encode()).hexdigest()
    return len(words), len(hit), len(ids), digest, len(hit) > 0 and 20 * len(hit) >= len(words)


@pytest.mark.parametrize("shard", [5, 100, 10_000])
def test_index_search_matches_a_plain_search(monkeypatch, shard):
    monkeypatch.setattr(decontamination, "SHARD_WORDS", shard)
    rng = random.Random(shard)
    for _ in range(80):
        vocabulary = ["a", "B", "c", "é", "d1"][: rng.choice([1, 2, 3, 5])]
        lengths = rng.sample([0, 1, 3, 12, 13, 14, 20, 30], rng.randint(0, 3))
        items = [(i, " ".join(rng.choice(vocabulary) for _ in range(n))) for i, n in enumerate(lengths)]
        texts = [
            " ".join(rng.choice([*vocabulary, "zz"]) for _ in range(rng.choice([0, 1, 5, 40])))
            + (" " + rng.choice(items)[1] if items and rng.random() < 0.5 else "")
            for _ in range(rng.randint(1, 6))
        ]
        expected = [plain_overlap(items, text) for text in texts]
        found = decontamination.PhraseSearch(items).search(iter(texts))
        for (n_words, spans, hit), (words, n_hit, n_items, *_) in zip(found, expected, strict=True):
            assert (n_words, sum(end - start for start, end in spans), len(hit)) == (words, n_hit, n_items)


@pytest.mark.parametrize("block", [1, 150, 10_000])
def test_blocks_of_the_benchmark_add_up(spark, monkeypatch, block):
    monkeypatch.setattr(decontamination, "BLOCK_CHARACTERS", block)
    rng = random.Random(4)
    items = [(i, " ".join(rng.choice("abcd") for _ in range(n))) for i, n in enumerate([14, 20, 3, 13, 30])]
    texts = [" ".join(rng.choice("abcde") for _ in range(30)) + " " + rng.choice(items)[1] for _ in range(20)]
    found = by_id(
        decontamination.benchmark_overlap(documents(spark, texts), spark.createDataFrame(items, "item_id long, text string"))
    )
    for i, text in enumerate(texts):
        row = found[i]
        assert (row.n_words, row.n_hit, row.n_items, row.items_sha256, row.contaminated) == plain_overlap(items, text)


def test_contaminated_documents_go_and_others_stay(spark):
    passage = " ".join(f"w{i}" for i in range(20))
    texts = [passage, "clean words only", None, "", passage + " filler" * 500, "see " + passage.upper()]
    items = spark.createDataFrame([(1, passage), (1, passage), (None, None)], "item_id long, text string")
    kept = decontamination.drop_contaminated(documents(spark, texts), items)
    assert kept.columns == ["doc_id", "text", "n_words", "score"]
    assert sorted(row.doc_id for row in kept.collect()) == [1, 2, 3, 4]
    nothing = decontamination.benchmark_overlap(documents(spark, texts), items.limit(0))
    assert not any(row.n_hit or row.contaminated for row in nothing.collect())


def plain_personal_data(text):
    def luhn(digits):
        values = [int(d) if i % 2 == 0 else sum(map(int, str(2 * int(d)))) for i, d in enumerate(reversed(digits))]
        return sum(values) % 10 == 0

    def digits(match):
        return re.sub("[^0-9]", "", match[0])

    rules = [
        (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", lambda m: True),
        (r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)", lambda m: all(int(p) <= 255 for p in m[0].split("."))),
        (r"[0-9]([\x20-]?[0-9])+", lambda m: 13 <= len(digits(m)) <= 19 and luhn(digits(m))),
        (r"\+[0-9][\x20().0-9-]+[0-9]", lambda m: 9 <= len(digits(m)) <= 15),
    ]
    return [(k, *m.span()) for k, (p, ok) in enumerate(rules) for m in re.finditer(p, text) if ok(m)]


def test_personal_data_forms_match_their_patterns():
    rng = random.Random(6)
    pieces = ["a", "x.y", "@", "b.com", ".", "1", "25", "300", "4", "-", " ", "+", "(", ")", "4111111111111111", "555", "é", "_", "\n"]
    for _ in range(10_000):
        text = joined(rng, pieces, 12)
        assert personal_data.base_spans(text) == plain_personal_data(text), text


def test_stretches_have_one_number_wherever_they_stand():
    rng = random.Random(8)
    texts = [joined(rng, ["a", "B", "b", "é", "É", "ß", "_", "7", " ", "-", "\n", "日本"], 30) for _ in range(500)] + ["", "Ab " * 200_000, "x" * 600_000 + " ab"]
    found = stretches.Stretches(texts)
    for kind, pattern in ((stretches.LETTER, r"[^\W\d_]+"), (stretches.VISIBLE, r"\S+")):
        starts, ends = found.runs(kind)
        words = [(i, word.lower()) for i, text in enumerate(texts) for word in re.findall(pattern, text)]
        numbers = found.numbers(starts, ends).tolist()
        assert found.texts_at(starts).tolist() == [i for i, _ in words]
        assert len({*numbers}) == len({word for _, word in words}) == len({*zip(numbers, (word for _, word in words), strict=True)})


def test_numbering_word_pairs_takes_less_time_than_listing_the_words():
    rng = random.Random(9)
    texts = [" ".join("".join(rng.choices("abcdefgh", k=6)) for _ in range(500)) for _ in range(200)]

    def seconds(work):
        times = []
        for _ in range(5):
            start = time.process_time()
            work()
            times.append(time.process_time() - start)
        return min(times)

    assert seconds(lambda: personal_data.PairsOfWords(stretches.Stretches(texts))) < seconds(lambda: [re.findall(r"[^\W\d_]+", text) for text in texts])


def test_addresses_with_endless_numbers_are_read(spark):
    # Made-up texts; Python turns no more than 4,300 digits into a number.
    texts = ["0" * 5000 + "1.2.3.4", "9" * 5000 + ".1.1.1", "1.1.1." + "0" * 5000]
    found = by_id(personal_data.find_personal_data(documents(spark, texts)))
    assert [found[i].n_ip for i in range(3)] == [1, 0, 1]


def test_words_before_an_identifier_may_be_far_off(spark):
    # Made-up names.
    texts = with_known_contacts(["also my contact" + " " * 5000 + "AB-1234, please"])
    assert by_id(personal_data.find_personal_data(documents(spark, texts)))[8].spans == "context:5015:5022"


def test_identifiers_are_followed_through_many_patterns(spark):
    # Made-up identifiers.  Each set follows two patterns, so that one leads to the next.
    sets = {128: ["my contact", "ask for"], 32: ["ask for", "badge of"], 8: ["badge of", "desk of"], 2: ["desk of"]}
    texts = [f"so {phrase} id{size}x{i} then" for size, phrases in sets.items() for phrase in phrases for i in range(size)]
    found = by_id(personal_data.find_personal_data(documents(spark, with_known_contacts(texts))))
    assert all(found[8 + i].spans for i in range(len(texts)))


def test_contexts_of_known_data_reveal_other_identifiers(spark):
    texts = [f"write to my contact {name}@mail.example now" for name in ("ann", "bo", "cy", "di", "ed", "flo", "gus", "hal")]
    texts += ["also my contact AB-123456, please", "the order number 1234567 is paid", None, ""]
    frame = documents(spark, texts)
    found = by_id(personal_data.find_personal_data(frame.unionByName(frame.where("doc_id = 8"))))
    start = texts[8].index("AB")
    assert found[8].spans == f"context:{start}:{start + 9}"
    assert found[0].n_email == 1 and found[0].spans.startswith("email:")
    assert found[9].spans == found[10].spans == found[11].spans == ""
    clean = by_id(personal_data.redact_personal_data(frame))
    assert clean[8].text == "also my contact [CONTEXT], please" and clean[0].text == "write to my contact [EMAIL] now"
    assert clean[9].text == texts[9] and clean[10].text is None and clean[9].n_words == "x"


def with_known_contacts(texts):
    # Made-up names and addresses.
    known = [f"write to my contact {name}@mail.example now" for name in ("ann", "bo", "cy", "di", "ed", "flo", "gus", "hal")]
    return [*known, *texts]


def test_many_unseen_identifiers_do_not_speak_against_their_pattern(spark):
    unseen = [f"also my contact 55{i}0{i}17, please" for i in range(10, 40)]
    # Two numbers that are common elsewhere follow the pattern too.
    clean = [f"the order number 77{i}0{i} is paid" for i in range(10, 30)] + ["my contact 10000", "my contact 20000"]
    clean += [f"{word} costs 10000 or {word} makes 20000" for word in ("tea", "rice", "salt", "corn", "milk", "soap", "wool", "silk")]
    found = by_id(personal_data.find_personal_data(documents(spark, with_known_contacts(unseen + clean))))
    assert [found[8 + i].spans for i in range(30)] == ["context:16:25"] * 30
    assert {found[38 + i].spans for i in range(len(clean))} == {""}


def test_numbers_that_are_common_elsewhere_speak_against_a_pattern(spark):
    # Made-up addresses.
    mixed = [f"see invoice total {name}@mail.example" for name in ("ann", "bo", "cy")] + ["see invoice total 987654"]
    mixed += [f"see invoice total {n}0000" for n in range(1, 7)] + [f"{word} costs {n}0000" for n in range(1, 7) for word in ("tea", "rice", "salt", "corn", "milk", "soap")]
    assert by_id(personal_data.find_personal_data(documents(spark, mixed)))[3].spans == ""


def test_identifiers_of_any_form_are_found_by_context(spark):
    forms = ["jane_doe", "AB-1234", "123 45 6789", "Quillfeather", "x7"]
    texts = with_known_contacts([f"also my contact {form}, please" for form in forms])
    # Common words after the pattern are no identifiers.
    texts += ["my contact is away", *(f"the {word} is here and the {word} is there" for word in ("cat", "dog", "cow"))]
    frame = documents(spark, texts)
    found = by_id(personal_data.find_personal_data(frame))
    assert [found[8 + i].spans for i in range(5)] == [f"context:16:{16 + len(form)}" for form in forms]
    assert {found[i].spans for i in range(13, 17)} == {""}
    clean = by_id(personal_data.redact_personal_data(frame))
    assert {clean[8 + i].text for i in range(5)} == {"also my contact [CONTEXT], please"}


def test_found_identifiers_lead_to_further_patterns(spark):
    # Made-up identifiers that stand after a second pattern as well.
    texts = [text for i in range(5) for text in (f"my contact id_{i}x", f"please ask for id_{i}x")] + ["please ask for id_99"]
    found = by_id(personal_data.find_personal_data(documents(spark, with_known_contacts(texts))))
    assert found[18].spans == "context:15:20" and found[9].spans == "context:15:20"
