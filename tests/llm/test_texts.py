"""Corpus operators on small made-up documents, against plain Python versions of what they compute."""

import hashlib
import random
import re

import numpy as np
import pyarrow as pa
import pytest
import xxhash

from herdspark.llm import decontamination, html, licenses, mixing, passages, simhash, substrings, suffixes, tokens, toxicity, wavelet

SCHEMA = "doc_id long, text string, source string, key long, id string"


def rows_of(spark, texts):
    """Made-up documents with columns whose names clash with the operators' own."""
    return spark.createDataFrame([(i, t, "ab"[i % 2] if i % 5 else None, 7, "x") for i, t in enumerate(texts)], SCHEMA)


@pytest.fixture(scope="module")
def texts():
    """Made-up prose: random words, shared passages, copies, near copies, odd and empty texts."""
    draw = random.Random(4)
    words = ["".join(draw.choices("abcdefghé", k=draw.randint(1, 7))) for _ in range(400)]
    prose = lambda n: " ".join(draw.choices(words, k=n))
    passage, copied = prose(60), prose(150)
    found = [prose(draw.randint(0, 200)) for _ in range(20)]
    found += [f"{prose(20)}\n{passage}\t {prose(draw.randint(0, 30))}" for _ in range(8)] + [copied] * 3 + [copied.replace(" ", "  ", 3), copied + " end"]
    return found + [None, "", "  \n", "one", "ab " * 300, "\x00 \x0b x", prose(3000)]


def test_repeated_word_windows_go(spark, texts):
    split = [re.findall(r"[^\x20\x09-\x0D]+", t or "") for t in texts]
    first, expected = {}, {}
    for i, w in enumerate(split):
        for j in range(len(w) - 12):
            first.setdefault(tuple(w[j : j + 13]), i)
    for i, w in enumerate(split):
        gone = {k for j in range(len(w) - 12) if first[tuple(w[j : j + 13])] < i for k in range(j, j + 13)}
        expected[i] = (len(w), len(gone), hashlib.sha256(" ".join(x for k, x in enumerate(w) if k not in gone).encode()).hexdigest())
    got = substrings.remove_repeats(rows_of(spark, texts)).collect()
    assert {r["doc_id"]: (r["n_words"], r["n_removed"], r["kept_sha256"]) for r in got} == expected


@pytest.mark.parametrize("most_different", [passages.MOST_DIFFERENT, 2])
def test_repeated_byte_strings_go(spark, texts, most_different):
    data, seen = [(t or "").encode() for t in texts], {}
    for b in data:
        for j in range(len(b) - 199):
            seen[b[j : j + 200]] = seen.get(b[j : j + 200], 0) + 1
    expected = {}
    for i, b in enumerate(data):
        gone = np.zeros(len(b) + 1, bool)
        for j in range(len(b) - 199):
            if seen[b[j : j + 200]] > 1:
                gone[j : j + 200] = True
        kept = bytes(x for x, g in zip(b, gone) if not g)
        expected[i] = (len(b), int(gone.sum()), int((np.diff(gone.astype(int), prepend=0) == 1).sum()), kept)
    got = passages.remove_repeats(rows_of(spark, texts), most_different=most_different).collect()
    assert {r["doc_id"]: (r["n_bytes"], r["n_removed"], r["n_spans"], bytes(r["kept"])) for r in got} == expected


def test_suffix_array_is_sorted():
    draw = random.Random(3)
    for _ in range(300):
        values = [draw.randint(0, draw.choice([1, 2, 5])) for _ in range(draw.randint(0, 40))]
        assert suffixes.suffix_array(np.array(values, int)) == sorted(range(len(values)), key=lambda i: values[i:])


def test_fingerprints_and_groups(spark, texts):
    def of(text):
        w = re.findall(r"[^\x20\x09-\x0D]+", "".join(c.lower() if c.isascii() else c for c in text or ""))
        h = [xxhash.xxh64_intdigest(" ".join(w[i : i + 3]).encode(), 42) for i in range(max(1, len(w) - 2))] if w else []
        return sum(1 << b for b in range(64) if 2 * sum(x >> b & 1 for x in h) > len(h))

    marks = [of(t) for t in texts]
    group = list(range(len(marks)))
    for _ in marks:
        for i, a in enumerate(marks):
            group[i] = min(group[j] for j, b in enumerate(marks) if (a ^ b).bit_count() <= 3)
    got = {r["doc_id"]: (r["fingerprint"] % 2**64, r["component_id"]) for r in simhash.near_duplicates(rows_of(spark, texts)).collect()}
    assert got == dict(enumerate(zip(marks, group)))


def test_links_of_random_fingerprints_reach_all_within_three_bits(spark):
    draw = random.Random(1)
    numbers = [draw.getrandbits(64) for _ in range(200)]
    numbers += [n ^ sum(1 << b for b in draw.sample(range(64), 3)) for n in numbers]
    frame = spark.createDataFrame([(n - 2**64 if n >> 63 else n,) for n in numbers], "fingerprint long")
    links = {frozenset((r["a"] % 2**64, r["b"] % 2**64)) for r in simhash.fingerprint_links(frame).collect()}
    assert all(frozenset(pair) in links for pair in zip(numbers[:200], numbers[200:]))


def test_mix_meets_targets_and_limits(spark, texts):
    got = mixing.mix_sources(rows_of(spark, texts)).collect()
    sizes = {i: len(re.findall(r"[^\x20\x09-\x0D]+", t or "")) for i, t in enumerate(texts)}
    assert {r["doc_id"]: r["size"] for r in got} == sizes
    assert all(0 <= r["taken"] <= 2 * r["size"] for r in got)
    targets = {r["source_size"]: r["target"] for r in got}
    assert sum(targets.values()) == pytest.approx(1.5 * sum(sizes.values()))
    for size, target in targets.items():
        assert sum(r["taken"] for r in got if r["source_size"] == size) == pytest.approx(target, abs=mixing.BLOCK_WORDS)
    assert sorted(map(tuple, mixing.mix_sources(rows_of(spark, texts)).collect())) == sorted(map(tuple, got))


def test_apportionment_gives_seats_to_the_highest_quotients(spark):
    votes = {"a": 53, "b": 24, "c": 23, "d": 1, "e": 0}
    for seats in (1, 2, 7, 40):
        won = dict.fromkeys(votes, 0)
        for _ in range(seats):
            won[max(sorted(won), key=lambda k: votes[k] / (2 * won[k] + 1))] += 1
        got = mixing.apportioned(spark.createDataFrame(list(votes.items()), "name string, n int"), mixing.F.col("n").cast("double"), seats, ["name"])
        assert {r["name"]: r["quota"] for r in got.collect()} == won


def test_wavelet_matrix_answers_like_the_sequence():
    values = np.random.default_rng(2).integers(0, 40, 5000).astype(np.uint16)
    matrix = wavelet.WaveletMatrix.from_bytes(wavelet.WaveletMatrix.build(values, 6).to_bytes())
    assert (matrix.to_array() == values).all()
    for value in (0, 7, 39, 41):
        places = np.flatnonzero(values == value)
        assert matrix.count(value) == len(places) and matrix.count(value, 1234) == (places < 1234).sum()
        assert [matrix.find(value, k) for k in (0, 5)] == ([int(places[0]), int(places[5])] if len(places) else [None, None])
    assert [matrix.access(i) for i in range(0, 5000, 617)] == values[::617].tolist()


def test_tokens_come_back_from_the_files(spark, texts, tmp_path):
    from tokenizers import Tokenizer

    from herdspark.llm.queries import tokenizer
    odd = [*texts, "<|endoftext|> A<|ENDOFTEXT|>,b don't x's 12a3 É,é é—, ½ |a|"]
    plain = Tokenizer.from_str(tokenizer())
    tokens.write_tokens(rows_of(spark, odd), str(tmp_path / "t"), tokenizer(), shard_tokens=500)
    start = 0
    for row, text in zip(sorted(tokens.read_tokens(spark, str(tmp_path / "t")).collect()), odd, strict=True):
        ids = [*plain.encode(text or "", add_special_tokens=False).ids, 2]
        assert tuple(row)[1:] == (start, len(ids), __import__("zlib").crc32(np.array(ids, "<u4").tobytes()))
        start += len(ids)


def test_leaks_are_found_with_edits_and_nothing_else(spark, texts):
    items = [t for t in texts[:20] if t and 15 < len(t.split()) < 80][:4] + [None, ""]
    edited = items[0].split()
    edited[5:7] = ["new"]
    docs = rows_of(spark, [f"before it {items[1]} after", " ".join(edited).upper().lower(), "nothing of the kind here at all", None, ""])
    table = spark.createDataFrame(list(enumerate(items)), "item_id long, text string")
    assert {(r["doc_id"], r["item_id"]) for r in decontamination.find_leaks(docs, table).collect()} == {(0, 1), (1, 0)}


@pytest.mark.parametrize("length", [30, 200, 400])
@pytest.mark.parametrize("kinds", ["left out", "added", "exchanged", "left out,added,exchanged"])
def test_long_leaks_are_found_at_the_edit_limit(length, kinds):
    """Made-up items with a fifth of their words edited, each in a text of its own."""
    draw = random.Random(length)
    items = [[f"w{draw.randrange(3000)}" for _ in range(length)] for _ in range(20)]
    texts = []
    for item in items:
        text = list(item)
        for at in sorted(draw.sample(range(1, length), length // 5), reverse=True):
            text[at : at + 1] = {"left out": [], "added": ["new", text[at]], "exchanged": ["new"]}[draw.choice(kinds.split(","))]
        texts.append(" ".join(["before", "it", *text, "after"]))
    found = decontamination.Benchmark([" ".join(i) for i in items]).find(pa.array(texts))
    assert found.text.tolist() == found.item.tolist() == list(range(20))
    exact = decontamination.Benchmark([" ".join(i) for i in items]).find(pa.array(["before it " + " ".join(i) for i in items]))
    assert exact.word.tolist() == [2] * 20 and not exact.distance.any()


def test_licences_by_phrase_and_expression(spark):
    docs = ["Released under the MIT License.", "Apache License, Version 2.0; CC BY-NC, cc by nc", "SPDX-License-Identifier: (MIT OR GPL-2.0-only WITH Classpath-exception-2.0) AND ISC",
            "SPDX-License-Identifier: (MIT", None, "ccby nc"]
    got = [tuple(r)[1:7] for r in sorted(licenses.scan_licenses(rows_of(spark, docs)).collect())]
    assert got == [(5, 1, 1, 1, "mit", "mit"), (11, 3, 0, 8, "apache-2,cc-by-nc", "apache-2,cc-by-nc"), (16, 0, None, None, "", "gpl-2,isc,mit"),
                   (4, 0, None, None, "", ""), (0, 0, None, None, "", ""), (2, 0, None, None, "", "")]
    assert licenses.evaluate("MIT AND GPL-3.0-only")[0] == licenses.FREEDOM["gpl"] and licenses.evaluate("MIT OR GPL-3.0-only")[0] == 1


@pytest.mark.parametrize("text, labels", [
    ("<!-- SPDX-License-Identifier: MIT -->", "mit"), ("<!--SPDX-License-Identifier: MIT-->", "mit"), ("/* SPDX-License-Identifier: MIT */ int x;", "mit"),
    ("SPDX-License-Identifier: MIT Copyright 2020 X", "mit"), ("It says SPDX-License-Identifier: MIT.", "mit"), ("(SPDX-License-Identifier: MIT) and more", "mit"),
    ("SPDX-License-Identifier: (MIT OR ISC) AND GPL-2.0+ (c) X", "gpl-2,isc,mit"), ("SPDX-License-Identifier: MIT and the text goes on", "mit"),
    ("SPDX-License-Identifier: mit or isc, as you like", "isc,mit"), ("SPDX-License-Identifier: MIT SPDX-License-Identifier: ISC x", "isc,mit"),
    ("SPDX-License-Identifier: MIT\nAND ISC", "mit"), ("SPDX-License-Identifier: (MIT OR\nISC)", ""), ("SPDX-License-Identifier: ) MIT", "")])
def test_licence_expressions_end_where_they_are_complete(text, labels):
    row = licenses.scan_text(text.encode(), licenses.automaton(licenses.NOTICES, licenses.MORE_NOTICES))
    assert row[5] == labels and (row[6] > licenses.UNKNOWN_LICENCE) == bool(labels)


def test_places_of_very_many_notices():
    phrases = licenses.automaton(licenses.NOTICES, licenses.MORE_NOTICES)
    row = licenses.scan_text(b"so " + b"under the MIT license, " * 400_000 + b"end", phrases)
    assert row[:5] == (1_600_002, 400_000, 1, 1_599_997, "mit")


def test_toxicity_of_held_out_texts():
    """The abuse is made up of two invented words."""
    draw = random.Random(6)
    words = ["".join(draw.choices("aeioulnrst", k=draw.randint(2, 8))) for _ in range(300)]
    texts, toxic = [], [i % 3 == 0 for i in range(400)]
    for bad in toxic:
        text = draw.choices(words, k=draw.randint(20, 120))
        for _ in range(3 * bad):
            text.insert(draw.randrange(len(text)), draw.choice(["zorgbag", "wuffelhead"]))
        texts.append(" ".join(text).encode())
    model = toxicity.fit(texts[:300], toxic[:300])
    x = toxicity.Scorer(model.toxic, model.ordinary).features(pa.array(texts[300:]))
    assert np.mean((((x - model.centre) / model.scale @ model.weights[:-1] + model.weights[-1]) > 0) == toxic[300:]) > 0.95
    assert toxicity.fit(texts[:3], [False] * 3) is None


def test_main_text_of_pages(spark):
    page = ("<html><head><title>T t</title><script>var a='</p>'</script></head><body><nav><ul><li><a href='/a'>menu one</a></li></ul></nav><div class=\"ad\">buy this now</div>"
            "<article><h1>A &amp; b</h1><p><b>First\n  line<br>goes on <p>Second</p><div class='comments'>nice words</div>{}</article><footer>&copy; all of us</footer></body></html>")
    pages = spark.createDataFrame([(1, "u", page.format("<p>end</p>")), (2, "u", page.format("")[:330]), (3, "u", None), (4, "u", "")], "page_id long, url string, html string")
    got = {r["page_id"]: r["text"] for r in html.extract_text(pages).collect()}
    assert got[1] == "A & b\n\nFirst line goes on\n\nSecond\n\nend" and got[2].startswith("A & b\n\nFirst line") and got[3] == got[4] == ""


@pytest.mark.parametrize("tag", ['<p class=x">', "<p it's>", '<p "class>', "<p class = 'a>b'>", '<p a="1"b=">">'])
def test_stray_quotes_end_no_text(tag):
    """The tags are damaged on purpose; browsers show the text of all of them."""
    page = f'<body><article>{tag}One two.</p><p class="y">Three four.</p></article></body>'
    assert html.main_text(page, html.learned([])) == "One two.\n\nThree four."


def test_the_sample_has_different_pages_only(spark):
    pages = spark.createDataFrame([(1, "<article>a")] * 50 + [(i, f"<article>{i}") for i in range(20)] + [(99, "no mark"), (None, None)], "page_id long, html string")
    assert len(html.labelled_sample(pages, "page_id", "html", 1000)) == 21
    assert len(html.labelled_sample(pages, "page_id", "html", 5)) == 5 and html.labelled_sample(pages.limit(0), "page_id", "html", 5) == []


@pytest.mark.parametrize("begin, end", [
    ('<body class="has-sidebar">', "</body>"), ('<body><div id="content" class="no-sidebar">', "</div></body>"), ('<body id="menu"><main class="widget">', "</main></body>"),
    ('<body><article class="post comment-open">', "</article></body>"), ('<body><article class="social">', "</article></body>"), ('<body><div data-id="ad">', "</div></body>"),
    ('<body><div class="modal"><main>', "</main></div></body>")])
def test_names_of_the_layout_leave_no_page_empty(begin, end):
    page = f'<html>{begin}<p>All of the text.</p><div class="box ad-3">buy</div><div id="site_footer">about us</div>{end}</html>'
    assert html.main_text(page, html.learned([])) == "All of the text."


@pytest.mark.parametrize("mark", ["article", "main"])
def test_articles_keep_their_links_and_lists(mark):
    """The weights come from made-up pages whose links and lists are all in menus, left out or not."""
    menu = "<ul>" + "<li><a href='/'>menu</a></li>" * 6 + "</ul>"
    sample = [f"<body><nav>{menu}</nav><div>{menu}</div><article><h1>Title</h1><p>{'word ' * 50}</p></article><footer>end</footer></body>"] * 20
    items = [f"item {i}" for i in range(10)]
    linked = "<ul>" + "".join(f"<li><a href='/{i}'>{x}</a></li>" for i, x in enumerate(items)) + "</ul>"
    page = (f"<body><nav>{menu}</nav><div>{menu}</div><{mark}><h1>A headline of eight words stands up here</h1><p><a href='/'>This link</a> begins it.</p>{linked}"
            f"<div class='ad'>buy</div><p>{'more ' * 30}</p>{linked}</{mark}><div>{menu}</div></body>")
    expected = ["A headline of eight words stands up here", "This link begins it.", *items, ("more " * 30).strip(), *items]
    assert html.main_text(page, html.learned(sample)).split("\n\n") == expected


def test_a_page_without_marks_keeps_paragraphs_with_links():
    sample = [f"<body><div><a href='/'>menu</a></div><article><p>{'word ' * 50}</p></article></body>"] * 20
    page = "<body><div><p>One two three.</p><p>Four <a href='/'>five</a> six seven eight nine ten.</p><p>End.</p></div></body>"
    assert html.main_text(page, html.learned(sample)) == "One two three.\n\nFour five six seven eight nine ten.\n\nEnd."


@pytest.mark.parametrize("operator", [substrings.remove_repeats, passages.remove_repeats, simhash.near_duplicates, mixing.mix_sources, licenses.scan_licenses])
def test_an_empty_table_gives_an_empty_result(spark, operator):
    assert operator(rows_of(spark, [])).collect() == []
