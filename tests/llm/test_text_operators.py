"""Operators that treat each text on its own or by its bytes: laws, round trips, brute force."""

import hashlib
import random
import re
import time

import numpy as np
import pytest

from scorewright.llm import (decontamination, exact_dedup, html_text, license_scan, line_dedup, piece_encoding, pieces, sharding,
                             token_counts, toxicity)
from scorewright.llm.automaton import words_of


@pytest.fixture(scope="module")
def model():
    return pieces.load_pieces()


def test_shards_are_contiguous_and_balanced(documents, odd_texts):
    texts = odd_texts + ["t" * (i % 50) for i in range(600)]
    rows = sorted(sharding.assign_shards(documents(texts), 4).collect(), key=lambda r: r.doc_id)
    sizes = [len((t or "").encode()) + 1 for t in texts]
    assert [r.size for r in rows] == sizes
    assert [r.shard for r in rows] == sorted(r.shard for r in rows)
    for s in range(4):
        inside = [r for r in rows if r.shard == s]
        assert [r.slot for r in inside] == list(range(len(inside)))
        assert abs(sum(r.size for r in inside) - sum(sizes) / 4) <= max(sizes)


def test_shards_of_an_empty_table(documents):
    assert sharding.assign_shards(documents(["a"]).where("false"), 4).count() == 0


def test_copies_match_grouping_by_text(documents, odd_texts, monkeypatch):
    monkeypatch.setattr(exact_dedup, "FILTER_ROWS", 8)  # several filters
    texts = odd_texts + ["same text", "same  text", "sametext\n"] * 30 + [f"t{i}" for i in range(40)]
    groups = {}
    for i, t in enumerate(texts):
        groups.setdefault(re.sub("[\x20\x09-\x0d]", "", t or ""), []).append(i)
    expected = {}
    for text, ids in groups.items():
        keep = min(ids, key=lambda i: (-len(texts[i] or ""), i))
        for i in ids:
            expected[i] = (keep, len(ids), i == keep, hashlib.sha256(text.encode()).hexdigest())
    found = exact_dedup.duplicate_groups(documents(texts)).collect()
    assert {r.doc_id: (r.keep_id, r.group_size, r.kept, r.text_sha256) for r in found} == expected
    kept = exact_dedup.drop_copies(documents(texts))
    assert {r.doc_id for r in kept.collect()} == {i for i, e in expected.items() if e[2]}


#: Keys that are null or repeated, made up for the tests.
BAD_KEYS = "doc_id long, text string"


def test_one_copy_stays_whatever_the_keys(spark):
    df = spark.createDataFrame([(None, "a b"), (7, "a b"), (3, "ab"), (5, "c"), (5, "c"), (5, "d"), (None, "e"), (None, "e")], BAD_KEYS)
    found = exact_dedup.duplicate_groups(df).collect()
    assert sorted((r.keep_id or 0, r.group_size, r.kept) for r in found) == [
        (0, 2, False), (0, 2, True), (5, 1, True), (5, 2, False), (5, 2, True), (7, 3, False), (7, 3, False), (7, 3, True)]
    kept = [tuple(r) for r in exact_dedup.drop_copies(df).collect()]
    assert sorted(kept, key=str) == sorted([(7, "a b"), (5, "c"), (5, "d"), (None, "e")], key=str)


def test_contaminated_rows_go_whatever_their_keys(spark):
    df = spark.createDataFrame([(None, "x the test item"), (1, "the test item"), (1, "clean"), (None, "clean too"), (2, None)], BAD_KEYS)
    kept = decontamination.remove_benchmark(df, spark.createDataFrame([(1, "the test item")], "item_id long, text string"))
    assert {r.text for r in kept.collect()} == {"clean", "clean too", None}


def test_benchmark_passages_are_cut_out_of_long_texts(documents, spark):
    """The second text holds an item inside an item, which only the first cut brings together."""
    own = "Ünique, own words -- " * 40
    texts = [f"{own}(The test: ITEM!) {own}", f"{own}the test the test item item {own}", f" {own}\n", "the test item", None]
    items = spark.createDataFrame([(1, "the test item")], "item_id long, text string")
    found = decontamination.remove_benchmark(documents(texts, extra=False), items, n_chars="n_chars").collect()
    assert {r.doc_id: r.text for r in found} == {0: f"{own}(!) {own}", 1: f"{own} {own}", 2: texts[2], 4: None}
    assert all(r.n_chars == len(r.text or "") for r in found)


def test_toxic_rows_go_whatever_their_keys(spark, monkeypatch):
    """Scores are given here: the model is not what is tested."""
    monkeypatch.setattr(toxicity, "fit", lambda *_: None)
    monkeypatch.setattr(toxicity, "score", lambda df, model, key, text: df.selectExpr(key, f"if({text} like 'bad%', 0.9, 0.1D) as score"))
    df = spark.createDataFrame([(None, "bad"), (1, "bad too"), (1, "good"), (None, "fine"), (2, None)], BAD_KEYS)
    assert {r.text for r in toxicity.drop_toxic(df, None).collect()} == {"good", "fine", None}


def test_encoding_round_trip_and_counts(documents, odd_texts, model):
    texts = odd_texts + ["The quick brown fox, 12 times (or more)!"]
    encoded = piece_encoding.encode(documents(texts), model)
    assert {r.doc_id: r.text for r in piece_encoding.decode(encoded, model).collect()} == {i: t or "" for i, t in enumerate(texts)}
    counts = {r.doc_id: r.n_tokens for r in token_counts.count_tokens(documents(texts), model).collect()}
    assert counts == {r.doc_id: len(r.token_ids) for r in encoded.collect()}


def test_lattice_and_trie_agree_with_the_best_path_of_all(spark, model):
    """Compare with every segmentation of short units."""
    units = [" the", " token", "ization", " x1y2", " ...", "abcab"]

    def every(text):
        if not text:
            yield 0.0, []
        for i in range(1, len(text) + 1):
            if text[:i] in model.scores:
                for s, rest in every(text[i:]):
                    yield model.scores[text[:i]] + s, [text[:i], *rest]

    best = {u: max(every(u))[0] for u in units}
    name = {i: p for p, i in model.ids.items()}
    found = piece_encoding.encode_units(spark.createDataFrame([(u,) for u in units], "unit string"), model).collect()
    assert len(found) == len(units)
    counts = token_counts.terminal_counts(units, model)
    for row in found:
        assert sum(model.scores[name[i]] for i in row.ids) == pytest.approx(best[row.unit])
        assert row.ids == pieces.best_path(row.unit, model)
        assert counts[row.unit] == len(row.ids)


def test_boilerplate_is_judged_per_site(spark):
    rows = [(i, "big" if i < 100 else None, f"menu\nown {i}\n\nrare" if i % 20 == 0 else f" menu \nown {i}\n") for i in range(110)]
    rows += [(200, "small", "menu\nown"), (201, "big", None), (202, "big", "")]
    df = spark.createDataFrame(rows, "doc_id long, source string, text string")
    found = {r.doc_id: r for r in line_dedup.drop_boilerplate(df, max_share=0.2, min_pages=5).collect()}
    assert (found[0].text, found[0].n_lines, found[0].n_dropped) == ("own 0\n\nrare", 4, 1)
    assert found[105].text == "own 105\n"  # pages without a source are one site
    assert found[200].text == "menu\nown"  # too few pages to judge
    assert found[201].text is None and found[202].text == ""


def test_a_line_on_some_pages_in_a_hundred_is_boilerplate(spark):
    rows = [(i, "site", f"own {i}" + "\nadvert" * (i % 50 == 0) + "\nquote" * (i % 200 == 0)) for i in range(1000)]
    found = {r.doc_id: r.text for r in line_dedup.drop_boilerplate(spark.createDataFrame(rows, "doc_id long, source string, text string")).collect()}
    assert (found[0], found[50]) == ("own 0\nquote", "own 50")


def test_toxicity_finds_unseen_misspellings(documents, spark):
    """Made-up insults; the misspelled ones are not in the training texts."""
    rng = random.Random(3)
    talk = lambda n: [rng.choice(["green", "river", "house", "walks", "table", "seven", "quiet", "paper"]) for _ in range(n)]
    insult = lambda: [rng.choice(["blockhead", "nitwitted", "scoundrel"])]
    texts = [" ".join(talk(20) + (insult() if i % 3 == 0 else []) + talk(20)) for i in range(300)]
    labels = spark.createDataFrame([(i, int(i % 3 == 0)) for i in range(300)], "doc_id long, toxic int")
    model = toxicity.fit(documents(texts), labels)
    new = [" ".join(talk(900) + ["blockheadz"] + talk(900)), " ".join(talk(1800)), None, ""]
    scores = [r.score for r in sorted(toxicity.score(documents(new), model).collect(), key=lambda r: r.doc_id)]
    assert scores[0] >= 0.5 > scores[1] and scores[2:] == [0, 0]
    assert toxicity.fit(documents(texts), labels.where("toxic = 0")) is None
    assert {r.score for r in toxicity.score(documents(new), None).collect()} == {0.0}


def test_license_places_and_spans(documents):
    texts = ["Released under the MIT License. under the mit license", "See CC-BY-NC; Apache License, version 2!", None, "no licence",
             "x " + license_scan.WORDINGS[2][1].replace("with or without", "with, maybe without"),
             "This work is licensed under the GNU General Public License, version 3."]
    found = sorted(license_scan.scan_licenses(documents(texts)).collect(), key=lambda r: r.doc_id)
    assert [(r.n_base, r.first_word, r.last_word, r.base_labels) for r in found[:4]] == [
        (2, 1, 5, "mit"), (2, 1, 4, "apache-2,cc-by-nc"), (0, None, None, ""), (0, None, None, "")]
    assert [r.labels for r in found[3:]] == ["", "bsd", "gpl-3"]
    assert found[4].spans[0].start == 1 and found[4].score < 1


def test_pages_take_time_in_proportion_to_their_length():
    began = time.perf_counter()
    read = lambda page: html_text.render(html_text.parse(page))
    assert read("<div>" * 100_000 + "deep") == "deep"
    assert read("<p>" + "<b>" * 50_000 + "</i>" * 50_000 + "x") == "x"
    assert read("<table><tr><td>" + "<b>" * 50_000 + "<div>" * 50_000 + "y") == "y"
    assert read("a" + "<a " * 350_000).startswith("a<a <a")
    for cut_off in ('<a ">"', "<a \"'>'\" ", '<a ">" \'', "<a <b "):  # tags whose quotes or ends are missing
        assert read(cut_off * 100_000 + '">').startswith("<a ")
    assert read("<" + "a" * 1_000_000 + ' ">').startswith("<aa")
    assert time.perf_counter() - began < 30


def test_cells_over_several_columns(documents):
    page = "<table><tr><td colspan=2>ab<td>c<tr><td>1<td>2<td>3</table>"
    assert html_text.render(html_text.parse(page)).split("\n") == ["ab     c", "1   2  3"]


def test_sibling_licenses_are_told_apart(documents):
    """Every notice gets its own label and no other; a version without a wording gets none."""
    texts = [f"Copyright 2020.\n{text}." for _, text in license_scan.WORDINGS]
    texts += ["licensed under the GNU General Public License, version 1", license_scan.WORDINGS[4][1].replace("version 3", "version 7")]
    found = sorted(license_scan.scan_licenses(documents(texts)).collect(), key=lambda r: r.doc_id)
    assert [r.labels for r in found] == [label for label, _ in license_scan.WORDINGS] + ["", ""]


def test_base_phrases_match_brute_force(documents):
    rng = random.Random(4)
    vocabulary = ["under", "the", "MIT", "license", "apache", "version", "2", "cc", "by", "nc", "-", "é"]
    texts = [" ".join(rng.choices(vocabulary, k=rng.randrange(60))) for _ in range(80)]
    texts += ["under the MIT-License, cc by nc; Under The mit LICENSE"] * 2
    for r in license_scan.scan_licenses(documents(texts)).collect():
        words = re.findall("[^\x00-\x2f\x3a-\x60\x7b-\x7f]+", re.sub("[A-Z]", lambda m: m[0].lower(), texts[r.doc_id]))
        places = [(i, label) for phrase, label in license_scan.BASE_PHRASES.items() for i in range(len(words))
                  if words[i:i + len(phrase.split())] == phrase.split()]
        assert (r.n_words, r.n_base, r.base_labels) == (len(words), len(places), ",".join(sorted({label for _, label in places})))
        assert (r.first_word, r.last_word) == ((min(places)[0], max(places)[0]) if places else (None, None))


@pytest.mark.parametrize("part_bytes", [decontamination.PART_BYTES, 12])
def test_overlap_matches_comparing_all_windows(documents, spark, odd_texts, monkeypatch, part_bytes):
    monkeypatch.setattr(decontamination, "PART_BYTES", part_bytes)  # small parts take several passes and cut long items
    rng = random.Random(2)
    draw = lambda n: " ".join(rng.choice("abc") for _ in range(n))
    items = [(i, draw(rng.randrange(1, 9))) for i in range(12)] + [(20, None), (21, "--"), (None, "a b c")]
    texts = odd_texts[:10] + [draw(rng.randrange(40)) for _ in range(60)]
    found = decontamination.find_contamination(documents(texts), spark.createDataFrame(items, "item_id long, text string"), window=4)
    for r in found.collect():
        words, hit, names = words_of((texts[r.doc_id] or "").encode()), set(), set()
        for k, text in items:
            item = words_of((text or "").encode())
            n = min(4, len(item))
            for i in range(len(words) - n + 1 if n else 0):
                if any(words[i:i + n] == item[j:j + n] for j in range(len(item) - n + 1)):
                    hit |= set(range(i, i + n))
                    names |= {str(k)} if k is not None else set()
        assert (r.n_words, r.n_hit, r.n_items) == (len(words), len(hit), len(names))
        assert r.items_sha256 == hashlib.sha256(",".join(sorted(names)).encode()).hexdigest()
        assert {w for s in r.spans for w in range(s.start, s.end)} == hit


@pytest.mark.parametrize("page, text", [
    ("<p>One <b>two</b>\n three<p>four", "One two three\n\nfour"),
    ("<ul><li>a<li>b<ol start=3><li>x</ol></ul>", "- a\n- b\n  3. x"),
    ("<table><tr><th>Name<th>N<tr><td>Ann<td>12</table>", "Name  N\nAnn   12"),
    ("a<script>b</script><i style='display: none'>c</i><i hidden>d</i><i class='x hidden y'>e</i>", "ae"),
    ("<div style='visibility: hidden'>a<b style='visibility: visible'>b</b>c</div>d", "b\nd"),
    ("<ul style='visibility:hidden'><li>a<li style='visibility:visible'>b</ul>", "- b"),
    ("<div style='display:none'>a<b style='visibility:visible'>b</b></div>d", "d"),
    ("<pre>a\n  b</pre>1 &lt; 2 < 3", "a\n  b\n\n1 < 2 < 3"),
    ("<html><head><title>T</title><p>Hello", "Hello"), ("<head> <meta charset=x>\n<style>b</style>Plain</head> text", "Plain text"),
    ("", ""), ("<div>" * 5000 + "deep", "deep"), ("<p title=\"cut off", "<p title=\"cut off"),
])
def test_page_text(page, text):
    assert html_text.render(html_text.parse(page)) == text


def test_pages_keep_their_rows(spark):
    df = spark.createDataFrame([(1, None), (2, "<b>x"), (3, "")], "page_id long, html string")
    assert {r.page_id: r.text for r in html_text.extract_text(df).collect()} == {1: None, 2: "x", 3: ""}


def test_grams_stay_inside_their_text():
    weights = np.zeros(2**toxicity.BUCKET_BITS + 1, "f4")
    both = toxicity.Grams([b"alpha beta", b"", b"gamma"])
    weights[both.inside(2, 2)] = 1
    score, _ = both.worst(weights)
    assert score[1] == -np.inf and score[2] == 1 and score[0] < 0.5
