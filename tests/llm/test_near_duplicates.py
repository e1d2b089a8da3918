"""Links and components against a comparison of all pairs."""

import random

import pytest

from scorewright.llm import shingle_join
from scorewright.llm.components import components


def shingles(text, words):
    w = (text or "").encode().translate(shingle_join._LOWER).split()
    return frozenset(tuple(w[i:i + words]) for i in range(max(1, len(w) - words + 1))) if w else frozenset()


def brute_force(texts, words, percent):
    sets = [shingles(t, words) for t in texts]
    part = list(range(len(texts)))
    for i in range(len(sets)):
        for j in range(i):
            both = len(sets[i] & sets[j])
            if both and 100 * both >= percent * (len(sets[i]) + len(sets[j]) - both) and part[i] != part[j]:
                low, high = sorted((part[i], part[j]))
                part = [low if p == high else p for p in part]
    return {i: (len(s), p) for i, (s, p) in enumerate(zip(sets, part))}


def copies(seed):
    """Made-up texts: groups of edited copies near the threshold, and texts that share a passage."""
    rng = random.Random(seed)
    draw = lambda n: [f"w{rng.randrange(400)}" for _ in range(n)]
    texts, passage = [], draw(40)
    for _ in range(4):
        original = draw(rng.choice([8, 60, 150]))
        for _ in range(25):
            words = list(original)
            for _ in range(rng.randrange(4)):
                words[rng.randrange(len(words))] = f"new{rng.randrange(9)}"
            texts.append(" ".join(words))
    texts += [" ".join(draw(30) + passage) for _ in range(20)]
    rng.shuffle(texts)
    return texts


@pytest.mark.parametrize("block", [4_000, 5])
def test_components_match_all_pairs(documents, odd_texts, monkeypatch, block):
    monkeypatch.setattr(shingle_join, "BLOCK_NODES", block)  # small blocks leave more to the last step
    texts = odd_texts + copies(block)
    found = shingle_join.near_duplicates(documents(texts), words=4, percent=85).collect()
    assert {r.doc_id: (r.n_shingles, r.component_id) for r in found} == brute_force(texts, 4, 85)


def test_one_row_of_a_group_stays_with_its_columns(documents):
    text = " ".join(f"w{i}" for i in range(80))
    df = documents([text, text + " end", "other text"])
    kept = shingle_join.drop_near_duplicates(df)
    assert kept.columns == df.columns
    assert sorted(r.doc_id for r in kept.collect()) == [0, 2]


def test_one_near_copy_stays_whatever_the_keys(spark):
    """Null and repeated keys, made up for the test."""
    text = " ".join(f"w{i}" for i in range(80))
    df = spark.createDataFrame([(None, text), (4, text + " end"), (4, text + " end"), (4, "other text"), (None, "third text")], "doc_id long, text string")
    kept = shingle_join.drop_near_duplicates(df).collect()
    assert sorted(r.text for r in kept) == ["other text", "third text", text + " end"]


def test_empty_table(documents, spark):
    assert shingle_join.near_duplicates(documents(["a"]).where("false")).count() == 0


def test_components_of_a_long_chain(spark):
    edges = spark.range(1, 60).selectExpr("id as a", "id - 1 as b").unionByName(spark.createDataFrame([(70, 71), (71, 71)], "a long, b long"))
    found = {r.id: r.component for r in components(edges).collect()}
    assert found == {**dict.fromkeys(range(60), 0), 70: 70, 71: 70}
