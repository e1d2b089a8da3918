"""Mixing sources: targets, repetition and sampling. All documents are made up for the tests."""

import collections
import random

import pytest

from scorewright.llm import source_mixing


def reference_targets(sizes, weights, share, most):
    """Share out the words source by source, handing on what goes beyond a limit."""
    left, free, targets = share * sum(sizes.values()), {s for s in sizes if weights.get(s)}, dict.fromkeys(sizes, 0.0)
    while free:
        level = left / sum(weights[s] for s in free)
        full = {s for s in free if weights[s] * level >= most * sizes[s]}
        for s in full or free:
            targets[s] = most * sizes[s] if full else weights[s] * level
        if not full:
            break
        left -= sum(targets[s] for s in full)
        free -= full
    return targets


@pytest.fixture(scope="module")
def corpus(spark):
    rng = random.Random(5)
    rows = [(i, rng.choice(["a", "a", "a", "B", "é", None, "c", "d"]), None if i % 50 == 0 else " \t".join(["w"] * int(rng.paretovariate(1.1) * 5 % 900)))
            for i in range(3000)] + [(3500, "a", "same text")] * 5 + [(None, "tiny", "one two three")] + [(4000, "blank", "")]
    return spark.createDataFrame(rows, "doc_id long, source string, text string").selectExpr("*", "text as size", "doc_id as position")


def test_targets_and_copies(corpus):
    weights = source_mixing.cyclic_weights(corpus, [5, 2, 1])
    given = {r.source: r.weight for r in weights.collect()}
    assert given == {"B": 5, "a": 2, "blank": 1, "c": 5, "d": 2, "tiny": 1, "é": 5, None: 2}
    found = source_mixing.count_copies(corpus, weights, share=1.5)
    rows = found.collect()
    assert len(rows) == corpus.count() and sorted(map(repr, rows)) == sorted(map(repr, source_mixing.count_copies(corpus.repartition(3), weights, share=1.5).collect()))
    sizes, largest, home = collections.Counter(), collections.Counter(), {}
    for r in corpus.collect():
        n = len((r.text or "").split())
        sizes[r.source] += n
        largest[r.source] = max(largest[r.source], n)
        home[r.doc_id] = r.source
    targets = reference_targets(sizes, given, 1.5, 2)
    assert sum(targets.values()) == pytest.approx(1.5 * sum(sizes.values()))
    taken = collections.Counter()
    for r in rows:
        source = home[r.doc_id]
        assert (r.source_size, r.target) == (sizes[source], pytest.approx(targets[source])) and 0 <= r.copies <= 2
        taken[source] += r.size * r.copies
    for source, target in targets.items():
        assert abs(taken[source] - target) <= largest[source] + 1e-6


def test_every_document_has_the_same_chance(corpus):
    """Over many seeds, documents of any size are taken as often as the rate says."""
    docs = corpus.where("source = 'a'").limit(60)
    weights = source_mixing.cyclic_weights(docs, [1])
    times = collections.Counter()
    for seed in range(12):
        for r in source_mixing.count_copies(docs, weights, share=0.5, seed=seed).collect():
            times[r.doc_id] += r.copies
            assert r.copies in (0, 1)
    assert sum(times.values()) == pytest.approx(12 * 30, abs=12) and max(times.values()) < 12


def test_the_mix_repeats_whole_rows(corpus):
    weights = source_mixing.cyclic_weights(corpus, [5, 2, 1])
    copies = sum(r.copies for r in source_mixing.count_copies(corpus, weights, share=1.5).collect())
    mixed = source_mixing.mix(corpus, weights, share=1.5)
    assert mixed.columns == [*corpus.columns, "copy"] and mixed.count() == copies
    assert mixed.drop("copy").exceptAll(corpus).exceptAll(corpus).count() == 0
    nothing = corpus.where("false")
    assert source_mixing.mix(nothing, source_mixing.cyclic_weights(nothing, [1])).count() == 0
    assert source_mixing.mix(corpus, weights.where("false")).count() == 0
