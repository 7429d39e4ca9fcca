import random

import numpy as np
from pyspark.sql import functions as F

from souk.llm.near_dedup import near_duplicate_classes, signatures, with_similar_sketches
from souk.llm.words import words_of


def shingles(text):
    words = words_of(text)
    size = min(5, len(words))
    return {tuple(words[i : i + size]) for i in range(len(words) - size + 1)} if words else set()


def brute_force(rows):
    """Classes by comparing every pair of texts."""
    sets = {i: shingles(t) for i, t in rows if i is not None}
    top = {i: i for i in sets}

    def find(i):
        while top[i] != i:
            i = top[i]
        return i

    for i in sets:
        for j in sets:
            if i < j and sets[i] and sets[j] and len(sets[i] & sets[j]) >= 0.8 * len(sets[i] | sets[j]):
                a, b = sorted((find(i), find(j)))
                top[b] = a
    return {i: find(i) for i in sets}


def edited(rng, words, n):
    words = list(words)
    for _ in range(n):
        words[rng.randrange(len(words))] = f"new{rng.randrange(10**6)}"
    return " ".join(words)


def test_matches_comparing_all_pairs(documents):
    rng = random.Random(9)
    vocabulary = [f"w{i}" for i in range(400)]
    rows = []
    for group in range(14):
        base = rng.choices(vocabulary, k=rng.choice([8, 120, 200, 900]))
        for _ in range(rng.choice([1, 1, 2, 5, 25])):
            rows.append((len(rows), edited(rng, base, rng.choice([0, 0, 1, 2, 3, 60]))))
    shared = " ".join(rng.choices(vocabulary, k=60))
    rows += [(1000 + i, shared + " " + " ".join(rng.choices(vocabulary, k=90))) for i in range(15)]
    rows += [(2000, None), (2001, ""), (2002, ""), (2003, "?!"), (2004, "two words"), (2005, "Two, words!"), (None, "w1 w2")]
    out = near_duplicate_classes(documents(rows, a=F.lit(1), band=F.lit("x"), lead=F.lit(2))).collect()
    assert len(out) == len(rows)
    assert {r.doc_id: r.class_id for r in out if r.doc_id is not None} == brute_force(rows)


def test_chains_of_edits_stay_whole(documents):
    """Only neighbours in a chain are similar, so each lost link would split its class."""
    rng = random.Random(4)
    ids = rng.sample(range(10_000), 20 * 15)
    rows = []
    for _ in range(20):
        words = [f"w{rng.randrange(10**6)}" for _ in range(300)]
        for step in range(15):
            for place in range(step * 20, step * 20 + 20, 5):
                words[place] = f"new{rng.randrange(10**6)}"
            rows.append((ids.pop(), " ".join(words)))
    out = {r.doc_id: r.class_id for r in near_duplicate_classes(documents(rows)).collect()}
    expected = brute_force(rows)
    assert len(set(expected.values())) == 20
    assert out == expected


def test_pairs_among_pages_of_one_template_are_found(documents):
    """Unrelated pages are 0.76 alike, so each band holds hundreds of classes."""
    rng = random.Random(6)
    template = [f"t{i}" for i in range(350)]

    def page(own):
        return " ".join(template + own)

    rows, pairs = [], {}
    ids = rng.sample(range(100_000), 1200)
    for _ in range(300):
        own = [f"w{rng.randrange(10**9)}" for _ in range(54)]
        near = own[:16] + [f"w{rng.randrange(10**9)}" for _ in range(38)]
        one, other = sorted((ids.pop(), ids.pop()))
        rows += [(one, page(own)), (other, page(near))]
        pairs[other] = one
    rows += [(i, page([f"w{rng.randrange(10**9)}" for _ in range(54)])) for i in ids]
    out = {r.doc_id: r.class_id for r in near_duplicate_classes(documents(rows)).collect()}
    assert out == {i: pairs.get(i, i) for i, _ in rows}


def test_crowded_bands_give_a_row_per_document_and_not_per_pair():
    """600 classes with equal sketches meet in two bands: 180,000 pairs each, but one group of 600."""
    ids, zeros = np.tile(np.arange(600), 2), np.zeros(1200, np.int64)
    rows = {
        "band": np.repeat([7, 8], 600), "one": zeros, "other": zeros, "doc_id": ids, "class_id": ids,
        "size": zeros + 300, "sketch_low": zeros - 1, "sketch_high": zeros,
    }
    doc_id, class_id, group = with_similar_sketches(rows, 0.8)
    assert doc_id.tolist() == class_id.tolist() == ids.tolist()
    assert len(set(group.tolist())) == 1


def test_signatures_estimate_similarity():
    common, left, right = (np.arange(a, b, dtype=np.uint64) for a, b in ((0, 700), (1000, 1150), (2000, 2150)))
    one, other = signatures([np.concatenate([common, left]), np.concatenate([common, right])], 4000)
    assert abs((one == other).mean() - 0.7) < 0.03


def test_repeated_passages_do_not_lower_the_estimate():
    common, left, right = (np.arange(a, b, dtype=np.uint64) for a, b in ((0, 820), (1000, 1090), (2000, 2090)))
    repeated = np.tile(common[:410], 19)
    one, other = signatures([np.concatenate([common, left, repeated]), np.concatenate([common, right])], 4000)
    assert abs((one == other).mean() - 0.82) < 0.03


def test_empty_table(documents):
    assert near_duplicate_classes(documents([])).count() == 0
