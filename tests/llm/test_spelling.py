"""Spelling variants against brute force on made-up words, long, short, repeated and foreign ones among them."""

import random

import numpy as np

from parcelmart.llm.spelling import CountTrie, Letters, one_letter_apart, spelling_variants


def distance(a, b):
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        row, last = [i], row
        for j, y in enumerate(b, 1):
            row.append(min(row[-1] + 1, last[j] + 1, last[j - 1] + (x != y)))
    return row[-1]


def made_up(r, n, least=0):
    words = ["".join(r.choices("aabcé", k=r.randrange(least, 9))) for _ in range(n)]
    long = "".join(r.choices("xyzж", k=60))
    words += [long, long[1:], long[:30] + "q" + long[31:], long + "q", long[2:], "anan" * 7, "anan" * 7 + "a", "an" * 13]
    return list(dict.fromkeys(words))


def test_search_finds_all_words_one_letter_apart():
    r = random.Random(4)
    for least in (0, 6):
        words = made_up(r, 250, least)
        expected = {(a, b) for a in words for b in words if distance(a, b) == 1}
        trie = CountTrie(words)
        assert {(words[i], trie.words[j]) for i, j in trie.near(words)} == expected
        assert {(a, b) for a in words for b in words if one_letter_apart(a, b)} == expected
        letters = Letters(words)
        mine, theirs = np.indices((len(words), len(words))).reshape(2, -1)
        near = letters.one_apart(mine, letters, theirs)
        assert {(words[i], words[j]) for i, j in zip(mine[near], theirs[near])} == expected


def test_variants_lead_to_their_root(spark):
    n = {"separate": 1000, "seperate": 60, "seperete": 5, "seperet": 2, "separated": 101, "unrelated": 9, "separatex": 1, "short": 50, "sepxrate": 60, "sepyrate": 100}
    rows = [(w, 0) for w, times in n.items() for _ in range(times)] + [(None, 0)] * 3
    words = spark.createDataFrame(rows, "root string, n int")
    found = {r.word: tuple(r)[1:] for r in spelling_variants(words, "root").collect()}
    near = {w: [x for x in n if x != "separatex" and len(x) > 6 and distance(w, x) == 1] for w in n}
    forms = {"seperate": "separate", "seperete": "seperate", "sepxrate": "separate", "sepyrate": "separate"}
    kept = [w for w in n if w not in ("separatex", "short")]
    assert found == {
        w: (forms.get(w), "separate" if w in forms else w, n[w], len(near[w]), n[forms[w]] if w in forms else None) for w in kept
    }
    assert spelling_variants(words.limit(0), "root").count() == 0
