"""Spelling variants against a brute-force version, on words made up for the tests."""

import itertools
import random
from collections import Counter

import pytest

from factloom.llm.spelling import disjoint_pair, near_words, spelling_variants, words_of


def one_apart(a, b):
    if len(a) > len(b):
        a, b = b, a
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) == 1
    return len(b) - len(a) == 1 and any(b[:i] + b[i + 1 :] == a for i in range(len(b)))


def made_up_words(letters, seed, roots=60, copies=12):
    rng = random.Random(seed)
    words = set()
    for _ in range(roots):
        word = "".join(rng.choices(letters, k=rng.randrange(7, 12)))
        for _ in range(copies):
            words.add(word)
            at = rng.randrange(len(word))
            word = rng.choice([word[:at] + word[at + 1 :], word[:at] + rng.choice(letters) + word[at:], word[:at] + rng.choice(letters) + word[at + 1 :]])
            if len(word) < 4:
                break
    return sorted(words | {"a" * 40, "a" * 41, "a" * 39 + "b", "ab" * 20, "ab" * 20 + "a"})


@pytest.mark.parametrize("letters,seed", [("ab", 1), ("abc", 2), ("abcdefgé÷ßÀ", 3)])
def test_near_words_equal_brute_force(spark, letters, seed):
    words = made_up_words(letters, seed)
    found = near_words(spark.createDataFrame([(w, 2) for w in words], "word string, n long")).collect()
    expected = {(a, b) for a, b in itertools.permutations(words, 2) if one_apart(a, b)}
    assert len(found) == len(expected) and {(r["word"], r["near"]) for r in found} == expected


def test_variants_equal_brute_force(spark):
    rng = random.Random(5)
    words = made_up_words("abcde", 4, roots=25)
    rows = [w for w in words for _ in range(rng.choice([1, 2, 3, 25, 300]))]
    chain = ["letters" + end for end in ("x", "xy", "xyz", "xyzz")]
    rows += [w for w, n in zip(chain, (2, 20, 200, 2000)) for _ in range(n)] + ["short"] * 9 + [None]
    found = {r["word"]: r.asDict() for r in spelling_variants(spark.createDataFrame([(w, 1) for w in rows], "word string, n int")).collect()}
    count = {w: n for w, n in Counter(rows).items() if w and len(w) >= 7 and n >= 2}
    forms = {}
    for word, n in count.items():
        near = sorted((-count[w], w) for w in count if one_apart(word, w))
        forms[word] = near[0][1] if near and -near[0][0] >= 10 * n else None
        assert found[word]["n"] == n and found[word]["n_near"] == len(near)
        assert found[word]["form"] == forms[word] and found[word]["form_n"] == (count[forms[word]] if forms[word] else None)
    assert found.keys() == count.keys()
    for word in count:
        root = word
        while forms[root]:
            root = forms[root]
        assert found[word]["root"] == root
    assert found["lettersx"]["root"] == "lettersxyzz"


def test_words_are_whole_runs_of_letters(spark):
    texts = [(1, "ÀBCDEFGh1abcdefg shorts"), (2, None), (3, ""), (4, "x" * 3000 + "-Zwölfter"), (None, "nothing")]
    found = words_of(spark.createDataFrame(texts, "doc_id long, text string")).collect()
    assert sorted((r[1], r[0]) for r in found) == sorted([("Àbcdefgh", 1), ("abcdefg", 1), ("x" * 3000, 4), ("zwölfter", 4), ("nothing", None)])


def test_pairs_do_not_overlap():
    assert disjoint_pair([(0, 1), (1, 9), (2, 5)]) == (0, 2)
    assert disjoint_pair([(0, 7), (1, 1), (5, 1)]) == (1, 5)
    assert disjoint_pair([(0, 1), (3, 5), (4, 2)]) == (0, 4)


def test_no_words(spark):
    assert spelling_variants(spark.createDataFrame([(None,)], "word string")).collect() == []
