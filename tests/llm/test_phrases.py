"""Phrase mining against plain counting, on texts made up here."""

import random
import re
from collections import Counter

import pytest

from strata.llm import phrases


def plain_count(docs, longest, least, absorbed, top):
    counts, total = Counter(), Counter()
    for lang, text in docs:
        lang = lang or "und"
        text = re.sub("[A-Z]+", lambda m: m[0].lower(), text or "")
        for piece in re.split(r"[.,;:!?\x0A-\x0D]", text):
            words = re.findall(r"[^\x20\x09]+", piece)
            total[lang] += len(words)
            counts.update((lang, *words[i:i + k]) for k in range(1, longest + 1) for i in range(len(words) - k + 1))
    found = {}
    for (lang, *words), a in counts.items():
        if len(words) < 2 or a < least:
            continue
        longer = [n for (other, *w), n in counts.items() if other == lang and n >= least and len(w) > len(words)
                  and any(w[i:i + len(words)] == words for i in range(len(w)))]
        if any(100 * n >= absorbed * a for n in longer):
            continue
        cuts = [(10 ** 6 * a * a // (counts[lang, *words[:k]] * counts[lang, *words[k:]]), k) for k in range(1, len(words))]
        score, k = min(cuts)
        found.setdefault(lang, []).append(
            (-score, -a, " ".join(words).encode(), counts[lang, *words[:k]], counts[lang, *words[k:]]))
    return {(lang, rank, phrase.decode(), -a, left, right, total[lang], -score)
            for lang, rows in found.items() for rank, (score, a, phrase, left, right) in enumerate(sorted(rows)[:top], 1)}


@pytest.fixture(scope="module")
def docs():
    rng = random.Random(5)
    words = ["the", "The", "red", "fox", "é", "É", "x\x00", "\x0eb", "big", "of", "漢"]
    ends = [" ", " ", " ", "  ", "\t", ". ", ",", "\n", "! "]
    made = [(rng.choice(["en", "de", None]), "".join(rng.choice(words) + rng.choice(ends) for _ in range(rng.randint(0, 60))))
            for _ in range(150)]
    return [*made, *made[:20], ("und", "a b c " * 40), ("en", None), ("fr", ""), ("fr", "w" * 5000 + " " + "w" * 5000)]


@pytest.mark.parametrize("longest,top,held", [(3, 2000, phrases.HELD), (4, 15, 100)])
def test_phrases_equal_plain_counting(spark, docs, longest, top, held, monkeypatch):
    monkeypatch.setattr(phrases, "HELD", held)
    rows = spark.createDataFrame([(lang, text, 1) for lang, text in docs], "lang string, text string, n int").repartition(3)
    got = phrases.mine_phrases(spark, rows, longest=longest, top=top).collect()
    assert {tuple(r) for r in got} == plain_count(docs, longest, 10, 50, top) and len(got) > 20


def test_filter_of_one_word_lets_all_through(spark, docs, monkeypatch):
    monkeypatch.setattr(phrases, "FILTER_BITS", 64)
    rows = spark.createDataFrame(docs, "lang string, text string")
    assert {tuple(r) for r in phrases.mine_phrases(spark, rows).collect()} == plain_count(docs, 3, 10, 50, 2000)


def test_no_documents(spark):
    assert phrases.mine_phrases(spark, spark.createDataFrame([], "lang string, text string")).count() == 0
