"""Rule counts equal a plain count over each text; texts unlike the trusted ones are rejected."""

import random
import re

import pytest

from fleetpulse.llm.quality_rules import judge_by_rules

WORD = r"[^\x20\x09-\x0D]+"
DOCS = "doc_id long, text string, score int, n_words string, trusted_id long, bucket int"    # the last four clash


def plain_counts(text):
    text = text or ""
    words = re.findall(WORD, text)
    runs = [tuple(words[i:i + 3]) for i in range(len(words) - 2)]
    covered = {i + k for i, run in enumerate(runs) if runs.count(run) > 1 for k in range(3)}
    lines = [line for line in text.split("\n") if re.search(WORD, line)]
    return (len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)), len(lines) - len(set(lines)), len(covered))


def made_up_text(seed):
    r = random.Random(seed)
    return "".join(r.choice(["a", "b", "é", "𝒳 ", "a b c ", " ", "\n", "\n", "a b\n", " ", "#", "<\t", "\r\n", "\x1f"])
                   for _ in range(r.choice([0, 1, 5, 60, 200])))


@pytest.fixture(scope="module")
def texts():
    return [None, "", " \n\n ", "\n", "a", "a a a a", "x y z x y z", "x\nx\nX\nx ", *map(made_up_text, range(150))]


def test_counts_equal_a_plain_count(spark, texts):
    docs = spark.createDataFrame([(i, t, 1, "n", 2, 3) for i, t in enumerate(texts)], DOCS)
    none = spark.createDataFrame([], "doc_id long")
    found = {r.doc_id: r for r in judge_by_rules(docs, none).collect()}
    assert len(found) == len(texts)
    for i, text in enumerate(texts):
        r, counts = found[i], plain_counts(text)
        assert (r.n_words, r.word_chars, r.n_symbols, r.n_dup_lines, r.n_repeat_words) == counts, repr(text)
        assert r.base_failed == (counts[0] < 50 or 100 * counts[4] > 50 * counts[0])
        assert r.kept == (not r.base_failed) and r.score == 0       # nobody is trusted, so all texts are alike
    assert judge_by_rules(docs.where("false"), none).count() == 0


def test_long_and_repeated_texts(spark):
    words = [f"w{random.Random(i).randrange(10 ** 6)}" for i in range(200_000)]
    long = " ".join(words)
    docs = spark.createDataFrame([(1, long), (1, long), (2, "y" * 3_000_000), (None, "a b c " * 100)], "doc_id long, text string")
    found = judge_by_rules(docs, docs.select("doc_id")).collect()
    assert [r.n_words for r in found if r.doc_id == 1] == [200_000] * 2
    assert {r.n_repeat_words for r in found if r.doc_id is None} == {300}
    assert [r.word_chars for r in found if r.doc_id == 2] == [3_000_000]


def test_texts_unlike_the_trusted_ones_are_rejected(spark):
    # Made-up languages: the trusted documents use the first vocabulary only.
    good, bad = [[f"{letter}{i}" for i in range(500)] for letter in "gb"]
    rows = [(i, " ".join(random.Random(i).choices(bad if i % 5 == 0 else good, k=80 + i))) for i in range(300)]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    trusted = docs.where("doc_id % 5 <> 0 and doc_id < 150").select("doc_id")
    kept = {r.doc_id for r in judge_by_rules(docs, trusted).where("kept").collect()}
    assert kept == {i for i in range(300) if i % 5}
