"""Edited passages against a plain edit-distance table, and repetitive or very long texts. All texts are made up."""

import random
import time

import pyarrow as pa

from fleetpulse.llm.benchmark_overlap import build_index, find_items


def fewest_edits(item, text):
    """Edits that turn ``item`` into some part of ``text``, by the whole table."""
    row = [0] * (len(text) + 1)
    for i, c in enumerate(item, 1):
        new = [i]
        for j, d in enumerate(text, 1):
            new.append(min(row[j - 1] + (c != d), row[j] + 1, new[-1] + 1))
        row = new
    return min(row)


def edited(text, edits, rng):
    letters = list(text)
    for _ in range(edits):
        at = rng.randrange(len(letters))
        letters[at:at + 1] = rng.choice([[], ["z"], [letters[at], "y"]])
    return "".join(letters)


def test_found_items_equal_brute_force():
    rng = random.Random(4)
    items = ["".join(rng.choices("abcdefgh", k=rng.randrange(40, 220))) for _ in range(12)]
    texts = []
    for i in range(60):
        item = items[i % 12]
        around = ["".join(rng.choices("abcdefgh", k=rng.randrange(0, 120))) for _ in range(2)]
        texts.append(around[0] + edited(item, rng.randrange(0, len(item) // 9), rng) + around[1])
    texts += ["", items[0], items[1][:-2], items[2][2:]]
    index = build_index(list(range(12)), items, 0.06)
    found = {}
    for row, item, start, stop, edits in find_items(pa.array(texts), index):
        assert fewest_edits(items[item], "".join(texts)[start:stop]) <= edits
        found[row, item] = min(edits, found.get((row, item), 99))
    expected = {(r, i): e for r, text in enumerate(texts) for i, item in enumerate(items)
                if (e := fewest_edits(item, text)) <= index.edits[i]}
    assert found == expected and len(set(expected.values())) > 5


def test_repetitive_and_very_long_texts_take_seconds():
    start = time.monotonic()
    found = find_items(pa.array(["0 " * 500_000]), build_index([1], ["0 " * 500], 0.06))
    assert len(found) > 8000 and [edits for *_, edits in found[:8000]] == [0] * 8000
    words = ["".join(random.Random(i).choices("abcdefgh", k=6)) for i in range(10_000)]
    item = " ".join(words)
    copy = " ".join([*words[:5000], "another", *words[5001:]])
    (_, _, first, last, edits), = find_items(pa.array([f"before {copy} after"]), build_index([1], [item], 0.06))
    assert (first, last) == (7, 7 + len(copy)) and 0 < edits <= 7
    assert time.monotonic() - start < 60
