"""Line groups equal a comparison of all pairs; odd rows have a defined result."""

import random

import numpy as np
import pyarrow as pa

from fleetpulse.llm.line_dedup import _find, _lines, _marks, _sign, _sketch, repeated_lines
from fleetpulse.llm.text_arrays import letter_shingles

DOCS = "doc_id long, text string, line_no int, id string, size int, holder int"      # the last four clash


def shingles(line):
    return {line[i:i + 5] for i in range(max(1, len(line) - 4))}


def plain_decisions(docs):
    """Smallest (document, line) that each line is linked to, directly or through others."""
    lines = {(i, n): line for i, text in docs if text is not None for n, line in enumerate(text.split("\n")) if line.split()}
    sets, head = {k: shingles(v) for k, v in lines.items()}, {k: k for k in lines}
    links = [(a, b) for a in lines for b in lines if a < b and 10 * len(sets[a] & sets[b]) >= 8 * len(sets[a] | sets[b])]
    changed = True
    while changed:
        changed = False
        for a, b in links:
            if head[a] != head[b]:
                head[a] = head[b] = min(head[a], head[b])
                changed = True
    return head


def made_up_documents():
    """Lines from a small stock, some with a few letters changed."""
    r = random.Random(9)
    stock = ["".join(r.choices("abcdefgh éß", k=r.choice([3, 30, 120]))) for _ in range(60)] + ["", " ", "\t", "x", "𝒳y"]

    def line():
        text = r.choice(stock)
        if len(text) > 100 and r.random() < 0.5:
            at = r.randrange(len(text))
            text = text[:at] + "Q" + text[at + 1:]
        return text

    return [(i * 7 % 101, "\n".join(line() for _ in range(r.choice([1, 2, 5, 9])))) for i in range(80)] + [(200, None), (201, ""), (202, "\n")]


def test_groups_equal_a_comparison_of_all_pairs(spark):
    docs = made_up_documents()
    found = repeated_lines(spark.createDataFrame([(*d, 1, "i", 2, 3) for d in docs], DOCS)).collect()
    heads = {(r.doc_id, r.line_no): (r.first_doc_id, r.first_line_no) for r in found}
    assert len(found) == len(heads) == sum(t.count("\n") + 1 for _, t in docs if t is not None)
    expected = plain_decisions(docs)
    assert {k: v for k, v in heads.items() if v != (None, None)} == expected
    assert all(r.kept == (expected.get((r.doc_id, r.line_no), (r.doc_id, r.line_no)) == (r.doc_id, r.line_no)) for r in found)


def test_repeated_rows_and_very_long_lines(spark):
    long = "".join(random.Random(1).choices("abcdefghijklmnop ", k=2_000_000))
    rows = [(1, f"{long}\nshort one"), (2, f"{long[:-3]}zzz"), (3, "short one"), (3, "short one"), (None, "short one")]
    found = [(r.doc_id, r.line_no, r.first_doc_id, r.kept) for r in repeated_lines(spark.createDataFrame(rows, "doc_id long, text string")).collect()]
    # A missing id comes before all others.
    assert sorted(found, key=str) == sorted([(1, 0, 1, True), (1, 1, None, False), (2, 0, 1, False), (3, 0, None, False),
                                             (3, 0, None, False), (None, 0, None, True)], key=str)


def test_letter_shingles_of_short_and_empty_texts():
    rows, hashes = letter_shingles(pa.array(["abcdef", "", None, "abcde", "abc", "éabcd", "abc"]), 5)
    of = {i: hashes[rows == i].tolist() for i in range(7)}
    assert [len(of[i]) for i in range(7)] == [2, 0, 0, 1, 1, 1, 1]
    assert of[0][0] == of[3][0] and of[4] == of[6] and len(np.unique(hashes)) == 4


def test_wanted_lines_are_picked_out_of_the_texts(spark):
    texts = ["\n".join(f"line {i} of text {n}" for i in range(20)) + "\nin every text\n\n" for n in range(50)]
    batch = pa.RecordBatch.from_pydict({"text": texts})
    _, _, _, _, ids = _lines(batch.column("text"))
    wanted = [int(i) for i in ids[[0, 7, 20, 300, 1100]]]
    marks = _marks(spark.createDataFrame([(i,) for i in wanted], "id long"))
    found = {i: text for out in _find([batch], marks) for i, text in zip(*(c.to_pylist() for c in out.columns))}
    lines = "\n".join(texts).split("\n")
    assert all(found[i] == lines[at] for i, at in zip(wanted, [0, 7, 20, 300, 1100]))
    assert len(found) < 50


def test_lines_that_are_alike_by_chance_do_not_meet():
    r = random.Random(3)
    syllables = ["".join(r.choices("abcdefghijklmnop", k=r.choice([2, 3]))) for _ in range(28)]
    lines = ["".join(r.choices([*syllables, " "], k=150)) for _ in range(3000)]
    batch = pa.RecordBatch.from_pydict({"doc_id": list(range(len(lines))), "text": lines})
    signatures = np.concatenate([np.array(out.column("bands").to_pylist()).ravel() for out in _sign([batch], 23)])
    assert len(signatures) - len(np.unique(signatures)) < 20


def test_sketches_tell_long_lines_below_the_threshold_apart():
    r = random.Random(4)
    line = "".join(r.choices("abcdefghijklmnopqrstuvwxyz", k=600))
    changed = list(line)
    for at in range(5, 600, 40):      # each changes five of the 596 shingles
        changed[at] = "#"
    below = list(changed)
    for at in range(25, 100, 40):
        below[at] = "#"
    for other, similarity in (("".join(changed), 0.77), ("".join(below), 0.75)):
        a, b = shingles(line), shingles(other)
        assert similarity < len(a & b) / len(a | b) < 0.79
        out = next(_sketch([pa.RecordBatch.from_pydict({"id": [1, 2], "text": [line, other]})]))
        first, second = out.column("sketch").to_pylist()
        differing = sum(((x ^ y) & (1 << 64) - 1).bit_count() for x, y in zip(first, second))
        # Linked sets differ in at most a ninth of their sizes' sum.
        assert 9 * differing > len(a) + len(b)


def test_a_text_of_many_short_lines(spark):
    lines = [f"{i:x}" for i in range(6000)]
    found = repeated_lines(spark.createDataFrame([(1, "\n".join(lines)), (2, lines[5500])], "doc_id long, text string")).collect()
    assert len(found) == 6001
    assert [(r.doc_id, r.first_doc_id, r.first_line_no) for r in found if not r.kept] == [(2, 1, 5500)]
