"""Corpus operators on small tables made up for the tests: odd rows, empty tables, clashing columns, brute force."""

import random
import re

import numpy as np
import pyarrow as pa
import pytest

from fleetpulse.llm.benchmark_overlap import contaminated_passages
from fleetpulse.llm.components import connected_components
from fleetpulse.llm.language import document_languages, identify_languages, learn_languages
from fleetpulse.llm.line_dedup import repeated_lines, without_repeated_lines
from fleetpulse.llm.main_text import extract_text, learn_layouts, main_texts
from fleetpulse.llm.page_tree import Page
from fleetpulse.llm.quality import judged_documents
from fleetpulse.llm.shards import shard_documents
from fleetpulse.llm.shingle_join import similar_documents
from fleetpulse.llm.source_mix import mix_sources
from fleetpulse.llm.vector_links import near_vectors
from fleetpulse.llm.web_archive import read_headers, read_records, write_archives
from fleetpulse.workspace import new_work_dir

# `id`, `component`, `size` and `signature` clash with names the operators use themselves.
DOCS = "doc_id long, text string, lang string, source string, id string, component string, size int, signature int"
WORDS = ["".join(random.Random(i).choices("abcdefghijklmnop", k=3 + i % 6)) for i in range(3000)]


def passage(seed, words):
    return " ".join(random.Random(seed).choices(WORDS, k=words))


@pytest.fixture(scope="module")
def docs(spark):
    base = passage(1, 300).split(" ")
    rows = [(i, " ".join([*base[:9 * i], "changed", *base[9 * i + 1:]]), "en", "a") for i in range(12)]
    rows += [(20, passage(2, 250), None, "b"), (21, passage(2, 250), "en", "b"), (22, None, "en", None), (23, "", None, "b"),
             (24, " \t\n ", "en", "c"), (25, "one", "de", "c"), (26, "One", "de", "c"), (27, passage(3, 30_000), "de", "c"),
             (28, "x" * 50_000, None, "a"), (29, "*** 123", None, "a")]
    return spark.createDataFrame([(*r, "i", "c", 1, 2) for r in rows], DOCS)


@pytest.fixture(scope="module")
def nothing(spark):
    return spark.createDataFrame([], DOCS)


def test_components_of_a_chain_and_a_star(spark):
    ids = list(range(40))
    random.Random(0).shuffle(ids)
    links = list(zip(ids, ids[1:])) + [(100, 100 + i) for i in range(1, 30)] + [(7, 7)]
    found = dict(connected_components(spark.createDataFrame(links, "a long, b long")).collect())
    assert found == {**{i: 0 for i in range(40)}, **{100 + i: 100 for i in range(30)}}


def shingles(text, width=3):
    words = re.findall(r"[^\x20\x09-\x0D]+", (text or "").lower())
    return {tuple(words[i:i + width]) for i in range(max(1, len(words) - width + 1))} if words else set()


def test_shingle_join_equals_brute_force(docs, nothing):
    sets = {r.doc_id: shingles(r.text) for r in docs.collect()}
    parent = {i: i for i in sets}
    for _ in sets:
        for a in sets:
            for b in sets:
                if sets[a] and sets[b] and 100 * len(sets[a] & sets[b]) >= 90 * len(sets[a] | sets[b]):
                    parent[a] = parent[b] = min(parent[a], parent[b])
    found = {r.doc_id: (r.n_shingles, r.component_id) for r in similar_documents(docs, 3, 90).collect()}
    assert found == {i: (len(sets[i]), parent[i]) for i in sets}
    assert similar_documents(nothing).count() == 0


def test_mix_takes_every_source_near_its_target(docs, nothing, spark):
    rows = [(i, passage(i, 20 + i % 50), None, "abc"[i % 3 if i % 5 else 0]) for i in range(600)]
    mixed = mix_sources(spark.createDataFrame(rows, "doc_id long, text string, lang string, source string")).toPandas()
    assert list(mixed.columns) == ["doc_id", "size", "source_size", "target", "taken", "source", "copies"]
    for _, part in mixed.groupby("source"):
        assert abs(part.taken.sum() - part.target.iloc[0]) <= 0.03 * part.target.iloc[0]
    assert mixed.copies.max() <= 2 and abs(mixed.target.groupby(mixed.source).first().sum() / mixed["size"].sum() - 1.5) < 1e-9
    odd = {r.doc_id: r.size for r in mix_sources(docs).collect()}
    assert odd[22] == odd[23] == odd[24] == 0 and odd[28] == 1 and len(odd) == docs.count()
    assert mix_sources(nothing).count() == 0


def test_shards_are_even_and_keep_equal_texts_together(docs, nothing, spark):
    rows = [(i, passage(i % 700, 20 + i % 50)) for i in range(1000)]
    placed = shard_documents(spark.createDataFrame(rows, "doc_id long, text string"), 6).toPandas()
    sizes = placed.groupby("shard")["size"].sum()
    assert len(sizes) == 6 and sizes.max() - sizes.min() < 600
    assert placed.groupby("text_crc32").shard.nunique().mean() < 1.02
    for _, part in placed.groupby("shard"):
        assert sorted(part.slot) == list(range(len(part)))
    assert shard_documents(docs.unionAll(docs), 5).count() == 2 * docs.count()
    assert shard_documents(nothing).count() == 0


def test_archives_store_each_payload_once(spark):
    page = "<p>é\r\n\r\nWARC/1.1\r\n" + "x" * 1000
    rows = [(1, "http://a/ b", page), (2, None, page), (3, "u", None), (4, "u", ""), (5, "u", "short"), (6, "u", "short"),
            (9, "u", page)]
    path = new_work_dir(spark, "test-warc")
    write_archives(spark.createDataFrame(rows, "page_id long, url string, html string"), path)
    found = {r.page_id: r for r in read_headers(spark, path).collect()}
    size = len(page.encode())
    assert {i: (r.record_type, r.refers_to, r.payload_bytes) for i, r in found.items()} == {
        1: ("revisit", 9, size), 2: ("revisit", 9, size), 9: ("response", None, size), 3: ("response", None, 0),
        4: ("response", None, 0), 5: ("response", None, 5), 6: ("response", None, 5)}
    assert [bytes(r.html) for r in read_records(spark, path).where("page_id = 9").collect()] == [page.encode()]


def test_near_vectors_equal_brute_force(spark):
    rng = np.random.default_rng(0)
    centres = rng.normal(size=(30, 16))
    x = centres[rng.integers(0, 30, 300)] + rng.normal(size=(300, 16)) * 0.15
    rows = [(i, [float(v) for v in x[i]], i % 2) for i in range(300)]
    rows += [(300, rows[0][1], 0), (301, None, 0), (302, [0.0] * 16, 0), (303, [float("nan")] * 16, 0), (304, rows[0][1], None),
             (305, [None] * 16, 1), (306, [], 1)]
    found = {r.vec_id: r for r in near_vectors(spark.createDataFrame(rows, "vec_id long, embedding array<double>, label int")).collect()}
    unit = np.array([r[1] for r in rows[:301]])
    unit /= np.linalg.norm(unit, axis=1, keepdims=True)
    label = np.array([r[2] for r in rows[:301]])
    linked = (unit @ unit.T >= 0.93) & (label[:, None] == label)
    assert [found[i].n_links for i in range(301)] == (linked.sum(axis=1) - 1).tolist()
    assert all(found[i].n_links == 0 and found[i].component_id == i and found[i].kept for i in range(301, 307))
    assert near_vectors(spark.createDataFrame([], "vec_id long, embedding array<float>, label int")).count() == 0


def test_dense_groups_larger_than_a_block_keep_all_links(spark):
    rng = np.random.default_rng(1)
    centre = rng.normal(size=64)
    dense = centre + rng.normal(size=(5000, 64)) * 0.25
    x = np.concatenate([dense, rng.normal(size=(3000, 64))])
    label = np.array([0] * 4500 + [1] * 3500)       # alone, and among others
    table = pa.table({"vec_id": np.arange(len(x)), "embedding": pa.array(list(x)), "label": label})
    found = near_vectors(spark.createDataFrame(table)).toPandas().sort_values("vec_id")
    unit = x / np.linalg.norm(x, axis=1, keepdims=True)
    linked = (unit @ unit.T >= 0.93) & (label[:, None] == label)
    assert (found.n_links.to_numpy() == linked.sum(axis=1) - 1).all()


def test_benchmark_items_are_found_with_few_edits(spark, docs, nothing):
    item, other = passage(50, 40), passage(51, 40)
    edited = item.replace(item.split(" ")[5], "zz", 1)
    texts = [f"{passage(60, 200)} {item.upper()}! {passage(61, 200)}", f"É {edited}", passage(62, 500), None, ""]
    table = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    items = spark.createDataFrame([(7, item), (8, other), (9, None), (10, "short")], "item_id long, text string")
    found = contaminated_passages(table, items).collect()
    assert {(r.doc_id, r.item_id) for r in found} == {(0, 7), (1, 7)}
    exact = next(r for r in found if r.doc_id == 0)
    assert exact.edits == 0 and texts[0][exact.start:exact.stop].lower() == item
    assert contaminated_passages(nothing, items).count() == 0
    assert contaminated_passages(docs, items.where("false")).count() == 0


def test_models_handle_odd_texts_and_missing_labels(spark, docs, nothing):
    labels = spark.createDataFrame([(i, i % 2, 0) for i in range(30)], "doc_id long, quality int, toxic int")
    for truth in (labels, labels.where("false")):
        judged = judged_documents(docs, truth).collect()
        assert len(judged) == docs.count() and all(0 <= r.score <= 1 for r in judged)
    assert judged_documents(nothing, labels).count() == 0
    found = {r.doc_id: r.lang_pred for r in document_languages(docs).collect()}
    assert {found[i] for i in (22, 23, 24, 29)} == {"und"} and set(found.values()) <= {"und", "en", "de"}
    assert document_languages(nothing).count() == 0


def test_rare_languages_are_learned(spark):
    # Made-up languages, each with letters of its own.
    letters = {"aa": "abcdefgh", "bb": "ijklmnop", "cc": "qrstuvwx"}
    langs = ["cc" if i % 100 == 0 else "aa" if i % 2 else "bb" for i in range(8000)]
    rows = [(i, "".join(random.Random(i).choices(letters[lang] + " ", k=300)), lang) for i, lang in enumerate(langs)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    model = learn_languages(docs, 60)
    assert model.languages == ["aa", "bb", "cc"]
    found = dict(identify_languages(docs.where("lang = 'cc'"), model).select("doc_id", "lang_pred").collect())
    assert len(found) == 80 and set(found.values()) == {"cc"}


def test_one_line_of_each_group_stays(spark, nothing):
    line = passage(70, 15)
    rows = [(1, f"{line}\n\nfirst"), (2, f"{line}\nsecond"), (3, f"other\n{line[:-1]}q\n"), (4, None), (5, "")]
    table = spark.createDataFrame(rows, "doc_id long, text string")
    decisions = repeated_lines(table)
    dropped = {(r.doc_id, r.line_no): (r.first_doc_id, r.first_line_no) for r in decisions.where("not kept").collect()}
    assert dropped == {(2, 0): (1, 0), (3, 1): (1, 0)}
    texts = dict(without_repeated_lines(table, decisions).collect())
    assert texts == {1: f"{line}\n\nfirst", 2: "second", 3: "other\n", 4: None, 5: ""}
    assert repeated_lines(nothing).count() == 0


def test_main_text_leaves_furniture_out(spark):
    page = """<html><body><nav><ul><li><a href=/a>Home</a><li><a href=/b>News</a></ul></nav><div class="cookie-notice">We use
        cookies.</div><div class="content"><h1>Title &amp; more</h1><p>First  paragraph, with a <b>bold</b> word.<br>Next line.
        <p>Second paragraph, which is a little longer than the first one.<script>var t = "</p>";</script></div>
        <div class="comments"><p>I do not agree at all with this article, it is wrong.</p></div><footer>&copy; 2024</footer>"""
    model = learn_layouts(300)
    assert extract_text([page, None, "", "<"], model) == [
        "Title & more\nFirst paragraph, with a bold word. Next line.\n"
        "Second paragraph, which is a little longer than the first one.", "", "", ""]
    empty = spark.createDataFrame([], "page_id long, url string, html string")
    assert main_texts(empty, model).count() == 0


@pytest.mark.parametrize("page", [
    "<head></head><body><p>One</p><script>for(i=0;i<n;i++){f(i)}</script><p>Two</p>",
    "<head></head><body><p>One</p><SCRIPT type='a>b'>s = '<p>'; if (a<b) x = \"</scripts>\"</Script ><p>Two</p>",
    "<html><head><title>a <b</title><meta charset=utf-8><style>p>a{}</style><body><p>One</p><p>Two</p>",
    "<head><title>x</title><link href=a><p>One</p><textarea>a <b</textarea><script src=a /><p>Two</p>"])
def test_scripts_and_open_heads_do_not_silence_a_page(page):
    assert [text for _, text in Page(page).runs] == ["One", "Two"]
