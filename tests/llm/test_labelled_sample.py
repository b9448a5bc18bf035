"""Samples that models learn from: bounded, repeatable, and made of whole texts."""

import numpy as np
import pyarrow as pa

from fleetpulse.llm.labelled_sample import held_out, labelled_sample
from fleetpulse.llm.quality import STRETCHES, _bags, passages


def test_each_label_gets_its_share_and_repeated_ids_count_once(spark):
    docs = spark.range(20_000).selectExpr("id AS doc_id", "concat('text ', id) AS text",
                                          "CASE WHEN id % 1000 = 7 THEN 'rare' WHEN id % 3 > 0 THEN 'common' END AS lang")
    docs = docs.unionAll(docs.where("id = 7 OR id = 1")).unionAll(docs.where("id < 50"))
    sample = labelled_sample(docs, docs, "lang", 200, of_each=True).toPandas()
    assert sample.doc_id.is_unique and (sample.text == "text " + sample.doc_id.astype(str)).all()
    rare = docs.where("lang = 'rare'").where(~held_out()).select("doc_id").distinct().count()
    assert (sample.label == "rare").sum() == rare and 140 < (sample.label == "common").sum() < 260
    again = labelled_sample(docs.repartition(5), docs, "lang", 200, of_each=True).toPandas()
    assert set(again.doc_id) == set(sample.doc_id)
    assert 140 < labelled_sample(docs, docs, "lang", 200).count() < 260


def test_every_passage_of_a_very_long_text_counts():
    text = "good words here " * 30_000 + "#!# " * 64
    batch = pa.record_batch({"doc_id": [1, 2], "label": [0.0, 1.0], "text": [text, None]})
    bags = [np.frombuffer(b, np.float32).reshape(STRETCHES if i == 0 else 1, -1)
            for i, b in enumerate(x for out in _bags(iter([batch])) for x in out.column("passages").to_pylist())]
    whole, _ = passages(pa.array([text]))
    # Stretches hold equal numbers of passages, give or take one.
    assert len(whole) > STRETCHES and np.allclose(bags[0].mean(axis=0), whole.mean(axis=0), atol=0.01)
    assert (bags[0][-1] != bags[0][0]).any()
