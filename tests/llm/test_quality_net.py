import random

import numpy as np

from orderstar.llm import quality_net


def test_every_byte_lies_in_a_chunk():
    text = "é" * 500
    rows = quality_net.chunks(text)
    assert bytes(rows[:, : quality_net.CHUNK].astype(np.uint8).ravel()[:1000]) == text.encode()
    assert len(quality_net.chunks(None)) == len(quality_net.chunks("")) == 1


def test_unseen_texts_are_told_apart(monkeypatch):
    monkeypatch.setattr(quality_net, "STEPS", 150)
    rng = random.Random(2)  # made-up words; poor texts shout them

    def text(good):
        words = ["".join(rng.choice("aeinrst") for _ in range(5)) for _ in range(40)]
        return " ".join(words if good else (w.upper() + "!!" for w in words))

    labels = np.array([i % 2 for i in range(200)], np.float32)
    net = quality_net.QualityNet.untrained().fit([text(y) for y in labels], labels)
    assert all((net.score(text(y)) >= 0.5) == bool(y) for y in labels[:60])
    assert 0 <= net.score(None) <= 1


def test_without_labels_every_text_scores_one_half(spark, texts):
    none = spark.createDataFrame([], "doc_id long, quality int")
    rows = quality_net.quality_scores(texts((1, "a"), (1, "a"), (None, None)), none).collect()
    assert [(r.score, r.predicted) for r in rows] == [(0.5, 1)] * 3
