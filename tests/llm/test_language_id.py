"""The language network: its gradients, and held-out texts of invented languages."""

import numpy as np

from tallyhouse.llm import language_id


def test_gradients_equal_measured_slopes():
    draw = np.random.default_rng(0)
    network = language_id.new_network(["a", "b", "c"])
    for name in ("bytes_in", "memory_in", "out", "bias"):
        setattr(network, name, getattr(network, name).astype(float))
    spans, wanted = draw.integers(0, language_id.PAD + 1, (7, 5)), np.array([0, 1, 2, 1, 0])

    def surprise():
        chances = language_id.label_positions(network, spans)[:, wanted, np.arange(5)]
        return -np.log(chances)[spans != language_id.PAD].mean()

    for weights, gradient in zip(network.weights(), language_id.gradients(network, spans, wanted)):
        for at in draw.choice(np.flatnonzero(gradient), 3):
            place = np.unravel_index(at, weights.shape)
            value, sides = weights[place], []
            for moved in (1e-4, -1e-4):
                weights[place] = value + moved
                sides.append(surprise())
            weights[place] = value
            assert abs((sides[0] - sides[1]) / 2e-4 - gradient[place]) < 1e-6


def test_held_out_texts_get_their_language(spark):
    draw = np.random.default_rng(1)
    tongues = {"aa": ["ka", "lo", "mi", "tu"], "bb": ["ké", "lø", "mix", "tur"], "cc": ["ost", "eng", "arb", "ka"]}
    rows = []
    for i in range(240):
        lang = list(tongues)[i % 3]
        words = ["".join(draw.choice(tongues[lang], 3)) for _ in range(draw.integers(4, 60))]
        rows.append((i, " ".join(words), lang if i % 20 else None, "x"))
    odd = [(300, None, "aa", "x"), (301, "", "aa", "x"), (302, "12 + 4 = 16", "bb", "x"), (303, "kalomi " * 60000, None, "x"), (0, rows[0][1], None, "y")]
    docs = spark.createDataFrame(rows + odd, "doc_id long, text string, lang string, score string")
    network = language_id.learn(docs.where("doc_id % 5 > 0"))
    assert network.languages == ["aa", "bb", "cc"]
    found = language_id.predict(docs, network).collect()
    assert len(found) == len(rows) + len(odd) and all(0 <= r.score <= 1 for r in found)
    by_id = {r.doc_id: r.lang_pred for r in found}
    held_out = [i for i in range(240) if i % 5 == 0]
    assert sum(by_id[i] == list(tongues)[i % 3] for i in held_out) > 0.95 * len(held_out)
    assert [by_id[i] for i in range(300, 304)] == ["und", "und", "und", "aa"]


def test_without_labels_or_rows(spark):
    docs = spark.createDataFrame([(1, "some text", None), (2, None, "en")], "doc_id long, text string, lang string")
    assert language_id.learn(docs) is None
    assert {tuple(r) for r in language_id.predict(docs, None).collect()} == {(1, "und", 0.0), (2, "und", 0.0)}
    assert language_id.predict(docs.limit(0), language_id.new_network(["en"])).count() == 0
