import random

import numpy as np
from rows import TEXTS, documents

from complaintlake.llm.quality import NEIGHBOURS, NeighbourVote, fit_quality, score_quality, text_features


def _labelled():
    """Made-up texts: sentences are good; shouting and repeated words are not."""
    pick, rows = random.Random(4), []
    for i in range(600):
        words = ["".join(pick.choice("aeioulnrst") for _ in range(pick.randrange(2, 9))) for _ in range(60)]
        kind = i % 6
        text = " ".join(words).capitalize() + "."
        if kind == 0:
            text = " ".join(w.upper() + "!!" for w in words)
        if kind == 1:
            text = " ".join(w + " " + w for w in words)
        rows.append((text, int(kind > 1)))
    return rows


def test_held_out_documents_are_told_apart(spark):
    rows = _labelled()
    docs = documents(spark, [t for t, _ in rows])
    labels = spark.createDataFrame([(i, q) for i, (_, q) in enumerate(rows) if i % 4] + [(10**6, None)], "doc_id long, quality int")
    got = {r.doc_id: r for r in score_quality(docs, fit_quality(docs, labels)).collect()}
    held_out = range(0, len(rows), 4)
    assert np.mean([got[i].predicted == rows[i][1] for i in held_out]) > 0.97
    assert all(0 <= r.score <= 1 and r.predicted == (r.score >= 0.7) for r in got.values())
    odd = score_quality(documents(spark, TEXTS), fit_quality(docs, labels)).collect()
    assert len(odd) == len(TEXTS) and all(0 <= r.score <= 1 for r in odd)
    assert score_quality(documents(spark, []), fit_quality(docs, labels)).count() == 0


def test_scores_equal_a_plain_vote_of_the_nearest_neighbours():
    rows = _labelled()[:200]
    features = np.stack([text_features(t) for t, _ in rows])
    labels = np.array([q for _, q in rows])
    model = NeighbourVote(features[:150], labels[:150])
    for row, score in zip(features[150:], model.scores(features[150:])):
        place = (row * model.weights) @ model.basis
        similar = sorted(((place @ v / np.linalg.norm(place), q) for v, q in zip(model.vectors, labels)), reverse=True)[:NEIGHBOURS]
        weights = [max(cosine, 0) ** 8 for cosine, _ in similar]
        assert abs(score - np.dot(weights, [q for _, q in similar]) / sum(weights)) < 1e-4
