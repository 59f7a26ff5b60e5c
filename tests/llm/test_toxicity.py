import random

import numpy as np
import pytest
from rows import TEXTS, documents

from complaintlake.llm.toxicity import fit_toxicity, score_toxicity


def _labelled():
    """Made-up texts of random syllables; the toxic ones hold forms of made-up swear words."""
    pick, rows = random.Random(6), []
    for i in range(2000):
        words = ["".join(pick.choice(["ta", "ne", "ri", "so", "lu", "ke"]) for _ in range(pick.randrange(1, 5))) for _ in range(80)]
        toxic = i % 8 == 0
        for _ in range(3 * toxic):
            words[pick.randrange(80)] = pick.choice(["gromf", "blarz", "Quixxo"]) + pick.choice(["", "ta", "so", "!"])
        rows.append((" ".join(words), int(toxic)))
    return rows


def test_held_out_documents_are_told_apart(spark):
    rows = _labelled()
    docs = documents(spark, [t for t, _ in rows])
    held_out = [i for i in range(len(rows)) if i // 8 % 4 == 0]
    known = [(i, x) for i, (_, x) in enumerate(rows) if i not in set(held_out)]
    labels = spark.createDataFrame([*known, (10**6, None)], "doc_id long, toxic int")
    model = fit_toxicity(docs, labels)
    got = {r.doc_id: r for r in score_toxicity(docs, model).collect()}
    toxic, harmless = ([got[i].predicted for i in held_out if rows[i][1] == kind] for kind in (1, 0))
    assert np.mean(toxic) > 0.95 and np.mean(harmless) < 0.02
    assert all(0 <= r.score <= 1 and r.predicted == (r.score >= 0.3) for r in got.values())

    odd = {r.doc_id: r.score for r in score_toxicity(documents(spark, TEXTS), model).collect()}
    assert len(odd) == len(TEXTS) and odd[0] == odd[1] < 0.3
    assert model.score("so " * 2_000_000 + "gromfta blarz quixxo") == pytest.approx(model.score("so so gromfta blarz quixxo"))
    assert score_toxicity(documents(spark, []), model).count() == 0


def test_labels_without_toxic_documents_are_refused(spark):
    labels = spark.createDataFrame([(0, 0), (1, None)], "doc_id long, toxic int")
    with pytest.raises(ValueError, match="toxic"):
        fit_toxicity(documents(spark, TEXTS), labels)
