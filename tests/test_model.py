import os

import pytest

from ledgerlens.plans import model as P
from tests.conftest import data_root
from ledgerlens.plans.screening import WIDE_ROWS_SQL
from tests.oracle import duck_rows
import hashlib


def _auc(pairs):
    pos = [s for s, y in pairs if y]
    neg = [s for s, y in pairs if not y]
    ranked = sorted([(s, 1) for s in pos] + [(s, 0) for s in neg])
    # average ranks for ties
    rank_sum, i = 0.0, 0
    while i < len(ranked):
        j = i
        while j < len(ranked) and ranked[j][0] == ranked[i][0]:
            j += 1
        avg = (i + j + 1) / 2
        rank_sum += avg * sum(1 for k in range(i, j) if ranked[k][1])
        i = j
    return (rank_sum - len(pos) * (len(pos) + 1) / 2) / (len(pos) * len(neg))


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_held_out_auc(spark, scale):
    folder = os.path.join(data_root(), scale)
    got = P.fraud_score_model(spark, folder).collect()
    _, wide = duck_rows(folder, f"SELECT transaction_id, is_fraud FROM ({WIDE_ROWS_SQL})")
    held = [(t, y) for t, y in wide
            if t is None or hashlib.md5(f"42:{t}".encode()).hexdigest()[0] in "cdef"]
    assert len(got) == len(held)
    assert all(0.0 <= r.score <= 1.0 for r in got)
    labels = {}
    for t, y in held:
        labels.setdefault(t, set()).add(y)
    scores = {}
    for r in got:
        scores.setdefault(r.transaction_id, set()).add(r.score)
    pairs = []
    for t, ys in labels.items():
        for y in ys:
            if y is not None:
                pairs.append((max(scores[t]), y))
    assert _auc(pairs) >= 0.90
