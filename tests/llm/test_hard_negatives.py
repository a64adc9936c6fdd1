"""Hard negatives against a search of all pairs, on made-up vectors."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from basketlens.llm import hard_negatives

SCHEMA = "vec_id long, embedding array<float>, label int, score int, anchor string"


def all_pairs(rows, is_anchor, lowest=80):
    rows = [(i, np.floor(256 * np.array(v, np.float32).astype(float)).astype(int), label) for i, v, label in rows]
    out = set()
    for anchor, vector, label in (r for r in rows if is_anchor(r[0])):
        ranked = sorted(((-int(vector @ v), i, other) for i, v, other in rows if i != anchor))
        for p, positive, _ in [r for r in ranked if r[2] == label][:5]:
            hard = [(n, i) for n, i, other in ranked if other != label and 80 * -p <= 100 * -n <= 100 * -p]
            out |= {(anchor, positive, k + 1, i, -p, -n) for k, (n, i) in enumerate(hard[:5])}
    return out


@pytest.mark.parametrize("anchor_bytes", [32 << 20, 1000])
def test_negatives_equal_all_pairs(spark, monkeypatch, anchor_bytes):
    monkeypatch.setattr(hard_negatives, "ANCHOR_BYTES", anchor_bytes)
    rng = np.random.default_rng(3)
    centres = rng.normal(size=(4, 6))
    rows = [(i, (centres[rng.integers(4)] + rng.normal(size=6) * 0.3).tolist(), int(rng.integers(5))) for i in range(700)]
    rows += [(i, rows[0][1], i % 2) for i in range(700, 800)]  # ties
    rows += [(800, (-np.array(rows[0][1])).tolist(), 9), (810, rows[5][1], 77), (820, [0.0] * 6, 1)]
    odd = [(900, None, 1), (910, [1.0, None, 1.0, 1.0, 1.0, 1.0], 1), (920, [float("nan")] * 6, 1), (930, rows[0][1], None), (None, rows[0][1], 1), (940, [1.0], 1), (950, [], 1)]
    table = spark.createDataFrame([(*r, 1, "x") for r in rows + odd + rows[:40]], SCHEMA).repartition(7)
    got = hard_negatives.mine_hard_negatives(table, F.col("vec_id") % 10 == 0).collect()
    assert len(got) == len({tuple(r) for r in got})
    assert {tuple(r) for r in got} == all_pairs(rows, lambda i: i % 10 == 0)


def test_no_anchors_or_rows_give_no_negatives(spark):
    table = spark.createDataFrame([(1, [1.0, 2.0], 1, 1, "x")], SCHEMA)
    assert hard_negatives.mine_hard_negatives(table, F.col("vec_id") == 5).count() == 0
    assert hard_negatives.mine_hard_negatives(table, F.col("vec_id") == 1).count() == 0
    assert hard_negatives.mine_hard_negatives(table.limit(0), F.col("vec_id") == 1).count() == 0


def test_components_too_large_for_exact_scores_raise(spark):
    table = spark.createDataFrame([(1, [3e30, 2.0], 1, 1, "x")], SCHEMA)
    with pytest.raises(Exception, match="too large for exact scores"):
        hard_negatives.mine_hard_negatives(table, F.col("vec_id") == 1).count()
