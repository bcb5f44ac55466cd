"""Source rates, shards and the severity fit against plain versions of their rules."""

import math
import random

import numpy as np
from pyspark.sql import functions as F

from mailsieve.llm.mixing import source_rates
from mailsieve.llm.sharding import kd_shards
from mailsieve.llm.toxicity import fit_thresholds


def _plain_targets(sizes, weights, most):
    """Share all sizes by weight; fix the sources above their cap and share what is left among the others."""
    names = sorted((s for s in sizes if s is not None), key=lambda s: s.encode("utf-32-be")) + [None] * (None in sizes)
    weight = {s: weights[i % len(weights)] for i, s in enumerate(names)}
    fixed = {}
    while True:
        left = sum(sizes.values()) - sum(fixed.values())
        free = sum(w for s, w in weight.items() if s not in fixed)
        targets = {s: fixed[s] if s in fixed else left * weight[s] / free for s in names}
        over = {s: most * sizes[s] for s in names if s not in fixed and targets[s] > most * sizes[s]}
        if not over:
            return targets
        fixed |= over


def test_targets_match_plain_sharing(spark):
    rng = random.Random(3)
    for n in (1, 4, 9):
        sizes = {s: int(10 ** rng.uniform(0, 4)) for s in ["é", "Z", "a", "😀", "\uffee", "", "b", "c", None][-n:]}
        rows = [(i, s, part, i * 7919) for i, (s, size) in enumerate(sizes.items()) for part in (size // 2, size - size // 2)]
        found = source_rates(spark.createDataFrame(rows, "doc_id long, source string, size long, key long")).collect()
        expected = _plain_targets(sizes, (1, 2, 3), 3)
        assert {r.source for r in found} == set(sizes)
        for r in found:
            assert r.source_size == sizes[r.source]
            assert math.isclose(r.target, expected[r.source], rel_tol=1e-9)
            assert math.isclose(r.rate, r.target / r.source_size, rel_tol=1e-9)


def _plain_shards(rows, shards, first=0):
    """Split (id, x, y, weight) rows at the weighted median of the wider of x and y, by recursion."""
    if shards == 1 or not rows:
        return {r[0]: first for r in rows}
    axis = max((1, 2), key=lambda a: max(r[a] for r in rows) - min(r[a] for r in rows))
    rows = sorted(rows, key=lambda r: r[axis])
    goal = sum(r[3] for r in rows) * (shards // 2) / shards
    cut, before = 0, 0
    while before + rows[cut][3] < goal:
        before += rows[cut][3]
        cut += 1
    cut += goal - before >= before + rows[cut][3] - goal
    return _plain_shards(rows[:cut], shards // 2, first) | _plain_shards(rows[cut:], shards - shards // 2, first + shards // 2)


def test_shards_match_a_plain_tree(spark):
    rng = random.Random(5)
    top = (1 << 16) - 1  # coordinates over the whole range are kept as they are
    for shards in (2, 7):
        xs, ys = ([0, top, *rng.sample(range(1, top), 198)] for _ in range(2))
        rows = [(i, x, y, rng.randint(1, 50)) for i, (x, y) in enumerate(zip(xs, ys))]
        df = spark.createDataFrame(rows, "id long, x int, y int, w long")
        found = kd_shards(df, ["x", "y"], "w", shards, F.xxhash64("id")).collect()
        assert {r.id: r.shard for r in found} == _plain_shards(rows, shards)


def test_severity_fit_is_the_best_one():
    rng = np.random.default_rng(2)
    held = rng.random((400, 5)) < 0.4
    score = held @ np.array([2.0, 1.0, 0.0, -1.0, -2.0]) + rng.logistic(size=400)
    grades = np.digitize(score, [0.5, 2.0])
    rows, columns = np.nonzero(held)
    penalty = 0.02

    def loss(weights, thresholds):
        total = penalty / 2 * sum(w * w for w in weights)
        for words, grade in zip(held, grades):
            above = [1.0, *(1 / (1 + math.exp(t - weights[words].sum())) for t in thresholds), 0.0]
            total -= math.log(above[grade] - above[grade + 1])
        return total

    weights, thresholds = fit_thresholds(rows, columns, grades, 5, 3, penalty)
    assert thresholds[0] < thresholds[1]
    best = loss(weights, thresholds)
    for i in range(7):
        for step in (-0.05, 0.05):
            moved = np.concatenate((weights, thresholds))
            moved[i] += step
            assert loss(moved[:5], moved[5:]) > best
