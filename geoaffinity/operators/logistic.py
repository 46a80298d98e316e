"""Logistic regressions with many settings, trained and tested side by side.

Texts are hashed once and written as blocks of numbers.  Each pass over them
answers all regressions that are still being trained, so trying many settings
takes about as many passes as training one.
"""

from __future__ import annotations

import sys
from collections.abc import Generator
from multiprocessing.pool import ThreadPool

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle, inheritable_thread_target
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from geoaffinity.operators.networks import MEMORY, sum_over
from geoaffinity.session import cut_lineage

# Executors get these functions by value, so they need not import this package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

# Values over which a fall must have been small for training to end early, and tries to find a step's length.
SETTLED, TRIES = 20, 10
# Test scores that are ranked at the same time.
AT_ONCE = 8


# ---- one minimum ---------------------------------------------------------------------------------

def along(x: np.ndarray, value: float, slope: np.ndarray, direction: np.ndarray, step: float) -> Generator:
    """A point along ``direction`` that is low and flat enough (strong Wolfe conditions): point, value and slope; None if none is found."""
    fall = direction @ slope

    def at(t):
        new = x + t * direction
        v, s = yield new
        return t, v, s @ direction, (new, v, s)

    def between(low, high):
        for _ in range(TRIES):
            (a, fa, da, _), (b, fb, db, _) = sorted((low, high), key=lambda p: p[0])
            d = da + db - 3 * (fa - fb) / (a - b)
            root = np.sqrt(max(d * d - da * db, 0))
            t = b - (b - a) * (db + root - d) / (db - da + 2 * root)
            found = yield from at(min(max(t, a + 0.1 * (b - a)), a + 0.9 * (b - a)) if np.isfinite(t) else (a + b) / 2)
            if found[1] > value + 1e-4 * found[0] * fall or found[1] >= low[1]:
                high = found
                continue
            if abs(found[2]) <= 0.9 * abs(fall):
                return found[3]
            if found[2] * (high[0] - low[0]) >= 0:
                high = low
            low = found
        return None

    low = (0.0, value, fall, None)
    for i in range(TRIES):
        found = yield from at(step)
        if not np.isfinite(found[1]):
            step /= 2
            continue
        if found[1] > value + 1e-4 * step * fall or i and found[1] >= low[1]:
            return (yield from between(low, found))
        if abs(found[2]) <= 0.9 * abs(fall):
            return found[3]
        if found[2] >= 0:
            return (yield from between(found, low))
        low, step = found, step * 1.5
    return None


def descent(x: np.ndarray, steps: int, tol: float = 1e-6) -> Generator:
    """L-BFGS that yields points, is sent each one's value and slope, and returns where it was after each step."""
    value, slope = yield x
    path, values, moves = [x], [value], []
    for _ in range(steps):
        if np.linalg.norm(slope) <= max(tol * abs(value), 1e-8) or len(values) > SETTLED and max(values[-SETTLED:]) - value <= tol * values[0]:
            break
        direction, used = -slope, []
        for s, y in reversed(moves):
            used.append(s @ direction / (s @ y))
            direction = direction - used[-1] * y
        if moves:
            direction = direction * (moves[-1][0] @ moves[-1][1] / (moves[-1][1] @ moves[-1][1]))
        for (s, y), a in zip(moves, reversed(used)):
            direction = direction + s * (a - y @ direction / (s @ y))
        found = yield from along(x, value, slope, direction, 1.0 if moves else 1 / np.linalg.norm(direction))
        if found is None:
            break
        moves = [*moves, (found[0] - x, found[2] - slope)][-MEMORY:]
        x, value, slope = found
        path.append(x)
        values.append(value)
    return path


# ---- all settings ----------------------------------------------------------------------------------

def fold_labels(fold: Column, label: Column, folds: int) -> Column:
    """One 1 among ``2 * folds`` places, which tells a row's fold and 0/1 label."""
    return F.transform(F.sequence(F.lit(0), F.lit(2 * folds - 1)), lambda i: (i == 2 * fold + label.cast("int")).cast("int"))


def train_folds(blocks: DataFrame, columns: dict[int, list[int]], penalties: list[float], steps: int, folds: int) -> dict[tuple, list[np.ndarray]]:
    """For each (key of ``columns``, penalty, fold left out) the weights, with the bias last, after each step.

    ``blocks`` are packed examples with ``fold_labels``.  Penalties act on the columns as they are.
    """
    width = max(map(max, columns.values())) + 1

    def add_moments(total, x, y):
        x = x.astype(np.float64)
        total += (y.T.astype(np.float64) @ np.column_stack([np.ones(len(x)), x, x * x])).ravel()

    held = sum_over(blocks, add_moments, 2 * folds * (1 + 2 * width)).reshape(folds, 2, -1)
    train = held.sum(axis=0) - held
    keys = [(name, penalty, fold) for name in columns for penalty in penalties for fold in range(folds)]
    scales, runs, asked, paths = {}, {}, {}, {}
    for name, penalty, fold in keys:
        none, some = train[fold, :, 0]
        sums, n, own = train[fold].sum(axis=0), none + some, np.array(columns[name])
        mean = sums[1:1 + width][own] / max(n, 1)
        spread = np.sqrt(np.maximum(sums[1 + width:][own] - n * mean ** 2, 0) / max(n - 1, 1))
        scale = np.divide(1, spread, out=np.zeros_like(spread), where=spread > 1e-7 * np.abs(mean))
        key, start = (name, penalty, fold), np.zeros(len(own) + 1)
        scales[key] = mean, scale, n
        if none and some:
            start[-1] = np.log(some / none)
            runs[key] = descent(start, steps)
            asked[key] = next(runs[key])
        else:  # one label teaches nothing
            paths[key] = [start]

    def plain(key, x):
        mean, scale, _ = scales[key]
        return np.r_[x[:-1] * scale, x[-1] - x[:-1] * scale @ mean]

    while asked:
        groups = [(own, [k for k in asked if k[0] == name]) for name, own in columns.items()]
        groups = [(own, np.array([k[2] for k in group]), np.column_stack([plain(k, asked[k]) for k in group]), group) for own, group in groups if group]
        sent = [group[:3] for group in groups]

        def add(total, x, y):
            place, at = y.argmax(axis=1), 0
            fold, label = place[:, None] // 2, place[:, None] % 2
            for own, left_out, weights in sent:
                one = np.column_stack([x[:, own].astype(np.float64), np.ones(len(x))])
                score, used = one @ weights, fold != left_out
                small = np.exp(-np.abs(score))
                loss = np.log1p(small) + np.maximum(score, 0) - label * score
                slope = (np.where(score >= 0, 1, small) / (1 + small) - label) * used
                size = weights.size + len(left_out)
                total[at:at + size] += np.vstack([(loss * used).sum(axis=0), one.T @ slope]).ravel()
                at += size

        found, at = sum_over(blocks, add, sum(w.size + len(f) for _, f, w in sent)), 0
        for _, left_out, weights, group in groups:
            size = weights.size + len(left_out)
            answers = found[at:at + size].reshape(-1, len(group)).T
            at += size
            for key, w, answer in zip(group, weights.T, answers):
                mean, scale, n = scales[key]
                loss, slope, own = answer[0] / n, answer[1:-1] / n, answer[-1] / n
                value = loss + key[1] / 2 * (w[:-1] @ w[:-1])
                try:
                    asked[key] = runs[key].send((value, np.r_[(slope - own * mean + key[1] * w[:-1]) * scale, own]))
                except StopIteration as end:
                    paths[key] = end.value
                    del asked[key]
    return {key: [plain(key, x) for x in paths[key]] for key in keys}


def held_out_scores(blocks: DataFrame, models: list[tuple[list[int], np.ndarray]]) -> DataFrame:
    """``fold``, ``label`` and ``scores``: for each of ``models`` (columns, one row of weights for each fold) the score by its fold's weights."""
    def work(batches):
        for batch in batches:
            for n, x, y in zip(*[c.to_pylist() for c in batch.columns]):
                x, y = (np.frombuffer(part, np.float32).reshape(n, -1) for part in (x, y))
                fold, label = np.divmod(y.argmax(axis=1), 2)
                scores = np.column_stack([np.einsum("ij,ij->i", x[:, own].astype(np.float64), w[fold, :-1]) + w[fold, -1] for own, w in models])
                lists = pa.ListArray.from_arrays(np.arange(n + 1, dtype=np.int32) * len(models), pa.array(scores.ravel()))
                yield pa.RecordBatch.from_arrays([pa.array(fold.astype(np.int32)), pa.array(label.astype(np.float64)), lists], names=["fold", "label", "scores"])

    return cut_lineage(blocks.mapInArrow(work, "fold int, label double, scores array<double>"))


def mean_quality(scored: DataFrame, models: int, folds: int, quality) -> list[float]:
    """For each model the mean over the folds of ``quality`` of (``label``, ``score``) rows."""
    def one(job: tuple[int, int]) -> float:
        return quality(scored.where(F.col("fold") == job[1]).select("label", F.col("scores")[job[0]].alias("score")))

    with ThreadPool(AT_ONCE) as pool:
        found = pool.map(inheritable_thread_target(scored.sparkSession)(one), [(m, f) for m in range(models) for f in range(folds)], 1)
    return np.array(found).reshape(models, folds).mean(axis=1).tolist()
