"""Hard negatives by inner product, found with cover trees.

For each anchor, its best rows of the same label are positives, and for each positive the best
rows of other labels whose score lies in a window below the positive's score are negatives.

Candidates are cut into blocks of bounded size by a hash of their id, and anchors likewise; a
task takes one block of each. It puts one more component on every candidate so that all have
the same length, which makes inner products fall with the distance. A tree covers the
candidates with balls whose radius halves from level to level. A ball's centre and its covering
radius bound the scores of all rows in it, so a search takes the balls with the highest bounds
first, leaves out those that lie outside its window, and stops when no ball can beat what it
has found. Rows in leaves are scored exactly. A task returns its best few rows per search, and
the best of all tasks are the answer.

Defined results: rows with a null id, label or vector, or with a component that is null or not
finite take no part. Vectors of different lengths are compared as if the shorter one ended in
zeros. Rows that repeat an id are rows of their own, but never a positive of each other. Higher
scores come first, ties by smaller id.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cellscope.llm.storage import stored
from cellscope.session import ensure_importable

#: Candidates and anchors that one task takes at most, in the mean.
BLOCK_ROWS = 8_000
BLOCK_ANCHORS = 8_000
#: Rows of a ball that is not split further.
LEAF_ROWS = 16
#: Centres that are tried at once when a ball is split.
TRIED = 128
#: Balls that a search opens at once.
OPENED = 64
#: Spare room for rounding in bounds, as a share of the longest vector's square.
SLACK = 1e-9


def _ranges(starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """All numbers of some ranges, one range after the other."""
    sizes = ends - starts
    return np.repeat(starts - np.cumsum(sizes) + sizes, sizes) + np.arange(int(sizes.sum()))


class CoverTree:
    """Candidates under balls whose radius halves from level to level.

    Ball ``k`` holds the rows ``order[starts[k]:ends[k]]`` and the balls from ``first[k]`` up to
    ``last[k]``; a leaf holds none.
    """

    def __init__(self, vectors: np.ndarray):
        squares = np.einsum("ij,ij->i", vectors, vectors)
        self.vectors = vectors
        self.longest = float(squares.max(initial=0.0))
        self.lifted = np.column_stack([vectors, np.sqrt(self.longest - squares)])
        self.order = np.arange(len(vectors))
        far = float(self._distances(self.order, self.order[:1]).max(initial=0.0))
        starts, ends, centres, radii, first, last = [0], [len(vectors)], [0], [far], [0], [0]
        ball = 0
        while ball < len(starts):
            start, end = starts[ball], ends[ball]
            if end - start > LEAF_ROWS and radii[ball]:
                rows, sizes, own_centres, own_radii = self._split(self.order[start:end], radii[ball] / 2)
                self.order[start:end] = rows
                stops = start + np.cumsum(sizes)
                first[ball], last[ball] = len(starts), len(starts) + sizes.size
                starts += (stops - sizes).tolist()
                ends += stops.tolist()
                centres += own_centres.tolist()
                radii += own_radii.tolist()
                first += [0] * sizes.size
                last += [0] * sizes.size
            ball += 1
        self.starts, self.ends, self.first, self.last = (np.array(own) for own in (starts, ends, first, last))
        self.centres, self.radii = vectors[centres] if len(vectors) else vectors, np.array(radii)

    def _distances(self, rows: np.ndarray, centres: np.ndarray) -> np.ndarray:
        return np.sqrt((2 * self.longest - 2 * self.lifted[rows] @ self.lifted[centres].T).clip(0))

    def _split(self, left: np.ndarray, radius: float) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
        """Rows in the order of balls of at most some radius; the balls' sizes, centres and true radii."""
        rows, sizes, centres, radii = [], [], [], []
        while left.size:
            tried = left[:TRIED]
            apart = self._distances(tried, tried) > radius
            # A centre must not lie in the ball of one before it.
            chosen: list[int] = []
            for k in range(tried.size):
                if apart[k, chosen].all():
                    chosen.append(k)
            far = self._distances(left, tried[chosen])
            # Rounding must not move a centre out of its own ball.
            far[chosen, np.arange(len(chosen))] = 0
            nearest = far.argmin(axis=1)
            least = far[np.arange(left.size), nearest]
            inside = least <= radius
            order = np.argsort(nearest[inside], kind="stable")
            own = np.bincount(nearest[inside], minlength=len(chosen))
            rows.append(left[inside][order])
            sizes.append(own)
            centres.append(tried[chosen])
            radii.append(np.maximum.reduceat(least[inside][order], np.cumsum(own) - own))
            left = left[~inside]
        return np.concatenate(rows), np.concatenate(sizes), np.concatenate(centres), np.concatenate(radii)

    def best(self, query: np.ndarray, low: float, high: float, fits: np.ndarray, ids: np.ndarray, most: int, seen: dict[int, np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
        """Rows and scores of the ``most`` best rows that fit and score from ``low`` to ``high``.

        ``seen`` keeps the query's scores of centres for its next search.
        """
        length = float(np.sqrt(query @ query))
        spare = SLACK * (self.longest + length * length)
        rows, scores = np.empty(0, np.int64), np.empty(0)
        balls, bounds = np.array([0]), np.array([high])
        while balls.size:
            # The highest bounds first.
            place = np.argpartition(-bounds, OPENED) if balls.size > OPENED else np.arange(balls.size)
            opened, balls, bounds = balls[place[:OPENED]], balls[place[OPENED:]], bounds[place[OPENED:]]
            leaf = self.first[opened] == self.last[opened]
            more = self.order[_ranges(self.starts[opened[leaf]], self.ends[opened[leaf]])]
            more = more[fits[more]]
            score = self.vectors[more] @ query
            within = (score >= low) & (score <= high)
            rows, scores = np.append(rows, more[within]), np.append(scores, score[within])
            top = np.lexsort((ids[rows], -scores))[:most]
            rows, scores = rows[top], scores[top]
            for ball in opened[~leaf].tolist():
                own = slice(self.first[ball], self.last[ball])
                if ball not in seen:
                    seen[ball] = self.centres[own] @ query
                reach = length * self.radii[own] + spare
                meets = (seen[ball] + reach >= low) & (seen[ball] - reach <= high)
                balls = np.append(balls, np.flatnonzero(meets) + self.first[ball])
                bounds = np.append(bounds, np.minimum((seen[ball] + reach)[meets], high))
            if rows.size == most:
                # Balls that cannot beat what is found are left out.
                keep = bounds >= scores[-1]
                balls, bounds = balls[keep], bounds[keep]
        return rows, scores


def _matrix(vectors: pd.Series, width: int) -> np.ndarray:
    out = np.zeros((len(vectors), width))
    for k, own in enumerate(vectors):
        out[k, : len(own)] = own
    return out


def finite(vector: Column) -> Column:
    """Whether a vector is there and all its components are finite numbers."""
    return vector.isNotNull() & F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) != float("inf")))


def _searched(candidates: pd.DataFrame, anchors: pd.DataFrame, most: int, windows: bool) -> pd.DataFrame:
    """The best candidates of every search of the anchors, in one task."""
    width = max(candidates["vector"].str.len().max(), anchors["vector"].str.len().max())
    # Equal input gives equal trees, in whatever order rows arrive.
    candidates = candidates.sort_values("vec_id", kind="stable")
    tree = CoverTree(_matrix(candidates["vector"], width))
    ids, labels = candidates["vec_id"].to_numpy(), candidates["label"].to_numpy()
    same = {label: labels == label for label in anchors["label"].unique()}
    out = []
    for anchor, label, query, searches in zip(anchors["vec_id"], anchors["label"], _matrix(anchors["vector"], width), anchors["searches"], strict=True):
        fits = ~same[label] if windows else same[label] & (ids != anchor)
        seen: dict[int, np.ndarray] = {}
        for search in searches:
            rows, scores = tree.best(query, search["low"], search["high"], fits, ids, most, seen)
            out += [(anchor, search["of"], own, score) for own, score in zip(ids[rows].tolist(), scores.tolist(), strict=True)]
    return pd.DataFrame(out, columns=["anchor_id", "of", "found_id", "score"])


SEARCH = "array<struct<of:long,low:double,high:double>>"


def _best(candidates: DataFrame, anchors: DataFrame, most: int, windows: bool) -> DataFrame:
    """The best candidates of every search over all blocks, with their rank."""
    blocks = [max(1, -(-rows.count() // size)) for rows, size in ((candidates, BLOCK_ROWS), (anchors, BLOCK_ANCHORS))]
    own, other = (F.pmod(F.xxhash64("vec_id"), F.lit(n)).cast("int") for n in blocks)
    every = [F.explode(F.sequence(F.lit(0), F.lit(n - 1))) for n in blocks]
    left = candidates.select("vec_id", "label", "vector", own.alias("block"), every[1].alias("group"))
    right = anchors.select("vec_id", "label", "vector", "searches", other.alias("group"), every[0].alias("block"))

    def searched(some: pd.DataFrame, queries: pd.DataFrame) -> pd.DataFrame:
        if some.empty or queries.empty:
            return pd.DataFrame(columns=["anchor_id", "of", "found_id", "score"])
        return _searched(some, queries, most, windows)

    key = ["block", "group"]
    found = left.groupBy(*key).cogroup(right.groupBy(*key)).applyInPandas(searched, "anchor_id long, of long, found_id long, score double")
    order = Window.partitionBy("anchor_id", "of").orderBy(F.desc("score"), "found_id")
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= most)


def hard_negatives(
    rows: DataFrame,
    anchors: DataFrame,
    positives: int = 5,
    negatives: int = 5,
    least: float = 0.8,
    vec_id: str = "vec_id",
    vector: str = "vector",
    label: str = "label",
) -> DataFrame:
    """For every anchor and each of its positives, the best rows of other labels in the positive's window.

    A negative scores from ``least`` times the positive's score up to that score. ``anchors``
    are rows of the same form as ``rows``; each should have an id of its own.
    """
    ensure_importable(rows.sparkSession)

    def whole(some: DataFrame) -> DataFrame:
        own = some.select(F.col(vec_id).cast("long").alias("vec_id"), F.col(label).alias("label"), F.col(vector).cast("array<double>").alias("vector"))
        return own.dropna().where(finite(F.col("vector")))

    candidates, queries = stored(whole(rows)), stored(whole(anchors))
    everything = F.array(F.struct(F.lit(0).cast("long").alias("of"), F.lit(float("-inf")).alias("low"), F.lit(float("inf")).alias("high")))
    close = stored(_best(candidates, queries.withColumn("searches", everything), positives, windows=False))
    window = F.struct(F.col("found_id").alias("of"), (F.col("score") * least).alias("low"), F.col("score").alias("high"))
    searches = close.groupBy(F.col("anchor_id").alias("vec_id")).agg(F.collect_list(window).alias("searches"))
    hard = _best(candidates, queries.join(searches, "vec_id"), negatives, windows=True)
    scores = close.select("anchor_id", F.col("found_id").alias("of"), F.col("score").alias("positive_score"))
    return hard.join(scores, ["anchor_id", "of"]).select(
        "anchor_id", F.col("of").alias("positive_id"), "rank", F.col("found_id").alias("negative_id"), "positive_score", F.col("score").alias("negative_score")
    )
