"""In-task k-center routines for bounded point groups (NumPy).

These run inside one Spark task on a group whose size is checked first: a
gathered coreset (at most buckets x (k+z+1) rows) or one raw point file.
Distances add squared differences in coordinate order, then take the square
root, matching the column expressions used on full tables.
"""

from __future__ import annotations

import math
import sys
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle

# Functions of this module run inside Python workers; shipping the module by
# value means workers need only NumPy and pandas, not this package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

# Points whose common box is compared with a ball before they are.
BOX = 512
# Distances held at once, few enough to stay in a core's cache, and compared in one call.
AT_ONCE, IN_A_CALL = 1 << 17, 1 << 20
# Relative margins that leave to the exact test what rounding could change.
INNER_MARGIN, OUTER_MARGIN = 1.0 - 1e-9, 1.0 + 1e-9
# Error of a squared distance in single precision, for each term of its sum, if no coordinate is above 1.
SINGLE_ERROR = 5e-7


def distances_to(X: np.ndarray, y: np.ndarray) -> np.ndarray:
    """Distance from every row of ``X`` to point ``y``."""
    acc = np.zeros(X.shape[0])
    for i in range(X.shape[1]):
        diff = X[:, i] - y[i]
        acc = acc + diff * diff
    return np.sqrt(acc)


def point_matrix(coords: pa.Array) -> np.ndarray:
    """The points of an Arrow list array as rows; nulls are left out."""
    coords = coords.drop_null()
    return coords.flatten().to_numpy(zero_copy_only=False).reshape(len(coords), -1)


def nearest_of(X: np.ndarray, centers: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Distance and position of the nearest of ``centers`` for every row of ``X``.

    The earlier center wins among equally near ones.
    """
    near, owner = np.full(X.shape[0], np.inf), np.zeros(X.shape[0], dtype=np.int64)
    for i, center in enumerate(centers):
        distance = distances_to(X, center)
        closer = distance < near
        near[closer], owner[closer] = distance[closer], i
    return near, owner


def squared_limit(radius: float) -> float:
    """The largest number whose square root is at most ``radius``."""
    limit = radius * radius
    while math.sqrt(limit) > radius:
        limit = math.nextafter(limit, 0.0)
    while limit < math.inf and math.sqrt(math.nextafter(limit, math.inf)) <= radius:
        limit = math.nextafter(limit, math.inf)
    return limit


def _squares(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Squared distances between the last axes of ``a`` and ``b``, added in coordinate order."""
    total = 0.0
    for i in range(a.shape[-1]):
        gap = a[..., i] - b[..., i]
        gap *= gap
        total = gap if i == 0 else total + gap
    return total


def _within(X: np.ndarray, planes: np.ndarray, at: np.ndarray, limits: np.ndarray) -> np.ndarray:
    """The weight of ``X`` at squared distances up to ``limits`` from each of ``at``.

    ``planes`` are the :func:`_bit_planes` of the weights. A product in single
    precision compares all pairs, and those near a limit are compared exactly.
    """
    middle = X.mean(0)
    a, b = at - middle, X - middle
    a_squares, b_squares = np.einsum("ij,ij->i", a, a), np.einsum("ij,ij->i", b, b)
    scale = max(a_squares.max(), b_squares.max())
    if 1e-200 < scale < 1e200:
        root, slack = math.sqrt(scale), np.float32(SINGLE_ERROR * (X.shape[1] + 8))
        left = np.column_stack([a / root, (a_squares - limits) / scale, np.ones(len(a))]).astype(np.float32)
        right = np.vstack([b.T * (-2 / root), np.ones(len(b)), b_squares / scale]).astype(np.float32)
        inside, perhaps = (np.zeros((len(at), planes.shape[1]), np.uint64) for _ in range(2))
        step, used = max(1, AT_ONCE // len(X)), -(-len(X) // 8)
        for rows in (slice(i, i + step) for i in range(0, len(at), step)):
            beyond = left[rows] @ right
            inside.view(np.uint8)[rows, :used] = np.packbits(beyond <= -slack, axis=1)
            perhaps.view(np.uint8)[rows, :used] = np.packbits(beyond <= slack, axis=1)
        row, word = np.nonzero(inside != perhaps)
        unsure = np.unpackbits((inside ^ perhaps)[row, word].view(np.uint8).reshape(-1, 8), axis=1)
        which, bit = np.nonzero(unsure)
        i, j = row[which], 64 * word[which] + bit
        near = _squares(at[i], X[j]) <= limits[i]
        np.bitwise_or.at(inside.view(np.uint8), (i[near], j[near] // 8), (128 >> j[near] % 8).astype(np.uint8))
    else:
        inside = _packed(_squares(at[:, None], X[None]) <= limits[:, None])
    totals = np.zeros(len(at), np.int64)
    ones = np.ones(inside.shape[1], np.float32)
    for power, plane in enumerate(planes):
        totals += (np.bitwise_count(inside & plane).astype(np.float32) @ ones).astype(np.int64) << power
    return totals


def _packed(flags: np.ndarray) -> np.ndarray:
    """The rows of ``flags`` as bits of 64-bit words."""
    bits = np.packbits(flags, axis=1)
    short = -bits.shape[1] % 8
    return (np.pad(bits, ((0, 0), (0, short))) if short else bits).view(np.uint64)


def _bit_planes(w: np.ndarray) -> np.ndarray:
    """For each binary digit of the weights, which of them have it, as :func:`_packed` bits."""
    return _packed((w >> np.arange(int(w.max()).bit_length())[:, None] & 1).astype(bool))


def box_squares(low: np.ndarray, high: np.ndarray, at: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Squared distances of each of ``at`` from the nearest and the farthest place of a box."""
    near, far = np.zeros(len(at)), np.zeros(len(at))
    for i in range(at.shape[1]):
        below, above = low[i] - at[:, i], at[:, i] - high[i]
        gap = np.maximum(np.maximum(below, above), 0.0)
        near += gap * gap
        gap = np.minimum(below, above)
        far += gap * gap
    return near, far


def ball_sums(X: np.ndarray, w: np.ndarray, at: np.ndarray, limits: np.ndarray) -> np.ndarray:
    """The weight of ``X`` at squared distances up to ``limits`` from each of ``at``, as whole numbers."""
    totals = np.zeros(len(at), np.int64)
    at = np.asfortranarray(at)  # boxes are compared coordinate by coordinate
    for start in range(0, len(X), BOX):
        left = w[start : start + BOX]
        part, left = X[start : start + BOX][left > 0], left[left > 0]
        if not len(part):
            continue
        near, far = box_squares(part.min(0), part.max(0), at)
        inside = far <= limits * INNER_MARGIN
        totals[inside] += left.sum()
        cut = np.flatnonzero(~inside & (near <= limits * OUTER_MARGIN))
        planes = _bit_planes(left) if len(cut) else None
        step = max(1, IN_A_CALL // len(part))
        for rows in (cut[i : i + step] for i in range(0, len(cut), step)):
            totals[rows] += _within(part, planes, at[rows], limits[rows])
    return totals


def min_pair_distance(X: np.ndarray) -> float | None:
    """Least distance between two different rows; None for fewer than two."""
    n = X.shape[0]
    if n < 2:
        return None
    best = np.inf
    for i in range(n - 1):
        best = min(best, float(distances_to(X[i + 1 :], X[i]).min()))
    return best


@dataclass
class CoverStep:
    index: int
    ball_weight: int
    uncovered_weight: int


@dataclass
class CoverResult:
    steps: list[CoverStep] = field(default_factory=list)
    uncovered_weight: int = 0


def greedy_cover(X: np.ndarray, w: np.ndarray, k: int, ball: float, cover: float) -> CoverResult:
    """Up to ``k`` greedy centers: each the heaviest ball of uncovered weight.

    Every point is scored, covered or not; the lowest index wins ties. The
    chosen center covers all points within ``cover`` of it.
    """
    w = w.astype(np.int64)
    result = CoverResult(uncovered_weight=int(w.sum()))
    limits, scores, newly = np.full(len(X), squared_limit(ball)), np.zeros(len(X), np.int64), w
    while len(result.steps) < k and result.uncovered_weight > 0:
        # A ball loses what the last center covered, which is less to weigh than what is left.
        change = ball_sums(X, newly, X, limits)
        scores = scores - change if result.steps else change
        best = int(np.argmax(scores))
        newly = np.where(distances_to(X, X[best]) <= cover, w, 0)
        w = w - newly
        result.uncovered_weight -= int(newly.sum())
        result.steps.append(CoverStep(best, int(scores[best]), result.uncovered_weight))
    return result


@dataclass
class Guess:
    radius: float
    cover: CoverResult
    success: bool


def first_distinct(X: np.ndarray, m: int) -> np.ndarray:
    """The first ``m`` distinct locations in row order."""
    _, first = np.unique(X, axis=0, return_index=True)
    return X[np.sort(first)[:m]]


def seed_radius(X: np.ndarray) -> float:
    d = min_pair_distance(X)
    return 0.0 if d is None else d / 2.0


def radius_search(
    X: np.ndarray, w: np.ndarray, k: int, z: float, alpha: float = 0.0, max_guesses: int = 4096
) -> list[Guess]:
    """Radius doubling over greedy covers; returns every guess tried.

    The first radius is half the least distance among the first k+z+1 rows.
    A failed radius of 0 is followed by the same measure over the first
    k+z+1 distinct locations; otherwise the radius doubles. The last guess
    is the first one whose uncovered weight is at most ``z``.
    """
    check_parameters(k, z, alpha)
    m = int(k + z + 1)
    guesses: list[Guess] = []
    if X.shape[0] == 0:
        return guesses
    r = seed_radius(X[:m])
    while len(guesses) < max_guesses:
        cover = greedy_cover(X, w, k, (1 + 2 * alpha) * r, (3 + 4 * alpha) * r)
        ok = cover.uncovered_weight <= z
        guesses.append(Guess(r, cover, ok))
        if ok:
            return guesses
        r = seed_radius(first_distinct(X, m)) if r == 0 else r * 2
    raise RuntimeError("radius search did not converge")


def check_parameters(k: int, z: float, alpha: float = 0.0) -> None:
    if k < 1:
        raise ValueError("k must be >= 1")
    if z < 0:
        raise ValueError("z must be >= 0")
    if alpha < 0:
        raise ValueError("alpha must be >= 0")


def objective(X: np.ndarray, centers: np.ndarray, z: int) -> float:
    """The (z+1)-th largest nearest-center distance; 0.0 when z >= n."""
    n = X.shape[0]
    if z >= n or centers.shape[0] == 0:
        return 0.0
    near = np.full(n, np.inf)
    for c in centers:
        near = np.minimum(near, distances_to(X, c))
    return float(np.sort(near)[::-1][z])


def farthest_first(X: np.ndarray, m: int) -> tuple[list[int], list[float | None], np.ndarray, np.ndarray]:
    """Farthest-first traversal from row 0; stops early at distance 0.

    Returns chosen row indices, their selection distances, and for every row
    the index (into the chosen list) of its nearest chosen row, the earlier
    one on ties, with that distance.
    """
    n = X.shape[0]
    if n == 0 or m < 1:
        return [], [], np.zeros(0, dtype=np.int64), np.zeros(0)
    chosen = [0]
    sel: list[float | None] = [None]
    near = distances_to(X, X[0])
    owner = np.zeros(n, dtype=np.int64)
    while len(chosen) < m:
        nxt = int(np.argmax(near))
        if near[nxt] <= 0:
            break
        chosen.append(nxt)
        sel.append(float(near[nxt]))
        d = distances_to(X, X[nxt])
        closer = d < near
        owner[closer] = len(chosen) - 1
        near = np.where(closer, d, near)
    return chosen, sel, owner, near


def coreset_compressor(m: int):
    """A grouped-map function reducing one bucket's rows to ``m`` weighted points.

    Rows carry ``bucket, point_id, coords, weight`` and ``_new`` (0 for rows
    of the coreset carried over, 1 for new rows); carried rows come first,
    then new rows in id order, and the traversal starts at the first row.
    Each chosen point takes the weight of the rows nearest to it.
    """
    import pandas as pd

    def compress(pdf: "pd.DataFrame") -> "pd.DataFrame":
        pdf = pdf.sort_values(["_new", "point_id"])
        X = np.array([np.asarray(c, dtype=float) for c in pdf["coords"]])
        w = pdf["weight"].to_numpy(dtype=np.int64)
        chosen, _, owner, _ = farthest_first(X, m)
        weights = np.bincount(owner, weights=w, minlength=len(chosen)).astype(np.int64)
        return pd.DataFrame(
            {
                "bucket": np.int32(pdf["bucket"].iloc[0]),
                "point_id": pdf["point_id"].to_numpy()[chosen],
                "coords": [list(map(float, X[i])) for i in chosen],
                "weight": weights,
            }
        )

    return compress
