"""Center sets as constants inside point-wise columns.

A center set is a parameter of a job: it is collected to the driver once and
travels with the function that compares points with it. That function works on
whole Arrow batches in NumPy, so nearest-center search over a large point table
is a single map-side projection, with no join and no shuffle, and the plan is the
same for three centers and for many thousands.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from orbis.operators.kcenter_local import nearest_of, point_matrix

NEAREST = "struct<distance: double, center_rank: int>"


@dataclass(frozen=True)
class Centers:
    """An ordered center set: ``ranks[i]`` is the rank of ``coords[i]``."""

    ranks: tuple[int, ...]
    coords: tuple[tuple[float, ...], ...]
    point_ids: tuple[int | None, ...] = ()

    def __len__(self) -> int:
        return len(self.ranks)


def collect_centers(
    centers: DataFrame,
    rank_col: str = "center_rank",
    coords_col: str = "coords",
    id_col: str | None = None,
) -> Centers:
    """Bring a center set to the driver in rank order."""
    cols = [rank_col, coords_col] + ([id_col] if id_col else [])
    rows = centers.select(*cols).orderBy(rank_col).collect()
    return Centers(
        ranks=tuple(int(r[0]) for r in rows),
        coords=tuple(tuple(float(x) for x in r[1]) for r in rows),
        point_ids=tuple(int(r[2]) for r in rows) if id_col else (),
    )


def centers_from_rows(rows: Sequence[tuple[int, Sequence[float]]]) -> Centers:
    return Centers(
        ranks=tuple(int(r) for r, _ in rows), coords=tuple(tuple(map(float, c)) for _, c in rows)
    )


def nearest(coords: str, centers: Centers) -> Column:
    """Struct ``(distance, center_rank)`` of the nearest center.

    Among equally near centers the lower rank wins. Null where ``coords`` is
    null or the set is empty.
    """
    if len(centers) == 0:
        return F.lit(None).cast(NEAREST)
    in_order = np.argsort(centers.ranks, kind="stable")
    places = np.array(centers.coords, dtype=np.float64)[in_order]
    ranks = np.array(centers.ranks, dtype=np.int32)[in_order]

    @F.arrow_udf(NEAREST)
    def find(points: pa.Array) -> pa.Array:
        given = np.asarray(points.is_valid())
        distance, rank = np.zeros(len(points)), np.zeros(len(points), np.int32)
        distance[given], nearest_place = nearest_of(point_matrix(points), places)
        rank[given] = ranks[nearest_place]
        fields = [pa.array(distance), pa.array(rank)]
        return pa.StructArray.from_arrays(fields, ["distance", "center_rank"], mask=pa.array(~given))

    return find(coords)
