"""k-center with outliers kept current month by month, from stored coresets."""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from orbis.operators import kcenter_local as local
from orbis.operators.traversal import weighted_coreset
from orbis.sources.sinks import read_if_present

SOLUTIONS = "month date, center_rank int, point_id bigint, n_points bigint, final_radius double"


class CoresetStore:
    """Weighted coresets of the months applied so far.

    Layout under the store folder: ``coresets`` holds each month's chosen points
    with the weight of the points nearest to each, and ``applied`` the months of
    each run, written last as its commit record. A run that stops before that
    leaves nothing that is read, and the next run writes over it. Up to
    ``k + z + 1`` rows a month are kept, whatever the number of points.
    """

    def __init__(self, spark: SparkSession, root: str, k: int, z: int):
        local.check_parameters(k, z)
        self.spark, self.root, self.k, self.z = spark, root.rstrip("/"), k, z

    def _applied(self) -> DataFrame:
        found = read_if_present(self.spark, f"{self.root}/applied")
        return self.spark.createDataFrame([], "month date, run int") if found is None else found

    def catch_up(self, points: DataFrame, dim: int) -> None:
        """Apply the months of ``points`` (with a column ``month``) after the last one applied.

        All of them advance together, each as a bucket of its own, so the result
        is the same as month by month.
        """
        last = self._applied().agg(F.max("month").alias("month"), F.max("run").alias("run")).first()
        new = points if last.month is None else points.where(F.col("month") > F.lit(last.month))
        number = (F.year("month") * 12 + F.month("month") - 1).cast("int")
        chosen = weighted_coreset(new.withColumn("bucket", number), self.k + self.z + 1, dim)
        run = 0 if last.run is None else last.run + 1
        month = F.make_date(F.expr("bucket div 12").cast("int"), (F.col("bucket") % 12 + 1).cast("int"), F.lit(1))
        coresets = chosen.select(month.alias("month"), "center_rank", "point_id", "coords", "weight")
        coresets.write.mode("overwrite").parquet(f"{self.root}/coresets/run={run}")
        chosen.unpersist()
        months = self.spark.read.parquet(f"{self.root}/coresets/run={run}").select("month").distinct()
        if not months.isEmpty():
            months.coalesce(1).write.mode("overwrite").parquet(f"{self.root}/applied/run={run}")

    def coresets(self) -> DataFrame:
        """``month, center_rank, point_id, coords, weight`` of every applied month."""
        stored = self.spark.read.parquet(f"{self.root}/coresets")
        return stored.join(F.broadcast(self._applied()), ["run", "month"], "left_semi").drop("run")

    def solutions(self, alpha: float = 2.0) -> DataFrame:
        """The centers found on all points up to each month, with their number and the last radius.

        Each month's task gets the coresets up to then, ``k + z + 1`` rows for
        each month.
        """
        k, z = self.k, self.z

        def solve(key: tuple, rows: pd.DataFrame) -> pd.DataFrame:
            rows = rows.sort_values(["month", "center_rank"])
            guesses = local.radius_search(np.array(rows["coords"].tolist()), rows["weight"].to_numpy("int64"), k, z, alpha)
            steps, ids = guesses[-1].cover.steps, rows["point_id"].to_numpy()
            found = pd.DataFrame({"center_rank": range(len(steps)), "point_id": [int(ids[s.index]) for s in steps]})
            return found.assign(month=key[0], n_points=int(rows["weight"].sum()), final_radius=float(guesses[-1].radius))[
                ["month", "center_rank", "point_id", "n_points", "final_radius"]
            ]

        stored = self.coresets()
        until = stored.select(F.col("month").alias("until")).distinct()
        # One row for each month and each later one, of months only.
        pairs = until.join(F.broadcast(until.select(F.col("until").alias("month"))), F.col("month") <= F.col("until"))
        return stored.join(F.broadcast(pairs), "month").groupBy("until").applyInPandas(solve, SOLUTIONS)
