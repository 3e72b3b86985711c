"""Groups of similar entities: k-means from several starts at once.

Each pass over the data serves all starts, and only sums per start and group
leave the tasks. The best start goes on alone until no entity changes its group.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def _points(batch: pa.RecordBatch) -> np.ndarray:
    column = batch.column("point")
    return column.flatten().to_numpy(zero_copy_only=False).reshape(len(column), -1)


def _distances(points: np.ndarray, centres: np.ndarray) -> np.ndarray:
    """Squared distance of each point from each centre."""
    return sum((points[:, d, None] - centres[None, :, d]) ** 2 for d in range(points.shape[1]))


def _first_centres(points: DataFrame, groups: int, starts: int, seed: int) -> np.ndarray:
    """Starting centres, far apart: each is drawn with a chance in proportion to
    the squared distance from those before it.

    Every point draws a waiting time that is short where that chance is high, and
    the shortest of all wins. Draws depend on the point's hash, so the result does
    not depend on how the rows are dealt out.
    """
    draws = np.random.default_rng(seed).integers(0, 1 << 63, (groups, starts, 2), dtype=np.uint64) | np.uint64(1)
    centres = None
    for turn in range(groups):

        def race(batches: Iterator[pa.RecordBatch], turn=turn, centres=centres) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                x, key = _points(batch), batch.column("key").to_numpy().view(np.uint64)
                waits, winners = [], []
                for start, (factor, shift) in enumerate(draws[turn]):
                    chance = ((key * factor + shift) >> np.uint64(11)).astype(float) + 0.5
                    weight = np.ones(len(x)) if centres is None else _distances(x, centres[start]).min(axis=1)
                    with np.errstate(divide="ignore"):
                        wait = -np.log(chance / (1 << 53)) / weight
                    waits.append(wait.min())
                    winners.append(x[wait.argmin()])
                yield pa.RecordBatch.from_pydict({"start": list(range(starts)), "wait": waits, "point": winners})

        won = points.mapInArrow(race, "start long, wait double, point array<double>")
        rows = won.groupBy("start").agg(F.min_by("point", "wait").alias("point")).collect()
        new = np.array([r.point for r in sorted(rows, key=lambda r: r.start)])[:, None]
        centres = new if centres is None else np.concatenate([centres, new], axis=1)
    return centres


def _improved(points: DataFrame, centres: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The error of each start, and its centres moved to the means of their groups.

    A centre without members moves to the point that is farthest from its own.
    """
    size = centres.shape[2]

    def sums(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            x, rows = _points(batch), []
            for start, own in enumerate(centres):
                far = _distances(x, own)
                group, error = far.argmin(axis=1), far.min(axis=1)
                for g in np.unique(group):
                    mine = group == g
                    worst = np.where(mine, error, -1.0).argmax()
                    rows.append([start, g, mine.sum(), error[mine].sum(), error[worst], x[worst], *x[mine].sum(axis=0)])
            yield pa.RecordBatch.from_pydict({name: list(values) for name, values in zip(names, zip(*rows))})

    names = ["start", "group", "n", "error", "worst", "far", *[f"x{d}" for d in range(size)]]
    schema = "start long, group long, n long, error double, worst double, far array<double>"
    schema += "".join(f", x{d} double" for d in range(size))
    totals = points.mapInArrow(sums, schema).groupBy("start", "group")
    summed = [F.sum(c).alias(c) for c in ("n", "error", *names[6:])]
    rows = totals.agg(*summed, F.max("worst").alias("worst"), F.max_by("far", "worst").alias("far")).collect()
    moved, errors = centres.copy(), np.zeros(len(centres))
    for r in rows:
        errors[r.start] += r.error
        moved[r.start, r.group] = [r[f"x{d}"] / r.n for d in range(size)]
    for start in range(len(centres)):
        mine = sorted((r for r in rows if r.start == start), key=lambda r: -r.worst)
        empty = sorted({*range(centres.shape[1])} - {r.group for r in mine})
        for group, r in zip(empty, (r for r in mine if r.worst > 0)):
            moved[start, group] = r.far
    return errors, moved


def similar_groups(df: DataFrame, entity: str, features: str, groups: int, starts: int = 24, passes: int = 12, seed: int = 1) -> DataFrame:
    """Sorts entities into ``groups`` by the distance of their ``features``.

    ``df`` has one row per ``entity`` with an array of doubles without NULLs; it is
    read many times, so write or checkpoint it first. ``starts`` solutions are
    improved ``passes`` times. The best is then improved until its groups stay as
    they are. No group is empty if there are as many distinct points.

    Returns ``df`` with ``group``, from 1.
    """
    points = df.select(F.xxhash64(entity).alias("key"), F.col(features).alias("point"))
    if points.isEmpty():
        return df.withColumn("group", F.lit(None).cast("int"))
    centres = _first_centres(points, groups, starts, seed)
    for _ in range(passes):
        errors, moved = _improved(points, centres)
        centres = moved
    best = int(errors.argmin())
    centres = centres[best : best + 1]
    while True:
        _, moved = _improved(points, centres)
        if np.allclose(moved, centres, rtol=1e-12, atol=1e-12):  # equal but for the order of sums
            break
        centres = moved
    distance = lambda c: F.aggregate(
        F.zip_with(features, F.array(*map(F.lit, c)), lambda a, b: (a - b) * (a - b)), F.lit(0.0), lambda t, x: t + x
    )
    nearest = F.array_min(F.array(*[F.struct(distance(c.tolist()), F.lit(g + 1).alias("group")) for g, c in enumerate(centres[0])]))
    return df.withColumn("group", nearest["group"])
