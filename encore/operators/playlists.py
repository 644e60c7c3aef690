"""A playlist for each listener: unplayed catalogue tracks that sound most like what they listen to.

Tracks lie in a space of standardised audio measures, which is cut into cells.
A listener first meets the tracks of a few promising cells. The distance of the
last one that they would get there bounds what others can offer, so only cells that
reach into that distance are met after that. Cells are then met by areas of many cells,
so that a listener is sent to a few areas, not to every cell. The result is exact.
"""

from __future__ import annotations

import sys
from collections.abc import Callable, Iterator
from heapq import heappop, heappush

import numpy as np
import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from encore.functions import nan_to_null
from encore.operators.indexing import with_global_index
from encore.session import materialize

# The functions on cells run in Python workers, which may not have this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

MEASURES = ["danceability", "energy", "valence", "tempo"]

#: Tracks in a cell, on average; more in a catalogue of over 160,000, as each listener is compared with every cell.
CELL_TRACKS = 100
#: Tracks that decide where cells end, the most tracks of a cell, and the listeners that meet in one group.
SAMPLE, GROUP_TRACKS, GROUP_LISTENERS = 50_000, 5_000, 10_000
#: Tracks of an area, on average.
AREA_TRACKS = 100_000
#: Listeners that are compared with a cell at once, and pairs that are held before only the nearest are kept.
ROWS, PAIRS = 1_000, 5_000_000


def standardised(features: DataFrame, measures: list[str]) -> tuple[DataFrame, list[str]]:
    """(track_id, measures) of the tracks that have all measures, each with mean 0 and deviation 1; constant ones left out."""
    known = features.select("track_id", *[nan_to_null(m).alias(m) for m in measures]).na.drop()
    stats = known.agg(*[f(m).alias(f"{name}_{m}") for m in measures for name, f in (("avg", F.avg), ("dev", F.stddev_pop))]).first()
    kept = [m for m in measures if stats[f"dev_{m}"]]
    return known.select("track_id", *[((F.col(m) - stats[f"avg_{m}"]) / stats[f"dev_{m}"]).alias(m) for m in kept]), kept


class Distance:
    """How far tracks are from a listener, or from each of many listeners."""

    @staticmethod
    def of(at: np.ndarray, points: np.ndarray) -> np.ndarray:
        total = np.zeros((*at.shape[:-1], len(points)))
        for n, p in enumerate(points.T):
            total += (p - at[..., n, None]) ** 2
        return np.sqrt(total)

    @staticmethod
    def bounds(at: np.ndarray, low: np.ndarray, high: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The least and greatest distance that a track between ``low`` and ``high`` can have.

        Either one listener meets many cells, or many listeners meet one.
        """
        return (np.sqrt((np.maximum(0, np.maximum(low - at, at - high)) ** 2).sum(axis=1)),
                np.sqrt((np.maximum(at - low, high - at) ** 2).sum(axis=1)))


class Product(Distance):
    """The negative inner product, in single precision like a model's scores: the greatest product is the nearest."""

    @staticmethod
    def of(at: np.ndarray, points: np.ndarray) -> np.ndarray:
        at, total = at.astype("f4"), np.zeros((*at.shape[:-1], len(points)), "f4")
        for n, p in enumerate(points.astype("f4").T):
            total += p * at[..., n, None]
        return -total.astype(float)

    @staticmethod
    def bounds(at: np.ndarray, low: np.ndarray, high: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        rounding = 1e-6 * np.maximum(np.abs(low * at), np.abs(high * at)).sum(axis=1)
        return -np.maximum(low * at, high * at).sum(axis=1) - rounding, -np.minimum(low * at, high * at).sum(axis=1) + rounding


def cell_finder(sample: np.ndarray, cells: int, tracks: int) -> Callable[[np.ndarray, np.ndarray], np.ndarray]:
    """A function from places and track numbers to cells, whose borders part ``sample`` where it spreads most.

    Tracks at one place cannot be parted by borders, so a cell that would hold too many of all ``tracks`` is dealt out by number.
    """
    axis, border, child, pieces, queue = [0], [0.0], [0], [1], []

    def add(node: int, points: np.ndarray) -> None:
        pieces[node] = 1 + int(len(points) * tracks / max(1, len(sample)) / GROUP_TRACKS)
        if (spread := len(points) * points.var(axis=0).sum() if len(points) > 1 else 0) > 0:
            heappush(queue, (-spread, node, points))

    add(0, sample)
    while queue and len(axis) < 2 * cells - 1:
        _, node, points = heappop(queue)
        axis[node] = int(points.var(axis=0).argmax())
        border[node], child[node] = points[:, axis[node]].mean(), len(axis)
        for side in (points[:, axis[node]] <= border[node], points[:, axis[node]] > border[node]):
            for values in (axis, border, child, pieces):
                values.append(0)
            add(len(axis) - 1, points[side])
    axes, borders, children, parts = map(np.array, (axis, border, child, pieces))

    def find(points: np.ndarray, numbers: np.ndarray) -> np.ndarray:
        node = np.zeros(len(points), int)
        while len(inner := np.flatnonzero(children[node])):
            at = node[inner]
            node[inner] = children[at] + (points[inner, axes[at]] > borders[at])
        return node + len(axes) * (numbers % parts[node])
    return find


def _in_cells(tracks: DataFrame, measures: list[str]) -> DataFrame:
    """(i, track_id, measures, place, cell) of the tracks, numbered in the order of their ids."""
    place = F.array(*measures).cast("array<double>")
    tracks = materialize(with_global_index(tracks, "i", "track_id").withColumn("i", F.col("i").cast("int")).withColumn("place", place))
    count = tracks.count()
    some = tracks if count <= SAMPLE else tracks.sample(SAMPLE / count, seed=1)
    sample = some.select(*measures).toPandas().to_numpy(float)
    find = cell_finder(sample, int(max(1, min(count / CELL_TRACKS, 4 * count ** 0.5))), count)

    @F.pandas_udf("int")
    def cell(place: pd.Series, i: pd.Series) -> pd.Series:
        return pd.Series(find(np.stack(place), i.to_numpy())) if len(i) else i

    return materialize(tracks.withColumn("cell", cell("place", "i")))


def _meet(visits: pd.DataFrame, there: pd.DataFrame, k: int, nearness: type[Distance]) -> pd.DataFrame:
    """The nearest unplayed tracks of one area for each listener who meets it."""
    there, rows = there.sort_values("cell"), []
    ids, points = there["i"].to_numpy("i8"), np.stack(there["place"]) if len(there) else np.empty((0, 0))
    cells = np.split(np.arange(len(there)), np.flatnonzero(np.diff(there["cell"])) + 1) if len(there) else []
    for start in range(0, len(visits), ROWS):
        some = visits.iloc[start:start + ROWS]
        at, reach = np.stack(some["at"]), some["reach"].fillna(np.inf).to_numpy()
        own = np.concatenate([(row << 32) + np.asarray(o, "i8") for row, o in enumerate(some["own"])])
        pairs, held = [], 0

        def kept() -> tuple[np.ndarray, ...]:
            """Listener, distance and track of the nearest k unplayed ones so far."""
            who, far, i = map(np.concatenate, zip(*pairs))
            who, far, i = (x[~np.isin((who << 32) + i, own)] for x in (who, far, i))
            order = np.lexsort((i, far, who))
            order = order[np.arange(len(who)) - np.searchsorted(who[order], who[order]) < k]
            return who[order], far[order], i[order]

        for cell in cells:
            here = points[cell]
            met = np.flatnonzero(nearness.bounds(at, here.min(axis=0), here.max(axis=0))[0] <= reach)
            far = nearness.of(at[met], here)
            row, track = np.nonzero(far <= reach[met, None])
            pairs.append((met[row], far[row, track], ids[cell[track]]))
            held += len(row)
            if held > PAIRS:
                pairs = [kept()]
                held = len(pairs[0][0])
        if held:
            who, far, i = kept()
            ends = np.searchsorted(who, np.arange(len(some)), "right")
            rows += [(name, far[a:b], i[a:b]) for name, a, b in zip(some["username"], [0, *ends], ends) if a < b]
    return pd.DataFrame(rows, columns=["username", "distance", "i"])


def nearest_unplayed(tracks: DataFrame, measures: list[str], profiles: DataFrame, played: DataFrame, k: int,
                     nearness: type[Distance] = Distance) -> DataFrame:
    """The ``k`` tracks nearest each profile (username, measures) that are not among the ``played`` (username, track_id)."""
    tasks = 4 * tracks.sparkSession.sparkContext.defaultParallelism
    tracks = _in_cells(tracks, measures)
    cells = (tracks.groupBy("cell").agg(F.count(F.lit(1)).alias("n"), *[F.min(m).alias(f"low_{m}") for m in measures],
                                        *[F.max(m).alias(f"high_{m}") for m in measures]).toPandas().sort_values("cell"))
    low, high = (cells[[f"{side}_{m}" for m in measures]].to_numpy(float) for side in ("low", "high"))
    numbers, sizes = cells["cell"].to_numpy(), cells["n"].to_numpy()

    own = (played.join(tracks.select("track_id", "i", "cell"), "track_id").groupBy("username")
           .agg(F.sort_array(F.collect_set(F.struct("cell", "i"))).alias("own")))
    listeners = materialize(profiles.select("username", F.array(*measures).cast("array<double>").alias("at")).join(own, "username", "left")
                            .select("username", "at", F.coalesce("own.cell", F.array()).cast("array<int>").alias("own_cells"),
                                    F.coalesce("own.i", F.array()).cast("array<int>").alias("own")).repartition(tasks))

    def nearest(searching: DataFrame, areas: np.ndarray) -> DataFrame:
        """(username, found): the k nearest tracks (distance, i) in the cells that are met; ``areas`` numbers the area of each cell."""
        begins, ends = (numbers[np.searchsorted(areas, np.arange(areas[-1] + 1), side) - past] if len(areas) else areas
                        for side, past in (("left", 0), ("right", 1)))

        def choose(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
            """The areas that each listener has to meet: all with cells in ``reach`` or, without it, with enough promising ones."""
            for batch in batches:
                rows = []
                for name, at, own_cells, own, reach in batch.itertuples(index=False):
                    least, most = nearness.bounds(at, low, high)
                    free = sizes - np.bincount(np.searchsorted(numbers, own_cells), minlength=len(sizes))
                    chosen = np.flatnonzero((free > 0) & (least <= (np.inf if np.isnan(reach) else reach)))
                    if np.isnan(reach):
                        chosen = chosen[np.argsort((least + most)[chosen])]
                        chosen = chosen[:np.searchsorted(np.cumsum(free[chosen]), k) + 1]
                    met = np.unique(areas[chosen])
                    since, until = np.searchsorted(own_cells, begins[met], "left"), np.searchsorted(own_cells, ends[met], "right")
                    rows += [(name, at, reach, area, own[a:b]) for area, a, b in zip(met, since, until)]
                yield pd.DataFrame(rows, columns=["username", "at", "reach", "area", "own"])

        visits = materialize(searching.mapInPandas(choose, "username string, at array<double>, reach double, area int, own array<int>"))
        parts = materialize(visits.groupBy("area").agg((F.count(F.lit(1)) / GROUP_LISTENERS).cast("int").alias("last")))
        dealt = (visits.join(F.broadcast(parts), "area").withColumn("part", F.pmod(F.hash("username"), F.col("last") + 1)).drop("last"))
        members = tracks.sparkSession.createDataFrame(list(zip(numbers.tolist(), areas.tolist())), "cell int, area int")
        every_part = members.join(parts, "area").select("cell", "area", F.explode(F.sequence(F.lit(0), "last")).alias("part"))
        there = tracks.select("cell", "i", "place").join(F.broadcast(every_part), "cell")
        groups = [df.repartition(tasks, "area", "part").groupBy("area", "part") for df in (dealt, there)]
        found = groups[0].cogroup(groups[1]).applyInPandas(
            lambda visits, there: _meet(visits, there, k, nearness), "username string, distance array<double>, i array<int>")
        every = F.flatten(F.collect_list(F.arrays_zip("distance", "i")))
        return found.groupBy("username").agg(F.slice(F.sort_array(every), 1, k).alias("found"))

    first = nearest(listeners.withColumn("reach", F.lit(float("nan"))), np.arange(len(numbers)))
    last = F.get("found", F.lit(k - 1))["distance"]
    reaches = first.select("username", (last + F.abs(last) * 1e-9 + 1e-9).alias("reach"))
    areas = np.unique(np.cumsum(sizes) // AREA_TRACKS, return_inverse=True)[1]
    second = nearest(listeners.join(reaches, "username", "left").withColumn("reach", F.coalesce("reach", F.lit(float("inf")))), areas)
    return (second.select("username", F.posexplode("found").alias("rank", "track")).join(tracks.select("i", "track_id"), F.col("track.i") == F.col("i"))
            .select("username", (F.col("rank") + 1).alias("rank"), "track_id", "track.distance"))


def listener_feature_playlists(listened: DataFrame, features: DataFrame, k: int = 50) -> DataFrame:
    """``k`` unplayed tracks for each listener, nearest to the mean of their tracks weighted by listening time.

    ``listened`` has a row (username, track_id, ms_played) for each listener and track. Listeners
    without listening time on tracks with features get no playlist.
    """
    tracks, measures = standardised(features, MEASURES)
    listened, tracks = materialize(listened), materialize(tracks)
    total = F.sum("ms_played")
    profiles = (listened.join(tracks, "track_id").groupBy("username")
                .agg(total.alias("ms"), *[F.sum(F.col("ms_played") * F.col(m)).alias(m) for m in measures]).where("ms > 0")
                .select("username", *[(F.col(m) / F.col("ms")).alias(m) for m in measures]))
    return nearest_unplayed(tracks, measures, profiles, listened.select("username", "track_id"), k)
