"""Exact nearest-neighbour means for rows with gaps, through a tree of boxes.

Equal rows are one point with a weight. Points are split by the features they have, and then by a
k-d tree into regions, each searched by a few tasks. The driver and every task hold the regions'
bounding boxes, never all points. A search visits the region that promises the nearest donors first,
which bounds how far its neighbours can be, and then only the regions whose boxes come that close.
Within a region the same is done with the cells of a finer tree. So the work grows with the rows and
not with their pairs, and no donor within reach is missed.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from hackney.session import materialize

# Points of a region and of a cell in it.
REGION = 500_000
CELL = 256
# Rows in the sample that shapes the regions.
SAMPLE = 100_000
# Most searches that one task takes to a region, and visits to cells that it weighs at a time.
SEARCHES = 100_000
PAIRS = 1 << 18
# Searches of a block.
BLOCK = 32
# Cells whose donors first bound how far a search looks.
FIRST = 8
# Relative error allowed for in squared distances that come from products.
ROUNDING = 1e-12
# Searches by the same features that are worth a tree of their own.
OWN_CELLS = 1000


def patterns_of(points: np.ndarray) -> np.ndarray:
    """A number per row that tells which features it has."""
    return np.isfinite(points) @ (np.uint64(1) << np.arange(points.shape[1], dtype=np.uint64) % np.uint64(64))


def split(points: np.ndarray, size: float, leaves: list):
    """Halve points at the median of their widest feature until ``size`` are left: (feature, place, below, above) or a leaf."""
    spread = np.ptp(points, axis=0)
    feature = int(np.where(np.isfinite(spread), spread, -1).argmax())
    place = np.median(points[:, feature])
    below = points[:, feature] < place
    if len(points) <= size or not 0 < below.sum() < len(points):
        leaves.append(None)
        return len(leaves) - 1
    return feature, place, split(points[below], size, leaves), split(points[~below], size, leaves)


def descend(node, points: np.ndarray, rows: np.ndarray, cells: np.ndarray) -> None:
    if isinstance(node, int):
        cells[rows] = node
        return
    feature, place, below, above = node
    low = points[rows, feature] < place
    descend(below, points, rows[low], cells)
    descend(above, points, rows[~low], cells)


def plant(sample: np.ndarray, size: float, least: float = 0) -> tuple[dict, int]:
    """A tree per combination of features with at least ``least`` rows in the sample, and the number of leaves."""
    leaves: list = []
    patterns = patterns_of(sample)
    kinds, counts = np.unique(patterns, return_counts=True)
    return {p: split(sample[patterns == p], size, leaves) for p in kinds[counts >= least].tolist()}, len(leaves)


def cells_of(points: np.ndarray, trees: dict, leaves: int, mixed: int = 1) -> np.ndarray:
    """The cell of every point; combinations without a tree share ``mixed`` cells after the leaves."""
    patterns = patterns_of(points)
    cells = leaves + np.arange(len(points)) % mixed
    for p in np.unique(patterns).tolist():
        if p in trees:
            descend(trees[p], points, np.flatnonzero(patterns == p), cells)
    return cells


@dataclass
class Cells:
    """The cells that hold points, with their boxes (NaN: no point has the feature) and donors per column."""

    numbers: np.ndarray
    low: np.ndarray
    high: np.ndarray
    mixed: np.ndarray
    donors: np.ndarray

    def __post_init__(self):
        full = np.isfinite(self.low) & np.isfinite(self.high)
        self.low, self.high = np.where(full, self.low, np.nan), np.where(full, self.high, np.nan)

    def scaled(self, points: np.ndarray, total: np.ndarray) -> np.ndarray:
        """Distances from sums of squares over shared features; infinite if there are none."""
        shared = np.isfinite(points).astype(float) @ np.isfinite(self.low).T
        with np.errstate(divide="ignore", invalid="ignore"):
            return np.where(shared > 0, np.sqrt(points.shape[1] / shared * total), np.inf)

    def near(self, points: np.ndarray) -> np.ndarray:
        """Per point and cell, the least distance of a donor there."""
        total = np.zeros((len(points), len(self.numbers)))
        for j in range(points.shape[1]):
            place = points[:, j, None]
            total += np.fmax(np.fmax(self.low[:, j] - place, place - self.high[:, j]), 0) ** 2
        least = self.scaled(points, total)
        least[:, self.mixed] = 0
        return least * (1 - 1e-9)

    def usual(self, points: np.ndarray) -> np.ndarray:
        """Per point and cell, the distance expected of a donor there."""
        half = (self.high - self.low) / 2
        spread = np.isfinite(points).astype(float) @ np.where(np.isfinite(half), half**2 / 3, 0).T
        return self.scaled(points, np.maximum(0, squares(points, (self.high + self.low) / 2)) + spread)

    def first(self, usual: np.ndarray, column: int, k: int) -> np.ndarray:
        """The most promising cells of every point, up to ``k`` donors of a column."""
        order = np.argsort(usual, axis=1)
        donors = np.where(np.isfinite(usual), self.donors[:, column], 0)
        ranked = np.take_along_axis(donors, order, axis=1)
        taken = np.zeros(usual.shape, bool)
        np.put_along_axis(taken, order, (np.cumsum(ranked, axis=1) - ranked < k) & (ranked > 0), axis=1)
        return taken


def distances(points: np.ndarray, donors: np.ndarray) -> np.ndarray:
    """Euclidean distances over the features that both rows have, scaled up to all features; infinite if they share none."""
    total, shared = np.zeros((len(points), len(donors))), np.zeros((len(points), len(donors)))
    for j in range(points.shape[1]):
        apart = points[:, j, None] - donors[:, j]
        both = np.isfinite(apart)
        total += np.where(both, apart, 0) ** 2
        shared += both
    with np.errstate(divide="ignore", invalid="ignore"):
        return np.where(shared > 0, np.sqrt(points.shape[1] / shared * total), np.inf)


def nearest_means(points: np.ndarray, donors: np.ndarray, values: np.ndarray, weights: np.ndarray, k: int) -> np.ndarray:
    """The 1/distance-weighted mean of each point's ``k`` nearest donors, copies counted, by comparing it with all."""
    found = np.empty(len(points))
    step = max(1, (1 << 20) // max(1, len(donors)))
    for start in range(0, len(points), step):
        far = distances(points[start:start + step], donors)
        order = np.argpartition(far, min(k, len(donors)) - 1, axis=1)[:, :k] if len(donors) > k else np.tile(np.arange(len(donors)), (len(far), 1))
        near = np.take_along_axis(far, order, axis=1)
        ranked = np.argsort(near, axis=1)
        seen = np.cumsum(np.take_along_axis(weights[order], ranked, axis=1), axis=1)
        kth = np.take_along_axis(np.take_along_axis(near, ranked, axis=1), np.minimum((seen < k).sum(axis=1), seen.shape[1] - 1)[:, None], axis=1)
        equal = far == 0
        with np.errstate(divide="ignore"):
            weight = np.where(equal.any(axis=1)[:, None], equal, np.where(far <= kth, 1 / far, 0)) * weights
        found[start:start + step] = weight @ values / weight.sum(axis=1)
    return found


def blocks_of(points: np.ndarray, asked: np.ndarray, size: int):
    """Yield the rows of points that have the same features, want the same column and lie close together."""
    for column in np.unique(asked):
        mine = np.flatnonzero(asked == column)
        trees, leaves = plant(points[mine], size)
        cells = cells_of(points[mine], trees, leaves)
        order = np.argsort(cells, kind="stable")
        yield from np.split(mine[order], np.flatnonzero(np.diff(cells[order])) + 1)


def _rows(column: pa.ChunkedArray | pa.Array, width: int) -> np.ndarray:
    """Lists of equal length as a matrix, with NaN for NULL."""
    column = column.combine_chunks() if isinstance(column, pa.ChunkedArray) else column
    return column.flatten().to_numpy(zero_copy_only=False).astype(float).reshape(-1, width)


def squares(points: np.ndarray, donors: np.ndarray) -> np.ndarray:
    """Sums of squared differences over shared features as one product of matrices, up to rounding."""
    has, given = np.isfinite(points), np.isfinite(donors)
    x, y = np.where(has, points, 0), np.where(given, donors, 0)
    return np.hstack([x * x, has, -2 * x]) @ np.hstack([given, y * y, y]).T


def pair_distances(points: np.ndarray, donors: np.ndarray) -> np.ndarray:
    """As :func:`distances`, of each point to the donor in the same row."""
    total, shared = np.zeros(len(points)), np.zeros(len(points))
    for j in range(points.shape[1]):
        apart = points[:, j] - donors[:, j]
        both = np.isfinite(apart)
        total += np.where(both, apart, 0) ** 2
        shared += both
    with np.errstate(divide="ignore", invalid="ignore"):
        return np.where(shared > 0, np.sqrt(points.shape[1] / shared * total), np.inf)


def nearest_donors(points: np.ndarray, reach: np.ndarray, donors: np.ndarray, values: np.ndarray, weights: np.ndarray, k: int, cell: int,
                   asked: np.ndarray | None = None):
    """Yield (row, distance, weight, mean value) of each point's ``k`` nearest donors within ``reach``, equally far ones as one.

    ``asked`` tells which column of ``values`` a point wants (one column: may be left out). Blocks of points that lie
    close together choose cells that may be near; each point then visits only those that come within its own bound."""
    values = values.reshape(len(donors), -1)
    asked = np.zeros(len(points), int) if asked is None else asked
    wanted = np.isfinite(values[:, np.unique(asked)]).any(axis=1)
    donors, values, weights = donors[wanted], values[wanted], weights[wanted]
    width, used = points.shape[1], np.isfinite(points).any(axis=0)
    if not used.any() or not len(donors):
        return
    # Cells are cut along the features that are searched.
    trees, leaves = plant(donors[:, used], cell)
    cells = cells_of(donors[:, used], trees, leaves)
    order = np.argsort(cells, kind="stable")
    donors, values, weights = donors[order], values[order], weights[order]
    starts = np.unique(cells[order], return_index=True)[1]
    ends = np.append(starts[1:], len(donors))
    low, high = np.minimum.reduceat(donors, starts), np.maximum.reduceat(donors, starts)
    given, able = np.isfinite(low) & used, np.isfinite(values)
    counts = np.add.reduceat(able, starts, dtype=np.int64)
    middles = np.where(given, (low + high) / 2, 0)
    bound = reach.astype(float)

    def visits(rows, cells):
        """Each cell with the rows that visit it, their squared distances to its donors, and how far these may be off."""
        order = np.argsort(cells, kind="stable")
        rows, cells = rows[order], cells[order]
        edges = np.flatnonzero(np.append(True, cells[1:] != cells[:-1]))[:len(cells)]
        for i, j in zip(edges.tolist(), [*edges[1:].tolist(), len(cells)]):
            one = cells[i]
            has, own = given[one], slice(starts[one], ends[one])
            near, there = points[rows[i:j]][:, has] - middles[one, has], donors[own, has] - middles[one, has]
            scale = width / np.isfinite(near).sum(axis=1)
            apart = squares(near, there) * scale[:, None]
            if counts[one].min() < ends[one] - starts[one]:
                apart[~able[own].T[asked[rows[i:j]]]] = np.inf
            yield own.start, rows[i:j], apart, ROUNDING * scale * (np.nansum(near**2, axis=1) + (there**2).sum(axis=1).max())

    def settled(rows, cells):
        found, slack = [], np.zeros(len(points))
        for start, visitors, apart, error in visits(rows, cells):
            error += bound[visitors] ** 2 * ROUNDING
            slack[visitors] = np.maximum(slack[visitors], error)
            at = np.flatnonzero(~(apart > (bound[visitors] ** 2 + error)[:, None]))
            row, donor = np.divmod(at, apart.shape[1])
            found.append((visitors[row], donor + start, apart.ravel()[at]))
        row, donor, apart = (np.concatenate(c) for c in zip(*found))
        # Donors clearly behind a point's k-th are dropped before the exact comparison.
        most = np.where(np.isfinite(bound), bound**2 + slack, 0)
        share = np.divide(apart, most[row], out=np.ones(len(row)), where=most[row] > 0)
        order = np.argsort(row + np.where(share < 1, np.maximum(share, 0), 1) / 2)
        begins = np.flatnonzero(np.append(True, np.diff(row[order]) > 0))[:len(row)]
        enough = np.diff(np.append(begins, len(row))) >= k
        last, limit = order[begins[enough] + k - 1], np.full(len(points), np.inf)
        limit[row[last]] = np.where(share[last] < 1, apart[last] + 2 * slack[row[last]] + 1e-6 * most[row[last]], np.inf)
        close = ~(apart > limit[row])
        row, donor = row[close], donor[close]
        far = pair_distances(points[row], donors[donor])
        within = (far <= reach[row]) & np.isfinite(far) & able[donor, asked[row]]
        row, donor, far = row[within], donor[within], far[within]
        order = np.lexsort((far, row))
        row, donor, far = row[order], donor[order], far[order]
        new = np.flatnonzero(np.append(True, (row[1:] != row[:-1]) | (far[1:] != far[:-1])))[:len(row)]
        if not len(new):
            return row, far, weights[donor], far
        weight = np.add.reduceat(weights[donor], new)
        value = np.add.reduceat(weights[donor] * values[donor, asked[row]], new) / weight
        row, far = row[new], far[new]
        seen = np.cumsum(weight) - weight
        begins = np.flatnonzero(np.append(True, row[1:] != row[:-1]))
        kept = seen - np.repeat(seen[begins], np.diff(np.append(begins, len(row)))) < k
        return row[kept], far[kept], weight[kept], value[kept]

    # The cells that promise the nearest donors bound how far those of the others can be.
    open_ended = np.flatnonzero(np.isinf(bound))
    spread = np.where(given, (high - low) ** 2 / 12, 0).T
    centres, step = np.where(given, middles, np.nan), max(1, PAIRS // len(starts))
    first = []
    for rows in (open_ended[i:i + step] for i in range(0, len(open_ended), step)):
        has = np.isfinite(points[rows]).astype(float)
        with np.errstate(divide="ignore", invalid="ignore"):
            usual = (squares(points[rows], centres) + has @ spread) / (has @ given.T)
        usual[~(counts.T[asked[rows]] >= k) | np.isnan(usual)] = np.inf
        best = np.argpartition(usual, FIRST - 1, axis=1)[:, :FIRST] if len(starts) > FIRST else np.tile(np.arange(len(starts)), (len(rows), 1))
        row, one = np.nonzero(np.isfinite(np.take_along_axis(usual, best, axis=1)))
        first.append((rows[row], best[row, one]))
    if first:
        for _, visitors, apart, error in visits(*map(np.concatenate, zip(*first))):
            kth = np.partition(apart, k - 1, axis=1)[:, k - 1]
            bound[visitors] = np.fmin(bound[visitors], np.sqrt(np.maximum(kth, 0) + error))

    waiting, held = [], 0
    for rows in blocks_of(points, asked, BLOCK):
        column, features = asked[rows[0]], np.flatnonzero(np.isfinite(points[rows[0]]))
        part, limit = points[np.ix_(rows, features)], bound[rows] ** 2 * (1 + ROUNDING)
        shared = given[:, features].sum(axis=1)
        near = np.flatnonzero((counts[:, column] > 0) & (shared > 0))
        gap = np.fmax(np.fmax(low[np.ix_(near, features)] - part.max(axis=0), part.min(axis=0) - high[np.ix_(near, features)]), 0)
        near = near[width / shared[near] * (gap**2).sum(axis=1) <= limit.max()]
        least = np.zeros((len(rows), len(near)))
        for j, feature in enumerate(features):
            place = part[:, j, None]
            least += np.fmax(np.fmax(low[near, feature] - place, place - high[near, feature]), 0) ** 2
        row, one = np.nonzero(least * (width / shared[near]) <= limit[:, None])
        waiting.append((rows[row], near[one]))
        held += len(row)
        if held > PAIRS:
            yield settled(*map(np.concatenate, zip(*waiting)))
            waiting, held = [], 0
    if held:
        yield settled(*map(np.concatenate, zip(*waiting)))


def _compare(features: int, columns: int, k: int, cell: int):
    """Search a region for the nearest donors of every search that came to it."""

    def run(searches: pa.Table, donors: pa.Table) -> pa.Table:
        found = []
        if searches.num_rows and donors.num_rows:
            asked, reach, ids = (searches.column(c).to_numpy() for c in ("column", "reach", "id"))
            points, places = _rows(searches.column("x"), features), _rows(donors.column("x"), features)
            values, weights = _rows(donors.column("y"), columns), donors.column("weight").to_numpy()
            # Many searches by the same features get cells of their own; the others share some.
            kinds, kind, many = np.unique(patterns_of(points), return_inverse=True, return_counts=True)
            kind = np.where(many[kind] > max(OWN_CELLS, len(points) / 10), kind, -1)
            for mine in (np.flatnonzero(kind == one) for one in np.unique(kind)):
                for row, *rest in nearest_donors(points[mine], reach[mine], places, values, weights, k, cell, asked[mine]):
                    found.append((ids[mine[row]], asked[mine[row]], *rest))
        merged = [np.concatenate(c) for c in zip(*found)] if found else [np.zeros(0)] * 5
        kinds = (pa.int64(), pa.int32(), pa.float64(), pa.int64(), pa.float64())
        return pa.table([pa.array(c, kind) for c, kind in zip(merged, kinds)], ["id", "column", "distance", "weight", "value"])

    return run


def _visit(searches: DataFrame, points: DataFrame, features: int, columns: int, k: int, cell: int, load: int) -> DataFrame:
    """Compare searches with the regions they name; one that many searches visit is copied for several tasks."""
    searches = materialize(searches, "neighbour-searches")
    # Tasks take searches in the order of their blocks, so that those of a task lie close together.
    before = F.sum("n").over(Window.partitionBy("cell").orderBy("block"))
    tasks = materialize(searches.groupBy("cell", "block").agg(F.count("*").alias("n")).select(
        "cell", "block", F.floor(before / load).alias("task")), "cell-tasks")
    takers = tasks.select("cell", F.col("task").alias("taken_by")).distinct()
    # Little data means much work here, so the number of tasks follows the searches and not the bytes.
    parts = max(1, 2 * takers.count())
    dealt = searches.join(tasks, ["cell", "block"]).repartition(parts, "cell", "task")
    copied = points.join(takers, "cell").select("cell", "taken_by", "x", "y", "weight").repartition(parts, "cell", "taken_by")
    found = dealt.groupBy("cell", "task").cogroup(copied.groupBy("cell", "taken_by")).applyInArrow(
        _compare(features, columns, k, cell), "id long, column int, distance double, weight long, value double")
    nearest = F.array_sort(F.collect_list(F.struct("distance", "weight", "value")))
    merged = found.groupBy("id", "column").agg(nearest.alias("nearest"))
    return merged.select("id", "column", F.aggregate("nearest", _none_yet(), lambda s, d: _with_donor(s, d, k)).alias("f")).select(
        "id", "column", "f.seen", "f.reach", F.when(F.col("f.equal") > 0, F.col("f.equal_sum") / F.col("f.equal")).otherwise(
            F.try_divide(F.col("f.near_sum"), F.col("f.near"))).alias("fill"))


def _none_yet() -> Column:
    names = ("equal", "equal_sum", "near", "near_sum")
    return F.struct(F.lit(0).cast("long").alias("seen"), F.lit(0.0).alias("reach"), *[F.lit(0.0).alias(n) for n in names])


def _with_donor(sums: Column, donor: Column, k: int) -> Column:
    """Donors come by distance; once ``k`` are seen, copies counted, only those as near as the last take part.

    Donors at distance 0 are summed apart from the others, which weigh 1/distance."""
    far, weight, value = donor["distance"], donor["weight"], donor["value"]
    equal = F.when(far == 0, weight).otherwise(0).cast("double")
    near = F.coalesce(F.try_divide(weight, far), F.lit(0.0))
    return F.when((sums["seen"] >= k) & (far > sums["reach"]), sums).otherwise(F.struct(
        (sums["seen"] + weight).alias("seen"), far.alias("reach"), (sums["equal"] + equal).alias("equal"),
        (sums["equal_sum"] + equal * value).alias("equal_sum"), (sums["near"] + near).alias("near"), (sums["near_sum"] + near * value).alias("near_sum")))


def neighbour_means(df: DataFrame, features: Sequence[str], columns: Sequence[str], k: int, exact: bool = True,
                    cell: int = CELL, region: int = REGION) -> DataFrame:
    """The 1/distance-weighted mean of the ``k`` nearest donors for every NULL cell of ``columns``.

    Donors of a cell are the rows that have its column and share a feature with its row; all that are
    as near as the k-th take part. Distances are Euclidean over the shared features, scaled by
    sqrt(features / shared). With ``exact=False`` regions beyond a third of the first bound are left
    out, so the k-th donor used is at most three times as far as the true one.

    Returns the distinct incomplete rows: their features and columns, and ``fill_<column>`` for each of
    ``columns``, NULL where the cell is observed or has no donor.
    """
    features, columns = list(features), list(columns)
    names = {c: f"k{i}" for i, c in enumerate(dict.fromkeys(features + columns))}
    distinct = df.select(*[F.col(f"`{c}`").cast("double").alias(n) for c, n in names.items()]).groupBy(*names.values()).agg(F.count("*").alias("weight"))
    points = materialize(distinct.select(F.monotonically_increasing_id().alias("id"), "weight", F.array(*[names[c] for c in features]).alias("x"),
                                         F.array(*[names[c] for c in columns]).alias("y")), "distinct-rows")
    q, total = len(features), points.count()
    sample = points.sample(min(1.0, SAMPLE / max(1, total)), seed=7).select("x").limit(2 * SAMPLE).toArrow()
    drawn = _rows(sample.column("x"), q)
    size = region * len(drawn) / max(1, total)
    # Rare combinations of features share regions that every search visits.
    trees, leaves = plant(drawn, size, size / 8)
    rare = len(drawn) - np.isin(patterns_of(drawn), np.array(list(trees), np.uint64)).sum()
    mixed = 1 + int(rare / size) if size else 1
    # Searches that one task takes to a region; smaller tables still keep several tasks busy.
    load = min(SEARCHES, 1000 + total // 30)
    fine, blocks = plant(drawn, load / 8 * len(drawn) / max(1, total))

    def place(batches):
        for batch in batches:
            rows = _rows(batch.column("x"), q)
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(cells_of(rows, trees, leaves, mixed)), pa.array(cells_of(rows, fine, blocks))],
                                             [*batch.schema.names, "cell", "block"])

    placed = materialize(points.mapInArrow(
        place, "id long, weight long, x array<double>, y array<double>, cell long, block long"), "placed-rows")
    boxes = placed.groupBy("cell").agg(*[F.array(*[of(F.get("x", F.lit(i))) for i in range(q)]).alias(name) for of, name in ((F.min, "low"), (F.max, "high"))],
                                       F.array(*[F.sum(F.when(F.get("y", F.lit(i)).isNotNull(), F.col("weight")).otherwise(0)) for i in range(len(columns))]).alias("donors"))
    table = boxes.toArrow()
    numbers = table.column("cell").to_numpy()
    cells = Cells(numbers, _rows(table.column("low"), q), _rows(table.column("high"), q), numbers >= leaves, _rows(table.column("donors"), len(columns)))

    def search(batches):
        for batch in batches:
            step = max(1, (1 << 20) // max(1, len(numbers)))
            for part in (batch.slice(i, step) for i in range(0, batch.num_rows, step)):
                points = _rows(part.column("x"), q)
                least, usual = cells.near(points), cells.usual(points)
                asked, reach = part.column("column").to_numpy(), part.column("reach").to_numpy()
                taken = np.zeros(least.shape, bool)
                for column in np.unique(asked):
                    mine = asked == column
                    first = cells.first(usual[mine], column, k)
                    bound = reach[mine, None] if exact else np.where(np.isfinite(reach[mine, None]), reach[mine, None] / 3, np.inf)
                    within = (least[mine] <= bound) & (cells.donors[:, column] > 0) & np.isfinite(least[mine])
                    taken[mine] = np.where(reach[mine, None] < 0, first, within | first)
                row, cell = np.nonzero(taken)
                chosen = part.take(pa.array(row))
                far = np.where(reach[row] < 0, np.inf, reach[row])
                yield pa.RecordBatch.from_arrays([*chosen.columns[:4], pa.array(far), pa.array(numbers[cell])], ["id", "column", "x", "block", "reach", "cell"])

    schema = "id long, column int, x array<double>, block long, reach double, cell long"
    gaps = F.filter(F.sequence(F.lit(0), F.lit(len(columns) - 1)), lambda i: F.get("y", i).isNull())
    wanted = placed.select("id", F.explode(gaps).alias("column"), "x", "block")
    # A negative reach asks for the most promising cells only.
    bounds = materialize(_visit(wanted.withColumn("reach", F.lit(-1.0)).mapInArrow(search, schema), placed, q, len(columns), k, cell, load)
                         .select("id", "column", F.when(F.col("seen") >= k, F.col("reach")).otherwise(float("inf")).alias("reach")), "neighbour-bounds")
    # A search that met no donor yet looks everywhere.
    wanted = wanted.join(bounds, ["id", "column"], "left").select("id", "column", "x", "block", F.coalesce("reach", F.lit(float("inf"))).alias("reach"))
    found = _visit(wanted.mapInArrow(search, schema), placed, q, len(columns), k, cell, load)
    fills = materialize(found.groupBy("id").agg(
        *[F.max(F.when(F.col("column") == i, F.col("fill"))).alias(f"fill_{c}") for i, c in enumerate(columns)]), "neighbour-fills")
    keys = [F.get("x", F.lit(features.index(c))) if c in features else F.get("y", F.lit(columns.index(c))) for c in names]
    return points.join(fills, "id").select(*[key.alias(c) for key, c in zip(keys, names)], *[f"fill_{c}" for c in columns])
