"""All pairs of vectors above a cosine threshold, by traversing cover trees two at a time.

Unit vectors at cosine c lie sqrt(2 - 2c) apart, so the search is one for close points.  Vectors are
dealt into cells around a few of them, and large cells into blocks of bounded size.  Each block gets a
cover tree: nested levels of centres with halving radii.  For each pair of blocks whose cells are
near enough, one task walks down both trees together.  A pair of nodes whose covering radii keep all
their points apart is dropped, one whose radii keep all their points close is linked as a whole, and
the rest go down a level, to single vectors at last.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillroll.llm.components import connected_components
from tillroll.session import run_dir

#: Vectors in one block, about.
BLOCK_ROWS = 4_096
#: Cells around chosen vectors, at most.
CELLS = 64
#: Radii of the levels between a block and its single vectors.
RADII = (0.5, 0.25, 0.125)
#: Node pairs worked on at a time.
CHUNK = 1 << 17


def unit_vectors(column: pa.ChunkedArray | pa.Array) -> np.ndarray:
    """Rows of equal length as unit vectors in double precision."""
    rows = column.combine_chunks() if isinstance(column, pa.ChunkedArray) else column
    x = rows.flatten().to_numpy(zero_copy_only=False).astype(np.float64).reshape(len(rows), -1)
    x = x / np.abs(x).max(axis=1, keepdims=True)
    return x / np.sqrt((x * x).sum(axis=1, keepdims=True))


def cover(points: np.ndarray, radius: float) -> np.ndarray:
    """For each point the centre (a row number) that covers it within ``radius``; centres lie farther apart."""
    centre = np.full(len(points), -1)
    open_ = np.arange(len(points))
    least = 1 - radius * radius / 2
    while len(open_):
        # A batch of open points is thinned to centres among themselves, then they cover what is left.
        batch = open_[:128]
        near = points[batch] @ points[batch].T >= least
        free, chosen = np.ones(len(batch), bool), []
        for i in range(len(batch)):
            if free[i]:
                chosen.append(i)
                free &= ~near[i]
        centres = batch[chosen]
        centre[centres] = centres
        open_ = open_[centre[open_] < 0]
        hit = points[open_] @ points[centres].T >= least
        covered = np.flatnonzero(hit.any(axis=1))
        centre[open_[covered]] = centres[hit[covered].argmax(axis=1)]
        open_ = np.delete(open_, covered)
    return centre


def levels_of(points: np.ndarray) -> np.ndarray:
    """For each level from the finest, and each point, the centre above it.  Each level's centres are among
    the centres of the level below, and a point stays with the points of its finer node."""
    out, now = [], np.arange(len(points))
    for radius in reversed(RADII):
        centres = np.unique(now)
        above = centres[cover(points[centres], radius)]
        now = above[np.searchsorted(centres, now)]
        out.append(now)
    return np.array(out)


class CoverTree:
    """Levels of nodes; ``centre`` of a node, its children one level down, and how far its points reach."""

    def __init__(self, points: np.ndarray, levels: np.ndarray) -> None:
        n = len(points)
        self.points = points
        self.centres, self.members = [np.arange(n)], [np.arange(n)]
        self.children, self.reach, self.size = [None], [np.zeros(n)], [np.ones(n, np.int64)]
        for above in levels:
            centres, member = np.unique(above, return_inverse=True)
            number = member[self.centres[-1]]  # of each node one level down
            order = np.argsort(number, kind="stable")
            self.children.append((order, np.searchsorted(number[order], np.arange(len(centres) + 1))))
            reach = np.zeros(len(centres))
            np.maximum.at(reach, member, np.linalg.norm(points - points[above], axis=1))
            self.centres.append(centres)
            self.members.append(member)
            self.reach.append(reach)
            self.size.append(np.bincount(member, minlength=len(centres)))


def _expand(a: CoverTree, b: CoverTree, level: int, i: np.ndarray, j: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """All pairs of a child of node i and a child of node j, for every pair."""
    (down_a, at_a), (down_b, at_b) = a.children[level], b.children[level]
    na, nb = at_a[i + 1] - at_a[i], at_b[j + 1] - at_b[j]
    many = na * nb
    pair = np.repeat(np.arange(len(i)), many)
    place = np.arange(len(pair)) - np.repeat(np.cumsum(many) - many, many)
    return down_a[at_a[i[pair]] + place // nb[pair]], down_b[at_b[j[pair]] + place % nb[pair]]


def linked_nodes(a: CoverTree, b: CoverTree, least: float) -> list[tuple[int, np.ndarray, np.ndarray]]:
    """(level, nodes of a, nodes of b) whose points are all linked; together they hold each linked pair once."""
    limit = np.sqrt(2 - 2 * least)
    top, found, todo = len(RADII), [], []
    rows, columns = a.centres[top], b.centres[top]
    step = max(1, CHUNK // len(columns))
    for s in range(0, len(rows), step):  # the top levels meet in matrix products
        reach = a.reach[top][s : s + step, None] + (b.reach[top] + (limit + 1e-7))
        i, j = np.nonzero(a.points[rows[s : s + step]] @ b.points[columns].T >= 1 - np.minimum(reach, 2) ** 2 / 2)
        todo.append((top, i + s, j))
    while todo:
        level, i, j = todo.pop()
        if len(i) > CHUNK:
            todo += [(level, i[s : s + CHUNK], j[s : s + CHUNK]) for s in range(0, len(i), CHUNK)]
            continue
        cosine = np.einsum("ij,ij->i", a.points[a.centres[level][i]], b.points[b.centres[level][j]])
        if not level:
            good = cosine >= least
            found.append((0, i[good], j[good]))
            continue
        away = np.sqrt(np.maximum(2 - 2 * cosine, 0))
        reach = a.reach[level][i] + b.reach[level][j]
        whole = away + reach <= limit - 1e-7
        found.append((level, i[whole], j[whole]))
        open_ = np.flatnonzero(~whole & (away - reach <= limit + 1e-7))
        # Cut so that the next level's pairs fit in memory: one node pair has at most a block's square of them.
        many = np.cumsum(a.size[level][i[open_]] * b.size[level][j[open_]]) // (4 * CHUNK)
        for part in np.split(open_, np.flatnonzero(np.diff(many)) + 1):
            if len(part):
                todo.append((level - 1, *_expand(a, b, level, i[part], j[part])))
    return found


def block_links(ids_a: np.ndarray, a: CoverTree, ids_b: np.ndarray, b: CoverTree, least: float) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Of two blocks (or one with itself): linked ids, their number of links here, and an id that stands for their group."""
    same = a is b
    n = len(ids_a)
    links = np.zeros(n + (0 if same else len(ids_b)), np.int64)
    shift = 0 if same else n
    group = np.arange(len(links))

    def root(x: int) -> int:
        while group[x] != x:
            group[x] = group[group[x]]
            x = group[x]
        return x

    for level, i, j in linked_nodes(a, b, least):
        if not len(i):
            continue
        sides = [(0, a, i, j, b)] if same else [(0, a, i, j, b), (shift, b, j, i, a)]  # a block with itself meets each pair twice
        for side, tree, mine, other, partner in sides:
            total = np.bincount(mine, partner.size[level][other], minlength=len(tree.centres[level])).astype(np.int64)
            links[side : side + len(tree.points)] += total[tree.members[level]]
        pairs = np.unique(np.column_stack([i, j]), axis=0)
        first_a, first_b = a.centres[level][pairs[:, 0]], b.centres[level][pairs[:, 1]] + shift
        for x, y in zip(first_a.tolist(), first_b.tolist()):
            rx, ry = root(x), root(y)
            group[max(rx, ry)] = min(rx, ry)
        if level:  # all points of a linked node are linked to the other node's centre
            for tree, nodes, side in ((a, np.unique(i), 0), (b, np.unique(j), shift)):
                inside = np.flatnonzero(np.isin(tree.members[level], nodes))
                for x in inside.tolist():
                    rx, ry = root(x + side), root(int(tree.centres[level][tree.members[level][x]]) + side)
                    group[max(rx, ry)] = min(rx, ry)
    if same:
        links -= 1  # every vector met itself
    ids = ids_a if same else np.concatenate([ids_a, ids_b])
    got = np.flatnonzero(links > 0)
    return ids[got], links[got], ids[[root(x) for x in got.tolist()]] if len(got) else ids[:0]


def vector_groups(vectors: DataFrame, least: float = 0.95) -> DataFrame:
    """Vectors linked by a cosine of at least ``least`` and the groups that links form.

    ``vectors`` has ``vec_id`` and ``embedding``.  Columns: ``vec_id``, ``n_links`` (other vectors linked
    directly), ``component_id`` (the smallest id reachable) and ``kept`` (whether that is the row's own).
    Vectors that are null, empty or zero, or hold a null or non-finite component, have no links, and
    only vectors of one length are compared with each other.  A row without an id is not compared
    and is kept.
    """
    spark = vectors.sparkSession
    folder = run_dir(spark, "vectors")
    rows = vectors.select(F.col("vec_id").cast("long"), F.col("embedding").cast("array<double>"))
    finite = F.forall("embedding", lambda v: v.isNotNull() & ~F.isnan(v) & (F.abs(v) < float("inf")))
    sound = rows.where(F.col("vec_id").isNotNull() & finite & F.exists("embedding", lambda v: v != 0)).withColumn("width", F.size("embedding"))

    wide = {w: n for w, n in sound.groupBy("width").count().collect()}
    chosen = {}
    for w, n in wide.items():
        some = sound.where(F.col("width") == w).orderBy(F.xxhash64("vec_id"), "vec_id").limit(min(CELLS, 1 + n // BLOCK_ROWS))
        chosen[w] = unit_vectors(some.select("embedding").toArrow()["embedding"])
    schema = "vec_id long, embedding array<double>, width int, cell int, away double"

    def place(batches):
        for batch in batches:
            width = batch["width"].to_numpy()
            for w in np.unique(width):
                part = batch.filter(pa.array(width == w))
                cosine = unit_vectors(part["embedding"]) @ chosen[w].T
                cell = cosine.argmax(axis=1)
                away = np.sqrt(np.maximum(2 - 2 * cosine[np.arange(len(cell)), cell], 0))
                yield pa.RecordBatch.from_arrays([*part.columns, pa.array(cell.astype(np.int32)), pa.array(away)], schema=pa.schema([*part.schema, ("cell", pa.int32()), ("away", pa.float64())]))

    sound.mapInArrow(place, schema).write.parquet(f"{folder}/placed")
    placed = spark.read.parquet(f"{folder}/placed")
    cells = placed.groupBy("width", "cell").agg(F.count("*"), F.max("away")).collect()
    limit = float(np.sqrt(2 - 2 * least)) + 1e-7
    parts = {(w, c): 1 + n // BLOCK_ROWS for w, c, n, _ in cells}
    near = [
        (w, c, d)
        for w, c, _, rc in cells
        for w2, d, _, rd in cells
        if w == w2 and c <= d and np.linalg.norm(chosen[w][c] - chosen[w][d]) <= rc + rd + limit
    ]
    if not near:
        return rows.select("vec_id", F.lit(0).cast("long").alias("n_links"), F.col("vec_id").alias("component_id"), F.lit(True).alias("kept"))
    near_cells = spark.createDataFrame([(w, c, d, parts[w, c], parts[w, d]) for w, c, d in near], "width int, c int, d int, pc int, pd int")
    pairs = (
        near_cells.withColumn("p", F.explode(F.sequence(F.lit(0), F.col("pc") - 1)))
        .withColumn("q", F.explode(F.sequence(F.lit(0), F.col("pd") - 1)))
        .where("c != d or p <= q")
        .withColumn("task", F.concat_ws("-", "width", "c", "p", "d", "q"))
    )
    sides = pairs.select("width", F.col("c").alias("cell"), F.col("p").alias("part"), "task", F.lit(0).alias("side")).unionAll(
        pairs.where("c != d or p != q").select("width", F.col("d").alias("cell"), F.col("q").alias("part"), "task", F.lit(1).alias("side"))
    )
    sizes = spark.createDataFrame([(w, c, n) for (w, c), n in parts.items()], "width int, cell int, parts int")
    dealt = placed.join(F.broadcast(sizes), ["width", "cell"]).select("vec_id", "embedding", "width", "cell", F.pmod(F.xxhash64("vec_id"), F.col("parts")).cast("int").alias("part"))

    def grow(group: pa.Table) -> pa.Table:
        group = group.sort_by("vec_id")
        levels = levels_of(unit_vectors(group["embedding"])).T.astype(np.int32)
        return group.append_column("levels", pa.array(list(levels), pa.list_(pa.int32())))

    dealt.groupBy("width", "cell", "part").applyInArrow(
        grow, "vec_id long, embedding array<double>, width int, cell int, part int, levels array<int>"
    ).write.parquet(f"{folder}/trees")
    trees = spark.read.parquet(f"{folder}/trees")

    def compare(group: pa.Table) -> pa.Table:
        blocks = []
        for side in (0, 1):
            mine = group.filter(pa.array(group["side"].to_numpy() == side)).sort_by("vec_id")
            if len(mine):
                blocks.append((mine["vec_id"].to_numpy(), CoverTree(unit_vectors(mine["embedding"]), np.array(mine["levels"].to_pylist()).T)))
        if len(blocks) == 1 and group["alone"][0].as_py():
            blocks *= 2
        if len(blocks) < 2:
            found = (np.empty(0, np.int64),) * 3
        else:
            found = block_links(*blocks[0], *blocks[1], least)
        return pa.table(dict(zip(("vec_id", "n", "group"), found)))

    alone = (F.element_at(F.split("task", "-"), 2) == F.element_at(F.split("task", "-"), 4)) & (F.element_at(F.split("task", "-"), 3) == F.element_at(F.split("task", "-"), 5))
    trees.join(sides.hint("shuffle_hash"), ["width", "cell", "part"]).select("task", "side", alone.alias("alone"), "vec_id", "embedding", "levels").groupBy("task").applyInArrow(
        compare, "vec_id long, n long, group long"
    ).write.parquet(f"{folder}/links")
    links = spark.read.parquet(f"{folder}/links")
    groups = connected_components(links.select(F.col("vec_id").alias("a"), F.col("group").alias("b")))
    counted = links.groupBy("vec_id").agg(F.sum("n").alias("n_links")).join(groups.withColumnRenamed("id", "vec_id"), "vec_id", "left")
    return (
        rows.select("vec_id")
        .join(counted, "vec_id", "left")
        .select("vec_id", F.coalesce("n_links", F.lit(0)).alias("n_links"), F.coalesce("component", "vec_id").alias("component_id"))
        .withColumn("kept", F.coalesce(F.col("vec_id") == F.col("component_id"), F.lit(True)))
    )
