"""Near-duplicate vectors by neighbour descent.

Every vector keeps a list of its nearest neighbours by cosine. First lists come from
blocks of vectors that lie on the same sides of random planes. Then the lists are
refined: the neighbours of a vector are compared with each other, as they are likely
neighbours too, until a round finds no new link and an audit against all vectors finds
the wanted links. Should that take too many rounds, all links are searched exactly. A list that is full of links may miss some, among them the only
one that leads to another group. So the links of such vectors with other groups are
searched exactly before groups are final; then the vectors are compared with their
whole group, tile by tile, and only the counts are kept.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from spark_pnl.llm.components import connected_components
from spark_pnl.llm.rows import ROW, with_row_key
from spark_pnl.session import staged

COSINE = 0.98
NEIGHBOURS = 8
TREES = 8
PLANES = 24
BLOCK = 128
TILE = 512
AUDIT = 200
RECALL = 0.99
MAX_ROUNDS = 12

NODE = "node long, space string, vector array<float>"
EDGE = "node long, other long, cosine double"


def unit_rows(vectors: pa.Array) -> np.ndarray:
    """Vectors of one length as rows of norm 1, in double precision."""
    flat = vectors.flatten().to_numpy(zero_copy_only=False).astype("f8")
    rows = flat.reshape(len(vectors), -1)
    return rows / np.linalg.norm(rows, axis=1, keepdims=True)


def runs_of(batch: pa.RecordBatch, keys: list[str], most: int) -> Iterator[pa.RecordBatch]:
    """Rows with equal ``keys``, which follow each other, in pieces of at most ``most`` rows."""
    change = np.zeros(len(batch), bool)
    for k in keys:
        codes = batch[k].dictionary_encode().indices.to_numpy()
        change[1:] |= codes[1:] != codes[:-1]
    cuts = [0, *np.flatnonzero(change).tolist(), len(batch)]
    for a, b in zip(cuts, cuts[1:]):
        for at in range(a, b, most):
            yield batch.slice(at, min(most, b - at))


def of_one_length(batch: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
    """The rows of a batch, apart by the length of their vectors."""
    lengths = pc.list_value_length(batch["vector"])
    for n in pc.unique(lengths):
        yield batch.filter(pc.equal(lengths, n))


def best_pairs(run: pa.RecordBatch, floor: np.ndarray, cosine: float, most: int = NEIGHBOURS // 2) -> list[np.ndarray]:
    """For every row its ``most`` closest other rows above its ``floor``.

    Rows at ``cosine`` or more count as equally close and are drawn at random. Were the
    closest taken, a crowd of near copies would fall apart into cliques.
    """
    nodes, units = np.asarray(run["node"]), unit_rows(run["vector"])
    cosines = units @ units.T
    cosines[nodes[:, None] == nodes[None, :]] = -2
    most = min(most, len(nodes) - 1)
    if most < 1:
        return [nodes[:0], nodes[:0], floor[:0]]
    draw = np.random.default_rng(int(nodes[0]) & 0xFFFFFFFF).random(cosines.shape)
    near = np.argpartition(-np.where(cosines >= cosine, 1 + draw, cosines), most - 1, axis=1)[:, :most]
    found = np.take_along_axis(cosines, near, axis=1)
    row, column = np.nonzero(found > floor[:, None])
    return [nodes[row], nodes[near[row, column]], found[row, column]]


def _edges(parts: list[list[np.ndarray]]) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays(
        [pa.array(np.concatenate(c)) for c in zip(*parts)], ["node", "other", "cosine"]
    )


def first_lists(nodes: DataFrame, cosine: float = COSINE, trees: int = TREES) -> DataFrame:
    """Neighbour candidates from blocks of vectors that random planes do not part."""

    def sides(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in of_one_length(batch):
                units = unit_rows(part["vector"])
                for tree in range(trees):
                    planes = np.random.default_rng(tree).normal(size=(units.shape[1], PLANES))
                    code = ((units @ planes > 0) @ (1 << np.arange(PLANES)[::-1])).astype("i8")
                    yield part.append_column("tree", pa.array([tree] * len(part), pa.int32())).append_column(
                        "code", pa.array(code)
                    )

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if len(batch):
                runs = runs_of(batch, ["tree", "space"], BLOCK)
                yield _edges([best_pairs(run, np.full(len(run), -2.0), cosine) for run in runs])

    order = ["tree", "space", "code", "node"]
    return (
        nodes.mapInArrow(sides, f"{NODE}, tree int, code long")
        .repartitionByRange(*order).sortWithinPartitions(*order).mapInArrow(compare, EDGE)
    )


def nearest(edges: DataFrame, cosine: float = COSINE, most: int = NEIGHBOURS) -> DataFrame:
    """The closest ``most`` neighbours of every node; any of those at ``cosine`` or more."""
    order = Window.partitionBy("node").orderBy(F.desc(F.least("cosine", F.lit(cosine))), F.xxhash64("node", "other"))
    return (
        edges.groupBy("node", "other").agg(F.max("cosine").alias("cosine"))
        .withColumn("_rank", F.row_number().over(order)).where(F.col("_rank") <= most).drop("_rank")
    )


def neighbours_of_neighbours(graph: DataFrame, nodes: DataFrame, cosine: float = COSINE) -> DataFrame:
    """Compare the vectors that meet at a node, as its neighbours or it as theirs.

    Returns only pairs that improve a list; one that is full of links at ``cosine``
    needs no more of them here. Those that meet at one node are compared
    64 at a time, so a node that is everyone's neighbour needs no more memory.
    """
    floor = graph.groupBy("node").agg(
        F.when(F.count("*") < NEIGHBOURS, -2.0).when(F.min("cosine") >= cosine, 2.0).otherwise(F.min("cosine")).alias("floor")
    )
    met = graph.select(F.col("node").alias("centre"), F.col("other").alias("node")).unionByName(
        graph.select(F.col("other").alias("centre"), "node")
    ).distinct()

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if len(batch):
                yield _edges([best_pairs(run, np.asarray(run["floor"]), cosine) for run in runs_of(batch, ["centre"], 64)])

    turn = F.xxhash64("centre", "node")
    return (
        met.join(nodes.join(floor, "node"), "node").select("centre", "node", "vector", "floor", turn.alias("turn"))
        .repartition("centre").sortWithinPartitions("centre", "turn").mapInArrow(compare, EDGE)
    )


def sampled_links(nodes: DataFrame, graph: DataFrame, cosine: float) -> DataFrame:
    """All links of a sample of nodes, which are compared with every vector.

    Up to 200 are drawn among nodes with a near neighbour, where most links are, and up
    to 200 among all, as a node may have lost its only one.
    """
    sample = nodes.join(graph.where(F.col("cosine") >= cosine * 0.9).select("node").distinct(), "node", "left_semi")
    turn = F.xxhash64("node", F.lit(5))
    drawn = sample.orderBy(turn).limit(AUDIT).unionByName(nodes.orderBy(turn).limit(AUDIT)).dropDuplicates(["node"]).collect()
    asked: dict[int, list] = {}
    for r in drawn:
        asked.setdefault(len(r["vector"]), []).append(r)

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in of_one_length(batch):
                own = asked.get(len(part["vector"][0]))
                if own:
                    at, spaces = np.asarray(part["node"]), np.array(part["space"].to_pylist())
                    ids = np.array([r["node"] for r in own])
                    found = unit_rows(part["vector"]) @ unit_rows(pa.array([r["vector"] for r in own])).T
                    same = (spaces[:, None] == np.array([r["space"] for r in own])) & (at[:, None] != ids)
                    row, column = np.nonzero(same & (found >= cosine))
                    yield _edges([[ids[column], at[row], found[row, column]]])

    return nodes.mapInArrow(compare, EDGE)


def full_lists(graph: DataFrame, cosine: float) -> DataFrame:
    """The nodes whose lists have no room for more links."""
    links = graph.where(F.col("cosine") >= cosine).groupBy("node").count()
    return links.where(F.col("count") >= NEIGHBOURS).select("node")


def audit(nodes: DataFrame, graph: DataFrame, cosine: float) -> float:
    """Share of all links of a sample of nodes that their lists know or have no room for."""
    found = sampled_links(nodes, graph, cosine).join(full_lists(graph, cosine), "node", "left_anti").join(
        graph.select("node", "other", F.lit(1).alias("hit")), ["node", "other"], "left"
    ).agg(F.count("*").alias("n"), F.count("hit").alias("hits")).first()
    return found["hits"] / found["n"] if found["n"] else 1.0


def meetings(guests: DataFrame, hosts: DataFrame, every: bool) -> DataFrame:
    """Pairs (node, host) of different groups whose cosine is at least the host's ``reach``.

    ``guests`` has key, node, group and vector, ``hosts`` has key, host, group, vector and
    reach; those with the same key are compared, tile by tile. Without ``every``, a guest
    gets only the closest such host of each tile.
    """

    def dealt(rows: DataFrame, by: str, most: int, tile: str) -> tuple[DataFrame, DataFrame]:
        tiles = rows.groupBy("key").agg(F.ceil(F.count("*") / most).cast("int").alias("tiles"))
        own = rows.join(tiles, "key").withColumn(tile, F.pmod(F.xxhash64(by), F.col("tiles")).cast("int"))
        return own.drop("tiles"), tiles.select("key", F.explode(F.sequence(F.lit(0), F.col("tiles") - 1)).alias(tile))

    guests, guest_tiles = dealt(guests, "node", TILE, "guest_tile")
    hosts, host_tiles = dealt(hosts, "host", 8 * TILE, "host_tile")

    def compare(left: pa.Table, right: pa.Table) -> pa.Table:
        row, column = np.zeros(0, int), np.zeros(0, int)
        if len(left) and len(right):
            cosines = unit_rows(left["vector"].combine_chunks()) @ unit_rows(right["vector"].combine_chunks()).T
            hit = cosines >= np.asarray(right["reach"])
            hit &= np.asarray(left["group"])[:, None] != np.asarray(right["group"])
            if every:
                row, column = np.nonzero(hit)
            else:
                row, column = np.flatnonzero(hit.any(axis=1)), np.where(hit, cosines, -2).argmax(axis=1)[hit.any(axis=1)]
        return pa.table({"node": np.asarray(left["node"])[row], "host": np.asarray(right["host"])[column]})

    cell = ["key", "guest_tile", "host_tile"]
    return guests.join(host_tiles, "key").groupBy(*cell).cogroup(
        hosts.join(guest_tiles, "key").groupBy(*cell)
    ).applyInArrow(compare, "node long, host long")


def links_between_groups(placed: DataFrame, asked: DataFrame, cosine: float) -> DataFrame:
    """Links (node, other) that join the groups of the nodes in ``asked`` with other groups.

    The search is exact. The asked nodes of a group lie in balls, and only vectors near
    enough to a ball's centre to have a link inside are compared with its nodes. Of the
    links between a vector and a ball the closest is enough to join their groups.
    ``placed`` has node, space, group and vector.
    """

    def wrap(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for run in runs_of(batch, ["space", "group"], TILE) if len(batch) else ():
                units = unit_rows(run["vector"])
                centre = units.sum(axis=0)
                if np.linalg.norm(centre) < 1e-3:
                    centre = units[0]
                centre = centre / np.linalg.norm(centre)
                # angles add up at most; the last term is for rounding
                angle = np.arccos(np.clip(units @ centre, -1, 1)).max() + np.arccos(cosine) + 1e-5
                none = [None] * (len(run) - 1)
                yield run.append_column("ball", pa.array([run["node"][0].as_py()] * len(run), pa.int64())).append_column(
                    "centre", pa.array([centre.astype("f4"), *none], pa.list_(pa.float32()))
                ).append_column("reach", pa.array([np.cos(min(angle, np.pi)), *none], pa.float64()))

    order = ["space", "group", "node"]
    balls = staged(
        placed.join(asked, "node", "left_semi").select("node", "space", "group", "vector")
        .repartitionByRange(*order).sortWithinPartitions(*order)
        .mapInArrow(wrap, "node long, space string, group long, vector array<float>, ball long, centre array<float>, reach double"),
        "balls",
    )
    centres = balls.where("centre IS NOT NULL").select(
        F.col("space").alias("key"), F.col("ball").alias("host"), "group", F.col("centre").alias("vector"), "reach"
    )
    near = staged(
        meetings(placed.select(F.col("space").alias("key"), "node", "group", "vector"), centres, every=True), "near-balls"
    )
    guests = near.select(F.col("host").alias("key"), "node").join(placed.select("node", "group", "vector"), "node")
    inside = balls.select(
        F.col("ball").alias("key"), F.col("node").alias("host"), "group", "vector", F.lit(cosine).alias("reach")
    )
    return meetings(guests, inside, every=False).select("node", F.col("host").alias("other"))


def grouped(nodes: DataFrame, links: DataFrame) -> DataFrame:
    """``nodes`` with the ``group`` that ``links`` put them in."""
    components = connected_components(links.select(F.col("node").alias("a"), F.col("other").alias("b")))
    return staged(
        nodes.join(components, "node", "left").withColumn("group", F.coalesce("component", "node")).drop("component"),
        "vector-groups",
    )


def full_counts(groups: DataFrame, cosine: float) -> DataFrame:
    """Exact number of links of every node within its group, counted tile by tile.

    ``groups`` has group, node, weight (equal vectors it stands for) and vector. A
    group of n vectors is dealt to tiles of about 512, and each pair of tiles is one
    matrix product; what leaves a task is one count for each row.
    """
    tiles = F.ceil(F.count("*").over(Window.partitionBy("group")) / TILE).cast("int")
    dealt = groups.withColumn("tiles", tiles).withColumn("tile", F.pmod(F.xxhash64("node"), F.col("tiles")).cast("int"))
    asks = dealt.withColumn("facing", F.explode(F.sequence(F.lit(0), F.col("tiles") - 1)))
    told = asks.select(
        "group", F.col("facing").alias("tile"), F.col("tile").alias("facing"), "node", "weight", "vector", F.lit(1).alias("side")
    )
    both = asks.select("group", "tile", "facing", "node", "weight", "vector", F.lit(0).alias("side")).unionByName(told)

    def count(pair: pa.Table) -> pa.Table:
        units, side = unit_rows(pair["vector"].combine_chunks()), np.asarray(pair["side"])
        at, weight = np.asarray(pair["node"]), np.asarray(pair["weight"])
        a, b = side == 0, side == 1
        hit = (units[a] @ units[b].T >= cosine) & (at[a][:, None] != at[b][None, :])
        return pa.table({"node": pa.array(at[a]), "n": pa.array((hit * weight[b]).sum(axis=1).astype("i8"))})

    return both.groupBy("group", "tile", "facing").applyInArrow(count, "node long, n long").groupBy("node").agg(
        F.sum("n").alias("n")
    )


def near_duplicate_vectors(
    vectors: DataFrame, id_col: str = "vec_id", vector_col: str = "embedding", label_col: str = "label",
    cosine: float = COSINE, report: Callable[[int, float], None] = lambda rounds, recall: None,
) -> DataFrame:
    """Links between vectors of the same label at ``cosine`` or more; one row per input row.

    Columns: ``_row_key``, ``vec_id``, ``n_links`` (other vectors linked directly),
    ``component_id`` (smallest id reachable by links, the own one included) and
    ``kept`` (the own id is that one). Vectors that are NULL, empty or zero, hold NULL
    or non-finite values, or have no label link with nothing; so do vectors of
    different lengths. Repeated vectors link with each other. An empty table gives an
    empty result; other columns are ignored. ``report`` is told the rounds done and the
    audited recall.
    """
    v = F.col(vector_col).cast("array<float>")
    large = F.array_max(F.transform(v, lambda x: F.abs(x)))
    usable = (
        F.col(label_col).isNotNull() & (F.size(v) > 0) & ~F.exists(v, lambda x: x.isNull() | F.isnan(x))
        & (large > 0) & (large < float("inf"))
    )
    space = F.when(F.coalesce(usable, F.lit(False)), F.concat_ws("/", F.size(v), F.col(label_col).cast("string")))
    rows = staged(
        with_row_key(vectors).select(
            ROW, F.col(id_col).alias("vec_id"), space.alias("space"), v.alias("vector"), F.xxhash64(space, v).alias("node")
        ),
        "vectors",
    )
    nodes = staged(
        rows.where("space IS NOT NULL").groupBy("node").agg(
            F.first("space").alias("space"), F.first("vector").alias("vector"), F.count("*").alias("weight")
        ),
        "distinct-vectors",
    )
    plain = nodes.select("node", "space", "vector")
    first = staged(first_lists(plain, cosine), "first-neighbours")
    links = first.where(F.col("cosine") >= cosine)
    graph = staged(nearest(first, cosine), "neighbours")
    for done in range(1, MAX_ROUNDS + 1):
        better = staged(neighbours_of_neighbours(graph, plain, cosine), "better-neighbours")
        linked = better.where(F.col("cosine") >= cosine)
        n_new = linked.join(links, ["node", "other"], "left_anti").select("node", "other").distinct().count()
        links = links.unionByName(linked)
        graph = staged(nearest(graph.unionByName(better), cosine), "neighbours")
        recall = audit(plain, graph, cosine)
        report(done, recall)
        settled = recall >= RECALL and n_new == 0
        if settled:
            break
    links = staged(links.select("node", "other").distinct(), "vector-links")
    asked = full_lists(graph, cosine) if settled else nodes.select("node")
    between = links_between_groups(grouped(nodes, links), asked, cosine)
    links = staged(links.unionByName(between).distinct(), "vector-links")
    placed = grouped(nodes, links)
    full = links.groupBy("node").count().where(F.col("count") >= (NEIGHBOURS if settled else 1))
    full = full.join(placed, "node").select("group").distinct()
    crowded = placed.join(full, "group", "left_semi").select("group", "node", "weight", "vector")
    sides = links.select("node", "other").unionByName(links.select(F.col("other").alias("node"), F.col("node").alias("other")))
    listed = sides.distinct().join(nodes.select(F.col("node").alias("other"), "weight"), "other").groupBy("node").agg(
        F.sum("weight").alias("listed")
    )
    counted = placed.select("node", "weight", "group").join(listed, "node", "left").join(full_counts(crowded, cosine), "node", "left").select(
        "node", "group", (F.coalesce("n", "listed", F.lit(0)) + F.col("weight") - 1).alias("n_links")
    )
    joined = rows.select(ROW, "vec_id", F.when(F.col("space").isNotNull(), F.col("node")).alias("node")).join(counted, "node", "left")
    smallest = joined.where("group IS NOT NULL").groupBy("group").agg(F.min("vec_id").alias("smallest"))
    component = F.coalesce("smallest", "vec_id")
    return joined.join(smallest, "group", "left").select(
        ROW, "vec_id", F.coalesce("n_links", F.lit(0)).cast("long").alias("n_links"), component.alias("component_id"),
        F.col("vec_id").eqNullSafe(component).alias("kept"),
    )
