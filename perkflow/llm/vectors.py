"""Near-duplicate vectors by a robust-pruned neighbour graph.

Vectors of one label are clustered; each joins the shards of its two nearest
centres.  Every shard builds a graph by robust pruning: a neighbour is left
out if one already chosen is closer to it.  A vector's lists from both shards
are united.  The search then starts at the medoid of a cell (the vectors whose
nearest centre it is) and at the query's own neighbours there, walks greedily
towards the query, and expands every match until no new one turns up.  Cosines in double
precision decide.  A sample of queries is compared with all vectors of their
label to audit the recall.

Equal vectors are one node.  Cells are cut into blocks, so a cell may hold any
share of all vectors; a block's matches are counted, and only a spanning set
of links leaves the task.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from perkflow.llm.common import written
from perkflow.operators.components import connected

#: Vectors per centre, and centres per label at most; queries go to this many of the nearest cells.
CELL, CENTRES, CELLS_SEARCHED = 400, 2048, 4
#: Vectors in a block of a cell; neighbours per node and shard; nodes kept by the greedy walk.
BLOCK, DEGREE, BEAM = 1000, 16, 24


def unit(vectors: pd.Series) -> np.ndarray:
    x = np.stack(vectors.to_numpy()).astype(np.float64)
    x /= np.abs(x).max(1, keepdims=True)
    return x / np.linalg.norm(x, axis=1, keepdims=True)


def pruned(x: np.ndarray, degree: int = DEGREE, reach: float = 1.2, candidates: int = 64) -> np.ndarray:
    """Neighbour lists (-1: none) by robust pruning among each vector's closest ones."""
    n = len(x)
    near = x @ x.T
    np.fill_diagonal(near, -2)
    m = min(candidates, n - 1)
    order = np.argpartition(-near, m - 1, axis=1)[:, :m] if m else np.empty((n, 0), int)
    order = np.take_along_axis(order, np.argsort(-np.take_along_axis(near, order, 1), axis=1), 1)
    far = 1 - np.take_along_axis(near, order, 1)
    out, left = np.full((n, degree), -1), np.ones(order.shape, bool)
    rows = np.arange(n)
    for k in range(min(degree, m)):
        first = left.argmax(1)
        some = left[rows, first]
        chosen = order[rows, first]
        out[some, k] = chosen[some]
        left &= reach * (1 - near[chosen[:, None], order]) > far
        left[rows, first] = False
    return out


def search(queries: np.ndarray, x: np.ndarray, edges: tuple[np.ndarray, np.ndarray], least: float, known: tuple[np.ndarray, np.ndarray]) -> np.ndarray:
    """Which nodes each query finds: a greedy walk from the medoid that expands every match.

    ``edges`` has the nodes that lists belong to, in order, and the nodes they hold.
    ``known`` has pairs of a query and a node in its own neighbour lists; the walk starts there, too.
    """
    start = int((x @ x.mean(0)).argmax())
    first, last = (np.searchsorted(edges[0], np.arange(len(x)), side) for side in ("left", "right"))
    near = np.full((len(queries), len(x)), -2.0)
    near[:, start] = queries @ x[start]
    near[known] = np.einsum("ij,ij->i", queries[known[0]], x[known[1]])
    done = np.zeros(near.shape, bool)
    active = np.arange(len(queries))
    while len(active):
        seen = near[active]
        bound = np.partition(seen, -BEAM, axis=1)[:, -BEAM] if len(x) > BEAM else np.full(len(active), -2.0)
        open_ = np.where(done[active], -3.0, seen)
        best = open_.argmax(1)
        expand = open_ >= least
        go = (open_[np.arange(len(active)), best] > -2) & (open_[np.arange(len(active)), best] >= bound)
        expand[np.flatnonzero(go), best[go]] = True
        q, node = np.nonzero(expand)
        done[active[q], node] = True
        n = last[node] - first[node]
        q = np.repeat(active[q], n)
        to = edges[1][np.arange(n.sum()) + np.repeat(first[node] - np.cumsum(n) + n, n)]
        new = near[q, to] == -2
        pairs = np.unique(q[new] * len(x) + to[new])
        q, to = pairs // len(x), pairs % len(x)
        near[q, to] = np.einsum("ij,ij->i", queries[q], x[to])
        active = active[go | expand.any(1)]
    return near >= least


def spanning(queries: np.ndarray, nodes: np.ndarray, found: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Links that connect what ``found`` connects, one per vector at most."""
    q, n = np.nonzero(found)
    ids, at = np.unique(np.r_[queries[q], nodes[n]], return_inverse=True)
    a, b = at[:len(q)], at[len(q):]
    label, before = np.arange(len(ids)), None
    while before is None or (label != before).any():
        before = label.copy()
        least = np.minimum(label[a], label[b])
        np.minimum.at(label, a, least)
        np.minimum.at(label, b, least)
        label = label[label]
    return ids, ids[label]


def centres_of(vectors: DataFrame, sample: int) -> dict[int, np.ndarray]:
    """Centres by label: a hash sample of its vectors, without those close to an earlier one."""
    counts = vectors.groupBy("label").agg(F.count("*").alias("n"))
    wanted = F.least(F.lit(sample), F.ceil(F.col("n") / CELL)) / F.col("n")
    share = F.pmod(F.xxhash64(F.lit("centre"), "vec_id"), F.lit(1 << 30)) / (1 << 30)
    first = vectors.groupBy("label").agg(F.min("vec_id").alias("first"))
    chosen = (vectors.join(F.broadcast(counts), "label").join(F.broadcast(first), "label")
              .where((share < wanted) | (F.col("vec_id") == F.col("first"))).select("label", "vec_id", "x").toPandas())
    out = {}
    for label, rows in chosen.sort_values("vec_id").groupby("label"):
        kept: list[np.ndarray] = []
        for c in unit(rows["x"]):
            if not kept or (np.array(kept) @ c).max() < 0.8:
                kept.append(c)
        out[int(label)] = np.array(kept)
    return out


def near_vectors(vectors: DataFrame, key: str = "vec_id", vector: str = "embedding", label: str = "label", least: float = 0.98,
                 audited: int = 200, recall: float = 0.9) -> DataFrame:
    """Groups of vectors of the same label linked by a cosine of at least ``least``.

    Returns ``vec_id, n_links`` (others linked directly), ``component_id``
    (smallest ``vec_id`` reachable by links) and ``kept`` (``vec_id =
    component_id``).  Vectors that are null, zero or hold null or non-finite
    components, and those with a null label or key, are linked with nothing;
    so are vectors of different length.  Repeated rows are vectors of their
    own that link with each other.

    About ``audited`` queries are compared with every vector of their label.
    If less than ``recall`` of their links were found, an error is raised.
    """
    spark = vectors.sparkSession
    fine = F.forall("x", lambda v: v.isNotNull() & ~F.isnan(v) & (F.abs(v) < float("inf"))) & F.exists("x", lambda v: v != 0)
    rows = written(vectors.select(F.col(key).cast("long").alias("vec_id"), F.col(label).cast("long").alias("own"), F.col(vector).cast("array<double>").alias("x"))
                   .withColumn("label", F.when(fine & F.col("vec_id").isNotNull() & F.col("own").isNotNull(), F.xxhash64("own", F.size("x"))))
                   .withColumn("same", F.when(F.col("label").isNotNull(), F.sha2(F.to_json(F.struct("label", "x")), 256))).drop("own"), "vector-rows")
    usable = rows.where("label is not null")
    copies = written(usable.groupBy("same").agg(F.min("vec_id").alias("first"), F.count("*").alias("copies")), "vector-copies")
    nodes = written(usable.select("vec_id", "label", "x", "same").join(copies, "same").where("vec_id = first").dropDuplicates(["vec_id"])
                    .select("vec_id", "label", "x", "copies"), "vector-nodes")
    centres = centres_of(nodes, CENTRES)

    def nearest(parts: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for part in parts:
            for name, own in part.groupby("label"):
                near = np.argsort(-(unit(own["x"]) @ centres[name].T), axis=1, kind="stable")[:, :CELLS_SEARCHED]
                yield own.assign(cells=list(near))

    placed = written(nodes.mapInPandas(nearest, "vec_id long, label long, x array<double>, copies long, cells array<int>"), "vector-cells")

    def build(part: pd.DataFrame) -> pd.DataFrame:
        ids = part["vec_id"].to_numpy()
        return pd.DataFrame({"vec_id": ids, "near": [ids[r[r >= 0]] for r in pruned(unit(part["x"]))]})

    # a shard of more than a block is dealt to several, by a hash of the vector
    cells = placed.select("label", F.explode(F.slice("cells", 1, 2)).alias("cell")).groupBy("label", "cell").agg(F.ceil(F.count("*") / BLOCK).alias("blocks"))
    block = lambda salt: F.pmod(F.xxhash64(F.lit(salt), "vec_id"), "blocks").alias("block")
    shards = placed.select("vec_id", "label", "x", F.explode(F.slice("cells", 1, 2)).alias("cell")).join(F.broadcast(cells), ["label", "cell"])
    lists = (shards.select("*", block("node")).groupBy("label", "cell", "block").applyInPandas(build, "vec_id long, near array<long>")
             .groupBy("vec_id").agg(F.array_distinct(F.flatten(F.collect_list("near"))).alias("near")))
    graph = (placed.join(lists, "vec_id").withColumn("cell", F.element_at("cells", 1)).join(F.broadcast(cells), ["label", "cell"])
             .select("label", "cell", block("node"), "blocks", "vec_id", "x", "copies", "near"))
    graph = written(graph, "vector-graph")
    asked = (placed.join(graph.select("vec_id", F.col("near").alias("around")), "vec_id").select("vec_id", "label", "x", "around", F.explode("cells").alias("cell"))
             .join(F.broadcast(cells), ["label", "cell"]).select("*", block("query").alias("part")).select("label", "cell", "part", "vec_id", "x", "around", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)).alias("block")))
    held = graph.select("label", "cell", "block", "vec_id", "x", "copies", "near", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)).alias("part"))

    def find(queries: pd.DataFrame, own: pd.DataFrame) -> pd.DataFrame:
        if not len(queries) or not len(own):
            return pd.DataFrame({"vec_id": [], "label": [], "links": []})
        own = own.sort_values("vec_id")
        ids = own["vec_id"].to_numpy()
        flat = np.concatenate(own["near"].to_numpy()).astype(np.int64)
        lengths = own["near"].map(len).to_numpy()
        at = np.searchsorted(ids, flat).clip(0, len(ids) - 1)
        a, b = np.repeat(np.arange(len(ids)), lengths)[ids[at] == flat], at[ids[at] == flat]
        ring = np.arange(len(ids))  # keeps every node within reach
        edges = np.unique(np.c_[np.r_[a, b, ring], np.r_[b, a, np.roll(ring, 1)]], axis=0).T  # links work both ways
        x, out = unit(own["x"]), []
        for start in range(0, len(queries), BLOCK):
            some = queries.iloc[start:start + BLOCK]
            asked_ids = some["vec_id"].to_numpy()
            theirs = [np.r_[i, near] for i, near in zip(asked_ids, some["around"], strict=True)]
            query, node = np.repeat(np.arange(len(some)), list(map(len, theirs))), np.concatenate(theirs).astype(np.int64)
            place = np.searchsorted(ids, node).clip(0, len(ids) - 1)
            here = ids[place] == node
            found = search(unit(some["x"]), x, edges, least, (query[here], place[here])) & (asked_ids[:, None] != ids)
            a, b = spanning(asked_ids, ids, found)
            out += [pd.DataFrame({"vec_id": asked_ids, "label": asked_ids, "links": found @ own["copies"].to_numpy()}), pd.DataFrame({"vec_id": a, "label": b, "links": 0})]
        return pd.concat(out)

    group = ["label", "cell", "block", "part"]
    found = written(asked.groupBy(*group).cogroup(held.groupBy(*group)).applyInPandas(find, "vec_id long, label long, links long"), "vector-links")
    links = written(found.groupBy("vec_id").agg(F.sum("links").alias("links")), "vector-counts")
    audit(spark, placed, links, least, audited, recall)

    labels = connected(found.where("vec_id <> label"), "vec_id", "label").select(F.col("node").alias("first"), F.col("label").alias("component_id"))
    classes = copies.join(links.withColumnRenamed("vec_id", "first"), "first", "left").join(labels, "first", "left").select(
        "same", (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links"), F.coalesce("component_id", "first").alias("component_id"))
    return (rows.select("vec_id", "same").join(classes, "same", "left")
            .select("vec_id", F.coalesce("n_links", F.lit(0)).alias("n_links"), F.coalesce("component_id", "vec_id").alias("component_id"))
            .withColumn("kept", F.col("vec_id").eqNullSafe(F.col("component_id"))))


def audit(spark, placed: DataFrame, links: DataFrame, least: float, audited: int, recall: float) -> None:
    """Compare a sample of queries with all vectors of their label, block by block."""
    sample = placed.select("vec_id", "label", "x").orderBy(F.xxhash64(F.lit("audit"), "vec_id")).limit(audited).toPandas()
    if not len(sample):
        return
    ids, labels, queries = sample["vec_id"].to_numpy(), sample["label"].to_numpy(), [unit(sample["x"].iloc[i:i + 1])[0] for i in range(len(sample))]

    def compare(parts: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for part in parts:
            for name, own in part.groupby("label"):
                some = np.flatnonzero(labels == name)
                if len(some):
                    match = (np.array([queries[i] for i in some]) @ unit(own["x"]).T >= least) & (ids[some][:, None] != own["vec_id"].to_numpy())
                    yield pd.DataFrame({"vec_id": ids[some], "true": match @ own["copies"].to_numpy()})

    true = placed.select("vec_id", "label", "x", "copies").mapInPandas(compare, "vec_id long, true long").groupBy("vec_id").agg(F.sum("true").alias("true"))
    total, got = true.join(links, "vec_id", "left").agg(F.sum("true"), F.sum(F.least("true", F.coalesce("links", F.lit(0))))).first()
    if total and got < recall * total:
        raise RuntimeError(f"the search found {got} of {total} audited links")
