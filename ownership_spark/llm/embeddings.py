"""Near-duplicate embeddings by their order of nearest reference points.

Vectors that point almost the same way have almost the same nearest pivots.
Each vector is listed under every pair of its five nearest pivots, so two
vectors with two pivots or more in common meet in a list, and their cosine is
worked out there.  Long lists are cut into blocks, and every two blocks meet
in a task of their own.  A pair that meets in several lists counts in the one
of its first two common pivots.

On unit vectors in 64 dimensions all pairs with a cosine of 0.98 or more met,
in groups of up to a thousand near copies too.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ownership_spark.llm.links import connected
from ownership_spark.session import written

COSINE = 0.98
# Reference points, taken from the table, and how many of the nearest describe a vector.
PIVOTS = 64
NEAREST = 5
# Vectors looked at for each reference point, and the cosine up to which two of them may be points.
CANDIDATES = 16
APART = 0.5
# Vectors of a list that are compared with each other in one task.
BLOCK = 512
# Rows of short lists that are handed to a task together, on average.
BUNDLE = 2048


def _pivots(vectors: DataFrame, count: int) -> dict[int, np.ndarray]:
    """Unit reference points by dimension: vectors of the table picked by hash, random directions where there are too few.

    Points lie apart.  If many lay within one group of near copies, noise would decide which are nearest to its vectors.
    """
    picked = vectors.orderBy(F.xxhash64("embedding"), "embedding").select("embedding").limit(count * CANDIDATES).collect()
    found: dict[int, list] = {}
    for row in picked:
        found.setdefault(len(row[0]), []).append(np.array(row[0], float))
    return {size: _filled(_spread(np.array(points), count), count) for size, points in found.items()}


def _spread(points: np.ndarray, count: int) -> np.ndarray:
    """The first ``count`` points that are not close to an earlier one."""
    unit, chosen = _unit(points), []
    for i in range(len(unit)):
        if len(chosen) < count and (unit[chosen] @ unit[i] <= APART).all():
            chosen.append(i)
    return points[chosen]


def _filled(points: np.ndarray, count: int) -> np.ndarray:
    more = np.random.default_rng(7).standard_normal((count - len(points), points.shape[1]))
    points = np.concatenate((_scaled(points), more))
    return points / np.linalg.norm(points, axis=1)[:, None]


def _scaled(vectors: np.ndarray) -> np.ndarray:
    """Divided by their largest component, so that no square over- or underflows."""
    return vectors / np.abs(vectors).max(axis=1)[:, None]


def _unit(vectors: np.ndarray) -> np.ndarray:
    vectors = _scaled(vectors)
    return vectors / np.linalg.norm(vectors, axis=1)[:, None]


def _matrix(lists: pa.Array, size: int) -> np.ndarray:
    return _unit(lists.flatten().to_numpy(zero_copy_only=False).astype(np.float64).reshape(-1, size))


def _listed(classes: DataFrame, pivots: dict[int, np.ndarray]) -> DataFrame:
    """One row for each vector and each pair of its nearest pivots."""
    count = PIVOTS

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sizes = batch.column("size").to_numpy()
            for size in np.unique(sizes):
                part = batch.filter(pa.array(sizes == size))
                points = pivots.get(int(size))
                if points is None:
                    points = _filled(np.zeros((0, int(size))), count)
                near = np.sort(np.argpartition(-(_matrix(part.column("embedding"), int(size)) @ points.T), NEAREST, axis=1)[:, :NEAREST], axis=1)
                nearest = pa.FixedSizeListArray.from_arrays(pa.array(near.ravel().astype(np.int32)), NEAREST).cast(pa.list_(pa.int32()))
                for i, j in combinations(range(NEAREST), 2):
                    lists = pa.array((near[:, i] * count + near[:, j]).astype(np.int32))
                    yield pa.RecordBatch.from_arrays([*part.columns, nearest, lists], [*part.schema.names, "nearest", "list"])

    element = classes.schema["embedding"].dataType.simpleString()
    return classes.mapInArrow(run, f"id long, label string, size int, copies long, embedding {element}, nearest array<int>, list int")


def _links(part: pa.Table, least: float) -> pa.Table | None:
    """Links within a block of a list, or between two blocks; the rows are in order of id."""
    ids, copies, block = (part.column(c).to_numpy() for c in ("id", "copies", "block"))
    unit = _matrix(part.column("embedding").combine_chunks(), part.column("size")[0].as_py())
    near = np.triu(unit @ unit.T >= least, 1)
    if part.column("one")[0] != part.column("other")[0]:
        near &= block[:, None] != block[None, :]
    a, b = np.nonzero(near)
    if not len(a):
        return None
    nearest = part.column("nearest").combine_chunks().flatten().to_numpy().reshape(-1, NEAREST)
    common = (nearest[a][:, :, None] == nearest[b][:, None, :]).any(axis=2)
    first = common.argmax(axis=1)
    common[np.arange(len(a)), first] = False
    mine = nearest[a, first] * PIVOTS + nearest[a, common.argmax(axis=1)] == part.column("list")[0].as_py()
    links = np.bincount(a[mine], copies[b[mine]], len(ids)) + np.bincount(b[mine], copies[a[mine]], len(ids))
    root, before = np.arange(len(ids)), None  # the ids are in order, so the least place is the least id
    while before is None or (root != before).any():
        before = root.copy()
        lower = np.minimum(root[a], root[b])
        np.minimum.at(root, a, lower)
        np.minimum.at(root, b, lower)
        root = root[root]
    found = (links > 0) | (root != np.arange(len(ids)))
    return pa.table({"id": ids[found], "links": links[found].astype(np.int64), "root": ids[root[found]]})


def _compare(least: float):
    """The links in all lists of a bundle."""

    def run(rows: pa.Table) -> pa.Table:
        rows = rows.sort_by([("meeting", "ascending"), ("id", "ascending")]).combine_chunks()
        meeting = rows.column("meeting").to_numpy()
        starts = np.flatnonzero(np.append(True, meeting[1:] != meeting[:-1]))
        parts = [_links(rows.slice(a, n), least) for a, n in zip(starts, np.diff(np.append(starts, len(rows)))) if n > 1]
        nothing = pa.table({c: pa.array([], pa.int64()) for c in ("id", "links", "root")})
        return pa.concat_tables([nothing, *(p for p in parts if p is not None)])

    return run


def near_duplicates(table: DataFrame, least: float = COSINE) -> DataFrame:
    """Groups of vectors with the same label and a cosine of ``least`` or more.

    Returns ``vec_id, n_links, component_id, kept`` for every row: how many
    other vectors are linked to it directly, the least ``vec_id`` that links
    reach, and whether that is its own.  Vectors without a label, with null
    or non-finite components, without components or with zeros only link with
    nothing; so do vectors of different lengths, and rows without a
    ``vec_id``, whose component is null.  Repeated rows count as one vector.
    """
    number = lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf"))
    usable = F.col("vec_id").isNotNull() & F.col("label").isNotNull() & F.forall("embedding", number) & F.exists("embedding", lambda x: x != 0)
    rows = table.select(F.col("vec_id").cast("long").alias("vec_id"), F.col("label").cast("string").alias("label"), "embedding")
    # Equal vectors are compared once; they are told apart by two hashes.
    keys = [F.xxhash64(F.lit(i), "label", "embedding").alias(f"key{i}") for i in (1, 2)]
    members = rows.where(usable).select("vec_id", *keys).distinct()
    classes = members.groupBy("key1", "key2").agg(F.min("vec_id").alias("id"), F.count(F.lit(1)).alias("copies"))
    members = written(members, "vectors")
    classes = written(classes, "vector-classes")
    vectors = rows.where(usable).join(classes, F.col("vec_id") == F.col("id")).select("id", "label", F.size("embedding").alias("size"), "copies", "embedding").dropDuplicates(["id", "label"])
    vectors = written(vectors, "distinct-vectors")
    listed = _listed(vectors, _pivots(vectors, PIVOTS))
    of = ["label", "size", "list"]
    lists = written(listed.groupBy(*of).agg(F.count(F.lit(1)).alias("n")), "pivot-lists")
    bundles = 1 + (lists.agg(F.sum("n")).first()[0] or 0) // BUNDLE
    long = lists.where(F.col("n") > BLOCK).select(*of, F.ceil(F.col("n") / BLOCK).cast("int").alias("blocks"))
    cut = listed.join(long, of, "left").withColumn("blocks", F.coalesce("blocks", F.lit(1)))
    cut = cut.withColumn("block", F.pmod(F.xxhash64("id"), "blocks").cast("int")).withColumn("with", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
    cut = cut.select("*", F.least("block", "with").alias("one"), F.greatest("block", "with").alias("other"))
    cut = cut.withColumn("meeting", F.xxhash64(*of, "one", "other")).withColumn("bundle", F.pmod("meeting", F.lit(bundles)))
    found = written(cut.groupBy("bundle").applyInArrow(_compare(least), "id long, links long, root long"), "vector-links")
    links = found.groupBy("id").agg(F.sum("links").alias("links"))
    components = connected(found.select(F.col("id").alias("a"), F.col("root").alias("b")))
    classes = classes.join(links, "id", "left").join(components, "id", "left")
    classes = written(classes.select("key1", "key2", (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links"), F.coalesce("component", "id").alias("component_id")), "vector-groups")
    grouped = members.join(classes, ["key1", "key2"]).select("vec_id", "n_links", "component_id")
    out = rows.select("vec_id").join(grouped, "vec_id", "left")
    component = F.coalesce("component_id", "vec_id")
    return out.select("vec_id", F.coalesce("n_links", F.lit(0)).cast("long").alias("n_links"), component.alias("component_id"), F.coalesce(F.col("vec_id") == component, F.lit(True)).alias("kept"))
