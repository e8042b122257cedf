"""Near-duplicate embeddings: an exact range join of unit vectors by cosine.

Vectors compare only within their label. Pivots, spread over each label's vectors, cut the
space into cells: a vector is at home in the cell of its nearest pivot. For unit vectors a
cosine of at least ``threshold`` means a distance of at most ``r``. A link into another cell crosses
the plane halfway between the two pivots, so by the triangle inequality the vector lies within ``r`` of that
plane, and it is replicated to just those cells. Every cell then joins its own vectors with all that
came to it, independently of the others.

Copies are joined as one vector. A cell with very many vectors is dealt out in blocks.
"""

from __future__ import annotations

import math

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from driftwatch.llm.common import connected_components, durable, star_edges

# Vectors a cell should hold, and vectors on either side that one task compares.
CELL = 2048
BLOCK = 4096
# Pivots in all; they are sent to every task.
MAX_PIVOTS = 4096


def usable(vector: Column) -> Column:
    """True for a vector that isn't null, zero or with components that are null or not finite."""
    finite = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < F.lit(float("inf"))))
    return F.coalesce(finite & F.exists(vector, lambda x: x != 0), F.lit(False))


def _units(vectors: pd.Series) -> np.ndarray:
    table = np.stack(vectors.to_numpy()).astype(np.float64)
    # Dividing by the largest component first keeps very large and very small vectors exact.
    table /= np.abs(table).max(axis=1, keepdims=True)
    return table / np.linalg.norm(table, axis=1, keepdims=True)


def _pivots(vectors: DataFrame) -> dict[tuple[int, int], np.ndarray]:
    """For each label and vector length about as many pivots as it needs cells, picked by hash."""
    share = min(1.0 / CELL, MAX_PIVOTS / 2 / max(vectors.count(), 1))
    chosen = F.pmod(F.xxhash64("embedding", F.lit("pivot")), F.lit(1 << 30)) < int(share * (1 << 30))
    picked = vectors.where(chosen).select("label", "width", "embedding").limit(MAX_PIVOTS).toPandas()
    return {key: _units(rows["embedding"]) for key, rows in picked.groupby(["label", "width"])}


def reachable_cells(units: np.ndarray, centres: np.ndarray, radius: float) -> tuple[np.ndarray, np.ndarray]:
    """Each vector's nearest pivot, and a table of the cells that hold vectors within ``radius`` of it.

    With squared distances ``a`` to its own pivot and ``b`` to another, and the pivots ``p`` apart, a
    vector lies ``(b - a) / 2p`` from the plane between them.
    """
    away = 2 - 2 * units @ centres.T
    nearest = away.argmin(axis=1)
    apart = np.sqrt(np.maximum(2 - 2 * centres @ centres.T, 0))
    return nearest, away - away.min(axis=1, keepdims=True) <= 2 * radius * apart[nearest] + 1e-9


def _cells(vectors: DataFrame, pivots: dict[tuple[int, int], np.ndarray], radius: float) -> DataFrame:
    """Every vector in its home cell and in each other cell that it may link into."""
    def place(batches):
        for batch in batches:
            for key, rows in batch.groupby(["label", "width"]):
                centres = pivots.get(key)
                if centres is None:
                    yield rows.assign(cell=0, home=True)
                    continue
                nearest, reached = reachable_cells(_units(rows["embedding"]), centres, radius)
                at, cell = np.nonzero(reached)
                yield rows.iloc[at].assign(cell=cell, home=cell == nearest[at])

    return vectors.mapInPandas(place, vectors._jdf.schema().toDDL() + ", cell int, home boolean")


def _dealt(cells: DataFrame) -> DataFrame:
    """``cells`` dealt over tasks ``i``, ``j`` that hold a block of homes and a block of partners each."""
    keys = ["label", "width", "cell"]
    sizes = cells.groupBy(*keys).agg(
        F.ceil(F.count(F.when(F.col("home"), 1)) / BLOCK).cast("int").alias("rows"),
        F.ceil(F.count("*") / BLOCK).cast("int").alias("columns"))
    sized = (cells.join(sizes, keys)
             .withColumn("row", F.pmod(F.col("node"), F.greatest("rows", F.lit(1))).cast("int"))
             .withColumn("column", F.pmod(F.col("node"), F.col("columns")).cast("int")))
    homes = (sized.where("home").withColumn("i", F.col("row"))
             .withColumn("j", F.explode(F.sequence(F.lit(0), F.col("columns") - 1)))
             .withColumn("partner", F.col("j") == F.col("column")))
    others = (sized.where("rows > 0").withColumn("j", F.col("column"))
              .withColumn("i", F.explode(F.sequence(F.lit(0), F.col("rows") - 1)))
              .withColumn("partner", F.lit(True))
              .where(~(F.col("home") & (F.col("i") == F.col("row")))).withColumn("home", F.lit(False)))
    return homes.unionByName(others).drop("rows", "columns", "row", "column")


def near_vectors(vectors: DataFrame, threshold: float = 0.98, id_col: str = "vec_id",
                 vector_col: str = "embedding", label_col: str = "label") -> DataFrame:
    """One row per vector: its id, ``n_links``, ``component_id`` and ``kept``.

    Two vectors link when their labels are equal and not null and their cosine is at least
    ``threshold``. ``n_links`` counts the other vectors linked directly, copies included;
    ``component_id`` is the smallest id reachable over links, the vector's own included, and
    ``kept`` tells whether that is its own. A vector that is null, zero or has components that
    are null or not finite links with nothing, nor does one without a label.
    """
    vector = F.col(vector_col)
    rows = vectors.select(
        F.col(id_col).alias("id"), F.col(label_col).alias("label"), vector.alias("embedding"),
        (usable(vector) & F.col(label_col).isNotNull()).alias("usable"),
        F.xxhash64(vector).alias("key1"), F.xxhash64(F.lit("second"), vector).alias("key2"))
    keys = ["label", "key1", "key2"]
    distinct = durable(rows.where("usable").groupBy(*keys).agg(
        F.min("id").alias("first"), F.count("*").alias("copies"), F.any_value("embedding").alias("embedding"))
        .withColumn("width", F.size("embedding")).withColumn("node", F.monotonically_increasing_id()))
    payload = distinct.select("label", "width", "node", "copies", "embedding")
    cells = durable(_cells(payload, _pivots(payload), math.sqrt(max(0.0, 2 - 2 * threshold))))

    def link(table: pd.DataFrame) -> pd.DataFrame:
        home, partner = table[table["home"]], table[table["partner"]]
        if home.empty or partner.empty:
            return pd.DataFrame({"node": [], "links": [], "least": []})
        nodes, others = home["node"].to_numpy(), partner["node"].to_numpy()
        copies, units, across = partner["copies"].to_numpy(), _units(home["embedding"]), _units(partner["embedding"]).T
        links, a, b = [], nodes[:0], nodes[:0]
        for start in range(0, len(nodes), 512):
            own = nodes[start:start + 512]
            near = (units[start:start + 512] @ across >= threshold) & (own[:, None] != others)
            links.append(near @ copies)
            at, to = np.nonzero(near)
            a, b = star_edges(np.concatenate([a, own[at]]), np.concatenate([b, others[to]]))
        return pd.concat([pd.DataFrame({"node": nodes, "links": np.concatenate(links), "least": nodes}),
                          pd.DataFrame({"node": a, "links": 0, "least": b})])

    found = durable(_dealt(cells).groupBy("label", "width", "cell", "i", "j")
                    .applyInPandas(link, "node long, links long, least long"))
    roots = connected_components(found.select(F.col("node").alias("a"), F.col("least").alias("b")))
    known = (distinct.drop("embedding").join(found.groupBy("node").agg(F.sum("links").alias("links")), "node")
             .join(roots, "node", "left").withColumn("root", F.coalesce("component", "node")))
    named = known.join(known.groupBy("root").agg(F.min("first").alias("component_id")), "root")
    joined = rows.drop("embedding").join(
        named.select(*keys, (F.col("links") + F.col("copies") - 1).alias("links"), "component_id",
                     F.lit(True).alias("usable")), [*keys, "usable"], "left")
    component = F.coalesce("component_id", "id")
    return joined.select(F.col("id").alias(id_col), F.coalesce("links", F.lit(0)).cast("long").alias("n_links"),
                         component.alias("component_id"), F.coalesce(component == F.col("id"), F.lit(True)).alias("kept"))
