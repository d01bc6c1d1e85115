"""Near-duplicate embeddings: spherical k-means cells, blocked cosine products within cells, one kept per group."""

from __future__ import annotations

from collections.abc import Iterator
from typing import Any

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, functions as F

from funnelspark.llm.common import written
from funnelspark.llm.graph import components, join_groups


def usable(vector: Column) -> Column:
    """Whether a vector is neither null nor zero and all its components are finite numbers."""
    finite = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return F.coalesce(finite & F.exists(vector, lambda x: x != 0), F.lit(False))


def unit_rows(vectors) -> np.ndarray:
    rows = np.stack(vectors).astype(np.float64)
    rows /= np.abs(rows).max(axis=1, keepdims=True)  # so that squares neither overflow nor vanish
    return rows / np.linalg.norm(rows, axis=1, keepdims=True)


def spherical_means(rows: np.ndarray, cells: int, rounds: int = 10) -> np.ndarray:
    """Unit centres of at most `cells` cells; each round moves them to the direction of their rows' sum."""
    centres = np.unique(rows[:: max(1, len(rows) // cells)][:cells], axis=0)
    for _ in range(rounds):
        own = np.argmax(rows @ centres.T, axis=1)
        sums = np.zeros_like(centres)
        np.add.at(sums, own, rows)
        size = np.linalg.norm(sums, axis=1, keepdims=True)
        centres = np.where(size > 1e-9, sums / np.maximum(size, 1e-9), centres)
    return centres


def fit_cells(vectors: DataFrame, cell_rows: int, max_cells: int, sample_rows: int) -> dict[int, np.ndarray]:
    """Centres for each vector length, fitted on at most `sample_rows` vectors chosen by a hash.

    Only vectors of one label meet, so there is a cell per `cell_rows` vectors of the largest label.
    """
    largest = vectors.groupBy("label", F.size("vector")).count().agg(F.max("count")).first()[0] or 0
    cells = min(max_cells, max(1, largest // cell_rows))
    sample = vectors.select("vector").orderBy(F.xxhash64("vector")).limit(sample_rows).toPandas()["vector"]
    return {size: spherical_means(unit_rows(list(own)), cells) for size, own in sample.groupby(sample.map(len))}


def near_pairs(a: np.ndarray, b: np.ndarray, least: float, same: bool = False) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Pairs (i, j) of unit rows with a[i] @ b[j] >= `least`, a stretch of `a` at a time; with `same` (b is a) only i < j.

    Products are taken in single precision; those too close to `least` for its rounding are taken again in double.
    """
    short, slack = b.astype(np.float32), (b.shape[1] + 8) * 2.0 ** -23
    for start in range(0, len(a), 256):
        first = start if same else 0
        near = a[start:start + 256].astype(np.float32) @ short[first:].T
        i, j = np.divmod(np.flatnonzero(near >= least - slack), near.shape[1])
        sure = near[i, j] > least + slack
        for at in np.array_split(np.flatnonzero(~sure), 1 + len(sure) // 65536):
            sure[at] = np.einsum("nd,nd->n", a[start + i[at]], b[first + j[at]]) >= least
        i, j = i[sure] + start, j[sure] + first
        yield (i[i < j], j[i < j]) if same else (i, j)


def near_duplicates(rows: DataFrame, least: float = 0.93, id_col: str = "vec_id", vector_col: str = "embedding",
                    label_col: str = "label", cell_rows: int = 16_384, part_rows: int = 16_384, max_cells: int = 256,
                    sample_rows: int = 20_000) -> DataFrame:
    """(id, n_links, component, kept) for every row: links to vectors of the same label with cosine >= `least`.

    No link is lost at the border of two cells: a vector also visits each cell whose dividing plane is close enough
    for a linked vector to lie beyond it. Equal vectors are compared once, whatever their number. The vectors at home in
    a cell and its visitors are cut into parts, and every two parts meet in a group of their own, which returns counts
    and a forest, not pairs. Visitors do not meet each other, so no two vectors are compared twice. Where vectors form no
    clusters, all those of a label are compared.

    Vectors that are null, zero or hold null or non-finite components, rows without a label or an id, and vectors of
    different length link with nothing: they have no links, form their own component and are kept. Repeated rows
    count as vectors of their own. `component` is the smallest id reachable. An empty table gives an empty result.
    """
    own = rows.select(F.col(id_col).alias("id"), F.col(label_col).alias("label"), F.col(vector_col).alias("vector"))
    compared = own.where(usable(F.col("vector")) & F.col("label").isNotNull() & F.col("id").isNotNull())
    distinct = written(compared.groupBy("label", "vector").agg(F.min("id").alias("first"), F.count("*").alias("copies")),
                       "vectors")
    centres = distinct.sparkSession.sparkContext.broadcast(fit_cells(distinct, cell_rows, max_cells, sample_rows))
    reach = np.sqrt(2 - 2 * least)  # the distance of two unit vectors with that cosine

    @F.pandas_udf("array<int>")
    def cells_of(vectors: pd.Series) -> pd.Series:
        def one(vector):
            cells = centres.value.get(len(vector))
            if cells is None:
                return [0]
            near = cells @ unit_rows([vector])[0]
            home = int(np.argmax(near))
            border = near[home] - near <= reach * np.linalg.norm(cells - cells[home], axis=1) + 1e-9
            # Of two linked vectors in different cells, the one from the lower cell visits the higher.
            return [home, *(np.flatnonzero(border[home + 1:]) + home + 1)]

        return vectors.map(one)

    dealt = (distinct.select("*", F.posexplode(cells_of("vector")).alias("visit", "cell"))
             .withColumn("length", F.size("vector")))
    cell, visits = ["label", "length", "cell"], F.col("visit") > 0

    def parts_of(rows: Column) -> Column:
        return F.ceil(F.count_if(rows) / part_rows).cast("int")

    parts = written(dealt.groupBy(*cell).agg(parts_of(~visits).alias("homes"), parts_of(visits).alias("guests"))
                    .where("homes > 0"), "cells")
    # The parts at home are numbered before those of visitors and meet all parts; visitors meet only those at home.
    mixed = F.xxhash64("first")
    met = (dealt.join(parts, cell)
           .withColumn("part", F.when(visits, F.col("homes") + F.pmod(mixed, "guests")).otherwise(F.pmod(mixed, "homes")))
           .withColumn("last", F.col("homes") - 1 + F.when(visits, 0).otherwise(F.col("guests")))
           .withColumn("other", F.explode(F.sequence(F.lit(0), F.col("last"))))
           .select(*cell, F.least("part", "other").alias("low"), F.greatest("part", "other").alias("high"), "part",
                   "first", "copies", "vector"))

    def compare(key: tuple[Any, ...], rows: pd.DataFrame) -> pd.DataFrame:
        same, lower = key[3] == key[4], (rows["part"] == key[3]).to_numpy()
        a, b = np.flatnonzero(lower), np.flatnonzero(lower if same else ~lower)
        ids, copies = rows["first"].to_numpy(), rows["copies"].to_numpy()
        group, links = np.arange(len(rows)), np.zeros(len(rows), np.int64)
        if len(a) and len(b):
            units = unit_rows(list(rows["vector"]))
            for i, j in near_pairs(units[a], units[b], least, same):
                i, j = a[i], b[j]
                np.add.at(links, i, copies[j])
                np.add.at(links, j, copies[i])
                group = join_groups(group, i, j)
        linked = links > 0
        return pd.DataFrame({"first": ids[linked], "links": links[linked], "joined": ids[group[linked]]})

    found = written(met.groupBy(*cell, "low", "high").applyInPandas(compare, "first long, links long, joined long"),
                    "vector-links")
    groups = components(found.select(F.col("first").alias("a"), F.col("joined").alias("b")))
    links = found.groupBy("first").agg(F.sum("links").alias("links"))
    classes = written(distinct.join(links, "first", "left")
                      .join(groups, F.col("first") == F.col("node"), "left")
                      .select("label", "vector", (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links"),
                              F.coalesce("component", "first").alias("component")), "vector-classes")
    alone = own.where(~(usable(F.col("vector")) & F.col("label").isNotNull() & F.col("id").isNotNull()))
    result = compared.join(classes, ["label", "vector"]).select("id", "n_links", "component").union(
        alone.select("id", F.lit(0).cast("long"), "id"))
    return result.withColumn("kept", F.col("id").eqNullSafe(F.col("component")))
