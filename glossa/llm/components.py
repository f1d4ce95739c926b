"""Connected components of links between rows, by union-find in tasks and star contraction between them."""

from __future__ import annotations

from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from glossa.llm.rows import written


def _forest(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Union-find over the links of one task; gives each node a link to the smallest node it reaches."""
    parent: dict[int, int] = {}

    def find(x: int) -> int:
        root = x
        while (up := parent.setdefault(root, root)) != root:
            root = up
        while parent[x] != root:
            parent[x], x = root, parent[x]
        return root

    for frame in frames:
        for a, b in zip(frame.a.tolist(), frame.b.tolist()):
            a, b = find(a), find(b)
            if a != b:
                parent[max(a, b)] = min(a, b)
    links = [(x, find(x)) for x in list(parent)]
    for i in range(0, len(links), 100_000):
        yield pd.DataFrame(links[i : i + 100_000], columns=["a", "b"]).query("a != b")


def components(links: DataFrame) -> DataFrame:
    """For links (a, b), one row (node, component) for each node that isn't the smallest of its component.

    Each round joins every neighbour of a node to the smallest one, first those above the node,
    then those below it; links shrink to stars around the smallest nodes in a logarithmic number
    of rounds. No task holds more than its own share of the links.
    """
    edges = written(links.select("a", "b").mapInPandas(_forest, "a long, b long"), "links")
    while True:
        both = edges.unionByName(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
        least = both.groupBy("a").agg(F.least(F.min("b"), F.first("a")).alias("least"))
        above = both.where("b > a").join(least, "a").select(F.col("b").alias("a"), F.col("least").alias("b"))
        above = above.where("a != b").distinct()
        least = above.groupBy("a").agg(F.min("b").alias("least"))
        below = above.join(least, "a")
        stars = below.select("a", F.col("least").alias("b")).unionByName(
            below.select(F.col("b").alias("a"), F.col("least").alias("b"))).where("a != b").distinct()
        stars = written(stars, "links")
        if stars.exceptAll(edges).isEmpty() and edges.exceptAll(stars).isEmpty():
            return stars.toDF("node", "component")
        edges = stars
