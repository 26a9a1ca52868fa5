"""Connected components of a link table.

Each task contracts the links it reads: every node points at one node of its group, its
root. Where tasks chose different roots for a node, those roots are linked, and the next
round contracts only these links. A task holds a node once, so however many links a node
has, later steps see it no more often than there are tasks.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tessera.llm.tables import materialize
from tessera.llm.words import mix

#: Links that a task reads and contracts at a time; bounds its memory to a few hundred MB.
BLOCK_LINKS = 2_000_000


def contract(u: np.ndarray, v: np.ndarray, seed: int) -> tuple[np.ndarray, np.ndarray]:
    """Every node of the links ``u``-``v`` and its root, the same for all nodes it reaches.

    The root is the node that comes first in a random order that ``seed`` gives.
    """
    both = np.concatenate([u, v])
    _, first, places = np.unique(mix(both.view(np.uint64), seed), return_index=True, return_inverse=True)
    nodes = both[first]
    a, b = places[:len(u)], places[len(u):]
    root = np.arange(len(nodes))
    while len(a):
        np.minimum.at(root, np.maximum(a, b), np.minimum(a, b))
        while not np.array_equal(root, root[root]):
            root = root[root]
        a, b = root[a], root[b]
        apart = a != b
        a, b = a[apart], b[apart]
    return nodes, nodes[root]


def _contracted(seed: int):
    """The nodes of a task's links with their roots, for blocks of links of bounded size."""

    def roots(links):
        node, root = contract(*(np.concatenate(side) for side in zip(*links)), seed)
        return pa.RecordBatch.from_arrays([pa.array(node), pa.array(root)], ["node", "root"])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, count = [], 0
        for batch in batches:
            held.append([column.to_numpy() for column in batch.columns])
            count += batch.num_rows
            if count >= BLOCK_LINKS:
                yield roots(held)
                held, count = [], 0
        if count:
            yield roots(held)

    return run


def connected_components(links: DataFrame) -> DataFrame:
    """A node for each linked node that is the same for all nodes it reaches.

    ``links`` has two integer columns and is read twice, so pass a stored table. Either
    direction and repeated rows are fine, and nulls or self-links are ignored. Returns
    ``node`` and ``component`` (long), one row for each node with a link to another node;
    no links give no rows. A round removes at least every node that comes last among its
    neighbours in a random order, so the number of rounds grows with the logarithm of the
    longest chain.
    """
    a, b = links.columns
    links = links.select(F.col(a).cast("long").alias("a"), F.col(b).cast("long").alias("b")).where("a <> b")
    of_node = Window.partitionBy("node").orderBy("root")
    rounds = []
    while (count := links.count()) or not rounds:
        # Links of one group that many small files hold are contracted together.
        roots = links.coalesce(count // BLOCK_LINKS + 1).mapInArrow(
            _contracted(31 + len(rounds)), "node long, root long")
        found = roots.select(
            "node", "root", F.first("root").over(of_node).alias("component"),
            F.row_number().over(of_node).alias("place"))
        found = materialize(found, "component-roots")
        rounds.append(found.where("place = 1").select("node", "component"))
        links = found.where("root <> component").select("root", "component")

    groups = rounds.pop()
    if not rounds:
        return groups
    while rounds:
        later = groups.toDF("component", "last")
        groups = rounds.pop().join(later, "component", "left").select(
            "node", F.coalesce("last", "component").alias("component"))
    return materialize(groups, "components")
