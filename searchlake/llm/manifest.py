"""A Merkle manifest of a dataset: one root for all rows, and for every row a witness
that proves it belongs to that root.

Rows are the leaves of one tree for each group; the groups' roots are the leaves of a
tree above them. Where a level has several nodes, each run of up to eight becomes its
digest on the next level.

Nodes are appended in order. As soon as a run is complete, the witnesses of all leaves
below it grow by their siblings in the run. Blocks of ``BLOCK`` neighbours do so side by
side; the roots of the blocks are then appended in the same way, and what they gain is
handed down to the leaves of their block."""

from hashlib import sha256

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from searchlake.sources.workspace import stored

WIDTH = 8
BLOCK_LEVELS = 3
BLOCK = WIDTH ** BLOCK_LEVELS
FIELDS = ("doc_id", "source", "lang", "n_chars", "text")
WITNESS = "array<struct<before: string, after: string>>"
NODES = ["tree", "place", "n", "node"]


def row_digest(*values) -> Column:
    """SHA-256 (lowercase hex) of the values' texts, each as its length in bytes, ``:``
    and the text; a null is ``-``. So no two different rows are written alike."""
    texts = [(F.col(v) if isinstance(v, str) else v).cast("string") for v in values]
    return F.sha2(F.concat(*[F.coalesce(F.concat(F.octet_length(t).cast("string"), F.lit(":"), t), F.lit("-"))
                             for t in texts]), 256)


def folded_root(leaf: Column, witness: Column) -> Column:
    """The root that follows from a leaf and a witness: a changed row gives another one."""
    return F.aggregate(witness, leaf, lambda node, run: F.sha2(F.concat(run["before"], node, run["after"]), 256))


def witness_digest(witness: Column) -> Column:
    """SHA-256 of all siblings of a witness, from the leaf up and from left to right."""
    return F.sha2(F.array_join(F.transform(witness, lambda run: F.concat(run["before"], run["after"])), ""), 256)


class OpenTree:
    """A tree that grows by appended nodes; ``levels`` are built above them. ``witness[i]``
    has the siblings of leaf ``i``, before and after it, in every run completed so far."""

    def __init__(self, levels: int):
        self.witness: list[list[tuple[str, str]]] = []
        self._open: list[list[tuple[str, range]]] = [[] for _ in range(levels + 1)]

    def append(self, node: str) -> None:
        self.witness.append([])
        self._add(0, node, range(len(self.witness) - 1, len(self.witness)))

    def _add(self, level: int, node: str, leaves: range) -> None:
        self._open[level].append((node, leaves))
        if len(self._open[level]) == WIDTH and level + 1 < len(self._open):
            self._complete(level)

    def _complete(self, level: int) -> None:
        run, self._open[level] = self._open[level], []
        nodes = [node for node, _ in run]
        for i, (_, leaves) in enumerate(run):
            siblings = "".join(nodes[:i]), "".join(nodes[i + 1:])
            for leaf in leaves:
                self.witness[leaf].append(siblings)
        self._add(level + 1, sha256("".join(nodes).encode()).hexdigest(), range(run[0][1].start, run[-1][1].stop))

    def close(self) -> str:
        """Complete the last, shorter runs; returns the root."""
        for level in range(len(self._open) - 1):
            if self._open[level]:
                self._complete(level)
        return self._open[-1][0][0]


def _grown(nodes: pa.Table) -> tuple[OpenTree, str]:
    """The tree over one block, as high as its whole tree needs it."""
    n, levels = nodes["n"][0].as_py(), 0
    while levels < BLOCK_LEVELS and WIDTH ** levels < n:
        levels += 1
    tree = OpenTree(levels)
    for node in nodes.sort_by("place")["node"].to_pylist():
        tree.append(node)
    return tree, tree.close()


def _block_root(nodes: pa.Table) -> pa.Table:
    place, n = nodes["place"][0].as_py() // BLOCK, -(-nodes["n"][0].as_py() // BLOCK)
    return pa.table({"tree": nodes["tree"][:1], "place": [place], "n": [n], "node": [_grown(nodes)[1]]})


def _handed_down(nodes: pa.Table, above: pa.Table) -> pa.Table:
    """The nodes of a block with their own witnesses, extended by that of the block."""
    nodes = nodes.sort_by("place")
    rest = [(run["before"], run["after"]) for run in above["witness"][0].as_py()]
    witness = [own + rest for own in _grown(nodes)[0].witness]
    offsets = [0]
    for runs in witness:
        offsets.append(offsets[-1] + len(runs))
    before, after = (pa.array([run[k] for runs in witness for run in runs], pa.string()) for k in (0, 1))
    witness = pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), pa.StructArray.from_arrays([before, after], ["before", "after"]))
    for name in ("subroot", "root"):
        nodes = nodes.append_column(name, pa.array(above[name].to_pylist() * len(nodes), pa.string()))
    return nodes.append_column("witness", witness)


def numbered(nodes: DataFrame, order: list[str]) -> DataFrame:
    """Add each row's ``place`` in its ``tree`` by ``order``, from 0, and the tree's size ``n``.

    Rows are dealt out by ranges of tree and order, so a large tree lies in many tasks,
    and counted there."""
    nodes = stored(nodes, "nodes")  # else looking for the ranges would make them twice
    keys = ["tree", *order]
    at = stored(nodes.repartitionByRange(*keys).sortWithinPartitions(*keys)
                .withColumn("at", F.monotonically_increasing_id()).withColumn("task", F.shiftright("at", 33)), "nodes-in-order")
    runs = at.groupBy("tree", "task").agg(F.count("*").alias("rows"), F.min("at").alias("first"))
    tree = Window.partitionBy("tree")
    runs = runs.select("tree", "task", "first", F.sum("rows").over(tree).alias("n"),
                       (F.sum("rows").over(tree.orderBy("task")) - F.col("rows")).alias("before"))
    return (at.join(runs, ["tree", "task"])
            .withColumn("place", F.col("before") + F.col("at") - F.col("first")).drop("at", "task", "first", "before"))


def _block_roots(nodes: DataFrame) -> list[DataFrame]:
    """``nodes``, the roots of their blocks, the roots of those, up to one for each tree."""
    tiers = [nodes]
    while (tiers[-1].agg(F.max("n")).first()[0] or 0) > 1:
        blocks = tiers[-1].select(*NODES).groupBy("tree", F.expr(f"place DIV {BLOCK}"))
        tiers.append(stored(blocks.applyInArrow(_block_root, "tree string, place long, n long, node string"), "block-roots"))
    return tiers


def _with_witnesses(tiers: list[DataFrame], above: DataFrame) -> DataFrame:
    """Hand the witnesses of the trees' roots (``tree``, ``place`` 0) down to the first tier."""
    for nodes in reversed(tiers[:-1]):
        columns = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in nodes.schema)
        above = (nodes.groupBy("tree", F.expr(f"place DIV {BLOCK}")).cogroup(above.groupBy("tree", "place"))
                 .applyInArrow(_handed_down, f"{columns}, subroot string, root string, witness {WITNESS}"))
    return above


def with_witnesses(leaves: DataFrame, group: str = "lang", order: str = "doc_id", leaf: str = "leaf") -> DataFrame:
    """``leaves`` with the columns ``subroot`` (the root of its group's tree), ``root``
    (of all) and ``witness``: for each level from the leaf up the siblings ``before``
    and ``after`` it, as digests end to end.

    Leaves ascend by ``order`` within their group and groups by their text (nulls first,
    then bytewise); rows that tie ascend by their digest, so repeated rows count each
    and the result doesn't depend on how the table is dealt out. ``leaf`` must not be
    null. An empty table gives an empty result."""
    own = F.struct(*leaves.columns)
    nodes = leaves.select(F.coalesce(F.concat(F.lit("="), F.col(group).cast("string")), F.lit("")).alias("tree"),
                          F.col(order).alias("rank"), F.col(leaf).alias("node"), own.alias("row"))
    tiers = _block_roots(numbered(nodes, ["rank", "node"]))
    subroots = tiers[-1].select(F.lit("").alias("tree"), F.col("tree").alias("rank"), "node")
    above = _block_roots(numbered(subroots, ["rank"]))
    root = above[-1].select("tree", "place", F.col("node").alias("root"), F.lit(None).cast("string").alias("subroot"),
                            F.array().cast(WITNESS).alias("witness"))
    trees = _with_witnesses(above, root) if len(above) > 1 else above[0].join(root.drop("place"), "tree")
    trees = trees.select(F.col("rank").alias("tree"), F.lit(0).cast("long").alias("place"), F.col("node").alias("subroot"),
                         "root", "witness")
    found = _with_witnesses(tiers, trees) if len(tiers) > 1 else tiers[0].join(trees.drop("place"), "tree")
    return found.select("row.*", "subroot", "root", "witness")
