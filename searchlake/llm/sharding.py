"""Pack documents into shards of equal size without splitting groups of equal
texts: best-fit decreasing over a balanced tree of the shards' free room."""

from random import Random

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from searchlake.sources.workspace import stored

UNITS_PER_SHARD = 512


class FreeRoom:
    """An ordered set of ``(room, shard)`` in a treap: random priorities keep it
    balanced. A node is ``(key, priority, left, right)``."""

    def __init__(self):
        self._root, self._random = None, Random(0)

    def add(self, key: tuple[int, int]) -> None:
        less, rest = self._split(self._root, key)
        self._root = self._join(self._join(less, (key, self._random.random(), None, None)), rest)

    def take_tightest(self, size: int) -> tuple[int, int] | None:
        """Remove and return the entry with the least room that holds ``size``."""
        less, rest = self._split(self._root, (size, -1))
        node = rest
        while node and node[2]:
            node = node[2]
        if node:
            _, rest = self._split(rest, (node[0][0], node[0][1] + 1))
        self._root = self._join(less, rest)
        return node and node[0]

    def _split(self, node, key):
        if not node:
            return None, None
        if node[0] < key:
            less, rest = self._split(node[3], key)
            return (*node[:3], less), rest
        less, rest = self._split(node[2], key)
        return less, (node[0], node[1], rest, node[3])

    def _join(self, a, b):
        if not a or not b:
            return a or b
        if a[1] > b[1]:
            return (*a[:3], self._join(a[3], b))
        return (b[0], b[1], self._join(a, b[2]), b[3])


def pack(sizes: list[int], capacity: int) -> list[int]:
    """The shard of each size: largest first, each into the fullest shard that
    still has room, else into a new one. A size above ``capacity`` fills a shard
    of its own."""
    shards, room, opened = [0] * len(sizes), FreeRoom(), 0
    for i in sorted(range(len(sizes)), key=lambda i: (-sizes[i], i)):
        free, shard = room.take_tightest(sizes[i]) or (max(capacity, sizes[i]), opened)
        opened += shard == opened
        shards[i] = shard
        room.add((free - sizes[i], shard))
    return shards


def pack_evenly(sizes: list[int], n_shards: int) -> list[int]:
    """Pack into at most ``n_shards`` shards of the least capacity that suffices,
    to a ten-thousandth, which leaves them nearly equal."""
    low = max([1, -(-sum(sizes) // n_shards), *sizes])
    best, high = None, low
    while best is None:
        tried = pack(sizes, high)
        if max(tried, default=0) < n_shards:
            best = tried
        else:
            low, high = high + 1, high + max(1, high // 1000) * (1 if high == low else 4)
    while high - low > high // 10_000:
        middle = (low + high) // 2
        tried = pack(sizes, middle)
        if max(tried, default=0) < n_shards:
            best, high = tried, middle
        else:
            low = middle + 1
    return best


def text_size() -> Column:
    """UTF-8 bytes of ``text`` and one for its end."""
    return (F.coalesce(F.octet_length("text"), F.lit(0)) + 1).cast("long")


def text_group() -> Column:
    """Equal for equal texts; null counts as empty."""
    return F.md5(F.coalesce("text", F.lit("")).cast("binary"))


def shard_of_groups(rows: DataFrame, n_shards: int, units_per_shard: int = UNITS_PER_SHARD) -> DataFrame:
    """Add ``shard`` to ``rows`` by their ``group`` and ``size``.

    Groups larger than a shard's share divided by ``units_per_shard`` are packed
    one by one; the others go by hash into as many bundles, packed like groups.
    So the driver packs at most twice ``n_shards * units_per_shard`` sizes,
    however many groups there are, and both tables sent to the tasks are as small."""
    units = n_shards * units_per_shard
    bundle = lambda group: F.pmod(F.xxhash64(group), F.lit(units)).cast("int")
    groups = stored(rows.groupBy("group").agg(F.sum("size").alias("size")), "groups")
    total = groups.agg(F.sum("size")).first()[0] or 0
    is_large = F.col("size") * units > total
    large = groups.where(is_large).orderBy("group").collect()
    bundles = groups.where(~is_large).groupBy(bundle("group").alias("bundle")).agg(F.sum("size").alias("size")) \
                    .orderBy("bundle").collect()
    shards = pack_evenly([r["size"] for r in large] + [r["size"] for r in bundles], n_shards)
    spark = rows.sparkSession
    alone = spark.createDataFrame([(r["group"], s) for r, s in zip(large, shards)], "group string, own_shard int")
    bundled = spark.createDataFrame([(r["bundle"], s) for r, s in zip(bundles, shards[len(large):])],
                                    "bundle int, bundle_shard int")
    return (rows.withColumn("bundle", bundle("group")).join(F.broadcast(alone), "group", "left")
            .join(F.broadcast(bundled), "bundle", "left")
            .withColumn("shard", F.coalesce("own_shard", "bundle_shard"))
            .drop("bundle", "own_shard", "bundle_shard"))


def shard_documents(docs: DataFrame, n_shards: int, units_per_shard: int = UNITS_PER_SHARD) -> DataFrame:
    """One row for each row of ``docs`` (``doc_id``, ``text``): ``doc_id``,
    ``size``, ``text_crc32``, ``group``, ``shard`` and ``slot``, the row's place
    in its shard, without gaps from 0.

    Sizes are nearly equal unless one group of equal texts is larger than a
    shard's share. A null text is empty; repeated rows take a slot each; other
    columns are ignored. Rows are numbered within the tasks that stored them, and
    the tasks' counts are added up, so no shard is gathered in one task."""
    rows = stored(docs.select("doc_id", text_size().alias("size"), text_group().alias("group"),
                              F.crc32(F.coalesce("text", F.lit("")).cast("binary")).alias("text_crc32"),
                              F.spark_partition_id().alias("part")), "sizes")
    placed = shard_of_groups(rows, n_shards, units_per_shard)
    counts = placed.groupBy("shard", "part").agg(F.count("*").alias("n"))
    before = F.sum("n").over(Window.partitionBy("shard").orderBy("part")) - F.col("n")
    within = F.row_number().over(Window.partitionBy("shard", "part").orderBy("doc_id", "group"))
    return (placed.withColumn("within", within)
            .join(counts.select("shard", "part", before.alias("before")), ["shard", "part"])
            .select("doc_id", "size", "text_crc32", "group", "shard",
                    (F.col("before") + F.col("within") - 1).alias("slot")))


def with_shard(docs: DataFrame, n_shards: int) -> DataFrame:
    """``docs`` with all columns and its rows' ``shard`` (an own column of that
    name is replaced); texts stay where they are."""
    own = docs.drop("shard")
    keyed = own.select(F.struct(*own.columns).alias("doc"), text_size().alias("size"), text_group().alias("group"))
    return shard_of_groups(keyed, n_shards).select("doc.*", "shard")
