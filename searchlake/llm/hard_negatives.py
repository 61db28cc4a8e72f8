"""Hard negatives for contrastive training: rows of another label that score close to,
but below, an anchor's positives.

Every anchor is scored exactly against every row with the method of the Four Russians.
Vectors are integers. For every eight dimensions of an anchor a table holds the sums of
all 256 subsets of its components. A row is kept as bit planes, whose packed bytes are
the places in those tables: their entries, shifted by the plane and added up, give the
inner product without a multiplication.

Anchors and rows meet in blocks of bounded size, each pair of blocks in one task."""

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from searchlake.sources.workspace import stored

SCALE = 256
LARGEST = 1 << 24
ROWS_A_SHARE = 1 << 16
LEAST_SHARES = 16  # so that small tables use several cores, too
ANCHORS_A_BLOCK = 1 << 12
ANCHORS_AT_ONCE = 64
ROWS_AT_ONCE = 1 << 11


def whole_numbers(vector: Column, scale: int = SCALE) -> Column:
    """Each component ``x`` as ``floor(scale * x)``; null if a component is null or not
    finite. Beyond ``LARGEST`` on either side it stays there."""
    ok = F.forall(vector, lambda x: F.coalesce(F.abs(x.cast("double")) < float("inf"), F.lit(False)))
    bounded = lambda x: F.greatest(F.lit(-float(LARGEST)), F.least(F.lit(float(LARGEST)), x.cast("double") * scale))
    return F.when(ok, F.transform(vector, lambda x: F.floor(bounded(x)).cast("int")))


def bit_planes(vectors: np.ndarray) -> np.ndarray:
    """``planes[p, i, g]`` holds bit ``p`` of the components ``8 g`` to ``8 g + 7`` of
    vector ``i``; the last plane holds the signs."""
    n_planes = int(np.max(vectors ^ (vectors >> 63), initial=0)).bit_length() + 1
    return np.stack([np.packbits((vectors >> p & 1).astype(np.uint8), axis=1, bitorder="little") for p in range(n_planes)])


def subset_sums(anchors: np.ndarray, kind=np.int64) -> np.ndarray:
    """``sums[g, s, a]``: the components ``8 g + j`` of anchor ``a``, summed over the bits ``j`` of ``s``."""
    groups = anchors.reshape(len(anchors), -1, 8)
    sums = np.zeros((groups.shape[1], 256, len(anchors)), kind)
    for j in range(8):
        sums[:, 1 << j:2 << j] = sums[:, :1 << j] + groups[:, :, j].T[:, None]
    return sums


def inner_products(planes: np.ndarray, sums: np.ndarray) -> np.ndarray:
    """``scores[a, i]`` of every anchor and vector."""
    out = np.empty((sums.shape[2], planes.shape[1]), sums.dtype)
    for row in range(0, planes.shape[1], ROWS_AT_ONCE):
        some = planes[:, row:row + ROWS_AT_ONCE]
        score = np.zeros((some.shape[1], sums.shape[2]), sums.dtype)
        for p in range(len(planes) - 1, -1, -1):
            score <<= 1
            for g in range(len(sums)):
                score += sums[g][some[p, :, g]]
            if p == len(planes) - 1:
                score *= -1
        out[:, row:row + ROWS_AT_ONCE] = score.T
    return out


def _matrix(vectors: pa.ChunkedArray, width: int) -> np.ndarray:
    """Vectors as rows, filled up with zeros."""
    vectors = vectors.combine_chunks()
    sizes = vectors.value_lengths().to_numpy()
    out = np.zeros((len(sizes), width), np.int64)
    out[np.arange(width) < sizes[:, None]] = vectors.flatten().to_numpy()
    return out


class Meeting:
    """A block of anchors and a share of the rows, both in the order of their ids."""

    def __init__(self, anchors: pa.Table, rows: pa.Table):
        self.anchors, self.rows = anchors.sort_by("vec_id"), rows.sort_by("vec_id")
        labels = pa.chunked_array([*self.anchors["label"].chunks, *self.rows["label"].chunks]).combine_chunks()
        code = labels.dictionary_encode().indices.to_numpy()
        self.anchor_label, self.label = code[:len(anchors)], code[len(anchors):]
        self.ids = self.rows["vec_id"].to_numpy()
        width = max([8, *(int(t["vector"].combine_chunks().value_lengths().to_numpy().max()) for t in (anchors, rows))])
        width += -width % 8
        self._anchors, vectors = _matrix(self.anchors["vector"], width), _matrix(self.rows["vector"], width)
        most = int(np.abs(self._anchors).max()) * max(1, int(np.abs(vectors).max())) * 2 * width
        self._kind, self._planes = np.int32 if most < 1 << 31 else np.int64, bit_planes(vectors)

    def scores(self, anchors: np.ndarray, rows=slice(None)):
        """For each of ``anchors`` its place and its scores with ``rows``."""
        planes = self._planes[:, rows]
        for at in range(0, len(anchors), ANCHORS_AT_ONCE):
            some = anchors[at:at + ANCHORS_AT_ONCE]
            yield from zip(some, inner_products(planes, subset_sums(self._anchors[some], self._kind)).astype(np.int64))


def _best(scores: np.ndarray, n: int) -> np.ndarray:
    """Places of the ``n`` highest scores, ties by place."""
    if len(scores) > n:
        near = np.flatnonzero(scores >= np.partition(scores, -n)[-n])
        return near[np.argsort(-scores[near], kind="stable")][:n]
    return np.argsort(-scores, kind="stable")


def _table(found: list[tuple], names: list[str]) -> pa.Table:
    columns = [np.concatenate(c) for c in zip(*found)] or [np.zeros(0, np.int64)] * len(names)
    return pa.table(dict(zip(names, columns)))


def _positives(n: int):
    names = ["anchor_id", "positive_id", "positive_score"]

    def run(anchors: pa.Table, rows: pa.Table) -> pa.Table:
        found = []
        if len(anchors) and len(rows):
            meeting = Meeting(anchors, rows)
            anchor_ids, order = meeting.anchors["vec_id"].to_numpy(), np.argsort(meeting.label, kind="stable")
            by_label = np.argsort(meeting.anchor_label, kind="stable")
            for some in np.split(by_label, np.flatnonzero(np.diff(meeting.anchor_label[by_label])) + 1):
                first, last = (np.searchsorted(meeting.label[order], meeting.anchor_label[some[0]], s) for s in ("left", "right"))
                alike = order[first:last]
                for a, scores in meeting.scores(some, alike) if len(alike) else ():
                    best = _best(scores, n + 1)
                    best = best[meeting.ids[alike[best]] != anchor_ids[a]][:n]
                    found.append((np.full(len(best), anchor_ids[a]), meeting.ids[alike[best]], scores[best]))
        return _table(found, names)

    return run, ", ".join(f"{c} long" for c in names)


def _negatives(n: int, low: int, high: int):
    names = ["anchor_id", "positive_id", "positive_score", "negative_id", "negative_score"]

    def run(anchors: pa.Table, rows: pa.Table) -> pa.Table:
        found = []
        if len(anchors) and len(rows):
            meeting = Meeting(anchors, rows)
            anchor_ids, positives = meeting.anchors["vec_id"].to_numpy(), meeting.anchors["positives"].to_pylist()
            for a, scores in meeting.scores(np.arange(len(anchors))):
                least, most = (f(p["positive_score"] for p in positives[a]) for f in (min, max))
                inside = (100 * scores >= min(low * least, low * most)) & (100 * scores <= high * most)
                near = np.flatnonzero(inside & (meeting.label != meeting.anchor_label[a]))
                near = near[np.argsort(-scores[near], kind="stable")]
                falling = -100 * scores[near]
                for p in positives[a]:
                    first = np.searchsorted(falling, -high * p["positive_score"])
                    best = near[first:min(first + n, np.searchsorted(falling, -low * p["positive_score"], "right"))]
                    found.append((np.full(len(best), anchor_ids[a]), np.full(len(best), p["positive_id"]),
                                  np.full(len(best), p["positive_score"]), meeting.ids[best], scores[best]))
        return _table(found, names)

    return run, ", ".join(f"{c} long" for c in names)


def _meet(anchors: DataFrame, rows: DataFrame, n_anchors: int, n_rows: int, task) -> DataFrame:
    """Apply ``task`` to every block of anchors with every share of the rows."""
    shares = max(LEAST_SHARES, -(-n_rows // ROWS_A_SHARE))
    blocks = max(1, -(-n_anchors // ANCHORS_A_BLOCK))
    number = lambda n: F.pmod(F.xxhash64("vec_id"), F.lit(n)).cast("int")
    each = lambda n: F.explode(F.sequence(F.lit(0), F.lit(n - 1)))
    named = [F.col(c).alias(c) for c in anchors.columns]  # columns of their own, as both sides come from one table
    anchors = anchors.select(*named, number(blocks).alias("block")).withColumn("share", each(shares))
    rows = rows.withColumn("share", number(shares)).withColumn("block", each(blocks))
    return anchors.groupBy("share", "block").cogroup(rows.groupBy("share", "block")).applyInArrow(*task)


def mine_hard_negatives(vectors: DataFrame, is_anchor: Column, positives: int = 5, negatives: int = 10,
                        low: int = 30, high: int = 90) -> DataFrame:
    """For every anchor and each of its positives the best-scoring negatives: rows of
    another label with ``low`` to ``high`` percent of the positive's score.

    ``vectors`` has ``vec_id`` (integer), ``label`` and ``embedding`` (numbers); an
    anchor's positives are the best-scoring other rows of its label. Ties go to the
    smaller ``vec_id``. Returns ``anchor_id``, ``positive_id``, ``rank`` from 1,
    ``negative_id``, ``positive_score`` and ``negative_score``.

    Rows with a null id, label, vector or component, or one that isn't finite, take no
    part. Of rows with one ``vec_id`` the one with the least label and vector counts.
    Shorter vectors are filled up with zeros. Other columns are ignored. An empty table,
    or one without anchors, gives an empty result."""
    rows = vectors.select("vec_id", "label", whole_numbers(F.col("embedding")).alias("vector")).dropna()
    rows = stored(rows.groupBy(F.col("vec_id").cast("long").alias("vec_id")).agg(F.min(F.struct("label", "vector")).alias("row"))
                  .select("vec_id", "row.*"), "whole-vectors")
    anchors = rows.where(is_anchor)
    sizes = anchors.count(), rows.count()

    place = lambda keys, by: F.row_number().over(Window.partitionBy(*keys).orderBy(F.desc(f"{by}_score"), f"{by}_id"))
    best = _meet(anchors, rows, *sizes, _positives(positives))
    best = best.withColumn("rank", place(["anchor_id"], "positive")).where(F.col("rank") <= positives)
    best = best.groupBy(F.col("anchor_id").alias("vec_id")).agg(F.collect_list(F.struct("positive_id", "positive_score")).alias("positives"))
    found = _meet(anchors.join(best, "vec_id"), rows, *sizes, _negatives(negatives, low, high))
    return (found.withColumn("rank", place(["anchor_id", "positive_id"], "negative")).where(F.col("rank") <= negatives)
            .select("anchor_id", "positive_id", "rank", "negative_id", "positive_score", "negative_score"))
