"""Sharding by multi-way Karmarkar-Karp differencing, with near-equal bytes in every shard."""

from __future__ import annotations

import heapq

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from squadflow.llm.numbering import number_rows
from squadflow.session import stored

FAN_IN = 20_000  # partial partitions that one task differences


def difference(sums: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Merge partial partitions into one, the two of largest spread first.

    ``sums`` has a row for each partial partition and a column for each bin.
    Two partitions merge in opposite order: the fullest bin of one joins the
    emptiest of the other.  Returns the merged sums, ascending, and for each
    row and bin the merged bin that it went to.
    """
    count, bins = sums.shape
    order = np.argsort(sums, axis=1, kind="stable")
    totals: list[np.ndarray | None] = list(np.take_along_axis(sums, order, axis=1))
    heap = [(int(t[0] - t[-1]), i) for i, t in enumerate(totals)]
    heapq.heapify(heap)
    merges = []
    while len(heap) > 1:
        _, a = heapq.heappop(heap)
        _, b = heapq.heappop(heap)
        both = totals[a] + totals[b][::-1]
        totals[a] = totals[b] = None
        rank = np.empty(bins, dtype=np.int16)
        by_sum = np.argsort(both, kind="stable")
        rank[by_sum] = np.arange(bins, dtype=np.int16)
        merges.append((a, b, rank))
        totals.append(both[by_sum])
        heapq.heappush(heap, (int(totals[-1][0] - totals[-1][-1]), len(totals) - 1))
    # From the last merge back to the rows: where each node's bins end.
    ends = np.empty((count + len(merges), bins), dtype=np.int16)
    ends[-1] = np.arange(bins)
    for node in range(count + len(merges) - 1, count - 1, -1):
        a, b, rank = merges[node - count]
        ends[a] = ends[node][rank]
        ends[b] = ends[node][rank[::-1]]
    went = np.empty((count, bins), dtype=np.int16)
    np.put_along_axis(went, order, ends[:count], axis=1)
    return totals[-1], went


def balance(groups: DataFrame, shards: int) -> DataFrame:
    """Give each row (node, bytes) of ``groups`` a ``shard`` so that the shards' bytes are near equal.

    ``node`` numbers the rows from 0 without gaps.  Tasks difference blocks of
    rows; the blocks' partial partitions are differenced in turn, until one is left.
    """

    def merge(key: tuple, rows: pd.DataFrame) -> pd.DataFrame:
        rows = rows.sort_values("node")
        sums = np.zeros((len(rows), shards), dtype=np.int64)
        given = np.array(rows["sums"].tolist(), dtype=np.int64)
        sums[:, : given.shape[1]] = given
        merged, went = difference(sums)
        bins = given.shape[1]
        out = pd.DataFrame({"node": rows["node"], "parent": key[0], "went": list(went[:, :bins]), "sums": None})
        out.loc[len(out)] = [None, key[0], None, merged]
        return out

    schema = "node long, parent long, went array<short>, sums array<long>"
    level = groups.select("node", F.array("bytes").alias("sums"))
    left, levels = groups.count(), []
    while left:
        blocks = -(-left // FAN_IN)
        done = stored(
            level.groupBy(F.pmod("node", F.lit(blocks)).alias("block")).applyInPandas(merge, schema), "differencing"
        )
        levels.append(done.where("node IS NOT NULL").select("node", "parent", "went"))
        if blocks == 1:
            break
        level, left = done.where("node IS NULL").select(F.col("parent").alias("node"), "sums"), blocks
    else:
        return groups.select("node", "bytes", F.lit(0).alias("shard"))
    placed = levels.pop()
    while levels:
        above = placed.select(F.col("node").alias("parent"), F.col("went").alias("then"))
        placed = levels.pop().join(above, "parent").select(
            "node", F.transform("went", lambda b: F.get("then", b.cast("int"))).alias("went")
        )
    return groups.join(placed, "node").select("node", "bytes", F.get("went", F.lit(0)).cast("int").alias("shard"))


def shard_documents(docs: DataFrame, shards: int, text: str = "text", overhead: int = 8) -> DataFrame:
    """Deal documents to ``shards`` shards of near-equal bytes, equal texts together.

    Adds ``size`` (UTF-8 bytes of the text plus ``overhead``; a null text has
    none), ``text_crc32`` (null for a null text), ``shard`` (from 0) and
    ``slot``, the document's position from 0 in its shard.  Equal texts form
    one group that is never split, nulls too, so a group above a shard's fair share
    sets that shard's size.  Columns of ``docs`` with these names are replaced.
    An empty table gives no rows.
    """
    added = ("size", "text_crc32", "shard", "slot")
    same = ["_text_hash", "_crc", "size"]
    body = F.col(text)
    crc = F.crc32(body)
    kept = [c for c in docs.columns if c not in added]
    rows = docs.select(
        *kept,
        (F.coalesce(F.octet_length(body), F.lit(0)) + overhead).cast("long").alias("size"),
        crc.alias("text_crc32"),
        F.coalesce(crc, F.lit(-1)).alias("_crc"),
        F.xxhash64(body).alias("_text_hash"),
    )
    groups = rows.groupBy(*same).agg(F.sum("size").alias("bytes")).withColumn("_all", F.lit(0))
    groups = stored(number_rows(stored(groups, "sharding"), ["_all"], F.xxhash64(*same), "node"), "sharding")
    placed = groups.join(balance(groups.select("node", "bytes"), shards).select("node", "shard"), "node")
    placed = stored(placed.select(*same, "shard"), "sharding")
    spread = F.xxhash64(*same, *[c for c, kind in docs.dtypes if c in kept and c != text and "map<" not in kind])
    numbered = number_rows(rows.join(placed, same), ["shard"], spread, "slot", total=docs.count())
    return numbered.select(*kept, "size", "text_crc32", "shard", "slot")
