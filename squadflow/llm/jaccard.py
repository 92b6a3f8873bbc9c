"""Exact near-duplicate groups: documents whose word shingles have a Jaccard similarity of 0.8 or more.

1. A set that is similar to another shares at least 80% of its shingles with it.  Most
   documents don't have as many that any other document holds, and are done.
2. The sets that are left are grouped: each is compared with the most typical set
   among those that have a smallest shingle in common with it.
3. The groups stand in a token-group matrix, each under the union of its sets' shingles.  A set
   opens a group only if it shares enough of that union; only then is it compared with the group's sets.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, LongType, StructType

from squadflow.llm.decontamination import text_key
from squadflow.llm.shingles import mix, shingle_set
from squadflow.operators.graph import connected_components
from squadflow.session import discard, stored, stored_at

THRESHOLD = 80  # percent
PROBE = 10  # percent of a set's shingles; so many of those shared with a similar set are looked at first
ORDERS = 4  # orders of the shingles in which sets meet under their smallest one
UNION_SHINGLES = 1 << 17  # larger groups stand in the matrix in several parts
PASSES = 3
SIGNATURE = StructType().add("n", LongType()).add("a", LongType()).add("b", LongType()).add("tokens", ArrayType(LongType()))


def _least_shared(n: Column | int) -> Column | int:
    """How many shingles a set of ``n`` shares at least with a similar one."""
    return -(-THRESHOLD * n // 100) if isinstance(n, int) else F.ceil(F.lit(THRESHOLD) * n / 100)


def _enough(shared: Column, n: Column, m: Column) -> Column:
    """Do sets of ``n`` and ``m`` shingles that share so many reach the threshold?"""
    return (100 + THRESHOLD) * shared.cast("long") >= THRESHOLD * (n + m)


@F.arrow_udf(SIGNATURE)
def _signature(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
    """(n, a, b, tokens) of a text: its number of shingles, two hashes of their set, and the smallest shingles.

    Of the shingles that two similar sets share, both have the first ``PROBE`` percent among their tokens.
    """
    for texts in batches:
        facts, tokens, ends = np.zeros((3, len(texts)), dtype=np.uint64), [np.zeros(0, dtype=np.uint64)], [0]
        for i, text in enumerate(texts):
            found = shingle_set(text.as_buffer()) if text.is_valid else tokens[0]
            n = len(found)
            first = found[: n - _least_shared(n) - (-PROBE * n // 100)]
            if n:
                tokens.append(first)
                facts[:, i] = n, found.sum(dtype=np.uint64), np.bitwise_xor.reduce(mix(found + np.uint64(1)))
            ends.append(ends[-1] + len(first))
        lists = pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(np.concatenate(tokens).view(np.int64)))
        columns = [pa.array(row.view(np.int64)) for row in facts]
        yield pa.StructArray.from_arrays([*columns, lists], ["n", "a", "b", "tokens"])


@F.arrow_udf(ArrayType(LongType()))
def _shingles(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
    for texts in batches:
        yield pa.array([shingle_set(text.as_buffer()).view(np.int64) for text in texts], pa.list_(pa.int64()))


def _held_twice(sets: DataFrame) -> DataFrame:
    """(token, node, holders) of the tokens that several of the sets hold.

    Each pass counts its share of all tokens, so that only that share is shuffled at a time.
    """
    found = None
    for turn in range(PASSES):
        tokens = F.filter("tokens", lambda token: F.pmod(token, F.lit(PASSES)) == turn)
        rows = sets.select("node", F.explode(tokens).alias("token"))
        holders = rows.groupBy("token").agg(F.count("*").alias("holders")).where("holders > 1")
        part = stored(rows.join(holders, "token"), "shared-shingles")
        found = part if found is None else found.unionByName(part)
    return found


def _similar(pairs: DataFrame, sets: DataFrame) -> DataFrame:
    """The pairs (a, b) of nodes whose sets reach the threshold."""
    side = lambda node: sets.select(*[F.col(c).alias(f"{c}_{node}") for c in ("node", "n", "tokens")]).withColumnRenamed(f"node_{node}", node)
    both = pairs.join(side("a"), "a").join(side("b"), "b")
    reached = _enough(F.size(F.array_intersect("tokens_a", "tokens_b")), F.col("n_a"), F.col("n_b"))
    return stored(both.where(reached).select("a", "b"), "links")


def _to_typical(sets: DataFrame) -> DataFrame:
    """Pairs (a, b): each set with the most typical of those that share its smallest token, in several orders.

    The tokens of a typical set are held by most others, as an original's are by its altered copies.
    """
    smallest = [F.array_min(F.transform("tokens", lambda token: F.xxhash64(token, F.lit(i)))) for i in range(ORDERS)]
    picked = sets.select("node", "n", "shared", "typical", F.explode(F.array(*smallest)).alias("pick"))
    best = picked.groupBy("pick").agg(F.max(F.struct("typical", "node", "n", "shared")).alias("best"))
    met = picked.join(best, "pick").where(F.col("node") != F.col("best.node"))
    able = _enough(F.least("shared", "best.shared"), F.col("n"), F.col("best.n"))
    return met.where(able).select(F.least("node", "best.node").alias("a"), F.greatest("node", "best.node").alias("b")).distinct()


def _across_groups(sets: DataFrame, groups: DataFrame) -> DataFrame:
    """Pairs (a, b) of sets in different groups that can still be similar, by the token-group matrix."""
    grouped = sets.join(groups, "node", "left").withColumn("group", F.coalesce("group", "node"))
    sizes = grouped.groupBy("group").agg(F.count("*").alias("members"), F.sum("shared").alias("total"))
    part = F.pmod(F.xxhash64("node"), F.floor(F.col("total") / UNION_SHINGLES) + 1)
    grouped = stored(grouped.join(sizes, "group").withColumn("part", part), "grouped-sets")

    # Rare tokens come first, so a similar set holds one of these.  Sets of smaller groups ask for larger ones.
    # Where two sets first meet, they share no more than what each still has from there on.
    first = F.slice("tokens", 1, (F.col("shared") - _least_shared(F.col("n")) + 1).cast("int"))
    rank = F.struct("members", "group").alias("rank")
    tokens = grouped.select("node", "n", "shared", rank, "group", "part", F.posexplode(first).alias("at", "token"))
    tokens = tokens.withColumn("left", F.col("shared") - F.col("at")).drop("shared", "at")
    several = tokens.groupBy("token").agg(F.min("group").alias("low"), F.max("group").alias("high")).where("low < high")
    tokens = stored(tokens.join(several.select("token"), "token"), "group-tokens")
    matrix = tokens.groupBy("token", F.col("rank").alias("other"), F.col("part").alias("other_part")).agg(
        F.min("n").alias("least"), F.max("left").alias("other_left")
    )
    able = _enough(F.least("left", "other_left"), F.col("n"), F.greatest("least", _least_shared(F.col("n"))))
    asked = tokens.join(matrix, "token").where((F.col("rank") < F.col("other")) & able).select(
        "node", F.col("other.group").alias("group"), F.col("other_part").alias("part")
    ).distinct()

    unions = grouped.groupBy("group", "part").agg(
        F.array_distinct(F.flatten(F.collect_list("tokens"))).alias("union"), F.min("n").alias("least"), F.max("n").alias("most")
    )
    asking = asked.join(sets.select("node", "n", "shared", "tokens"), "node").join(unions, ["group", "part"])
    smallest = F.greatest("least", _least_shared(F.col("n")))
    opened = asking.where(
        (smallest <= F.col("most")) & _enough(F.size(F.array_intersect("tokens", "union")), F.col("n"), smallest)
    )
    opened = stored(opened.select("node", "n", "shared", "group", "part"), "opened-groups")
    members = grouped.select("group", "part", *[F.col(c).alias(f"other_{c}") for c in ("node", "n", "shared")])
    able = _enough(F.least("shared", "other_shared"), F.col("n"), F.col("other_n"))
    return opened.join(members, ["group", "part"]).where(able).select(F.col("node").alias("a"), F.col("other_node").alias("b"))


def near_duplicates(docs: DataFrame, text: str = "text", id_column: str = "doc_id") -> DataFrame:
    """Each document with ``n_shingles`` and ``component_id``, the smallest id among its near duplicates.

    Two documents are linked when 100 * intersection >= 80 * union of their sets of
    five-word shingles; a component holds all that links reach.  No link
    between components is missed.  Texts without words, null ones too, have no
    shingles and are linked with nothing.  Repeated rows share a component.  A null id never
    names a component, unless all its ids are null.  ``text_key`` tells texts
    apart and ``component`` numbers the components, null without shingles; the other
    columns of ``docs`` are not returned.
    """
    spark, body = docs.sparkSession, F.col(text).cast("binary")
    signed = docs.select(F.col(id_column).alias("id"), text_key(F.col(text)).alias("text_key"), _signature(body).alias("s"))
    signed, signed_at = stored_at(signed.select("id", "text_key", "s.*"), "signatures")

    # Equal sets are one node from here on.
    facts = stored(signed.drop("tokens"), "shingle-counts")
    nodes = signed.where("n > 0").groupBy("n", "a", "b").agg(
        F.min("id").alias("id"), F.min("text_key").alias("text_key"), F.first("tokens").alias("tokens")
    )
    first, first_at = stored_at(nodes.withColumn("node", F.monotonically_increasing_id()), "first-shingles")
    discard(spark, signed_at)
    nodes = stored(first.drop("tokens"), "shingle-sets")

    # Sets with enough shingles that others hold too: first by some of their shingles, then by all.
    seen = _held_twice(first).groupBy("node").agg(F.count("*").alias("seen"))
    discard(spark, first_at)
    enough = F.col("seen") >= F.ceil(PROBE * _least_shared(F.col("n")) / 100)
    probed = stored(nodes.join(seen, "node").where(enough).select("node", "n", "text_key"), "probed-sets")
    texts = docs.select(text_key(F.col(text)).alias("text_key"), body.alias("body")).join(probed, "text_key").dropDuplicates(["node"])
    whole = stored(texts.select("node", _shingles("body").alias("tokens")), "whole-sets")
    rows = _held_twice(whole)
    shared = rows.groupBy("node").agg(F.count("*").alias("shared"), F.sum("holders").alias("held"))
    shared = shared.join(probed.select("node", "n"), "node").where(F.col("shared") >= _least_shared(F.col("n")))
    tokens = F.sort_array(F.collect_list(F.struct("holders", "token"))).alias("tokens")
    sets = rows.join(shared.select("node"), "node").groupBy("node").agg(tokens).join(shared, "node")
    typical = (F.col("held") / F.col("n")).alias("typical")
    sets = stored(sets.select("node", "n", "shared", typical, F.col("tokens.token").alias("tokens")), "shared-sets")

    links = _similar(_to_typical(sets), sets)
    groups = connected_components(links, "a", "b").withColumnRenamed("component", "group")
    links = links.unionByName(_similar(_across_groups(sets, groups), sets))

    parts = connected_components(links, "a", "b")
    named = nodes.join(parts, "node", "left").withColumn("component", F.coalesce("component", "node"))
    lowest = named.groupBy("component").agg(F.min("id").alias("component_id"))
    named = stored(named.join(lowest, "component").select("n", "a", "b", "component", "component_id"), "components")
    return facts.join(named, ["n", "a", "b"], "left").select(
        F.col("id").alias(id_column), F.col("n").alias("n_shingles"),
        F.when(F.col("n") > 0, F.col("component_id")).otherwise(F.col("id")).alias("component_id"), "component", "text_key",
    )


def one_of_each_group(docs: DataFrame, text: str = "text", id_column: str = "doc_id") -> DataFrame:
    """The documents with one left of each near-duplicate group: that with the smallest id.

    Texts without words all stay.  Null ids come last.
    """
    document = F.struct(F.col(id_column).isNull().alias("last"), F.col(id_column).alias("id"), text_key(F.col(text)).alias("text"))
    groups = near_duplicates(docs, text, id_column).where("n_shingles > 0")
    place = F.struct(F.col(id_column).isNull().alias("last"), F.col(id_column).alias("id"), F.col("text_key").alias("text"))
    first = groups.groupBy("component").agg(F.min(place).alias("_document")).select("_document")
    wordy = F.coalesce(F.rlike(text, F.lit(r"[^\x20\x09-\x0D]")), F.lit(False))
    left = docs.where(wordy).withColumn("_document", document).join(first, "_document").dropDuplicates(["_document"])
    return left.select(docs.columns).unionByName(docs.where(~wordy))
