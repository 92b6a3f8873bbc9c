"""Fuzzy line deduplication: one occurrence stays of each group of near-equal lines."""

from __future__ import annotations

import string
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from squadflow.llm.decontamination import GAPS, text_key
from squadflow.operators.graph import connected_components
from squadflow.session import discard, setting, stored, stored_at

EDITS = 0.1  # characters to edit, as a share of the longer line's
GRAMS = ((9, 5), (16, 6), (32, 8), (64, 10), (128, 12), (256, 14))  # from this length on, n-grams of so many characters
PICKS = 24  # n-grams picked from each line, about
PLACE_BITS = 16
AGREE = 2  # picks that two lines must share if neither is the first with one of them
PARTS = 4  # of the picks, shuffled one after another
CHUNK = 6  # characters; unrelated lines share few such chunks
PIECE, ANCHOR = 32, 12  # characters between two cuts of a line, and those that must be equal at a cut

_BREAKS = GAPS.replace("\n", "")
_FOLDED = string.ascii_uppercase + string.digits + _BREAKS
_INTO = string.ascii_lowercase + "0" * 10 + " " * len(_BREAKS)


def _lines(text: Column) -> Column:
    """Each line's words, joined by spaces, A-Z lower-cased and every digit a 0."""
    spaced = F.regexp_replace(F.translate(text, _FOLDED, _INTO), "  +", " ")
    trimmed = F.replace(F.replace(F.trim(spaced), F.lit(" \n"), F.lit("\n")), F.lit("\n "), F.lit("\n"))
    return F.split(trimmed, "\n")


def _picks(lines: DataFrame) -> DataFrame:
    """A min-hash of each line: its n-grams with the smallest hashes, as rows (block, key, place).

    ``block`` is the n-gram's hash, and ``place`` holds the line's length and where the n-gram starts.  All n-grams of a
    line are picked if it has few, else those with hashes below a limit that leaves about ``PICKS``.
    Longer lines have longer n-grams, so that unrelated lines seldom share one.  Lines that may be near-equal to
    lines beyond the next limit of length get those n-grams too.
    """
    band = lambda length: reduce(lambda found, at: F.when(length >= at[0], at[1]).otherwise(found), GRAMS, F.lit(0))
    sizes = F.array_distinct(F.array(band(F.col("length")), band(F.floor(F.col("length") / (1 - EDITS)))))
    # Two bytes for each character, so that n-grams are cut without a search for their start.
    lines = lines.select("key", "length", F.encode("line", "UTF-16BE").alias("units"), F.explode(F.array_remove(sizes, 0)).alias("size"))
    count = F.greatest(F.shiftright(F.octet_length("units"), 1) - F.col("size") + 1, F.lit(1))
    grams = lines.select("*", count.alias("count"), F.explode(F.sequence(F.lit(0), count - 1)).alias("at"))
    grams = grams.withColumn("hash", F.xxhash64(F.substring("units", 2 * F.col("at") + 1, 2 * F.col("size"))))
    picked = grams.where(F.shiftrightunsigned("hash", 33) * F.col("count") < PICKS << 31)
    at = F.least("at", F.lit((1 << PLACE_BITS) - 1))
    return picked.select(
        F.shiftright("hash", PLACE_BITS).alias("block"), "key",
        # Length and place share a column, which makes the rows to sort smaller.
        F.shiftleft(F.col("length").cast("long"), PLACE_BITS).bitwiseOR(at.cast("long")).alias("place"),
    )


def _blocks(distinct: DataFrame) -> tuple[DataFrame, list[str]]:
    """Lines that share a pick with other lines, and the paths of their tables.

    Columns are those of ``_picks``, and the key and place of the block's first line.  All lines of a block are in one table.
    """
    picks, path = stored_at(_picks(distinct), "line-picks")
    found, paths, block = [], [], Window.partitionBy("block").orderBy("key", "place")
    whole = block.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    for part in range(PARTS):
        rows = picks.where(F.pmod("block", F.lit(PARTS)) == part).select(
            "*", F.first("key").over(whole).alias("first"), F.first("place").over(whole).alias("first_place"), F.last("key").over(whole).alias("last")
        )
        rows, at = stored_at(rows.where("first < last").drop("last"), "line-blocks")
        found.append(rows)
        paths.append(at)
    discard(distinct.sparkSession, path)
    return reduce(DataFrame.unionByName, found), paths


def _pairs_with_first(blocks: DataFrame) -> DataFrame:
    """Pairs (a, b) of line keys that may be near-equal: each line with the first of its block."""
    pairs = blocks.where((F.col("first") < F.col("key")) & _may_be_near(F.col("place"), F.col("first_place")))
    return stored(pairs.select(F.col("first").alias("a"), F.col("key").alias("b")).distinct(), "line-pairs")


def _pairs_between_groups(blocks: DataFrame, paths: list[str], groups: DataFrame) -> DataFrame:
    """Pairs (a, b) of line keys of different groups that share ``AGREE`` picks or more and may be near-equal.

    Deletes the tables of ``blocks``, each once it is read, so that few of their rows are on disk twice.
    """
    spark, block, apart = blocks.sparkSession, Window.partitionBy("block"), []
    for path in paths:
        rows = spark.read.schema(blocks.schema).parquet(path).select("block", "key", "place").join(groups, "key", "left")
        rows = rows.withColumn("group", F.coalesce("group", "key"))
        rows = rows.withColumn("low", F.min("group").over(block)).withColumn("high", F.max("group").over(block)).where("low < high")
        apart.append(stored_at(rows.drop("low", "high"), "line-blocks"))
        discard(spark, path)
    rows = reduce(DataFrame.unionByName, [rows for rows, _ in apart])
    # Both sides have the same columns, so they are shuffled only once.
    pairs = rows.alias("one").join(rows.alias("other"), F.col("one.block") == F.col("other.block")).where(
        (F.col("one.group") < F.col("other.group")) & _may_be_near(F.col("one.place"), F.col("other.place"))
    )
    pairs = pairs.groupBy(F.col("one.key").alias("a"), F.col("other.key").alias("b")).agg(F.count("*").alias("picks"))
    pairs = stored(pairs.where(F.col("picks") >= AGREE).select("a", "b"), "line-pairs")
    for _, path in apart:
        discard(spark, path)
    return pairs


def _may_be_near(place: Column, other_place: Column) -> Column:
    """Can few edits lie before the shared pick, and few in all?  Each edit moves what follows by one character."""
    length, other_length = F.shiftright(place, PLACE_BITS), F.shiftright(other_place, PLACE_BITS)
    before = place.bitwiseAND((1 << PLACE_BITS) - 1) - other_place.bitwiseAND((1 << PLACE_BITS) - 1)
    return F.abs(before) + F.abs(length - other_length - before) <= F.greatest(length, other_length) * EDITS


def _chunks_lost() -> Column:
    """How many chunks of ``one`` are not in ``other``: at most one for each edit."""
    starts = F.sequence(F.lit(1), F.greatest(F.length("one") - CHUNK + 1, F.lit(1)), F.lit(CHUNK))
    return F.size(F.filter(starts, lambda at: ~F.contains("other", F.substring("one", at, F.lit(CHUNK)))))


def _edits_by_pieces() -> Column:
    """Edits that turn ``one`` into ``other`` piece by piece: never fewer than needed, and much faster to count.

    Counting ends soon after ``most``.
    """

    def cut(done: Column, at: Column) -> Column:
        # Where the piece would end without edits, or else the next place with the same characters.
        anchor, straight = F.substring("one", at, F.lit(ANCHOR)), done["other"] + at - done["one"]
        same = F.substring("other", straight, F.lit(ANCHOR)) == anchor
        return F.when(same, straight).otherwise(F.position(anchor, F.col("other"), done["other"]))

    def upto(done: Column, one: Column, other: Column) -> Column:
        edits = F.levenshtein(F.substring("one", done["one"], one - done["one"]), F.substring("other", done["other"], other - done["other"]))
        return F.struct(one.alias("one"), other.alias("other"), (done["edits"] + edits).alias("edits"))

    def add(done: Column, at: Column) -> Column:
        # A one-element array binds what is used more than once.
        near = lambda other: (other > 0) & (F.abs(other - done["other"] - at + done["one"]) <= F.col("most"))
        found = F.transform(F.array(cut(done, at)), lambda other: F.when(near(other), upto(done, at, other)).otherwise(done))[0]
        return F.when(done["edits"] > F.col("most"), done).otherwise(found)

    begin = F.struct(F.lit(1).alias("one"), F.lit(1).alias("other"), F.lit(0).alias("edits"))
    starts = F.sequence(F.lit(1), F.length("one"), F.lit(PIECE))
    return F.aggregate(starts, begin, add, lambda done: F.when(done["edits"] > F.col("most"), done["edits"]).otherwise(
        upto(done, F.length("one") + 1, F.length("other") + 1)["edits"]
    ))


def _verified(pairs: DataFrame, distinct: DataFrame) -> DataFrame:
    """The pairs (a, b) of line keys whose lines need few edits to become equal."""
    left, right = (distinct.select(F.col("key").alias(k), F.col("line").alias(name)) for k, name in (("a", "one"), ("b", "other")))
    most = F.floor(F.greatest(F.length("one"), F.length("other")) * EDITS).cast("int")
    both = pairs.join(left, "a").join(right, "b").withColumn("most", most)
    near = (_edits_by_pieces() <= F.col("most")) | F.expr("levenshtein(one, other, most) >= 0")
    return stored(both.where((_chunks_lost() <= F.col("most")) & near).select("a", "b"), "line-links")


def deduplicate_lines(docs: DataFrame, text: str = "text", id_column: str = "doc_id") -> DataFrame:
    """Remove every line that is near-equal to an earlier one, of the same or another document.

    Lines are compared as their words, without case, punctuation and the values of digits.
    Two lines are linked when at most a tenth of their characters must be edited.  Such lines are found
    by the n-grams that they share (see ``_picks``), which find nearly all lines with up to a twentieth of their
    characters edited, and over nine tenths of those with a full tenth.  Of all lines that links connect, the first by document id and position stays.  Adds ``n_lines`` and ``n_removed``; the lines left keep their form and order.

    Lines without words always stay.  Null texts stay null, with no lines.  Null ids come last.
    Rows that repeat a document, id and all, are treated alike.  Columns of ``docs`` that have the names of
    the added ones are replaced.  Distinct lines are told apart by 64-bit hashes.
    """
    # The tables stored on the way are as large as the texts, so they are compressed well.
    with setting(docs.sparkSession, "spark.sql.parquet.compression.codec", "zstd"):
        return _deduplicated(docs, text, id_column)


def _deduplicated(docs: DataFrame, text: str, id_column: str) -> DataFrame:
    kept = [c for c in docs.columns if c not in ("n_lines", "n_removed")]
    here = F.struct(F.col(id_column).isNull().alias("last"), F.col(id_column).alias("id"), text_key(F.col(text)).alias("text"))
    split_lines = lambda *columns: docs.select(*columns, F.posexplode(_lines(F.col(text))).alias("at", "line")).where("line != ''")
    lines = stored(split_lines(here.alias("document")).select("document", "at", F.xxhash64("line").alias("key")), "lines")
    worded = split_lines().select(F.xxhash64("line").alias("key"), "line")
    distinct = worded.groupBy("key").agg(F.first("line").alias("line")).withColumn("length", F.length("line"))
    distinct = stored(distinct, "distinct-lines")
    blocks, paths = _blocks(distinct)

    # Lines that share a pick meet the first of them, which links large groups through one line.
    links = _verified(_pairs_with_first(blocks), distinct)

    # What is still apart meets in full, group against group.
    groups = connected_components(links, "a", "b").select(F.col("node").alias("key"), F.col("component").alias("group"))
    pairs = _pairs_between_groups(blocks, paths, stored(groups, "line-groups"))
    links = links.unionByName(_verified(pairs, distinct))

    groups = connected_components(links, "a", "b").select(F.col("node").alias("key"), F.col("component").alias("group"))
    grouped = lines.join(groups, "key", "left").select("document", "at", F.coalesce("group", "key").alias("group"))
    grouped = stored(grouped, "line-groups")
    place = F.struct("document", "at")
    first = grouped.groupBy("group").agg(F.min(place).alias("first"), F.count("*").alias("lines")).where("lines > 1")
    later = grouped.join(first, "group").where(place != F.col("first"))
    removed = later.groupBy("document").agg(F.collect_set("at").alias("removed"))
    before = F.col("row")[text]
    split = F.split(before, "\n")
    left = F.array_join(F.filter(split, lambda _, i: ~F.array_contains("removed", i)), "\n")
    rows = docs.select(F.struct(*kept).alias("row"), here.alias("document")).join(removed, "document", "left")
    return rows.select(
        *[(F.when(F.col("removed").isNull(), before).otherwise(left) if c == text else F.col("row")[c]).alias(c) for c in kept],
        F.coalesce(F.size(split), F.lit(0)).cast("long").alias("n_lines"),
        F.coalesce(F.size("removed"), F.lit(0)).cast("long").alias("n_removed"),
    )
