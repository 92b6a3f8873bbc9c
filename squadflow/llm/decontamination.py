"""Benchmark decontamination: find and remove passages of test items in training text."""

from __future__ import annotations

import string

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

WINDOW = 10
LARGEST_SET = 50_000  # benchmark windows that are sent to every task; more are joined

# Words are runs of ASCII letters and digits and of all characters beyond ASCII.
GAPS = "".join(map(chr, [*range(0x00, 0x30), *range(0x3A, 0x41), *range(0x5B, 0x61), *range(0x7B, 0x80)]))
GAP = r"[\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+"
WORD_AFTER_GAP = r"[\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]*[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+"


def words_of(text: Column) -> Column:
    """The words of a text, A-Z lower-cased; none for null."""
    plain = F.translate(text, string.ascii_uppercase + GAPS, string.ascii_lowercase + " " * len(GAPS))
    return F.coalesce(F.array_remove(F.split(plain, " "), ""), F.array().cast("array<string>"))


def text_key(text: Column) -> Column:
    """A key for equal texts."""
    return F.struct(F.xxhash64(text).alias("hash"), F.coalesce(F.crc32(text), F.lit(-1)).alias("crc"))


def _pair(words: Column, word: Column, i: Column) -> Column:
    """The hash of a word and the next one; of the word alone at the end."""
    return F.xxhash64(word, F.get(words, i + 1))


def benchmark_windows(benchmark: DataFrame, item: str = "item_id", text: str = "text") -> DataFrame:
    """(item, length, hash, anchor, passage) of every window of the items' texts.

    A window is ten consecutive words; an item of fewer words is one window.
    The anchor is the hash of the window's longest pair of neighbouring words
    (of its word, if it has one): random text seldom holds it.
    """
    words = benchmark.select(F.col(item).cast("string").alias("item"), words_of(F.col(text)).alias("words"))
    length = F.least(F.size("words"), F.lit(WINDOW))
    starts = words.where(F.size("words") > 0).select(
        "item", "words", length.alias("length"),
        F.explode(F.sequence(F.lit(1), F.size("words") - length + 1)).alias("at"),
    )
    passage = F.slice("words", F.col("at"), F.col("length"))
    longest = F.array_max(F.filter(
        F.transform(passage, lambda w, i: F.struct(
            F.length(F.concat_ws("", w, F.get(passage, i + 1))).alias("chars"), _pair(passage, w, i).alias("hash"), i.alias("i")
        )),
        lambda pair: (pair["i"] < F.col("length") - 1) | (F.col("length") == 1),
    ))
    return starts.select(
        "item", "length", F.xxhash64(passage).alias("hash"), longest["hash"].alias("anchor"),
        F.array_join(passage, " ").alias("passage"),
    ).distinct()


def _matches(words: Column, known: dict[int, tuple[list[int], list[int]]]) -> Column:
    """(at, length, passage) of the runs of ``words`` whose hash is that of a known window.

    Only runs around an anchor are hashed.
    """

    def of_length(length: int) -> Column:
        anchors, hashes = known[length]
        last = F.size(words) - (length - 1)
        pair = (lambda w, i: _pair(words, w, i)) if length > 1 else (lambda w, i: F.xxhash64(w))
        near = F.array_compact(F.transform(words, lambda w, i: F.when(pair(w, i).isin(anchors), i + 1)))
        starts = F.flatten(F.transform(near, lambda i: F.sequence(F.greatest(i - (length - 1), F.lit(1)), F.least(i, last))))
        hits = F.filter(F.array_distinct(starts), lambda at: F.xxhash64(F.slice(words, at, length)).isin(hashes))
        spans = F.transform(hits, lambda at: F.struct(
            at.alias("at"), F.lit(length).alias("length"), F.array_join(F.slice(words, at, length), " ").alias("passage")
        ))
        return F.when(last > 0, spans).otherwise(F.array().cast("array<struct<at:int,length:int,passage:string>>"))

    return F.concat(*map(of_length, known))


def find_passages(docs: DataFrame, benchmark: DataFrame, text: str = "text") -> DataFrame:
    """The benchmark passages in each text: (text_key, items, spans), a row for each text that has any.

    ``spans`` holds (at, length) in words, from 1.  The hashes of all benchmark
    windows go to every task as one set, in which the texts' windows are looked
    up; what is found is confirmed word by word.  A benchmark of more than
    ``LARGEST_SET`` windows is joined instead.
    """
    passages = benchmark_windows(benchmark)
    sample = passages.select("length", "anchor", "hash").limit(LARGEST_SET + 1).collect()
    key = text_key(F.col(text)).alias("text_key")
    if len(sample) <= LARGEST_SET:
        known = {
            n: (sorted({r["anchor"] for r in sample if r["length"] == n}), sorted({r["hash"] for r in sample if r["length"] == n}))
            for n in sorted({r["length"] for r in sample})
        } or {WINDOW: ([], [])}
        # The one-element array binds the words, so that they are split once for all lambdas;
        # the outer form keeps Spark from computing the matches in a filter of its own first.
        hits = docs.select(key, F.inline_outer(F.transform(F.array(words_of(F.col(text))), lambda w: _matches(w, known))[0]))
        passages = F.broadcast(passages)
    else:
        runs = F.flatten(F.transform(F.array(*map(F.lit, range(1, WINDOW + 1))), lambda n: F.transform(
            F.filter(F.sequence(F.lit(1), F.size("words")), lambda at: at + n - 1 <= F.size("words")),
            lambda at: F.struct(at.alias("at"), n.alias("length"), F.array_join(F.slice("words", at, n), " ").alias("passage")),
        )))
        hits = docs.select(key, words_of(F.col(text)).alias("words")).where(F.size("words") > 0).select("text_key", F.inline(runs))
    return hits.join(passages.select("item", "length", "passage"), ["length", "passage"]).groupBy("text_key").agg(
        F.array_sort(F.collect_set("item")).alias("items"),
        F.array_sort(F.collect_set(F.struct("at", "length"))).alias("spans"),
    )


def decontaminate(docs: DataFrame, benchmark: DataFrame, text: str = "text", remove: str = "nothing") -> DataFrame:
    """Find benchmark passages in documents, and remove them or the documents that have them.

    Adds ``n_words``, ``n_hit`` (words inside any occurrence of a benchmark window, see
    ``benchmark_windows``) and ``items`` (the matched items' ids as texts, sorted).
    ``remove`` is ``nothing``, ``documents`` (only documents without a hit
    stay) or ``spans`` (the hit words go, with the gaps before them; the rest keeps its form).

    Null and wordless texts have no hits.  Repeated rows are judged alike, an empty
    benchmark hits nothing, and an item without an id hits words but is not listed.
    Columns of ``docs`` that have the names of the added ones are replaced.
    """
    added = ("n_words", "n_hit", "items")
    kept = [c for c in docs.columns if c not in added]
    covered = F.array_distinct(F.flatten(F.transform(
        "spans", lambda s: F.sequence(s["at"], s["at"] + s["length"] - 1)
    )))
    found = find_passages(docs, benchmark, text).select("text_key", "items", covered.alias("_hit"))
    # Between a gap put before the text and one put after it, gaps outnumber words by one.
    gaps = F.regexp_count(F.concat(F.lit(" "), text, F.lit(" ")), F.lit(GAP))
    judged = (
        docs.select(F.struct(*kept).alias("row"), F.coalesce(gaps - 1, F.lit(0)).cast("long").alias("n_words"), text_key(F.col(text)).alias("text_key"))
        .join(found, "text_key", "left")
        .withColumn("n_hit", F.coalesce(F.size("_hit"), F.lit(0)).cast("long"))
        .withColumn("items", F.coalesce("items", F.array().cast("array<string>")))
    )
    if remove == "documents":
        judged = judged.where("n_hit = 0")
    elif remove == "spans":
        before = F.col("row")[text]
        pieces = F.split(F.regexp_replace(before, f"({WORD_AFTER_GAP})", "$1\u0000"), "\u0000")
        clean = F.array_join(F.filter(pieces, lambda p, i: ~F.array_contains("_hit", i + 1)), "")
        cut = F.when(F.col("n_hit") > 0, clean).otherwise(before).alias(text)
        judged = judged.withColumn("row", F.struct(*[cut if c == text else F.col("row")[c].alias(c) for c in kept]))
    elif remove != "nothing":
        raise ValueError(f"remove must be nothing, documents or spans, not {remove!r}")
    return judged.select("row.*", *added)
