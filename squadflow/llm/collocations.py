"""Collocations: phrases of up to five words that stand together far more often than their parts would by chance.

Phrases are counted on a weighted de Bruijn graph.  Its edges are the longest runs, of five words,
and lead from the node of their first four words to that of their last four.  Only they are counted in the texts, along with the shorter
runs that a piece of text ends with.  The count of a node is the flow out of it plus the pieces that end there, and
the nodes of shorter runs follow from it in the same way.

Runs are cut where two neighbours are too rarely neighbours for any collocation.  Most text goes that way, before
anything but hashes is shuffled.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from squadflow.llm.shingles import mix, span_hashes
from squadflow.session import stored

LONGEST = 5
FILTER_BITS = 24  # the filter of frequent neighbours has 2 ** 24 bits, whatever the input's size
BLOCK_BYTES = 1 << 20  # text that is worked on at once, if no piece is longer
PENDING = 1 << 21  # hashes that are counted together before they leave a task

_BREAK = np.zeros(256, dtype=bool)
_BREAK[[ord(c) for c in ".,;:!?\n\v\f\r"]] = True
_BLANK = np.zeros(256, dtype=bool)
_BLANK[[9, 32]] = True


def _blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[str, bytes]]:
    """(lang, text) blocks of lower-cased texts, cut between pieces only."""
    for batch in batches:
        pending: dict[str, list[bytes]] = {}
        sizes: dict[str, int] = {}
        for lang, text in zip(batch.column("lang").to_pylist(), batch.column("body")):
            data = text.as_buffer().to_pybytes().lower()
            while len(data) > BLOCK_BYTES:
                end = np.flatnonzero(_BREAK[np.frombuffer(data, dtype=np.uint8)[BLOCK_BYTES:]])[:1]
                cut = BLOCK_BYTES + int(end[0]) + 1 if len(end) else len(data)
                yield lang, data[:cut]
                data = data[cut:]
            pending.setdefault(lang, []).append(data)
            sizes[lang] = sizes.get(lang, 0) + len(data)
            if sizes[lang] >= BLOCK_BYTES:
                yield lang, b"\n".join(pending.pop(lang))
                sizes[lang] = 0
        for lang, texts in pending.items():
            yield lang, b"\n".join(texts)


def _words(lang: str, text: bytes) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """(starts, ends, pieces, hashes) of the words: their bytes, the number of their piece, and a hash of word and language."""
    data = np.frombuffer(text, dtype=np.uint8)
    ends_piece = _BREAK[data]
    inside = np.concatenate(([False], ~(ends_piece | _BLANK[data]), [False]))
    edges = np.flatnonzero(inside[1:] != inside[:-1])
    starts, ends = edges[::2], edges[1::2]
    seed = span_hashes(np.frombuffer(lang.encode() + b"\n", dtype=np.uint8), np.array([0]), np.array([len(lang.encode()) + 1]))
    return starts, ends, np.cumsum(ends_piece)[starts], mix(span_hashes(data, starts, ends) + seed)


def _pairs(pieces: np.ndarray, hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Which words have a right neighbour in their piece, and the hash of the two; zero for the last word."""
    together = np.append(pieces[1:] == pieces[:-1], False) if len(pieces) else np.zeros(0, dtype=bool)
    following = np.append(hashes[1:], np.uint64(0)) if len(hashes) else hashes
    return together, mix(hashes * np.uint64(3) + following)


def _count_neighbours(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """How often each word, and each pair of neighbours, occurs in a task's texts, by hash."""
    pending, size = [], 0

    def counted() -> pa.RecordBatch:
        found, counts = np.unique(np.concatenate(pending), return_counts=True)
        return pa.RecordBatch.from_arrays([pa.array(found.view(np.int64)), pa.array(counts.astype(np.int64))], ["hash", "count"])

    for lang, text in _blocks(batches):
        _, _, pieces, hashes = _words(lang, text)
        together, pairs = _pairs(pieces, hashes)
        pending += [hashes, pairs[together]]
        size += len(hashes) + int(together.sum())
        if size >= PENDING:
            yield counted()
            pending, size = [], 0
    if size:
        yield counted()


def _frequent(texts: DataFrame, least: int) -> np.ndarray:
    """A bit for each hash range that holds a word or pair of neighbours with at least ``least`` occurrences."""
    often = texts.mapInArrow(_count_neighbours, "hash long, count long").groupBy("hash").agg(F.sum("count").alias("count"))
    bit = F.shiftrightunsigned("hash", 64 - FILTER_BITS)
    filled = often.where(F.col("count") >= least).select(F.shiftright(bit, 5).alias("word"), (bit % 32).cast("int").alias("at"))
    # At most 2 ** 19 rows, however many hashes there are.
    rows = filled.groupBy("word").agg(F.bit_or(F.expr("shiftleft(1L, at)")).alias("bits")).toPandas()
    words = np.zeros(1 << (FILTER_BITS - 5), dtype=np.uint32)
    words[rows["word"].to_numpy(dtype=np.int64)] = rows["bits"].to_numpy(dtype=np.int64).astype(np.uint32)
    return words


def _longest_runs(frequent: np.ndarray):
    """(lang, phrase, words, count): the longest run that starts at each word, and each language's number of words under null."""

    def able(hashes: np.ndarray) -> np.ndarray:
        bit = (hashes >> np.uint64(64 - FILTER_BITS)).astype(np.int64)
        return (frequent[bit >> 5] >> (bit & 31).astype(np.uint32)) & 1 == 1

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for lang, text in _blocks(batches):
            starts, ends, pieces, hashes = _words(lang, text)
            if not len(starts):
                continue
            together, pairs = _pairs(pieces, hashes)
            goes_on = together & able(pairs)
            length, names, alive = np.ones(len(starts), dtype=np.int64), hashes.copy(), goes_on.copy()
            for step in range(1, LONGEST):
                at = np.flatnonzero(alive)
                length[at] += 1
                names[at] = mix(names[at] * np.uint64(5) + hashes[at + step])
                alive[at] = goes_on[at + step] if step < LONGEST - 1 else False
            first = np.flatnonzero(able(hashes))
            # Equal runs of a block have equal names; their words are read once.
            _, where, counts = np.unique(names[first] + length[first].astype(np.uint64), return_index=True, return_counts=True)
            where = first[where]
            phrases = [b" ".join(text[a:b].split()) for a, b in zip(starts[where], ends[where + length[where] - 1])]
            columns = [
                pa.array([lang] * (len(where) + 1)), pa.array([*phrases, None], pa.binary()).cast(pa.string()),
                pa.array(np.append(length[where], 0)), pa.array(np.append(counts, len(starts)).astype(np.int64)),
            ]
            yield pa.RecordBatch.from_arrays(columns, ["lang", "phrase", "words", "count"])

    return run


def _some_words(phrase: str, count: Column) -> Column:
    """The first ``count`` words of a phrase, or the last ones if ``count`` is negative."""
    return F.call_function("substring_index", F.col(phrase), F.lit(" "), count)


def _counts(runs: DataFrame, least: int) -> DataFrame:
    """(lang, phrase, words, f) of every phrase with at least ``least`` occurrences, from the longest down."""
    levels, flow = [], None
    for words in range(LONGEST, 0, -1):
        here = runs.where(F.col("words") == words).select("lang", "phrase", "count")
        if flow is not None:
            here = here.unionByName(flow.select("lang", F.substring_index("phrase", " ", words).alias("phrase"), "count"))
        flow = here.groupBy("lang", "phrase").agg(F.sum("count").alias("count"))
        levels.append(flow.where(F.col("count") >= least).select("lang", "phrase", F.lit(words).alias("words"), F.col("count").alias("f")))
    return reduce(DataFrame.unionByName, levels)


def collocations(docs: DataFrame, least: int = 100, best: int = 2000, text: str = "text", lang: str = "lang") -> DataFrame:
    """The ``best`` highest-scoring phrases of each language: (lang, rank, phrase, a, l, r, n, score).

    A-Z are lower-cased, and texts are split into pieces at . , ; : ! ? and line breaks, and
    those into words at spaces and tabs.  A phrase has two to five neighbouring words of a piece and occurs ``a`` >= ``least``
    times, overlaps included.  Cut in two, its parts occur l and r times; of ``n`` words in the
    language, it scores floor(1000 * a * n / (l * r)) at the cut where that is lowest, the first of such cuts.
    Phrases that only occur inside one longer phrase are left out.  Ties go to the larger a, then to the phrase first in byte order.

    A null language counts as ``und``, null and empty texts have no words, and repeated rows count as often as they occur.
    Hashes only decide what is too rare to be looked at, and which runs are equal within a block of text.
    """
    texts = docs.where(F.col(text).isNotNull()).select(F.coalesce(lang, F.lit("und")).alias("lang"), F.col(text).cast("binary").alias("body"))
    runs = texts.mapInArrow(_longest_runs(_frequent(texts, least)), "lang string, phrase string, words long, count long")
    runs = stored(runs.groupBy("lang", "phrase", "words").agg(F.sum("count").alias("count")), "runs")
    f = stored(_counts(runs.where("words > 0"), least), "phrases")

    # A phrase whose every occurrence goes on in the same way is a part of a longer path without branches.
    ends = F.col("words") - 1
    shorter = F.array(*[F.struct("lang", _some_words("phrase", count).alias("phrase"), "f") for count in (ends, -ends)])
    inside = f.where("words > 2").select(F.explode(shorter).alias("part")).select("part.*").distinct()
    whole = f.where("words > 1").join(inside, ["lang", "phrase", "f"], "left_anti")

    cuts = whole.select("*", F.explode(F.sequence(F.lit(1), F.col("words") - 1)).alias("cut")).select(
        "lang", "phrase", "f", "cut",
        _some_words("phrase", F.col("cut")).alias("left"), _some_words("phrase", F.col("cut") - F.col("words")).alias("right"),
    )
    side = lambda name, count: f.select("lang", F.col("phrase").alias(name), F.col("f").alias(count))
    total = runs.where("words = 0").select("lang", F.col("count").alias("n"))
    cuts = cuts.join(side("left", "l"), ["lang", "left"]).join(side("right", "r"), ["lang", "right"]).join(total, "lang")
    exact: dict[str, Column] = {name: F.col(name).cast("decimal(18,0)") for name in ("f", "n", "l", "r")}
    scored = cuts.withColumns({"_up": exact["f"] * exact["n"] * F.lit(1000).cast("decimal(4,0)"), "_down": exact["l"] * exact["r"]})
    scored = scored.withColumn("score", F.expr("_up DIV _down"))
    lowest = scored.groupBy("lang", "phrase").agg(F.min(F.struct("score", "cut", F.col("f").alias("a"), "l", "r", "n")).alias("cut"))
    order = Window.partitionBy("lang").orderBy(F.desc("score"), F.desc("a"), "phrase")
    ranked = lowest.select("lang", "phrase", "cut.*").withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= best)
    return ranked.select("lang", F.col("rank").cast("long").alias("rank"), "phrase", "a", "l", "r", "n", "score")
