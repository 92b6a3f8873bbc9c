"""The text operators on small tables, odd rows included, against brute-force answers.

All texts are made up for these tests.
"""

from __future__ import annotations

import hashlib
import os
import random
import re
from collections import Counter
from urllib.parse import urlparse
from urllib.request import url2pathname

import numpy as np
import pytest
from pyspark.sql import functions as F

from squadflow.llm import line_dedup
from squadflow.llm.decontamination import decontaminate
from squadflow.llm.html_text import main_text
from squadflow.llm.jaccard import near_duplicates, one_of_each_group
from squadflow.llm.language import learn_languages, predict_language
from squadflow.llm.line_dedup import deduplicate_lines
from squadflow.llm.mixing import fit_lengths, mix_sources
from squadflow.llm.queries import archived_pages
from squadflow.llm.sharding import difference, shard_documents
from squadflow.llm.stages import keep_known_languages
from squadflow.llm.topk import nearest_vectors
from squadflow.llm.url_filter import judge_urls
from squadflow.llm.warc import read_archives, write_archives

DOCS = "doc_id long, text string, source string, size string"


def words(seed: int, n: int) -> list[str]:
    pick = random.Random(seed)
    return ["".join(pick.choices("abcdefghij", k=pick.randint(3, 9))) for _ in range(n)]


def text(seed: int, n: int) -> str:
    return " ".join(words(seed, n))


@pytest.fixture(scope="module")
def docs(spark):
    base = words(1, 200)
    near = base[:100] + ["changed"] + base[101:]
    rows = [
        (1, " ".join(base), "a"), (2, " ".join(near), "a"), (3, " ".join(base).upper(), "b"), (4, text(4, 90), "b"),
        (4, text(4, 90), "b"), (5, None, "a"), (6, "", None), (7, " \n\t", "b"), (None, text(8, 40), None),
        (9, "one two", "a"), (10, "one two", "c"), (11, text(11, 20_000), "c"), (12, "été über 12", None),
    ]
    return spark.createDataFrame([(i, t, s, "clash") for i, t, s in rows], DOCS)


def test_near_duplicates(docs):
    rows = near_duplicates(docs).select("doc_id", "n_shingles", "component_id").collect()
    found = {r.doc_id: (r.n_shingles, r.component_id) for r in rows}
    assert len(rows) == 13
    assert [found[i][1] for i in (1, 2, 3, 4, 9, 10, 11)] == [1, 1, 1, 4, 9, 9, 11]
    assert found[5] == (0, 5) and found[6] == (0, 6) and found[9][0] == 1 and found[1][0] == 196


def test_one_document_of_each_group_stays(docs):
    left = [r.doc_id for r in one_of_each_group(docs).select("doc_id").collect()]
    assert sorted(left, key=str) == [1, 11, 12, 4, 5, 6, 7, 9, None]


def test_operators_accept_empty_tables(spark, docs):
    none = docs.limit(0)
    assert near_duplicates(none).count() == 0
    assert mix_sources(none).count() == 0
    assert shard_documents(none, 3).count() == 0
    assert deduplicate_lines(none).count() == 0
    assert learn_languages(none.withColumn("lang", F.lit("x"))) is None


def test_mix_meets_its_targets(docs):
    rows = mix_sources(docs).collect()
    taken = Counter()
    for r in rows:
        taken[r.source] += r["size"] * r.copies
        assert 0 <= r.copies <= 2
    target = {r.source: r.target for r in rows}
    total = sum(r["size"] for r in rows)
    assert sum(target.values()) == pytest.approx(1.5 * total)
    sizes = {r.source: r.source_size for r in rows}
    assert all(target[s] <= 2 * sizes[s] + 1e-6 for s in sizes)
    again = mix_sources(docs).collect()
    assert sorted(map(repr, rows)) == sorted(map(repr, again))


def test_fit_lengths_finds_the_nearest_sum():
    pick = random.Random(3)
    for _ in range(200):
        lengths = np.array(sorted(pick.sample(range(1, 60), 5)))
        counts = np.array([pick.randint(1, 4) for _ in lengths])
        budget = pick.randint(1, int((lengths * counts).sum()))
        got = fit_lengths(lengths, counts, budget)
        assert (got >= 0).all() and (got <= counts).all()
        sums = {0}
        for length, count in zip(lengths.tolist(), counts.tolist()):
            sums = {s + k * length for s in sums for k in range(count + 1)}
        assert abs(int((got * lengths).sum()) - budget) == min(abs(s - budget) for s in sums)


def test_long_and_short_documents_are_taken_alike():
    lengths, counts = np.arange(1, 2001), np.ones(2000, dtype=int)
    got = fit_lengths(lengths, counts, int(lengths.sum() * 0.8))
    assert int((got * lengths).sum()) == int(lengths.sum() * 0.8)
    assert abs(got[:1000].mean() - got[1000:].mean()) < 0.1


def test_texts_without_words_mix_with_others(spark):
    rows = [(i, "w " * (i % 7), "a", "kept") for i in range(50)] + [(i, t, s, None) for i, t in ((90, None), (91, "")) for s in "abc"]
    rows += [(100 + i, text(i, 30), s, "kept") for i in range(40) for s in "bcd"]
    table = spark.createDataFrame(rows, "doc_id long, text string, source string, extra string").withColumn("passes", F.lit(1))
    mixed = mix_sources(table).collect()
    assert len(mixed) == len(rows) and {(r.extra, r.passes) for r in mixed} == {("kept", 1), (None, 1)}
    for name in "abcd":
        taken = sum(r["size"] * r.copies for r in mixed if r.source == name)
        assert abs(taken - next(r.target for r in mixed if r.source == name)) <= 15


def test_shards_keep_equal_texts_together(docs):
    rows = shard_documents(docs, 3).collect()
    assert len(rows) == 13
    assert len({r.shard for r in rows if r.text == "one two"}) == 1
    slots = {}
    for r in rows:
        slots.setdefault(r.shard, []).append(r.slot)
    assert all(sorted(s) == list(range(len(s))) for s in slots.values())


def test_differencing_balances_and_places_every_row():
    sizes = np.zeros((300, 5), dtype=np.int64)
    sizes[:, 0] = np.random.default_rng(2).integers(1, 1000, 300)
    merged, went = difference(sizes)
    placed = np.bincount(went[:, 0], weights=sizes[:, 0], minlength=5)
    assert placed.tolist() == merged.tolist()
    assert merged.max() - merged.min() <= 5


def test_decontamination(spark):
    item, short = words(20, 14), ["tiny", "item"]
    rows = [
        (1, text(21, 30) + ", " + "; ".join(item).upper() + "! " + text(22, 5)), (2, text(23, 30) + " " + " ".join(item[:9])),
        (3, "A tiny... item. Here"), (4, None), (5, ""), (5, ""),
    ]
    table = spark.createDataFrame(rows, "doc_id long, text string")
    tests = spark.createDataFrame([(7, " ".join(item)), (10, "Tiny item"), (11, None), (12, "?")], "item_id long, text string")
    found = {r.doc_id: (r.n_words, r.n_hit, r["items"]) for r in decontaminate(table, tests).collect()}
    assert found == {1: (49, 14, ["7"]), 2: (39, 0, []), 3: (4, 2, ["10"]), 4: (0, 0, []), 5: (0, 0, [])}
    clean = decontaminate(table, tests, remove="documents")
    assert sorted(r.doc_id for r in clean.collect()) == [2, 4, 5, 5]
    cut = {r.doc_id: r.text for r in decontaminate(table, tests, remove="spans").collect()}
    assert cut[3] == "A. Here" and cut[2] == rows[1][1] and cut[4] is None
    assert decontaminate(table, tests.limit(0)).where("n_hit > 0").count() == 0


def test_columns_keep_their_names_and_values(spark):
    item = " ".join(words(20, 14))
    names = ["text_key", "_hit", "document", "removed", "row"]
    rows = [(1, f"start {item} end\nlast", *names), (2, f"other\n{item}", *names)]
    table = spark.createDataFrame(rows, "doc_id long, text string, " + ", ".join(f"{name} string" for name in names))
    tests = spark.createDataFrame([(7, item)], "item_id long, text string")
    for found in (decontaminate(table, tests), decontaminate(table, tests, remove="spans"), deduplicate_lines(table)):
        assert all([r[name] for name in names] == names for r in found.collect()) and found.count() == 2


def test_lines(spark):
    long = " ".join(words(30, 60))
    rows = [
        (1, f"{long}\nkept as it is\n\n\nNumber 12"), (2, f"new line here\n{long.upper()}!\nnumber 99."),
        (3, None), (4, ""), (None, "new LINE here"),
    ]
    table = spark.createDataFrame([(i, t, 1) for i, t in rows], "doc_id long, text string, n_lines int")
    found = {r.doc_id: (r.text, r.n_lines, r.n_removed) for r in deduplicate_lines(table).collect()}
    assert found[1] == (rows[0][1], 5, 0)
    assert found[2] == ("new line here", 3, 2)
    assert found[3] == (None, 0, 0) and found[4] == ("", 1, 0) and found[None] == ("", 1, 1)


def test_near_equal_lines_are_linked(spark):
    base = words(31, 200)
    lines = [" ".join(base[:i] + ["x"] + base[i + 1:]) for i in range(0, 60, 3)]
    table = spark.createDataFrame(list(enumerate(lines)), "doc_id long, text string")
    left = deduplicate_lines(table).where("n_removed = 0").count()
    assert left <= 4  # fingerprints of lines that differ in two words of 200 are rarely far apart


def test_short_lines_with_typos_are_found(spark):
    pick = random.Random(5)
    lines = [text(1000 + i, 5 + i % 26) for i in range(260)]
    typos = []
    for i, line in enumerate(lines):
        for _ in range(1 + i % 2 * (len(line) // 30)):  # one typo, or up to a thirtieth of the characters and one
            at = pick.randrange(len(line))
            line = line[:at] + "z" + line[at + 1:]
        typos.append(line)
    table = spark.createDataFrame([(1, "\n".join(lines)), (2, "\n".join(typos))], "doc_id long, text string")
    found = {r.doc_id: r.n_removed for r in deduplicate_lines(table).collect()}
    assert found[1] == 0 and found[2] >= 250


def test_edited_lines_are_found_as_by_comparing_all_pairs(spark):
    # Invented lines, and copies of them with up to a tenth or more of their characters changed.
    pick = random.Random(8)
    lines = [text(5000 + i, 5 + i % 26) for i in range(300)]
    edited = []
    for i, line in enumerate(lines):
        chars = list(line)
        for at in pick.sample(range(len(chars)), len(chars) * (8 + i % 5) // 100):
            chars[at] = "q" if chars[at] != " " else " "
        edited.append("".join(chars))
    table = spark.createDataFrame(list(enumerate(lines + edited)), "doc_id int, text string")
    pairs = table.alias("a").join(table.alias("b"), F.expr("a.doc_id < b.doc_id"))
    near = pairs.where("levenshtein(a.text, b.text) <= floor(0.1 * greatest(length(a.text), length(b.text)))")
    expected = {r.doc_id for r in near.select("b.doc_id").collect()}
    found = {r.doc_id for r in deduplicate_lines(table).where("n_removed = 1").collect()}
    assert 150 < len(expected) and found <= expected and len(found) >= 0.9 * len(expected)


def test_few_rows_of_blocks_are_on_disk_twice(spark, monkeypatch):
    # Lines made up for the test.
    lines = [(f"line {i % 50} of a made up text with one word that is {chr(97 + i % 7) * 6}",) for i in range(350)]
    table = spark.createDataFrame([(i, text) for i, (text,) in enumerate(lines)], "doc_id long, text string")
    there, most, write, delete = set(), [0], line_dedup.stored_at, line_dedup.discard

    def written(rows, label):
        found, path = write(rows, label)
        if label == "line-blocks":
            there.add(path)
            most.append(len(there))
        return found, path

    def deleted(session, path):
        there.discard(path)
        delete(session, path)

    monkeypatch.setattr(line_dedup, "stored_at", written)
    monkeypatch.setattr(line_dedup, "discard", deleted)
    deduplicate_lines(table)
    # Each part is copied alone, not all of them at once.
    assert len(most) == 2 * line_dedup.PARTS + 1 and max(most) == line_dedup.PARTS + 1 and not there


def test_unrelated_lines_share_few_blocks(spark):
    # Invented lines of the same 600 words; no two are near-equal.
    pick, known = random.Random(12), words(70, 600)
    lines = [" ".join(pick.choices(known, k=10 + i % 60)) for i in range(400)]
    table = spark.createDataFrame(list(enumerate(lines)), "key long, line string").withColumn("length", F.length("line"))
    blocks, _ = line_dedup._blocks(table)
    assert blocks.count() < 5 * len(lines)


def test_bounds_on_the_edits_between_lines(spark):
    # Invented lines, one of them a repeated word, and copies with letters and words changed, added or missing.
    pick, rows = random.Random(21), []
    for i in range(60):
        line = words(900 + i, 5 + i * 2) if i % 10 else ["again"] * 80
        other = [w for w in line if pick.random() > 0.03]
        other.insert(pick.randrange(len(other) + 1), "été")
        other = "".join(pick.choice("xyz") if pick.random() < i % 4 / 50 else c for c in " ".join(other))
        rows += [(" ".join(line), other), (other, " ".join(line)), (other, text(3000 + i, 5 + i * 2))]
    pairs = spark.createDataFrame(rows, "one string, other string")
    edits = F.levenshtein("one", "other")
    pairs = pairs.withColumn("most", F.floor(F.greatest(F.length("one"), F.length("other")) * line_dedup.EDITS).cast("int"))
    found = pairs.select(
        "most", edits.alias("edits"), line_dedup._chunks_lost().alias("least"), line_dedup._edits_by_pieces().alias("by_pieces")
    ).collect()
    assert all(r.least <= r.edits for r in found)
    assert all(r.edits <= r.most for r in found if r.by_pieces <= r.most)
    near = [r for r in found if r.edits <= r.most]
    assert len(near) > 50 and sum(r.by_pieces <= r.most for r in near) > 0.8 * len(near)


def test_stored_lines_are_smaller_than_the_texts(spark, monkeypatch):
    lines, sizes, write = [text(7000 + i, 40) for i in range(2000)], {}, line_dedup.stored

    def written(rows, label):
        found = write(rows, label)
        sizes[label] = sum(os.path.getsize(url2pathname(urlparse(path).path)) for path in found.inputFiles())
        return found

    monkeypatch.setattr(line_dedup, "stored", written)
    deduplicate_lines(spark.createDataFrame(list(enumerate(lines)), "doc_id long, text string"))
    assert sizes["distinct-lines"] < 0.7 * sum(map(len, lines))


def test_url_rules(spark):
    rules = spark.createDataFrame(
        [("net", "/", "block"), ("Example.net", "/en/", "allow"), ("org", "/fr", "block"), ("org", "/fr", "allow")],
        "host string, path string, verdict string",
    )
    urls = {
        "http://a.EXAMPLE.net/en/x?q=1": ("a.example.net", "/en/x", "example.net/en/", "allow"),
        "https://example.net/en": ("example.net", "/en", "net/", "block"),
        "x://notnet/": ("notnet", "/", None, "allow"), "http://b.net": ("b.net", "", None, "allow"),
        "http://w.org/french": ("w.org", "/french", "org/fr", "block"), "no scheme": ("", "", None, "allow"),
        None: ("", "", None, "allow"),
    }
    table = spark.createDataFrame([(u, "clash") for u in [*urls, None]], "url string, host string")
    rows = judge_urls(table, rules).collect()
    assert len(rows) == 8
    assert {r.url: (r.host, r.path, r.rule, r.verdict) for r in rows} == urls


def test_archives_round_trip(spark, tmp_path):
    pages = [(1, "http://a/\r\nb", "<p>é</p>"), (2, None, "<p>é</p>"), (3, "u", None), (4, "u", "WARC/1.1\r\n\r\nx\n")]
    write_archives(spark.createDataFrame(pages, "page_id long, url string, html string"), str(tmp_path / "w"))
    rows = {r.record_id: r for r in read_archives(spark, str(tmp_path / "w"), payload=True).collect()}
    assert {i: rows[f"<urn:page:{i}>"].record_type for i in (1, 2, 3, 4)} == {1: "revisit", 2: "response", 3: "response", 4: "response"}
    assert rows["<urn:page:1>"].refers_to == "<urn:page:2>" and rows["<urn:page:1>"].payload_bytes == 9
    assert bytes(rows["<urn:page:4>"].payload) == pages[3][2].encode() and bytes(rows["<urn:page:3>"].payload) == b""
    import base64

    digest = base64.b32encode(hashlib.sha1("<p>é</p>".encode()).digest()).decode()
    assert rows["<urn:page:2>"].payload_digest == f"sha1:{digest}"
    revisits = read_archives(spark, str(tmp_path / "w")).where("record_type = 'revisit'")
    assert [r.record_id for r in revisits.collect()] == ["<urn:page:1>"]


def test_archived_pages_match_their_html(spark, tmp_path):
    import base64

    html = {1: "<p>a", 2: None, 3: "<p>a", 4: "", 5: "<p>é" * 3000, 6: "<p>a"}
    table = spark.createDataFrame([(i, f"http://x/{i}", h) for i, h in html.items()], "page_id long, url string, html string")
    table.write.parquet(str(tmp_path / "pages.parquet"))
    rows = {r.page_id: tuple(r)[1:] for r in archived_pages(spark, str(tmp_path)).collect()}
    for page, text in html.items():
        data = (text or "").encode()
        last = max(i for i, other in html.items() if (other or "") == (text or ""))
        digest = base64.b32encode(hashlib.sha1(data).digest()).decode()
        assert rows[page] == (len(data), digest, *(("response", None) if last == page else ("revisit", last)))


def test_nearest_vectors_match_brute_force(spark):
    random_vectors = np.random.default_rng(4).normal(0, 0.3, (400, 8))
    rows = [(i, [float(x) for x in v]) for i, v in enumerate(random_vectors)]
    rows += [(900, rows[3][1]), (901, None), (902, [float("nan")] * 8), (903, [])]
    table = spark.createDataFrame(rows, "vec_id long, embedding array<double>")
    got = {(r.query_id, r.rank): (r.vec_id, r.score) for r in nearest_vectors(table, table.where("vec_id < 20")).collect()}
    kept = [(i, np.floor(256 * np.array(v)).astype(int)) for i, v in rows[:401]]
    for q, v in kept[:20]:
        best = sorted((-int(w @ v), i) for i, w in kept if i != q)[:5]
        assert [got[q, n + 1] for n in range(5)] == [(i, -s) for s, i in best]


def test_languages_are_learned_from_text(spark):
    speak = {"aa": "lorem ipsum dolor sit amet ", "bb": "kwik zwart xylo jazz vuur "}
    rows = [(i, lang, " ".join(random.Random(i).choices(speak[lang].split(), k=40))) for i in range(80) for lang in speak]
    rows += [(900, None, "12 34"), (901, "aa", None), (902, "aa", "")]
    table = spark.createDataFrame(rows, "doc_id long, lang string, text string")
    model = learn_languages(table.where("doc_id % 4 < 3 OR doc_id >= 900"))
    found = table.withColumn("found", predict_language(model, F.col("text"))).collect()
    assert all(r.found.lang == (r.lang if r.doc_id < 900 else "und") for r in found)
    assert all(0 <= r.found.score <= 1 for r in found)


def test_documents_stay_when_none_has_a_language_label(spark):
    rows = [(1, None, "some words"), (2, None, "12 34"), (3, None, None), (4, None, "été")]
    table = spark.createDataFrame(rows, "doc_id long, lang string, text string")
    assert sorted(r.doc_id for r in keep_known_languages(spark, table, "").collect()) == [1, 4]


def test_main_text():
    page = (
        "<head><title>no</title></head><nav><a>menu</a></nav><div class='cookie-notice'>Accept</div><article><header><h1>Head &amp; "
        "line</h1></header><p>First <b>bold</b>\n  words of an article.<div class=ad>Buy</div><p>Short</article>"
        "<section id=comments><article>me too</article></section><footer>end</footer>"
    )
    assert main_text(page) == "Head & line\n\nFirst bold words of an article.\n\nShort"
    assert main_text("") == "" and main_text("<nav>x") == "" and re.fullmatch("plain text", main_text("plain text"))


def test_main_text_keeps_short_ends_and_sources():
    long, end, links = text(50, 130), text(51, 15), "".join(f"<li><a>source {i}</a>" for i in range(4))
    site = "<div id=top><p>Site name</div><nav><a>menu</a></nav>"
    for part in ("<p>{}</p>", "<section><p>{}</p></section>"):
        page = f"{site}<div id=text>{part.format(long)}<div class=ad>Buy</div>{part.format(end)}</div><footer>f</footer>"
        assert main_text(page) == f"{long}\n\n{end}"
    found = main_text(f"{site}<article><p>{long}</p><ul>{links}</ul><p>{end}</p></article>")
    assert found.split("\n\n") == [long, *[f"source {i}" for i in range(4)], end]


@pytest.mark.parametrize("open_tag, close_tag", [
    ("<div class='with-sidebar'>", "</div>"), ("<article class='share-enabled comments-open'>", "</article>"), ("<form action=x>", "</form>"),
    ("<div id=search-page><div class=widget>", "</div></div>"),
])
def test_wrappers_of_the_article_stay_whatever_their_names(open_tag, close_tag):
    long, end = text(60, 90), text(61, 12)
    aside = "<div class=sidebar><p>Other news of the day</div><div class=comments><p>me too</div>"
    page = f"<nav><a>menu</a></nav>{open_tag}<h1>Head</h1><p>{long}<p>{end}{aside}{close_tag}<footer>f</footer>"
    assert main_text(page) == f"Head\n\n{long}\n\n{end}"


def test_adverts_end_where_their_elements_end():
    long = text(62, 60)
    for page in (f"<p>{long}<p class=ad>Buy<p>Next", f"<p>{long}</p><ul><li class=ad>Buy<li>Next</ul>",
                 f"<p>{long}</p><table><tr><td class=ad>Buy<td>Next</table>", f"<p>{long}</p><p><span class=advert>Buy <span>now</span></span>Next</p>"):
        assert main_text(f"<article>{page}</article>") == f"{long}\n\nNext"
