"""Training-data operators against brute force, round trips and small tables with odd rows."""

from __future__ import annotations

import json
import os
import random
import textwrap
import zlib

import numpy as np
import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from rxfield.llm import (
    decontamination,
    licences,
    near_duplicates,
    neighbours,
    order,
    packing,
    passages,
    quality,
    toxicity,
    wrappers,
)

DOCUMENT = "doc_id long, text string, lang string, source string, n_chars long"


def words(seed: int, n: int) -> str:
    """Invented sentences of eight words."""
    rng = np.random.default_rng(seed)
    made = ["".join(rng.choice(list("abdeiklmnorstu"), 6)) for _ in range(n)]
    return " ".join(w + "." * (i % 8 == 7) for i, w in enumerate(made))


def documents(spark, texts, first=1):
    rows = [(i, t, "en", "site", None) for i, t in enumerate(texts, first)]
    return spark.createDataFrame(rows, DOCUMENT)


@pytest.fixture(scope="module")
def odd_documents(spark):
    """NULLs, an empty and a long text, a repeated row, and a column that clashes with inner names."""
    long = words(1, 5000)
    rows = [(1, None, None, None, None), (2, "", "en", "a", 0), (3, long, "en", "a", None), (3, long, "en", "a", None),
            (4, " \n\t ", "de", None, 3), (None, words(2, 40), "en", "a", 1), (5, words(3, 60), "en", "b", 1)]
    return spark.createDataFrame(rows, DOCUMENT).withColumn("score", F.lit("x")).withColumn("id", F.lit(1))


def test_pieces_round_trip_and_fill_sequences_without_gaps(spark, sf001):
    from tokenizers import Tokenizer

    coder = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    docs = spark.read.parquet(f"{sf001}/documents.parquet")
    texts = {r["doc_id"]: r["text"] for r in docs.collect()}
    rows = packing.pack_documents(docs).toPandas()
    for doc_id, part in rows.groupby("doc_id"):
        ids = np.array([*coder.encode(texts[doc_id] or "", add_special_tokens=False).ids, 2], dtype="<u4")
        part = part.sort_values("piece")
        assert part["length"].sum() == len(ids) and part["length"].max() <= 1024
        for r in part.itertuples():
            assert r.ids_crc32 == zlib.crc32(ids[r.start : r.start + r.length].tobytes())
    rows = rows.sort_values(["sequence_id", "offset"])
    ends = rows.groupby("sequence_id")["length"].cumsum()
    assert (ends - rows["length"] == rows["offset"]).all() and ends.max() <= 1024
    assert rows["sequence_id"].nunique() <= 1.02 * rows["length"].sum() / 1024 + 1


def test_packing_in_many_groups_is_nearly_as_tight(spark):
    rng = np.random.default_rng(5)
    rows = [(i, 0, 0, int(n), 0) for i, n in enumerate(rng.integers(1, 700, 3000))]
    pieces = spark.createDataFrame(rows, packing._PIECE)
    packed = packing.pack_pieces(pieces, items_per_group=200).toPandas()
    assert sorted(packed["doc_id"]) == list(range(3000))
    assert packed.groupby("sequence_id")["length"].sum().max() <= 1024
    assert packed["sequence_id"].nunique() <= 1.02 * packed["length"].sum() / 1024


def test_feistel_is_a_permutation_that_depends_on_the_key():
    n = np.arange(1000, dtype=np.uint64)
    a, b = order.feistel(n, 1000, 1), order.feistel(n, 1000, 2)
    assert sorted(a) == sorted(b) == list(range(1000)) and (a != b).any()


def test_shards_hold_all_tokens_and_can_be_read_from_any_slot(spark):
    docs = documents(spark, [words(i, 300) for i in range(20)]).coalesce(2)
    index = order.write_training_order(docs, tokens=64, shards=3).orderBy("slot").collect()
    assert [r["slot"] for r in index] == list(range(len(index)))
    for r in index:
        record = next(order.read_shard(r["shard_path"], r["byte_offset"], 64))
        assert zlib.crc32(record.tobytes()) == r["ids_crc32"]
    expected = packing.tokenised_pieces(docs).agg(F.sum("length")).first()[0]
    assert sum(r["n_tokens"] for r in index) == expected


def test_toxicity_learns_sentences_from_document_labels(spark):
    texts, labels = [], []
    for i in range(400):
        text = words(i, 60)
        # "grumblefish" is an insult made up for this test.
        texts.append(text + " You utter grumblefish!" if i % 4 == 0 else text)
        labels.append((i + 1, int(i % 4 == 0)))
    docs, labels = documents(spark, texts), spark.createDataFrame(labels, "doc_id long, toxic int")
    model = toxicity.fit_toxicity(docs, labels)
    rows = docs.select("doc_id", "text", toxicity.toxicity_column(model).alias("t"), toxicity.held_out().alias("h")).join(labels, "doc_id").collect()
    held = [r for r in rows if r["h"]]
    assert held and all((r["t"]["score"] >= toxicity.THRESHOLD) == bool(r["toxic"]) for r in held)
    spans = [(r["text"][s["start"] : s["end"]], r["toxic"]) for r in rows for s in r["t"]["toxic_sentences"]]
    assert spans and all("grumblefish" in text and toxic for text, toxic in spans)


def test_page_text_leaves_the_frame_out(spark):
    page = (
        '<html><head><title>t</title></head><body><nav><a href="/">Home</a></nav><script>var a="<p>no</p>";</script>'
        '<div class="post"><h1>Title &amp; more</h1><p>One <b>bo</b>ld\n word.<p>Two.</div>'
        '<div id="comments"><p>me too</p></div><footer>&copy; x</footer>'
    )
    rows = [(1, "http://a.example/1", page), (2, None, None), (3, "http://a.example/2", ""), (4, "x", "<p>plain")]
    got = {r["page_id"]: r for r in wrappers.extract_text(spark.createDataFrame(rows, "page_id long, url string, html string")).collect()}
    assert [got[i]["text"] for i in range(1, 5)] == ["Title & more One bold word. Two.", "", "", "plain"]
    assert got[1]["n_chars"] == len(got[1]["text"])


def test_names_around_the_article_do_not_empty_the_page(spark):
    """Made-up pages, each with an element around its text whose name also marks frames."""
    text = "<h1>Title</h1><p>One two three four.</p>"
    comments = '<div class="comment-list"><p>Me too</p></div><section id="post-comments"><p>No</p></section>'
    pages = [
        f'<body class="has-sidebar"><article>{text}</article>{comments}',
        f'<body><div class="header-fixed"><article>{text}</article>{comments}</div>',
        f'<body><article class="comments-open">{text}</article><article class="comment"><p>Yes</p></article>',
        f'<body><div class="widget"><div class="post">{text}</div>{comments}</div>',
        f'<body class="search"><div>{text}</div><div class="comments"><p>{"Me too. " * 50}</p></div>',
    ]
    rows = [(i, f"http://{i}.example/", page) for i, page in enumerate(pages)]
    got = wrappers.extract_text(spark.createDataFrame(rows, "page_id long, url string, html string")).collect()
    assert {r["page_id"]: r["text"] for r in got} == dict.fromkeys(range(5), "Title One two three four.")


def test_fixed_slots_inside_articles_are_left_out(spark):
    """Made-up pages of one host; an article's own paragraph that recurs stays."""
    rows, expected = [], {}
    for i in range(40):
        own = [words(100 + i, 5), *[words(1000 + 10 * i + k, 12) for k in range(i % 4 + 1)], *["Well, well."] * (i % 3 == 0)]
        offer = '<div class="zq">Try our fine offers today</div>'
        paragraphs = [f"<p>{t}</p>" + offer * ((i + k) % 5 == 0) for k, t in enumerate(own[1:])]
        page = f'<body><article><h1>{own[0]}</h1>{"".join(paragraphs)}<div class="abt">This story is ours</div></article>'
        rows.append((i, f"http://a.example/{i}", page))
        expected[i] = " ".join(own)
    pages = spark.createDataFrame(rows, "page_id long, url string, html string")
    assert {r["page_id"]: r["text"] for r in wrappers.extract_text(pages).collect()} == expected


def test_wrapper_finds_optional_and_repeated_groups():
    a = wrappers.page_wrapper([("h1", "x", 0), ("p", "a", 0), ("p", "b", 0)])
    b = wrappers.page_wrapper([("h1", "y", 0), ("img", "c", 0), ("p", "d", 0)])
    found = [(g["unit"], g["optional"], g["repeated"]) for g in wrappers.align(a, b)]
    assert found == [(["h1"], False, False), (["img"], True, False), (["p"], False, True)]
    json.dumps(found)


def test_wrappers_of_a_large_host_are_merged_in_bounded_parts(spark, monkeypatch):
    rows = spark.range(30_000).select(F.lit("a").alias("host"), F.col("id").cast("string").alias("wrapper"))
    sizes = [r["count"] for r in wrappers.in_parts(rows).groupBy("host", "part").count().collect()]
    assert sum(sizes) == 30_000 and max(sizes) <= wrappers.MERGED_AT_ONCE
    monkeypatch.setattr(wrappers, "MERGED_AT_ONCE", 4)
    # Made-up pages, each with a layout of its own.
    pages = [(i, "http://a.example/", "<article>" + f"<h2>{i}</h2><p>b</p><p>c</p>" * (i + 1) + f"<h{i % 3 + 3}>d") for i in range(20)]
    found = wrappers.infer_wrappers(spark.createDataFrame(pages, "page_id long, url string, html string")).collect()
    assert len(found) == 1 and {"article/h3", "article/h4", "article/h5"} <= {s for g in json.loads(found[0]["wrapper"]) for s in g["unit"]}


def test_quality_follows_text_and_site(spark):
    texts = [words(i, 80) if i % 3 else "!! ".join(["SPAM"] * 60) for i in range(150)]
    docs = documents(spark, texts)
    labels = spark.createDataFrame([(i + 1, int(i % 3 > 0)) for i in range(100)], "doc_id long, quality int")
    rows = quality.score_quality(docs, labels, F.col("source"), F.col("lang")).collect()
    assert len(rows) == 150 and all((r["score"] >= 0.5) == bool((r["doc_id"] - 1) % 3) for r in rows)


def test_repeated_passage_stays_only_where_it_comes_first(spark):
    passage = words(99, 56)
    texts = [words(1, 40) + "\n" + passage + "\n" + words(2, 40), words(3, 43) + " " + passage + " " + words(4, 40), words(5, 90)]
    got = [r["text"] for r in passages.without_repeated_passages(documents(spark, texts)).orderBy("doc_id").collect()]
    assert got[0] == texts[0] and got[2] == texts[2]
    assert passage[60:-60] not in got[1] and words(3, 32) in got[1] and words(4, 40)[60:] in got[1]


@pytest.mark.parametrize("most_bits", [1 << 15, 1 << 29])
def test_cuts_equal_those_of_a_plain_count_of_runs(spark, monkeypatch, most_bits):
    """Also where the map of repeated runs is so small that it lets others through."""
    monkeypatch.setattr(passages, "MOST_BITS", most_bits)
    rng = random.Random(5)
    stock = [" ".join(f"w{rng.randrange(400)}" for _ in range(rng.randrange(4, 12))) + "." for _ in range(150)]
    texts = [" ".join(rng.choices(stock, k=rng.randrange(12))) for _ in range(40)]
    texts += [" ".join(stock[i : i + 8]) for i in range(0, 140, 5)] + [texts[3], "", texts[3]]
    places = {}
    for doc, text in enumerate(texts):
        for _, start, end in zip(*passages.sentence_runs(text)):
            places.setdefault(text[start:end].strip(), []).append((doc, start, end))
    expected = []
    for doc, text in enumerate(texts):
        gone = set()
        for found in places.values():
            for d, start, end in found:
                if d == doc and (d, start) != min(found)[:2]:
                    gone.update(range(start, end))
        expected.append("".join(c for i, c in enumerate(text) if i not in gone))
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    rows = passages.without_repeated_passages(docs).collect()
    assert [r["text"] for r in sorted(rows)] == expected
    assert expected != texts


def test_texts_without_repeated_passages_are_not_shuffled(spark):
    """Made-up words; two of 40 documents share a passage."""
    passage = words(99, 56)
    texts = [words(i, 60) + ("\n" + passage if i in (3, 7) else "") for i in range(40)]
    threshold = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        result = passages.without_repeated_passages(documents(spark, texts))
        sides = result._jdf.queryExecution().sparkPlan().children()
        whole, changed = sides.apply(0).toString(), sides.apply(1).toString()
        got = [r["text"] for r in result.orderBy("doc_id").collect()]
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", threshold)
    assert "Join" not in whole and "Join" in changed
    assert [i for i, (new, old) in enumerate(zip(got, texts)) if new != old] == [7]


def test_passages_without_marks_are_found_in_any_script(spark):
    """Made-up passages inside long clauses, after a different number of other words each time."""
    rng = np.random.default_rng(7)
    chinese = ["".join(map(chr, rng.integers(0x4E00, 0x9000, 150))) for _ in range(5)]
    plain = [words(seed, 70).replace(".", "") for seed in range(200, 205)]
    for passage, *others in (plain, chinese):
        joint = " " if passage[6] == " " else ""
        texts = [joint.join([a[: 7 * k], passage, b]) for a, b, k in zip(others[:2], others[2:], (3, 8))]
        got = [r["text"] for r in passages.without_repeated_passages(documents(spark, texts)).orderBy("doc_id").collect()]
        assert got[0] == texts[0] and passage[len(passage) // 3 : -len(passage) // 3] not in got[1]
        assert got[1].startswith(others[1][:56]) and got[1].endswith(others[3])
    for text in ("", " " * 30, "\n\n", " x" * 40, "\u3000" * 30, chinese[0] + " a b。" + chinese[1]):
        assert "".join(passages.text_pieces(text)) == text


def test_edited_benchmark_items_are_found(spark):
    items = [words(i, 30) for i in range(20)]
    benchmark = spark.createDataFrame([*enumerate(items), (50, None), (51, "too short")], "item_id long, text string")
    texts = []
    for i, item in enumerate(items):
        edited = item.split()
        edited[7], edited[20] = "other", "changed"
        del edited[12]
        texts.append(" ".join([words(100 + i, 50), *edited, words(200 + i, 50)]))
    docs = documents(spark, [*texts, *(words(300 + i, 100) for i in range(20))])
    got = {(r["doc_id"], r["item_id"]): r["edits"] for r in decontamination.find_leaks(docs, benchmark).collect()}
    assert got == {(i + 1, i): 3 for i in range(20)}


def test_short_benchmark_items_are_found_unchanged(spark):
    """Made-up items of 1 to 7 words, each in a document as it is, and with one word replaced."""
    items = [words(300 + n, n) for n in range(1, 8)]
    texts = [f"{words(400, 20)} {item} {words(401, 20)}" for item in items]
    texts += [f"{words(400, 20)} {item.rsplit(' ', 1)[0]} other {words(401, 20)}" for item in items] + items
    benchmark = spark.createDataFrame(list(enumerate(items, 1)), "item_id long, text string")
    found = decontamination.find_leaks(documents(spark, texts), benchmark).collect()
    assert {(r["doc_id"], r["item_id"]) for r in found} == {(n, n) for n in range(4, 8)} | {(14 + n, n) for n in range(1, 8)}
    assert all(r["edits"] == 0 for r in found)


def test_allowed_edits_leave_words_to_search_by():
    """However evenly the edits are spread, some words in a row stay as they are."""
    for n in range(1, 60):
        edits, size = decontamination.allowed_edits(n), decontamination.gram_words(n)
        spread = [(i + 1) * (n - edits) // (edits + 1) - i * (n - edits) // (edits + 1) for i in range(edits + 1)]
        assert size == min(4, max(spread))


def test_neighbours_agree_with_brute_force(spark, sf001):
    table = spark.read.parquet(f"{sf001}/embeddings.parquet")
    odd = spark.createDataFrame([(900001, None), (900002, [0.0] * 64), (900003, [float("nan")] * 64)], "vec_id long, embedding array<float>")
    rows = table.toPandas()
    x, ids = np.array(rows["embedding"].tolist(), dtype=float), rows["vec_id"].to_numpy()
    got = neighbours.nearest_neighbours(table.select("vec_id", "embedding").union(odd), F.col("vec_id") % 20 == 0).toPandas()
    hits = 0
    for q in np.flatnonzero(ids % 20 == 0):
        scores = x @ x[q]
        true = [i for i in np.lexsort((ids, -scores)) if i != q][:20]
        hits += len(set(ids[true]) & set(got[got["query_id"] == ids[q]]["vec_id"]))
    assert len(got) == 20 * (ids % 20 == 0).sum() and hits >= 0.9 * len(got)


def test_all_leaves_give_the_exact_neighbours_whatever_the_tiles(spark, monkeypatch):
    rng = np.random.default_rng(5)
    x = rng.integers(-3, 4, (900, 6)).astype(float)  # small whole numbers: many equal scores and vectors
    x[0] = 1
    rows = [(i, v) for i, v in enumerate(x.tolist())]
    table = spark.createDataFrame(rows + rows[:50], "vec_id long, embedding array<double>").withColumn("leaf", F.lit("x"))
    monkeypatch.setattr(neighbours, "LEAF_VECTORS", 60)
    monkeypatch.setattr(neighbours, "TILE_VALUES", 6 * 50)
    monkeypatch.setattr(neighbours, "SLICE_QUERIES", 7)
    got = neighbours.nearest_neighbours(table, F.col("vec_id") % 20 == 0, k=9, recall=1.0).toPandas()
    used = np.flatnonzero(x.any(axis=1))
    hits = 0
    for q in [i for i in used if i % 20 == 0]:
        scores = x[used] @ x[q]
        true = [(int(used[i]), scores[i]) for i in np.lexsort((used, -scores)) if used[i] != q][:9]
        part = got[got["query_id"] == q].sort_values("rank")
        hits += list(zip(part["vec_id"], part["score"])) == true
    assert hits == sum(i % 20 == 0 for i in used)


def test_no_vectors_have_no_neighbours(spark):
    none = spark.createDataFrame([], "vec_id long, embedding array<float>")
    assert neighbours.nearest_neighbours(none, F.col("vec_id") == 1).count() == 0


def test_equal_vectors_are_ordered_by_id(spark):
    rows = [(i, [1.0, 0.0]) for i in range(50)]
    got = neighbours.nearest_neighbours(spark.createDataFrame(rows, "vec_id long, embedding array<float>"), F.col("vec_id") == 3)
    assert [r["vec_id"] for r in got.orderBy("rank").collect()] == [i for i in range(21) if i != 3]


def test_licence_text_matches_whatever_its_case_and_spelling(spark):
    known = licences.known_licences(spark)
    mit = known.where("license_id = 'MIT'").first()["text"].upper().replace("SUBLICENSE", "SUB-LICENCE")
    docs = documents(spark, [mit, "x\nreleased under the MIT licence", mit + " not", None, ""])
    got = {(r["doc_id"], r["scope"], r["line"], r["license_id"]) for r in licences.scan_licences(docs, known).collect()}
    assert got == {(1, "document", 0, "MIT"), (2, "line", 2, "MIT")}


def test_whole_licences_match_whatever_their_title_and_line_breaks(spark):
    known = licences.known_licences(spark)
    full = {p.stem: p.read_text("utf-8") for p in licences.LICENCE_FOLDER.glob("*.txt")}
    assert {"Apache-2.0", "GPL-2.0", "GPL-3.0", "LGPL-2.1", "LGPL-3.0", "MPL-2.0", "CC0-1.0", "CC-BY-SA-4.0"} <= set(full)
    mit = full["MIT"].partition("\n")[2]
    texts = [(name, text) for name, text in full.items()]
    texts += [("MIT", "The MIT License (MIT)\n=====\n" + mit), ("MIT", mit), ("MIT", mit[mit.index("Permission") :])]
    texts += [("BSD-2-Clause", full["BSD-2-Clause"].replace("holders>", "holders>\nAll rights reserved.", 1))]
    for name in ("Apache-2.0", "GPL-2.0"):
        terms = full[name][: full[name].index("END OF TERMS")]
        *head, body = terms.split("\n\n", 3)
        texts += [(name, terms), (name, "\n\n".join([*head, *textwrap.wrap(body, 50)]))]
    texts.append(("GPL-2.0", full["GPL-2.0"].replace("51 Franklin Street, Fifth Floor", "59 Temple Place, Suite 330")))
    found = licences.scan_licences(documents(spark, [t for _, t in texts], 0), known).where("scope = 'document'").collect()
    assert sorted((r["doc_id"], r["license_id"]) for r in found) == [(i, name) for i, (name, _) in enumerate(texts)]


def test_signatures_estimate_weighted_similarity():
    rng = np.random.default_rng(3)
    runs = np.sort(rng.integers(0, 1 << 62, 300, dtype=np.uint64))
    found, true = [], []
    for _ in range(30):
        runs = runs + np.uint64(1)
        a = rng.integers(1, 12, 300)
        b = np.where(rng.random(300) < 0.4, rng.integers(1, 12, 300), a)
        s = near_duplicates.signatures([(runs, a), (runs, b)])
        found.append((s[0] == s[1]).mean())
        true.append(np.minimum(a, b).sum() / np.maximum(a, b).sum())
    assert abs(np.mean(found) - np.mean(true)) < 0.02


def test_near_duplicates_share_a_class(spark):
    base = words(7, 200).split()
    copies = [" ".join([*base[: 20 * i], "changed", *base[20 * i + 1 :]]) for i in range(1, 6)]
    docs = documents(spark, [" ".join(base), *copies, " ".join(base), words(8, 200), None, ""])
    got = {r["doc_id"]: r["class_id"] for r in near_duplicates.duplicate_classes(docs).collect()}
    assert got == {**dict.fromkeys(range(1, 8), 1), 8: 8, 9: 9, 10: 10}


def test_classes_equal_those_of_all_pairs(spark, monkeypatch):
    monkeypatch.setattr(near_duplicates, "BLOCK_DOCUMENTS", 7)
    rng, texts = np.random.default_rng(11), []
    for family in range(3):
        base = words(50 + family, 150).split()
        for _ in range(25):
            text = list(base)
            for at in rng.integers(0, 150, rng.integers(1, 7)):
                text[at] = f"w{rng.integers(1000)}"
            texts.append(" ".join(text))
    runs = near_duplicates.Runs()
    bags = [np.sort(runs.of(t)) for t in texts]
    root = list(range(len(texts)))
    for i, a in enumerate(bags):
        for j in range(i):
            if root[i] != root[j] and near_duplicates.bag_similarity(a, bags[j]) >= near_duplicates.SIMILARITY:
                low, high = sorted((root[i], root[j]))
                root = [low if r == high else r for r in root]
    got = near_duplicates.duplicate_classes(documents(spark, texts, 0)).orderBy("doc_id").collect()
    assert [r["class_id"] for r in got] == root and 3 < len(set(root)) < len(texts)


def test_links_join_to_components(spark):
    chain = [(i, i + 1) for i in range(1, 12)] + [(20, 21), (21, 22), (22, 20)]
    got = {r["id"]: r["root"] for r in near_duplicates.connected(spark.createDataFrame(chain, "a long, b long")).collect()}
    assert all(got.get(i, i) == 1 for i in range(1, 13)) and got[21] == got[22] == 20


@pytest.mark.parametrize("empty", [False, True])
def test_stages_take_odd_rows_and_empty_tables(spark, sf001, odd_documents, empty):
    docs = odd_documents.limit(0) if empty else odd_documents
    for name, stage in corpus_pipeline.STAGES[:-1]:
        out = stage(spark, docs, sf001)
        assert set(out.columns) == set(docs.columns), name
        ids = [r["doc_id"] for r in out.select("doc_id").collect()]
        assert set(ids) == (set() if empty else {None, 1, 2, 3, 4, 5}), name
        assert name != "near_duplicates" or len(ids) == len(set(ids))
    assert (corpus_pipeline.pack_sequences(spark, docs, sf001).count() == 0) == empty


def test_documents_without_an_id_pass_no_stage_unseen(spark, sf001):
    item = spark.read.parquet(f"{sf001}/benchmark.parquet").where("length(text) > 80").first()["text"]
    whole, passage = words(40, 120), words(41, 80)
    rows = [(None, whole), (7, whole), (None, whole), (8, words(42, 60) + " " + passage),
            (None, words(43, 60) + " " + passage), (None, words(44, 50) + " " + item), (None, words(45, 50)), (None, None)]
    docs = spark.createDataFrame([(i, t, "en", "site", None) for i, t in rows], DOCUMENT)
    once = corpus_pipeline.drop_near_duplicates(spark, docs, sf001).collect()
    assert [r["doc_id"] for r in once if r["text"] == whole] == [7] and len(once) == len(rows) - 2
    cut = {r["text"] for r in corpus_pipeline.cut_repeated_passages(spark, docs, sf001).collect()}
    assert sum(passage[-60:] in t for t in cut if t) == 1
    clean = corpus_pipeline.drop_benchmark_leaks(spark, docs, sf001).collect()
    assert len(clean) == len(rows) - 1 and not any(item in (r["text"] or "") for r in clean)
    assert sorted(r["doc_id"] for r in clean if r["doc_id"] is not None) == [7, 8]


def test_documents_keep_a_missing_id_when_no_larger_one_is_left(spark, sf001):
    docs = spark.createDataFrame([(2**63 - 1, "a", "en", "s", 1), (None, "b", "en", "s", 1)], DOCUMENT)
    out = corpus_pipeline.drop_near_duplicates(spark, docs, sf001).collect()
    assert {r["doc_id"] for r in out} == {2**63 - 1, None}


def test_few_candidates_do_not_shuffle_all_texts(spark):
    rows = spark.range(100).selectExpr("id", "cast(id as string) as text")
    # Spark cannot tell beforehand that only three ids are left.
    few = spark.range(10**7).where("id % 4000000 = 7").select("id")
    chosen = near_duplicates._only(rows, few)
    plan = chosen._jdf.queryExecution().executedPlan().toString()
    assert "BroadcastHashJoin" in plan and "Exchange hashpartitioning" not in plan
    assert [r.id for r in chosen.collect()] == [7]
