import itertools
import random
import re
from html import unescape

from pyspark.sql import functions as F

from calltrail.llm.article_text import extract_articles
from calltrail.llm.decontamination import MASKS, choose_masks, flag_contaminated, least_spoiling
from calltrail.llm.toxicity_chain import train_toxicity_chain


def test_articles_of_odd_and_real_pages(spark, data_root):
    article = "<article><h1>Title &amp; more</h1><p>One\n  long sentence about things.<p>Another one, with <b>bold</b> text.</article>"
    pages = {"full": f"<nav><li><a>Home</a></nav>{article}<section class='comments'><p>Nice read, thanks a lot.</p></section>",
             "script": "<script>var a='<p>no</p>'</script>", "null": None, "empty": "", "cut": "<article><p>Text without an end, &am"}
    rows = spark.createDataFrame([(k, v, "old") for k, v in pages.items()], "kind string, html string, text string")
    found = {r.kind: r.text for r in extract_articles(rows).collect()}
    assert found["full"] == "Title & more\n\nOne long sentence about things.\n\nAnother one, with bold text."
    assert found["script"] == found["null"] == found["empty"] == ""
    for r in extract_articles(spark.read.parquet(f"{data_root}/sf0.001/pages.parquet")).collect():
        inside = re.search("<article>(.*?)</article>", r.html, re.S)[1]
        blocks = (" ".join(unescape(re.sub("</?b>", "", b.replace("<br>", " "))).split()) for b in re.split("</?(?:p|h1)>", inside))
        assert r.text == "\n\n".join(b for b in blocks if b)


def test_passages_with_replaced_words_are_found(spark):
    words = [f"term{i}" for i in range(40)]
    changed = ["other" if i % 9 == 4 else w for i, w in enumerate(words)]
    texts = [(1, "before " * 7 + " ".join(words).upper()), (2, "x, " + ", ".join(changed) + " y"), (3, " ".join(words[::-1])),
             (4, " ".join(words[:9])), (5, None), (None, " ".join(words)), (6, "")]
    items = spark.createDataFrame([(7, " ".join(words)), (8, "too short"), (9, None)], "item_id long, text string")
    found = {r.doc_id: r.benchmark_items for r in flag_contaminated(spark.createDataFrame(texts, "doc_id long, text string"), items).collect()}
    assert found == {1: [7], 2: [7], 3: [], 4: [], 5: [], None: [7], 6: []}


def test_short_items_are_found_at_every_place_up_to_the_last_accepted_word(spark):
    draw = random.Random(5)
    items = [(n, " ".join(f"w{n}x{i}" for i in range(n))) for n in range(10, 24)]
    texts, expected = [], {}
    for n, item in items:
        for shift in range(4):
            for extra in (0, 0, 0, 1):  # one more replaced word than accepted must not count
                words = item.split()[:20]
                for i in draw.sample(range(len(words)), len(words) // 5 + extra):
                    words[i] = "other"
                expected[len(texts)] = [] if extra else [n]
                texts.append((len(texts), " ".join(["before"] * shift + words + ["after"] * 3)))
        words = item.split()[:20]
        spread = ["other" if i % 4 == 3 and i < 4 * (len(words) // 5) else w for i, w in enumerate(words)]
        expected[len(texts)] = [n]
        texts.append((len(texts), "before " + " ".join(spread)))
    found = flag_contaminated(spark.createDataFrame(texts, "doc_id long, text string"), spark.createDataFrame(items, "item_id long, text string"))
    assert {r.doc_id: r.benchmark_items for r in found.collect()} == expected


def test_masks_hit_every_accepted_choice_of_replaced_words():
    masks = choose_masks(10, 20, 0.8)
    assert all(len(mask) == 4 and mask[-1] > 3 for mask in masks)
    for width in range(10, 21):
        for replaced in itertools.combinations(range(width), width // 5):
            assert any(not {at + shift for at in mask} & set(replaced) for mask in masks for shift in range(width - mask[-1])), replaced


def test_least_number_of_spoiling_words_equals_brute_force():
    for masks in MASKS:
        for width in range(1, 11):
            spoiled = next(n for n in range(width + 1) for replaced in itertools.combinations(range(width), n)
                           if all({at + shift for at in mask} & set(replaced) for mask in masks for shift in range(width - mask[-1])))
            assert least_spoiling(masks, width) == spoiled


def test_short_items_empty_tables_and_clashing_names(spark):
    items = spark.createDataFrame([(1, "just four words here"), (1, "just four words here"), (2, None)], "item_id long, text string")
    texts = spark.createDataFrame([(5, "it says just four words here.", "x"), (5, "it says just four words here.", "x"), (6, None, None)],
                                  "doc_id long, text string, contaminated string")
    found = flag_contaminated(texts, items, least_words=4).collect()
    assert sorted((r.doc_id, r.contaminated, r.benchmark_items) for r in found) == [(5, True, [1]), (5, True, [1]), (6, False, [])]
    assert not any(r.contaminated for r in flag_contaminated(texts, items).collect())
    assert flag_contaminated(texts.limit(0), items).collect() == []
    assert [r.benchmark_items for r in flag_contaminated(texts, items.limit(0)).collect()] == [[], [], []]


def test_chain_finds_toxic_texts_it_has_not_seen(spark, data_root):
    documents, labels = (spark.read.parquet(f"{data_root}/sf0.1/{t}.parquet") for t in ("documents", "labels"))
    rows = documents.select("doc_id", "text").join(labels.withColumn("low", 1 - F.col("quality")), "doc_id")
    seen = F.pmod("doc_id", F.lit(4)) > 0
    chain = train_toxicity_chain(rows.where(seen), ["low", "toxic"])
    found = chain.score(rows.where(~seen).withColumnRenamed("toxic", "label")).groupBy("label", "toxic").count().collect()
    count = {(r.label, r.toxic): r["count"] for r in found}
    assert count[1, True] > 0.75 * (count[1, True] + count.get((1, False), 0))
    assert count.get((0, True), 0) < 0.02 * count[0, False]
