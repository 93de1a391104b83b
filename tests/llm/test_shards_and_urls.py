import random
import re
from collections import defaultdict

from pyspark.sql import functions as F

from calltrail.llm.byte_shards import shard_by_bytes
from calltrail.llm.url_rules import mine_url_rules, url_verdicts


def by_shard(rows):
    found = defaultdict(list)
    for r in rows:
        found[r.shard].append(r)
    return found


def test_shards_are_nearly_equal_and_slots_gapless(spark):
    rows = spark.range(4000).select((F.col("id") * F.col("id") - 5000).alias("key"), (F.col("id") % 97 + 1).alias("size"), F.lit(1).alias("slot"))
    for piece_bytes in (1 << 30, 3000):
        shards = by_shard(shard_by_bytes(rows, "key", "size", 16, piece_bytes).collect())
        sizes = [sum(r["size"] for r in shards[s]) for s in range(16)]
        assert sorted(shards) == list(range(16)) and max(sizes) - min(sizes) <= 2 * 97
        last = None
        for s in range(16):
            inside = sorted(shards[s], key=lambda r: r.slot)
            assert [r.slot for r in inside] == list(range(len(inside)))
            keys = [r.key for r in inside]
            assert keys == sorted(keys) and (last is None or keys[0] > last)
            last = keys[-1]


def test_odd_keys_and_empty_tables(spark):
    rows = spark.createDataFrame([(None, 5), (None, 5), (3, 1), (3, 1), (3, None)], "key long, size long")
    placed = shard_by_bytes(rows, "key", "size", 4).collect()
    assert len(placed) == 5
    for inside in by_shard(placed).values():
        assert sorted(r.slot for r in inside) == list(range(len(inside)))
    assert shard_by_bytes(rows.limit(0), "key", "size", 4).count() == 0


RULES = [("com/", "allow"), ("example.com/en/", "block"), ("net/es/", "block")]


def plain(url):
    m = re.match(r"(?s).*?://([^/?#]*)([^?#]*)", url or "")
    host, path = (re.sub("[A-Z]", lambda x: x[0].lower(), m[1]), m[2]) if m else ("", "")
    fits = [(rule, v) for rule, v in RULES for h, _, p in [rule.partition("/")]
            if (host == h or host.endswith("." + h)) and path.startswith("/" + p)]
    return host, path, max(fits, key=lambda x: len(x[0]), default=None)


def test_listed_rules_and_parts_of_urls(spark):
    urls = ["http://A.Example.com/en/1?x=/y", "https://example.com/EN/", "http://example.com", "ftp://x.net/es/#a", "no scheme", "", None,
            "http://É.net/es", "http://user@b.net/es/x://y", "://com/", "http://ample.com/en/", "http://x.com?en://z/", "http://x.com?en://z/"]
    rows = spark.createDataFrame([(i, u, "old") for i, u in enumerate(urls)], "page_id long, url string, verdict string")
    none = spark.createDataFrame([], "tokens array<string>, confidence double, support double")
    found = {r.page_id: r for r in url_verdicts(rows, RULES, none).collect()}
    assert len(found) == len(urls)
    for i, url in enumerate(urls):
        host, path, rule = plain(url)
        assert (found[i].host, found[i].path, found[i].rule, found[i].verdict) == (host, path, *(rule or (None, "allow"))), url


def test_mined_combinations_block_unseen_urls(spark):
    rows = [(f"http://h{i}.org/{a}/{b}/{i}", a == "win" and b == "now") for i in range(60) for a in ("win", "read") for b in ("now", "later")]
    labelled = spark.createDataFrame([*rows, (None, True), ("http://x.org/", None)], "url string, blocked boolean")
    rules = mine_url_rules(labelled, min_support=0.05)
    assert [r.tokens for r in rules.collect()] == [["path:now", "path:win"]]
    pages = spark.createDataFrame([("http://new.org/win/now/",), ("http://new.org/win/later/",), (None,)], "url string")
    assert {r.url: r.verdict for r in url_verdicts(pages, [], rules).collect()} == {
        "http://new.org/win/now/": "block", "http://new.org/win/later/": "allow", None: "allow"}


def test_rules_hold_on_labels_they_have_not_seen(spark):
    draw = random.Random(6)
    for size in (600, 4000):
        rows = []
        for i in range(size):  # made-up pages: a quarter is blocked by chance, and nearly all with "bets"
            bets = i % 20 < 2
            words = [draw.choice("abcdefgh") + draw.choice("stuvw") for _ in range(3)] + ["bets"] * bets
            rows.append((f"http://{draw.choice('abcdefgh')}.org/{'/'.join(words)}/{i}", draw.random() < (0.97 if bets else 0.25), bets, i % 40 < 20))
        pages = spark.createDataFrame(rows, "url string, blocked boolean, bets boolean, seen boolean")
        rules = mine_url_rules(pages.where("seen"))
        found = url_verdicts(pages.where("not seen"), [], rules).groupBy("bets", "verdict").count().collect()
        assert {(r.bets, r.verdict) for r in found} == {(True, "block"), (False, "allow")}
