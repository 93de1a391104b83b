import random
import re

from calltrail.llm.jaccard_join import similar_groups
from calltrail.operators.components import connected_groups


def shingles(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    return {tuple(words[i:i + 5]) for i in range(max(1, len(words) - 4))} if words else set()


def components(rows):
    """Brute force: every pair of texts, then the smallest key of each group."""
    sets = [shingles(text) for _, text in rows]
    group = list(range(len(rows)))

    def root(i):
        while group[i] != i:
            i = group[i]
        return i

    for i in range(len(rows)):
        for j in range(i):
            if sets[i] and 100 * len(sets[i] & sets[j]) >= 80 * len(sets[i] | sets[j]):
                group[root(i)] = root(j)
    least = {}
    for i, (key, _) in enumerate(rows):
        if key is not None:
            least[root(i)] = min(key, least.get(root(i), key))
    return sorted((str(key), len(sets[i]), str(least.get(root(i)) if sets[i] else key)) for i, (key, _) in enumerate(rows))


def found(spark, rows):
    table = spark.createDataFrame(rows, "doc_id long, text string").repartition(3)
    return sorted((str(r.doc_id), r.n_shingles, str(r.component_id)) for r in similar_groups(table).collect())


def test_components_equal_all_pairs(spark, odd_texts):
    draw = random.Random(11)
    words = [f"w{i}" for i in range(400)]
    rows = [(r.doc_id, r.text) for r in odd_texts.collect()]
    for group in range(6):  # made-up copies with more and more changed words, some only alike through others
        base = draw.choices(words, k=draw.choice((8, 60, 150)))
        for copy in range(25):
            text = list(base)
            for _ in range(draw.randint(0, 4)):
                text[draw.randrange(len(text))] = draw.choice(words)
            rows.append((1000 * group + copy + 100, draw.choice((" ", "  \n")).join(text).title()))
            base = text if group % 2 else base
    assert found(spark, rows) == components(rows)


def test_documents_equal_all_pairs(spark, documents):
    rows = [(r.doc_id, r.text) for r in documents.collect()]
    assert found(spark, rows) == components(rows)


def test_nothing_to_link(spark):
    assert found(spark, [(1, None), (2, ""), (3, "alone here")]) == [("1", 0, "1"), ("2", 0, "2"), ("3", 1, "3")]
    assert similar_groups(spark.createDataFrame([], "doc_id long, text string")).count() == 0


def test_groups_of_a_long_chain_and_a_star(spark):
    edges = [(i, i + 1) for i in range(100, 140)] + [(7, i) for i in range(20, 60)] + [(3, 3)]
    groups = {r.node: r.group for r in connected_groups(spark.createDataFrame(edges, "a long, b long")).collect()}
    assert groups == {**{i: 100 for i in range(100, 141)}, **{i: 7 for i in (7, *range(20, 60))}}
