import random

import numpy as np

from calltrail.llm.periodic_runs import find_periodic_runs, find_runs


def runs_by_hand(words):
    """Brute force: every maximal stretch of every period, smallest period first."""
    found = {}
    for period in range(1, len(words) // 4 + 1):
        at = 0
        while at + period < len(words):
            start = at
            while at + period < len(words) and words[at] == words[at + period]:
                at += 1
            if at + period - start >= max(6, 4 * period):
                found.setdefault((start, at + period), period)
            at += 1
    return sorted((start, end - start, period) for (start, end), period in found.items())


def made_up_words(draw):
    words = [draw.randrange(draw.choice([1, 2, 3, 5, 30])) for _ in range(draw.randint(0, 200))]
    for _ in range(draw.randint(0, 3) if words else 0):
        start = draw.randrange(len(words))
        period = draw.randint(1, 1 + (len(words) - start) // 3)
        for i in range(start, min(len(words), start + draw.randint(0, 200))):
            words[i] = words[start + (i - start) % period]
    return words


def test_runs_equal_brute_force():
    draw = random.Random(12)
    for _ in range(1500):
        words = made_up_words(draw)
        assert find_runs(np.array(words, np.int64)) == runs_by_hand(words), words


def test_every_period_is_found_wherever_it_starts():
    for period in [*range(1, 34), 85, 86, 170, 171]:
        for start in range(0, 2 * period, max(1, period // 4)):
            length = max(6, 4 * period)
            words = np.arange(start + length + 7) + 1000
            words[start:start + length] = np.arange(length) % period
            assert find_runs(words) == [(start, length, period)]


def test_long_text_of_one_word_is_one_run():
    assert find_runs(np.zeros(50_000, np.int64)) == [(0, 50_000, 1)]


def test_texts_lose_their_later_rounds(spark, odd_texts):
    draw = random.Random(13)
    made = [(100 + i, " ".join(f"w{w}" for w in made_up_words(draw)), "x") for i in range(60)]
    rows = odd_texts.union(spark.createDataFrame(made, odd_texts.schema)).withColumnRenamed("source", "Runs")
    found = find_periodic_runs(rows.repartition(3)).collect()
    assert len(found) == rows.count()
    for row in found:
        words = (row.text or "").encode().split()
        expected = runs_by_hand(words) if len(words) < 3000 else [(0, 5000, 1)]
        assert [tuple(run) for run in row.runs] == expected
        gone = {i for start, length, period in expected for i in range(start + period, start + length)}
        assert row.collapsed.encode() == b" ".join(word for i, word in enumerate(words) if i not in gone)


def test_empty_table(spark):
    assert find_periodic_runs(spark.createDataFrame([], "doc_id long, text string")).collect() == []
