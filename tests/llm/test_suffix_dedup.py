import random

from pyspark.sql import functions as F

from calltrail.llm import suffix_dedup, tally
from calltrail.llm.suffix_dedup import LENGTH, remove_repeats


def cleaned(rows):
    """Brute force: a dictionary of every string seen so far."""
    seen, out = set(), []
    for key, text in sorted(rows, key=lambda r: r[0]):
        data = (text or "").encode()
        gone = [False] * len(data)
        for i in range(len(data) - LENGTH + 1):
            if data[i:i + LENGTH] in seen:
                gone[i:i + LENGTH] = [True] * LENGTH
            seen.add(data[i:i + LENGTH])
        spans = sum(g and not before for g, before in zip(gone, [False, *gone]))
        out.append((key, len(data), sum(gone), spans, bytes(b for b, g in zip(data, gone) if not g)))
    return out


def found(spark, rows):
    table = spark.createDataFrame(rows, "doc_id long, text string").repartition(3)
    return sorted((r.doc_id, r.n_bytes, r.n_removed, r.n_spans, bytes(r.kept_bytes)) for r in remove_repeats(table).collect())


def test_removed_bytes_equal_brute_force(spark, odd_texts, documents):
    rows = [(i, r.text) for i, r in enumerate(odd_texts.collect())]
    draw = random.Random(3)
    passages = ["".join(draw.choices("abcdé \n", k=n)) for n in (90, 99, 100, 101, 180, 400)]
    for i in range(60):  # made-up texts around shared passages, some cut, some joined, some with a period
        parts = [draw.choice(passages)[draw.choice((0, 0, 5)):] for _ in range(draw.randint(1, 3))]
        parts.append("".join(draw.choices("xyz", k=draw.randint(0, 80))))
        parts.append("ab c"[:draw.randint(1, 4)] * draw.choice((0, 0, 26, 60)))
        draw.shuffle(parts)
        rows.append((100 + i, "".join(parts)))
    assert found(spark, rows) == cleaned(rows)
    rows = [(r.doc_id, r.text) for r in documents.collect()]
    assert found(spark, rows) == cleaned(rows)


def test_an_anchor_with_many_strings_is_dealt_out(spark, monkeypatch):
    draw, most, scan = random.Random(4), [], suffix_dedup._scanned

    def watched(stretches):
        most.append(stretches.groupBy("anchor").agg(F.sum("n").alias("n")).agg(F.max("n")).first()[0] or 0)
        return scan(stretches)

    monkeypatch.setattr(suffix_dedup, "_scanned", watched)
    monkeypatch.setattr(suffix_dedup, "_CROWD", 500, raising=False)
    line = "".join(draw.choices("abcdefgh ", k=110))
    rows = []
    for i in range(80):  # made-up texts around one line, whole or cut, some with a period
        before, after = ("".join(draw.choices("uvwxyz", k=draw.choice((1, 60)))) for _ in range(2))
        rows.append((i, before + line[draw.choice((0, 0, 9)):] + after + "ab c" * draw.choice((0, 0, 40))))
    assert found(spark, rows) == cleaned(rows)
    assert max(most) <= 500


def test_nothing_to_remove(spark):
    rows = [(1, None), (2, ""), (3, "short"), (4, "short")]
    assert found(spark, rows) == cleaned(rows)
    assert remove_repeats(spark.createDataFrame([], "doc_id long, text string")).count() == 0
    nameless = spark.createDataFrame([(None, "x" * 300)] * 2, "doc_id long, text string")
    assert [r.n_removed for r in remove_repeats(nameless).collect()] == [0, 0]


def test_parts_of_a_tally_with_few_places_take_little_room():
    part = bytearray(1 << 18)
    part[5::4096] = b"\x03" * len(part[5::4096])
    row = tally._row(7, bytes(part))
    assert row.nbytes < len(part) // 20
    assert tally._unpacked(row.column("data")[0].as_py(), len(part)).to_pybytes() == part
