import re
from collections import Counter

from calltrail.llm.line_cleaning import clean_lines, quality_verdicts, text_statistics

WORD = re.compile(r"[^\x20\x09-\x0D]+")


def counted(text):
    text = text or ""
    words = WORD.findall(text)
    runs = [tuple(words[i:i + 5]) for i in range(len(words) - 4)]
    often = Counter(runs)
    repeated = {i + k for i, run in enumerate(runs) if often[run] > 1 for k in range(5)}
    lines = [line for line in text.split("\n") if WORD.search(line)]
    return (len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)), len(lines) - len(set(lines)), len(repeated))


def test_statistics_equal_a_plain_count(odd_texts, documents):
    for texts in (odd_texts, documents):
        rows = text_statistics(texts.withColumnRenamed("source", "n_words")).collect()
        assert len(rows) == texts.count()
        by_text = {r.text: (r.n_words, r.word_chars, r.n_symbols, r.n_dup_lines, r.n_repeat_words) for r in rows}
        for text, found in by_text.items():
            assert found == counted(text), (text or "")[:60]


def test_bad_lines_go_and_texts_that_lose_too_much_are_rejected(spark):
    good = "A plain sentence stands here, and it is long enough."
    texts = {
        "clean": f"{good}\n{good}", "menu": f"{good}\nHome | News | Sport | Contact\n{good}",
        "noise": "WIN!!! NOW!!! $$$ ### %%%\n***&&&***", "notice": f"{good}\nAll rights reserved.",
        "flat": " ".join(f"word{i}" for i in range(40)), "empty": "", "null": None,
    }
    rows = {r.kind: r for r in clean_lines(spark.createDataFrame(list(texts.items()), "kind string, text string")).collect()}
    assert rows["clean"].clean_text == texts["clean"] and rows["clean"].enough_left
    assert rows["menu"].clean_text == f"{good}\n{good}" and rows["menu"].n_failed_lines == 1 and rows["menu"].enough_left
    assert rows["notice"].clean_text == good and rows["notice"].enough_left
    assert [rows[k].enough_left for k in ("noise", "flat", "empty", "null")] == [False] * 4
    assert rows["null"].clean_text is None and rows["null"].n_lines == 0


def test_verdicts_agree_with_labels(spark, data_root):
    documents = spark.read.parquet(f"{data_root}/sf0.01/documents.parquet")
    labels = spark.read.parquet(f"{data_root}/sf0.01/labels.parquet")
    rows = quality_verdicts(documents).join(labels, "doc_id").select("kept", "quality", "n_words").where("n_words >= 10").collect()
    right = sum(r.kept == bool(r.quality) for r in rows)
    assert right / len(rows) > 0.9
    assert sum(r.kept for r in rows if r.quality) / sum(r.quality for r in rows) > 0.97


def test_empty_table(spark):
    assert quality_verdicts(spark.createDataFrame([], "doc_id long, text string")).count() == 0
