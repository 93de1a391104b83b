import random

from hypothesis import given, settings
from hypothesis import strategies as st

from calltrail.llm.chat_format import Template, fold_events, format_chats, read_chats

SCHEMA = "conv_id long, seq long, kind string, message long, role string, text string"

#: Pieces that look like control strings when put together.
PIECES = st.lists(st.sampled_from(["<", "</", "</s>", "[", "[INST]", "[/INST]", "/INST]", "INST]", "\\", "s>", "x", "\n", "é🎉", " "]), max_size=12).map("".join)


@settings(max_examples=400, deadline=None)
@given(st.lists(st.tuples(st.one_of(st.sampled_from(["user", "assistant", "system", ""]), PIECES), PIECES), max_size=5))
def test_rendered_texts_read_back(messages):
    template = Template()
    text, spans = template.render(messages)
    assert template.read(text) == messages
    assert [template.unescape(text[start:end]) for start, end in spans] == [body for role, body in messages if role == "assistant"]


def test_ordinary_text_is_not_changed():
    assert Template().render([("user", "a \\ b [x] </p>"), ("assistant", "")])[0] == "[INST]user[/INST]a \\ b [x] </p></s>[INST]assistant[/INST]</s>"


def test_events_fold_into_final_messages():
    log = [(1, "open", 1, "user", "Hel"), (2, "delta", 1, None, "lo"), (2, "delta", 1, None, "lo"), (3, "open", 2, "assistant", None),
           (4, "delta", 2, None, "No."), (5, "open", 3, "user", "What?"), (6, "regenerate", 2, None, None), (7, "delta", 2, None, "Yes."),
           (8, "edit", 1, None, "Hello!"), (9, "delta", 9, None, "nowhere"), (10, "unknown", 1, None, "x")]
    assert fold_events(iter(log)) == [("user", "Hello!"), ("assistant", "Yes.")]


def test_conversations_come_back_from_shuffled_logs(spark):
    draw = random.Random(5)
    events, expected = [], {}
    for conversation in [None, *range(30)]:
        # Made-up chats whose texts stream in pieces.
        messages = [(draw.choice(["user", "assistant"]), "".join(draw.choices(["a ", "</s>", "[INST]", "é"], k=draw.randint(0, 9)))) for _ in range(draw.randint(1, 5))]
        seq = 0
        for number, (role, text) in enumerate(messages):
            for kind, piece in [("open", None), *(("delta", text[i:i + 4]) for i in range(0, len(text), 4))]:
                events.append((conversation, seq, kind, number, role, piece))
                seq += 1
        expected[conversation] = messages
    events += draw.sample(events, 40)
    draw.shuffle(events)
    found = read_chats(format_chats(spark.createDataFrame(events, SCHEMA).repartition(5))).collect()
    assert {row.conv_id: [tuple(m) for m in row.messages] for row in found} == expected and len(found) == len(expected)
    for row in found:
        assert row.learned == "".join(text for role, text in expected[row.conv_id] if role == "assistant")


def test_empty_log(spark):
    assert read_chats(format_chats(spark.createDataFrame([], SCHEMA))).collect() == []
