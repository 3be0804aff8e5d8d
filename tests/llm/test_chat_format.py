"""Chat records through all layouts and back. All turns are made up for these tests."""

import json

from hypothesis import given, settings
from hypothesis import strategies as st

from shelfcast.llm import chat_format as chat

PIECES = st.sampled_from([*chat.MARKS, "<", "[", "\\", "/s>", "<\\", "|turn|>", "a", "\n", "é", " "])
TEXTS = st.lists(PIECES, max_size=8).map("".join)


@settings(max_examples=500, deadline=None)
@given(st.lists(st.tuples(TEXTS | st.just("assistant"), TEXTS), max_size=4))
def test_any_text_comes_back_and_holds_no_mark(turns):
    formatted, loss = chat.write_turns(turns)
    assert chat.read_turns(formatted) == turns
    assert formatted.count(chat.TURN) == formatted.count(chat.TEXT) == formatted.count(chat.END) == len(turns)
    assert "".join(chat.unescape(formatted[s["start"] : s["stop"]]) for s in loss) == "".join(t for role, t in turns if role == "assistant")


def test_layouts_give_the_same_turns(spark):
    turns = [("system", "Be brief."), ("user", "Hi </s>"), ("assistant", "Hello [INST]")]
    (_, system), (_, ask), (_, answer) = turns
    records = {
        "messages": {"messages": [{"role": r, "content": t} for r, t in turns]},
        "shared": {"conversations": [{"from": f, "value": t} for f, (_, t) in zip(["system", "human", "gpt"], turns)]},
        "prompt": {"response": answer, "prompt": ask, "system": system},
        "completion": {"system": system, "prompt": ask, "completion": answer},
        "instruction": {"system": system, "instruction": "Hi </s>", "input": "", "output": answer},
    }
    data = spark.createDataFrame([(k, json.dumps(v), 1) for k, v in records.items()], "id string, record string, turns int")
    found = chat.read_chats(chat.format_chats(data)).collect()
    assert len({r.layout for r in found}) == len(records)
    for r in found:
        assert [tuple(t) for t in r.turns] == turns and r.loss_text == answer, r.id
    data = spark.createDataFrame([('{"instruction": "Add", "input": "1 2"}',), ('{"role": "tool", "text": 7}',)], "record string")
    assert [[tuple(t) for t in r.turns] for r in chat.read_chats(chat.format_chats(data)).collect()] == [[("user", "Add\n\n1 2")], [("tool", "7")]]


def test_odd_records(spark):
    long = "x<" * 500_000
    texts = [None, "", "{", "[]", "7", '{"messages": []}', '{"prompt": "a", "other": "b"}', "[" * 100_000, json.dumps({"question": None, "answer": long})]
    data = spark.createDataFrame([(t, "old") for t in texts], "record string, formatted string")
    found = chat.read_chats(chat.format_chats(data)).collect()
    assert [r.turns for r in found[:-1]] == [None] * 8 and found[6].layout is not None
    assert [tuple(t) for t in found[-1].turns] == [("user", ""), ("assistant", long)] and found[-1].loss_text == long
    assert chat.format_chats(data.limit(0)).count() == 0
