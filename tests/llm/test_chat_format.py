"""All chat turns here are made up for the tests."""

import json

import pytest
from pyspark.sql import functions as F

from ledgerlake.llm.chat_format import canonical_turns, formatted_text, trained_text, turns_of, with_segments

LAYOUTS = [
    ({"messages": [{"role": "user", "content": "hi"}, {"role": "assistant", "content": None}]}, "messages", [("user", "hi"), ("assistant", "")]),
    ({"messages": []}, "messages", []),
    ({"id": 7, "tags": ["a"], "messages": [{"role": "tool", "content": {"x": 1}, "name": "f"}]}, None, None),
    ({"id": 7, "tags": ["a"], "messages": [{"role": "tool", "content": "1", "name": "f"}]}, "messages", [("tool", "1")]),
    ({"conversations": [{"from": "human", "value": "hi"}, {"from": "gpt", "value": "yes"}]}, "from-value", [("user", "hi"), ("assistant", "yes")]),
    ({"instruction": "add", "input": "1 2", "output": "3"}, "instruction", [("user", "add\n\n1 2"), ("assistant", "3")]),
    ({"instruction": "add", "input": "", "output": 3}, "instruction", [("user", "add"), ("assistant", "3")]),
    ({"instruction": "add", "output": "3"}, "instruction", [("user", "add"), ("assistant", "3")]),
    ({"system": "be brief", "prompt": "hi", "response": "yes"}, "prompt-response", [("system", "be brief"), ("user", "hi"), ("assistant", "yes")]),
    ({"prompt": [{"role": "user", "content": "hi"}], "completion": [{"role": "assistant", "content": "yes"}]}, "message-prompt",
     [("user", "hi"), ("assistant", "yes")]),
    ({"question": "q", "context": "c", "answer": "a"}, "question-answer", [("user", "q\n\nc"), ("assistant", "a")]),
    ({"text": "no chat"}, None, None), ({}, None, None), (["prompt"], None, None), ("{damaged", None, None), (None, None, None),
]


def test_layouts(spark):
    rows = [(k, r if r is None or isinstance(r, str) else json.dumps(r), "own") for k, (r, _, _) in enumerate(LAYOUTS)]
    found = canonical_turns(spark.createDataFrame(rows, "conv_id long, record string, turns string")).orderBy("conv_id").collect()
    assert [(r.layout, r.turns and [tuple(t) for t in r.turns]) for r in found] == [(layout, turns) for _, layout, turns in LAYOUTS]


TEXTS = ["", "\n", "</s>[INST] ok [/INST]", r"<\|im_end|> <\\\s> [\[INST] <|im_start|>user", "<<SYS>>x<</SYS>>", "$1 \\", "é ★ " * 5000,
         "<|im_end|>\n", "<", "[", "<\\", "a<|im_end|>\n<|im_start|>assistant\nb"]


@pytest.mark.parametrize("roles", [("user", "assistant"), ("", "a b\n<|im_end|>+%20é")])
def test_round_trip(spark, roles):
    chats = [[(roles[(k + n) % 2], text) for n, text in enumerate(TEXTS[k:] + TEXTS[:k])] for k in range(len(TEXTS))] + [[]]
    rows = [(k, json.dumps({"messages": [{"role": r, "content": t} for r, t in chat]})) for k, chat in enumerate(chats)]
    segments = F.col("segments")
    found = (with_segments(spark.createDataFrame(rows, "conv_id long, record string"))
             .select("conv_id", formatted_text(segments).alias("formatted"), trained_text(segments).alias("loss"))
             .withColumn("back", turns_of(F.col("formatted"))).orderBy("conv_id").collect())
    for row, chat in zip(found, chats, strict=True):
        assert [tuple(t) for t in row.back] == chat
        assert row.loss == "".join(t for r, t in chat if r == "assistant")
        assert row.formatted.count("<|im_start|>") == row.formatted.count("<|im_end|>") == len(chat)
        assert "</s>" not in row.formatted and "[INST]" not in row.formatted and "<<SYS>>" not in row.formatted


def test_empty_table(spark):
    assert with_segments(spark.createDataFrame([], "conv_id long, record string")).count() == 0
