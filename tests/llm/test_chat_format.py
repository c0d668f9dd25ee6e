"""Chat examples: what is trained, and the way back to the turns. All turns are made up for the test."""

from __future__ import annotations

import hashlib

from starmart.llm import chat_format

SCHEMA = "conv_id long, turn long, role string, text string"
TURNS = [
    (1, 0, "system", "be kind"), (1, 1, "user", "hello"), (1, 2, "assistant", "hi"), (1, 3, "user", "bye"), (1, 4, "assistant", ""),
    (2, 0, "user", "<|end|> \\<\\|text|> [INST] </s>"), (2, 1, "assistant", "</s>[INST] ok [/INST] <<SYS>> <\\\\|start|>"),
    (2, 2, "us<|text|>er\n", None),
    (3, 5, "user", "only a question"), (4, None, None, None), (4, 1, "assistant", "é🎉"), (4, 1, "assistant", "é🎉"),
]


def sha(text: str) -> str:
    return hashlib.sha256(text.encode()).hexdigest()


def test_every_reply_is_one_example(spark):
    examples = chat_format.training_examples(spark.createDataFrame(TURNS[:5], SCHEMA)).orderBy("example").collect()
    assert [e.text[e.loss_start:e.loss_start + e.loss_length] for e in examples] == ["hi", ""]
    assert examples[1].text.startswith(examples[0].text)
    assert examples[0].text == ("<|start|>system<|text|>be kind<|end|><|start|>user<|text|>hello<|end|>"
                                "<|start|>assistant<|text|>hi<|end|>")
    assert [e.complete for e in examples] == [False, True]


def test_turns_read_back(spark):
    turns = spark.createDataFrame(TURNS, SCHEMA).repartition(5)
    rows = {r.conv_id: r for r in chat_format.conversation_digests(chat_format.training_examples(turns)).collect()}
    assert set(rows) == {1, 2, 3, 4}
    for conv_id, row in rows.items():
        want = [(role or "", text or "") for c, _, role, text in TURNS if c == conv_id]
        loss = "".join(text for role, text in want if role == "assistant")
        assert row.n_turns == len(want) and row.turns_sha256 == sha("".join(f"{r}\n{t}\n" for r, t in want))
        assert (row.loss_chars, row.loss_sha256) == (len(loss), sha(loss))


def test_no_conversations(spark):
    none = spark.createDataFrame([], SCHEMA)
    assert chat_format.conversation_digests(chat_format.training_examples(none)).collect() == []


def test_only_built_in_functions(spark):
    plan = chat_format.conversation_digests(chat_format.training_examples(spark.createDataFrame(TURNS, SCHEMA)))
    text = plan._jdf.queryExecution().optimizedPlan().toString()
    assert not any(word in text for word in ("Python", "Pandas", "Arrow"))
