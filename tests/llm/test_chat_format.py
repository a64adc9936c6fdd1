"""Formatting of conversations. All turns below are made up for the tests."""

import hashlib
import random

from pyspark.sql import functions as F

from basketlens.llm import chat_format

SCHEMA = "conv_id long, turn int, role string, text string, last_turn string, is_last int"


def digest(text):
    return hashlib.sha256(text.encode()).hexdigest()


def conversations(rng):
    parts = ["<|end|>", "<|text|>", "<|role|>", "<", "|", "<|", "\\", "\\|", "\\\\", "<\\|end|>", "$0", "é", "🐟", "\n", " ", "word"]
    say = lambda: rng.choice([None, "", *["".join(rng.choice(parts) for _ in range(rng.randint(1, 12))) for _ in range(8)]])
    rows = [(i, turn, rng.choice(["user", "assistant", "assistant", "system", None, "<|text|>\\"]), say(), "x", 1)
            for i in range(60) for turn in range(rng.randint(1, 9))]
    rows += [(None, 1, "user", "hi", "x", 1), (None, 2, "assistant", "ho", "x", 1)]
    rows += [(100, None, "assistant", "first", "x", 1), (100, 3, "user", "same", "x", 1), (100, 3, "user", "same", "x", 1)]
    return rows + [(101, t, ("user", "assistant")[t % 2], "long " * 400, "x", 1) for t in range(300)]


def test_examples_hold_every_turn_and_train_each_reply_once(spark):
    rows = conversations(random.Random(1))
    talks = {}
    for row in sorted(rows, key=lambda r: (r[1] is not None, r[1] or 0, r[2] or "", r[3] or "")):
        talks.setdefault(row[0], []).append((row[2] or "", row[3] or ""))
    examples = chat_format.reply_examples(spark.createDataFrame(rows, SCHEMA).repartition(5))
    read = examples.select("conv_id", "last_turn", "is_last", "loss_start", chat_format.read_turns(F.col("text")).alias("turns"),
                           chat_format.trained_text(F.col("text"), F.col("loss_start"), F.col("loss_length")).alias("trained"))
    got = {(r.conv_id, r.last_turn): r for r in read.where("conv_id <> 101 or conv_id is null").collect()}
    want = {(i, n) for i, turns in talks.items() if i != 101 for n in range(1, len(turns) + 1)
            if turns[n - 1][0] == "assistant" or n == len(turns)}
    assert set(got) == want
    for (i, n), r in got.items():
        assert [tuple(t) for t in r.turns] == talks[i][:n]
        assert r.trained == (talks[i][n - 1][1] if talks[i][n - 1][0] == "assistant" else None)
        assert r.is_last == (n == len(talks[i])) and (r.loss_start is None) == (r.trained is None)

    found = {r.conv_id: r for r in chat_format.conversation_digests(examples).collect()}
    assert set(found) == set(talks)
    for i, turns in talks.items():
        trained = "".join(text for role, text in turns if role == "assistant")
        assert tuple(found[i])[1:5] == (len(turns), digest("".join(f"{r}\n{t}\n" for r, t in turns)), len(trained), digest(trained))


def test_a_plain_conversation_reads_as_documented(spark):
    rows = spark.createDataFrame([(1, 1, "user", "Hello"), (1, 2, "assistant", "Hi <|end|>"), (1, 3, "user", "Bye")],
                                 "conv_id long, turn int, role string, text string")
    first, last = chat_format.reply_examples(rows).orderBy("last_turn").collect()
    assert first.text == "<|role|>user<|text|>Hello<|end|><|role|>assistant<|text|>Hi <\\|end|><|end|>"
    assert first.text[first.loss_start:first.loss_start + first.loss_length] == "Hi <\\|end|>"
    assert last.text == first.text + "<|role|>user<|text|>Bye<|end|>" and last.loss_length is None
    assert chat_format.reply_examples(rows.limit(0)).count() == 0
