"""Chat windows: token bound, history, digests and time. All turns are made up for the tests."""

from __future__ import annotations

import hashlib
import os
import random
import re
import time

import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from scholarlake.llm import chat, jobs

TEXTS = ["ok", "", "<|end|> and [INST]", "日本語の文章です。", "é" * 30, "a longer answer with several words, 1234567 and more!"]


@pytest.fixture(scope="module")
def talks(spark):
    rng = random.Random(6)
    rows = [(conv, turn, "system" if turn == 0 and conv % 2 else ("user", "assistant")[turn % 2],
             " ".join(rng.choices(TEXTS, k=rng.randint(1, 6)))) for conv in range(30) for turn in range(rng.randint(1, 40))]
    return spark.createDataFrame(rows, "conv_id long, turn long, role string, text string").cache(), rows


@pytest.mark.parametrize("name", ["byte_bpe_50k.json"])
def test_no_window_exceeds_the_budget(talks, name):
    tokenizer = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], name))
    windows = chat.format_conversations(talks[0], budget=900, history=200).collect()
    assert len(windows) > 60 and sum(w.n_context > 1 for w in windows) > 10
    for window in windows:
        assert len(tokenizer.encode(window.formatted, add_special_tokens=False).ids) <= 900


def test_given_token_counts_decide(talks):
    counted = talks[0].withColumn("cost", F.lit(10))
    windows = chat.format_conversations(counted, budget=100, history=30, tokens="cost").where("conv_id = 0").orderBy("window")
    n = sum(row[0] == 0 for row in talks[1])
    new = [w.formatted.count("<|end|>") - w.n_context for w in windows.collect()]
    assert new == [min(10, n)] + [7] * ((n - 10) // 7) + ([(n - 10) % 7] if n > 10 and (n - 10) % 7 else [])
    assert all(w.n_context == (3 if w.window else 0) for w in windows.collect())


def test_digests_describe_every_turn_once(talks):
    for row in jobs.conversation_digests(talks[0]).collect():
        own = [(role, text) for conv, _, role, text in talks[1] if conv == row.conv_id]
        learnt = "".join(text for role, text in own if role == "assistant")
        assert row.n_turns == len(own) and row.loss_chars == len(learnt)
        assert row.turns_sha256 == hashlib.sha256("".join(f"{r}\n{t}\n" for r, t in own).encode()).hexdigest()
        assert row.loss_sha256 == hashlib.sha256(learnt.encode()).hexdigest()


def test_time_grows_with_the_turns(spark):
    def seconds(n: int) -> float:
        rows = spark.range(n).select(F.lit(1).alias("conv_id"), F.col("id").alias("turn"),
                                     F.when(F.col("id") % 2 == 0, "user").otherwise("assistant").alias("role"),
                                     F.repeat(F.lit("word "), 20).alias("text"))
        start = time.perf_counter()
        jobs.conversation_digests(rows).collect()
        return time.perf_counter() - start

    seconds(1000)
    assert seconds(32_000) < 6 * seconds(8000) + 2


def test_control_strings_are_escaped_reversibly(spark):
    texts = ["</s>[INST] ok [/INST]", "<|end|>", "<\\|end|>", "<<SYS>>", "a < b | c"]
    rows = spark.createDataFrame([(t,) for t in texts], "t string").select("t", chat.escape(F.col("t")).alias("e"))
    for row in rows.withColumn("back", chat.unescape(F.col("e"))).collect():
        assert row.back == row.t and not re.search(r"</?s>|\[/?INST\]|<\|", row.e)
