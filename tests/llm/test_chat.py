"""Conversations are rendered and read back without loss; all turns here are made up for the tests."""

import hashlib
import random

from freightlens.llm.chat import conversation_digests, formatted_conversations, loss_text, parsed_turns

SCHEMA = "conv_id long, turn long, role string, text string, formatted string"
PIECES = ["<s>", "</s>", "\n", "[INST]", "[/INST]", "\\", "<", "[", "/", "s>", "a", " ", "é", "<\\s>", "<\\\\/s>", "$1"]


def sha(text):
    return hashlib.sha256(text.encode()).hexdigest()


def test_control_strings_survive_a_round_trip(spark):
    """Random texts over control strings, escapes and odd roles come back unchanged."""
    draw = random.Random(3)
    rows = []
    for conv in range(120):
        for turn in range(draw.randrange(1, 5)):
            role = draw.choice(["user", "assistant", "system", "tool use", "a%b", "x\ny", "<s>"])
            rows.append((conv, turn, role, "".join(draw.choices(PIECES, k=draw.randrange(0, 12))), "clash"))
    done = formatted_conversations(spark.createDataFrame(rows, SCHEMA))
    back = done.select("conv_id", parsed_turns(done.formatted).alias("turns"),
                       loss_text(done.formatted, done.loss).alias("loss")).collect()
    for row in back:
        own = [(r[2], r[3]) for r in rows if r[0] == row.conv_id]
        assert [tuple(t) for t in row.turns] == own
        assert row.loss == "".join(text for role, text in own if role == "assistant")


def test_text_without_conflicts_is_not_changed(spark):
    df = spark.createDataFrame([(1, 0, "user", "a \\ b <b> [x]", None)], SCHEMA)
    assert formatted_conversations(df).first().formatted == "<s>user\na \\ b <b> [x]</s>\n"


def test_nulls_ties_and_repeated_rows_have_a_defined_order(spark):
    rows = [(1, 1, "user", "b", None), (1, None, "assistant", "first", None), (1, 1, None, None, None),
            (1, 1, "user", "b", None), (None, 0, "user", "x", None)]
    found = {r.conv_id: r for r in conversation_digests(spark.createDataFrame(rows, SCHEMA)).collect()}
    assert found[1].n_turns == 4
    assert found[1].turns_sha256 == sha("assistant\nfirst\n" + "\n\n" + "user\nb\n" * 2)
    assert (found[1].loss_chars, found[1].loss_sha256) == (5, sha("first"))
    assert found[None].loss_sha256 == sha("")
    assert conversation_digests(spark.createDataFrame([], SCHEMA)).collect() == []


def test_a_very_long_text_is_read_back(spark):
    text = "</s>\n[INST]é" * 40_000
    row = conversation_digests(spark.createDataFrame([(1, 0, "assistant", text, None)], SCHEMA)).first()
    assert (row.loss_chars, row.loss_sha256) == (len(text), sha(text))
