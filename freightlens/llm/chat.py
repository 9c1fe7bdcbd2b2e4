"""Render conversations for training and read them back.

A turn is written as ``<s>``, the role, a line break, the text and ``</s>``
with a line break.  Control strings inside a text are escaped.  Each turn is
reparsed as soon as it is rendered, and escaped too where it would be read
back differently, as texts that look like escaped ones are.
All of it is built-in column functions.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from freightlens.llm.columns import let

OPEN, CLOSE = "<s>", "</s>\n"
#: Strings that the tokenizers of chat models read as control tokens, after their first character.
CONTROL = r"(/?(?:s>|INST\]))"
TRAINED_ROLES = ("assistant",)


def escaped(text: Column) -> Column:
    """Put a backslash after the first character of control strings, escaped ones included."""
    return F.regexp_replace(text, r"([<\[])(\\*)" + CONTROL, r"$1\\$2$3")


def unescaped(text: Column) -> Column:
    """Undo ``escaped``."""
    return F.regexp_replace(text, r"([<\[])\\(\\*)" + CONTROL, "$1$2$3")


def _written_role(role: Column) -> Column:
    return F.when(role.rlike(r"[\n%<\[]"), F.url_encode(role)).otherwise(role)


def _read_role(role: Column) -> Column:
    return F.when(role.contains("%"), F.url_decode(role)).otherwise(role)


def rendered_turns(formatted: Column) -> Column:
    """The rendered turns of a formatted conversation, without their ends."""
    pieces = F.split(formatted, CLOSE)
    return let(pieces, lambda p: F.slice(p, F.lit(1), F.size(p) - 1))


def parsed_turns(formatted: Column) -> Column:
    """Roles and texts as array<struct<role, text>>, read back from a formatted conversation."""
    def parse(turn):
        role = F.substring_index(turn, "\n", 1)
        return F.struct(_read_role(F.substr(role, F.lit(len(OPEN) + 1))).alias("role"),
                        unescaped(F.substr(turn, F.length(role) + 2)).alias("text"))

    return F.transform(rendered_turns(formatted), parse)


def rendered_turn(role: Column, text: Column) -> Column:
    """One turn, escaped if it holds control strings or would otherwise be read back differently."""
    def render(content):
        return F.concat(F.lit(OPEN), _written_role(role), F.lit("\n"), content, F.lit(CLOSE))

    def same(rendered):
        turns = parsed_turns(rendered)
        return let(turns, lambda t: (F.size(t) == 1) & (F.get(t, F.lit(0)).role == role)
                   & (F.get(t, F.lit(0)).text == text))

    safe = let(render(escaped(text)), lambda r: F.when(same(r), r).otherwise(
        F.raise_error(F.concat(F.lit("turn can't be read back: "), r))))
    clean = ~text.rlike(r"[<\[]" + CONTROL)
    return let(render(text), lambda plain: F.when(clean & same(plain), plain).otherwise(safe))


def formatted_conversations(turns: DataFrame, conv_id: str = "conv_id", turn: str = "turn", role: str = "role",
                            text: str = "text", trained=TRAINED_ROLES) -> DataFrame:
    """One row per conversation: its id, ``formatted`` and ``loss``.

    ``loss`` lists the parts to train on, as code points [start, end) within a
    rendered turn (turns count from 0): the whole text of each turn by a role in
    ``trained``.  A null text or role is written as an empty one.  Turns follow
    their number, null first, ties by role and text; repeated rows stay repeated
    turns.  Rows with a null conversation id form one conversation.
    """
    rows = turns.select(turns[conv_id].alias("conv"), turns[turn].alias("turn"),
                        F.coalesce(turns[role], F.lit("")).alias("role"),
                        F.coalesce(turns[text], F.lit("")).alias("text"))
    rows = rows.select("conv", "turn", "role", F.col("role").isin(*trained).alias("trained"),
                       rendered_turn(F.col("role"), F.col("text")).alias("rendered"))
    grouped = rows.groupBy("conv").agg(
        F.sort_array(F.collect_list(F.struct("turn", "role", "rendered", "trained"))).alias("turns"))

    def part(t, i):
        return F.struct(i.alias("turn"), (F.instr(t.rendered, "\n")).alias("start"),
                        (F.length(t.rendered) - len(CLOSE)).alias("end"), t.trained.alias("trained"))

    loss = F.transform(F.filter(F.transform("turns", part), lambda p: p.trained),
                       lambda p: F.struct(p.turn.alias("turn"), p.start.alias("start"), p.end.alias("end")))
    return grouped.select(F.col("conv").alias(conv_id),
                          F.array_join(F.transform("turns", lambda t: t.rendered), "").alias("formatted"),
                          loss.alias("loss"))


def loss_text(formatted: Column, loss: Column) -> Column:
    """All text under the loss mask, unescaped."""
    return let(rendered_turns(formatted), lambda turns: F.array_join(F.transform(
        loss, lambda p: unescaped(F.substr(F.get(turns, p.turn), p.start + 1, p.end - p.start))), ""))


def conversation_digests(turns: DataFrame) -> DataFrame:
    """Format conversations and describe what can be read back from the result.

    Per conversation: number of turns, SHA-256 of role, line break, text and
    line break of every turn, length and SHA-256 of the text under the loss
    mask, and the length of the formatted text.
    """
    read = formatted_conversations(turns).select(
        "conv_id", F.length("formatted").cast("long").alias("formatted_chars"),
        let(parsed_turns(F.col("formatted")), lambda turns: F.struct(
            F.size(turns).cast("long").alias("n"),
            F.sha2(F.array_join(F.transform(turns, lambda t: F.concat(t.role, F.lit("\n"), t.text, F.lit("\n"))), ""),
                   256).alias("sha256"))).alias("turns"),
        let(loss_text(F.col("formatted"), F.col("loss")), lambda text: F.struct(
            F.length(text).cast("long").alias("chars"), F.sha2(text, 256).alias("sha256"))).alias("loss"))
    return read.select("conv_id", F.col("turns.n").alias("n_turns"), F.col("turns.sha256").alias("turns_sha256"),
                       F.col("loss.chars").alias("loss_chars"), F.col("loss.sha256").alias("loss_sha256"),
                       "formatted_chars")
