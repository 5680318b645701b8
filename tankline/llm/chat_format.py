"""Conversations as training text, checked by reading the text back.

A template marks each turn's role, text and end. The rendered text is parsed again
by the template's grammar and compared with the turns it came from. Where they
differ, because a text holds control strings or looks like an escape, the
conversation is rendered again with such strings escaped, which the parser undoes.
Every conversation thus reads back as it was, and ordinary text stays as it is.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

START, MIDDLE, END = "<|im_start|>", "<|im_sep|>", "<|im_end|>"

_ESCAPE = "regexp_replace({0}, '<(\\\\\\\\*)\\\\|', '<\\\\\\\\$1|')"  # one more backslash between < and |
_UNESCAPE = "regexp_replace({0}, '<\\\\\\\\(\\\\\\\\*)\\\\|', '<$1|')"  # one less


def _render(turns: str, text: str) -> Column:
    part = f"concat('{START}', {text.format('t.role')}, '{MIDDLE}', {text.format('t.text')}, '{END}')"
    return F.expr(f"array_join(transform({turns}, t -> {part}), '')")


def parse_turns(formatted: str) -> Column:
    """The turns (role, text) in a column of formatted conversations."""
    parts = f"filter(split({formatted}, '{END.replace('|', '[|]')}', -1), (p, i) -> p <> '')"
    role = f"substr(substring_index(p, '{MIDDLE}', 1), {len(START) + 1})"
    text = f"substr(p, char_length(substring_index(p, '{MIDDLE}', 1)) + {len(MIDDLE) + 1})"
    return F.expr(f"transform({parts}, p -> struct({_UNESCAPE.format(role)} as role, {_UNESCAPE.format(text)} as text))")


def format_conversations(rows: DataFrame) -> DataFrame:
    """One row per conversation: conv_id, formatted, loss_mask.

    Turns follow in order of ``turn``, equal ones in order of role and text; NULL
    roles and texts are empty, and rows with a NULL conv_id make up one
    conversation. ``loss_mask`` splits the formatted text into stretches
    (``chars`` code points, ``loss``); those with loss are the assistant's texts.
    """
    clean = F.struct("turn", F.coalesce("role", F.lit("")).alias("role"), F.coalesce("text", F.lit("")).alias("text"))
    turns = F.expr("transform(sort_array(turns), t -> struct(t.role as role, t.text as text))")
    chats = rows.groupBy("conv_id").agg(F.collect_list(clean).alias("turns")).withColumn("turns", turns)
    plain = chats.withColumn("plain", _render("turns", "{0}")).withColumn("same", parse_turns("plain") == F.col("turns"))
    safe = plain.withColumn("formatted", F.when(F.col("same"), F.col("plain")).otherwise(_render("turns", _ESCAPE)))
    used = f"if(same, t.text, {_ESCAPE.format('t.text')})"
    name = f"if(same, t.role, {_ESCAPE.format('t.role')})"
    mask = F.expr(
        f"flatten(transform(turns, t -> array("
        f"struct(char_length({name}) + {len(START) + len(MIDDLE)} as chars, false as loss),"
        f" struct(char_length({used}) as chars, t.role = 'assistant' as loss), struct({len(END)} as chars, false as loss))))")
    return safe.select("conv_id", "formatted", mask.alias("loss_mask"))


def conversation_digests(chats: DataFrame) -> DataFrame:
    """What formatted conversations hold, read back from their text and loss mask."""
    back = chats.withColumn("turns", parse_turns("formatted"))
    cut = F.expr(
        "aggregate(loss_mask, struct(cast(array() as array<string>) as parts, 1 as at), (a, m) ->"
        " struct(if(m.loss, array_append(a.parts, substr(formatted, a.at, m.chars)), a.parts) as parts,"
        " a.at + m.chars as at), a -> a.parts)")
    back = back.withColumn("__loss", cut)
    back = back.withColumn("__loss", F.expr(f"array_join(transform(__loss, p -> {_UNESCAPE.format('p')}), '')"))
    whole = F.expr("array_join(transform(turns, t -> concat(t.role, '\\n', t.text, '\\n')), '')")
    return back.select("conv_id", F.size("turns").cast("long").alias("n_turns"), F.sha2(whole, 256).alias("turns_sha256"),
                       F.length("__loss").cast("long").alias("loss_chars"), F.sha2("__loss", 256).alias("loss_sha256"),
                       F.length("formatted").cast("long").alias("formatted_chars"))
