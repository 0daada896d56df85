"""Chat conversations as single training texts with a mask for the loss.

A conversation's turns are sorted and marked. Neighbouring turns of one role share
a header:

    <|im_start|>user<|im_sep|>first text<|im_next|>second text<|im_end|>

Control strings inside roles and texts get a backslash after their first character,
and one more if they have some already, so that marks are marks only where the
template sets them, and texts can be read back exactly. Everything is built-in
Spark functions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

START, SEPARATOR, NEXT, END = "<|im_start|>", "<|im_sep|>", "<|im_next|>", "<|im_end|>"

# Also escaped, as other chat templates and tokenizers read them as marks.
OTHER_CONTROLS = ("<|endoftext|>", "<|startoftext|>", "<s>", "</s>", "[INST]", "[/INST]", "<<SYS>>", "<</SYS>>")

_TAILS = "|".join(f"\\Q{c[1:]}\\E" for c in (START, SEPARATOR, NEXT, END, *OTHER_CONTROLS))


def escape(text: Column) -> Column:
    """Control strings made harmless."""
    return F.regexp_replace(text, rf"([<\[])(\\*)(?={_TAILS})", r"$1\\$2")


def unescape(text: Column) -> Column:
    """The text before ``escape``."""
    return F.regexp_replace(text, rf"([<\[])\\(\\*)(?={_TAILS})", "$1$2")


def format_conversations(conversations: DataFrame, learn_from: str = "assistant") -> DataFrame:
    """(conv_id, text, segments): one formatted text per conversation.

    Rows are turns (conv_id, turn, role, text). They are sorted by turn, then role and
    text, nulls first; repeated rows are turns of their own. Null roles and texts are
    empty. segments cut the text into marks and turn texts; those with learn = true, the
    texts of the role ``learn_from``, are under the loss mask. Rows without a conv_id
    form one conversation. A conversation is one text, so one task holds all its turns.
    """
    turn = F.struct("turn", *(F.coalesce(c, F.lit("")).alias(c) for c in ("role", "text")))
    turns = conversations.groupBy("conv_id").agg(F.sort_array(F.collect_list(turn)).alias("turns"))

    def segment(text: Column, learn: Column) -> Column:
        return F.struct(text.alias("text"), learn.alias("learn"))

    def marked(x: Column, i: Column) -> Column:
        """A turn's text, with the marks that the role before it asks for."""
        header = F.concat(F.lit(START), escape(x["role"]), F.lit(SEPARATOR))
        same = (i > 0) & (F.get("turns", i - 1)["role"] == x["role"])
        mark = F.when(i == 0, header).when(same, F.lit(NEXT)).otherwise(F.concat(F.lit(END), header))
        return F.array(segment(mark, F.lit(False)), segment(escape(x["text"]), x["role"] == learn_from))

    segments = F.concat(F.flatten(F.transform("turns", marked)), F.array(segment(F.lit(END), F.lit(False))))
    formatted = turns.select("conv_id", segments.alias("segments"))
    return formatted.select("conv_id", F.array_join("segments.text", "").alias("text"), "segments")


def learned_text(segments: Column) -> Column:
    """What the loss mask covers, as it was before escaping."""
    texts = F.filter(segments, lambda x: x["learn"])
    return F.array_join(F.transform(texts, lambda x: unescape(x["text"])), "")


def read_turns(formatted: DataFrame) -> DataFrame:
    """(conv_id, turns): the roles and texts that a formatted text was made of."""
    blocks = F.split("text", f"\\Q{END}\\E")
    blocks = F.slice(blocks, 1, F.size(blocks) - 1)

    def turns(block: Column) -> Column:
        role = F.substring_index(block, SEPARATOR, 1)
        texts = F.split(F.substring(block, F.length(role) + len(SEPARATOR) + 1, F.length(block)), f"\\Q{NEXT}\\E")
        role = unescape(F.substring(role, len(START) + 1, F.length(role)))
        return F.transform(texts, lambda t: F.struct(role.alias("role"), unescape(t).alias("text")))

    return formatted.select("conv_id", F.flatten(F.transform(blocks, turns)).alias("turns"))
