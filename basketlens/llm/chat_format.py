"""Training examples from conversations, one per reply.

Every reply becomes an example of its own: all turns before it are its context,
and only the reply is trained on. A turn is written as

    <|role|>user<|text|>Hello<|end|>

Inside roles and texts, ``<|`` is written ``<\\|`` and ``\\`` is written ``\\\\``, so
nothing that people write can pass for a mark, and ``read_turns`` gives back the
conversation as it was.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

ROLE, TEXT, END = "<|role|>", "<|text|>", "<|end|>"


def escaped(text: Column) -> Column:
    """``text`` without anything that reads like a mark."""
    return F.regexp_replace(text, r"\\|<(?=\|)", r"$0\\")


def unescaped(text: Column) -> Column:
    return F.regexp_replace(text, r"\\([\\|])", "$1")


def _mark(mark: str) -> str:
    """A pattern for a mark."""
    return mark.replace("|", r"\|")


def read_turns(text: Column) -> Column:
    """The turns of a formatted text as an array of (role, text)."""
    pieces = F.split(text, _mark(END))

    def turn(piece: Column) -> Column:
        parts = F.split(piece, _mark(TEXT))
        return F.struct(unescaped(F.substring(parts[0], len(ROLE) + 1, 1 << 30)).alias("role"), unescaped(parts[1]).alias("text"))

    return F.transform(F.slice(pieces, 1, F.size(pieces) - 1), turn)


def trained_text(text: Column, start: Column, length: Column) -> Column:
    """What an example trains on, as it stood in the conversation."""
    return unescaped(F.substring(text, start + 1, length))


def reply_examples(turns: DataFrame, id_col: str = "conv_id", turn_col: str = "turn", role_col: str = "role",
                   text_col: str = "text", reply_role: str = "assistant") -> DataFrame:
    """One row per reply: ``id_col``, ``last_turn`` (its place in the conversation,
    from 1), ``text`` (the formatted turns up to and including it), and
    ``loss_start`` and ``loss_length``, the characters of ``text`` to train on.

    Turns after the last reply, or of a conversation without any, give one more
    row, ``is_last`` like that of a closing reply, with nothing to train on
    (``loss_start`` and ``loss_length`` are NULL). So the last row of each
    conversation holds all of it.

    Turns are ordered by ``turn_col``, NULL first, and then by role and text. Repeated rows
    are turns of their own. NULL roles and texts count as empty, and rows without an
    id as one conversation. Other columns are ignored. A conversation is put together
    in one task, as a reply needs all turns before it; a row is built at a time.
    """
    blank = lambda name: F.coalesce(F.col(name).cast("string"), F.lit(""))
    ordered = F.sort_array(F.collect_list(F.struct(F.col(turn_col).alias("turn"), blank(role_col).alias("role"), blank(text_col).alias("text"))))
    talks = turns.groupBy(F.col(id_col).alias("id")).agg(ordered.alias("turns"))
    written = F.transform("turns", lambda t: F.struct(
        (t["role"] == reply_role).alias("is_reply"), F.length(escaped(t["text"])).alias("length"),
        F.concat(F.lit(ROLE), escaped(t["role"]), F.lit(TEXT), escaped(t["text"]), F.lit(END)).alias("text")))
    talks = talks.select("id", written.alias("turns")).withColumn("n", F.size("turns"))
    ends = F.filter(F.sequence(F.lit(1), F.col("n")), lambda i: F.get("turns.is_reply", i - 1) | (i == F.col("n")))
    rows = talks.select("id", "n", "turns", F.explode(ends).alias("last_turn")).select(
        "id", "last_turn", (F.col("last_turn") == F.col("n")).alias("is_last"),
        F.array_join(F.slice("turns.text", F.lit(1), F.col("last_turn")), "").alias("text"),
        F.get("turns", F.col("last_turn") - 1).alias("end"))
    length = F.when(F.col("end.is_reply"), F.col("end.length"))
    return rows.select(F.col("id").alias(id_col), "last_turn", "is_last", "text",
                       (F.length("text") - len(END) - length).alias("loss_start"), length.alias("loss_length"))


def conversation_digests(examples: DataFrame, id_col: str = "conv_id") -> DataFrame:
    """Per conversation, what its examples say: the number and digest of its turns,
    the characters and digest of all text trained on, and the characters written.
    Comparing them with the source shows that formatting lost nothing."""
    said = F.transform(read_turns(F.col("text")), lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n")))
    read = examples.select(
        F.col(id_col).alias("id"), "last_turn", F.length("text").cast("long").alias("chars"),
        F.coalesce(trained_text(F.col("text"), F.col("loss_start"), F.col("loss_length")), F.lit("")).alias("trained"),
        F.when(F.col("is_last"), F.struct(F.size(said).cast("long").alias("n"), F.sha2(F.array_join(said, ""), 256).alias("digest"))).alias("whole"))
    trained = F.array_join(F.transform(F.sort_array(F.collect_list(F.struct("last_turn", "trained"))), lambda x: x["trained"]), "")
    found = read.groupBy("id").agg(F.max("whole").alias("whole"), trained.alias("trained"), F.sum("chars").alias("chars"))
    return found.select(F.col("id").alias(id_col), F.col("whole.n").alias("n_turns"), F.col("whole.digest").alias("turns_sha256"),
                        F.length("trained").cast("long").alias("loss_chars"), F.sha2("trained", 256).alias("loss_sha256"),
                        F.col("chars").alias("formatted_chars"))
