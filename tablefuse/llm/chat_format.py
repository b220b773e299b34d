"""Conversations with text, image, audio and document parts, as training text with a loss mask.

A visitor turns the content parts of each turn, in order, into text: a text
part stays, any other becomes a placeholder such as ``<image>``, and is
recorded as an attachment with the number of tokens that it expands to.  The
n-th placeholder of a conversation belongs to its n-th attachment.

A turn is written as ``<s>role``, a line feed, its content and ``</s>``.
Control strings that occur within a role or a text are escaped by a backslash
after their first character, and further backslashes there are doubled up by
one, so reading back restores every text exactly.

All of it is built-in Spark expressions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Tokens that a unit of each kind of attachment expands to: an image tile, a second of audio, a document page.
TOKENS_PER_UNIT = {"image": 256, "audio": 25, "document": 512}

OPEN, CLOSE = "<s>", "</s>"
#: What the format, or a common chat format that it may be mixed with, reads as control strings.
_CONTROL = r"(/?(?:s>|INST\]|image>|audio>|document>))"
PART = "struct<kind:string,text:string,ref:string,units:bigint>"


def escaped(text: Column) -> Column:
    return F.regexp_replace(text, rf"([<\[])(\\*){_CONTROL}", r"$1\\$2$3")


def unescaped(text: Column) -> Column:
    return F.regexp_replace(text, rf"([<\[])\\(\\*){_CONTROL}", "$1$2$3")


def _role(role: Column) -> Column:
    """A role on one line."""
    return escaped(F.replace(F.replace(F.coalesce(role, F.lit("")), F.lit("%"), F.lit("%25")), F.lit("\n"), F.lit("%0A")))


def _role_back(role: Column) -> Column:
    return F.replace(F.replace(unescaped(role), F.lit("%0A"), F.lit("\n")), F.lit("%25"), F.lit("%"))


def text_parts(text: Column) -> Column:
    """Content with a single text part."""
    return F.array(F.struct(F.lit("text").alias("kind"), text.alias("text"), F.lit(None).cast("string").alias("ref"),
                            F.lit(None).cast("bigint").alias("units")))


def _visited(parts: Column) -> Column:
    """Content parts as one text; unknown kinds and null parts add nothing.

    Texts are escaped once a placeholder or the end follows, so that a control
    string can't come about where two of them meet.
    """

    def written(so_far: Column) -> Column:
        return F.concat(so_far["done"], escaped(so_far["open"]))

    def visit(so_far: Column, part: Column) -> Column:
        placeholder = F.concat(written(so_far), F.lit("<"), part["kind"], F.lit(">"))
        longer = F.concat(so_far["open"], F.coalesce(part["text"], F.lit("")))
        return (F.when(part["kind"] == "text", F.struct(so_far["done"].alias("done"), longer.alias("open")))
                .when(part["kind"].isin(*TOKENS_PER_UNIT), F.struct(placeholder.alias("done"), F.lit("").alias("open"))).otherwise(so_far))

    return F.coalesce(F.aggregate(parts, F.struct(F.lit("").alias("done"), F.lit("").alias("open")), visit, written), F.lit(""))


def _attached(parts: Column) -> Column:
    tokens = F.create_map(*(F.lit(x) for pair in TOKENS_PER_UNIT.items() for x in pair))
    return F.coalesce(F.transform(F.filter(parts, lambda p: p["kind"].isin(*TOKENS_PER_UNIT)), lambda p: F.struct(
        p["kind"].alias("kind"), p["ref"].alias("ref"), (tokens[p["kind"]] * F.coalesce(p["units"], F.lit(1))).alias("tokens"))),
        F.array().cast("array<struct<kind:string,ref:string,tokens:bigint>>"))


def formatted(turns: DataFrame, conv_col: str = "conv_id", turn_col: str = "turn", role_col: str = "role",
              content_col: str = "content", learned_role: str = "assistant") -> DataFrame:
    """One row (``conv_col``, segments, attachments, attached_tokens) for each conversation.

    ``content_col`` holds an array of parts (kind, text, ref, units).  The
    formatted text is the ``text`` of all ``segments`` in order; those with
    ``learn`` true are under the loss mask, which are the contents of
    ``learned_role``.  Turns go by ``turn_col``, nulls first; turns with equal
    numbers by role and content.  Null roles, contents and texts count as
    empty; rows with a null conversation id form one conversation.
    """
    parts = F.col(content_col)
    rows = turns.select(F.col(conv_col).alias("conv"), F.struct(
        F.col(turn_col).alias("turn"), _role(F.col(role_col)).alias("role"), _visited(parts).alias("body"), _attached(parts).alias("attached"),
        F.coalesce(F.col(role_col) == learned_role, F.lit(False)).alias("learn")).alias("turn"))
    whole = rows.groupBy("conv").agg(F.array_sort(F.collect_list("turn")).alias("turns"))

    def segments(t: Column) -> Column:
        def part(text: Column, learn: Column) -> Column:
            return F.struct(text.alias("text"), learn.alias("learn"))

        return F.array(part(F.concat(F.lit(OPEN), t["role"], F.lit("\n")), F.lit(False)), part(t["body"], t["learn"]), part(F.lit(CLOSE), F.lit(False)))

    attached = F.flatten(F.transform("turns", lambda t: t["attached"]))
    return whole.select(F.col("conv").alias(conv_col), F.flatten(F.transform("turns", segments)).alias("segments"), attached.alias("attachments"),
                        F.aggregate(attached, F.lit(0).cast("bigint"), lambda n, a: n + a["tokens"]).alias("attached_tokens"))


def whole_text(segments: Column) -> Column:
    return F.array_join(F.transform(segments, lambda s: s["text"]), "")


def learned_text(segments: Column) -> Column:
    """All text under the loss mask, unescaped, in order."""
    return F.array_join(F.transform(F.filter(segments, lambda s: s["learn"]), lambda s: unescaped(s["text"])), "")


def read_turns(text: Column) -> Column:
    """The (role, text) turns of a formatted text without attachments."""
    each = F.filter(F.split(text, CLOSE), lambda t: t != "")
    return F.transform(each, lambda t: F.struct(
        _role_back(F.substring_index(F.substr(t, F.lit(len(OPEN) + 1)), "\n", 1)).alias("role"),
        unescaped(F.substr(t, F.locate("\n", t) + 1)).alias("text")))


def digests(chats: DataFrame, conv_col: str = "conv_id") -> DataFrame:
    """Counts and SHA-256 digests of what ``formatted`` wrote, read back from its segments."""
    read = chats.select(conv_col, whole_text(F.col("segments")).alias("whole"), learned_text(F.col("segments")).alias("learned"))
    read = read.withColumn("turns", read_turns(F.col("whole")))
    spoken = F.array_join(F.transform("turns", lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n"))), "")
    return read.select(conv_col, F.size("turns").cast("bigint").alias("n_turns"), F.sha2(spoken, 256).alias("turns_sha256"),
                       F.length("learned").cast("bigint").alias("loss_chars"), F.sha2("learned", 256).alias("loss_sha256"),
                       F.length("whole").cast("bigint").alias("formatted_chars"))
