"""Chat transcripts as training text: typed parts flattened, turns marked, the assistant's words under a loss mask."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

START, MIDDLE, END = "<|im_start|>", "<|im_sep|>", "<|im_end|>"
LEARNED_ROLE = "assistant"
#: Tokens that one unit of an attachment takes: an image tile, a second of sound, a page.
UNIT_TOKENS = {"image": 256, "audio": 25, "document": 512}


def text_part(text: Column) -> Column:
    """The parts of a turn that has only text."""
    return F.array(F.struct(F.lit("text").alias("kind"), text.cast("string").alias("text"),
                            F.lit(None).cast("string").alias("ref"), F.lit(None).cast("int").alias("units")))


def escape(text: Column) -> Column:
    """No control string is left in the text: one backslash more between every ``<`` and ``|``."""
    return F.regexp_replace(text, r"<(\\*)\|", r"<\\$1|")


def unescape(text: Column) -> Column:
    return F.regexp_replace(text, r"<\\(\\*)\|", "<$1|")


def _visit(part: Column) -> Column:
    """What a part puts into the turn: its escaped text, or the placeholder of its kind."""
    return F.when(part["kind"] == "text", escape(F.coalesce(part["text"], F.lit("")))).otherwise(
        F.concat(F.lit("<|"), part["kind"], F.lit("|>")))


def _attachments(parts: Column) -> Column:
    """Kind, reference and expanded token count of every part but texts, in order."""
    tokens = F.map_from_arrays(F.array(*map(F.lit, UNIT_TOKENS)), F.array(*map(F.lit, UNIT_TOKENS.values())))
    return F.transform(F.filter(parts, lambda p: p["kind"] != "text"), lambda p: F.struct(
        p["kind"].alias("kind"), p["ref"].alias("ref"),
        (F.coalesce(p["units"], F.lit(1)) * F.coalesce(F.element_at(tokens, p["kind"]), F.lit(1))).alias("n_tokens")))


def format_conversations(turns: DataFrame) -> DataFrame:
    """One row per conversation: conv_id, formatted, loss_spans and attachments.

    ``turns`` has conv_id, turn, role and ``parts``, an array of (kind, text, ref, units); kinds are text, image,
    audio and document, and a part of kind null is left out.  Turns are ordered by turn, nulls first, then by
    role and text; repeated turns all stay, and turns without conv_id form one conversation.  Null roles, texts
    and parts are empty.  ``loss_spans`` holds start (from 0) and length, in characters, of each assistant turn's
    content; ``attachments`` the placeholders' references and expanded token counts, in order.
    """
    parts = F.filter(F.coalesce("parts", F.filter("parts", lambda p: F.lit(False)), F.array().cast(turns.schema["parts"].dataType)),
                     lambda p: p["kind"].isNotNull())
    role = escape(F.coalesce("role", F.lit("")))
    head = F.concat(F.lit(START), role, F.lit(MIDDLE))
    rows = turns.select("conv_id", "turn", "role", head.alias("head"), F.array_join(F.transform(parts, _visit), "").alias("body"),
                        _attachments(parts).alias("attached"))
    order = Window.partitionBy("conv_id").orderBy("turn", "role", "body")
    size = F.length("head") + F.length("body") + len(END)
    rows = rows.withColumn("start", F.sum(size).over(order.rowsBetween(Window.unboundedPreceding, 0)) - size)
    learned = F.when(F.col("role") == LEARNED_ROLE, F.struct(
        (F.col("start") + F.length("head")).alias("start"), F.length("body").cast("long").alias("length")))
    turn = F.struct("start", F.concat("head", "body", F.lit(END)).alias("text"), "attached", learned.alias("learned"))
    whole = rows.groupBy("conv_id").agg(F.sort_array(F.collect_list(turn)).alias("all"))
    return whole.select(
        "conv_id", F.array_join(F.transform("all", lambda t: t["text"]), "").alias("formatted"),
        F.filter(F.transform("all", lambda t: t["learned"]), lambda s: s.isNotNull()).alias("loss_spans"),
        F.flatten(F.transform("all", lambda t: t["attached"])).alias("attachments"))


def read_turns(formatted: Column) -> Column:
    """The turns of a formatted conversation, as (role, text), with their texts as they were."""
    pieces = F.split(formatted, r"<\|im_start\|>", -1)
    return F.transform(F.slice(pieces, 2, F.size(pieces)), lambda p: F.struct(
        unescape(F.substring_index(p, MIDDLE, 1)).alias("role"),
        unescape(F.substring_index(F.substring_index(p, MIDDLE, -1), END, 1)).alias("text")))


def read_learned(formatted: Column, spans: Column) -> Column:
    """All text under the loss mask, as it was, with nothing between the spans."""
    return F.array_join(F.transform(spans, lambda s: unescape(F.substring(formatted, s["start"].cast("int") + 1, s["length"].cast("int")))), "")


def formatted_digests(turns: DataFrame) -> DataFrame:
    """Counts and digests of every conversation, read back from its formatted text.

    ``turns`` has conv_id, turn, role and text.
    """
    done = format_conversations(turns.withColumn("parts", text_part(F.col("text"))))
    done = done.select("*", read_turns(F.col("formatted")).alias("turns"), read_learned(F.col("formatted"), F.col("loss_spans")).alias("learned"))
    said = F.array_join(F.transform("turns", lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n"))), "")
    return done.select(
        "conv_id", F.size("turns").cast("long").alias("n_turns"), F.sha2(said.cast("binary"), 256).alias("turns_sha256"),
        F.length("learned").cast("long").alias("loss_chars"), F.sha2(F.col("learned").cast("binary"), 256).alias("loss_sha256"),
        F.length("formatted").cast("long").alias("formatted_chars"))
