r"""Format conversations of typed parts into one training string each, and read them back.

A turn becomes ``<|turn|>role<|says|>content<|end|>`` and a line end. A visitor
flattens the content: texts stay, and images, audio and documents leave
``<|image|>``, ``<|audio|>`` or ``<|document|>`` in their place, while their
references and the tokens they expand to are recorded in the same order. A text
cannot forge a mark, because ``<|`` inside it gets a backslash, ``<\|``, and what
already looks like that gets one more; reading back removes one. Texts that
follow each other count as one, so no mark can be split over them.

Everything is DataFrame operations.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import Window as W
from pyspark.sql import functions as F

TURN, SAYS, END = "<|turn|>", "<|says|>", "<|end|>\n"
LEARNED_ROLE = "assistant"

#: What attachments expand to: a token per image tile, per share of a second of audio, and many per page.
IMAGE_TILE_PIXELS = 28
AUDIO_TOKENS_PER_SECOND = 25
TOKENS_PER_PAGE = 512

PART_TYPE = "struct<type:string,text:string,ref:string,width:int,height:int,seconds:double,pages:int>"
PARTS_TYPE = f"array<{PART_TYPE}>"


def text_part(text: Column) -> Column:
    """A text as one part of a turn."""
    others = (F.lit(None).alias(c) for c in ("ref", "width", "height", "seconds", "pages"))
    return F.struct(F.lit("text").alias("type"), text.alias("text"), *others).cast(PART_TYPE)


def escape(text: Column) -> Column:
    return F.regexp_replace(text, r"<(\\*)\|", r"<\\$1|")


def unescape(text: Column) -> Column:
    return F.regexp_replace(text, r"<\\(\\*)\|", "<$1|")


def _is_attached(part: Column) -> Column:
    return F.coalesce(part["type"], F.lit("text")).isin("image", "audio", "document")


def _joined(parts: Column, ends: Column) -> Column:
    """The parts with neighbouring texts joined; ``ends`` holds the places (from 0) of all attachments, and the number of parts."""

    def stretch(end: Column, i: Column) -> Column:
        """The text before an attachment, if there is any, and the attachment."""
        start = F.when(i > 0, F.get(ends, i - 1) + 1).otherwise(F.lit(0))
        text = F.array_join(F.transform(F.slice(parts, start + 1, end - start), lambda x: F.coalesce(x["text"], F.lit(""))), "")
        return F.concat(F.when(end > start, F.array(text_part(text))).otherwise(F.array().cast(PARTS_TYPE)), F.slice(parts, end + 1, F.lit(1)))

    return F.flatten(F.transform(ends, stretch))


def _visit(part: Column) -> Column:
    """One part as its string, whether it is text, and what it refers to."""
    kind = F.coalesce(part["type"], F.lit("text"))
    attached = _is_attached(part)
    tiles = F.ceil(part["width"] / IMAGE_TILE_PIXELS) * F.ceil(part["height"] / IMAGE_TILE_PIXELS)
    tokens = (
        F.when(kind == "image", tiles)
        .when(kind == "audio", F.ceil(part["seconds"] * AUDIO_TOKENS_PER_SECOND))
        .when(kind == "document", part["pages"] * TOKENS_PER_PAGE)
    )
    return F.struct(
        F.when(attached, F.concat(F.lit("<|"), kind, F.lit("|>"))).otherwise(escape(F.coalesce(part["text"], F.lit("")))).alias("text"),
        (~attached).alias("is_text"),
        kind.alias("type"),
        part["ref"].alias("ref"),
        F.greatest(F.coalesce(tokens, F.lit(1)), F.lit(1)).cast("long").alias("tokens"),
    )


def _length(parts: Column) -> Column:
    return F.aggregate(parts, F.lit(0).cast("long"), lambda n, x: n + F.char_length(x["text"]))


def format_conversations(turns: DataFrame) -> DataFrame:
    """Per conversation: formatted, n_turns, loss_mask and attachments.

    ``turns`` has conv_id, turn, role and parts (``PARTS_TYPE``); other columns
    are ignored. loss_mask lists (start, length) of the assistant's texts in
    characters of formatted, attachments their type, ref and tokens in order.
    Turns come in the order of turn, a null first; rows of one turn follow each
    other by role and parts, and repeated rows are all kept. Null roles, texts
    and parts count as empty; attachments of unknown size count one token, parts
    of another type are texts.
    """
    parts = F.coalesce(F.col("parts").cast(PARTS_TYPE), F.array().cast(PARTS_TYPE))
    head = F.concat(F.lit(TURN), escape(F.coalesce("role", F.lit(""))), F.lit(SAYS))
    order = W.partitionBy("conv_id").orderBy("turn", "role", "parts")
    places = F.transform(parts, lambda x, i: F.when(_is_attached(x), i))
    ends = F.concat(F.filter(places, lambda i: i.isNotNull()), F.array(F.size(parts)))
    rows = turns.select("conv_id", "turn", "role", "parts", head.alias("head"), ends.alias("ends"))
    content = F.transform(_joined(parts, F.col("ends")), _visit)
    rows = rows.select("conv_id", "turn", "role", "parts", "head", content.alias("content")).select(
        "conv_id",
        "role",
        "head",
        "content",
        F.row_number().over(order).alias("at"),
        F.coalesce(
            F.sum(F.char_length("head") + _length(F.col("content")) + len(END)).over(order.rowsBetween(W.unboundedPreceding, -1)),
            F.lit(0),
        ).alias("start"),
    )
    begin = F.col("start") + F.char_length("head")
    spans = F.transform(
        "content",
        lambda x, i: F.struct(
            x["is_text"].alias("is_text"),
            (begin + _length(F.slice("content", 1, i))).alias("start"),
            F.char_length(x["text"]).cast("long").alias("length"),
        ),
    )
    learned = F.filter(spans, lambda x: x["is_text"] & (F.col("role") == LEARNED_ROLE))
    text = F.concat("head", F.array_join(F.transform("content", lambda x: x["text"]), ""), F.lit(END))
    turn = F.struct(
        "at",
        text.alias("text"),
        F.transform(learned, lambda x: F.struct(x["start"].alias("start"), x["length"].alias("length"))).alias("mask"),
        F.transform(
            F.filter("content", lambda x: ~x["is_text"]),
            lambda x: F.struct(x["type"].alias("type"), x["ref"].alias("ref"), x["tokens"].alias("tokens")),
        ).alias("attachments"),
    )
    return (
        rows.select("conv_id", turn.alias("turn"))
        .groupBy("conv_id")
        .agg(F.array_sort(F.collect_list("turn")).alias("turns"))
        .select(
            "conv_id",
            F.array_join(F.transform("turns", lambda x: x["text"]), "").alias("formatted"),
            F.size("turns").cast("long").alias("n_turns"),
            F.flatten(F.transform("turns", lambda x: x["mask"])).alias("loss_mask"),
            F.flatten(F.transform("turns", lambda x: x["attachments"])).alias("attachments"),
        )
    )


def read_turns(formatted: Column) -> Column:
    """The turns (role, text) of a formatted conversation; attachments stay as their marks."""
    turns = F.slice(F.split(formatted, r"<\|turn\|>", -1), 2, F.greatest(F.size(F.split(formatted, r"<\|turn\|>", -1)) - 1, F.lit(0)))

    def read(turn: Column) -> Column:
        halves = F.split(turn, r"<\|says\|>", 2)
        text = F.substring(halves[1], F.lit(1), F.char_length(halves[1]) - len(END))
        return F.struct(unescape(halves[0]).alias("role"), unescape(text).alias("text"))

    return F.transform(turns, read)


def learned_text(formatted: Column, loss_mask: Column) -> Column:
    """All text under the loss mask, as it was before escaping."""
    return F.array_join(F.transform(loss_mask, lambda x: unescape(F.substring(formatted, x["start"].cast("int") + 1, x["length"].cast("int")))), "")


def text_turns(turns: DataFrame) -> DataFrame:
    """Plain turns (conv_id, turn, role, text) as turns of one text part each."""
    return turns.select("conv_id", "turn", "role", F.array(text_part(F.col("text"))).alias("parts"))


def conversation_digests(turns: DataFrame) -> DataFrame:
    """Format plain turns, read every conversation back from its string, and digest what it says and teaches."""
    done = format_conversations(text_turns(turns)).select(
        "conv_id", "formatted", read_turns(F.col("formatted")).alias("turns"), learned_text(F.col("formatted"), F.col("loss_mask")).alias("learned")
    )
    said = F.array_join(F.transform("turns", lambda x: F.concat(x["role"], F.lit("\n"), x["text"], F.lit("\n"))), "")
    return done.select(
        "conv_id",
        F.size("turns").cast("long").alias("n_turns"),
        F.sha2(said.cast("binary"), 256).alias("turns_sha256"),
        F.char_length("learned").cast("long").alias("loss_chars"),
        F.sha2(F.col("learned").cast("binary"), 256).alias("loss_sha256"),
        F.char_length("formatted").cast("long").alias("formatted_chars"),
    )
