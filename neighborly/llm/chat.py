"""Chat training text from typed content parts, with a loss mask.

A turn's content is a list of parts: text, images, audio and documents.  Each
part becomes text in its place: text parts as they are, others as a numbered
placeholder such as ``<image 1>``, whose reference and expanded number of
tokens are recorded beside the text.  A turn is written as

    <turn>role
    content</turn>

A control string inside a text gets a backslash after its ``<``, and every
backslash is doubled, so texts never hold a live control string and come back
unchanged.  A part that ends in what may start a control string gets the mark
too, as the next part could complete it.  The loss mask lists the stretches of
the assistant's content.

Everything is built from Spark's own functions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

PART_FIELDS = {
    "kind": "string", "text": "string", "uri": "string", "width": "int", "height": "int", "seconds": "double", "pages": "int"
}
PART_TYPE = f"struct<{','.join(f'{name}:{kind}' for name, kind in PART_FIELDS.items())}>"
PATCH = 28  # side of the image square that one token stands for
AUDIO_RATE = 25  # tokens a second
PAGE_TOKENS = 256  # tokens a document page
CONTROL = r"(?=/?(?:turn|break)>|(?:image|audio|document|attachment) |[/a-z]*\z)"
# An odd number of backslashes: the mark, then the doubled ones of the text.
MARKED = r"<\\((?:\\\\)*+)(?!\\)"
OPEN, CLOSE, LINE = "<turn>", "</turn>\n", "<break>"


def text_part(text: Column) -> Column:
    """One text part, as a list of parts."""
    return F.array(F.struct(F.lit("text").alias("kind"), text.alias("text"))).cast(
        "array<struct<kind:string,text:string>>"
    )


def escape(text: Column) -> Column:
    return F.regexp_replace(F.replace(text, F.lit("\\"), F.lit("\\\\")), "<" + CONTROL, r"<\\")


def unescape(text: Column) -> Column:
    return F.replace(F.regexp_replace(text, MARKED, "<$1"), F.lit("\\\\"), F.lit("\\"))


def _typed(parts: Column, given: set[str]) -> Column:
    """The parts with all of ``PART_FIELDS``; null where the ``given`` fields lack one."""

    def typed(part: Column) -> Column:
        return F.struct(
            *((part[name] if name in given else F.lit(None)).cast(kind).alias(name) for name, kind in PART_FIELDS.items())
        )

    return F.transform(parts, typed)


def _expanded(part: Column) -> Column:
    """Tokens that an attachment takes in the model's input."""
    image = F.ceil(part["width"] / PATCH) * F.ceil(part["height"] / PATCH)
    return F.coalesce(
        F.when(part["kind"] == "image", image)
        .when(part["kind"] == "audio", F.ceil(part["seconds"] * AUDIO_RATE))
        .when(part["kind"] == "document", part["pages"].cast("long") * PAGE_TOKENS),
        F.lit(0).cast("long"),
    )


def _kind(part: Column) -> Column:
    return F.when(part["kind"].isin("image", "audio", "document"), part["kind"]).otherwise(F.lit("attachment"))


def _attachments(parts: Column) -> Column:
    """The parts other than text, numbered from 1 in order."""
    others = F.filter(parts, lambda part: ~part["kind"].eqNullSafe("text"))
    return F.transform(
        others,
        lambda part, k: F.struct(
            (k + 1).alias("number"),
            _kind(part).alias("kind"),
            part["uri"].alias("uri"),
            _expanded(part).alias("tokens"),
        ),
    )


def _content(parts: Column) -> Column:
    """The parts as one escaped text, with placeholders in their places."""

    def written(part: Column, k: Column) -> Column:
        number = F.size(F.filter(F.slice(parts, 1, k + 1), lambda other: ~other["kind"].eqNullSafe("text")))
        placeholder = F.concat(F.lit("<"), _kind(part), F.lit(" "), number.cast("string"), F.lit(">"))
        return F.when(part["kind"].eqNullSafe("text"), escape(F.coalesce(part["text"], F.lit("")))).otherwise(placeholder)

    return F.array_join(F.transform(parts, written), "")


def format_turns(turns: DataFrame) -> DataFrame:
    """One training text per conversation from conv_id, turn, role and parts.

    ``parts`` is an array of structs with any of ``PART_FIELDS``; a field that
    they lack counts as null.  Returns conv_id, formatted, loss (start and length, in
    code points, of each assistant content) and attachments (turn position,
    number, kind, uri, tokens).

    Turns are put in order of ``turn``; ties in order of role and content, and
    repeated rows stay.  A null role, text or list of parts counts as empty.
    Parts of an unknown kind get an ``<attachment n>`` placeholder.  Rows
    without conv_id form one conversation.  A conversation is one text, so all
    its turns meet in one row.
    """
    part_list = turns.schema["parts"].dataType
    parts = _typed(F.coalesce(F.col("parts"), F.array().cast(part_list)), set(part_list.elementType.names))
    role = F.coalesce(F.col("role"), F.lit(""))
    written = turns.select(
        "conv_id",
        "turn",
        (role == "assistant").alias("learn"),
        F.concat(F.lit(OPEN), F.replace(escape(role), F.lit("\n"), F.lit(LINE)), F.lit("\n")).alias("head"),
        _content(parts).alias("content"),
        _attachments(parts).alias("attachments"),
    )
    order = Window.partitionBy("conv_id").orderBy("turn", "head", "content")
    size = F.length("head") + F.length("content") + len(CLOSE)
    placed = written.withColumn("position", F.row_number().over(order)).withColumn(
        "start", F.sum(size).over(order.rowsBetween(Window.unboundedPreceding, 0)) - len(CLOSE) - F.length("content")
    )
    turn = F.struct("position", "start", "learn", "head", "content", "attachments")
    return (
        placed.groupBy("conv_id")
        .agg(F.array_sort(F.collect_list(turn)).alias("turns"))
        .select(
            "conv_id",
            F.array_join(
                F.transform("turns", lambda t: F.concat(t["head"], t["content"], F.lit(CLOSE))), ""
            ).alias("formatted"),
            F.transform(
                F.filter("turns", lambda t: t["learn"]),
                lambda t: F.struct(t["start"].alias("start"), F.length(t["content"]).alias("length")),
            ).alias("loss"),
            F.flatten(
                F.transform(
                    "turns",
                    lambda t: F.transform(
                        t["attachments"],
                        lambda a: F.struct(
                            t["position"].alias("position"), a["number"], a["kind"], a["uri"], a["tokens"]
                        ),
                    ),
                )
            ).alias("attachments"),
        )
    )


def read_turns(formatted: Column) -> Column:
    """The turns of a formatted text: an array of role and text, unescaped."""
    pieces = F.split(formatted, CLOSE)
    return F.transform(
        F.slice(pieces, 1, F.size(pieces) - 1),
        lambda piece: F.struct(
            unescape(
                F.replace(F.substring_index(F.substr(piece, F.lit(len(OPEN) + 1)), "\n", 1), F.lit(LINE), F.lit("\n"))
            ).alias("role"),
            unescape(F.substr(piece, F.instr(piece, "\n") + 1)).alias("text"),
        ),
    )


def read_loss(formatted: Column, loss: Column) -> Column:
    """The text under the loss mask, unescaped, with nothing between."""
    return F.array_join(
        F.transform(loss, lambda s: unescape(F.substr(formatted, (s["start"] + 1).cast("int"), s["length"]))), ""
    )


def chat_digests(chats: DataFrame) -> DataFrame:
    """Digests of what formatted conversations hold, read back from their text.

    ``chats`` comes from ``format_turns``.  Returns conv_id, n_turns,
    turns_sha256 (of role, line feed, text, line feed for each turn),
    loss_chars, loss_sha256 (of the text under the loss mask) and
    formatted_chars.
    """
    turns = read_turns(F.col("formatted"))
    spoken = F.array_join(
        F.transform(F.col("read"), lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n"))), ""
    )
    return (
        chats.select(
            "conv_id", "formatted", turns.alias("read"), read_loss(F.col("formatted"), F.col("loss")).alias("learned")
        )
        .select(
            "conv_id",
            F.size("read").cast("long").alias("n_turns"),
            F.sha2(spoken.cast("binary"), 256).alias("turns_sha256"),
            F.length("learned").cast("long").alias("loss_chars"),
            F.sha2(F.col("learned").cast("binary"), 256).alias("loss_sha256"),
            F.length("formatted").cast("long").alias("formatted_chars"),
        )
    )
