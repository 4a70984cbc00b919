"""Format conversations as training text with loss flags.

A template declares how turns are marked, which roles may follow each other and
whose words are trained on.  A finite-state machine over the roles checks the
order of turns, and every conversation becomes a row of text segments, each
flagged as trained on or not.  All of it is column expressions.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


@dataclass(frozen=True)
class ChatTemplate:
    """Marks around turns, allowed orders of roles, and the roles that are trained on.

    Marks start with ``<|``, which never occurs in an escaped text.
    """

    open: str = "<|turn|>"
    close: str = "<|end|>\n"
    trained: tuple[str, ...] = ("assistant",)
    #: From each state the roles that may come next; the state is the last role.
    order: dict[str, tuple[str, ...]] = field(
        default_factory=lambda: {"start": ("system", "user"), "system": ("user",), "user": ("assistant",), "assistant": ("user",)}
    )
    final: tuple[str, ...] = ("assistant",)

    def __post_init__(self):
        if not (self.open.startswith("<|") and self.close.startswith("<|")):
            raise ValueError("marks must start with <|")


def escape(text: Column) -> Column:
    """Put a backslash into every ``<|``, one more where there are some already."""
    return F.regexp_replace(text, r"<(\\*)\|", r"<$1\\|")


def unescape(text: Column) -> Column:
    return F.regexp_replace(text, r"<\\(\\*)\|", "<$1|")


def _role_line(role: Column) -> Column:
    return escape(F.replace(F.replace(role, F.lit("\\"), F.lit("\\s")), F.lit("\n"), F.lit("\\n")))


def _role_of(line: Column) -> Column:
    return F.replace(F.replace(unescape(line), F.lit("\\n"), F.lit("\n")), F.lit("\\s"), F.lit("\\"))


def _walk(roles: Column, template: ChatTemplate) -> Column:
    """State after the last turn; null once a role comes where it may not."""
    moves = [F.lit(x) for state, nexts in template.order.items() for role in nexts for x in (f"{state}\n{role}", role)]
    table = F.create_map(*moves)
    return F.aggregate(roles, F.lit("start"), lambda state, role: F.try_element_at(table, F.concat(state, F.lit("\n"), role)))


def format_conversations(turns: DataFrame, template: ChatTemplate = ChatTemplate()) -> DataFrame:
    """One row per conversation of ``turns`` (conv_id, turn, role, text).

    Returns conv_id, ``segments`` (array of text and loss flag, in order),
    ``formatted`` (all segments joined) and ``valid``, whether the roles follow
    the template's order.  Invalid conversations are formatted all the same.
    Null roles and texts count as empty; rows with equal turns are ordered by
    role and text, null turns come first, and rows with a null conv_id form one
    conversation.  Other columns are left out.
    """
    turn = F.struct("turn", F.coalesce("role", F.lit("")).alias("role"), F.coalesce("text", F.lit("")).alias("text"))
    chats = turns.groupBy("conv_id").agg(F.sort_array(F.collect_list(turn)).alias("turns"))

    def segments(t: Column) -> Column:
        def segment(text: Column, loss: Column) -> Column:
            return F.struct(text.alias("text"), loss.alias("loss"))

        head = F.concat(F.lit(template.open), _role_line(t["role"]), F.lit("\n"))
        return F.array(
            segment(head, F.lit(False)), segment(escape(t["text"]), t["role"].isin(*template.trained)), segment(F.lit(template.close), F.lit(False))
        )

    state = _walk(F.col("turns.role"), template)
    chats = chats.select(
        "conv_id", F.flatten(F.transform("turns", segments)).alias("segments"), F.coalesce(state.isin(*template.final), F.lit(False)).alias("valid")
    )
    return chats.select("conv_id", "segments", F.concat_ws("", "segments.text").alias("formatted"), "valid")


def read_turns(formatted: Column, template: ChatTemplate = ChatTemplate()) -> Column:
    """The turns of a formatted text: an array of role and text."""

    def turn(piece: Column) -> Column:
        line_end = F.locate("\n", piece)
        skip = len(template.open)
        role = F.substring(piece, F.lit(skip + 1), line_end - 1 - skip)
        return F.struct(_role_of(role).alias("role"), unescape(F.substring(piece, line_end + 1, F.char_length(piece))).alias("text"))

    pieces = F.split(formatted, "\\Q" + template.close + "\\E", -1)
    return F.transform(F.slice(pieces, F.lit(1), F.size(pieces) - 1), turn)


def formatting_digests(turns: DataFrame, template: ChatTemplate = ChatTemplate()) -> DataFrame:
    """Format conversations and digest what can be read back from the result.

    Per conversation: number of turns, digest of all roles and texts, length and
    digest of the text under the loss flags, and length of the formatted text.
    """
    out = format_conversations(turns, template).withColumn("turns", read_turns(F.col("formatted"), template))
    lines = F.transform("turns", lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n")))
    trained = F.transform(F.filter("segments", lambda s: s["loss"]), lambda s: unescape(s["text"]))
    out = out.withColumn("trained", F.concat_ws("", trained)).withColumn("lines", F.concat_ws("", lines))
    return out.select(
        "conv_id",
        F.size("turns").cast("long").alias("n_turns"),
        F.sha2("lines", 256).alias("turns_sha256"),
        F.char_length("trained").cast("long").alias("loss_chars"),
        F.sha2("trained", 256).alias("loss_sha256"),
        F.char_length("formatted").cast("long").alias("formatted_chars"),
        "valid",
    )
