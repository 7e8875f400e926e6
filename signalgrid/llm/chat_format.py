r"""Formats conversations for training, and reads them back.

A conversation becomes one string. Adjacent turns of one role share a block:

    <|start|>user<|text|>first turn<|more|>second turn<|end|>
    <|start|>assistant<|text|>answer<|end|>

Control marks all begin with ``<|``. Inside roles and texts every ``<|`` is written ``<\|`` (and
``<\|`` as ``<\\|``, and so on), so a text cannot end its turn or begin another, and every text
can be read back as it was.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

START, TEXT, MORE, END = "<|start|>", "<|text|>", "<|more|>", "<|end|>\n"
TRAINED_ROLE = "assistant"


def _escape(text: Column) -> Column:
    return F.regexp_replace(text, r"<(\\*)\|", r"<\\$1|")


def _unescape(text: Column) -> Column:
    return F.regexp_replace(text, r"<\\(\\*)\|", r"<$1|")


def _split(text: Column, mark: str) -> Column:
    return F.split(text, rf"\Q{mark}\E")


def format_conversations(turns: DataFrame, id_col: str = "conv_id", turn_col: str = "turn", role_col: str = "role", text_col: str = "text") -> DataFrame:
    """One row per conversation: id, formatted, loss_mask.

    ``loss_mask`` lists runs of ``formatted`` in order, as (chars, train): the texts of the
    assistant are trained on, marks and all other texts are not.

    - Turns are sorted by ``turn_col`` (null first), then role and text; repeated rows stay.
    - Null roles and texts count as empty.
    - A conversation is one output row, so all of its turns meet in one task.
    """
    clean = lambda name: F.coalesce(F.col(name).cast("string"), F.lit(""))
    turn = F.struct(F.col(turn_col).alias("turn"), clean(role_col).alias("role"), clean(text_col).alias("text"))
    sorted_ = turns.groupBy(id_col).agg(F.sort_array(F.collect_list(turn)).alias("_turns"))
    at = lambda i: F.get(F.col("_turns"), i)["role"]

    def piece(x: Column, i: Column) -> Column:
        opens = F.coalesce(at(i - 1) != x["role"], F.lit(True))
        closes = F.coalesce(at(i + 1) != x["role"], F.lit(True))
        return F.struct(
            F.when(opens, F.concat(F.lit(START), _escape(x["role"]), F.lit(TEXT))).otherwise(F.lit(MORE)).alias("before"),
            _escape(x["text"]).alias("text"),
            F.when(closes, F.lit(END)).otherwise(F.lit("")).alias("after"),
            (x["role"] == TRAINED_ROLE).alias("train"),
        )

    pieces = sorted_.select(id_col, F.transform("_turns", piece).alias("_pieces"))
    run = lambda text, train: F.struct(F.length(text).alias("chars"), train.alias("train"))
    runs = lambda x: F.array(run(x["before"], F.lit(False)), run(x["text"], x["train"]), run(x["after"], F.lit(False)))
    return pieces.select(
        id_col,
        F.array_join(F.transform("_pieces", lambda x: F.concat(x["before"], x["text"], x["after"])), "").alias("formatted"),
        F.filter(F.flatten(F.transform("_pieces", runs)), lambda x: x["chars"] > 0).alias("loss_mask"),
    )


def read_turns(formatted: Column) -> Column:
    """The turns of a formatted conversation, as an array of (role, text)."""

    def block(x: Column) -> Column:
        role = _unescape(F.substring_index(F.substring_index(x, TEXT, 1), START, -1))
        body = F.substring_index(x, TEXT, -1)
        return F.transform(_split(body, MORE), lambda text: F.struct(role.alias("role"), _unescape(text).alias("text")))

    blocks = _split(formatted, END)
    return F.flatten(F.transform(F.slice(blocks, 1, F.size(blocks) - 1), block))


def trained_texts(formatted: Column, loss_mask: Column) -> Column:
    """The texts that a loss mask covers, cut from the formatted conversation and read back, as an array."""
    begins = F.aggregate(
        loss_mask,
        F.struct(F.lit(1).alias("next"), F.array().cast("array<int>").alias("all")),
        lambda done, run: F.struct((done["next"] + run["chars"]).alias("next"), F.array_append(done["all"], done["next"]).alias("all")),
        lambda done: done["all"],
    )
    runs = F.zip_with(loss_mask, begins, lambda run, begin: F.struct(run["train"].alias("train"), begin.alias("begin"), run["chars"].alias("chars")))
    return F.transform(F.filter(runs, lambda x: x["train"]), lambda x: _unescape(F.substring(formatted, x["begin"], x["chars"])))


def describe_formatted(formatted: DataFrame) -> DataFrame:
    """What formatted conversations (conv_id, formatted, loss_mask) hold when read back.

    Returns conv_id, n_turns, turns_sha256 (role and text of each turn, each followed by a line
    feed), loss_chars and loss_sha256 (the texts under the loss mask, without anything between),
    and formatted_chars.
    """
    masked = trained_texts(F.col("formatted"), F.col("loss_mask"))
    read = formatted.select("conv_id", "formatted", read_turns(F.col("formatted")).alias("turns"), F.array_join(masked, "").alias("trained"))
    lines = F.array_join(F.transform("turns", lambda x: F.concat(x["role"], F.lit("\n"), x["text"], F.lit("\n"))), "")
    return read.select(
        "conv_id",
        F.size("turns").cast("long").alias("n_turns"),
        F.sha2(lines, 256).alias("turns_sha256"),
        F.length("trained").cast("long").alias("loss_chars"),
        F.sha2("trained", 256).alias("loss_sha256"),
        F.length("formatted").cast("long").alias("formatted_chars"),
    )


def conversation_digests(turns: DataFrame) -> DataFrame:
    """Formats all conversations and describes what their formatted text and loss mask hold."""
    return describe_formatted(format_conversations(turns))
