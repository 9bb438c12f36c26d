"""Rebuild conversations from messages that quote each other.

A message quotes with ``>`` at the start of a line, once for each level.  Lines
of one level in a row are a passage, up to a blank one.  Passages are hashed without regard to
white space and case, and joined to the message of the same conversation that
first wrote them.  Where nobody wrote a passage as a whole, its single lines and
sentences are looked for, also within longer passages, and the longest and rarest
one decides.  The outermost quote says what a message replies to.
"""

from __future__ import annotations

import re
from itertools import groupby

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fleetlens.functions.ranking import ranked_within
from fleetlens.llm.storage import saved

_MARKS = re.compile(r"[ \t]*(?:>[ \t]?)+")
_SPACE = " \t\n\v\f\r"
_PASSAGES = pa.list_(pa.struct([("level", pa.int32()), ("text", pa.string())]))


def _passage_key(text: Column) -> Column:
    """128 bits that are equal for texts that differ in white space and case only."""
    plain = F.lower(F.trim(F.regexp_replace(text, r"\s+", " ")))
    return F.struct(F.xxhash64(plain).alias("x"), F.xxhash64(F.reverse(plain), F.length(plain)).alias("y"))


def _pieces(text: Column) -> Column:
    """A passage, its lines and its sentences, as an array of (whole, text)."""
    sentences = F.split(F.regexp_replace(text, r"\s+", " "), r"(?<=[.!?]) ")
    pieces = F.array_distinct(F.concat(F.array(text), F.split(text, "\n"), sentences))
    return F.transform(F.filter(pieces, lambda x: F.trim(x) != ""), lambda x: F.struct((x == text).alias("whole"), x.alias("text")))


def _line(line: str) -> tuple[int, str]:
    """The quote level of a line and what stands behind its marks."""
    marks = _MARKS.match(line)
    return (marks[0].count(">"), line[marks.end() :]) if marks else (0, line)


def passages_of(text: str | None) -> list[tuple[int, str]]:
    """``(level, text)`` of each passage: lines of one level in a row, up to a blank one."""
    lines = [_line(x.removesuffix("\r")) for x in (text or "").split("\n")]
    runs = groupby(lines, lambda x: (x[0], not x[1].strip(_SPACE)))
    return [(level, "\n".join(x for _, x in own).strip(_SPACE)) for (level, blank), own in runs if not blank]


def quoted_passages(messages: DataFrame, text_col: str = "text") -> DataFrame:
    """``messages`` with ``passages``: an array of (level, text), level 0 being the message's own words."""

    @F.arrow_udf("array<struct<level:int,text:string>>")
    def passages(texts: pa.Array) -> pa.Array:
        return pa.array([[{"level": k, "text": x} for k, x in passages_of(t)] for t in texts.to_pylist()], _PASSAGES)

    return messages.withColumn("passages", passages(F.col(text_col).cast("string")))


def threaded(messages: DataFrame, conv_col: str = "conv_id", turn_col: str = "turn", text_col: str = "text") -> DataFrame:
    """``messages`` with their own words only, and where each stands among the replies.

    New columns: ``reply_to``, the turn whose words the message quotes at level
    1, else the turn before it, null for the first; ``thread``, the turn at which its
    chain of replies begins; ``depth`` in that chain; ``n_linked`` quoted
    passages found in earlier turns of ``n_quoted``; and ``position`` in the
    conversation, threads by their first turn and replies below what they answer.
    A quote of words that nobody wrote earlier links to nothing.  Messages of one
    turn follow each other by a hash of their text.  A message without a conversation or a turn
    is a conversation of its own.  Of rows that are equal in every column one stays.
    Columns of these names are replaced.
    """
    new = ["reply_to", "thread", "depth", "n_quoted", "n_linked", "position", "passages"]
    rows = messages.drop(*new).dropDuplicates()
    placeless = F.col(conv_col).isNull() | F.col(turn_col).isNull()
    own = F.array_join(F.transform(F.filter("passages", lambda x: x["level"] == 0), lambda x: x["text"]), "\n\n")
    alone = quoted_passages(rows.where(placeless), text_col)
    alone = alone.withColumns({
        text_col: own, "reply_to": F.lit(None).cast(rows.schema[turn_col].dataType), "thread": F.col(turn_col), "depth": F.lit(0).cast("bigint"),
        "n_quoted": F.size(F.filter("passages", lambda x: x["level"] > 0)).cast("bigint"), "n_linked": F.lit(0).cast("bigint"), "position": F.lit(1)})
    # places stand in for turns, since several messages may share one
    rows = ranked_within(rows.where(~placeless), [conv_col], [F.col(turn_col), F.xxhash64(*rows.columns)], "_at")
    rows = saved(quoted_passages(rows, text_col), "messages")
    conv, turn = F.col(conv_col).alias("_conv"), F.col("_at").alias("_turn")
    parts = rows.select(conv, turn, F.posexplode("passages").alias("_part", "p"))
    parts = parts.select("_conv", "_turn", "_part", "p.level", F.explode(_pieces(F.col("p.text"))).alias("p"))
    parts = parts.select("_conv", "_turn", "_part", "level", "p.whole", F.length("p.text").alias("_length"), _passage_key(F.col("p.text")).alias("_key"))
    written = parts.where("level = 0").groupBy("_conv", "_key").agg(
        F.min(F.when(F.col("whole"), F.col("_turn"))).alias("_source"), F.min("_turn").alias("_within"), F.count(F.lit(1)).alias("_times"))
    same, within = (F.when(F.col(c) < F.col("_turn"), F.col(c)) for c in ("_source", "_within"))
    # a long piece that was written seldom tells more than a common one
    weight = F.when(within.isNotNull(), F.struct(F.col("_length") / F.col("_times"), within))
    quoted = parts.where("level > 0").join(written, ["_conv", "_key"], "left").groupBy("_conv", "_turn", "_part", "level").agg(
        F.coalesce(F.max(F.when(F.col("whole"), same)), F.max(F.when(F.col("whole"), within)), F.max_by(within, weight)).alias("_source"),
        F.max(weight).alias("_weight"))
    answers = quoted.groupBy("_conv", "_turn").agg(
        F.max_by("_source", F.when(F.col("level") == 1, F.col("_weight"))).alias("reply_to"),
        F.count(F.lit(1)).alias("n_quoted"), F.count("_source").alias("n_linked"))
    turns = rows.select(conv, turn).join(answers, ["_conv", "_turn"], "left")
    # a message without a linked quote follows the one before it on the same thread
    before = F.when(F.col("_turn") > 1, F.col("_turn") - 1)
    turns = turns.select("_conv", "_turn", F.coalesce("reply_to", before).alias("reply_to"), F.coalesce("n_quoted", F.lit(0)).alias("n_quoted"),
                         F.coalesce("n_linked", F.lit(0)).alias("n_linked"), F.col("reply_to").isNotNull().alias("_branch"))
    placed = ranked_within(_chains(turns), ["_conv"], [F.col("thread"), F.col("depth"), F.col("_turn")], "position")
    for place in ("reply_to", "thread"):
        named = rows.select(conv, F.col("_at").alias(place), F.col(turn_col).alias("_named"))
        placed = placed.join(named, ["_conv", place], "left").drop(place).withColumnRenamed("_named", place)
    out = rows.withColumn(text_col, own).join(placed, (F.col(conv_col) == F.col("_conv")) & (F.col("_at") == F.col("_turn")))
    names = [*messages.drop(*new).columns, "reply_to", "thread", "depth", "n_quoted", "n_linked", "position"]
    return out.select(*names).unionByName(alone.select(*names))


def _chains(turns: DataFrame) -> DataFrame:
    """Follow ``reply_to`` to the start of each thread, doubling the distance in every pass.

    A thread starts at the first turn and at every direct answer to it.  Turns that
    have reached it are set aside, so a long thread does not hold up the rest.
    """
    first = turns.groupBy("_conv").agg(F.min("_turn").alias("_first"))
    steps = turns.join(first, "_conv").withColumn("_up", F.when(F.col("reply_to") != F.col("_first"), F.col("reply_to")))
    steps = steps.select("_conv", "_turn", "reply_to", "n_quoted", "n_linked", "_up", F.when(F.col("_up").isNull(), 0).otherwise(1).alias("depth"),
                         F.coalesce("_up", "_turn").alias("thread"))
    steps = saved(steps, "threads")
    done, open_ = steps.where("_up is null"), steps.where("_up is not null")
    while not open_.isEmpty():
        above = done.unionByName(open_).select(
            "_conv", F.col("_turn").alias("_up"), F.col("_up").alias("_next"), F.col("depth").alias("_more"), F.col("thread").alias("_top"))
        steps = saved(open_.join(above, ["_conv", "_up"], "left").select(
            "_conv", "_turn", "reply_to", "n_quoted", "n_linked", F.col("_next").alias("_up"),
            (F.col("depth") + F.coalesce("_more", F.lit(0))).alias("depth"), F.coalesce("_top", "thread").alias("thread")), "threads")
        done, open_ = done.unionByName(steps.where("_up is null")), steps.where("_up is not null")
    return done.drop("_up")
