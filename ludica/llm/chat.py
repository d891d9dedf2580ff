"""Conversations as training text with a loss mask.

A conversation becomes blocks of turns, ``<|begin ROLE|>first text<|more|>next text of that role<|end|>``. In
roles and texts every backslash and every bar is preceded by a backslash, so no text can hold a marker and
every turn can be read back as it was.
"""

from __future__ import annotations

import re

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

MARKER = re.compile(r"<\|(begin (?:[^\\|]|\\.)*|more|end)\|>", re.DOTALL)


def escape(text: Column) -> Column:
    return F.replace(F.replace(text, F.lit("\\"), F.lit("\\\\")), F.lit("|"), F.lit("\\|"))


def unescape(text: str) -> str:
    return re.sub(r"\\(.)", r"\1", text, flags=re.DOTALL)


def format_conversations(turns: DataFrame, learned_role: str = "assistant") -> DataFrame:
    """One row per conversation: conv_id, formatted, and loss_runs, the mask as alternating run lengths.

    ``turns`` needs conv_id, turn, role and text. The first run of characters is not learned, the second is,
    and so on; learned runs are exactly the texts of ``learned_role``. Turns are ordered by turn, null first,
    ties by role and text; null roles and texts count as empty; repeated rows stay repeated turns; turns
    without a conv_id form one conversation; other columns are left out.
    """
    turn = F.struct("turn", F.coalesce("role", F.lit("")).alias("role"), F.coalesce("text", F.lit("")).alias("text"))
    ordered = turns.groupBy("conv_id").agg(F.sort_array(F.collect_list(turn)).alias("_turns"))
    starts = F.filter(F.sequence(F.lit(1), F.size("_turns")), lambda i: (i == 1) | (
        F.element_at("_turns", i)["role"] != F.element_at("_turns", F.greatest(i - 1, F.lit(1)))["role"]))
    blocks = F.transform("_starts", lambda start, k: F.struct(
        F.element_at("_turns", start)["role"].alias("role"),
        F.slice("_turns", start, F.coalesce(F.get("_starts", k + 1), F.size("_turns") + 1) - start).alias("turns")))
    # Each text with what stands before it; a learned text is a run of its own.
    parts = F.flatten(F.transform("_blocks", lambda block: F.transform(block["turns"], lambda t, k: F.struct(
        F.when(k > 0, "<|more|>").otherwise(F.concat(F.lit("<|begin "), escape(block["role"]), F.lit("|>")))
        .alias("before"), escape(t["text"]).alias("text"),
        F.when(k == F.size(block["turns"]) - 1, "<|end|>").otherwise("").alias("after"),
        (block["role"] == learned_role).alias("learned")))))
    return (ordered.withColumn("_starts", starts).withColumn("_blocks", blocks).withColumn("_parts", parts)
            .select("conv_id",
                    F.array_join(F.transform("_parts", lambda p: F.concat(p["before"], p["text"], p["after"])), "")
                    .alias("formatted"),
                    F.flatten(F.transform("_parts", lambda p: F.when(p["learned"], F.array(
                        F.length(p["before"]), F.length(p["text"]), F.length(p["after"]), F.lit(0)))
                        .otherwise(F.array(F.length(p["before"]) + F.length(p["text"]) + F.length(p["after"]),
                                           F.lit(0))))).alias("loss_runs")))


def parse_conversation(formatted: str) -> list[tuple[str, str]]:
    """Role and text of each turn of a formatted conversation."""
    pieces, role, turns = MARKER.split(formatted), "", []
    for marker, text in zip(pieces[1::2], pieces[2::2]):
        if marker == "end":
            continue
        if marker != "more":
            role = unescape(marker.removeprefix("begin "))
        turns.append((role, unescape(text)))
    return turns


def learned_texts(formatted: str, loss_runs) -> list[str]:
    """The texts under the loss mask, in order."""
    texts, at = [], 0
    for k, length in enumerate(loss_runs):
        if k % 2 and length:
            texts.append(unescape(formatted[at:at + length]))
        at += length
    return texts


def read_conversations(formatted: DataFrame) -> DataFrame:
    """Turns and learned text of formatted conversations: conv_id, turns, learned, formatted_chars."""
    def read(frames):
        for frame in frames:
            yield pd.DataFrame({
                "conv_id": frame["conv_id"].astype("Int64"),
                "turns": [[{"role": r, "text": t} for r, t in parse_conversation(f)] for f in frame["formatted"]],
                "learned": ["".join(learned_texts(f, m)) for f, m in zip(frame["formatted"], frame["loss_runs"])],
                "formatted_chars": [len(f) for f in frame["formatted"]]})

    return formatted.select("conv_id", "formatted", "loss_runs").mapInPandas(
        read, "conv_id long, turns array<struct<role:string,text:string>>, learned string, formatted_chars long")


def conversation_digests(turns: DataFrame) -> DataFrame:
    """Format conversations and report what reading the training text back gives, one row per conversation."""
    told = F.array_join(F.transform("turns", lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n"))), "")
    return read_conversations(format_conversations(turns)).select(
        "conv_id", F.size("turns").cast("long").alias("n_turns"), F.sha2(told, 256).alias("turns_sha256"),
        F.length("learned").cast("long").alias("loss_chars"), F.sha2("learned", 256).alias("loss_sha256"),
        "formatted_chars")
