"""Format conversations as training windows of bounded length.

Prefix sums of turn tokens decide everything: a window takes whole turns while
they fit its budget, keeps a leading system turn, and repeats the latest turns
before it up to a history budget. Only assistant turns that are new to a window
are targets, so every one is learned from exactly once.

A turn reads ``### role: text</turn>`` and a line feed. Inside roles and texts a
backslash breaks up these control strings, and backslashes are doubled, so the
original comes back exactly.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

END = "</turn>\n"


def escape(text: Column) -> Column:
    """Text in which no turn can begin or end."""
    return F.regexp_replace(text, r"(?=\\)|(?<=#)(?=##)|(?<=<)(?=/turn>)", r"\\")


def unescape(text: Column) -> Column:
    return F.regexp_replace(text, r"(?s)\\(.)", "$1")


def format_windows(turns: DataFrame, budget: int = 1024, history: int = 256, target: str = "assistant") -> DataFrame:
    """Windows of every conversation, from ``conv_id``, ``turn``, ``role`` and ``text``.

    Returns ``conv_id``, ``window`` (from 0), ``repeated`` (turns at the beginning
    that an earlier window had as well), ``text`` and ``loss``, the places in it
    (``start`` from 0 and ``length`` in characters) of the texts to learn.

    Four characters count as one token. No turn is ever cut: one that exceeds
    the budget has a window of its own, with the system turn and history. Turns
    are ordered by ``turn``, then role and text; repeated rows are turns of
    their own. Null roles and texts count as empty, null turns come first, and
    rows without ``conv_id`` form one conversation. Other columns are ignored.
    """
    order = Window.partitionBy("conv_id").orderBy("turn", "role", "text")
    before = order.rowsBetween(Window.unboundedPreceding, -1)
    rows = turns.select("conv_id", "turn", *[F.coalesce(c, F.lit("")).alias(c) for c in ("role", "text")])
    rows = (rows.withColumn("number", F.row_number().over(order))
            .withColumn("head", F.concat(F.lit("### "), F.regexp_replace(escape(F.col("role")), "(?=:)", r"\\"), F.lit(": ")))
            .withColumn("body", escape(F.col("text")))
            .withColumn("chars", F.length("head") + F.length("body") + len(END))
            .withColumn("tokens", F.ceil(F.col("chars") / 4))
            .withColumn("chars_before", F.coalesce(F.sum("chars").over(before), F.lit(0)))
            .withColumn("tokens_before", F.coalesce(F.sum("tokens").over(before), F.lit(0)))
            .withColumn("pinned", (F.col("number") == 1) & (F.col("role") == "system")))
    recent = Window.partitionBy("conv_id").orderBy("tokens_before").rangeBetween(-history, 0)
    own = F.when(~F.col("pinned"), F.struct("number", "tokens_before", "chars_before"))
    rows = rows.withColumn("back", F.min(own).over(recent))
    turn = F.struct("number", "head", "body", "chars", "tokens", "chars_before", "tokens_before", "pinned", "back", (F.col("role") == target).alias("learn"))
    talks = rows.groupBy("conv_id").agg(F.sort_array(F.collect_list(turn)).alias("turns"))
    talks = talks.select("conv_id", "turns", F.expr("cast(turns[0].pinned as int)").alias("pins")).withColumn("pin", F.expr("if(pins = 1, turns[0], null)"))
    # The current window may go on while the turns' prefix sum stays within its limit.
    starts = F.expr(f"""
        aggregate(slice(turns, pins + 1, size(turns)),
                  named_struct('starts', cast(array() as array<int>), 'reach', -1L),
                  (s, t) -> if(t.tokens_before + t.tokens <= s.reach, s, named_struct(
                      'starts', array_append(s.starts, t.number),
                      'reach', t.back.tokens_before + {budget} - coalesce(pin.tokens, 0L))),
                  s -> if(size(s.starts) = 0, array(2), s.starts))""")
    windows = talks.withColumn("starts", starts).select("*", F.posexplode("starts").alias("window", "first"))
    windows = (windows.withColumn("last", F.expr("coalesce(get(starts, window + 1) - 1, size(turns))"))
               .withColumn("back", F.expr("if(window = 0, named_struct('number', first, 'chars', if(pins = 1, pin.chars, 0)), "
                                          "named_struct('number', turns[first - 1].back.number, 'chars', turns[first - 1].back.chars_before))"))
               .withColumn("shown", F.expr("slice(turns, back.number, greatest(last - back.number + 1, 0))")))
    return windows.select(
        "conv_id", "window", F.expr("if(window = 0, 0, pins + first - back.number)").alias("repeated"),
        F.expr(f"concat(if(pins = 1, concat(pin.head, pin.body, '{END}'), ''), array_join(transform(shown, t -> concat(t.head, t.body, '{END}')), ''))").alias("text"),
        F.expr("""transform(filter(shown, t -> t.learn and t.number >= first),
                            t -> named_struct('start', if(pins = 1, pin.chars, 0) + t.chars_before - back.chars + length(t.head), 'length', length(t.body)))""").alias("loss"))


def read_back(windows: DataFrame) -> DataFrame:
    """Conversations recovered from their windows: ``conv_id``, ``turns`` (role and text, in order), ``learned`` (texts under the loss mask) and ``chars``."""
    parts = F.expr(f"slice(split(text, '{END}', -1), repeated + 1, size(split(text, '{END}', -1)) - 1 - repeated)")

    def turn(part: Column) -> Column:
        role = F.regexp_extract(part, r"(?s)^### ((?:\\.|[^:\\])*): ", 1)
        return F.struct(unescape(role).alias("role"), unescape(F.substr(part, F.length(role) + 7)).alias("text"))

    learned = F.transform("loss", lambda x: unescape(F.substr("text", x["start"] + 1, x["length"])))
    read = windows.select("conv_id", "window", F.length("text").alias("chars"), F.transform(parts, turn).alias("turns"), learned.alias("learned"))
    joined = read.groupBy("conv_id").agg(F.sort_array(F.collect_list(F.struct("window", "turns", "learned"))).alias("all"), F.sum("chars").alias("chars"))
    return joined.select("conv_id", F.flatten("all.turns").alias("turns"), F.flatten("all.learned").alias("learned"), "chars")
