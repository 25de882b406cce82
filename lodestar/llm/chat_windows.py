"""Conversations as training texts of bounded length, with the text to learn from marked.

Running sums of the turns' sizes cut a conversation between turns into windows
of a token budget. Every window opens with the conversation's system turn and
with the last turns of the window before, as far as the room set aside for them
goes. Loss spans cover each assistant text where it is new, never a repetition.

A turn is written as ``### role: text</turn>`` and a line feed. Inside roles and
texts a backslash marks what would read as such control strings, and backslashes
themselves, so the turns can be read back exactly.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from lodestar.session import work_root

END = "</turn>\n"
_LAST = 2**63 - 1
_BLOCK = 4096  # turns whose sizes are summed up in one go


def estimated_tokens(text: Column) -> Column:
    """About as many tokens as a word-piece vocabulary needs: pieces of words and numbers, and marks."""
    return F.regexp_count(text, F.lit(r"\p{L}{1,6}|\p{N}{1,3}|[^\s\p{L}\p{N}]"))


def escape(text: Column) -> Column:
    """The text without ``###`` and ``</turn>``, undone by ``unescape``."""
    plain = F.replace(F.replace(text, F.lit("\\"), F.lit("\\\\")), F.lit("</turn>"), F.lit("<\\/turn>"))
    return F.regexp_replace(plain, "#(?=##)", r"#\\")


def unescape(text: Column) -> Column:
    return F.regexp_replace(text, r"\\(.)", "$1")


def plan_windows(turns: DataFrame, budget: int, history: int) -> DataFrame:
    """(conv, at, placed): the windows that each turn goes to, and whether it is repeated there.

    ``turns`` has one row per turn: ``conv``, its place ``at``, ``tokens`` and
    ``system``. Long conversations are summed up block by block, so none needs one task.
    """
    long = budget // 4  # longer turns have a window of their own
    of_conv = turns.groupBy("conv").agg(
        F.min_by(F.struct("at", "system", "tokens"), "at").alias("first"),
        F.coalesce(F.max(F.when(F.col("tokens") <= long, F.col("tokens"))), F.lit(0)).alias("usual")).select(
        "conv", F.when(F.col("first.system"), F.col("first.at")).alias("system_at"),
        F.when(F.col("first.system"), F.col("first.tokens")).otherwise(0).alias("system_tokens"), "usual")
    rows = turns.join(of_conv, "conv").withColumn("block", F.expr(f"at div {_BLOCK}"))
    rest = rows.where("system_at is null or at > system_at").withColumn("is_long", F.col("tokens") > long)
    blocks = rest.groupBy("conv", "block").agg(
        F.sum("tokens").alias("sum"), F.count_if("is_long").alias("longs"))
    earlier = Window.partitionBy("conv").orderBy("block").rowsBetween(Window.unboundedPreceding, -1)
    before = blocks.select("conv", "block", F.coalesce(F.sum("sum").over(earlier), F.lit(0)).alias("sum_before"),
                           F.coalesce(F.sum("longs").over(earlier), F.lit(0)).alias("longs_before"))
    inside = Window.partitionBy("conv", "block").orderBy("at").rowsBetween(Window.unboundedPreceding, 0)
    summed = rest.join(before, ["conv", "block"]).withColumn(
        "start", F.col("sum_before") + F.sum("tokens").over(inside) - F.col("tokens")).withColumn(
        "longs", F.col("longs_before") + F.sum(F.col("is_long").cast("int")).over(inside) - F.col("is_long").cast("int"))
    # A span holds the turns that start within ``step`` tokens, so with the last of them it stays within the room.
    step = F.greatest(F.lit(1), F.lit(budget - history) - F.col("system_tokens") - F.col("usual"))
    spans = summed.withColumn("span", F.struct("longs", "is_long", F.floor(F.col("start") / step).alias("nth")))
    totals = spans.groupBy("conv", "span").agg(
        F.min("at").alias("first_at"), F.sum("tokens").alias("total"), F.max(F.col("start") + F.col("tokens")).alias("end"))
    order = Window.partitionBy("conv").orderBy("first_at")
    windows = totals.select("conv", "span", "end", F.row_number().over(order).alias("window"),
                            F.lead("total").over(order).alias("next_total"))
    room = F.least(F.lit(history), F.lit(budget) - F.col("system_tokens") - F.col("next_total"))
    again = F.col("next_total").isNotNull() & (F.col("end") - F.col("start") <= room)
    own = F.struct("window", F.lit(False).alias("repeated"))
    placed = spans.join(windows, ["conv", "span"]).select("conv", "at", F.when(again, F.array(
        own, F.struct((F.col("window") + 1).alias("window"), F.lit(True).alias("repeated")))).otherwise(F.array(own)).alias("placed"))
    count = windows.groupBy("conv").agg(F.max("window").alias("last"))
    opening = rows.where("at = system_at").join(count, "conv", "left").select("conv", "at", F.transform(
        F.sequence(F.lit(1), F.coalesce("last", F.lit(1))),
        lambda w: F.struct(w.alias("window"), (w > 1).alias("repeated"))).alias("placed"))
    return placed.unionByName(opening)


def format_conversations(turns: DataFrame, budget: int = 2048, history: int = 256,
                         tokens: Callable[[Column], Column] = estimated_tokens, id_col: str = "conv_id") -> DataFrame:
    """(id, window, text, loss, n_repeated) of every window of every conversation.

    ``turns`` has the columns ``turn``, ``role`` and ``text``. ``loss`` lists the
    start and length, in characters of ``text``, of new assistant texts;
    ``n_repeated`` turns at the beginning were in earlier windows. A null role
    or text is empty. Rows that share a turn number stay together, ordered by
    role and text; rows without one come last; rows without an id are left out.
    A window exceeds ``budget`` only where one turn and the system turn do.
    """
    work_root(turns.sparkSession)
    rows = turns.where(F.col(id_col).isNotNull()).select(
        F.col(id_col).alias("conv"), F.coalesce(F.col("turn").cast("long"), F.lit(_LAST)).alias("at"),
        F.coalesce("role", F.lit("")).alias("role"), F.coalesce("text", F.lit("")).alias("text"))
    head = F.concat(F.lit("### "), F.replace(escape(F.col("role")), F.lit(":"), F.lit("\\:")), F.lit(": "))
    written = rows.select("conv", "at", "role", head.alias("head"), escape(F.col("text")).alias("body"))
    sizes = written.groupBy("conv", "at").agg(
        F.sum(tokens(F.concat("head", "body", F.lit(END)))).alias("tokens"), F.min(F.col("role") == "system").alias("system")).checkpoint()
    placed = written.join(plan_windows(sizes, budget, history), ["conv", "at"]).select(
        "conv", "at", "role", "head", "body", F.inline("placed"))
    order = Window.partitionBy("conv", "window").orderBy("at", "role", "body").rowsBetween(Window.unboundedPreceding, 0)
    size = F.length("head") + F.length("body") + len(END)
    parts = placed.withColumn("end", F.sum(size).over(order)).select(
        "conv", "window", "repeated", "end", F.concat("head", "body", F.lit(END)).alias("written"),
        F.when((F.col("role") == "assistant") & ~F.col("repeated"), F.struct(
            (F.col("end") - len(END) - F.length("body")).alias("start"), F.length("body").cast("long").alias("length"))).alias("loss"))
    whole = parts.groupBy("conv", "window").agg(
        F.sort_array(F.collect_list(F.struct("end", "written", "loss"))).alias("parts"),
        F.count_if("repeated").alias("n_repeated"))
    return whole.select(
        F.col("conv").alias(id_col), "window", F.array_join("parts.written", "").alias("text"),
        F.filter("parts.loss", lambda span: span.isNotNull()).alias("loss"), "n_repeated")


def read_windows(windows: DataFrame, id_col: str = "conv_id") -> DataFrame:
    """(id, window, turns, learned, n_chars) from formatted windows.

    ``turns`` holds the role and text of each turn not repeated, ``learned`` the
    text under the loss spans, ``n_chars`` the length of the formatted text.
    """
    written = F.split("text", END, -1)
    new = F.slice(written, F.col("n_repeated").cast("int") + 1, (F.size(written) - 1 - F.col("n_repeated")).cast("int"))
    shape = r"(?s)^### ((?:[^\\:]++|\\.)*+): (.*)$"
    turns = F.transform(new, lambda t: F.struct(
        unescape(F.regexp_extract(t, shape, 1)).alias("role"), unescape(F.regexp_extract(t, shape, 2)).alias("text")))
    learned = F.transform("loss", lambda s: unescape(F.substring(F.col("text"), (s["start"] + 1).cast("int"), s["length"].cast("int"))))
    return windows.select(id_col, "window", turns.alias("turns"), F.array_join(learned, "").alias("learned"),
                          F.length("text").cast("long").alias("n_chars"))
