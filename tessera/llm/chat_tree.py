"""Conversations as prefix trees: turns that conversations share at their start are stored once.

Each turn is written as ``<turn ROLE>TEXT</turn>``.  In roles and texts a
backslash goes before ``\\``, ``<`` and ``>``, so no text can look like a mark.

All turns lie in one packed sequence in depth-first order: a turn, then what
follows it in one conversation after the other.  A stored turn carries

- ``start`` and ``end``: its place in the packed sequence, in characters;
- ``position``: its first character's place in each conversation it belongs to;
- ``context``: the stretches of the packed sequence that its characters may
  attend to besides their own turn, namely the turns above it.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tessera.llm.prefix import running_totals
from tessera.session import materialize

ESCAPED = r"([\\<>])"
OPENING, MIDDLE, CLOSING = "<turn ", ">", "</turn>"


def escape(text: Column) -> Column:
    return F.regexp_replace(text, ESCAPED, r"\\$1")


def unescape(text: Column) -> Column:
    return F.regexp_replace(text, r"\\" + ESCAPED, "$1")


def formatted_turn(role: Column, text: Column) -> Column:
    """One turn with its marks; null role and text count as empty."""
    return F.concat(F.lit(OPENING), escape(F.coalesce(role, F.lit(""))), F.lit(MIDDLE),
                    escape(F.coalesce(text, F.lit(""))), F.lit(CLOSING))


def parsed_turn(formatted: Column) -> tuple[Column, Column]:
    """Role and text of a formatted turn."""
    parts = r"(?s)^<turn ((?:[^\\>]|\\.)*)>(.*)</turn>$"
    return unescape(F.regexp_extract(formatted, parts, 1)), unescape(F.regexp_extract(formatted, parts, 2))


def prefix_tree(conversations: DataFrame, id_col: str = "conv_id", order_col: str = "turn", role_col: str = "role",
                text_col: str = "text", loss_role: str = "assistant") -> tuple[DataFrame, DataFrame]:
    """The packed turns, and each conversation's way through them.

    The first frame has ``node``, ``start``, ``end``, ``position``, ``context``,
    ``formatted``, ``loss_start`` and ``loss_end``: the part of ``formatted``
    that is trained on, equal for turns without loss.  The second has ``id``,
    ``depth`` and ``node`` for each turn.

    Turns are ordered by ``order_col``, ties by role and text; repeated rows
    are turns of their own, and rows with a null id form one conversation.
    """
    formatted = formatted_turn(F.col(role_col), F.col(text_col))
    before_text = F.length(F.concat(F.lit(OPENING), escape(F.coalesce(role_col, F.lit(""))), F.lit(MIDDLE)))
    has_loss = F.coalesce(F.col(role_col) == loss_role, F.lit(False))
    turns = conversations.select(
        F.col(id_col).alias("id"), F.col(order_col).alias("turn"), formatted.alias("formatted"),
        before_text.alias("loss_start"),
        F.when(has_loss, F.length(formatted) - len(CLOSING)).otherwise(before_text).alias("loss_end"))
    # A turn's node is the digest of all turns up to it; the digests along the way,
    # put together, sort the tree depth first.
    along = Window.partitionBy("id").orderBy("turn", "formatted", "loss_end")
    digest = F.substring(F.sha2(F.col("formatted"), 256), 1, 24)
    placed = (turns.withColumn("path", F.collect_list(digest).over(along.rowsBetween(Window.unboundedPreceding, 0)))
              .withColumn("depth", F.row_number().over(along))
              .withColumn("reached", F.sum(F.length("formatted")).over(along) - F.length("formatted"))
              .withColumn("path", F.array_join("path", "")))
    placed = materialize(placed.withColumn("node", F.sha2("path", 256)), "chat-turns")

    # Copies of a node are equal in all that is kept; a partial aggregate drops them before the shuffle.
    nodes = (placed.groupBy("node").agg(*[F.first(c).alias(c) for c in (
        "path", "depth", "reached", "formatted", "loss_start", "loss_end")])
        .withColumn("size", F.length("formatted").cast("long")))
    packed = running_totals(nodes, ["path"], "size").withColumn("start", F.col("before"))
    packed = materialize(packed.withColumn("end", F.col("start") + F.col("size")), "chat-nodes")

    # The turns above a node are the shorter paths; each is found by its digest.
    step = 24
    above = (packed.where("depth > 1")
             .select("node", F.explode(F.sequence(F.lit(1), F.col("depth") - 1)).alias("level"), "path")
             .select("node", F.sha2(F.col("path").substr(F.lit(1), F.col("level") * step), 256).alias("upper")))
    uppers = packed.select(F.col("node").alias("upper"), F.struct("start", "end").alias("stretch"))
    context = above.join(uppers, "upper").groupBy("node").agg(F.sort_array(F.collect_list("stretch")).alias("context"))
    tree = (packed.join(context, "node", "left")
            .select("node", "start", "end", F.col("reached").alias("position"),
                    F.coalesce("context", F.array().cast("array<struct<start:bigint,end:bigint>>")).alias("context"),
                    "formatted", "loss_start", "loss_end"))
    return tree, placed.select("id", "depth", "node")


def read_conversations(tree: DataFrame, ways: DataFrame) -> DataFrame:
    """Conversations read back from a prefix tree: ``id`` and ``turns`` in order.

    A turn has ``role``, ``text``, ``loss`` (the unescaped text trained on) and
    ``chars``, the length of its formatted form.
    """
    role, text = parsed_turn(F.col("formatted"))
    masked = F.col("formatted").substr(F.col("loss_start") + 1, F.col("loss_end") - F.col("loss_start"))
    turns = materialize(tree.select("node", role.alias("role"), text.alias("text"), unescape(masked).alias("loss"),
                                    F.length("formatted").alias("chars")), "chat-read")
    return (ways.join(turns, "node")
            .groupBy("id").agg(F.sort_array(F.collect_list(F.struct("depth", "role", "text", "loss", "chars"))).alias("turns")))
