"""Format the best reply paths of message trees as conversations.

All steps are DataFrame operations.  Paths are followed with self-joins that
double their reach each time, so a tree ``d`` messages deep needs about
``log2(d)`` of them and every join moves one small row per message.

A turn is ``<|im_start|>role<|im_sep|>text<|im_end|>``.  Control strings inside
roles and texts get a backslash after their first character, and backslashes are
doubled, so that the turns can be read back exactly.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from strata.session import new_run_dir

START, SEPARATOR, END = "<|im_start|>", "<|im_sep|>", "<|im_end|>"
#: Control strings of common chat templates; the lookahead follows their first character.
CONTROL = r"(<(?=\||/?s>|</?SYS>>)|\[(?=/?INST\]))"


def escape(text: Column) -> Column:
    return F.regexp_replace(F.replace(text, F.lit("\\"), F.lit("\\\\")), CONTROL, r"$1\\")


def unescape(text: Column) -> Column:
    return F.regexp_replace(text, r"\\(\\)?", "$1")


def linear_replies(conversations: DataFrame) -> DataFrame:
    """Turns (conv_id, turn, role, text) as trees in which each turn answers the one before.

    Turns that share a number follow each other by role and text; null numbers come first.
    """
    order = Window.partitionBy("conv_id").orderBy("turn", "role", "text")
    numbered = conversations.select(
        F.col("conv_id").alias("tree_id"), F.row_number().over(order).cast("long").alias("message_id"),
        "role", "text")
    return numbered.withColumns({
        "parent_id": F.when(F.col("message_id") > 1, F.col("message_id") - 1),
        "score": F.lit(0.0)})


def best_paths(spark: SparkSession, messages: DataFrame, paths_per_tree: int = 1) -> DataFrame:
    """Messages on the chosen root-to-leaf paths: (tree_id, path_id, message_id, from_leaf).

    A path's rank is the mean score of its messages (null: 0), then the smaller
    leaf id; path_id is the leaf.  (tree_id, message_id) must be unique.  A
    message whose parent does not exist is a root; paths that run into a cycle
    of parents are left out.
    """
    folder = new_run_dir(spark, "reply-trees")
    found = messages.select("tree_id", F.col("message_id").alias("parent_id"), F.lit(True).alias("known"))
    (messages.select("tree_id", "message_id", "parent_id", F.coalesce("score", F.lit(0.0)).alias("total"))
     .join(found, ["tree_id", "parent_id"], "left")
     .select("tree_id", "message_id", F.when(F.col("known"), F.col("parent_id")).alias("above"),
             "total", F.lit(1).cast("long").alias("n"))
     .write.parquet(f"{folder}/0"))
    reach = [spark.read.parquet(f"{folder}/0")]
    size = reach[0].count()
    while 2 ** (len(reach) - 1) <= size and not reach[-1].where("above IS NOT NULL").isEmpty():
        last = reach[-1]
        further = last.select("tree_id", F.col("message_id").alias("above"), F.col("above").alias("next"),
                              F.col("total").alias("more"), F.col("n").alias("n_more"))
        # Messages that have reached their root stay as they are.
        (last.where("above IS NOT NULL").join(further, ["tree_id", "above"], "left")
         .select("tree_id", "message_id", F.col("next").alias("above"),
                 (F.col("total") + F.coalesce("more", F.lit(0.0))).alias("total"),
                 (F.col("n") + F.coalesce("n_more", F.lit(0))).alias("n"))
         .unionByName(last.where("above IS NULL"))
         .write.parquet(f"{folder}/{len(reach)}"))
        reach.append(spark.read.parquet(f"{folder}/{len(reach)}"))
    parents = reach[0].where("above IS NOT NULL").select("tree_id", F.col("above").alias("message_id"))
    rank = Window.partitionBy("tree_id").orderBy(F.desc(F.col("total") / F.col("n")), "message_id")
    path = (reach[-1].where("above IS NULL").join(parents, ["tree_id", "message_id"], "left_anti")
            .withColumn("rank", F.row_number().over(rank)).where(F.col("rank") <= paths_per_tree)
            .select("tree_id", F.col("message_id").alias("path_id"), "message_id",
                    F.lit(0).cast("long").alias("from_leaf")))
    for k, jump in enumerate(reach[:-1]):
        above = (path.join(jump.where("above IS NOT NULL").select("tree_id", "message_id", "above"),
                           ["tree_id", "message_id"])
                 .select("tree_id", "path_id", F.col("above").alias("message_id"),
                         (F.col("from_leaf") + 2 ** k).alias("from_leaf")))
        path.union(above).write.parquet(f"{folder}/path-{k}")
        path = spark.read.parquet(f"{folder}/path-{k}")
    return path


def format_conversations(spark: SparkSession, messages: DataFrame, paths_per_tree: int = 1,
                         learn_role: str = "assistant") -> DataFrame:
    """One conversation for each chosen path: tree_id, path_id, formatted, loss_spans.

    ``messages`` has tree_id, message_id, parent_id, role, text, score.  Null
    roles and texts are empty.  ``loss_spans`` are the code points (start, stop)
    of the texts by ``learn_role``, as they stand in ``formatted``.
    """
    body = escape(F.coalesce("text", F.lit("")))
    role = escape(F.coalesce("role", F.lit("")))
    turns = (best_paths(spark, messages, paths_per_tree)
             .join(messages.select("tree_id", "message_id", "role", "text"), ["tree_id", "message_id"])
             .select("tree_id", "path_id", "from_leaf", (F.col("role") == learn_role).alias("learn"),
                     F.concat(F.lit(START), role, F.lit(SEPARATOR)).alias("head"), body.alias("body"))
             .withColumn("turn", F.concat("head", "body", F.lit(END))))
    so_far = (Window.partitionBy("tree_id", "path_id").orderBy(F.desc("from_leaf"))
              .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    stop = F.sum(F.length("turn")).over(so_far) - len(END)
    placed = turns.withColumn("stop", stop).withColumn(
        "span", F.when(F.col("learn"), F.struct((F.col("stop") - F.length("body")).alias("start"), "stop")))
    return (placed.groupBy("tree_id", "path_id")
            .agg(F.sort_array(F.collect_list(F.struct("stop", "turn", "span"))).alias("turns"))
            .select("tree_id", "path_id", F.array_join("turns.turn", "").alias("formatted"),
                    F.filter("turns.span", lambda s: s.isNotNull()).alias("loss_spans")))


def read_turns(formatted: Column) -> Column:
    """The turns (role, text) of a formatted conversation."""
    parts = F.split(formatted, r"<\|im_end\|>")
    return F.transform(F.slice(parts, 1, F.greatest(F.size(parts) - 1, F.lit(0))), lambda turn: F.struct(
        unescape(F.substring_index(F.substring(turn, len(START) + 1, 2 ** 31 - 1), SEPARATOR, 1)).alias("role"),
        unescape(F.substring_index(turn, SEPARATOR, -1)).alias("text")))


def learned_text(formatted: Column, spans: Column) -> Column:
    """All text under the loss mask, in order and without escapes."""
    return F.array_join(F.transform(spans, lambda s: unescape(
        F.substring(formatted, s["start"].cast("int") + 1, (s["stop"] - s["start"]).cast("int")))), "")


def conversation_digests(conversations: DataFrame) -> DataFrame:
    """Format (conv_id, turn, role, text) and describe what can be read back from the result."""
    formatted = format_conversations(conversations.sparkSession, linear_replies(conversations))
    turns = formatted.select(F.col("tree_id").alias("conv_id"), "formatted",
                             read_turns(F.col("formatted")).alias("turns"),
                             learned_text(F.col("formatted"), F.col("loss_spans")).alias("learned"))
    lines = F.transform("turns", lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n")))
    return turns.select(
        "conv_id", F.size("turns").cast("long").alias("n_turns"),
        F.sha2(F.array_join(lines, ""), 256).alias("turns_sha256"),
        F.length("learned").cast("long").alias("loss_chars"), F.sha2("learned", 256).alias("loss_sha256"),
        F.length("formatted").cast("long").alias("formatted_chars"))
