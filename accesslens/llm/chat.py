"""Render a dialogue once from each participant's point of view.

For every participant the dialogue is written with that speaker as the
assistant and all others as named users; only what the chosen speaker says is
marked for training.  Instructions (the ``system`` role) stay as they are in
every rendering and are nobody's point of view.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from accesslens.session import new_run_dir, store

SYSTEM = "system"
UNNAMED = "unknown"
#: A speaker's name as it is written: in one line, and without the marks of the chat format.
NAME = r"regexp_replace(replace(m.role, '<|im_', '<| im_'), '\\s+', ' ')"


def unmarked(text: Column) -> Column:
    """The marks of the chat format are broken up where a message contains them."""
    return F.replace(text, F.lit("<|im_"), F.lit("<| im_"))


def placed(message: DataFrame) -> DataFrame:
    """Distinct messages with ``place``, their number within the dialogue, from 0.

    Messages are sorted by range over all tasks and numbered task by task, so a
    dialogue may have any number of them, also under one turn number.
    """
    order, dialogue = ["turn", "role", "text"], ["conv", "own"]
    tasks = store(message.distinct().repartitionByRange(*dialogue, *order).withColumn("task", F.spark_partition_id()),
                  new_run_dir(message.sparkSession, "dialogues"), "messages")
    before = Window.partitionBy(*dialogue).orderBy("task").rowsBetween(Window.unboundedPreceding, -1)
    sizes = tasks.groupBy(*dialogue, "task").count().select(*dialogue, "task", F.coalesce(F.sum("count").over(before), F.lit(0)).alias("before"))
    number = F.row_number().over(Window.partitionBy(*dialogue, "task").orderBy(*order))
    return tasks.withColumn("number", number).join(sizes, [*dialogue, "task"]).withColumn(
        "place", F.col("before") + F.col("number") - 1).drop("task", "number", "before")


def perspectives(turns: DataFrame, messages_per_part: int = 256) -> DataFrame:
    """``conv_id``, ``speaker``, ``part``, ``text`` and ``trained`` for every participant.

    ``turns`` has ``conv_id``, ``turn``, ``role`` (the speaker) and ``text``.
    ``trained`` lists the ``begin`` and ``end`` (exclusive) of the characters of
    ``text`` that count in training.  A dialogue of more than ``messages_per_part``
    messages comes in consecutive parts, so no task holds an endless one.
    Each part begins with the dialogue's opening instructions: those of the first
    part up to the turn in which a participant first speaks.

    A message that was delivered twice is rendered once.  Messages with the same
    turn number follow by speaker and text.  A NULL speaker is named
    ``unknown``, a NULL text is empty, a NULL turn comes first, and a message
    without ``conv_id`` is a dialogue of its own.  A dialogue of instructions
    only has no participant and gives no row.
    """
    message = turns.select(
        "conv_id", F.coalesce(F.col("turn").cast("long"), F.lit(-1)).alias("turn"),
        F.coalesce("role", F.lit(UNNAMED)).alias("role"), unmarked(F.coalesce("text", F.lit(""))).alias("text"))
    own = F.when(F.col("conv_id").isNull(), F.xxhash64("turn", "role", "text")).otherwise(F.lit(0))
    message = message.withColumn("own", own).withColumn("conv", F.coalesce(F.col("conv_id").cast("string"), F.lit("")))
    speakers = message.filter(F.col("role") != SYSTEM).select("conv", "own", F.col("role").alias("speaker")).distinct()
    said = placed(message).withColumn("part", F.floor(F.col("place") / messages_per_part))
    parts = (said.groupBy("conv_id", "conv", "own", "part")
             .agg(F.sort_array(F.collect_list(F.struct("turn", "role", "text"))).alias("said")))
    first = message.filter(F.col("role") != SYSTEM).groupBy("conv", "own").agg(F.min("turn").alias("first_turn"))
    opening = (said.filter((F.col("role") == SYSTEM) & (F.col("part") == 0)).join(first, ["conv", "own"]).filter("turn <= first_turn")
               .groupBy("conv", "own").agg(F.sort_array(F.collect_list(F.struct("turn", "role", "text"))).alias("opening")))
    told = F.expr("IF(opening IS NULL OR part = 0, said, concat(opening, said))")
    viewed = parts.join(opening, ["conv", "own"], "left").withColumn("said", told).drop("opening").join(speakers, ["conv", "own"])
    pieces = F.expr(f"""transform(said, m -> named_struct(
        'head', concat('<|im_start|>', CASE WHEN m.role = speaker THEN 'assistant'
                                            WHEN m.role = '{SYSTEM}' THEN 'system'
                                            ELSE concat('user name=', {NAME}) END, '\\n'),
        'body', concat(m.text, '<|im_end|>'), 'own', m.role = speaker))""")
    spans = F.expr("""aggregate(pieces,
        named_struct('at', 0, 'spans', CAST(array() AS array<struct<begin: int, end: int>>)),
        (done, p) -> named_struct(
            'at', done.at + length(p.head) + length(p.body) + 1,
            'spans', IF(p.own, concat(done.spans, array(named_struct(
                'begin', done.at + length(p.head), 'end', done.at + length(p.head) + length(p.body)))), done.spans)),
        done -> done.spans)""")
    return (viewed.withColumn("pieces", pieces)
            .select("conv_id", "speaker", "part",
                    F.expr("array_join(transform(pieces, p -> concat(p.head, p.body, '\\n')), '')").alias("text"),
                    spans.alias("trained")))
