"""Convert conversations into training examples, one per assistant reply, and parse them back.

A transcript wraps each turn in the markers of its role:

    [SYS]Be brief.[/SYS][INST]Hello[/INST]<s>Hi.</s>[ROLE]tool[/ROLE]42[END]

Markers inside a turn's text are escaped by inserting a backslash after their first character, in
addition to any backslashes already there. This keeps the text from closing its turn and is fully
reversible. Everything runs as Spark expressions.
"""

import re

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

TRAINED_ROLE = "assistant"
MARKERS = {
    "system": ("[SYS]", "[/SYS]"),
    "user": ("[INST]", "[/INST]"),
    TRAINED_ROLE: ("<s>", "</s>"),
}
ROLE_START = "[ROLE]"
ROLE_END = "[/ROLE]"
OTHER_END = "[END]"

_START_MARKERS = [opener for opener, _ in MARKERS.values()]
_END_MARKERS = [*(closer for _, closer in MARKERS.values()), OTHER_END]
_EXAMPLES_PER_CHUNK = 32


def prefix_examples(turns: DataFrame, keep_unanswered: bool = False) -> DataFrame:
    """Build one example per assistant turn in `turns` (`conv_id`, `turn`, `role`, `text`).

    Returns `conv_id`, a zero-based `example` index, and the transcript `text` up to and including
    that reply. The loss mask covers only the reply: code points [`loss_start`, `loss_end`), which
    exclude the closing marker. `is_last` flags an example that contains the whole conversation.
    With `keep_unanswered`, a conversation that does not end in a reply also gets such an example,
    with an empty loss mask.

    A null text or role is treated as empty, and rows with a null `conv_id` form one conversation.
    Turns are ordered by `turn` (nulls last), then by role and text; duplicate rows are kept as
    separate turns. Other columns are ignored. A conversation must fit in one row, because its last
    example contains all of it.
    """
    role, text = (F.coalesce(name, F.lit("")).alias(name) for name in ("role", "text"))
    normalized_turns = turns.select("conv_id", "turn", role, text)
    turn_window = Window.partitionBy("conv_id").orderBy(
        F.asc_nulls_last("turn"), "role", "text"
    )
    cumulative_window = turn_window.rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    rendered_turns = (
        normalized_turns.withColumn(
            "is_last", F.lead("role").over(turn_window).isNull()
        )
        .withColumn("rendered", _render_turn(F.col("role"), F.col("text")))
        .withColumn("end", F.sum(F.length("rendered")).over(cumulative_window))
    )

    end = F.col("end")
    is_reply = F.col("role") == TRAINED_ROLE
    start = end - F.length("rendered")
    opener, closer = MARKERS[TRAINED_ROLE]
    example_bounds = F.struct(
        end,
        F.when(is_reply, start + len(opener)).otherwise(end).alias("loss_start"),
        F.when(is_reply, end - len(closer)).otherwise(end).alias("loss_end"),
        "is_last",
    )
    ends_example = is_reply | (F.col("is_last") & F.lit(keep_unanswered))
    ordered_turns = F.sort_array(F.collect_list(F.struct("end", "rendered")))[
        "rendered"
    ]
    conversations = rendered_turns.groupBy("conv_id").agg(
        F.array_join(ordered_turns, "").alias("transcript"),
        F.sort_array(F.collect_list(F.when(ends_example, example_bounds))).alias(
            "cuts"
        ),
    )

    # Output size is quadratic in conversation length, so spread chunks across tasks to limit skew.
    chunk_starts = F.sequence(F.lit(0), F.size("cuts") - 1, F.lit(_EXAMPLES_PER_CHUNK))
    chunks = (
        conversations.filter(F.size("cuts") > 0)
        .withColumn("first", F.explode(chunk_starts))
        .withColumn("cuts", F.slice("cuts", F.col("first") + 1, _EXAMPLES_PER_CHUNK))
        .repartition("conv_id", "first")
    )
    return chunks.select("*", F.posexplode("cuts").alias("number", "cut")).select(
        "conv_id",
        (F.col("first") + F.col("number")).alias("example"),
        F.left("transcript", F.col("cut.end").cast("int")).alias("text"),
        *("cut.loss_start", "cut.loss_end", "cut.is_last"),
    )


def parse_turns(transcript: Column) -> Column:
    """Parse a transcript into an array of (`role`, `text`) structs."""
    start_pattern = (
        f"({_any_of(_START_MARKERS)}|{re.escape(ROLE_START)}(.*?){re.escape(ROLE_END)})"
    )
    pattern = f"(?s){start_pattern}(.*?)(?:{_any_of(_END_MARKERS)})"

    def parse_turn(turn: Column) -> Column:
        cases = [
            F.when(turn.startswith(opener), role)
            for role, (opener, _) in MARKERS.items()
        ]
        role = F.coalesce(*cases, unescape(F.regexp_extract(turn, pattern, 2)))
        text = unescape(F.regexp_extract(turn, pattern, 3))
        return F.struct(role.alias("role"), text.alias("text"))

    return F.transform(F.regexp_extract_all(transcript, F.lit(pattern), 0), parse_turn)


def trained_text() -> Column:
    """Return the unescaped text covered by an example's loss mask."""
    start = F.col("loss_start").cast("int")
    end = F.col("loss_end").cast("int")
    return unescape(F.col("text").substr(start + 1, end - start))


def escape(text: Column) -> Column:
    return F.regexp_replace(text, _marker_start(), r"$1\\")


def unescape(text: Column) -> Column:
    return F.regexp_replace(text, _marker_start() + r"\\", "$1")


def _marker_start() -> str:
    """Build a regex for the first character of a marker escaped with zero or more backslashes."""
    markers = [*_START_MARKERS, *_END_MARKERS, ROLE_START, ROLE_END]
    alternatives = [
        rf"{re.escape(first)}(?=\\*(?:{_any_of([m[1:] for m in markers if m[0] == first])}))"
        for first in sorted({marker[0] for marker in markers})
    ]
    return f"({'|'.join(alternatives)})"


def _any_of(strings: list[str]) -> str:
    return "|".join(map(re.escape, strings))


def _render_turn(role: Column, text: Column) -> Column:
    def get_marker(index: int, default: Column) -> Column:
        cases = [F.when(role == name, pair[index]) for name, pair in MARKERS.items()]
        return F.coalesce(*cases, default)

    custom_opener = F.concat(F.lit(ROLE_START), escape(role), F.lit(ROLE_END))
    return F.concat(
        get_marker(0, custom_opener), escape(text), get_marker(1, F.lit(OTHER_END))
    )
