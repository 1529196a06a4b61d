"""Chat turns as training text, laid out by a declarative template. Only SQL functions are used.

A template is a finite-state machine whose state is the role that spoke last. Each turn is a
transition, which emits the role's opening marker, the turn's text and the role's closing marker as
segments, each with a flag that says whether a model is to learn it. A turn that the machine does
not allow is formatted like any other and marked with its ``violation``.
"""

from __future__ import annotations

import re
from collections.abc import Callable, Iterable, Mapping
from dataclasses import dataclass
from itertools import product

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_join,
    broadcast,
    ceil,
    coalesce,
    col,
    collect_list,
    collect_set,
    concat,
    count,
    flatten,
    inline,
    isnull,
    lag,
    lead,
    lit,
    map_from_arrays,
    regexp_extract,
    regexp_extract_all,
    regexp_replace,
    row_number,
    sort_array,
    struct,
    transform,
    try_element_at,
    when,
)

from plantroom.llm.support.batches import sanitized_text
from plantroom.operators.skew import BLOCK, with_range_blocks

START = "<start>"
ESCAPE = "\\"

UNKNOWN_ROLE = "unknown_role"
OUT_OF_ORDER = "out_of_order"
UNFINISHED = "unfinished"

_TURN_SORT_COLUMNS = ["unnumbered", "turn", "role", "text"]
# A row of formatted segments takes many times the memory of its text, so it holds few turns.
_TURNS_PER_CHUNK = 256


@dataclass(frozen=True)
class Role:
    """The markers of a role's turns, the states that it ``follows``, and what is learned."""

    opening: str
    closing: str
    follows: tuple[str, ...]
    may_end: bool = False
    learn_text: bool = False
    learn_closing: bool = False


@dataclass(frozen=True)
class ChatTemplate:
    """The roles, and the markers before a conversation and around the turn of an unknown role.

    Such a turn is written as the first of the ``unknown`` markers, the role's name, the second,
    the text and the third.
    """

    roles: Mapping[str, Role]
    begin: str = "<s>"
    unknown: tuple[str, str, str] = ("[ROLE]", "[/ROLE]", "[END]")

    def __post_init__(self) -> None:
        if any(len(marker) < 2 or ESCAPE in marker for marker in self.markers):
            raise ValueError("a marker needs at least two characters, and no backslash")
        openings = [
            self.begin,
            self.unknown[0],
            *(role.opening for role in self.roles.values()),
        ]
        if len(set(openings)) < len(openings):
            raise ValueError("each role needs an opening marker of its own")
        for one, other in product(self.markers, repeat=2):
            runs_into = any(other.startswith(one[at:]) for at in range(1, len(one)))
            if runs_into or (one != other and one in other):
                raise ValueError(f"the markers {one} and {other} can overlap")

    @property
    def closings(self) -> list[str]:
        return [self.unknown[2], *(role.closing for role in self.roles.values())]

    @property
    def markers(self) -> list[str]:
        openings = (role.opening for role in self.roles.values())
        return sorted({self.begin, *self.unknown, *openings, *self.closings})

    def escape(self, text: Column) -> Column:
        """Double each backslash, and put one after the first character of each marker."""
        starts = [
            f"{re.escape(marker[0])}(?={re.escape(marker[1:])})"
            for marker in self.markers
        ]
        return regexp_replace(text, "|".join([re.escape(ESCAPE), *starts]), r"$0\\")

    @staticmethod
    def unescape(text: Column) -> Column:
        return regexp_replace(text, r"(?s)\\(.)", "$1")


INSTRUCT = ChatTemplate(
    {
        "system": Role("<<SYS>>", "<</SYS>>", follows=(START,)),
        "user": Role("[INST]", "[/INST]", follows=(START, "system", "assistant")),
        "assistant": Role(
            "[ANS]", "</s>", follows=("user", "tool"), may_end=True, learn_text=True
        ),
        "tool": Role("[TOOL]", "[/TOOL]", follows=("assistant", "tool")),
    }
)


def chat_segments(turns: DataFrame, template: ChatTemplate = INSTRUCT) -> DataFrame:
    """The segments of the rows ``conv_id``, ``turn``, ``role`` and ``text``.

    A segment has ``conv_id``, the ``position`` of its turn from 1, its ``part`` within the turn,
    its ``text``, ``loss`` and the turn's ``violation``, which is null if the machine allows it.

    Turns go by ``turn`` with nulls last, then by role and text. Repeated rows are repeated turns.
    A null text or role is empty, and rows without a ``conv_id`` are one conversation. A huge
    conversation is cut into blocks, which are told the state in which they start.
    """
    return _segments(_assign_turn_blocks(turns), template).drop(BLOCK)


def format_chats(turns: DataFrame, template: ChatTemplate = INSTRUCT) -> DataFrame:
    """Per conversation its whole ``text``, its ``segments`` with their loss, and ``violations``.

    This makes each conversation one row. Use `chat_segments` for those that are too long for that.
    """
    joins = {
        "text": join_texts,
        "segments": flatten,
        "violations": lambda found: sort_array(array_distinct(flatten(found))),
    }
    return summarize_chats(turns, lambda blocks: blocks, joins, template)


def summarize_chats(
    turns: DataFrame,
    measure: Callable[[DataFrame], DataFrame],
    joins: Mapping[str, Callable[[Column], Column]],
    template: ChatTemplate = INSTRUCT,
) -> DataFrame:
    """Per conversation the columns named in ``joins``, worked out a few turns at a time.

    ``measure`` adds columns to rows like those of `format_chats`, each of which holds a stretch of
    turns. The blocks of a huge conversation are measured in separate tasks. Only the named columns
    are gathered, and each one's function joins the array of its values, in the order of the turns.
    """
    in_order = sort_array(collect_list(struct("start", *joins))).alias("stretches")
    joined = [join(col("stretches")[name]).alias(name) for name, join in joins.items()]

    def summarized(rows: DataFrame) -> DataFrame:
        measured = measure(_group_into_chunks(rows, template))
        return measured.groupBy("conv_id").agg(in_order).select("conv_id", *joined)

    blocked = _assign_turn_blocks(turns)
    is_cut = col(BLOCK).isNotNull()
    # One shuffle serves both to order and to gather the conversations that are not cut.
    uncut = blocked.filter(~is_cut).repartition("conv_id")
    return summarized(uncut).unionByName(summarized(blocked.filter(is_cut)))


def join_texts(texts: Column) -> Column:
    return array_join(texts, "")


def read_turns(formatted: Column, template: ChatTemplate = INSTRUCT) -> Column:
    """The ``role`` and original ``text`` of each turn in the text of a formatted conversation."""
    openings = [role.opening for role in template.roles.values()]
    before_name, after_name, _ = map(re.escape, template.unknown)
    header = f"({_build_marker_pattern(openings)}|{before_name}(.*?){after_name})"
    pattern = f"(?s){header}(.*?)(?:{_build_marker_pattern(template.closings)})"
    role_of = map_from_arrays(lit(openings), lit(list(template.roles)))

    def parsed(turn: Column) -> Column:
        opening, name, text = (
            regexp_extract(turn, pattern, group) for group in (1, 2, 3)
        )
        role = coalesce(try_element_at(role_of, opening), template.unescape(name))
        return struct(role.alias("role"), template.unescape(text).alias("text"))

    return transform(regexp_extract_all(formatted, lit(pattern), 0), parsed)


def extract_trainable_text(segments: Column) -> Column:
    """The original text of all segments under the loss mask, with nothing between them."""
    learned = F.filter(segments, lambda segment: segment["loss"])
    return ChatTemplate.unescape(array_join(learned["text"], ""))


def _build_marker_pattern(markers: Iterable[str]) -> str:
    return "|".join(map(re.escape, markers))


def _assign_turn_blocks(turns: DataFrame) -> DataFrame:
    role = coalesce(col("role").cast("string"), lit("")).alias("role")
    rows = turns.select(
        "conv_id", isnull("turn").alias("unnumbered"), "turn", role, sanitized_text()
    )
    return with_range_blocks(rows, ["conv_id"], _TURN_SORT_COLUMNS).withColumn(
        "block", struct("conv_id", BLOCK)
    )


def _group_into_chunks(blocked: DataFrame, template: ChatTemplate) -> DataFrame:
    segment = struct("position", "part", "text", "loss")
    return (
        _segments(blocked, template)
        .groupBy(
            "conv_id", BLOCK, ceil(col("position") / _TURNS_PER_CHUNK).alias("stretch")
        )
        .agg(
            F.min("position").alias("start"),
            sort_array(collect_list(segment)).alias("segments"),
            sort_array(collect_set("violation")).alias("violations"),
        )
        .withColumn("text", join_texts(col("segments.text")))
    )


def _segments(blocked: DataFrame, template: ChatTemplate) -> DataFrame:
    role, position = col("role"), col("position")
    named = concat(
        lit(template.unknown[0]), template.escape(role), lit(template.unknown[1])
    )

    def setting(name: str, otherwise: Column) -> Column:
        values = [getattr(declared, name) for declared in template.roles.values()]
        by_role = map_from_arrays(lit(list(template.roles)), lit(values))
        return coalesce(try_element_at(by_role, role), otherwise)

    never = lit(False)
    emitted = [
        (when(position == 1, template.begin), never),
        (setting("opening", named), never),
        (template.escape(col("text")), setting("learn_text", never)),
        (setting("closing", lit(template.unknown[2])), setting("learn_closing", never)),
    ]
    parts = [
        struct(lit(number).alias("part"), text.alias("text"), loss.alias("loss"))
        for number, (text, loss) in enumerate(emitted)
    ]
    violation = _violation(template).alias("violation")
    segments = _with_transitions(blocked).select(
        "conv_id", BLOCK, "position", inline(array(*parts)), violation
    )
    return segments.filter(col("text").isNotNull())


def _with_transitions(blocked: DataFrame) -> DataFrame:
    """Each turn with its ``position``, the ``state`` before it, and whether it ``is_last``."""
    # One row for each block of a huge conversation, of which there are a bounded number.
    across = Window.partitionBy("block.conv_id").orderBy(f"block.{BLOCK}")
    handovers = (
        blocked.filter(col(BLOCK).isNotNull())
        .groupBy("block")
        .agg(
            count("*").alias("turns"),
            F.max(struct(*_TURN_SORT_COLUMNS[:3]))["role"].alias("last_role"),
        )
        .select(
            "block",
            (F.sum("turns").over(across) - col("turns")).alias("turns_before"),
            lag("last_role").over(across).alias("first_state"),
            lead("turns").over(across).alias("next_turns"),
        )
    )
    within = Window.partitionBy("conv_id", BLOCK).orderBy(*_TURN_SORT_COLUMNS)
    return blocked.join(broadcast(handovers), "block", "left").select(
        "conv_id",
        BLOCK,
        "role",
        "text",
        (row_number().over(within) + coalesce("turns_before", lit(0))).alias(
            "position"
        ),
        coalesce(lag("role").over(within), "first_state", lit(START)).alias("state"),
        (isnull(lead("role").over(within)) & isnull("next_turns")).alias("is_last"),
    )


def _violation(template: ChatTemplate) -> Column:
    role = col("role")
    verdict = when(~col("role").isin(*template.roles), UNKNOWN_ROLE)
    for name, declared in template.roles.items():
        is_allowed = col("state").isin(list(declared.follows))
        verdict = verdict.when((role == name) & ~is_allowed, OUT_OF_ORDER)
    accepting = [name for name, declared in template.roles.items() if declared.may_end]
    return verdict.when(col("is_last") & ~role.isin(accepting), UNFINISHED)
