"""Repair conversations into a valid role order at minimum cost and render them for training.

A state machine defines the allowed role transitions. Dynamic programming over it decides, for each
turn, whether to keep or relabel its role, merge it into the previous message, or insert empty
messages before it.

Long conversations are split into parts so that no task has to process a whole one. Each part
produces a small matrix of minimum costs between every pair of states. These matrices determine the
optimal state at each boundary, so the parts can be repaired in parallel at the same total cost.
"""

from __future__ import annotations

import math
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import lru_cache, partial
from itertools import pairwise
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from dockcast.functions.names import quoted_col
from dockcast.llm.columns import text_or_empty
from dockcast.llm.tasks import map_batches, rebatch_by_group
from dockcast.operators.joins import lookup_join
from dockcast.operators.ordering import with_position
from dockcast.workspace import materialize

# The state is the last message's role. NOBODY is the start state and also marks unlabelled turns.
_STATES = SYSTEM, USER, ASSISTANT, NOBODY = range(4)
_ALLOWED_TRANSITIONS = {
    NOBODY: (SYSTEM, USER),
    SYSTEM: (USER,),
    USER: (ASSISTANT,),
    ASSISTANT: (USER,),
}
# Each role's canonical name, followed by the aliases found in chat exports.
_ROLE_NAMES = {
    SYSTEM: ("system", "developer"),
    USER: ("user", "human"),
    ASSISTANT: ("assistant", "bot", "model"),
}

_BOUNDARY_SCHEMA = "conv_id bigint, chunk bigint, part int, entry int, exit int"
_RENDERED_SCHEMA = (
    "conv_id bigint, part int, n_turns int, cost double, n_merged int, n_relabelled int, "
    "n_inserted int, messages array<struct<role: string, start: bigint, end: bigint>>, text string"
)


@dataclass(frozen=True)
class RepairCosts:
    """The cost of each repair operation. `label` assigns a role to a turn with no known role."""

    merge: float = 1.0
    label: float = 1.0
    insert: float = 2.0
    relabel: float = 3.0


@dataclass(frozen=True)
class ChatTemplate:
    """The prefix and suffix of each message, and the separator between merged turns."""

    opening: str = "<|im_start|>{role}\n"
    closing: str = "<|im_end|>\n"
    joiner: str = "\n\n"


class _RepairAction(NamedTuple):
    """One turn's repair: roles of empty messages inserted before it, its role and a merge flag."""

    inserted: tuple[int, ...]
    role: int
    merged: bool


@lru_cache
def _shortest_role_path(state: int, role: int) -> tuple[int, ...] | None:
    """Return the shortest valid non-empty role sequence from `state` to `role`, if any."""
    paths = [(first_role,) for first_role in _ALLOWED_TRANSITIONS[state]]
    for path in paths:
        if path[-1] == role:
            return path
        paths.extend(
            (*path, next_role)
            for next_role in _ALLOWED_TRANSITIONS[path[-1]]
            if next_role not in path
        )
    return None


def _candidate_repairs(
    costs: RepairCosts, state: int, input_role: int
) -> Iterator[tuple[float, _RepairAction]]:
    for role in _ROLE_NAMES:
        label_cost = (
            0.0
            if role == input_role
            else costs.label if input_role == NOBODY else costs.relabel
        )
        if path := _shortest_role_path(state, role):
            yield label_cost + costs.insert * (len(path) - 1), _RepairAction(
                path[:-1], role, False
            )
        if role == state:
            yield label_cost + costs.merge, _RepairAction((), role, True)


def _closing_roles(state: int) -> tuple[int, ...]:
    """Return the roles of the empty messages needed to end on the required assistant message."""
    return () if state == ASSISTANT else _shortest_role_path(state, ASSISTANT)


def _best_final_state(costs: RepairCosts, min_costs: Sequence[float]) -> int:
    return min(
        _STATES,
        key=lambda state: min_costs[state] + costs.insert * len(_closing_roles(state)),
    )


@lru_cache(maxsize=64)
def _build_trellis(
    costs: RepairCosts, entry: int, roles: tuple[int, ...]
) -> tuple[list, list[dict]]:
    """Run the Viterbi forward pass, returning each end state's minimum cost and the backpointers."""
    min_costs = [0.0 if state == entry else math.inf for state in _STATES]
    backpointers = []
    for input_role in roles:
        prev_costs = min_costs
        min_costs = [math.inf] * len(_STATES)
        backpointers.append({})
        for state in _STATES:
            for cost, action in _candidate_repairs(costs, state, input_role):
                if prev_costs[state] + cost < min_costs[action.role]:
                    min_costs[action.role], backpointers[-1][action.role] = prev_costs[
                        state
                    ] + cost, (state, action)
    return min_costs, backpointers


def format_chats(
    turns_df: DataFrame,
    costs: RepairCosts = RepairCosts(),
    template: ChatTemplate = ChatTemplate(),
    *,
    conv_id: str = "conv_id",
    turn: str = "turn",
    role: str = "role",
    text: str = "text",
    part_turns: int = 1024,
) -> DataFrame:
    """Render each conversation as an optional system message followed by user/assistant pairs.

    Returns one row per conversation `part`, with the rendered `text`, the repair `cost` and counts,
    and `messages`: each message's role and content offsets in code points, for loss masking. Only
    conversations with more than `part_turns` turns have multiple parts. Concatenating the parts in
    order gives the full text, and a message that spans a boundary is listed in both parts.

    Text is never dropped or truncated: every input row is a turn, including duplicates. Null text
    is treated as empty, and a null or unknown role is assigned the lowest-cost role. Null turn
    numbers sort last; ties are broken by role (system first), then by a hash of the text. Rows with
    a null conversation id form one conversation. Empty input returns no rows, and other columns are
    ignored.
    """
    normalized_df = turns_df.select(
        quoted_col(conv_id).cast("bigint").alias("conv_id"),
        quoted_col(turn).alias("turn"),
        _encode_role(quoted_col(role)).alias("role"),
        text_or_empty(text).alias("text"),
    ).withColumn("tie", F.xxhash64("text"))
    sort_keys = [F.asc_nulls_last("turn"), "role", "tie"]
    counts_df = normalized_df.groupBy("conv_id").count()
    long_convs_df = materialize(
        counts_df.filter(F.col("count") > part_turns), "long-conversations"
    )
    single_part_cols = {
        "part": F.lit(0),
        "entry": F.lit(NOBODY),
        "exit": F.lit(None).cast("int"),
    }
    if long_convs_df.isEmpty():
        parts_df = normalized_df.withColumns(single_part_cols)
    else:
        joined_df = lookup_join(
            normalized_df, long_convs_df, ["conv_id"], match_nulls=True
        )
        split_df = _split_into_parts(
            joined_df.filter("count IS NOT NULL"), sort_keys, costs, part_turns
        )
        parts_df = (
            joined_df.filter("count IS NULL")
            .withColumns(single_part_cols)
            .unionByName(split_df)
        )
    sorted_df = parts_df.repartition("conv_id", "part").sortWithinPartitions(
        "conv_id", "part", *sort_keys
    )
    return map_batches(
        sorted_df, partial(_repair_parts, costs, template), _RENDERED_SCHEMA
    )


def _encode_role(role: Column) -> Column:
    name, code = F.lower(F.trim(role)), F.lit(NOBODY)
    for role_code, aliases in _ROLE_NAMES.items():
        code = F.when(name.isin(*aliases), role_code).otherwise(code)
    return code


def _split_into_parts(
    df: DataFrame, sort_keys: list, costs: RepairCosts, part_turns: int
) -> DataFrame:
    """Add each turn's `part` and its optimal `entry` and `exit` states. The last `exit` is null."""
    indexed_df = with_position(df, ["conv_id", *sort_keys], "place").rows
    indexed_df = indexed_df.withColumn("chunk", F.floor(F.col("place") / part_turns))
    roles = F.sort_array(F.collect_list(F.struct("place", "role")))["role"].alias(
        "roles"
    )
    part_costs_df = map_batches(
        indexed_df.groupBy("conv_id", "chunk").agg(roles),
        partial(_compute_part_costs, costs),
        "conv_id bigint, chunk bigint, prices array<double>",
    )
    sorted_df = part_costs_df.repartition("conv_id").sortWithinPartitions(
        "conv_id", "chunk"
    )
    boundaries_df = materialize(
        map_batches(
            sorted_df, partial(_select_boundary_states, costs), _BOUNDARY_SCHEMA
        ),
        "cuts",
    )
    return lookup_join(
        indexed_df, boundaries_df, ["conv_id", "chunk"], match_nulls=True
    ).drop("place", "chunk")


def _compute_part_costs(
    costs: RepairCosts, batches: Iterator[pa.RecordBatch]
) -> Iterator[dict]:
    for batch in batches:
        cost_matrices = [
            [
                cost
                for entry in _STATES
                for cost in _build_trellis(costs, entry, tuple(roles.as_py()))[0]
            ]
            for roles in batch["roles"]
        ]
        yield {
            "conv_id": batch["conv_id"],
            "chunk": batch["chunk"],
            "prices": cost_matrices,
        }


def _select_boundary_states(
    costs: RepairCosts, batches: Iterator[pa.RecordBatch]
) -> Iterator[dict]:
    for batch, offsets in rebatch_by_group(batches, "conv_id"):
        cost_matrices = (
            batch["prices"].flatten().to_numpy().reshape(-1, len(_STATES), len(_STATES))
        )
        for start, end in pairwise(offsets.tolist()):
            min_costs = cost_matrices[start, NOBODY]
            backpointers = []
            for cost_matrix in cost_matrices[start + 1 : end]:
                total_costs = min_costs[:, None] + cost_matrix
                min_costs = total_costs.min(axis=0)
                backpointers.append(total_costs.argmin(axis=0).tolist())
            exit_states = [_best_final_state(costs, min_costs)]
            for entry_states in reversed(backpointers):
                exit_states.append(entry_states[exit_states[-1]])
            boundary_states = exit_states[:0:-1]
            yield {
                "conv_id": batch["conv_id"][start:end],
                "chunk": batch["chunk"][start:end],
                "part": list(range(end - start)),
                "entry": [NOBODY, *boundary_states],
                "exit": [*boundary_states, None],
            }


def _repair_parts(
    costs: RepairCosts, template: ChatTemplate, batches: Iterator[pa.RecordBatch]
) -> Iterator[list[dict]]:
    for batch, offsets in rebatch_by_group(batches, "conv_id", "part"):
        roles, texts = batch["role"].to_pylist(), batch["text"].to_pylist()
        parts = (
            batch.select(["conv_id", "part", "entry", "exit"])
            .take(offsets[:-1])
            .to_pylist()
        )
        yield [
            part
            | _repair_part(
                costs, template, part, tuple(roles[start:end]), texts[start:end]
            )
            for part, (start, end) in zip(parts, pairwise(offsets.tolist()))
        ]


def _repair_part(
    costs: RepairCosts,
    template: ChatTemplate,
    part: dict,
    roles: tuple[int, ...],
    texts: list[str],
) -> dict:
    min_costs, backpointers = _build_trellis(costs, part["entry"], roles)
    is_last = part["exit"] is None
    state = _best_final_state(costs, min_costs) if is_last else part["exit"]
    closing_roles = _closing_roles(state) if is_last else ()
    cost = min_costs[state] + costs.insert * len(closing_roles)
    actions = []
    for turn_backpointers in reversed(backpointers):
        state, action = turn_backpointers[state]
        actions.insert(0, action)

    buffer = _ChatBuffer(template, begun=part["entry"] != NOBODY)
    for action, text in zip(actions, texts):
        for role in action.inserted:
            buffer.add(role, "")
        buffer.add(action.role, text, action.merged)
    for role in closing_roles:
        buffer.add(role, "")
    return {
        "n_turns": len(actions),
        "cost": cost,
        "n_merged": sum(action.merged for action in actions),
        "n_relabelled": sum(
            action.role != input_role for action, input_role in zip(actions, roles)
        ),
        "n_inserted": sum(len(action.inserted) for action in actions)
        + len(closing_roles),
        "messages": buffer.messages,
        "text": "".join(buffer.pieces) + (template.closing if is_last else ""),
    }


class _ChatBuffer:
    """Accumulates rendered text and message offsets. The last message is left unterminated."""

    def __init__(self, template: ChatTemplate, begun: bool) -> None:
        self._template = template
        self._begun = begun
        self._length = 0
        self.pieces, self.messages = [], []

    def add(self, role: int, content: str, merged: bool = False) -> None:
        template = self._template
        name = _ROLE_NAMES[role][0]
        header = (template.closing if self._begun else "") + template.opening.format(
            role=name
        )
        prefix = template.joiner if merged else header
        if not (merged and self.messages):
            self.messages.append({"role": name, "start": self._length + len(prefix)})
        self.pieces += [prefix, content]
        self._begun, self._length = True, self._length + len(prefix) + len(content)
        self.messages[-1]["end"] = self._length
