"""Format multi-party dialogues as chat training examples, one per participant, using only DataFrame operations."""

from pyspark.sql import DataFrame

from omicweave.functions.expressions import sql_literal, named_columns, quote_identifier
from omicweave.operators.joins import many_to_many_skew_join
from omicweave.operators.ordered import SlicedGroups, WindowAggregate, add_row_numbers
from omicweave.sources.scratch import materialize

# ChatML message delimiters.
OPEN, CLOSE = "<|im_start|>", "<|im_end|>"
SYSTEM, UNKNOWN_SPEAKER = "system", "unknown"

_MARKER_PATTERN = sql_literal(r"<(?=\\*\|im_(?:start|end)\|>)")
_TURN_SORT_COLUMNS = ["turn", "speaker", "content"]
_MESSAGE_HEADER_SQL = (
    rf"concat('{OPEN}', message.role, coalesce(' name=' || message.name, ''), '\n')"
)
_RENDERED_MESSAGE_SQL = rf"concat({_MESSAGE_HEADER_SQL}, message.content, '{CLOSE}\n')"


def render_perspectives(turns: DataFrame, speaker_col: str = "role") -> DataFrame:
    """Render each conversation in ``turns`` (``conv_id``, ``turn``, ``speaker_col``, ``text``) once per participant.

    From a participant's perspective, their own turns have the assistant role and other participants are named users.
    The ``system`` speaker is not a participant and keeps the system role. Returns ``conv_id``, ``speaker``,
    ``messages`` (``role``, ``name``, ``content``, ``train``), the ChatML ``text``, and ``loss_spans``: the zero-based,
    half-open character ranges covering the assistant's content and closing marker.

    To prevent turn injection, markers in texts and names are escaped with a backslash after the ``<``, and line breaks
    in names become spaces. Each perspective is a single row regardless of length; use ``render_perspective_turns`` for
    one row per turn. Turns are ordered by ``turn`` (nulls first), then speaker and text; duplicate rows are all
    rendered. Null text is treated as empty, a null speaker as ``unknown``, and rows with a null ``conv_id`` as one
    conversation. System-only conversations and empty input produce no rows. Other columns are ignored.
    """
    sorted_turns_sql = (
        f"sort_array(collect_list(struct({', '.join(_TURN_SORT_COLUMNS)})))"
    )
    start = f"done.n_chars + length({_MESSAGE_HEADER_SQL})"
    end = f"{start} + length(message.content) + {len(CLOSE)}"
    loss_spans = f"""aggregate(
        messages,
        struct(0L AS n_chars, CAST(array() AS ARRAY<STRUCT<start: BIGINT, end: BIGINT>>) AS spans),
        (done, message) -> struct(
            {end} + 1 AS n_chars,
            IF(message.train, concat(done.spans, array(struct({start} AS start, {end} AS end))), done.spans) AS spans),
        done -> done.spans)"""
    return (
        _normalize_turns(turns, speaker_col)
        .groupBy("conversation")
        .agg(*named_columns(turns=sorted_turns_sql))
        .selectExpr(
            "*", f"explode(array_except(turns.speaker, array('{SYSTEM}'))) AS speaker"
        )
        .selectExpr(
            "conversation.conv_id",
            "speaker",
            f"transform(turns, said -> {_message_expr()}) AS messages",
        )
        .select(
            "*",
            *named_columns(
                text=f"array_join(transform(messages, message -> {_RENDERED_MESSAGE_SQL}), '')",
                loss_spans=loss_spans,
            ),
        )
    )


def render_perspective_turns(turns: DataFrame, speaker_col: str = "role") -> DataFrame:
    """Like ``render_perspectives``, but return one row per turn, for conversations too long for one row or task.

    Returns ``conv_id``, ``speaker``, the turn's zero-based index (``place``), its ``message`` and rendered ``text``,
    and its ``loss_span`` relative to the full perspective, or null. Nulls and duplicates are handled the same way.
    """
    numbered_turns = materialize(
        add_row_numbers(
            _normalize_turns(turns, speaker_col),
            ["conversation"],
            _TURN_SORT_COLUMNS,
            "place",
        )
    )
    participants = (
        numbered_turns.filter(f"speaker != '{SYSTEM}'")
        .select("conversation", "speaker")
        .distinct()
    )
    utterances = numbered_turns.selectExpr(
        "conversation", "place", "struct(speaker, content) AS said"
    )
    messages = many_to_many_skew_join(
        utterances, participants, "conversation"
    ).selectExpr("* EXCEPT (said)", f"{_message_expr()} AS message")
    perspectives = SlicedGroups.of(messages, ["conversation", "speaker"], ["place"])
    span = f"struct(n_chars - length(message.content) - {len(CLOSE) + 1} AS start, n_chars - 1 AS end)"
    return (
        perspectives.with_totals(
            n_chars=WindowAggregate("sum", f"length({_RENDERED_MESSAGE_SQL})")
        )
        .rows()
        .select(
            "*",
            *named_columns(
                text=_RENDERED_MESSAGE_SQL, loss_span=f"IF(message.train, {span}, NULL)"
            ),
        )
        .select(
            "conversation.conv_id", "speaker", "place", "message", "text", "loss_span"
        )
    )


def _normalize_turns(turns: DataFrame, speaker_col: str) -> DataFrame:
    return turns.selectExpr(
        "struct(conv_id) AS conversation",
        "turn",
        f"coalesce(string({quote_identifier(speaker_col)}), '{UNKNOWN_SPEAKER}') AS speaker",
        "coalesce(string(text), '') AS content",
    )


def _message_expr() -> str:
    """Return SQL that converts the ``said`` struct to a chat message from the perspective of ``speaker``."""
    name = _escape_markers(r"translate(said.speaker, '\r\n', '  ')")
    return f"""struct(
        CASE said.speaker WHEN speaker THEN 'assistant' WHEN '{SYSTEM}' THEN 'system' ELSE 'user' END AS role,
        IF(said.speaker IN (speaker, '{SYSTEM}'), NULL, {name}) AS name,
        {_escape_markers("said.content")} AS content,
        said.speaker = speaker AS train)"""


def _escape_markers(text_sql: str) -> str:
    """Return SQL that escapes ChatML markers. Escaped markers gain another backslash, so distinct texts stay distinct."""
    return rf"regexp_replace({text_sql}, {_MARKER_PATTERN}, '<\\\\')"
