"""Format conversations into training windows under a token budget, using only built-in Spark functions.

A turn is serialized as ``<|im_start|>role``, a newline, its text, ``<|im_end|>`` and a newline. Every
``<|`` in the text is escaped by inserting a backslash between the two characters, in addition to any
already there. This reversibly keeps special tokens out of the text. Roles are percent-encoded.
"""

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from trendlens.llm.corpus import stored
from trendlens.operators.joins import look_up
from trendlens.operators.ranking import number_rows

TURN_START = "<|im_start|>"
TURN_END = "<|im_end|>\n"
# Per-turn overhead: both markers, the role and two newlines.
_TOKENS_PER_TURN = 5


def escape(text: Column) -> Column:
    """Escape special tokens in ``text``."""
    return F.regexp_replace(text, r"<(\\*+)\|", r"<\\$1|")


def unescape(text: Column) -> Column:
    """Reverse :func:`escape`."""
    return F.regexp_replace(text, r"<\\(\\*+)\|", r"<$1|")


def estimate_tokens(text: Column) -> Column:
    """Estimate one token per four bytes, the usual heuristic for byte-level vocabularies."""
    return F.ceil(F.octet_length(text) / 4)


def parse_turns(text: Column) -> Column:
    """Parse a formatted window into the ``role`` and unescaped ``text`` of each turn."""

    def parse_turn(formatted: Column) -> Column:
        header = F.substring_index(formatted, "\n", 1)
        role = F.url_decode(F.substr(header, F.lit(len(TURN_START) + 1)))
        return F.struct(
            role.alias("role"),
            unescape(F.substr(formatted, F.length(header) + 2)).alias("text"),
        )

    return F.transform(
        F.array_remove(F.split(text, rf"\Q{TURN_END}\E"), ""), parse_turn
    )


def extract_loss_texts(text: Column, loss_spans: Column) -> Column:
    """Extract the unescaped text of each span in a window's loss mask."""
    return F.transform(
        loss_spans,
        lambda span: unescape(F.substr(text, span["start"] + 1, span["length"])),
    )


@dataclass(frozen=True)
class ChatWindows:
    """Pack whole turns into windows of at most ``budget`` tokens, as measured by ``count_tokens``.

    A conversation's leading system turn is prepended to each of its windows. Later windows repeat up to
    ``history_turns`` turns totaling at most ``history_tokens``, budget permitting. Conversations are
    processed in sections of ``section_turns`` turns, and each section starts a new window.
    """

    budget: int = 1024
    history_turns: int = 2
    history_tokens: int = 384
    count_tokens: Callable[[Column], Column] = estimate_tokens
    section_turns: int = 256

    def __post_init__(self):
        if not 0 <= self.history_turns < self.section_turns:
            raise ValueError("The history must be shorter than a section")

    def format(self, turns_df: DataFrame) -> DataFrame:
        """Return one row per window, given rows with ``conv_id``, ``turn``, ``role`` and ``text``.

        Each window has a ``conv_id``, formatted ``text`` and ``n_tokens``. Its first ``n_repeated`` turns are
        repeated context, and ``first_turn`` is the zero-based conversation index of its first new turn.
        ``loss_spans`` holds the ``start`` (zero-based character offset) and ``length`` of each new assistant
        text. Nothing is truncated: an oversized turn gets its own window, flagged ``over_budget``.
        ``is_split`` flags windows from conversations with multiple sections.

        A null text or role is treated as empty. Null turn numbers sort last, and ties are broken by role
        and text. Duplicate rows count as separate turns, rows with a null ``conv_id`` form one
        conversation, and other columns are ignored.
        """
        turn = F.struct(
            F.col("turn").isNull().alias("is_unnumbered"),
            "turn",
            *(
                F.coalesce(F.col(name).cast("string"), F.lit("")).alias(name)
                for name in ("role", "text")
            ),
        )
        turns_df = turns_df.select("conv_id", turn.alias("turn"))
        long_ids_df = stored(
            turns_df.groupBy("conv_id")
            .count()
            .where(F.col("count") > self.section_turns)
            .drop("count")
        )
        short_df = look_up(turns_df, long_ids_df, ["conv_id"], "left_anti").repartition(
            "conv_id"
        )
        unsplit_df = self._windows(
            short_df.withColumns({"section": F.lit(0), "is_new": F.lit(True)}),
            is_split=False,
        )
        if long_ids_df.isEmpty():
            return unsplit_df
        sections_df = self._in_sections(
            look_up(turns_df, long_ids_df, ["conv_id"], "left_semi")
        )
        return unsplit_df.union(
            self._windows(sections_df.repartition("conv_id", "section"), is_split=True)
        )

    def _in_sections(self, turns_df: DataFrame) -> DataFrame:
        """Assign each turn a ``section``, and copy history and system turns into later sections as context.

        Turns are numbered with a distributed sort.
        """
        section_size = self.section_turns
        turn_index = F.col("position") - F.col("opening")
        numbered_df = number_rows(turns_df, ["conv_id", "turn"])
        bounds_df = numbered_df.groupBy("conv_id").agg(
            F.min("position").alias("opening"), F.count("*").alias("n_turns")
        )
        indexed_df = look_up(numbered_df, stored(bounds_df), ["conv_id"])
        indexed_df = indexed_df.withColumn(
            "section", F.expr(f"(position - opening) DIV {section_size}")
        )

        section_end = (F.col("section") + 1) * section_size
        history_df = indexed_df.where(
            (turn_index >= section_end - self.history_turns)
            & (F.col("n_turns") > section_end)
        )
        history_df = history_df.select(
            "conv_id", "turn", (F.col("section") + 1).alias("section")
        )
        later_sections = F.explode(
            F.sequence(F.lit(1), F.expr(f"(n_turns - 1) DIV {section_size}"))
        ).alias("section")
        system_df = indexed_df.where(
            (turn_index == 0) & (F.col("turn.role") == "system")
        ).select("conv_id", "turn", later_sections)
        context_df = history_df.union(system_df).withColumn("is_new", F.lit(False))
        return context_df.union(
            indexed_df.select("conv_id", "turn", "section", F.lit(True))
        )

    def _windows(self, turns_df: DataFrame, is_split: bool) -> DataFrame:
        """Build windows without another shuffle. Each section must already be in a single partition."""
        spans_df = self._written_sections(turns_df).withColumn(
            "span", F.explode(self._spans())
        )
        return self._render(spans_df).withColumn("is_split", F.lit(is_split))

    def _written_sections(self, turns_df: DataFrame) -> DataFrame:
        """Return one row per section, with its formatted ``turns`` and the prefix ``sums`` of their token counts."""
        turn_window = Window.partitionBy("conv_id", "section").orderBy("is_new", "turn")
        running_window = turn_window.rowsBetween(
            Window.unboundedPreceding, Window.currentRow
        )
        turns_df = turns_df.withColumn("body", escape(F.col("turn.text")))
        turns_df = turns_df.withColumn(
            "sum",
            F.sum(self.count_tokens(F.col("body")) + _TOKENS_PER_TURN).over(
                running_window
            ),
        )
        header = F.concat(F.lit(TURN_START), F.url_encode("turn.role"), F.lit("\n"))
        sections_df = turns_df.groupBy("conv_id", "section").agg(
            F.sort_array(
                F.collect_list(
                    F.struct("sum", "turn.role", header.alias("header"), "body")
                )
            ).alias("turns"),
            F.count_if(~F.col("is_new")).cast("int").alias("n_context"),
        )
        # In later sections, the context is the system turn (if any) followed by the history.
        n_system = F.when(
            F.col("section") == 0, (F.col("turns")[0]["role"] == "system").cast("int")
        )
        return sections_df.withColumns(
            {
                "sums": F.array_prepend(F.col("turns.sum"), F.lit(0).cast("long")),
                "n_system": n_system.otherwise(F.col("n_context") - self.history_turns),
            }
        )

    def _spans(self) -> Column:
        """Compute each window's turn indexes: history begins at ``from``, new turns span ``start`` to ``end``."""
        prefix_sums = F.col("sums")
        n_system = F.col("n_system")

        def fits_budget(first: Column, last: Column) -> Column:
            return (
                prefix_sums[n_system] + prefix_sums[last + 1] - prefix_sums[first]
                <= self.budget
            )

        def start_window(start: Column) -> Column:
            history_starts = F.sequence(
                F.greatest(start - self.history_turns, n_system),
                F.greatest(start, n_system),
            )
            valid_starts = F.filter(
                history_starts,
                lambda i: (prefix_sums[start] - prefix_sums[i] <= self.history_tokens)
                & fits_budget(i, start),
            )
            history_start = F.coalesce(
                F.get(valid_starts, 0), F.greatest(start, n_system)
            )
            return F.struct(history_start.alias("from"), start.alias("start"))

        def add_turn(windows: Column, turn: Column) -> Column:
            in_current_window = (
                turn <= F.greatest("n_context", n_system)
            ) | fits_budget(F.element_at(windows, -1)["from"], turn)
            return F.when(in_current_window, windows).otherwise(
                F.array_append(windows, start_window(turn))
            )

        def add_end_indexes(windows: Column) -> Column:
            ends = F.array_append(windows["start"], F.size("turns"))
            return F.transform(
                windows, lambda window, index: window.withField("end", ends[index + 1])
            )

        new_turns = F.sequence(F.col("n_context"), F.size("turns") - 1)
        return F.aggregate(
            new_turns,
            F.array(start_window(F.col("n_context"))),
            add_turn,
            add_end_indexes,
        )

    def _render(self, spans_df: DataFrame) -> DataFrame:
        history_start, start, end = (
            F.col("span")[name] for name in ("from", "start", "end")
        )
        prefix_sums = F.col("sums")
        n_system = F.col("n_system")
        windows_df = spans_df.select(
            "conv_id",
            (
                F.col("section").cast("long") * self.section_turns
                + start
                - F.col("n_context")
            ).alias("first_turn"),
            (n_system + start - history_start).alias("n_repeated"),
            (
                prefix_sums[n_system] + prefix_sums[end] - prefix_sums[history_start]
            ).alias("n_tokens"),
            F.concat(
                F.slice("turns", 1, n_system),
                F.slice("turns", history_start + 1, end - history_start),
            ).alias("turns"),
        )

        def append_body_span(acc: Column, turn: Column) -> Column:
            previous = F.try_element_at(acc, F.lit(-1))
            turn_start = F.coalesce(
                previous["start"] + previous["length"] + len(TURN_END), F.lit(0)
            )
            start = turn_start + F.length(turn["header"])
            length = F.length(turn["body"])
            return F.array_append(
                acc, F.struct(start.alias("start"), length.alias("length"))
            )

        def is_loss_target(_: Column, index: Column) -> Column:
            return (index >= F.col("n_repeated")) & (
                F.col("turns")[index]["role"] == "assistant"
            )

        body_spans = F.aggregate(
            "turns",
            F.array().cast("array<struct<start: int, length: int>>"),
            append_body_span,
        )
        formatted_turns = F.transform(
            "turns",
            lambda turn: F.concat(turn["header"], turn["body"], F.lit(TURN_END)),
        )
        return windows_df.withColumns(
            {
                "over_budget": F.col("n_tokens") > self.budget,
                "text": F.array_join(formatted_turns, ""),
                "loss_spans": F.filter(body_spans, is_loss_target),
            }
        ).drop("turns")


def compute_conversation_digests(windows_df: DataFrame) -> DataFrame:
    """Compute counts and checksums for auditing formatted windows against their source conversations.

    ``turns_sha256`` covers the ``n_turns`` turns, each serialized as a newline-terminated role and text.
    ``loss_sha256`` covers the ``loss_chars`` characters in the loss mask. SHA-256 has no partial
    aggregation, so unlike formatting, this requires each conversation to fit in a single task.
    """
    # Process unsplit conversations separately: they are still co-located after formatting and need no shuffle.
    return _compute_digests(windows_df.where(~F.col("is_split"))).union(
        _compute_digests(windows_df.where("is_split"))
    )


def _compute_digests(windows_df: DataFrame) -> DataFrame:
    new_turns = F.filter(
        parse_turns(F.col("text")), lambda _, index: index >= F.col("n_repeated")
    )
    lines = F.transform(
        new_turns, lambda turn: F.concat_ws("\n", turn["role"], turn["text"], F.lit(""))
    )
    part = F.struct(
        "first_turn",
        lines.alias("lines"),
        extract_loss_texts(F.col("text"), F.col("loss_spans")).alias("loss"),
    )
    conversations_df = windows_df.groupBy("conv_id").agg(
        F.sort_array(F.collect_list(part)).alias("parts"),
        F.sum(F.length("text")).alias("formatted_chars"),
    )
    lines = F.flatten("parts.lines")
    loss_text = F.array_join(F.flatten("parts.loss"), "")
    return conversations_df.select(
        "conv_id",
        F.size(lines).cast("long").alias("n_turns"),
        F.sha2(F.array_join(lines, ""), 256).alias("turns_sha256"),
        F.length(loss_text).cast("long").alias("loss_chars"),
        F.sha2(loss_text, 256).alias("loss_sha256"),
        "formatted_chars",
        F.size("parts").cast("long").alias("n_windows"),
    )
