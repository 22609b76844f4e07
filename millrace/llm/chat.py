"""Convert conversations to prefix-target training examples using only Spark built-in functions."""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

ASSISTANT = "assistant"
# Output size is quadratic in conversation length, so long conversations are split across tasks.
EXAMPLES_PER_CHUNK = 32


@dataclass(frozen=True)
class ChatTemplate:
    """Template that renders each turn as ``turn_start``, role, ``text_start``, text, ``turn_end``.

    The three delimiters and the ``reserved`` strings are control strings. When one appears in a role or text, its first
    character is escaped as a numeric character reference, e.g. ``&#60;/s>``, so content is never mistaken for a marker.
    """

    turn_start: str = "<s>"
    text_start: str = "<|text|>"
    turn_end: str = "</s>"
    reserved: tuple[str, ...] = ("[INST]", "[/INST]", "<|endoftext|>")

    def __post_init__(self):
        invalid_start_chars = "&#;0123456789" + "".join(
            control[1:] for control in self.controls
        )
        if not all(
            control and control[0] not in invalid_start_chars
            for control in self.controls
        ):
            raise ValueError(
                "a control string must start with a character found nowhere else in them or in &#0-9;"
            )

    @property
    def controls(self) -> tuple[str, ...]:
        return self.turn_start, self.text_start, self.turn_end, *self.reserved

    def _escapes(self) -> list[tuple[Column, Column]]:
        return [
            (F.lit(raw), F.lit(f"&#{ord(raw[0])};{raw[1:]}"))
            for raw in ("&#", *self.controls)
        ]

    def escape(self, text: Column) -> Column:
        for raw, escaped in self._escapes():
            text = F.replace(text, raw, escaped)
        return text

    def unescape(self, text: Column) -> Column:
        for raw, escaped in reversed(self._escapes()):
            text = F.replace(text, escaped, raw)
        return text

    def render(self, role: Column, text: Column) -> Column:
        """Render one turn from its already escaped role and text."""
        return F.concat(
            F.lit(self.turn_start),
            role,
            F.lit(self.text_start),
            text,
            F.lit(self.turn_end),
        )

    def parse(self, formatted: Column) -> Column:
        """Parse formatted text into an array of turns with unescaped ``role`` and ``text``."""

        def parse_turn(turn: Column) -> Column:
            role = F.substring_index(
                F.substring_index(turn, self.text_start, 1), self.turn_start, -1
            )
            text = F.substring_index(turn, self.text_start, -1)
            return F.struct(
                self.unescape(role).alias("role"), self.unescape(text).alias("text")
            )

        turn_end_pattern = "".join(
            f"\\x{{{ord(character):x}}}" for character in self.turn_end
        )
        return F.transform(
            F.array_remove(F.split(formatted, turn_end_pattern), ""), parse_turn
        )

    def trained_text(self) -> Column:
        """Return the unescaped target text selected by the loss mask of an `expand_prefixes` row."""
        target_text = F.substring(
            "text", F.col("loss_start") + 1, F.col("loss_end") - F.col("loss_start")
        )
        return self.unescape(target_text)


def expand_prefixes(
    turns: DataFrame, template: ChatTemplate = ChatTemplate()
) -> DataFrame:
    """Build one training example per assistant turn from rows of ``conv_id``, ``turn``, ``role`` and ``text``.

    An example's ``text`` holds the first ``n_turns`` turns of its conversation. The loss mask covers only the last
    turn's content: zero-based code points from ``loss_start`` to ``loss_end`` (exclusive). ``example`` is a zero-based
    index, and ``is_last`` flags the example containing the full conversation. If the conversation doesn't end with an
    assistant turn, that example has an empty mask and ``trainable`` is false; it is emitted so that no turn is lost.
    ``in_parts`` flags examples from long conversations, which are split across tasks.

    Turns are ordered by ``turn`` (nulls last), then by role and text. A null role or text is treated as empty,
    duplicate rows count as separate turns, and rows with a null ``conv_id`` form one conversation. Each conversation
    must fit in a single row, since its last example contains every turn.
    """
    role, text = (F.coalesce(name, F.lit("")).alias(name) for name in ("role", "text"))
    sorted_turns = F.array_sort(
        F.collect_list(
            F.struct(F.isnull("turn").alias("unnumbered"), "turn", role, text)
        )
    )

    def render_turn(turn: Column) -> Column:
        content = template.escape(turn.text)
        reply_chars = F.when(turn.role == ASSISTANT, F.length(content)).alias(
            "reply_chars"
        )
        return F.struct(
            template.render(template.escape(turn.role), content).alias("text"),
            reply_chars,
        )

    def is_example_end(n_turns: Column) -> Column:
        return (n_turns == F.size("turns")) | F.element_at(
            "turns", n_turns
        ).reply_chars.isNotNull()

    conversations = turns.groupBy("conv_id").agg(
        F.transform(sorted_turns, render_turn).alias("turns"),
        F.count("*").alias("all_turns"),
    )
    ends = F.filter(F.sequence(F.lit(1), F.size("turns")), is_example_end)
    indexed_ends = F.transform(
        ends,
        lambda n_turns, index: F.struct(
            index.alias("example"), n_turns.alias("n_turns")
        ),
    )
    conversations = conversations.withColumn("ends", indexed_ends)
    is_long = F.col("all_turns") > 2 * EXAMPLES_PER_CHUNK
    unchunked = _build_examples(conversations.where(~is_long), template).withColumn(
        "in_parts", F.lit(False)
    )
    return unchunked.union(
        _build_examples(
            _distribute_chunks(conversations.where(is_long)), template
        ).withColumn("in_parts", F.lit(True))
    )


def _distribute_chunks(conversations: DataFrame) -> DataFrame:
    """Explode to one row per chunk of examples starting at ``first``, with the turns it needs, then repartition."""
    chunk_starts = F.explode_outer(
        F.sequence(F.lit(0), F.size("ends") - 1, F.lit(EXAMPLES_PER_CHUNK))
    )
    ends = F.slice("ends", F.col("first") + 1, EXAMPLES_PER_CHUNK)
    chunk_cols = {"ends": ends, "turns": F.slice("turns", 1, F.array_max(ends.n_turns))}
    return (
        conversations.withColumn("first", chunk_starts)
        .withColumns(chunk_cols)
        .repartition("conv_id", "first")
    )


def _build_examples(chunks: DataFrame, template: ChatTemplate) -> DataFrame:
    # Spark can prune a union branch emptied by a filter through `explode`, but not through `posexplode`.
    examples = chunks.withColumn("end", F.explode_outer("ends")).select("*", "end.*")
    examples = examples.select(
        "conv_id",
        "example",
        "n_turns",
        (F.col("n_turns") == F.col("all_turns")).alias("is_last"),
        F.array_join(F.slice("turns.text", 1, "n_turns"), "").alias("text"),
        F.element_at("turns", F.col("n_turns")).reply_chars.alias("reply_chars"),
    )
    loss_end = F.length("text") - len(template.turn_end)
    mask_cols = {
        "trainable": F.isnotnull("reply_chars"),
        "loss_start": loss_end - F.coalesce("reply_chars", F.lit(0)),
        "loss_end": loss_end,
    }
    return examples.withColumns(mask_cols).drop("reply_chars")


def audit_examples(
    examples: DataFrame, template: ChatTemplate = ChatTemplate()
) -> DataFrame:
    """Compute per-conversation counts and checksums from example texts and masks, to reconcile with the source.

    ``n_turns`` and ``turns_sha256`` (over role, newline, text, newline per turn) come from parsing the last example.
    ``loss_chars`` and ``loss_sha256`` cover all target text, concatenated in order. ``formatted_chars`` is the total
    length of all ``n_examples`` examples.
    """
    # Audit unchunked examples separately: they are already partitioned by conversation and need no second shuffle.
    return _audit(examples.where("NOT in_parts"), template).union(
        _audit(examples.where("in_parts"), template)
    )


def _audit(examples: DataFrame, template: ChatTemplate) -> DataFrame:
    parsed_examples = examples.select(
        "conv_id",
        "example",
        F.length("text").alias("chars"),
        template.trained_text().alias("trained"),
        F.when(F.col("is_last"), template.parse(F.col("text"))).alias("turns"),
    )
    lines = F.transform(
        "turns", lambda turn: F.concat(turn.role, F.lit("\n"), turn.text, F.lit("\n"))
    )
    conversations = parsed_examples.groupBy("conv_id").agg(
        F.max(F.array_size("turns")).cast("long").alias("n_turns"),
        F.max(F.sha2(F.array_join(lines, ""), 256)).alias("turns_sha256"),
        F.array_join(
            F.array_sort(F.collect_list(F.struct("example", "trained"))).trained, ""
        ).alias("trained"),
        F.sum("chars").alias("formatted_chars"),
        F.count("*").alias("n_examples"),
    )
    loss_cols = F.length("trained").cast("long").alias("loss_chars"), F.sha2(
        "trained", 256
    ).alias("loss_sha256")
    return conversations.select(
        "conv_id",
        "n_turns",
        "turns_sha256",
        *loss_cols,
        "formatted_chars",
        "n_examples",
    )
