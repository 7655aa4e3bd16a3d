"""Chat records of different layouts, brought to canonical turns and one training format.

A record is a JSON object. Its layout is recognized by a fingerprint, the hash of its
sorted field paths (``messages[].role``), which selects a declared mapping to turns. Turns
are written between control strings; text that itself contains a control string is escaped
so that it can neither end a turn nor be lost, and reading the format gives back exactly
what went in.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lohcohort.llm.columns import bind

TURNS = "array<struct<role string, text string>>"


def turn(role: Column | str, text: Column) -> Column:
    role = F.lit(role) if isinstance(role, str) else role
    return F.struct(F.coalesce(role, F.lit("")).alias("role"), F.coalesce(text, F.lit("")).alias("text"))


@dataclass(frozen=True)
class Layout:
    """Field paths that identify a layout, the schema to parse it with, and its mapping to turns."""

    name: str
    paths: tuple[str, ...]
    schema: str
    turns: Callable[[Column], Column]


#: Speaker names of exported dialogues, by canonical role.
_SPEAKERS = {"human": "user", "gpt": "assistant", "system": "system"}


def _speaker(name: Column) -> Column:
    role = name
    for speaker, canonical in _SPEAKERS.items():
        role = F.when(name == speaker, canonical).otherwise(role)
    return role


def _task(r: Column) -> Column:
    given = F.coalesce(r["input"], F.lit(""))
    return F.concat_ws("\n\n", r["instruction"], F.when(given != "", given))


LAYOUTS = (
    Layout(
        "messages", ("messages", "messages[].content", "messages[].role"), "messages array<struct<role string, content string>>",
        lambda r: F.transform(r["messages"], lambda m: turn(m["role"], m["content"])),
    ),
    Layout(
        "dialogue", ("conversations", "conversations[].from", "conversations[].value"), "conversations array<struct<`from` string, value string>>",
        lambda r: F.transform(r["conversations"], lambda m: turn(_speaker(m["from"]), m["value"])),
    ),
    Layout("prompt", ("prompt", "response"), "prompt string, response string", lambda r: F.array(turn("user", r["prompt"]), turn("assistant", r["response"]))),
    Layout(
        "instruction", ("instruction", "output"), "instruction string, output string",
        lambda r: F.array(turn("user", r["instruction"]), turn("assistant", r["output"])),
    ),
    Layout(
        "instruction with input", ("input", "instruction", "output"), "instruction string, input string, output string",
        lambda r: F.array(turn("user", _task(r)), turn("assistant", r["output"])),
    ),
)


#: Fields of the layouts that hold a list of objects.
LISTS = sorted({path.split("[]")[0] for known in LAYOUTS for path in known.paths if "[]" in path})
#: The JSON reader gives null for texts over 20 million characters unless told otherwise.
ANY_LENGTH = {"maxStringLen": str(2**31 - 1)}


def field_paths(record: Column) -> Column:
    """Sorted paths of a JSON object's fields; those of any object in a list follow ``name[].``.

    Lists are looked into where a layout has one of that name.
    """
    none = F.array().cast("array<string>")

    def within(nested: Column, name: str) -> Column:
        fields = F.flatten(F.transform(nested[name], lambda item: F.coalesce(F.map_keys(item), none)))
        return F.coalesce(F.transform(fields, lambda field: F.concat(F.lit(f"{name}[]."), field)), none)

    schema = ", ".join(f"`{name}` array<map<string, string>>" for name in LISTS)
    in_lists = bind(F.from_json(record, schema, ANY_LENGTH), lambda nested: F.concat(*[within(nested, name) for name in LISTS]))
    has_lists = lambda names: F.arrays_overlap(names, F.array(*map(F.lit, LISTS)))
    paths = bind(F.json_object_keys(record), lambda names: F.when(has_lists(names), F.concat(names, in_lists)).otherwise(names))
    return F.array_sort(F.array_distinct(paths))


def canonical_turns(records: DataFrame, column: str = "record") -> DataFrame:
    """Add ``layout`` and ``turns`` to JSON records; both are null where no layout is declared.

    Null roles and texts become empty. Repeated rows are mapped each, other columns stay.
    """
    marked = records.withColumn("fingerprint", F.xxhash64(field_paths(F.col(column))))
    layout, turns = F.lit(None).cast("string"), F.lit(None).cast(TURNS)
    for known in LAYOUTS:
        same = F.col("fingerprint") == F.xxhash64(F.array(*map(F.lit, sorted(known.paths))))
        parsed = bind(F.from_json(column, known.schema, ANY_LENGTH), known.turns)
        layout, turns = F.when(same, known.name).otherwise(layout), F.when(same, parsed).otherwise(turns)
    return marked.withColumns({"layout": layout, "turns": turns}).drop("fingerprint")


START, END = "<|im_start|>", "<|im_end|>"
#: What follows the first character of a control string, of this format or of other common ones.
_REST = r"\|im_start\|>|\|im_end\|>|/?s>|/?INST\]"


def escape(text: Column) -> Column:
    """Put one more backslash behind the first character of whatever reads as a control string."""
    return F.regexp_replace(text, rf"([<\[])(\\*)({_REST})", r"$1$2\\$3")


def unescape(text: Column) -> Column:
    return F.regexp_replace(text, rf"([<\[])(\\*)\\({_REST})", "$1$2$3")


def format_turns(turns: Column) -> Column:
    """``text`` in the training format, and ``loss``: where (from 0) and how long the assistant texts are.

    Places count code points. A line break in a role, which would end it, becomes a space.
    """
    escaped = F.transform(turns, lambda t: F.struct(F.translate(escape(t["role"]), "\n", " ").alias("role"), escape(t["text"]).alias("text")))
    head = lambda t: F.concat(F.lit(START), t["role"], F.lit("\n"))
    tail = F.lit(END + "\n")

    def write(parts: Column) -> Column:
        text = F.array_join(F.transform(parts, lambda t: F.concat(head(t), t["text"], tail)), "")
        begin = F.struct(F.lit(0).alias("at"), F.array().cast("array<struct<start int, length int>>").alias("spans"))

        def step(done: Column, t: Column) -> Column:
            start, length = done["at"] + F.char_length(head(t)), F.char_length(t["text"])
            span = F.array(F.struct(start.alias("start"), length.alias("length")))
            spans = F.when(t["role"] == "assistant", F.concat(done["spans"], span)).otherwise(done["spans"])
            return F.struct((start + length + len(END) + 1).alias("at"), spans.alias("spans"))

        return F.struct(text.alias("text"), F.aggregate(parts, begin, step, lambda done: done["spans"]).alias("loss"))

    return bind(escaped, write)


def read_turns(text: Column) -> Column:
    """The turns of a formatted text."""
    pattern = r"(?s)<\|im_start\|>([^\n]*)\n(.*?)<\|im_end\|>\n"
    roles, texts = (F.regexp_extract_all(text, F.lit(pattern), F.lit(i)) for i in (1, 2))
    return F.zip_with(roles, texts, lambda role, body: F.struct(unescape(role).alias("role"), unescape(body).alias("text")))


def read_loss(formatted: Column) -> Column:
    """The unescaped texts under the loss mask, in order."""
    return F.transform(formatted["loss"], lambda s: unescape(F.substring(formatted["text"], s["start"] + 1, s["length"])))


def digest_chats(records: DataFrame) -> DataFrame:
    """Format JSON records (``conv_id``, ``record``) and digest what the format gives back.

    Repeated records give a row each. A record that is null or of no declared layout keeps
    its row with null digests.
    """
    formatted = canonical_turns(records).select("conv_id", format_turns(F.col("turns")).alias("f"))
    read = formatted.select("conv_id", "f", read_turns(F.col("f.text")).alias("turns"), F.array_join(read_loss(F.col("f")), "").alias("loss"))
    told = F.array_join(F.transform("turns", lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n"))), "")
    return read.select(
        "conv_id",
        F.size("turns").cast("long").alias("n_turns"),
        F.sha2(told, 256).alias("turns_sha256"),
        F.char_length("loss").cast("long").alias("loss_chars"),
        F.sha2("loss", 256).alias("loss_sha256"),
        F.char_length("f.text").cast("long").alias("formatted_chars"),
    )
