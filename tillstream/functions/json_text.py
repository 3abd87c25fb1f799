"""Strict reading and careful editing of JSON objects."""

import re

from pyspark.sql import Column
from pyspark.sql import functions as F

from tillstream.schemas import Schema, to_ddl

_STRICT_JSON_OPTIONS = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}
_CORRUPT_RECORD_COL = "_damage"
_STRING_PATTERN = r'"(?:[^"\\]++|\\.)*+"'
_NUMBER_MARKER = "#"
# Standard JSON cannot hold this character unescaped.
_DELIMITER = "\x01"


def parse_object(text: Column | str, fields: Schema) -> Column:
    """The declared fields of a JSON text, plus what `is_readable` needs to tell whether they count.

    All are read as strings, so that a wrong type is not taken for damage.
    """
    declared = dict.fromkeys([*fields, _CORRUPT_RECORD_COL], "string")
    return F.from_json(
        text,
        to_ddl(declared),
        _STRICT_JSON_OPTIONS | {"columnNameOfCorruptRecord": _CORRUPT_RECORD_COL},
    )


def _name_pattern(name: str) -> str:
    """A regular expression for a member's ASCII name and its colon, however the name is escaped."""
    return (
        '"'
        + "".join(
            rf"(?:{re.escape(letter)}|\\u(?i:{ord(letter):04x}))" for letter in name
        )
        + r'"\s*+:\s*+'
    )


def parse_number_literals(text: Column, fields: Schema) -> Column:
    """The fields again, with each number as a marked string; null where `parse_object` leaves no doubt.

    The parser passes fractions through a double, and does not tell the number 1 from the string "1".
    """
    doubts = [
        r":\s*+(?:-?\d++[.eE]|-0)",
        *(_name_pattern(name) + '"' for name in fields if fields[name] != "string"),
    ]
    marked = F.regexp_replace(
        text,
        rf'\G((?:[^"\d-]++|{_STRING_PATTERN})*+)([\d-][\d.eE+-]*+)',
        f'$1"{_NUMBER_MARKER}$2"',
    )
    return F.when(text.rlike("|".join(doubts)), parse_object(marked, fields))


def restore_literals(parsed: str, spellings: str, fields: Schema) -> Column:
    """The fields of two named columns, with numbers as they were written and strings in number fields quoted."""

    def field(name: str) -> str:
        value = f"{parsed}.`{name}`"
        spelling = f"{spellings}.`{name}`"
        string = (
            ""
            if fields[name] == "string"
            else f"WHEN {spelling} = {value} THEN concat('\"', {value}, '\"')"
        )
        number = f"WHEN startswith({spelling}, '{_NUMBER_MARKER}') AND {spelling} != {value} THEN substr({spelling}, 2)"
        return f"CASE {number} {string} ELSE {value} END AS `{name}`"

    return F.expr(
        f"struct({', '.join(map(field, fields))}, {parsed}.{_CORRUPT_RECORD_COL})"
    )


def is_valid_json_object(text: Column, parsed: Column) -> Column:
    """Whether a text, which `parse_object` turned into `parsed`, is one standard JSON object and no more.

    The parser stops at the end of the first object. Nothing can follow it if the text's only closing
    brace is its last character. Other texts must make up exactly one element of an enclosing array.
    """

    def elements(closing: str) -> Column:
        return F.json_array_length(F.concat(F.lit("["), text, F.lit(closing)))

    stands_alone = text.rlike(r"\A[^}]*+\}[ \t\r\n]*\z") | (
        (elements("]") == 1) & (elements(",0]") == 2)
    )
    return parsed.isNotNull() & parsed[_CORRUPT_RECORD_COL].isNull() & stands_alone


def json_number(value: Column, kind: str) -> Column:
    """A value `as_written` as an int, bigint or double; null unless the JSON held a number that fits the type."""
    return F.when(
        value.rlike(r"\A-?\d" if kind == "double" else r"\A-?\d++\z"),
        value.try_cast(kind),
    )


def deduplicate_by_name(pairs: Column, name: str) -> Column:
    """An array of structs without those whose `name` field comes again later."""
    names = pairs[name]
    last_only = F.filter(
        pairs,
        lambda pair, at: ~F.array_contains(
            F.slice(names, at + 2, F.size(names)), pair[name]
        ),
    )
    return F.when(F.size(F.array_distinct(names)) == F.size(names), pairs).otherwise(
        last_only
    )


def split_raw_members(text: Column | str) -> Column:
    """The top-level members of a readable object in their order, each exactly as it is written."""
    inside = F.regexp_extract(text, r"(?s)\{\s*+(.*)\}", 1)
    pieces = F.regexp_extract_all(
        inside, F.lit(rf'(?:[^"\[\]{{}},]++|{_STRING_PATTERN})++|.'), 0
    )

    def follow(state: Column, piece: Column) -> Column:
        depth = (
            state["depth"]
            + piece.isin("{", "[").cast("int")
            - piece.isin("}", "]").cast("int")
        )
        cut = F.when((piece == ",") & (state["depth"] == 0), _DELIMITER).otherwise(
            piece
        )
        return F.struct(
            depth.alias("depth"), F.concat(state["text"], cut).alias("text")
        )

    joined = F.aggregate(pieces, F.expr("struct(0 AS depth, '' AS text)"), follow)[
        "text"
    ]
    return F.array_remove(F.split(joined, _DELIMITER), "")


def json_type(member: Column) -> Column:
    """The type of the value in one of the `member_texts`: string, number, boolean, object, array or null."""
    names = F.expr(
        "map('n', 'null', '\"', 'string', 't', 'boolean', 'f', 'boolean', '{', 'object', '[', 'array')"
    )
    return F.coalesce(
        names[F.regexp_extract(member, rf"{_STRING_PATTERN}\s*+:\s*+(.)", 1)],
        F.lit("number"),
    )


def without_member(text: Column, name: str) -> Column:
    """A readable object without its top-level members of one name. The others keep their exact text."""
    others = F.filter(
        split_raw_members(text),
        lambda member: ~member.rlike(rf"\A\s*+{_name_pattern(name)}"),
    )
    rewritten = F.concat(F.lit("{"), F.array_join(others, ","), F.lit("}"))
    return F.when(text.rlike(_name_pattern(name)), rewritten).otherwise(text)


def with_integer_member(text: Column, name: str, value: Column) -> Column:
    """A readable object on one line with a member put first. The other members keep their exact text."""
    # Line breaks in standard JSON can only be white space between tokens.
    rest = F.replace(
        F.replace(F.substr(text, F.instr(text, "{") + 1), F.lit("\n")), F.lit("\r")
    )
    comma = F.when(text.contains('"'), ",").otherwise("")
    return F.concat(F.lit(f'{{"{name}":'), value.cast("string"), comma, rest)


def to_json_line(*fields: Column | str) -> Column:
    """Fields as one line of JSON. Nulls are left out and empty strings stay."""
    return F.to_json(F.struct(*fields), {"ignoreNullFields": "true"})
