"""Decoders that convert a wide file's flags and codes into analyst-facing columns.

They generate SQL strings so that a projection over hundreds of flags needs only a few calls to Spark. Building
it column by column from Python would take seconds. All comparisons are exact.
"""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from doorstep.functions.sql_text import literal, quoted

Label = str | int


@dataclass(frozen=True)
class Flag:
    """A flag column that decodes to `label` when its value equals `yes`."""

    column: str
    yes: str
    label: Label = 1

    @property
    def is_set(self) -> str:
        return f"{quoted(self.column)} <=> {literal(self.yes)}"


@dataclass(frozen=True)
class Decoder:
    """A SQL expression, its input columns, and its value when all inputs are null."""

    sql: str
    columns: tuple[str, ...]
    when_missing: Label | None = None


def flags(true_value: str, labels: Mapping[str, Label]) -> tuple[Flag, ...]:
    """Build flags that share the same true value from a mapping of column names to labels."""
    return tuple(Flag(column, true_value, label) for column, label in labels.items())


def _flag_columns(flag_specs: Sequence[Flag]) -> tuple[str, ...]:
    return tuple(flag.column for flag in flag_specs)


def passthrough(column: str) -> Decoder:
    return Decoder(quoted(column), (column,))


def null_string() -> Decoder:
    """Return a null placeholder for a string column that consumers expect but the source doesn't populate."""
    return Decoder("CAST(NULL AS STRING)", ())


def flag_list(flag_specs: Sequence[Flag]) -> Decoder:
    """Decode to the comma-separated labels of all set flags, or '' if none are set."""
    label_exprs = ", ".join(
        f"IF({flag.is_set}, {literal(flag.label)}, NULL)" for flag in flag_specs
    )
    return Decoder(f"concat_ws(',', {label_exprs})", _flag_columns(flag_specs), "")


def first_flag(flag_specs: Sequence[Flag]) -> Decoder:
    """Decode to the label of the first set flag, or null if none are set."""
    when_clauses = " ".join(
        f"WHEN {flag.is_set} THEN {literal(flag.label)}" for flag in flag_specs
    )
    return Decoder(f"CASE {when_clauses} END", _flag_columns(flag_specs))


def exclusive_flag(flag_specs: Sequence[Flag], otherwise: Decoder) -> Decoder:
    """Decode to the set flag's label if exactly one is set; fall back to `otherwise` if none or several are."""
    count_expr = " + ".join(f"int({flag.is_set})" for flag in flag_specs)
    sql = f"IF({count_expr} = 1, {first_flag(flag_specs).sql}, {otherwise.sql})"
    return Decoder(
        sql, _flag_columns(flag_specs) + otherwise.columns, otherwise.when_missing
    )


def any_flag(flag_specs: Sequence[Flag]) -> Decoder:
    """Decode to 1 if any flag is set, otherwise 0."""
    return Decoder(
        f"int({' OR '.join(flag.is_set for flag in flag_specs)})",
        _flag_columns(flag_specs),
        0,
    )


def code_lookup(labels_by_code: Mapping[str, Label], *columns: str) -> Decoder:
    """Look up the label for the code in the first non-null column. Unknown codes, including '', decode to null."""
    map_entries = ", ".join(
        f"{literal(code)}, {literal(label)}" for code, label in labels_by_code.items()
    )
    return Decoder(
        f"try_element_at(map({map_entries}), coalesce({', '.join(map(quoted, columns))}))",
        columns,
    )


def pair_list(labels: Mapping[str, str]) -> Decoder:
    """Decode to comma-separated 'label:value' pairs, skipping null and empty values."""
    pair_exprs = ", ".join(
        f"IF({quoted(column)} <> '', concat({literal(label + ':')}, {quoted(column)}), NULL)"
        for column, label in labels.items()
    )
    return Decoder(f"concat_ws(',', {pair_exprs})", tuple(labels), "")
