"""Compact encodings of wide rows that reduce shuffle size."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import expr

from doorstep.functions.sql_text import literal, quoted

PACKED_COLUMN = "_packed"

# Control characters that rarely occur in string data.
SEPARATOR = literal("\x1f")
NULL_MARK = literal("\x1e")

# SQL string cast for each type. Two values produce the same string only if GROUP BY treats them as equal.
_LOSSLESS_STRING_CASTS = {
    **dict.fromkeys(
        ["string", "binary", "boolean", "tinyint", "smallint", "int", "bigint", "date"],
        "string({})",
    ),
    **dict.fromkeys(["float", "double"], "string({} + 0D)"),
    "timestamp": "string(unix_micros({}))",
}


def select_wide(df: DataFrame, exprs: Mapping[str, str]) -> DataFrame:
    """Project dozens of named SQL expressions efficiently, regardless of the session's configuration.

    Whole-stage codegen would emit a single method too large for the JVM to JIT-compile. A projection with a
    lambda is split into many small methods instead, so the first column is wrapped in an identity `transform`.
    """
    first_col = next(iter(exprs))
    exprs = {
        **exprs,
        first_col: f"transform(array({exprs[first_col]}), value -> value)[0]",
    }
    return df.selectExpr(*[f"{sql} AS {quoted(name)}" for name, sql in exprs.items()])


def pack_string_columns(df: DataFrame, string_cols: Sequence[str]) -> DataFrame:
    """Pack string columns into one delimited string and set the original columns to null.

    In a shuffle, a short value's offset and padding cost more than the value itself, while nulls are nearly
    free. A row is left unpacked if its values would not round-trip exactly.
    """
    quoted_cols = [quoted(name) for name in string_cols]
    concat_sql = f"concat_ws(' ', {', '.join(quoted_cols)})"
    # Unlike OR, greatest() doesn't short-circuit, which lets Spark evaluate the concatenation only once per row.
    is_unsafe_sql = f"greatest(contains({concat_sql}, {SEPARATOR}), contains({concat_sql}, {NULL_MARK}), NOT is_valid_utf8({concat_sql}))"
    packed_sql = f"concat_ws({SEPARATOR}, {', '.join(f'ifnull({name}, {NULL_MARK})' for name in quoted_cols)})"
    packed_df = select_wide(
        df,
        _passthrough_exprs(df)
        | {PACKED_COLUMN: f"IF({is_unsafe_sql}, NULL, {packed_sql})"},
    )
    nullify_exprs = {
        name: f"IF({PACKED_COLUMN} IS NULL, {quoted(name)}, NULL)"
        for name in string_cols
    }
    return select_wide(packed_df, _passthrough_exprs(packed_df) | nullify_exprs)


def unpack_string_columns(df: DataFrame, string_cols: Sequence[str]) -> DataFrame:
    """Restore the columns packed by `pack_string_columns`, given the same `string_cols`."""
    exprs = _passthrough_exprs(df.drop(PACKED_COLUMN))
    split_df = df.withColumn(
        "_values", expr(f"split({PACKED_COLUMN}, {SEPARATOR})")
    ).drop(PACKED_COLUMN)
    for index, name in enumerate(string_cols):
        value_sql = f"get(_values, {index})"
        exprs[name] = (
            f"IF({value_sql} = {NULL_MARK}, NULL, ifnull({value_sql}, {quoted(name)}))"
        )
    return select_wide(split_df, exprs)


def can_serialize_rows(df: DataFrame) -> bool:
    return all(dtype in _LOSSLESS_STRING_CASTS for _, dtype in df.dtypes)


def serialize_row(df: DataFrame) -> Column:
    """Serialize a row to a string that only equal rows share. Values are length-prefixed; nulls compare equal."""
    values_sql = ", ".join(
        _LOSSLESS_STRING_CASTS[dtype].format(quoted(name)) for name, dtype in df.dtypes
    )
    return expr(
        f"concat_ws('', transform(array({values_sql}), text -> ifnull(octet_length(text) || ':' || text, '-')))"
    )


def _passthrough_exprs(df: DataFrame) -> dict[str, str]:
    return {name: quoted(name) for name in df.columns}
