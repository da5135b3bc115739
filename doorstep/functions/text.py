"""String helpers for segment names, taxonomy paths and comma-separated attribute lists."""

import re
from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_remove,
    length,
    lit,
    lower,
    map_filter,
    map_from_arrays,
    regexp_extract,
    regexp_replace,
    replace,
    sequence,
    split,
    substring,
    transform,
    translate,
)

PATH_SEPARATOR = " > "


def normalize_name(name: Column | str) -> Column:
    """A segment name in searchable form: 'Food & Drink' becomes 'food-and-drink'.

    Spaces turn into hyphens first, so only tabs and line breaks vanish next to '/' and '-'.
    """
    slug = replace(translate(lower(name), " ", "-"), lit("&"), lit("and"))
    return regexp_replace(slug, r"\s*([/-])\s*", "$1")


def path_levels(path: Column | str) -> Column:
    """Split a taxonomy path into levels, preserving whitespace and empty levels."""
    return split(path, PATH_SEPARATOR)


def path_prefixes(path: Column) -> Column:
    """Return every path prefix that is followed by a separator: 'A > B > C' gives ['A', 'A > B']."""
    separator_offsets = F.filter(
        sequence(lit(0), length(path)),
        lambda offset: substring(path, offset + 1, len(PATH_SEPARATOR))
        == PATH_SEPARATOR,
    )
    return transform(separator_offsets, lambda offset: substring(path, 1, offset))


def list_labels(labels: Column | str) -> Column:
    """Split a comma-separated list into an array of non-empty labels. An empty string gives an empty array."""
    return array_remove(split(labels, ","), "")


def pairs_to_map(pairs: Column | str, labels: Iterable[str]) -> Column:
    """Parse a list of 'label:value' pairs into a map.

    Entries are split only before known labels, so values may contain ',' and ':'. If a label is repeated, its first
    entry is used.
    """
    patterns = {label: re.escape(label) for label in labels}
    value_pattern = rf":(.*?)(?:,(?:{'|'.join(patterns.values())}):|\z)"
    values = [
        regexp_extract(pairs, f"(?s)(?:^|,){pattern}{value_pattern}", 1)
        for pattern in patterns.values()
    ]
    return map_filter(
        map_from_arrays(lit(list(patterns)), array(*values)),
        lambda _, value: value != "",
    )
