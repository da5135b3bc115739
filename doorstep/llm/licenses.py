"""License detection by an exact set-similarity join of text blocks and templates, using only DataFrame functions.

A block matches a template if it contains a given fraction of the template's distinct words. Words are ordered by
ascending frequency across all blocks, and three filters prune most candidate pairs without false negatives
(Xiao et al., "Efficient Similarity Joins for Near Duplicate Detection", 2008):

- length: the block must contain enough template words to reach the minimum overlap;
- prefix: the block and template must share a word in their prefixes (their rarest few words);
- position: enough words must follow the first shared word on both sides.
"""

import string
from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_contains,
    array_distinct,
    array_intersect,
    broadcast,
    col,
    collect_set,
    concat,
    explode,
    expr,
    flatten,
    get,
    lit,
    monotonically_increasing_id,
    posexplode,
    regexp_extract_all,
    size,
    split,
    struct,
    transform,
    translate,
    when,
)

from doorstep.llm.frames import select_ids_and_texts
from doorstep.operators.frames import create_local_df
from doorstep.storage.scratch import materialize

WORD = r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+"
# A block ends at a blank line or with a line that ends a sentence, so a notice may be wrapped over several lines.
BLOCK_BREAK = r"\n(?:(?<=[.!?]\r?\n)|[ \t\r]*\n)"

# Maps each phrase to its license label. A phrase matches wherever its words appear consecutively.
PHRASES = {
    "cc by": "cc-by",
    "general public license": "gpl",
    "all rights reserved": "reserved",
}

# (label, template) pairs. Each template is a sentence or title from the license's standard notice.
TEMPLATES = (
    ("agpl", "GNU Affero General Public License"),
    ("apache-2.0", "Apache License, Version 2.0"),
    (
        "bsd",
        "Redistribution and use in source and binary forms, with or without modification, are permitted "
        "provided that the following conditions are met",
    ),
    ("cc-by", "Creative Commons Attribution"),
    ("cc-by-nc", "CC BY-NC"),
    ("cc-by-nc", "Creative Commons Attribution-NonCommercial"),
    ("cc-by-nd", "Creative Commons Attribution-NoDerivatives"),
    ("cc-by-sa", "CC BY-SA"),
    ("cc-by-sa", "Creative Commons Attribution-ShareAlike"),
    ("cc0", "CC0 1.0 Universal"),
    ("gpl", "GNU General Public License"),
    (
        "isc",
        "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee "
        "is hereby granted",
    ),
    ("lgpl", "GNU Lesser General Public License"),
    ("mit", "under the MIT License"),
    (
        "mit",
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and "
        "associated documentation files",
    ),
    (
        "mpl-2.0",
        "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0",
    ),
    (
        "reserved",
        "No part of this publication may be reproduced or transmitted in any form or by any means without "
        "prior written permission",
    ),
    (
        "unlicense",
        "This is free and unencumbered software released into the public domain",
    ),
)


class LicenseScan:
    """Scans `docs` once and provides both block-level license matches and a per-document summary.

    `templates` and `phrases` are small, caller-supplied collections; only they and their words are broadcast or
    collected. A block matches if it contains at least `percent` percent of a template's distinct words.

    A-Z is lowercased, and words are split on ASCII punctuation, control characters and spaces. Texts are never
    truncated; a null or empty text has no words and no labels. Each row is scanned independently, even with a
    null or duplicate id, and all tied templates are reported. A template without words matches nothing. Other
    columns are ignored, and empty input produces empty output.
    """

    def __init__(
        self,
        docs: DataFrame,
        templates: Sequence[tuple[str, str]] = TEMPLATES,
        phrases: Mapping[str, str] = PHRASES,
        percent: int = 90,
    ) -> None:
        if not 0 < percent <= 100:
            raise ValueError("percent must be from 1 to 100")
        self.templates = (
            create_local_df(
                docs.sparkSession,
                dict.fromkeys(templates),
                "label string, template string",
            )
            .withColumn("words", array_distinct(_words(_ascii_lower(col("template")))))
            .filter("size(words) > 0")
            .withColumn("needed", expr(f"int((size(words) * {percent} + 99) div 100)"))
        )
        template_rows = self.templates.collect()
        self.vocabulary = sorted(
            {word for template in template_rows for word in template.words}
        )
        self.least_needed = min(
            (template.needed for template in template_rows), default=1
        )
        self.documents = materialize(self._read(select_ids_and_texts(docs), phrases))

    def matches(self) -> DataFrame:
        """Return each matching `block` (0-based) and `template`, with `doc_id`, `label` and `containment` (0 to 1)."""
        return self._join().drop("row")

    def summary(self) -> DataFrame:
        """Return `doc_id`, `n_words`, phrase match statistics, all `labels` and a `score` for each input row.

        `n_base` counts the phrase matches, `first_word` and `last_word` are the start positions of the first and
        last of them, and `base_labels` lists their labels. Labels are deduplicated, sorted and comma-separated.
        The score is 1 if a phrase matches, otherwise the highest template containment, or 0 if nothing matches.
        """
        matches = (
            self._join()
            .groupBy("row")
            .agg(collect_set("label").alias("own"), F.max("containment").alias("best"))
        )
        return self.documents.join(matches, "row", "left").selectExpr(
            "doc_id",
            "n_words",
            "bigint(size(places)) AS n_base",
            "bigint(array_min(places.word)) AS first_word",
            "bigint(array_max(places.word)) AS last_word",
            "array_join(array_sort(array_distinct(places.label)), ',') AS base_labels",
            "array_join(array_sort(array_union(places.label, ifnull(own, array()))), ',') AS labels",
            "IF(size(places) > 0, 1D, ifnull(best, 0D)) AS score",
        )

    def _read(self, texts: DataFrame, phrases: Mapping[str, str]) -> DataFrame:
        """Extract each row's phrase positions and per-block template words. Other words cannot affect an overlap."""
        blocks = transform(split(_ascii_lower(col("text")), BLOCK_BREAK), _words)
        tokenized = texts.select("doc_id", blocks.alias("blocks")).withColumn(
            "words", flatten("blocks")
        )
        vocabulary = lit(self.vocabulary).cast("array<string>")
        empty_positions = array().cast("array<struct<word: int, label: string>>")
        return tokenized.select(
            monotonically_increasing_id().alias("row"),
            "doc_id",
            size("words").cast("long").alias("n_words"),
            concat(
                empty_positions,
                *[
                    _phrase_positions(phrase, label)
                    for phrase, label in phrases.items()
                ],
            ).alias("places"),
            transform("blocks", lambda block: array_intersect(block, vocabulary)).alias(
                "blocks"
            ),
        )

    def _join(self) -> DataFrame:
        blocks = self.documents.select(
            "row", "doc_id", posexplode("blocks").alias("block", "words")
        )
        word_counts = dict(
            blocks.select(explode("words").alias("word"))
            .groupBy("word")
            .count()
            .collect()
        )
        sorted_vocab = lit(
            sorted(self.vocabulary, key=lambda word: word_counts.get(word, 0))
        ).cast("array<string>")
        # array_intersect preserves the order of its first argument.
        sorted_words = array_intersect(sorted_vocab, "words")

        prefix_index = self.templates.select(
            "label", "template", "needed", sorted_words.alias("wanted")
        ).selectExpr(
            "*", "posexplode(slice(wanted, 1, size(wanted) - needed + 1)) AS (j, word)"
        )
        probes = (
            blocks.filter(size("words") >= self.least_needed)
            .withColumn("words", sorted_words)
            .selectExpr(
                "*",
                f"posexplode(slice(words, 1, size(words) - {self.least_needed} + 1)) AS (i, word)",
            )
        )
        # Apply the length and position filters, then deduplicate each pair by keeping only its first shared word.
        candidates = (
            probes.join(broadcast(prefix_index), "word")
            .filter("size(words) >= needed")
            .filter("least(size(words) - i, size(wanted) - j) >= needed")
            .filter("NOT arrays_overlap(slice(words, 1, i), slice(wanted, 1, j))")
        )
        with_overlap = candidates.withColumn(
            "shared", size(array_intersect("words", "wanted"))
        )
        return with_overlap.filter("shared >= needed").selectExpr(
            "row",
            "doc_id",
            "block",
            "label",
            "template",
            "shared / size(wanted) AS containment",
        )


def _ascii_lower(text: Column) -> Column:
    return translate(text, string.ascii_uppercase, string.ascii_lowercase)


def _words(text: Column) -> Column:
    return regexp_extract_all(text, lit(WORD), 0)


def _phrase_positions(phrase: str, label: str) -> Column:
    """Return the phrase's labeled start positions in `words`, skipping texts that lack its first word."""
    words = col("words")
    phrase_words = _words(_ascii_lower(lit(phrase)))
    first_word = get(phrase_words, 0)
    starts = transform(
        words,
        lambda word, i: when(
            (word == first_word)
            & (F.slice(words, i + 1, size(phrase_words)) == phrase_words),
            i,
        ),
    )
    match_starts = when(
        array_contains(words, first_word), array_compact(starts)
    ).otherwise(array())
    return transform(
        match_starts,
        lambda start: struct(start.alias("word"), lit(label).alias("label")),
    )
