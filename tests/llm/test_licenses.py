import random
import re

import pytest

from doorstep.llm.licenses import LicenseScan
from tests.comparing import sort_rows, collect_sorted_rows
from tests.llm.corpus import get_physical_plan, generate_text

LINE_WRAPPED_LICENSE = (
    "Permission is hereby granted, free of charge, to any person\n"
    "obtaining a copy of this code and associated\n"
    "documentation files"
)


def test_detects_license_phrases_and_notices_in_edge_case_rows(docs):
    rows = [
        (1, None),
        (2, ""),
        (3, "CC-BY, cc_by.\nAll rights.\nReserved"),
        (4, "acc by cc bye écc by cc"),
    ]
    rows += [
        (5, "x cc by"),
        (5, "x cc by"),
        (5, "nothing"),
        (None, "Licensed under CC BY-NC 4.0."),
        (6, LINE_WRAPPED_LICENSE),
    ]
    rows += [
        (7, generate_text(1, 50_000) + "GNU General Public License"),
        (8, "Under the.\nMIT License"),
    ]
    summary = LicenseScan(docs(rows)).summary()
    assert collect_sorted_rows(summary) == [
        (None, 7, 1, 2, 2, "cc-by", "cc-by,cc-by-nc", 1.0),
        (1, 0, 0, None, None, "", "", 0.0),
        (2, 0, 0, None, None, "", "", 0.0),
        (3, 7, 3, 0, 4, "cc-by,reserved", "cc-by,reserved", 1.0),
        (4, 7, 0, None, None, "", "", 0.0),
        (5, 1, 0, None, None, "", "", 0.0),
        (5, 3, 1, 1, 1, "cc-by", "cc-by", 1.0),
        (5, 3, 1, 1, 1, "cc-by", "cc-by", 1.0),
        (6, 20, 0, None, None, "", "mit", 18 / 19),
        (7, 50_004, 1, 50_001, 50_001, "gpl", "gpl", 1.0),
        (8, 4, 0, None, None, "", "", 0.0),
    ]
    assert not re.search(
        "Python|Arrow|Cartesian|NestedLoop", get_physical_plan(summary)
    )


@pytest.mark.parametrize("percent", [50, 75, 100])
def test_candidate_filters_do_not_drop_or_duplicate_matches(docs, percent):
    rng = random.Random(percent)
    vocabulary = [f"w{n}" for n in range(25)]

    def sample_words(max_words: int) -> str:
        return " ".join(
            rng.choices(vocabulary, range(1, 26), k=rng.randint(3, max_words))
        )

    templates = [(f"t{n}", sample_words(14)) for n in range(12)]
    blocks = {
        (doc_id, block): sample_words(30) for doc_id in range(60) for block in range(4)
    }
    rows = [
        (doc_id, "\n\n".join(blocks[doc_id, block] for block in range(4)))
        for doc_id in range(60)
    ]
    expected = [
        (*block_key, label, template, overlap / len(template_words))
        for block_key, block in blocks.items()
        for label, template in templates
        if 100
        * (
            overlap := len(
                (template_words := set(template.split())) & set(block.split())
            )
        )
        >= percent * len(template_words)
    ]
    scan = LicenseScan(
        docs(rows), [*templates, templates[0], ("blank", "...")], {}, percent
    )
    assert expected and collect_sorted_rows(scan.matches()) == sort_rows(expected)


def test_handles_empty_input_and_empty_templates(docs):
    assert LicenseScan(docs([])).summary().isEmpty()
    assert collect_sorted_rows(
        LicenseScan(docs([(1, "cc by")]), templates=[]).summary().select("labels")
    ) == [("cc-by",)]
