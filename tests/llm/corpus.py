"""Small corpora for tests. All texts are synthetic."""

import random

import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from doorstep.operators.frames import create_local_df

# Added to every test corpus to catch name collisions with the operators' intermediate and output columns.
CONFLICTING_COLUMNS = """
    key size score label turn node digest locator others document position row words ids offset shard kept _metadata a.b
    load place file start
""".split()

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\n",
    "one",
    "ÉCOLE École K ß",
    "nul\0byte 😀\r\n中文 x",
    "x" * 3000,
]


def documents(spark: SparkSession, rows) -> DataFrame:
    padded_rows = [(*row, "web")[:3] for row in rows]
    base_df = create_local_df(
        spark, padded_rows, "doc_id long, text string, source string"
    )
    return base_df.withColumns(
        {name: lit("clash") for name in CONFLICTING_COLUMNS}
    ).coalesce(3)


def generate_text(seed: int, num_words: int) -> str:
    """Generate sentences of synthetic words in which word 5-grams rarely repeat."""
    rng = random.Random(seed)
    syllables = ["ka", "lo", "mi", "né", "ru", "sa", "ti", "vo", "ze", "a", "on", "ul"]
    separators = [" "] * 12 + [", ", ". ", ".\n"]
    return "".join(
        "".join(rng.choices(syllables, k=rng.randint(1, 3))) + rng.choice(separators)
        for _ in range(num_words)
    )


def read_documents(location: str) -> list[tuple[int, str]]:
    table = pq.read_table(f"{location}/documents.parquet").sort_by("doc_id")
    return list(zip(table["doc_id"].to_pylist(), table["text"].to_pylist()))


def get_physical_plan(df: DataFrame) -> str:
    return df._jdf.queryExecution().executedPlan().toString()
