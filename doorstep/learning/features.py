"""Model features from consumer attributes: sparse binary flags, and nullable ordinal and numeric features."""

from collections.abc import Iterable
from dataclasses import replace

from pyspark.ml.feature import CountVectorizerModel

from doorstep.functions.decode import Decoder, Flag, code_lookup, first_flag, flag_list
from doorstep.sources import codebook

# Ordinal code values, in rank order.
SPEND_LEVEL_ORDER = ("Low", "Medium", "High", "Top")
HOME_VALUE_ORDER = "ABCDEFGHIJKL"
FINANCIAL_HEALTH_ORDER = "1234"


def _rank(column: str, ordered_codes: Iterable[str]) -> Decoder:
    return code_lookup(
        {code: rank for rank, code in enumerate(ordered_codes, start=1)}, column
    )


def _log_dollars(column: str) -> Decoder:
    """Apply log1p to amounts of one to six digits. Other values are supplier codes for unknown and become null."""
    return Decoder(
        f"IF({column} RLIKE '^[0-9]{{1,6}}$', log1p(int({column})), NULL)", (column,)
    )


def build_multi_hot_encoder(
    input_col: str, size: int, output_col: str
) -> CountVectorizerModel:
    """Build a transformer that converts an array of indices, as strings, to a sparse multi-hot vector."""
    return CountVectorizerModel.from_vocabulary(
        [str(index) for index in range(size)], input_col, output_col
    )


FLAGS = [
    *{
        flag.column: flag for flag in codebook.ALL_FLAGS if flag not in codebook.AGES
    }.values(),
    *(Flag(codebook.OCCUPATION_COLUMNS[0], code) for code in codebook.OCCUPATIONS),
]

MEASURES = {
    "age": first_flag(codebook.AGES),
    "income_rank": _rank(codebook.INCOME_COLUMN, codebook.INCOMES),
    "net_worth_rank": _rank(codebook.NET_WORTH_COLUMN, codebook.NET_WORTHS),
    "home_value_rank": _rank(codebook.HOME_VALUE_COLUMN, HOME_VALUE_ORDER),
    "ownership_rank": _rank(codebook.HOME_OWNERSHIP_COLUMN, codebook.HOME_OWNERSHIP),
    "financial_health_rank": _rank(
        codebook.FINANCIAL_HEALTH_COLUMN, FINANCIAL_HEALTH_ORDER
    ),
    **{
        f"{column}_rank": _rank(column, SPEND_LEVEL_ORDER)
        for column in codebook.SPEND_LEVELS
    },
    **{
        f"log_{name}": _log_dollars(column)
        for column, name in codebook.SPEND_ESTIMATES.items()
    },
}

# Few flags are set per person, so `flags` stores only the indices of the set flags.
FEATURES = {
    "flags": flag_list(
        [replace(flag, label=str(index)) for index, flag in enumerate(FLAGS)]
    ),
    **MEASURES,
}
