"""Combine DataFrames with different schemas into one DataFrame of labelled sections."""

from collections.abc import Mapping, Sequence
from functools import reduce
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql.functions import lit

SECTION_COLUMN = "section"


class Report(NamedTuple):
    """The unioned ``records`` of all sections, and the ``columns`` that belong to each section."""

    records: DataFrame
    columns: Mapping[str, Sequence[str]]

    @classmethod
    def of(cls, sections: Mapping[str, DataFrame]) -> "Report":
        return cls(
            union_sections(sections),
            {name: df.columns for name, df in sections.items()},
        )


def union_sections(
    sections: Mapping[str, DataFrame], label_col: str = SECTION_COLUMN
) -> DataFrame:
    """Union all sections, with each row's section name in ``label_col``. Missing columns are null."""
    labelled = (
        df.select(lit(name).alias(label_col), "*") for name, df in sections.items()
    )
    return reduce(
        lambda acc, df: acc.unionByName(df, allowMissingColumns=True), labelled
    )
