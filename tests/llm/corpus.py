"""Small test corpora. All texts, addresses and numbers are synthetic."""

import random
import re
from collections.abc import Iterable

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from odograph.sources.tables import table_path
from tests.support import make_df

DOCUMENT_SCHEMA = "doc_id bigint, text string"

# Names that the operators use for intermediate and output columns.
CONFLICTING_COLUMN_NAMES = (
    *(
        "a",
        "b",
        "block",
        "content",
        "count",
        "features",
        "hash",
        "ids",
        "keep_id",
        "kept",
        "key",
    ),
    *(
        "language",
        "length",
        "n_words",
        "offset",
        "piece",
        "place",
        "redacted",
        "row",
        "scope",
    ),
    *("score", "spans", "start", "token_ids", "unique", "votes", "words", "with.dot"),
)

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\n\x0b\x0c\r ",
    "one",
    "Ünïcode İİ ÉÀ ß ẞ Σίσυφος \U0001f69a 漢字 a\u0301 no\xa0break\u2003wide \x1c\x85 \x00",
    "\ufeff it's <|endoftext|> '' ...",
    "line\n\nline\n \nline\r\nline",
]


def generate_prose(seed: object, num_words: int) -> str:
    """Generate sentences of random words, with almost no overlap between seeds."""
    rng = random.Random(seed)

    def generate_word(index: int) -> str:
        letters = "".join(rng.choices("aeioubdklmnrst", k=rng.randint(3, 7)))
        return letters + "." * (index % 12 == 11 or index == num_words - 1)

    return " ".join(map(generate_word, range(num_words)))


def words_of(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def make_documents(spark: SparkSession, texts: Iterable[str | None]) -> DataFrame:
    """Create a documents DataFrame with sequential IDs starting at 0."""
    return make_df(spark, enumerate(texts), DOCUMENT_SCHEMA)


def with_conflicting_columns(docs: DataFrame) -> DataFrame:
    return docs.select(
        "*", *(lit(name).alias(name) for name in CONFLICTING_COLUMN_NAMES)
    )


def read_stored_rows(data_dir: str, table: str = "documents") -> list[dict]:
    return pq.read_table(table_path(data_dir, table)).to_pylist()


def run_sql(statement: str, docs: DataFrame) -> pa.Table:
    with duckdb.connect() as connection:
        connection.register("documents", docs.select("doc_id", "text").toArrow())
        return connection.sql(statement).to_arrow_table()


def physical_plan(df: DataFrame) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def runs_python(df: DataFrame) -> bool:
    return bool(re.search("Python|Pandas|Arrow|ExistingRDD", physical_plan(df)))
