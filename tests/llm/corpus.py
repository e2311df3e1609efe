"""Document builders and test helpers. All texts are synthetic."""

import hashlib
import random
from collections.abc import Iterable, Sequence

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n",
    "x",
    "Ünï ÇÖDÉ 漢字 🙂\u00a0\u2028 end",
    "a\x00b \x00",
]
# Names that the operators use for intermediate columns.
INTERNAL_COLUMN_NAMES = (
    "results",
    "listed",
    "owner",
    "keep",
    "lines",
    "digest",
    "row",
    "own",
    "directory",
)


def table(spark: SparkSession, ddl: str, rows: Iterable[Sequence]) -> DataFrame:
    """Create a DataFrame from a DDL schema and rows, with at most three partitions."""
    schema = StructType.fromDDL(ddl)
    records = [dict(zip(schema.names, row)) for row in rows]
    arrow_table = pa.Table.from_pylist(records, to_arrow_schema(schema))
    return spark.createDataFrame(arrow_table, schema).coalesce(3)


def documents(spark: SparkSession, texts: Iterable[str | None]) -> DataFrame:
    """Create a documents DataFrame with sequential IDs starting at 0."""
    return table(spark, "doc_id bigint, text string", enumerate(texts))


def with_conflicting_columns(df: DataFrame, *extra_names: str) -> DataFrame:
    """Add a column set to "mine" for each internal column name and each of ``extra_names``."""
    return df.withColumns(
        dict.fromkeys((*INTERNAL_COLUMN_NAMES, *extra_names), F.lit("mine"))
    )


def conflicting_columns_preserved(rows: Iterable) -> bool:
    return all(row[name] == "mine" for row in rows for name in INTERNAL_COLUMN_NAMES)


def collect_sorted_by_id(df: DataFrame) -> list:
    return sorted(df.collect(), key=lambda row: (row.doc_id is None, row.doc_id))


def generate_words(
    rng: random.Random, n: int, syllables: str = "ka lo mi ren tu sa vi dor"
) -> list[str]:
    """Generate ``n`` random words from the given space-separated syllables."""
    return [
        "".join(rng.choices(syllables.split(), k=rng.randint(1, 4))) for _ in range(n)
    ]


def sha256(text: str) -> str:
    return hashlib.sha256(text.encode()).hexdigest()


def physical_plan(df: DataFrame) -> str:
    return df._jdf.queryExecution().executedPlan().toString()
