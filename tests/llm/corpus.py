"""Small test corpora. All texts are synthetic, mostly generated from random syllables."""

from pathlib import Path
from random import Random

import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tests.rows import arrow_table, create_df

DOCUMENTS = "doc_id bigint, text string"
TABLES = {
    "documents": f"{DOCUMENTS}, lang string, source string, n_chars bigint",
    "labels": "doc_id bigint, toxic int",
    "benchmark": "item_id bigint, text string",
    "pages": "page_id bigint, url string",
    "conversations": "conv_id bigint, turn bigint, role string, text string",
}
EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n\v\f",
    "one",
    "\0",
    "İß é\u00a0\u3000 😀",
    "x" * 70_000,
]

# Column names that the operators use internally.
INTERNAL_COLUMN_NAMES = (
    "id size row group rank lot slice_no carried digest registers bucket band tile side root other "
    "component kept count first windows runs packed toxic accepted position low high part hash"
).split()

_SYLLABLES = "ka lo mi ne su ta ri vo zé ün pa de go hi ju wa".split()


def random_words(rng: Random, count: int) -> list[str]:
    return ["".join(rng.choices(_SYLLABLES, k=rng.randint(1, 5))) for _ in range(count)]


def random_text(rng: Random, count: int) -> str:
    return " ".join(random_words(rng, count))


def documents(spark: SparkSession, texts) -> DataFrame:
    """Create a documents DataFrame from `texts`, with sequential ids starting at 0."""
    return create_df(spark, enumerate(texts), DOCUMENTS)


def with_clashing_columns(rows: DataFrame) -> DataFrame:
    names = [
        name
        for name in [*INTERNAL_COLUMN_NAMES, "dotted.name"]
        if name not in rows.columns
    ]
    unsortable_map = F.create_map(F.lit("key"), F.lit(1))
    return rows.withColumns(
        {**dict.fromkeys(names, F.lit("extra")), "metadata": unsortable_map}
    )


def write_corpus(output_dir: Path, **tables) -> str:
    """Write every corpus table to `output_dir`. Tables with no rows provided are written empty."""
    for name, schema in TABLES.items():
        pq.write_table(
            arrow_table(tables.get(name, []), schema), output_dir / f"{name}.parquet"
        )
    return str(output_dir)
