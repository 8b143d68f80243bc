"""Helpers for building small test corpora. All texts are synthetic."""

import random
import re
import zlib
from collections.abc import Iterable
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tests.support import create_df

# Column names the operators use internally, for testing name collisions.
CONFLICTING_COLUMN_NAMES = (
    "row document key size order line site kept unwanted words n_words hash window position part"
    " label lot count token first component fingerprint length slice rank a.b"
).split()

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n\v\f ",
    "one",
    "Two words",
    "\n\nÀ İstanbul\N{NO-BREAK SPACE}STRAßE 𝒳ミ\x00\x1c\x85 e\N{COMBINING ACUTE ACCENT}\r\n",
    "x" * 70_000,
]

_SYLLABLES = "ba de fi go hu ka le mi no pu ra se ti vo".split()


def generate_text(seed: int, num_words: int) -> str:
    rng = random.Random(seed)
    return " ".join(
        "".join(rng.choices(_SYLLABLES, k=rng.randint(1, 3))) for _ in range(num_words)
    )


def split_words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def ascii_lower(text: str | None) -> str:
    return re.sub("[A-Z]+", lambda match: match[0].lower(), text or "")


def is_held_out(doc_id: int, one_in: int = 5) -> bool:
    return zlib.crc32(str(doc_id).encode()) % one_in == 0


def documents(spark: SparkSession, rows: Iterable[tuple]) -> DataFrame:
    """Build a DataFrame from (id, text[, source]) rows, adding columns to test name collisions."""
    padded_rows = [(*row, None)[:3] for row in rows]
    docs_df = create_df(spark, "doc_id long, text string, source string", padded_rows)
    return docs_df.select(
        "*", *(F.lit(name).alias(name) for name in CONFLICTING_COLUMN_NAMES)
    )


def edge_case_rows(first_id: int) -> list[tuple]:
    """Return rows with edge-case texts, a very long text, a duplicate row and id, and a null id."""
    rows = list(
        enumerate([*EDGE_CASE_TEXTS, generate_text(-1, 30_000)], start=first_id)
    )
    return [
        *rows,
        rows[3],
        (first_id, generate_text(-2, 60)),
        (None, generate_text(-3, 60)),
    ]


def labels(spark: SparkSession, rows: Iterable[tuple]) -> DataFrame:
    return create_df(spark, "doc_id long, label int", rows)


def write_corpus(
    data_dir: Path,
    doc_rows: Iterable[tuple],
    label_rows: Iterable[tuple] = (),
    benchmark_rows: Iterable[tuple] = (),
) -> str:
    """Write the documents, labels and benchmark Parquet tables and return the directory path.

    Their rows are (id, text, source), (id, quality, toxic) and (item id, text), respectively.
    """

    def write(name: str, rows: Iterable[tuple], **columns: pa.DataType) -> None:
        records = [dict(zip(columns, row)) for row in rows]
        pq.write_table(
            pa.Table.from_pylist(records, pa.schema(columns)),
            data_dir / f"{name}.parquet",
        )

    long_type = pa.int64()
    int_type = pa.int32()
    string_type = pa.string()
    write(
        "documents",
        doc_rows,
        doc_id=long_type,
        text=string_type,
        source=string_type,
        lang=string_type,
        n_chars=long_type,
    )
    write("labels", label_rows, doc_id=long_type, quality=int_type, toxic=int_type)
    write("benchmark", benchmark_rows, item_id=long_type, text=string_type)
    return str(data_dir)


def read_rows(data_dir: Path, table_name: str, *columns: str) -> list[tuple]:
    arrow_table = pq.read_table(
        data_dir / f"{table_name}.parquet", columns=list(columns)
    )
    return list(zip(*arrow_table.to_pydict().values()))
