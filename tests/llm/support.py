"""Small test corpora and simple reference implementations for the operators."""

import os
import random
import string
import zlib
from collections.abc import Sequence
from functools import cache

import numpy as np
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from cuadre.llm.queries import TOKENIZER_FILE
from cuadre.sources.literals import literal_frame
from tests.support import get_data_folder

# Column names that the operators use internally, for testing name collisions.
CLASHING_COLUMNS = (
    "start size key block node component digest locator kept ids n_tokens score label host "
    "wrapper variant spans value item_id pos col count _metadata"
).split()


def generate_text(seed: int, num_words: int) -> str:
    """Generate a string of random words that is deterministic for a given seed."""
    rng = random.Random(seed)
    return " ".join(
        "".join(rng.choices(string.ascii_lowercase, k=rng.randint(4, 9)))
        for _ in range(num_words)
    )


LONG_TEXT = generate_text(0, 60_000)
EDGE_CASE_DOCS = [
    (1, None),
    (2, ""),
    (3, " \t\n"),
    (4, "Ñandú É\u0301 😀 İstanbul ΣΑΣ\xa0x it's 3.5%\x00 <|endoftext|>"),
    (5, LONG_TEXT),
    (6, generate_text(6, 40)),
    (6, generate_text(6, 40)),
    (-7, generate_text(7, 40)),
    (2**62, generate_text(7, 40)),
    (None, generate_text(8, 40)),
]


def normalize_docs(docs: Sequence[tuple]) -> list[tuple[int, str]]:
    """Drop rows with a null ID and replace null text with an empty string, as the operators do."""
    return [(doc_id, text or "") for doc_id, text in docs if doc_id is not None]


def with_clashing_columns(df: DataFrame) -> DataFrame:
    return df.withColumns(
        {name: F.lit(None).cast("string") for name in CLASHING_COLUMNS}
    )


def docs_frame(spark: SparkSession, docs: Sequence[tuple]) -> DataFrame:
    """Create a multi-partition documents DataFrame with extra columns operators must ignore."""
    df = literal_frame(spark, docs, "doc_id bigint, text string")
    return with_clashing_columns(df).coalesce(3)


def table_rows(table_name: str, *columns: str, scale: str = "sf0.01") -> list[tuple]:
    arrow_table = pq.read_table(
        f"{get_data_folder(scale)}/{table_name}.parquet", columns=list(columns)
    )
    return list(zip(*arrow_table.to_pydict().values(), strict=True))


@cache
def tokenizer(name: str = TOKENIZER_FILE) -> Tokenizer:
    return Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], name))


@cache
def ids_of(text: str, end_id: int) -> list[int]:
    return [*tokenizer().encode(text, add_special_tokens=False).ids, end_id]


def pack_ids(token_ids: Sequence[int]) -> bytes:
    return np.array(token_ids, "<u4").tobytes()


def crc(token_ids: Sequence[int]) -> int:
    return zlib.crc32(pack_ids(token_ids))
