"""Helpers for building small test corpora. All texts, insults and credentials are synthetic."""

import random
from functools import cache

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.functions import lit
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType
from tokenizers import Tokenizer

from trackloom.llm.corpus import CORPUS_SCHEMAS

INSULTS = ["grumblewort", "snarfblatt", "dungleflop"]

# Output and intermediate column names used by the operators.
CONFLICTING_COLUMNS = (
    "key row size count score spans sentences blocks fingerprint component_id leader shard "
    "epoch block ids start length piece offset sequence_id row_no ordinal label lot old new "
    "position difference floor rank _salt _range"
).split()

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n",
    "one",
    "Two WORDS",
    "Ünïcödé ΟΔΟΣ 中文 😀 a\xa0b   c\x00d é́",
    "it's  spaced \n\n out.\nAnd, so. <|endoftext|> ﷐ \n <|endoftext|>",
]


def generate_text(seed, num_words):
    """Generate deterministic text from random pseudo-words, with a few sentences per line."""
    rng = random.Random(seed)
    syllables = [
        "an",
        "er",
        "the",
        "on",
        "ing",
        "re",
        "st",
        "ou",
        "ble",
        "ha",
        "ti",
        "en",
    ]
    separators = [" "] * 20 + [", ", ". ", ". ", ".\n"]
    return "".join(
        "".join(rng.choices(syllables, k=rng.randint(1, 3))) + rng.choice(separators)
        for _ in range(num_words)
    ).strip()


def make_edge_case_rows():
    """Return (doc_id, text, source) rows with nulls, a very long text, ties and duplicates."""
    rows = [(i, text, "web") for i, text in enumerate(EDGE_CASE_TEXTS)]
    rows += [
        (100 + i, generate_text(i, 5 + 7 * i), ["web", "books", None][i % 3])
        for i in range(30)
    ]
    rows += [
        (-5, generate_text("long", 70_000), "books"),
        (2**62, generate_text(3, 26), "Web"),
    ]
    rows += [(None, generate_text("no id", 20), None), (None, None, None)]
    return [
        *rows,
        rows[12],
        rows[12],
        (rows[13][0], generate_text("same id", 30), "web"),
    ]


def make_arrow_table(table_name, rows):
    schema = to_arrow_schema(StructType.fromDDL(CORPUS_SCHEMAS[table_name]))
    return pa.Table.from_pylist(
        [dict(zip(schema.names, row, strict=True)) for row in rows], schema
    )


def make_document_rows(rows):
    """Build full ``documents`` rows from tuples of ID, text and optional source."""
    padded_rows = ((*row, None) for row in rows)
    return [
        (doc_id, text, None, source, len(text or ""))
        for doc_id, text, source, *_ in padded_rows
    ]


def documents(spark, rows, num_partitions=3):
    return spark.createDataFrame(
        make_arrow_table("documents", make_document_rows(rows))
    ).repartition(num_partitions)


def with_conflicting_columns(df):
    return df.withColumns({name: lit("clash") for name in CONFLICTING_COLUMNS})


def write_corpus(corpus_dir, **tables):
    for name in CORPUS_SCHEMAS:
        pq.write_table(
            make_arrow_table(name, tables.get(name, [])), corpus_dir / f"{name}.parquet"
        )
    return str(corpus_dir)


def reference_token_ids(vocabulary, text):
    """Encode the full text in one tokenizer call and append the end-of-text token ID."""
    encoding = _tokenizer(vocabulary).encode(text or "", add_special_tokens=False)
    return [*encoding.ids, vocabulary.end_id]


def unpack_token_ids(binary_ids):
    return np.frombuffer(binary_ids, "<u4").tolist()


@cache
def _tokenizer(vocabulary):
    tokenizer = Tokenizer.from_str(vocabulary.definition)
    tokenizer.encode_special_tokens = vocabulary.special_tokens_as_text
    return tokenizer
