"""Small test corpora. All text is synthetic."""

import os
import random
from pathlib import Path

import pyarrow.parquet as pq
from pyspark.sql.functions import lit

from pickwise.llm.tables import TABLE_SCHEMAS
from pickwise.session import to_arrow_table, create_local_df

DOCS_SCHEMA = "doc_id bigint, text string"
_SYLLABLES = "ba de fi go hu ka le mi no pu ra se ti vo wu ze ñé".split()

# Column names that the operators use internally.
CONFLICTING_COLUMNS = (
    "shard bucket lane pool piece ids count key keys cluster block variant set size digest sketch bands other_id"
    " component_id n_shingles kept label features statistics content payload first_id row_no target _cell _bits __"
).split()


def words(count, seed):
    """Generate words with a prose-like frequency distribution: a few are very common and most are rare."""
    rng = random.Random(seed)
    return [
        "".join(rng.choices(_SYLLABLES, k=rng.choice([1, 1, 2, 3, 4])))
        for _ in range(count)
    ]


def generate_text(count, seed):
    return " ".join(words(count, seed))


def replace_random_words(text, count, seed):
    """Replace ``count`` randomly chosen words in the text with new ones."""
    tokens = text.split()
    for index in random.Random(seed).sample(range(len(tokens)), count):
        tokens[index] = f"new{seed}x{index}"
    return " ".join(tokens)


# Null and empty text, unusual whitespace and characters, a very long text and word, and null, duplicate and extreme ids.
EDGE_CASE_ROWS = [
    (1, None),
    (2, ""),
    (3, " \t\r\n\x0b\x0c "),
    (4, "One"),
    (5, "one  TWO\tthree"),
    (6, "ONE two three"),
    (
        7,
        "Ärger ärger İ K no break   wide 😀 nul\x00inside \x1c \x85 <|endoftext|>  <|endoftext|>x",
    ),
    (8, generate_text(120_000, 8)),
    (9, "x" * 70_000),
    (10, generate_text(80, 10)),
    (10, generate_text(80, 10)),
    (11, generate_text(80, 10)),
    (12, generate_text(70, 12)),
    (12, generate_text(70, 13)),
    (None, generate_text(80, 10)),
    (None, None),
    (-(2**63), generate_text(60, 14)),
    (2**63 - 1, generate_text(60, 14)),
    (13, "la " * 300),
    (14, "la " * 200),
]


def make_df(spark, rows, schema=DOCS_SCHEMA):
    """Build a DataFrame coalesced to three partitions, adding all ``CONFLICTING_COLUMNS`` not already in the schema."""
    names = [column.split()[0] for column in schema.split(", ")]
    df = create_local_df(
        spark, (dict(zip(names, row)) for row in rows), schema
    ).coalesce(3)
    return df.withColumns(
        {name: lit("mine") for name in CONFLICTING_COLUMNS if name not in names}
    )


def read_tokenizer_json(name="byte_bpe_50k.json"):
    return Path(os.environ["TOKENIZER_DIR"], name).read_text(encoding="utf-8")


def write_tables(folder, **tables):
    for table, schema in TABLE_SCHEMAS.items():
        names = [column.split()[0] for column in schema.split(", ")]
        rows = (dict(zip(names, row)) for row in tables.get(table, []))
        pq.write_table(to_arrow_table(rows, schema), folder / f"{table}.parquet")
    return str(folder)
