"""Helpers for building and reading synthetic test corpora."""

import random
import re
from pathlib import Path

import pyarrow.parquet as pq
from pyspark.sql.functions import lit
from pyspark.sql.types import StructType

from fareground.frames import create_local_df
from tests.support import write_parquet_file

TABLES = {
    "documents": "doc_id long, text string, lang string, source string, n_chars long, toxic string, domain int",
    "labels": "doc_id long, quality int, toxic int, text string",
    "embeddings": "vec_id long, embedding array<float>",
}
WORD = re.compile(r"[^\x20\x09-\x0D]+")

# Column names that the operators use internally, added to test inputs to catch name collisions.
COLLIDING_COLUMNS = (
    "text_hash serial salt row kept fingerprint component first group_size hash length chunk score block bit "
    "spans masks ids start offset sequence_id shard plan rate copies posterior domain word right_doc_id col"
).split()


def random_text(
    rng, n_words, syllables=("ka", "lo", "mi", "ren", "tu", "vé", "sa", "Do")
):
    return " ".join(
        "".join(rng.choices(syllables, k=rng.randint(1, 4))) for _ in range(n_words)
    )


def apply_random_edits(rng, text, n_edits):
    words = text.split(" ")
    for _ in range(n_edits):
        words[rng.randrange(len(words))] = random_text(rng, 1)
    return " ".join(words)


def make_edge_case_texts():
    """Return ``(doc_id, text)`` pairs, nearly all of which are edge cases."""
    rng = random.Random(1)
    base = random_text(rng, 600)
    passage = random_text(rng, 60)
    long_text = random_text(rng, 30_000)
    texts = [
        *(
            None,
            None,
            "",
            " \t\n\v\f\r",
            "one",
            "One Two",
            "a b c",
            "A\tb  C\nd",
            "a b c d",
            "abcd",
        ),
        *(
            "É é İ ß 😀 語 語   x\x1cy \x00",
            "a   b \n\n c\n d ",
            "it's <|endoftext|> 12 345",
        ),
        *(
            base,
            base,
            base.replace(" ", "\n"),
            base + " ",
            base.upper(),
            apply_random_edits(rng, base, 1),
            apply_random_edits(rng, base, 2),
        ),
        *(f"{random_text(rng, 50)} {passage} {random_text(rng, 50)}" for _ in range(3)),
        *(long_text, " " + long_text, "la " * 100, "x" * 5000),
    ]
    duplicate_text = random_text(rng, 40)
    id_edge_cases = [
        (None, "no id"),
        (None, base),
        (-5, duplicate_text),
        (-5, duplicate_text),
        (2**62, "one id"),
        (2**62, "two texts"),
    ]
    return [*enumerate(texts), *id_edge_cases, (900, long_text), (900, long_text)]


def make_documents(spark, rows):
    """Create a DataFrame of ``doc_id`` and ``text``, plus extra columns that test for name collisions."""
    df = create_local_df(spark, rows, "doc_id long, text string")
    return df.withColumns({name: lit(name) for name in (*COLLIDING_COLUMNS, "a.b")})


def check_and_collect_documents(df):
    """Assert that the extra columns from ``make_documents`` are unchanged and return the ``(doc_id, text)`` pairs."""
    rows = df.collect()
    assert df.columns == ["doc_id", "text", *COLLIDING_COLUMNS, "a.b"]
    assert all(list(row[2:]) == df.columns[2:] for row in rows)
    return [row[:2] for row in rows]


def write_corpus(data_dir, **rows_by_table):
    """Write the corpus tables as Parquet. Omitted tables are empty and omitted trailing values are null."""
    for name, schema_ddl in TABLES.items():
        write_parquet_file(
            Path(data_dir) / f"{name}.parquet",
            rows_by_table.get(name, []),
            StructType.fromDDL(schema_ddl),
        )
    return str(data_dir)


def read_rows(data_dir, name, *columns):
    return list(
        zip(
            *pq.read_table(f"{data_dir}/{name}.parquet", columns=list(columns))
            .to_pydict()
            .values()
        )
    )


def read_texts(data_dir):
    return [
        (doc_id, text or "")
        for doc_id, text in read_rows(data_dir, "documents", "doc_id", "text")
    ]


def id_order(doc_id):
    """Return a sort key that orders null ids last."""
    return doc_id is None, doc_id or 0
