"""Helpers for generating synthetic text and small corpus tables."""

import random

import pyarrow.parquet as pq

from feedmill.llm.tables import CORPUS_TABLES
from tests.support import make_arrow_table, make_df

_SYLLABLES = "ba ce di fo gu ha je ki lo mu na pe ri so tu va".split()


def generate_words(rng: random.Random, count: int) -> list[str]:
    return ["".join(rng.choices(_SYLLABLES, k=rng.randint(1, 4))) for _ in range(count)]


def prose(rng: random.Random, words: int) -> str:
    """Generate synthetic prose with ten words per sentence and three sentences per line."""
    tokens = generate_words(rng, words)
    sentences = [
        " ".join(tokens[start : start + 10]).capitalize() + "."
        for start in range(0, words, 10)
    ]
    return "\n".join(
        " ".join(sentences[start : start + 3]) for start in range(0, len(sentences), 3)
    )


def junk(rng: random.Random, words: int) -> str:
    """Generate low-quality text that is all uppercase, symbol-heavy, or highly repetitive."""
    tokens = generate_words(rng, words)
    return rng.choice(
        [
            "!! ".join(tokens).upper(),
            "### ".join(tokens),
            " ".join(tokens[:3] * (words // 3)),
        ]
    )


def documents(spark, rows):
    """Create a documents DataFrame from ``(doc_id, text, lang, source)`` rows. Trailing fields are optional."""
    return make_df(spark, CORPUS_TABLES["documents"], list(rows))


def write_corpus(data_dir, **tables):
    """Write all corpus tables to ``data_dir`` and return its path. Unspecified tables are written empty."""
    for name, schema in CORPUS_TABLES.items():
        pq.write_table(
            make_arrow_table(schema, list(tables.get(name, []))),
            data_dir / f"{name}.parquet",
        )
    return str(data_dir)
