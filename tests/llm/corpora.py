"""Small test corpora. All text is synthetic."""

import random
from typing import NamedTuple

import pyarrow.parquet as pq
from pyspark.sql import functions as F

from wardcast.scratch import materialize
from wardcast.session import create_small_df

SYLLABLES = {
    "en": "th er on an re he in ed nd ing".split(),
    "de": "sch ung ein ich keit ü ö pf tz ver".split(),
    "ru": "по ст на ов ко ен ть ра ли же".split(),
}

# Column names the operators use internally, for testing name collisions.
CONFLICTING_COLUMNS = (
    "id size count score label site position shard epoch taken weight fingerprint kept keep_id "
    "component_id listed_id words lines kind value start end spans email row rank _salt"
).split()


class Doc(NamedTuple):
    doc_id: int | None
    text: str | None
    lang: str | None = "en"
    source: str | None = "web"


def generate_text(seed, n_words, lang="en"):
    rng = random.Random(seed)
    words = (rng.choices(SYLLABLES[lang], k=rng.randint(1, 4)) for _ in range(n_words))
    return " ".join(map("".join, words))


def apply_random_edits(text, seed, n_edits):
    rng, words = random.Random(seed), text.split()
    for index in rng.sample(range(len(words)), n_edits):
        words[index] = f"edit{seed}x{index}"
    return " ".join(words)


def table(spark, docs, n_partitions=2):
    schema = "doc_id long, text string, lang string, source string"
    return materialize(create_small_df(spark, docs, schema).repartition(n_partitions))


def docs_from_texts(spark, texts):
    return table(spark, [Doc(doc_id, text) for doc_id, text in enumerate(texts)])


def with_conflicting_columns(docs):
    return docs.withColumns({name: F.lit(f"my {name}") for name in CONFLICTING_COLUMNS})


def stored(data_dir):
    rows = pq.read_table(
        f"{data_dir}/documents.parquet", columns=[*Doc._fields]
    ).to_pylist()
    return [Doc(**row) for row in rows]


def collect_texts_by_id(docs):
    """Map each non-null ``doc_id`` to its text, treating null text as empty."""
    return {doc.doc_id: doc.text or "" for doc in docs if doc.doc_id is not None}


EDGE_CASE_DOCS = [
    Doc(1, None),
    Doc(2, ""),
    Doc(3, " \t\r\n\v\f", None, None),
    Doc(4, generate_text(4, 60), "en", None),
    Doc(5, generate_text(4, 60), "en", ""),
    Doc(6, generate_text(4, 60).upper(), None, "Web"),
    Doc(7, generate_text(7, 80, "de"), "de"),
    Doc(7, generate_text(7, 80, "de"), "de"),
    Doc(8, apply_random_edits(generate_text(7, 80, "de"), 8, 1), "de", "wiki"),
    Doc(9, generate_text(9, 40, "ru"), "ru", "вики"),
    Doc(10, "12 345 ... !!"),
    Doc(11, "one"),
    Doc(12, "É é 😀 a\x00b   İ"),
    Doc(13, generate_text(13, 45_000)),
    Doc(14, "x" * 300_000),
    Doc(-(2**63), "the lowest id"),
    Doc(2**63 - 1, "the lowest id"),
    Doc(None, generate_text(15, 20)),
]
