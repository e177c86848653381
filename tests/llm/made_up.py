"""Builders for small corpus tables. All text, including the low-quality and toxic samples, is synthetic."""

import random

import pyarrow as pa
from pyspark.sql import functions as F

SYLLABLES = {
    "de": "sch ung keit lich ver ge ein zu ä ü tz".split(),
    "en": "th ing ly wh sh ed ea ou the nd ble".split(),
    "ru": "ст ов ни ко пр ая ый же ть".split(),
}

# Texts that tend to break tokenizers and hashers.
EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\n\x0b\x0c\r",
    "a",
    "Two words",
    "It's 12,345.6 O'CLOCK; they'll WIN!!!  \n\n  Won't   they?  ",
    "ΟΔΟΣ İstanbul ǅ ß ẞ e\u0301 a\u0323\u0307 \u212b \u1100\u1161",
    "no\u00a0break\u2003em\u2028line\x85next\x1cfile\u200bzero\u180evowel\x00nul",
    "日本語のテキスト 한국어 🙂👩\u200d👩\u200d👧 ½ ² ٣",
    "new letters: \ua7ae \U0001e900 \u1c89 \U00010d50 x\u1df8\u0323",
    "a<|endoftext|>b <|startoftext|><|ENDOFTEXT|> </w> ▁x <s> <unk> <0x41>",
    "a" * 301 + " " * 70 + "ab" * 150 + "-" * 99,
]


def make_prose(rng, num_words, lang="en"):
    words = (
        "".join(rng.choices(SYLLABLES[lang], k=rng.randint(1, 4)))
        for _ in range(num_words)
    )
    return " ".join(words).capitalize() + "."


def make_long_text(num_words=150_000):
    return make_prose(random.Random(99), num_words)


def make_documents(spark, texts, ids=None, **columns):
    """Create a DataFrame of ``doc_id``, ``text`` and any extra string columns. Ids default to 0, 1, 2, etc."""
    ids = pa.array(range(len(texts)) if ids is None else ids, pa.int64())
    extra_cols = {
        name: pa.array(values, pa.string()) for name, values in columns.items()
    }
    return spark.createDataFrame(
        pa.table({"doc_id": ids, "text": pa.array(texts, pa.string()), **extra_cols})
    )


def embeddings(spark, vectors, ids=None):
    ids = pa.array(range(len(vectors)) if ids is None else ids, pa.int64())
    return spark.createDataFrame(
        pa.table(
            {"vec_id": ids, "embedding": pa.array(vectors, pa.list_(pa.float32()))}
        )
    )


# Names that collide with the operators' internal or output columns, plus two that need quoting.
CONFLICTING_COLUMNS = (
    "anchor",
    "count",
    "ids",
    "kept",
    "key",
    "label",
    "layout",
    "n_tokens",
    "node",
    "parent",
    "pool",
    "rank",
    "removed",
    "salt",
    "SCORE",
    "selected",
    "shard",
    "size",
    "start",
    "a.b",
    "with space",
)


def with_conflicting_columns(df):
    return df.select("*", *(F.lit("extra").alias(name) for name in CONFLICTING_COLUMNS))
