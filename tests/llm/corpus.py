"""Small test corpora. All texts are synthetic, and some are intentionally corrupted."""

from __future__ import annotations

import random

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql.functions import lit
from pyspark.sql.types import StructType
from tokenizers import Tokenizer

from barmill.llm.queries import get_tokenizer_path
from tests.support import make_df

SYLLABLES = {
    "en": "th er on an ing tion ly wh sh ed".split(),
    "de": "sch ung keit ver ä ß ein zu pf lich".split(),
    "ru": "ст ов ни ко ра ть же ый по ск".split(),
}
# Column names that the operators use internally.
CONFLICTING_COLUMN_NAMES = """
    key row ids position word found rest counts stratum is_kept root fingerprint queue part start
    length score kept hits host path rule family tile shard offset
""".split()


def generate_text(seed: int, num_words: int = 120, lang: str = "en") -> str:
    rng = random.Random(seed)
    words = [
        "".join(rng.choices(SYLLABLES[lang], k=rng.randint(1, 4)))
        for _ in range(num_words)
    ]
    return "".join(
        word + rng.choices([" ", ", ", ".\n"], [30, 2, 1])[0] for word in words
    )


def generate_repetitive_texts(count: int = 400) -> list[str]:
    """Generate short texts from a tiny vocabulary so that their n-grams repeat and overlap."""
    rng = random.Random(0)
    separators = [" ", " ", "\n", "\t\r", " " * 12]
    word_lists = (
        rng.choices(["a", "B", "längeres#"], [8, 2, 1], k=i % 50) for i in range(count)
    )
    return [
        "".join(rng.choice(separators) + word for word in words) for words in word_lists
    ]


# (doc_id, text, lang, source) rows covering every edge case the operators must handle.
EDGE_CASE_ROWS = [
    (1, None, "en", "web"),
    (2, "", None, "web"),
    (3, " \t\n\v\f\r ", "en", None),
    (4, "one", "en", "web"),
    (5, "Two  WORDS", "de", "books"),
    (6, "1234 !!! 5.6", "en", "books"),
    (7, "nul\0byte\0\0 and\x1cseparators\x85next  line  　 end ́x", "en", "web"),
    (8, "ΟΔΟΣ İstanbul J̌ é ǅ 😀😀 日本語のテキスト ไทย it's THEY'RE", "de", "web"),
    (
        9,
        "a<|endoftext|>b  <|endoftext|> <|ENDOFTEXT|> <|startoftext|>\n\n\n  x  ",
        "en",
        "web",
    ),
    (10, generate_text(10), "en", "web"),
    (10, generate_text(10), "en", "web"),
    (10, generate_text(11), "en", "books"),
    (None, generate_text(12), None, None),
    (None, generate_text(13, lang="de"), "de", "web"),
    (-5, generate_text(14, lang="ru"), "ru", "news"),
    (2**62, generate_text(15, 30_000), "en", "books"),
    (11, "again and " * 300, "en", "web"),
    (12, "x" * 3000, "en", "web"),
    (
        13,
        "same line\nother\nsame line\n \n \nsame line\r\n# * $ % & | < >",
        "en",
        "web",
    ),
]


def table(spark, records, schema: str) -> DataFrame:
    """Build a three-partition DataFrame with extra columns that collide with internal names."""
    df = make_df(spark, records, StructType.fromDDL(schema)).coalesce(3)
    extra_cols = [
        name for name in [*CONFLICTING_COLUMN_NAMES, "a.b"] if name not in df.columns
    ]
    return df.select("*", *[lit("extra").alias(name) for name in extra_cols])


def documents(spark, records) -> DataFrame:
    """Build a documents DataFrame, using defaults where records omit ``lang`` or ``source``."""
    full_records = [(*record, *("en", "web")[len(record) - 2 :]) for record in records]
    return table(
        spark, full_records, "doc_id long, text string, lang string, source string"
    )


def load_reference_tokenizer(name: str) -> Tokenizer:
    return Tokenizer.from_file(get_tokenizer_path(name))


def ids_of(tokenizer: Tokenizer, text: str | None) -> list[int]:
    return tokenizer.encode(text or "", add_special_tokens=False).ids


def serialize_token_ids(ids) -> bytes:
    return np.array(ids, "<u4").tobytes()
