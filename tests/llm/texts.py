"""Synthetic texts for tests."""

import random

from pyspark.sql import DataFrame, SparkSession

SYLLABLES = {
    "aa": "th er on an ing ed ly st wh ou".split(),
    "bb": "sch ung keit ach ü ö ei pf tz ge".split(),
    "cc": "ción ña que ll rr ado í os ez ja".split(),
}

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n\x0b\x0c ",
    "x",
    "12345 67.89",
    "It's we'll DON'T  two  spaces \n\n and\ttabs \n",
    "é İstanbul ΟΔΟΣ ß ǅ   　\x85\x1c\x00 end",
    "你好，世界 👩‍👩‍👧 𝒳𝟘 \U00011de0 ՘a",
    "a<|endoftext|>b <|startoftext|> <|ENDOFTEXT|> </w> c</w>",
]


def prose(num_words: int, seed: int, language: str = "aa") -> str:
    """Generate seeded random text in one of the synthetic languages in `SYLLABLES`."""
    rng = random.Random(f"{language}{seed}")
    syllables = SYLLABLES[language]
    return " ".join(
        "".join(rng.choices(syllables, k=rng.randint(2, 4))) for _ in range(num_words)
    )


def make_documents_df(spark: SparkSession, texts: list[str | None]) -> DataFrame:
    """Create a `(doc_id, text)` DataFrame with sequential IDs starting at 0."""
    return spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
