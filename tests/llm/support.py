"""Small corpora for the tests. All texts are synthetic."""

import random
import re

DOCS_SCHEMA = "doc_id bigint, text string"


def words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def prose(seed: int, length: int = 60) -> str:
    """Generate a text of synthetic words, of which a few are common and many are rare."""
    rng = random.Random(seed)
    syllables = [
        "ka",
        "lo",
        "mi",
        "ne",
        "su",
        "tré",
        "va",
        "wo",
        "xi",
        "zü",
        "Ba",
        "do",
    ]
    return " ".join(
        "".join(rng.choices(syllables, k=rng.randint(1, 3))) for _ in range(length)
    )


def edge_case_texts() -> list[str | None]:
    """Return null, empty, blank, short, very long and duplicate texts, and unusual whitespace."""
    return [
        None,
        "",
        " \t\r\n\x0b\x0c",
        "one",
        "ÄB two",
        "a\u00a0b\u2003c\x1fd\x85e \U0001f600 f\x00g <|endoftext|>  it's\n\n x \u00a0 y ",
        prose(-1, 30_000),
        "x" * 70_000,
        prose(-2),
        prose(-2),
    ]


def table(spark, rows, schema: str = DOCS_SCHEMA, partitions: int = 3):
    return spark.createDataFrame(list(rows), schema).coalesce(partitions)
