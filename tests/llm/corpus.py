"""Helpers for building small test corpora. All text is synthetic."""

import random
import re

from tests.support import make_df

DOCUMENT_SCHEMA = "doc_id long, text string, lang string, source string"

_SYLLABLES = {
    "en": "th er on an re he in ed nd ha at en es of ing ly wh".split(),
    "de": "sch ung ein ge keit lich ver be ü ö ch tz pf ie au".split(),
    "es": "ción ado ll rr ñ ez ue os as mente ja co í ó".split(),
    "ru": "ст но ова ение пр ко ть ра ый ли же".split(),
    "uk": "ння ськ ви ї ці ув пі ють ро ґа".split(),
    "zh": list("的一是不了人我在有他这中大来上国"),
}

# Whitespace, control, combining, wide and non-BMP characters, and strings resembling special tokens.
EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n\x0b\x0c ",
    "one",
    "  Two\twords\n",
    "a\u00a0b\u2003c\u3000 d\x85 e\x1c f\x00g",
    "Straße İstanbul ΟΔΥΣΣΕΥΣ e\u0301, \u0301x. ǅ",
    "😀 𩸽𩸽 日本語のテキスト。 한국어",
    "it's <|endoftext|> they're  <|endoftext|>\n\n<|startoftext|>x 12345 , .",
    "#*$%&|<> 123 ... !!!",
]


def prose(seed, n_words=80, lang="en"):
    """Generate deterministic synthetic text with a line break every twelve words."""
    rng = random.Random(f"{seed}{lang}")
    words = [
        "".join(rng.choices(_SYLLABLES[lang], k=rng.randint(1, 4)))
        for _ in range(n_words)
    ]
    return "\n".join(" ".join(words[i : i + 12]) for i in range(0, n_words, 12))


def split_on_whitespace(text):
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def documents(spark, texts):
    """Build a three-partition DataFrame of documents with ids from 0. Tuples are complete rows."""
    rows = [
        t if isinstance(t, tuple) else (i, t, "en", "web") for i, t in enumerate(texts)
    ]
    return make_df(spark, rows, DOCUMENT_SCHEMA).repartition(3)


def collect_by_id(df, key="doc_id"):
    return {row[key]: row for row in df.toArrow().to_pylist()}
