"""Small test corpora. All texts, including the deliberately garbled ones, are synthetic."""

import random

from pyspark.sql import functions as F

# Column names that collide with the operators' internal columns, plus some that require quoting.
CLASHING_NAMES = (
    *"count digest document features fingerprint ids keys loser node place position size slice text_sha256".split(),
    *("a.b", "with space"),
)

EDGE_CASE_TEXTS = [
    None,
    "",
    " ",
    " \t\r\n\x0b\x0c",
    "one",
    "It's they'RE  we'll\n\n  done.\r\n",
    "a,b.c!d?e: f;\ng ,. x.,y",
    "no\xa0 break\u2003 \u3000\n\x85 \x1c \x1f \u2028 end",
    "▁sign ▁ ▁▁ x",
    "e\u0301 \u0301 ΟΔΟΣ İß ǅ",
    "漢字かな 한국어 हिन्दी 😀👩\u200d👩\u200d👧 \U0010ffff \ufffd\x00",
    "<|endoftext|> a<|startoftext|>. <s></s> <unk> <0x0A>",
    "1234567890 3.14 1,000",
    " " * 100 + "x" + " " * 37,
    "a" * 3001,
    "ab" * 700 + "=" * 333,
]


def documents(spark, records, clashing=False):
    """Build a documents DataFrame from texts (assigned IDs from 0) or ``(doc_id, text[, source])`` tuples."""
    records = [
        record if isinstance(record, tuple) else (doc_id, record)
        for doc_id, record in enumerate(records)
    ]
    records_with_source = [(*record, "web")[:3] for record in records]
    df = spark.createDataFrame(
        records_with_source, "doc_id long, text string, source string"
    )
    return (
        df.withColumns({name: F.lit(name) for name in CLASHING_NAMES})
        if clashing
        else df
    )


def generate_fuzz_texts(count, seed, max_fragments=40):
    rng = random.Random(seed)
    fragments = [
        *"aeinst  \n.,'!1é",
        "the",
        "ing",
        "'s",
        "\t",
        "\xa0",
        "▁",
        "漢",
        "😀",
        "\u0301",
        "\r",
        "A",
    ]
    return [
        "".join(rng.choices(fragments, k=rng.randrange(max_fragments)))
        for _ in range(count)
    ]


def generate_prose(rng, n_words):
    return " ".join(
        "".join(rng.choices("aeioulnrst", k=rng.randrange(2, 9)))
        for _ in range(n_words)
    )


def apply_random_edits(rng, text, n_edits):
    words = text.split()
    for _ in range(n_edits):
        index = rng.randrange(len(words))
        words[index : index + rng.randrange(2)] = generate_prose(
            rng, rng.randrange(2)
        ).split()
    return " ".join(words)
