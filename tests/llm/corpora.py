"""Synthetic test corpora: random text and the edge cases that every operator must handle."""

import random

import pyarrow as pa

DOCUMENT_SCHEMA = pa.schema(
    [
        ("doc_id", pa.int64()),
        ("text", pa.string()),
        ("lang", pa.string()),
        ("source", pa.string()),
    ]
)

# Syllables for each synthetic language.
SYLLABLES = {
    "aa": "ka lo mi tu sen ra vi no pel du".split(),
    "bb": "sch ung ver ein lich keit ge über zu ß".split(),
    "cc": "eau que tion é ou ment les ç ai ré".split(),
    "dd": "ра мо ты ле ни ско да ву при ж".split(),
}


def generate_text(rng: random.Random, num_words: int, lang: str = "aa") -> str:
    return " ".join(
        "".join(rng.choices(SYLLABLES[lang], k=rng.randint(1, 4)))
        for _ in range(num_words)
    )


def replace_random_words(rng: random.Random, text: str, num_replacements: int) -> str:
    """Return the text with ``num_replacements`` randomly chosen words replaced."""
    words = text.split(" ")
    for i in rng.sample(range(len(words)), num_replacements):
        words[i] = generate_text(rng, 1) + "x"
    return " ".join(words)


def documents(spark, rows, num_partitions: int = 3):
    """Create a DataFrame from ``(doc_id, text)`` tuples with optional trailing ``lang`` and ``source`` values."""
    records = [dict(zip(DOCUMENT_SCHEMA.names, row)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, DOCUMENT_SCHEMA)
    ).repartition(num_partitions)


def collect_by_doc_id(df, *columns: str) -> dict:
    """Collect the given columns into a dict keyed by ``doc_id``, asserting one row per document."""
    rows = df.select("doc_id", *columns).collect()
    values_by_id = {
        row[0]: row[1] if len(columns) == 1 else tuple(row[1:]) for row in rows
    }
    assert len(values_by_id) == len(rows)
    return values_by_id


def generate_texts_with_duplicates(seed: int) -> dict[int, str | None]:
    """Generate exact and near duplicates, shared passages, self-repeats, periodic text and edge cases with random IDs."""
    rng = random.Random(seed)
    passages = [
        generate_text(
            rng, rng.choice([5, 12, 13, 14, 30, 40, 90]), rng.choice(list(SYLLABLES))
        )
        for _ in range(12)
    ]
    texts = [
        None,
        "",
        " \t\n",
        "one",
        "a" * 700,
        "ab " * 300,
        "\0" * 250,
        "x\0y " * 90,
        "😀 é\u00a0ü " * 60,
    ]
    for _ in range(60):
        parts = [
            (
                rng.choice(passages)
                if rng.random() < 0.4
                else generate_text(rng, rng.randint(1, 60))
            )
            for _ in range(4)
        ]
        texts.append(rng.choice([" ", " ", "\n", " \t "]).join(parts))
    texts += (
        [replace_random_words(rng, text, 2) for text in rng.sample(texts[9:], 12)]
        + rng.sample(texts, 12)
        + passages
    )
    repeated_passage = generate_text(rng, 50)
    texts.append(f"{repeated_passage} {generate_text(rng, 5)} {repeated_passage}")
    return dict(zip(rng.sample(range(-500, 2**40), len(texts)), texts)) | {
        -3: passages[0],
        2**62: passages[1],
    }
