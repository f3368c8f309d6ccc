"""Small test corpora. All texts, including their defects, are synthetic."""

import random

import pyarrow as pa

SYLLABLES = {
    "en": "th he in er an re on at ing ed".split(),
    "de": "sch ein ung ber keit zu ä ö ß ich".split(),
    "es": "ción que ña do mente ll ó ra ez ue".split(),
}

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n\v\f",
    "one",
    "Two WORDS",
    "1 2 3 !!",
    "İstanbul ÉCOLE Straße ǅ",
    "no break line　wide \x1c\x85 end",
    "nul\x00byte \U0001f600\U0001f600 漢字かな",
    "it's they'RE we've 'll <|endoftext|>  <|endoftext|>\n\n<|endof",
    "same\nsame\n\n\nsame\r\nsame\r\n \n \n",
    "a a a a a a",
    "#*$%&|<> " * 20,
    "ab" * 400,
    "x" * 30_000,
]


def generate_prose(rng, n_words, language="en"):
    """Generate sentences of random pseudo-words."""
    syllables = SYLLABLES[language]
    words = (
        "".join(rng.choices(syllables, k=rng.randint(1, 4))) for _ in range(n_words)
    )
    return "".join(
        word + rng.choice([" "] * 8 + [", ", ".\n"]) for word in words
    ).strip()


def generate_texts(seed=1):
    """Generate texts with exact and near duplicates, shared passages, a footer and edge cases."""
    rng = random.Random(seed)
    base_texts = [
        generate_prose(rng, rng.randint(5, 200), rng.choice([*SYLLABLES]))
        for _ in range(60)
    ]
    passage = generate_prose(rng, 70)
    footer = generate_prose(rng, 52, "de")
    return [
        *base_texts,
        *base_texts[:5] * 3,
        *(text.replace(" ", " edited ", 1) for text in base_texts[5:20]),
        *(text.replace(" ", "\t ") for text in base_texts[20:25]),
        *(
            f"{generate_prose(rng, 30)} {passage[rng.randint(0, 99) :]} {generate_prose(rng, 9)}"
            for _ in range(9)
        ),
        *(
            f"{generate_prose(rng, 20)} {footer} {generate_prose(rng, 20)}"
            for _ in range(40)
        ),
        " ".join([generate_prose(rng, 60)] * 3),
        generate_prose(rng, 20_000),
        *EDGE_CASE_TEXTS * 2,
    ]


def numbered(texts, seed=1):
    """Return ``(doc_id, text)`` pairs with sparse, unordered IDs, including negative ones."""
    doc_ids = random.Random(seed).sample(range(-(2**40), 2**61), len(texts))
    return list(zip([-7, 0, *doc_ids], texts))


def create_documents_df(spark, rows, **extra_columns):
    """Create a three-partition DataFrame of ``(doc_id, text)`` rows plus extra string columns."""
    columns = {
        "doc_id": pa.array([doc_id for doc_id, _ in rows], pa.int64()),
        "text": pa.array([text for _, text in rows], pa.string()),
        **{
            name: pa.array(values, pa.string())
            for name, values in extra_columns.items()
        },
    }
    return spark.createDataFrame(pa.table(columns)).coalesce(3)
