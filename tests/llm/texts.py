"""Synthetic text generators and edge-case rows that every operator must handle."""

import random

# Names that collide with the operators' own columns, plus one that needs quoting.
CLASHING_COLUMNS = (
    "doc_key",
    "row",
    "col",
    "start",
    "score",
    "kept",
    "copies",
    "spans",
    "a.b",
)

# Tokenizer edge cases: contractions, punctuation, unusual whitespace, special tokens, Unicode.
TRICKY_FRAGMENTS = (
    *(
        "the",
        "Hello",
        "aaaaaaa",
        "tokenization",
        "WORLD",
        "ſ",
        "ΣΑΣ",
        "İi",
        "ǅ",
        "straße",
    ),
    *("'s", "'re", "'LL", "'r", "'", "''", "'d", "’", "...", "!?", ",", ".", "--", "$"),
    *(
        " ",
        " ",
        " ",
        "  ",
        "\n",
        "\n\n",
        "\r\n",
        "\t",
        "\x0b",
        "\x1c",
        "\x85",
        "\xa0",
        " ",
    ),
    *("7", "2024", "½", "٣", "é", "́", "̸", "가", "​", "\x00"),
    *(
        "<|endoftext|>",
        "<|startoftext|>",
        "<|endof",
        "日本語",
        "नमस्ते",
        "🙂",
        "👩‍👩‍👧",
    ),
)


def generate_words(seed, count, vocabulary=5_000):
    """Sample ``count`` words from a synthetic vocabulary of size ``vocabulary``."""
    rng = random.Random(seed)
    syllables = ("ka", "lo", "mi", "nu", "pé", "ra", "so", "tü", "vi", "zen")
    word_ids = (str(rng.randrange(vocabulary)) for _ in range(count))
    return ["".join(syllables[int(digit)] for digit in word_id) for word_id in word_ids]


def edited(words, seed, n_edits):
    """Return a copy of ``words`` with new words substituted at ``n_edits`` random positions."""
    positions = random.Random(seed).sample(range(len(words)), n_edits)
    return [
        f"new{seed}x{i}" if i in positions else word for i, word in enumerate(words)
    ]


def generate_tricky_texts(count, n_fragments=14):
    """Generate ``count`` strings by concatenating random ``TRICKY_FRAGMENTS``."""
    rng = random.Random(count)
    return ["".join(rng.choices(TRICKY_FRAGMENTS, k=n_fragments)) for _ in range(count)]


def make_edge_case_rows(first_id=9_000):
    """Build rows with null/empty/blank/long text, null/negative/shared IDs and a duplicate row."""
    duplicate_row = first_id + 4, " ".join(generate_words("repeated", 60))
    return [
        (first_id, None),
        (first_id + 1, ""),
        (first_id + 2, " \t\n"),
        (first_id + 3, " ".join(generate_words("long", 40_000))),
        duplicate_row,
        duplicate_row,
        (first_id + 5, " ".join(generate_words("one", 50))),
        (first_id + 5, " ".join(generate_words("other", 50))),
        (None, " ".join(generate_words("no id", 50))),
        (-7, "x" * 3_000),
    ]


def sort_by_id(rows):
    """Sort rows by ID in ascending order, nulls last."""
    return sorted(rows, key=lambda row: (row[0] is None, row[0] or 0))


def same_rows(actual, expected):
    """Return whether two collections contain the same rows, ignoring order."""
    return sorted(map(repr, map(tuple, actual))) == sorted(
        map(repr, map(tuple, expected))
    )
