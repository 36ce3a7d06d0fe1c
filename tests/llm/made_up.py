"""Helpers for building and comparing small test corpora. All text is synthetic."""

import random

from rollscore.sources.parameters import create_local_df

DOCUMENT_SCHEMA = "doc_id long, text string"
# Column names that the operators use internally.
COLLIDING_COLUMNS = (
    "id digest row rows found n_hit set_id first rank size count copies position lines runs "
    "deleted spans score weight target kept rule poor is_first host shard _salt _lookup_key_0"
).split()


def generate_text(seed, n_words, vocabulary=5000):
    """Generate synthetic text that is deterministic for a given seed."""
    rng = random.Random(seed)
    return " ".join(f"w{rng.randrange(vocabulary)}" for _ in range(n_words))


def mutate_text(text, n_edits, seed):
    """Return the text with `n_edits` randomly chosen words replaced."""
    rng, words = random.Random(seed), text.split(" ")
    for i in rng.sample(range(len(words)), n_edits):
        words[i] = f"x{rng.randrange(10**9)}"
    return " ".join(words)


def make_edge_case_rows(text):
    """Return rows covering nulls, blanks, duplicate rows and IDs, extreme IDs and special characters."""
    return [
        (9001, None),
        (9002, ""),
        (9003, " \t\n\r\v\f "),
        (None, None),
        (None, text),
        (9004, text),
        (9004, text),
        (9005, "Ünï çödé 😀 a b \x00   end"),
        (9005, "one"),
        (-7, "x" * 70_000),
        (2**62, "ONE"),
    ]


def table(spark, rows, schema=DOCUMENT_SCHEMA, partitions=3):
    """Create a DataFrame from rows, adding a column for each name in COLLIDING_COLUMNS."""
    df = create_local_df(spark, rows, schema).coalesce(partitions)
    return df.selectExpr("*", *(f"'{name}' AS {name}" for name in COLLIDING_COLUMNS))


def values(df, *columns):
    """Collect the selected columns as a sorted list of tuples."""
    return sort_null_safe(tuple(row) for row in df.select(*columns).collect())


def sort_null_safe(rows):
    """Sort tuples that may contain nulls."""
    return sorted(rows, key=repr)


def preserves_input_columns(result_df, input_df):
    """Return whether the result has the input's columns and types, with colliding columns unchanged."""
    colliding_values = set(values(result_df, *COLLIDING_COLUMNS))
    return result_df.dtypes == input_df.dtypes and colliding_values <= {
        tuple(COLLIDING_COLUMNS)
    }
