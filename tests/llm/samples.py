"""Small texts, invented for these tests, that hold the odd cases."""

import random

DOC_SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, fp string, component_id long"


def texts(seed: int = 3) -> list[str | None]:
    rng = random.Random(seed)
    vocabulary = [rng.choice(["ka", "mo", "élé", "Tur", "x", "…", "日本"]) * rng.randint(1, 3) for _ in range(60)]
    plain = [" ".join(rng.choices(vocabulary, k=rng.randint(1, 120))) for _ in range(40)]
    near = [t + " end" for t in plain[:10]]
    lines = ["a line\n" * 30 + "\n \n last  line\ta line", "one", "two words", " \t\n", "", None, None, "\x00 nul wide"]
    long = [" ".join(rng.choices(vocabulary, k=30_000))]
    return plain + near + plain[:5] + lines + long


def documents(spark, rows=None):
    """Rows with clashing extra columns, a repeated row and a null doc_id."""
    rows = texts() if rows is None else rows
    made = [(i, t, None, f"host{i % 4}" if i % 7 else None, None, "other", 1) for i, t in enumerate(rows)]
    made += made[:1] + [(None, t, None, "host1", None, None, None) for t in rows[:1]]
    return spark.createDataFrame(made if rows else [], DOC_SCHEMA)
