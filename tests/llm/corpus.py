"""Helpers for building small synthetic test corpora."""

import random

DOCS_SCHEMA = "doc_id long, text string"


class TextGenerator:
    """Generates random text without accidentally repeated word sequences."""

    def __init__(self, seed=0):
        self.random = random.Random(seed)

    def words(self, count):
        return ["".join(self.random.choices("aeioulmnrst", k=5)) for _ in range(count)]

    def text(self, n_words):
        return " ".join(self.words(n_words))

    def sentences(self, count, n_words=8):
        return " ".join(f"{self.text(n_words)}." for _ in range(count))

    def prose(self, n_words):
        """Return text with frequent stop words, mimicking natural language."""
        stop_words = ["the", "of", "and", "to", "in", "it.", "is,", "was"]
        choice = self.random.choice
        return " ".join(
            choice([word, choice(stop_words)]) for word in self.words(n_words)
        )

    def edited(self, text, n_edits):
        """Return the text after `n_edits` random word substitutions."""
        words = text.split()
        for word in self.words(n_edits):
            words[self.random.randrange(len(words))] = word
        return " ".join(words)


def make_df(spark, rows, schema=DOCS_SCHEMA):
    """Create a DataFrame with at most three partitions from rows or a dict's items."""
    rows = rows.items() if isinstance(rows, dict) else rows
    return spark.createDataFrame(list(rows), schema).coalesce(3)


def collect_by_id(df, column, key="doc_id"):
    return {row[key]: row[column] for row in df.select(key, column).collect()}


def physical_plan(df):
    return df._jdf.queryExecution().executedPlan().toString()
