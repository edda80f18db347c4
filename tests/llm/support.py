"""Helpers for building small test corpora. All words, addresses and defects are synthetic."""

import random

import pyarrow as pa

SYLLABLES = "ba be bi bo bu da de di do du ka ke ki ko ku la le li lo lu ma me mi mo mu ra re ri ro ru".split()
COMMON_WORDS = "the of and to a in is that".split()

# Output and intermediate column names used by the operators, plus names that require quoting.
CONFLICTING_COLUMN_NAMES = (
    *"score label key count root node spans matches passages term seed hub bucket text_hash col id kept rank".split(),
    *"contaminated sanitized_text is_source severity grade toxic lang_pred document sample ids length x_1".split(),
    *("a.b", "with space", "back`tick"),
)


class TextGenerator(random.Random):
    """Generate synthetic text that mixes common and rare words, like natural language."""

    def word(self, syllables=SYLLABLES):
        if self.random() < 0.3:
            return self.choice(COMMON_WORDS)
        return "".join(self.choices(syllables, k=self.randint(2, 4)))

    def words(self, count, syllables=SYLLABLES):
        return [self.word(syllables) for _ in range(count)]

    def text(self, count, syllables=SYLLABLES):
        return " ".join(self.words(count, syllables))

    def ideographs(self, count):
        """Return `count` random CJK characters with no whitespace or punctuation."""
        return "".join(chr(0x4E00 + self.randrange(3000)) for _ in range(count))

    def edited(self, text, num_edits):
        """Return `text` after `num_edits` random word substitutions, insertions or deletions."""
        words = text.split()
        for _ in range(num_edits):
            index = self.randrange(len(words))
            words[index : index + 1] = self.choice(
                ([self.word()], [self.word(), words[index]], [])
            )
        return " ".join(words)


def table(spark, **columns):
    """Create a DataFrame from one (values, Arrow type) pair per column."""
    return spark.createDataFrame(
        pa.table(
            {name: pa.array(values, dtype) for name, (values, dtype) in columns.items()}
        )
    )


def documents(spark, texts, ids=None):
    ids = range(len(texts)) if ids is None else ids
    return table(spark, doc_id=(ids, pa.int64()), text=(texts, pa.string()))


def labels(spark, label_col, values):
    return table(
        spark,
        doc_id=(range(len(values)), pa.int64()),
        **{label_col: (values, pa.int32())},
    )


def with_conflicting_columns(df):
    extra_columns = [
        name for name in CONFLICTING_COLUMN_NAMES if name not in df.columns
    ]
    return df.selectExpr(
        "*", *(f"'theirs' AS `{name.replace('`', '``')}`" for name in extra_columns)
    )


def make_edge_case_rows():
    """Return IDs and texts covering nulls, blanks, duplicate rows and IDs, a very long text and a very long word."""
    generator = TextGenerator(1)
    duplicate = generator.text(80)
    texts = [
        None,
        "",
        " \n\t",
        "1234 !!!",
        "顧客🙂 \0 İß",
        generator.text(60_000),
        "x" * 20_000,
        duplicate,
        duplicate,
    ]
    rows = [
        *enumerate(texts),
        (8, duplicate),
        (8, generator.text(70)),
        (None, duplicate),
        (None, None),
    ]
    return [doc_id for doc_id, _ in rows], [text for _, text in rows]


def make_edge_case_documents(spark):
    ids, texts = make_edge_case_rows()
    return with_conflicting_columns(documents(spark, texts, ids))


def collect_by_id(df, column):
    return dict(df.select("doc_id", column).collect())


def assert_adds_columns(result_df, input_df, *added_columns):
    """Assert that `result_df` only adds or overwrites `added_columns` and otherwise equals `input_df`."""
    assert set(result_df.columns) == {*input_df.columns, *added_columns} and len(
        set(result_df.columns)
    ) == len(result_df.columns)
    before, after = (
        sorted(map(repr, df.drop(*added_columns).collect()))
        for df in (input_df, result_df)
    )
    assert before == after
