"""Rows that every corpus operator must take: nulls, empty and long texts, repeats and clashing columns."""

ODD_TEXTS = [
    (1, None, "a"),
    (2, "", "a"),
    (3, " \n\t ", None),
    (4, "One short line.", "b"),
    (4, "One short line.", "b"),
    (5, "Ünï 中文 слово. " * 3000, "b"),
    (6, "word " * 50_000, "a"),
]


def odd_documents(spark, *clashing: str):
    """The rows with further columns named as results of the operator."""
    rows = [(*row, *["mine"] * len(clashing)) for row in ODD_TEXTS]
    names = ["doc_id long", "text string", "source string", *(f"{c} string" for c in clashing)]
    return spark.createDataFrame(rows, ", ".join(names))
