"""Small synthetic test corpora and reference implementations of the operators."""

import random
import re

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

EDGE_CASE_TEXTS = [
    None,
    "",
    " ",
    "\n\n",
    " \t\r\n\v\f",
    "a",
    "two words",
    "1234 5678 !!!",
    "it's we'll  they've   don't ",
    "ends in spaces  ",
    "  starts with spaces",
    "no\u00a0break \u2003em \u0085next \u001cfile \u3000wide \u2028line",
    "Ünïcödé İstanbul ΣΊΣΥΦΟΣ straße e\u0301",
    "日本語のテキスト、句読点。 русский текст 😀😀 𝔘𝔫𝔦",
    "nul\x00byte and \ufffd and a\r\nb",
    "before  <|endoftext|> after\n <|endoftext|>",
    "# * $ % & | < > ###",
]

# Names that could collide with the operators' temporary columns, plus one that needs quoting.
CONFLICTING_COLUMNS = "row doc id draw tie line place result copy root before firsts runs words _hash _cell a.b".split()


def generate_text(
    seed: int, n_words: int, syllables: str = "ka to mi ren su lo va ne dor pi el an"
) -> str:
    rng = random.Random(seed)
    syllable_list = syllables.split()
    return " ".join(
        "".join(rng.choices(syllable_list, k=rng.randint(1, 4))) for _ in range(n_words)
    )


def split_words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def make_documents(
    spark: SparkSession, rows: list[tuple], extra_columns: str = ""
) -> DataFrame:
    """Create a DataFrame of IDs and texts, with each of ``CONFLICTING_COLUMNS`` set to its own name."""
    docs = spark.createDataFrame(
        rows, f"doc_id bigint, text string{extra_columns}"
    ).coalesce(3)
    return docs.select("*", *(lit(name).alias(name) for name in CONFLICTING_COLUMNS))


def numbered(spark: SparkSession, texts: list[str | None]) -> DataFrame:
    return make_documents(spark, list(enumerate(texts)))


def kept_its_columns(row) -> bool:
    return all(row[name] == name for name in CONFLICTING_COLUMNS)


def uses_python_udf(df: DataFrame) -> bool:
    return bool(
        re.search(
            "Python|Pandas|Arrow", df._jdf.queryExecution().executedPlan().toString()
        )
    )


def reference_components(nodes, has_edge) -> dict:
    """Map each node to the smallest node in its connected component, using flood fill."""
    component_ids = {}
    for start in sorted(nodes):
        frontier = [] if start in component_ids else [start]
        component_ids.setdefault(start, start)
        while frontier:
            node = frontier.pop()
            neighbours = [
                other
                for other in nodes
                if other not in component_ids and has_edge(node, other)
            ]
            component_ids.update(dict.fromkeys(neighbours, start))
            frontier += neighbours
    return component_ids
