"""One main spelling for every city and provider, though people type them in many ways."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..sources.tables import Tables
from .changes import materialize

# A spelling counts as a slip for another one if that one occurs at least this many times as often.
SLIP_RATIO = 5
# Names with fewer letters differ by one letter too often to call it a slip.
MIN_LETTERS = 5


def _form(column: str) -> Column:
    """The name without regard to case and white space around or between its words."""
    return F.lower(F.trim(F.regexp_replace(column, r"\s+", " ")))


def _one_slip_apart() -> Column:
    """Whether ``form`` and ``other`` differ by one letter more, less or changed, or by two letters in
    the wrong order. First letters and all digits must agree: few slips hit the first letter, and
    numbers tell branches apart."""
    letters = [F.array_sort(F.split(c, "")) for c in ("form", "other")]
    edits = F.levenshtein("form", "other", 2)
    swapped = (edits == 2) & (F.length("form") == F.length("other")) & (letters[0] == letters[1])
    digits = [F.regexp_replace(c, "[^0-9]", "") for c in ("form", "other")]
    return ((edits == 1) | swapped) & (F.left("form", F.lit(1)) == F.left("other", F.lit(1))) & (digits[0] == digits[1])


def slips(forms: DataFrame) -> DataFrame:
    """(kind, form, main) for each form that is a slip; ``forms`` holds kind, form and its row count n.

    Two forms one slip apart are equal after at most one letter is left out of each, so they meet in
    a join on what is left. A slip goes to its most frequent neighbour, and on to where that leads.
    """
    left_out = F.transform(
        F.sequence(F.lit(1), F.length("form")),
        lambda i: F.xxhash64(F.concat(F.substring("form", F.lit(1), i - 1), F.substring("form", i + 1, F.length("form")))))
    keyed = forms.where(F.length("form") >= MIN_LETTERS).select(
        "kind", "form", "n", F.explode(F.array_distinct(F.array_append(left_out, F.xxhash64("form")))).alias("key"))
    others = keyed.select("kind", "key", F.col("form").alias("other"), F.col("n").alias("other_n"))
    found = materialize(
        keyed.join(others, ["kind", "key"])
        .where((F.col("other_n") >= F.col("n") * SLIP_RATIO) & _one_slip_apart())
        .groupBy("kind", "form")
        .agg(F.min(F.struct(-F.col("other_n"), F.col("other").alias("main"))).getField("main").alias("main"))
    )
    # Each step leads to a name several times as frequent, and each turn doubles the steps taken.
    while True:
        onward = found.select("kind", F.col("form").alias("main"), F.col("main").alias("next"))
        if found.join(onward, ["kind", "main"], "left_semi").isEmpty():
            return found
        found = materialize(
            found.join(onward, ["kind", "main"], "left").select("kind", "form", F.coalesce("next", "main").alias("main")))


def unify_names(t: Tables) -> DataFrame:
    """Map every stored spelling of a city or provider name to its main spelling.

    Returns kind (city or provider), spelling, row_count and main_spelling. Cities are those of
    providers, receivers and listings together. The main spelling is the most frequent one of the
    name, without outer spaces. Nulls and blank names are left out.
    """
    named = {
        "city": [t.providers.select("city"), t.receivers.select("city"), t.food_listings.select("location")],
        "provider": [t.providers.select("name")],
    }
    rows = [df.toDF("spelling").select(F.lit(kind).alias("kind"), "spelling") for kind, dfs in named.items() for df in dfs]
    all_rows = rows[0].union(rows[1]).union(rows[2]).union(rows[3])
    spellings = materialize(
        all_rows.where(_form("spelling") != "").groupBy("kind", "spelling").agg(F.count(F.lit(1)).alias("row_count"))
        .withColumn("form", _form("spelling")))
    forms = spellings.groupBy("kind", "form").agg(
        F.sum("row_count").alias("n"),
        F.min(F.struct(-F.col("row_count"), F.trim("spelling").alias("text"))).getField("text").alias("main_spelling"))
    forms = materialize(forms)
    main = forms.select("kind", F.col("form").alias("main"), "main_spelling")
    return (
        spellings.join(slips(forms), ["kind", "form"], "left")
        .withColumn("main", F.coalesce("main", "form"))
        .join(main, ["kind", "main"])
        .select("kind", "spelling", "row_count", "main_spelling")
    )
