"""How filters of documents interact: what each removes, and what it costs, at
every place in every order."""

from __future__ import annotations

import json
from functools import reduce
from itertools import combinations, permutations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tidemark.llm.mixing import WORD
from tidemark.session import new_work_dir, stored

SPACES = r"[\x20\x09-\x0D]+"


def text_filters(text: Column) -> dict[str, Column]:
    """When a text fails each filter: A, too short; B, too repetitive; C, too many
    capitals; D, holding signs of markup."""
    words = F.filter(F.split(text, SPACES), lambda w: w != "")
    return {
        "A": F.regexp_count(text, F.lit(WORD)) < 50,
        "B": 100 * F.size(F.array_distinct(words)) < 65 * F.size(words),
        "C": 100 * F.regexp_count(text, F.lit("[A-Z]")) > 5 * F.length(text),
        "D": text.rlike("[#$%&*|]"),
    }


def copies(rows: DataFrame, content: str, order: str) -> DataFrame:
    """Ids of the rows whose content another row with a smaller ``order`` has."""
    first = rows.groupBy(content).agg(F.min(order).alias("first"), F.count("*").alias("n")).filter("n > 1")
    return rows.join(first, content).filter(F.col(order) > F.col("first")).select("id")


def store_failing(rows: DataFrame, conditions: dict[str, Column], **others: DataFrame) -> dict[str, DataFrame]:
    """One stored table of failing ids for each filter: those whose condition holds
    for a row, and ``others`` that come as ids."""
    failed = F.array_compact(F.array(*[F.when(c, F.lit(name)) for name, c in conditions.items()]))
    tables = [rows.select("id", F.explode(failed).alias("filter"))]
    tables += [ids.select("id", F.lit(name).alias("filter")) for name, ids in others.items()]
    path = f"{new_work_dir(rows.sparkSession, 'failing')}/ids"
    reduce(DataFrame.union, tables).write.partitionBy("filter").parquet(path)
    found = rows.sparkSession.read.schema("id long, filter string").parquet(path)
    return {name: found.filter(F.col("filter") == name).select("id") for name in sorted([*conditions, *others])}


def audit_filters(rows: DataFrame, failing: dict[str, DataFrame], losses: list[str]) -> DataFrame:
    """Each filter at each place in each order, for every part of the table.

    ``rows`` have a unique ``id``, their ``part`` and true or false columns
    ``losses``; ``failing`` names the ids that fail each filter.  What a
    series of filters leaves does not depend on their order, so one anti join for each set of
    filters gives all survivors, and one semi join for each filter all that it would
    remove alone.  Returns ``part``, ``filter_order``, ``step``, ``kept``, ``removed``,
    ``redundant`` (failing, but removed earlier), ``unique_fails`` (failing this
    filter only), ``<loss>_lost`` for each loss and ``shapley``, the rows that the filter removes
    in all orders together.  A part where nothing fails has rows as well.
    """
    names = sorted(failing)
    left = {"": rows}
    for n in range(1, len(names) + 1):
        for chosen in map("".join, combinations(names, n)):
            left[chosen] = left[chosen[:-1]].join(failing[chosen[-1]], "id", "left_anti")
    relations = left | {f"only {name}": rows.join(failing[name], "id", "left_semi") for name in names}
    totals = [F.count("*").alias("rows"), *[F.count_if(loss).alias(loss) for loss in losses]]
    counted = reduce(DataFrame.union, [r.groupBy("part").agg(*totals).withColumn("left", F.lit(name))
                                       for name, r in relations.items()])
    per_part = counted.groupBy("part").agg(F.map_from_entries(F.collect_list(
        F.struct("left", F.struct("rows", *losses)))).alias("counts"))

    steps = [{"filter_order": "".join(order), "step": i + 1, "name": name, "before": "".join(sorted(order[:i])),
              "after": "".join(sorted(order[: i + 1])), "others": "".join(n for n in names if n != name)}
             for order in permutations(names) for i, name in enumerate(order)]
    kind = "array<struct<filter_order:string,step:int,name:string,before:string,after:string,others:string>>"

    def count(name: Column | str, what: str = "rows") -> Column:
        return F.coalesce(F.try_element_at("counts", F.col(name) if isinstance(name, str) else name)[what], F.lit(0).cast("long"))

    placed = per_part.select("part", "counts", F.inline(F.from_json(F.lit(json.dumps(steps)), kind)))
    removed = count("before") - count("after")
    return placed.select(
        "part", "filter_order", "step", count("after").alias("kept"), removed.alias("removed"),
        (count(F.concat(F.lit("only "), "name")) - removed).alias("redundant"),
        (count("others") - count(F.lit("".join(names)))).alias("unique_fails"),
        *[(count("before", loss) - count("after", loss)).alias(f"{loss}_lost") for loss in losses],
        F.sum(removed).over(Window.partitionBy("part", "name")).alias("shapley"))


def audit_documents(docs: DataFrame, labels: DataFrame, key: str = "doc_id", text: str = "text",
                    part: str = "source") -> DataFrame:
    """:func:`audit_filters` for the filters of :func:`text_filters` and E, the exact copies
    of documents with a smaller key, with the good and toxic documents lost.

    A null text is empty, a null part an empty string.  Documents without a label, or
    without a key, are never counted as lost; those without a key fail no E.
    """
    body = F.coalesce(F.col(text), F.lit(""))
    conditions = text_filters(body)
    read = docs.select(F.col(key).alias("key"), F.coalesce(F.col(part), F.lit("")).alias("part"),
                       F.unhex(F.sha2(body, 256)).alias("content"), *[c.alias(name) for name, c in conditions.items()])
    marks = labels.groupBy(F.col(key).alias("key")).agg(F.max(F.col("quality") == 1).alias("good"),
                                                        F.max(F.col("toxic") == 1).alias("toxic"))
    rows = stored(read.join(marks, "key", "left").withColumn("id", F.monotonically_increasing_id()), "audited")
    failing = store_failing(rows, {name: F.col(name) for name in conditions}, E=copies(rows, "content", "key"))
    return audit_filters(rows.select("id", "part", "good", "toxic"), failing, ["good", "toxic"])
