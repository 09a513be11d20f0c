"""Blocking and candidate pair generation for record linkage.

Enumerating all pairs in a block is quadratic in its size, so each member is paired only with the
block's first record. Blocks are granular enough that no type of match evidence is lost: there is
one per full name, one per (full name, item) and one per (name part in any position, item).
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    col,
    collect_list,
    concat,
    concat_ws,
    count,
    explode,
    isnull,
    left,
    length,
    lit,
    min_by,
    monotonically_increasing_id,
    sequence,
    size,
    struct,
    substr,
    transform,
    when,
    xxhash64,
)

from quaymark.functions.frames import union_all
from quaymark.functions.rows import all_not_null, explode_records
from quaymark.functions.text import is_one_typo_apart
from quaymark.operators.skew import skew_join
from quaymark.sources.scratch import materialize

BLOCKING_KEY = ["field", "value", "item"]
WHOLE_NAME, NAME_PART = "whole name", "name part"


def assign_blocks(
    records: DataFrame, name_parts: Sequence[str], links: DataFrame, record_count: int
) -> DataFrame:
    """Return one row per `record` and block, keyed by `field`, `value` and a nullable `item`.

    Each key's names are crossed with its items. A key with more combinations than there are
    records is treated as a placeholder and only joins item blocks that contain another key.
    """
    full_name = when(all_not_null(name_parts), concat_ws(" ", *name_parts))
    fields = [(WHOLE_NAME, full_name), *[(NAME_PART, col(part)) for part in name_parts]]
    values = explode_records(
        {"field": field, "value": value} for field, value in fields
    )
    record = struct(*records.columns).alias("record")
    names = records.select("id", record, values).dropna(subset="value")

    placeholders = materialize(
        records.groupBy("id")
        .agg(count("*").alias("names"))
        .where("names > 1")
        .join(links.groupBy("id").agg(count("*").alias("items")), "id")
        .where(col("names") > record_count / col("items"))
        .select("id")
    )
    regular_names = skew_join(names, placeholders, ["id"], "left_anti")
    block_dfs = [
        names.where(col("field") == WHOLE_NAME),
        skew_join(links, regular_names, ["id"], "inner"),
    ]
    if not placeholders.isEmpty():
        block_dfs.append(_assign_placeholder_blocks(names, links, placeholders))
    return union_all(block_dfs).select(*BLOCKING_KEY, "record")


def filter_multi_key_blocks(members: DataFrame) -> DataFrame:
    """Keep members of blocks with multiple keys and attach each block's `first` record."""
    bounds = F.min("record").alias("first"), F.max("record.id").alias("id")
    representatives = materialize(
        members.groupBy(*BLOCKING_KEY).agg(*bounds).where("first.id < id").drop("id")
    )
    return skew_join(members, representatives, BLOCKING_KEY, "inner", nulls_match=True)


def generate_candidate_pairs(
    members: DataFrame, multi_key_members: DataFrame, name_parts: Sequence[str]
) -> DataFrame:
    """Return candidate record pairs as columns `a` and `b`.

    Each member is paired with its block's first record. Names one typo apart are also paired,
    both across all names and among records that share an item and a name part.
    """
    name_members = members.where(isnull("item")).select("item", "record")
    item_members = multi_key_members.where(col("field") == NAME_PART).select(
        "item", "record"
    )
    name = concat_ws(" ", *[col("record")[part] for part in name_parts]).alias("name")
    representatives = (
        name_members.union(item_members)
        .groupBy("item", name)
        .agg(F.min("record").alias("record"))
    )
    return (
        multi_key_members.select("first", "record")
        .toDF("a", "b")
        .union(_find_typo_pairs(representatives))
    )


def _find_typo_pairs(representatives: DataFrame) -> DataFrame:
    """Find records whose names are one typo apart using symmetric deletion.

    Such names are equal after deleting a code point from one or both. The number of names sharing
    a deletion variant is bounded by its length times the alphabet size.
    """

    def hash_deletion(position: Column) -> Column:
        variant = concat(left("name", position - 1), substr("name", position + 1))
        return xxhash64("item", variant)

    variants = array_distinct(
        transform(sequence(lit(0), length("name")), hash_deletion)
    )
    entries = materialize(
        representatives.withColumn("entry", monotonically_increasing_id())
    )
    buckets = (
        entries.select("entry", explode(variants).alias("variant"))
        .groupBy("variant")
        .agg(collect_list("entry").alias("entries"))
        .where(size("entries") > 1)
    )
    pairs = (
        buckets.withColumn("entry_a", explode("entries"))
        .select("entry_a", explode("entries").alias("entry_b"))
        .where("entry_a < entry_b")
        .distinct()
    )
    for side in "ab":
        lookup = entries.select("entry", "name", "record")
        pairs = pairs.join(
            lookup.toDF(f"entry_{side}", f"name_{side}", side), f"entry_{side}"
        )
    return pairs.where(is_one_typo_apart(col("name_a"), col("name_b"))).select("a", "b")


def _assign_placeholder_blocks(
    names: DataFrame, links: DataFrame, placeholders: DataFrame
) -> DataFrame:
    """Assign placeholder keys to blocks where another key has the same name value and item."""
    placeholder_names = (
        skew_join(names, placeholders, ["id"], "left_semi")
        .groupBy("field", "value", col("id").alias("own_id"))
        .agg(F.min("record").alias("record"))
    )
    matches = skew_join(
        names.drop("record").distinct(), placeholder_names, ["field", "value"], "inner"
    )
    # Two placeholders may share any number of values, so keep one per field for each pair.
    matches = matches.where("id <> own_id").groupBy("id", "own_id", "field")
    matches = matches.agg(
        F.min("value").alias("value"), min_by("record", "value").alias("record")
    )
    candidates = skew_join(links, matches, ["id"], "inner").drop("id").distinct()
    return skew_join(
        candidates, links.toDF("own_id", "item"), ["own_id", "item"], "left_semi"
    )
