"""Extract the main text of a web page using line-based text density.

With markup stripped, a page is mostly blank lines and short fragments, plus one dense segment. Text
length summed over a sliding window of lines rises sharply where the article begins and drops to
zero where it ends.
"""

from __future__ import annotations

import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    array_max,
    array_remove,
    arrow_udf,
    coalesce,
    element_at,
    flatten,
    get,
    least,
    lit,
    make_valid_utf8,
    sequence,
    size,
    struct,
    transform,
    when,
    zip_with,
)
from pyspark.sql.pandas.types import from_arrow_type

from quaymark.llm.columns import array_sum, indices_where, let, null_to_empty
from quaymark.llm.markup import extract_text_lines

LINES_TYPE = pa.list_(
    pa.struct(
        {
            "text": pa.string(),
            "weight": pa.int32(),
            "is_headline": pa.bool_(),
            "box": pa.int32(),
            "style": pa.int64(),
            "scope": pa.int32(),
        }
    )
)
# Boost the segment with the headline, since reader comments may be longer than a short article.
HEADLINE_FACTOR = 4


def extract_main_text(
    html: str | Column,
    window_size: int = 3,
    min_peak_chars: int = 80,
    min_ratio: float = 0.25,
) -> Column:
    """Extract the main text of a page as text blocks in page order, joined by two newlines.

    Character references are decoded and whitespace within a block is collapsed to one space. A
    segment is a candidate if a window of `window_size` lines reaches `min_peak_chars` characters,
    or the page's maximum if that is lower. The largest candidate is kept in full. An interrupted
    article is extended to segments in the same container (`box`), and across containers of the
    same style up to the farthest segment with at least `min_ratio` of the main segment's text.
    Segments marked up as article or main content take priority, unless they are only teasers
    compared with the segment that has the headline.

    Returns an empty string if the page is null, empty or has no main text. Malformed markup is
    parsed on a best-effort basis. The result does not depend on any other row or column.
    """

    def extract_article(lines: Column) -> Column:
        segments = _find_segments(lines, window_size)
        selected = let(
            segments,
            lambda segs: _select_article_segments(segs, min_peak_chars, min_ratio),
        )
        indices = flatten(
            transform(selected, lambda seg: sequence(seg["first"], seg["last"]))
        )
        text_blocks = transform(indices, lambda i: lines[i]["text"])
        return array_join(array_remove(text_blocks, ""), "\n\n")

    return let(_strip_markup(html), extract_article)


def _strip_markup(html: str | Column) -> Column:
    @arrow_udf(from_arrow_type(LINES_TYPE))
    def strip(pages: pa.Array) -> pa.Array:
        return pa.array(
            [extract_text_lines(page.as_py()) for page in pages], LINES_TYPE
        )

    return strip(make_valid_utf8(null_to_empty(html)))


def _find_segments(lines: Column, window_size: int) -> Column:
    """Split lines into segments over which the sliding-window text density is nonzero."""

    def sum_window(end: Column) -> Column:
        weights = [get(lines, end - offset)["weight"] for offset in range(window_size)]
        return sum(coalesce(weight, lit(0)) for weight in weights)

    def split(window_sums: Column) -> Column:
        def has_text(index: Column) -> Column:
            return coalesce(get(window_sums, index), lit(0)) > 0

        def build_segment(start: Column, end: Column) -> Column:
            return _summarize_segment(lines, window_sums, start, end - window_size)

        starts = indices_where(window_sums, lambda i: has_text(i) & ~has_text(i - 1))
        ends = indices_where(window_sums, lambda i: has_text(i - 1) & ~has_text(i))
        return zip_with(starts, ends, build_segment)

    indices = sequence(lit(0), size(lines) + window_size)
    return let(transform(indices, sum_window), split)


def _summarize_segment(
    lines: Column, window_sums: Column, first: Column, last: Column
) -> Column:
    """Return a segment's bounds, size, peak density, headline flag and highest-weight line."""
    indices = sequence(first, last)
    segment_lines = transform(indices, lambda i: lines[i].dropFields("text"))
    return struct(
        first.alias("first"),
        last.alias("last"),
        array_sum(segment_lines["weight"]).alias("chars"),
        array_max(transform(indices, lambda i: window_sums[i])).alias("peak"),
        array_max(segment_lines["is_headline"]).alias("has_headline"),
        array_max(segment_lines).alias("heaviest"),
    )


def _select_main_segment(segments: Column, min_peak_chars: int) -> Column:
    """Select the best segment in the innermost scope, or a much larger one with the headline."""

    def rank_key(segment: Column) -> Column:
        score = segment["chars"] * when(
            segment["has_headline"], HEADLINE_FACTOR
        ).otherwise(1)
        capped_peak = least(segment["peak"], lit(min_peak_chars))
        return struct(capped_peak, score, -segment["first"], segment.alias("stretch"))

    def scoped_rank_key(segment: Column) -> Column:
        return struct(segment["heaviest"]["scope"], rank_key(segment).alias("ranked"))

    def choose_segment(candidates: Column) -> Column:
        in_scope, overall = candidates[0], candidates[1]
        lacks_headline = overall["has_headline"] & ~in_scope["has_headline"]
        is_teaser = lacks_headline & (
            in_scope["chars"] * HEADLINE_FACTOR < overall["chars"]
        )
        return when(is_teaser, overall).otherwise(in_scope)

    best_in_scope = array_max(transform(segments, scoped_rank_key))["ranked"]
    best_overall = array_max(transform(segments, rank_key))
    return let(array(best_in_scope["stretch"], best_overall["stretch"]), choose_segment)


def _select_article_segments(
    segments: Column, min_peak_chars: int, min_ratio: float
) -> Column:
    """Select the segments that make up the article."""

    def expand_from_main(main: Column) -> Column:
        def matches(segment: Column, field: str) -> Column:
            return segment["heaviest"][field] == main["heaviest"][field]

        def is_continuation(segment: Column) -> Column:
            return matches(segment, "box") | (
                segment["chars"] >= main["chars"] * min_ratio
            )

        def filter_to_range(starts: Column) -> Column:
            bounds = element_at(starts, 1), element_at(starts, -1)
            return F.filter(candidates, lambda seg: seg["first"].between(*bounds))

        candidates = F.filter(
            segments, lambda seg: matches(seg, "style") & matches(seg, "scope")
        )
        return let(F.filter(candidates, is_continuation)["first"], filter_to_range)

    return let(_select_main_segment(segments, min_peak_chars), expand_from_main)
