"""Corpus-wide deduplication of consecutive lines, using only built-in Spark functions."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wattshape.llm.frames import document_key, join_document_results


def remove_repeated_lines(docs: DataFrame, window: int = 3) -> DataFrame:
    """Remove every run of ``window`` consecutive lines that duplicates an earlier one in the corpus.

    Lines are split on ``\\n`` and compared exactly. Whitespace-only lines are skipped when building windows, and are
    removed only if they fall inside a removed window. Occurrences are ordered by ``doc_id``, then line number, so
    duplicates within a document count too; all matching uses the original input. Adds ``n_lines``, ``n_removed``,
    ``removed_spans`` (merged, zero-based, half-open line ranges) and ``clean_text``.

    Null text has no lines and stays null; text with fewer than ``window`` lines is unchanged. Null ids sort last, and
    different texts with the same id are ordered by hash. Duplicate rows count as one document and get the same result.
    Processing time is linear in the length of the text.
    """
    windows = _fingerprint_windows(docs, window)
    # Partial aggregation takes the minimum before the shuffle, and AQE handles join skew from very common windows.
    repeated = (
        windows.groupBy("high", "low")
        .agg(F.min("place").alias("first"), F.count("*").alias("copies"))
        .where("copies > 1")
    )
    duplicates = windows.join(repeated, ["high", "low"]).where("place > first")
    duplicates_by_doc = duplicates.groupBy(F.col("place.key").alias("key")).agg(
        F.sort_array(F.collect_set(F.struct("place.start", "end"))).alias("windows")
    )
    return join_document_results(
        docs,
        duplicates_by_doc.select(
            "key", _merge_windows(F.col("windows")).alias("spans")
        ),
        _remove_spans,
    )


def _fingerprint_windows(docs: DataFrame, window: int) -> DataFrame:
    """Return each window's 128-bit fingerprint, corpus-wide sort key (``place``) and exclusive ``end`` line."""
    line_expr = r"IF(line RLIKE r'\S', (number, xxhash64(line) AS hash), NULL)"
    hashed_lines_expr = rf"transform(split(text, '\n'), (line, number) -> {line_expr})"
    windows_expr = f"transform(sequence(1, size(lines) - {window - 1}), at -> slice(lines, at, {window}))"
    return (
        docs.select(
            document_key().alias("key"),
            F.expr(f"array_compact({hashed_lines_expr}) AS lines"),
        )
        .select(
            "key",
            F.expr(f"explode(IF(size(lines) < {window}, NULL, {windows_expr})) AS run"),
        )
        .selectExpr(
            "xxhash64(run.hash) AS high",
            "xxhash64(1, run.hash) AS low",
            "struct(key.doc_id IS NULL AS unnumbered, key, run[0].number AS start) AS place",
            f"run[{window - 1}].number + 1 AS end",
        )
    )


def _merge_windows(windows: Column) -> Column:
    """Merge sorted windows that are adjacent or overlap. Ends increase with starts, so comparing neighbours suffices."""
    start_windows = F.filter(
        windows, lambda window, i: (i == 0) | (window.start > F.get(windows, i - 1).end)
    )
    end_windows = F.filter(
        windows,
        lambda window, i: (i == F.size(windows) - 1)
        | (window.end < F.get(windows, i + 1).start),
    )
    return F.zip_with(
        start_windows,
        end_windows,
        lambda first, last: F.struct(first.start.alias("start"), last.end.alias("end")),
    )


def _remove_spans(found: Column) -> Column:
    spans = F.coalesce(found.spans, F.array())

    def build_result(lines: Column) -> Column:
        retained_segments = F.zip_with(
            F.array_prepend(spans.end, 0),
            F.array_append(spans.start, F.array_size(lines)),
            lambda start, end: F.slice(lines, start + 1, end - start),
        )
        return F.struct(
            F.coalesce(F.array_size(lines), F.lit(0)).cast("bigint").alias("n_lines"),
            F.aggregate(spans, F.lit(0), lambda acc, span: acc + span.end - span.start)
            .cast("bigint")
            .alias("n_removed"),
            spans.alias("removed_spans"),
            F.when(found.isNull(), F.col("text"))
            .otherwise(F.array_join(F.flatten(retained_segments), "\n"))
            .alias("clean_text"),
        )

    # Bind the lines to a lambda argument so the text is split once rather than once per retained segment.
    return F.transform(F.array(F.split("text", "\n")), build_result)[0]
