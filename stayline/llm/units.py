"""Remove duplicate lines or words from texts and record the removed spans."""

import re
from functools import partial

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import collect_set, sort_array, struct

from stayline.llm.texts import text_udf, sanitised_text

# A unit is a non-blank line including its newline, or a word including its trailing whitespace.
UNIT_PATTERNS = {
    "line": re.compile(r"^[^\S\n]*+\S.*\n?", re.MULTILINE),
    "word": re.compile(r"\S+\s*", re.ASCII),
}


def text_without(text: str, spans: list[dict]) -> str:
    """Remove ``spans`` (sorted, disjoint ``start`` to ``end`` ranges) from ``text``."""
    keep_starts = [0, *(span["end"] for span in spans)]
    keep_ends = [*(span["start"] for span in spans), len(text)]
    return "".join(text[start:end] for start, end in zip(keep_starts, keep_ends))


def _merge_runs(
    text: str, repeats: list[dict], unit: str, min_units: int
) -> list[dict]:
    runs = []
    for repeat in repeats:
        if runs and repeat["first"] <= runs[-1]["last"] + 1:
            runs[-1]["last"] = max(runs[-1]["last"], repeat["last"])
        else:
            runs.append(repeat)
    runs = [run for run in runs if run["last"] - run["first"] + 1 >= min_units]
    units = list(UNIT_PATTERNS[unit].finditer(text)) if runs else []
    for run in runs:
        start = units[run["first"]].start()
        end = units[run["last"]].end()
        if start and text[start - 1] != "\n":
            # Preserve the line ending when the run starts mid-line.
            end = start + len(text[start:end].rstrip("\r\n"))
        run.update(start=start, end=end)
    return runs


def _remove_runs(
    unit: str, min_units: int, texts: pa.Array, repeats: pa.Array
) -> pa.Array:
    cleaned, removed = [], []
    for text, spans in zip(texts.to_pylist(), repeats.to_pylist()):
        removed.append(_merge_runs(text, spans or [], unit, min_units))
        cleaned.append(text_without(text, removed[-1]))
    run_type = pa.struct(
        [("start", pa.int32()), ("end", pa.int32()), *repeats.type.value_type]
    )
    return pa.StructArray.from_arrays(
        [pa.array(cleaned, pa.string()), pa.array(removed, pa.list_(run_type))],
        ["text", "removed"],
    )


def remove_duplicate_spans(
    docs: DataFrame, join_key: Column, repeats: DataFrame, unit: str, min_units: int
) -> DataFrame:
    """Remove the spans in ``repeats`` (doc, first, last, source_id, source_first) from the texts.

    Positions are zero-based ``unit`` indices. Adjacent or overlapping spans are merged into runs,
    and runs shorter than ``min_units`` are not removed. Each output row has ``doc_id``, the cleaned
    ``text``, ``n_lines_removed`` or ``n_words_removed``, ``n_chars_removed`` and ``removed``, which
    lists each run's character range in the original text, its first and last unit, and the source
    location where its start previously occurred.
    """
    fields = ["first", "last", "source_id", "source_first"]
    spans_by_doc = repeats.groupBy("doc").agg(
        sort_array(collect_set(struct(*fields))).alias("repeats")
    )
    run_type = ", ".join(f"{name}: {dict(repeats.dtypes)[name]}" for name in fields)
    remove_runs_udf = text_udf(
        partial(_remove_runs, unit, min_units),
        f"struct<text: string, removed: array<struct<start: int, end: int, {run_type}>>>",
    )
    sum_template = "aggregate(cut.removed, 0L, (n, run) -> n + {})"
    return (
        docs.select(join_key.alias("doc"), "doc_id", sanitised_text().alias("text"))
        .join(spans_by_doc, "doc", "left")
        .select("doc_id", remove_runs_udf("text", "repeats").alias("cut"))
        .selectExpr(
            "doc_id",
            "cut.text",
            f"{sum_template.format('run.last - run.first + 1')} AS n_{unit}s_removed",
            f"{sum_template.format('run.end - run.start')} AS n_chars_removed",
            "cut.removed",
        )
    )
