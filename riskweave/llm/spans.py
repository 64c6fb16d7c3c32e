"""Column expressions for arrays of spans. Offsets are in code points and ends are exclusive."""

from pyspark.sql import Column
from pyspark.sql import functions as F

SPANS_TYPE = "array<struct<kind: string, start: long, end: long>>"


def format_spans(spans: Column) -> Column:
    """Format spans as a comma-separated string of ``kind:start:end`` entries."""
    return F.array_join(
        F.transform(spans, lambda s: F.concat_ws(":", s.kind, s.start, s.end)), ","
    )


def count_spans_of_kind(spans: Column, kind: str) -> Column:
    """Count the spans of the given kind."""
    return F.size(F.filter(spans, lambda span: span.kind == kind)).cast("long")


def redact(text: Column, spans: Column) -> Column:
    """Replace each span with ``<kind>``. Overlapping spans share the first span's placeholder."""
    sorted_spans = F.array_sort(
        F.transform(
            spans,
            lambda s: F.struct(*(s[n].alias(n) for n in ("start", "end", "kind"))),
        )
    )

    def build_state(redacted: Column, offset: Column) -> Column:
        return F.struct(redacted.alias("done"), offset.cast("int").alias("at"))

    def redact_span(acc: Column, span: Column) -> Column:
        gap = F.substring(text, acc.at + 1, (span.start - acc.at).cast("int"))
        appended = F.concat(acc.done, gap, F.lit("<"), span.kind, F.lit(">"))
        redacted = F.when(span.start >= acc.at, appended).otherwise(acc.done)
        return build_state(redacted, F.greatest(acc.at, span.end))

    def append_remainder(acc: Column) -> Column:
        return F.concat(acc.done, F.substr(text, acc.at + 1))

    return F.aggregate(
        sorted_spans, build_state(F.lit(""), F.lit(0)), redact_span, append_remainder
    )
