"""SQL expression builders for regex match spans, with offsets in code points."""

from specimill.functions.sql import let, quoted, struct_of


def prefix_scan(values: str, combine: str = "{} + {}") -> str:
    """Build SQL for an array's inclusive prefix scan (by default a sum) in O(log n) passes."""
    previous = "_totals[_i - shiftleft(1, _pass)]"
    step = f"if(_i < shiftleft(1, _pass), _total, {combine.format('_total', previous)})"
    passes = "sequence(0, int(log2(size(_values) + 1)))"
    scan_pass = f"(_totals, _pass) -> transform(_totals, (_total, _i) -> {step})"
    return let("_values", values, f"aggregate({passes}, _values, {scan_pass})")


def find_regex_spans(text: str, pattern: str, context_chars: int = 0) -> str:
    """Build SQL that finds the leftmost non-overlapping matches of a Java regex.

    The pattern must not match the empty string. Each match is a struct of ``start``, ``end``
    (exclusive), ``value``, and up to ``context_chars`` characters of context ``before`` and
    ``after`` it, truncated at adjacent matches.
    """
    match = struct_of(
        start="_ends[_n] - length(_match)",
        end="_ends[_n]",
        value="_match",
        before=f"right(_gaps[_n], {context_chars})",
        after=f"left(_gaps[_n + 1], {context_chars})",
    )
    ends = prefix_scan(
        "transform(_found, (_match, _n) -> length(_gaps[_n]) + length(_match))"
    )
    spans = let("_ends", ends, f"transform(_found, (_match, _n) -> {match})")
    gaps = f"if(size(_found) = 0, array(), split({text}, {quoted(pattern)}))"
    matches = f"regexp_extract_all({text}, {quoted(pattern)}, 0)"
    return let("_found", matches, let("_gaps", gaps, spans))


def exclude_overlapping_spans(spans: str, exclusions: str) -> str:
    """Build SQL that keeps only the spans that overlap none of ``exclusions``.

    Uses a single sweep-line pass to avoid pairwise comparison. Both arguments are names of arrays
    of structs with ``start`` and ``end`` fields.
    """
    start_event = struct_of(at="_other.start", span="-1", reach="_other.end")
    end_event = struct_of(at="_span.end - 1", span="_n", reach="0")
    events = f"""sort_array(concat(
        transform({exclusions}, _other -> {start_event}), transform({spans}, (_span, _n) -> {end_event})))"""
    is_disjoint = f"_event.span >= 0 AND _reach[_n] <= get({spans}, _event.span).start"
    disjoint_spans = f"transform(filter(_events, (_event, _n) -> {is_disjoint}), _kept -> {spans}[_kept.span])"
    running_max_end = prefix_scan("_events.reach", "greatest({}, {})")
    return let("_events", events, let("_reach", running_max_end, disjoint_spans))
