"""URL filtering: allow or block pages using a few site rules and a blocklist of any size."""

import string
from collections.abc import Sequence
from dataclasses import dataclass
from typing import Literal

from pyspark.sql import DataFrame

from specimill.functions.sql import with_columns, let, quoted, struct_of
from specimill.llm.bloom import BloomKeySet

# Query parameters that identify the traffic source rather than the page.
_TRACKING_PARAM_PATTERN = r"(?i)^(?:utm_[a-z]+|fbclid|gclid|msclkid|ref)(?:=|$)"
# Percent-encodings of letters, digits and "-._~", which are equivalent to the literal characters.
_UNRESERVED_ESCAPE_PATTERN = r"(?i)^(?:2[de]|3[0-9]|[46][1-9a-f]|[57][0-9a]|5f|7e)"

# Keywords that indicate an advertising or spam host, and assignments to credential-like names.
SPAM_HOST_PATTERN = r"(?i)://(?:[^/?#]*[.-])?(?:ads|casino|pills|spam|track)[.-]"
EXPOSED_CREDENTIAL_PATTERN = r"(?i)(?:password|secret|token) *[:=]"


@dataclass(frozen=True)
class SiteRule:
    """An allow or block rule for a lower-case host and its subdomains, under a ``path`` prefix."""

    verdict: Literal["allow", "block"]
    host: str
    path: str = "/"

    def __str__(self) -> str:
        return self.host + self.path


def filter_urls(
    pages: DataFrame, blocklist: DataFrame, rules: Sequence[SiteRule] = ()
) -> DataFrame:
    """Add ``host``, ``path``, ``listed``, ``rule`` and ``verdict`` to rows with a ``url``.

    A page is ``listed`` if a ``url`` in ``blocklist`` has the same canonical form. The longest
    matching rule takes precedence, and block rules win ties. If no rule matches, listed pages are
    blocked and the rest allowed. A URL that is null or has no "://" has an empty host and path, is
    not listed and is allowed; in ``blocklist`` it is ignored. URLs are never truncated for
    comparison, and duplicate rows are preserved. Other columns pass through unless an added column
    has the same name. Empty input returns no rows, and an empty ``blocklist`` matches nothing.
    """
    blocked_urls = BloomKeySet(blocklist.selectExpr(canonicalize_url("url")))
    flagged = blocked_urls.mark(pages, canonicalize_url("url"), "listed")
    parsed = with_columns(flagged, host=_extract_host("url"), path=_path("url"))

    by_precedence = sorted(
        rules, key=lambda r: (-len(str(r)), r.verdict != "block", str(r))
    )
    rule_exprs = [
        f"""if((host = {quoted(rule.host)} OR endswith(host, {quoted('.' + rule.host)}))
            AND startswith(path, {quoted(rule.path)}),
            {struct_of(name=quoted(str(rule)), verdict=quoted(rule.verdict))}, NULL)"""
        for rule in by_precedence
    ]
    default_rule = struct_of(
        name="string(NULL)", verdict="if(listed, 'block', 'allow')"
    )
    evaluated = with_columns(
        parsed, rule=f"coalesce({', '.join([*rule_exprs, default_rule])})"
    )
    return with_columns(evaluated, rule="rule.name", verdict="rule.verdict")


def find_unsafe_pages(pages: DataFrame) -> DataFrame:
    """Return the ``url`` of each page that is on a spam host or whose ``html`` exposes a credential.

    Used as a blocklist, this also matches other fetches of the page under any equivalent URL.
    """
    is_unsafe = f"url RLIKE {quoted(SPAM_HOST_PATTERN)} OR html RLIKE {quoted(EXPOSED_CREDENTIAL_PATTERN)}"
    return pages.filter(is_unsafe).select("url")


def canonicalize_url(url: str) -> str:
    """Return SQL for the canonical form used to compare URLs; null for a URL without "://".

    Strips the scheme, user info, default port, "www.", fragment, tracking parameters, index file
    and empty or dot segments. Normalizes percent-encoding and sorts the remaining parameters.
    """
    host = rf"regexp_replace({_extract_host(url)}, r'(?s)^(?:.*@)?(?:www\.)?|\.?(?::80|:443|:)?\z', '')"
    segments = f"filter(split({_decode_unreserved_escapes(_path(url))}, '/'), _part -> _part NOT IN ('', '.'))"
    # Scan the segments in reverse, skipping one for each pending "..".
    initial_state = struct_of(ups="0", path="''")
    merge_expr = f"""CASE WHEN _part = '..' THEN {struct_of(ups='_at.ups + 1', path='_at.path')}
        WHEN _at.ups > 0 THEN {struct_of(ups='_at.ups - 1', path='_at.path')}
        ELSE {struct_of(ups='0', path="'/' || _part || _at.path")} END"""
    resolved_path = f"aggregate(reverse(_parts), {initial_state}, (_at, _part) -> {merge_expr}).path"
    joined_path = "array_join(array_prepend(_parts, ''), '/')"
    path = let(
        "_parts",
        segments,
        f"if(array_contains(_parts, '..'), {resolved_path}, {joined_path})",
    )
    path = rf"regexp_replace({path}, r'/index\.(?:html?|php)\z', '')"

    query = _decode_unreserved_escapes(
        rf"regexp_extract({url}, r'://[^?#]*+\??([^#]*)', 1)"
    )
    params = f"filter(split({query}, '&'), _p -> _p != '' AND _p NOT RLIKE {quoted(_TRACKING_PARAM_PATTERN)})"
    query = f"nullif(array_join(sort_array({params}), '&'), '')"
    return (
        f"if(contains({url}, '://'), concat_ws('?', {host} || {path}, {query}), NULL)"
    )


def _extract_host(url: str) -> str:
    raw_host = f"regexp_extract(coalesce({url}, ''), '://([^/?#]*)', 1)"
    return (
        f"translate({raw_host}, '{string.ascii_uppercase}', '{string.ascii_lowercase}')"
    )


def _path(url: str) -> str:
    return f"regexp_extract(coalesce({url}, ''), '://[^/?#]*+([^?#]*)', 1)"


def _decode_unreserved_escapes(text: str) -> str:
    normalized_piece = f"""CASE WHEN _n = 0 THEN _piece
        WHEN _piece RLIKE {quoted(_UNRESERVED_ESCAPE_PATTERN)}
            THEN string(unhex(left(_piece, 2))) || substr(_piece, 3)
        ELSE '%' || upper(left(_piece, 2)) || substr(_piece, 3) END"""
    return f"array_join(transform(split({text}, '%'), (_piece, _n) -> {normalized_piece}), '')"
