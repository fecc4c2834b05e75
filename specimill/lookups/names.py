"""Match scientific names to a taxonomy backbone.

Backbone rows are grouped into small buckets by blocking key, and each name is equi-joined to four
of them: by prefix, suffix, genus and family. A single typo cannot affect both the prefix and the
suffix of the epithets, so the first two buckets hold every exact and every fuzzy candidate, and a
name is never compared with a whole genus.
"""

from dataclasses import dataclass, replace

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from specimill.functions.names import first_word
from specimill.functions.sql import with_columns, let, aliased_columns, struct_of
from specimill.runtime.sizing import fits_broadcast, join_lookup, with_lookup_column
from specimill.runtime.workspace import materialize

CLASSIFICATION_COLUMNS = (
    "kingdom",
    "phylum",
    "class_name",
    "order_name",
    "family",
    "genus",
)

# The species key of a backbone row: its own key for a species, its parent's for a subspecies.
SPECIES_KEY_SQL = "CASE taxon_rank WHEN 'SPECIES' THEN taxon_key WHEN 'SUBSPECIES' THEN parent_key END"

_PREFIX_LENGTH = 5
_SUFFIX_LENGTH = 4
# In epithets shorter than this the prefix and suffix overlap, so they share one bucket per genus.
_SHORT_NAME_LENGTH = _PREFIX_LENGTH + _SUFFIX_LENGTH
_ROW_OVERHEAD_BYTES = 400


@dataclass(frozen=True)
class NameLookup:
    """Lookup tables built from a backbone of taxa, their synonyms and their classification."""

    buckets: DataFrame
    taxa: DataFrame
    broadcastable: bool

    @classmethod
    def of(cls, backbone: DataFrame) -> "NameLookup":
        classification = ", ".join(CLASSIFICATION_COLUMNS)
        taxon = f"""struct(
            taxon_key AS accepted_key, canonical_name AS accepted_name, taxon_rank AS rank,
            {classification}, {SPECIES_KEY_SQL} AS species_key
        )"""
        text = f"concat_ws('', repeat(canonical_name, 5), {classification})"
        return cls(
            _build_candidate_buckets(backbone),
            backbone.selectExpr("taxon_key", f"{taxon} AS taxon"),
            fits_broadcast(backbone, f"octet_length({text}) + {_ROW_OVERHEAD_BYTES}"),
        )

    def stored(self) -> "NameLookup":
        """Return a copy of the lookup with its buckets materialized, for reuse across batches."""
        return replace(self, buckets=materialize(self.buckets))

    def with_match(
        self, df: DataFrame, output_col: str, name: str, kingdom: str, family: str
    ) -> DataFrame:
        """Add ``struct(tier, taxon_key, accepted)`` for a canonical name.

        ``tier`` is the first of EXACT, FUZZY and HIGHER_RANK with candidates in the given kingdom,
        or null. If the candidates resolve to different accepted taxa, only ``tier`` is set.
        """
        lookup_key = struct_of(
            name=name, kingdom=f"lower({kingdom})", family=f"lower({family})"
        )
        return with_lookup_column(
            df, lookup_key, self._answer, output_col, self.broadcastable
        )

    def _answer(self, df: DataFrame) -> DataFrame:
        df = _with_bucket_keys(df, "_question.name")
        df = join_lookup(
            df, "_same_start", self.buckets, "_start_key", self.broadcastable
        )
        df = with_columns(
            df, _exact=_match_tier("EXACT", "_same_start", "c.name = _name")
        )
        # Most names match exactly, so fetch further candidates only for the unmatched ones.
        fallback_keys = {
            "_same_end": f"if(_letters < {_SHORT_NAME_LENGTH}, _short_key, _end_key)",
            "_genera": "'genus:' || _genus",
            "_families": "'family:' || _question.family",
        }
        for bucket, join_key in fallback_keys.items():
            join_key = f"if(_exact IS NULL, {join_key}, NULL)"
            df = join_lookup(df, bucket, self.buckets, join_key, self.broadcastable)
        df = with_columns(df, _choice=_first_tier_match())
        df = join_lookup(
            df, "_taxon", self.taxa, "_choice.accepted_key", self.broadcastable
        )
        match_expr = struct_of(
            tier="_choice.tier", taxon_key="_choice.taxon_key", accepted="_taxon"
        )
        return with_columns(df, _answer=match_expr)


def _with_bucket_keys(df: DataFrame, name: str) -> DataFrame:
    return with_columns(
        with_columns(df, _name=name, _genus=first_word(name)),
        _letters="length(_name) - length(_genus)",
        _start_key=f"'start:' || substr(_name, 1, length(_genus) + {_PREFIX_LENGTH})",
        _end_key=f"'end:' || _genus || substr(_name, -{_SUFFIX_LENGTH})",
        _short_key="'short:' || _genus",
    )


def _build_candidate_buckets(backbone: DataFrame) -> DataFrame:
    known_keys = backbone.selectExpr("taxon_key AS known_key")
    taxa = backbone.join(known_keys, F.expr("accepted_key = known_key"), "left")
    bucket_keys = f"""explode(array(
        _start_key,
        if(_letters >= {_SHORT_NAME_LENGTH - 1}, _end_key, NULL),
        if(_letters > 0 AND _letters <= {_SHORT_NAME_LENGTH}, _short_key, NULL),
        if(taxon_rank = 'GENUS', 'genus:' || _name, NULL),
        if(taxon_rank = 'FAMILY', 'family:' || lower(_name), NULL)
    ))"""
    bucketed = _with_bucket_keys(taxa, "canonical_name").select(
        *aliased_columns(bucket=bucket_keys, name="_name", kingdom="lower(kingdom)"),
        *aliased_columns(
            taxon_key="taxon_key", accepted_key="coalesce(known_key, taxon_key)"
        ),
    )
    # Homonyms either all match or all fail, so aggregate them into a single candidate.
    homonym_aggs = aliased_columns(
        taxon_key="min(taxon_key)",
        lowest="min(accepted_key)",
        highest="max(accepted_key)",
    )
    return (
        bucketed.filter("bucket IS NOT NULL")
        .repartition("bucket")
        .groupBy("bucket", "name", "kingdom")
        .agg(*homonym_aggs)
        .groupBy("bucket")
        .agg(
            *aliased_columns(
                candidates="collect_list(struct(name, kingdom, taxon_key, lowest, highest))"
            )
        )
    )


def _first_tier_match() -> str:
    """Return SQL for the match from the first tier with candidates. Later tiers are not evaluated."""
    fuzzy_candidates = "flatten(array_compact(array(_same_start, _same_end)))"
    is_fuzzy_match = (
        "_letters > 0 AND contains(c.name, ' ') AND levenshtein(_name, c.name, 1) = 1"
    )
    tier_matches = [
        "_exact",
        _match_tier("FUZZY", fuzzy_candidates, is_fuzzy_match),
        _match_tier("HIGHER_RANK", "_genera"),
        _match_tier("HIGHER_RANK", "_families"),
    ]
    return f"coalesce({', '.join(tier_matches)})"


def _match_tier(tier: str, bucket: str, condition: str = "true") -> str:
    in_kingdom = "(_question.kingdom IS NULL OR c.kingdom = _question.kingdom)"
    is_unambiguous = "array_min(found.lowest) = array_max(found.highest)"
    match_expr = struct_of(
        tier=f"'{tier}'",
        taxon_key=f"if({is_unambiguous}, array_min(found.taxon_key), NULL)",
        accepted_key=f"if({is_unambiguous}, found[0].lowest, NULL)",
    )
    candidates = f"filter({bucket}, c -> {condition} AND {in_kingdom})"
    return let("found", candidates, f"if(size(found) > 0, {match_expr}, NULL)")
