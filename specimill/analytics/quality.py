"""Data quality and completeness reports for each dataset."""

from pyspark.sql import DataFrame

from specimill.facets.basic import CONTROLLED_COLUMNS, with_concepts
from specimill.facets.measurements import measurement_rows
from specimill.facets.multimedia import parse_media_rows
from specimill.functions.links import host
from specimill.functions.sql import pushdown_barrier, with_columns, aliased_columns
from specimill.functions.text import folded, is_filled, trimmed
from specimill.operators.ordered import OrderedGroups
from specimill.runtime.workspace import materialize
from specimill.terms import CORE_COLUMNS, term_of


def records_by_basis_and_year(occurrences: DataFrame) -> DataFrame:
    """Count records, flagged records and individuals by basis of record and start year."""
    return occurrences.groupBy(
        "basis_of_record", *aliased_columns(start_year="year(date_start)")
    ).agg(
        *aliased_columns(
            records="count(*)",
            with_issues="count_if(size(issues) > 0)",
            individuals="sum(individual_count)",
        )
    )


def dataset_quality(rows: DataFrame, occurrences: DataFrame) -> DataFrame:
    """Reconcile each dataset's input rows with its output records and report quality metrics.

    ``occurrences`` must include ``copies``. All copies of a record belong to one dataset, so the
    conflicting row count can be derived by subtraction without another scan.
    """
    input_counts = rows.groupBy("dataset_key").agg(
        *aliased_columns(
            input_rows="count(*)", blank_id_rows=f"count_if(NOT {is_filled('id')})"
        )
    )
    count_exprs = {
        "extra_copies": "sum(copies - 1)",
        "records": "count(*)",
        "with_year": "count(year)",
        "mappable": "count_if(mappable)",
        "with_species": "count(species_key)",
        "species": "count(DISTINCT species_key)",
        "with_issues": "count_if(size(issues) > 0)",
    }
    output_counts = occurrences.groupBy("dataset_key").agg(
        *aliased_columns(**count_exprs)
    )
    report = input_counts.join(output_counts, "dataset_key", "left").fillna(
        0, list(count_exprs)
    )
    return report.selectExpr(
        *input_counts.columns,
        "input_rows - blank_id_rows - extra_copies - records AS conflicting_rows",
        *count_exprs,
        "try_divide(records - with_issues, records) AS clean_share",
    )


def record_issues(
    occurrences: DataFrame, multimedia: DataFrame, measurements: DataFrame
) -> DataFrame:
    """Return ``(dataset_key, id, issue)`` for every issue code a record's document would contain.

    ``occurrences`` must include ``associated_media``. Extension rows are validated individually and
    only flagged rows are joined, which avoids building the documents.
    """
    core_issues = occurrences.selectExpr(
        "dataset_key", "id", "explode(issues) AS issue"
    )
    parsed_extensions = parse_media_rows(occurrences, multimedia), measurement_rows(
        measurements
    )
    extension_issues = DataFrame.union(
        *(
            df.select("id", *aliased_columns(issue=pushdown_barrier("issue")))
            for df in parsed_extensions
        )
    )
    matched_issues = (
        extension_issues.filter("issue IS NOT NULL").distinct().join(occurrences, "id")
    )
    return core_issues.union(matched_issues.select(*core_issues.columns))


def issue_counts(
    issues: DataFrame, records: DataFrame, max_examples: int = 3
) -> DataFrame:
    """Count ``record_issues`` per dataset, with shares of ``records`` and the lowest example ids."""
    keys = ["dataset_key", "issue"]
    counts = materialize(
        issues.groupBy(*keys).agg(*aliased_columns(records="count(*)"))
    )
    # Spark applies the row_number limit before the shuffle, so a hot dataset key causes no skew.
    rank_expr = "row_number() OVER (PARTITION BY dataset_key, issue ORDER BY id)"
    example_rows = with_columns(issues, place=rank_expr).filter(
        f"place <= {max_examples}"
    )
    example_ids = example_rows.groupBy(*keys).agg(
        *aliased_columns(example_ids="array_join(sort_array(collect_list(id)), '|')")
    )
    return (
        counts.join(example_ids, keys)
        .join(
            records.groupBy("dataset_key").agg(*aliased_columns(in_dataset="count(*)")),
            "dataset_key",
        )
        .join(
            counts.groupBy("issue").agg(*aliased_columns(with_issue="sum(records)")),
            "issue",
        )
        .withColumn("in_all", records.selectExpr("count(*)").scalar())
        .selectExpr(
            *keys,
            "records",
            "records / in_dataset AS share",
            "with_issue / in_all AS overall_share",
            "example_ids",
        )
    )


def term_completeness(records: DataFrame) -> DataFrame:
    """Profile each core column per dataset: fill rate, distinct count and maximum length."""
    unpivot_expr = f"posexplode(array({', '.join(CORE_COLUMNS)})) AS (column_no, cell)"
    value_counts = (
        records.selectExpr("dataset_key", unpivot_expr)
        .groupBy("dataset_key", "column_no", *aliased_columns(value=trimmed("cell")))
        .count()
    )
    profile = value_counts.groupBy("dataset_key", "column_no").agg(
        *aliased_columns(
            records="sum(count)",
            filled="sum(if(value IS NULL, 0, count))",
            distinct_values="count(value)",
            max_length="coalesce(max(length(value)), 0)",
        )
    )
    column_names = ", ".join(f"'{column}'" for column in CORE_COLUMNS)
    return profile.selectExpr(
        "dataset_key",
        f"array({column_names})[column_no] AS column_name",
        "records",
        "filled",
        "filled / records AS filled_share",
        "distinct_values",
        "max_length",
    )


def unmapped_spellings(records: DataFrame, vocabularies: DataFrame) -> DataFrame:
    """Rank spellings missing from the vocabularies by how many records an alias would fix."""
    stack_args = ", ".join(
        f"'{term_of(c)}', if(_{c} IS NULL, {trimmed(c)}, NULL)"
        for c in CONTROLLED_COLUMNS
    )
    unpivot_expr = f"stack({len(CONTROLLED_COLUMNS)}, {stack_args}) AS (term, spelling)"
    usage_counts = materialize(
        with_concepts(records, vocabularies)
        .selectExpr("dataset_key", unpivot_expr)
        .filter("spelling IS NOT NULL")
        .groupBy(
            "term",
            *aliased_columns(folded=folded("spelling")),
            "spelling",
            "dataset_key",
        )
        .count()
    )
    keys = ["term", "folded"]
    spellings = usage_counts.groupBy(*keys, "spelling").agg(
        *aliased_columns(uses="sum(count)")
    )
    normalized_forms = spellings.groupBy(*keys).agg(
        *aliased_columns(
            records="sum(uses)",
            rarity="-sum(uses)",
            commonest_spelling="min_by(spelling, struct(-uses, spelling))",
        )
    )
    normalized_forms = normalized_forms.join(
        usage_counts.groupBy(*keys).agg(
            *aliased_columns(datasets="count(DISTINCT dataset_key)")
        ),
        keys,
    )
    by_term = OrderedGroups.measured_on(usage_counts, ["term"])
    ranked = by_term.running_sums(
        normalized_forms, ["rarity", "folded"], place="1", covered="records"
    )
    return ranked.selectExpr(
        *keys,
        "records",
        "datasets",
        "commonest_spelling",
        "int(place) AS priority",
        "covered / covered_total AS cumulative_share",
    )


def shared_media(records: DataFrame, multimedia: DataFrame) -> DataFrame:
    """Report media files used by multiple records, such as placeholders, with license counts."""
    records = materialize(records.select("id", "dataset_key", "associated_media"))
    valid_media = (
        parse_media_rows(records, multimedia)
        .filter("issue IS NULL")
        .join(records, "id")
    )
    link_stats = valid_media.groupBy("link").agg(
        *aliased_columns(
            records="count(*)",
            datasets="count(DISTINCT dataset_key)",
            licenses="count(DISTINCT item.license)",
            unlicensed="count_if(item.license IS NULL)",
            first_id="min(id)",
        )
    )
    return link_stats.filter("records > 1").selectExpr(
        "link AS identifier", f"{host('link')} AS host", *link_stats.columns[1:]
    )
