"""Terms round-trip through a shuffle unchanged, usually packed into a single string."""

import pytest

from specimill.operators.packing import pack_column, unpacked
from specimill.operators.verbatim import build_records_from_tables
from specimill.plans.revise import reconcile_index
from specimill.queries.inputs import QueryInputs

# Synthetic values: the third contains the separator, and the fourth is invalid UTF-8.
SQL_VALUES = r"'é', NULL, 'x\u001Fy', string(X'FF'), ''"


@pytest.mark.parametrize(
    ("terms", "as_text"),
    [
        ("named_struct('a', ' 1', 'b', cell)", 2),
        ("named_struct('a', cell, 'b', cell)", 2),
        ("if(cell = 'é', named_struct('a', cell), NULL)", 1),
        ("map('b', ' 1', 'a', cell)", 1),
        ("if(cell IS NULL, map(), map(cell, '1'))", 1),
        ("if(cell = 'é', map('a', cell), NULL)", 1),
    ],
)
def test_packing_round_trip_is_lossless(spark, terms, as_text):
    values_df = spark.sql(f"SELECT explode(array({SQL_VALUES})) AS cell")
    packed_df = pack_column(
        values_df.selectExpr(f"{terms} AS terms", f"{terms} AS given"), "terms"
    )
    assert (
        packed_df.filter("terms.text IS NOT NULL AND terms.whole IS NULL").count()
        == as_text
    )
    unpacked_df = unpacked(packed_df.repartition(2), "terms")
    actual = unpacked_df.selectExpr(
        "*", "hex(string(terms)) <=> hex(string(given)) AS alike"
    ).collect()
    assert [row.terms == row.given and row.alike for row in actual] == [True] * 5


def shuffles_packed_terms(df) -> bool:
    """Return whether any shuffle in the DataFrame's plan includes a packed terms column."""
    stack = [df._jdf.queryExecution().executedPlan().initialPlan()]
    while stack:
        node = stack.pop()
        if (
            node.nodeName() == "Exchange"
            and "<text:string,whole:" in node.schema().catalogString()
        ):
            return True
        stack += map(node.children().apply, range(node.children().size()))
    return False


def test_build_records_from_tables_shuffles_packed_terms(spark, odd_dir):
    assert shuffles_packed_terms(
        build_records_from_tables(
            QueryInputs(spark, str(odd_dir)).table("occurrences"), {}
        )
    )


def test_reconcile_index_shuffles_packed_terms(spark, odd_dir):
    index_df = spark.range(0, 4, 1, 2).selectExpr(
        "string(id) AS id", "to_json(struct(id)) AS doc"
    )
    source_df = QueryInputs(spark, str(odd_dir)).table("occurrence_revisions")
    assert shuffles_packed_terms(reconcile_index(index_df, source_df))
