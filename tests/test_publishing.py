"""Test stored facet, document protection and surrogate key behaviour not covered by queries."""

import json
from specimill.plans.protect import protect_documents
from specimill.plans.stable_keys import SurrogateKeyRegistry
from specimill.queries.inputs import QueryInputs


def test_protection_preserves_other_fields_and_is_idempotent(spark, worked_dir):
    document = {
        "id": '["é"]\n',
        "location": {
            "latitude": -0.01,
            "longitude": 0.35,
            "locality": "nest",
            "depth_m": 1.0,
        },
        "taxon": {"accepted_key": 5},
        "own": {"large": 1.5e300, "exact": 0.1234567890123456, "list": [{"a": "\\"}]},
        "verbatim": {
            "core": {"sex": "m", "locality": "nest", "xInMeters": "1"},
            "extensions": {},
        },
        "issues": [],
    }
    documents_df = spark.createDataFrame([(json.dumps(document),)], "doc string")
    lookups = spark.sql("SELECT 4L AS species_key"), QueryInputs(
        spark, str(worked_dir)
    ).table("backbone")
    protected_df = protect_documents(documents_df, *lookups, grid_degrees=0.1)
    document["location"] = {"latitude": -0.1, "longitude": 0.3}
    document["verbatim"]["core"] = {"sex": "m"}
    assert list(json.loads(protected_df.first().doc).items()) == list(document.items())
    assert (
        protect_documents(protected_df, *lookups, grid_degrees=0.1).collect()
        == protected_df.collect()
    )


def test_registering_deliveries_is_idempotent(spark, worked_dir):
    data = QueryInputs(spark, str(worked_dir))
    registry = SurrogateKeyRegistry(
        spark, data.new_path("keys"), data.new_path("staging")
    )
    registry.enter(data.table("archives").limit(0))
    registry.enter(data.table("archives"))
    entries_df = registry.entries.read()
    registry.enter(data.table("archives"))
    assert set(registry.entries.read().inputFiles()) == set(entries_df.inputFiles())
    assert {row.record_key for row in entries_df.collect()} == {1, 2, 3, 4}
