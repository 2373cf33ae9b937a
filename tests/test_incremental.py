import pytest
from pyspark.sql import functions as F

from placelink.incremental.corrections import CorrectedLinks
from placelink.incremental.deliveries import upsert_csv_delivery
from placelink.incremental.history import LinkHistory
from placelink.incremental.link_store import LinkStore
from placelink.incremental.master_ids import MasterIdRegistry
from placelink.operators.link import LINK_SCHEMA, Cascade
from placelink.operators.standardize import union_feeds, standardize
from placelink.sources.scratch import materialize
from placelink.specs import FEEDS
from tests.support import assert_same_rows, rows

KEY_SCHEMA = "state string, source string, source_id string"


@pytest.fixture
def links(table):
    """Return a factory that builds links for CA review listings from ``source_id=anchor_id`` arguments."""

    def build_links(probability=0.95, **anchor_ids):
        return table(
            LINK_SCHEMA,
            [
                ("CA", "reviews", source_id, anchor_id, probability, 1)
                for source_id, anchor_id in anchor_ids.items()
            ],
        )

    return build_links


def test_link_store_applies_late_rows_and_relinks_only_affected_zips(
    spark, messy, tmp_path, monkeypatch, opened
):
    store = LinkStore(spark, str(tmp_path), messy.matchers)
    raw_df = union_feeds(messy.tables, FEEDS)
    assert store.apply(raw_df) > 20
    assert_same_rows(store.links(), messy.links)
    assert store.apply(raw_df) == 0

    # A late-arriving row with the lowest row_seq moves a linked anchor to an otherwise unused ZIP code.
    link = (
        messy.links.filter("state = 'CA' AND pass_no = 1").orderBy("anchor_id").first()
    )
    anchor_df = raw_df.filter("state = 'CA' AND source = 'anchor'").filter(
        F.col("source_id") == link.anchor_id
    )
    late_df = (
        anchor_df.orderBy("row_seq")
        .limit(1)
        .withColumns({"row_seq": F.lit(-99).cast("long"), "zip": F.lit("11111")})
    )
    with monkeypatch.context() as patch, pytest.raises(ZeroDivisionError):
        patch.setattr(store.area_links, "commit", lambda *_, **__: 1 / 0)
        store.apply(late_df)
    opened.clear()
    assert store.apply(late_df) == 2
    assert (
        len(opened["merged"]) == 1
        and opened["links"] <= opened["records"]
        and len(opened["records"]) <= 2
    )
    assert len(list(tmp_path.glob("records/0000000001-*/bucket=*"))) > 10
    full_recompute = Cascade(
        materialize(standardize(messy.raw_rows.unionByName(late_df), FEEDS), "all"),
        messy.matchers,
    )
    assert_same_rows(store.links(), full_recompute.links)
    assert tuple(link) not in rows(store.links())


def test_history_closes_and_reopens_validity_intervals(spark, links, tmp_path):
    history = LinkHistory(spark, str(tmp_path))
    history.add_run(links(0.91, steady="a", returns="a", moves="a"), 1)
    history.add_run(links(0.92, steady="a", moves="b"), 2)
    for _ in range(2):
        history.add_run(links(0.93, steady="a", returns="a"), 3)
    assert rows(history.table.read().drop("state", "source")) == [
        ("moves", "a", 1, 1, 0.91, False),
        ("moves", "b", 2, 2, 0.92, False),
        ("returns", "a", 1, 1, 0.91, False),
        ("returns", "a", 3, 3, 0.93, True),
        ("steady", "a", 1, 3, 0.93, True),
    ]
    assert rows(history.as_of(2).select("source_id", "anchor_id")) == [
        ("moves", "b"),
        ("steady", "a"),
    ]


def test_master_ids_stay_with_lead_records_across_merges_and_splits(
    spark, table, links, tmp_path
):
    registry = MasterIdRegistry(spark, str(tmp_path))

    def update_registry(anchor_ids, listing_ids, **anchor_by_listing):
        keys = [("CA", "anchor", source_id) for source_id in anchor_ids] + [
            ("CA", "reviews", source_id) for source_id in listing_ids
        ]
        return {
            row.source_id: row
            for row in registry.update(
                table(KEY_SCHEMA, keys), links(**anchor_by_listing)
            ).collect()
        }

    first_run = update_registry(
        ["a", "vanishes"], ["leaves", "joins", "found"], leaves="a"
    )
    second_input = (["a", "new"], ["leaves", "joins", "found"])
    second_run = update_registry(*second_input, joins="a", found="new")
    old_ids = {source_id: row.master_id for source_id, row in first_run.items()}
    assert (
        second_run["a"].master_id
        == second_run["joins"].master_id
        == old_ids["a"]
        == old_ids["leaves"]
    )
    assert second_run["new"].master_id == old_ids["found"]
    assert second_run["leaves"].master_id not in old_ids.values()
    statuses = {source_id: row.status for source_id, row in second_run.items()}
    assert statuses == {
        "a": "kept",
        "found": "kept",
        "new": "new",
        "joins": "changed",
        "leaves": "changed",
    }

    assert {
        row.status
        for row in update_registry(*second_input, joins="a", found="new").values()
    } == {"kept"}
    assert_same_rows(
        registry.retired.read(),
        [(old_ids["joins"], old_ids["a"], 2), (old_ids["vanishes"], None, 2)],
    )
    assert update_registry(*second_input)["joins"].master_id not in old_ids.values()


def test_corrections_are_idempotent_and_can_be_overridden(
    spark, table, links, tmp_path
):
    def build_labels(*labels):
        label_rows = [
            ("CA", "reviews", *label, label_id) for label_id, label in enumerate(labels)
        ]
        return table(
            f"{KEY_SCHEMA}, anchor_id string, is_match boolean, label_id bigint",
            label_rows,
        )

    corrected = CorrectedLinks(spark, str(tmp_path))
    corrected.reset(links(right="a", wrong="a", unjudged="a"))
    labels_df = build_labels(
        ("right", "a", True),
        ("right", "b", True),
        ("wrong", "a", False),
        ("lone", "a", True),
        ("lone", "b", True),
    )
    for _ in range(2):
        corrected.apply(labels_df)
    assert corrected.table.latest_version() == 2
    assert rows(corrected.table.read().select("source_id", "anchor_id", "origin")) == [
        ("lone", "b", "manual"),
        ("right", "a", "confirmed"),
        ("unjudged", "a", "model"),
        ("wrong", None, "rejected"),
    ]
    corrected.apply(
        build_labels(("wrong", "a", True), ("lone", "a", False), ("lone", "b", False))
    )
    origins = dict(rows(corrected.table.read().select("source_id", "origin")))
    assert origins == {"right": "confirmed", "unjudged": "model", "wrong": "confirmed"}


def test_csv_delivery_upsert_is_idempotent(spark, messy_dir, tmp_path):
    first_df, second_df = (
        upsert_csv_delivery(spark, messy_dir, str(tmp_path)) for _ in range(2)
    )
    assert_same_rows(first_df.drop("outcome"), second_df.drop("outcome"))
    assert rows(second_df.select("outcome").distinct()) == [
        ("unchanged",),
        ("untouched",),
    ]
