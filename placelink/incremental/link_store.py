"""Incrementally maintain records and links from raw rows, including late and out-of-order arrivals."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from placelink.logs import logger
from placelink.operators.frames import union_all
from placelink.operators.link import LINK_SCHEMA, Cascade
from placelink.operators.standardize import (
    ARRIVAL_COLUMNS,
    RECORD_SCHEMA,
    cleanse,
    merge_duplicate_ids,
    with_arrival_order,
)
from placelink.operators.states import StateList, distinct_states
from placelink.operators.trees import Matcher
from placelink.sources.scratch import materialize, scratch_scope
from placelink.sources.tables import literal_table
from placelink.sources.versioned import BUCKETS, VersionedTable
from placelink.specs import (
    COORDINATE_ROLES,
    FEEDS,
    RECORD_KEY,
    REVIEWS,
    VALUE_ROLES,
    FeedSpec,
)

_MERGED_SCHEMA = ", ".join(
    [
        *(
            f"{column} {'double' if column in COORDINATE_ROLES else 'string'}"
            for column in (*RECORD_KEY, *VALUE_ROLES)
        ),
        *(
            f"{column} struct<table_no: int, file_no: bigint, row_seq: bigint>"
            for column in ARRIVAL_COLUMNS
        ),
    ]
)


class LinkStore:
    """Manage four tables in one directory: the state allowlist, merged raw values, cleansed records and links.

    Matching passes only pair records that agree on the blocking keys common to all passes, normally state and
    ZIP code. Each combination of these keys is an "area". An area's links depend only on its own records, so an
    update relinks just the areas that a changed record enters or leaves, plus those in newly allowed states. Raw
    values are bucketed by record key, and records and links by area, so an update reads only the affected buckets.
    A store is tied to one configuration of feeds, matchers and ``buckets``; changing it requires a new directory.
    """

    def __init__(
        self,
        spark: SparkSession,
        base_dir: str,
        matchers: Sequence[Matcher],
        feeds: Sequence[FeedSpec] = FEEDS,
        state_source: str = REVIEWS.source,
        buckets: int = BUCKETS,
    ) -> None:
        self.spark = spark
        self.folder = base_dir
        self.matchers = matchers
        self.feeds = feeds
        self.state_source = state_source
        self.area = [
            key
            for key in matchers[0].spec.keys
            if all(key in spec.keys for spec, _ in matchers)
        ]
        self.states = VersionedTable(
            spark, f"{base_dir}/states", ["state"], "state string"
        )

        def open_table(
            name: str, schema: StructType | str, bucket_by: Sequence[str], shuffle: bool
        ) -> VersionedTable:
            path = f"{base_dir}/{name}"
            keys = list(dict.fromkeys([*bucket_by, *RECORD_KEY]))
            return VersionedTable(
                spark,
                path,
                keys,
                schema,
                bucket_by=bucket_by,
                buckets=buckets,
                gathered=shuffle,
            )

        record_type = StructType.fromDDL(RECORD_SCHEMA)
        link_type = StructType.fromDDL(LINK_SCHEMA)
        self._link_columns = list(link_type.names)
        link_schema = StructType(
            [
                *link_type,
                *(record_type[key] for key in self.area if key not in link_type.names),
            ]
        )
        # Records are wide, so shuffle them by bucket only if each task would otherwise write too many files.
        self.merged = open_table(
            "merged", _MERGED_SCHEMA, RECORD_KEY, shuffle=buckets > BUCKETS
        )
        self.area_records = open_table(
            "records", record_type, self.area, shuffle=buckets > BUCKETS
        )
        self.area_links = open_table("links", link_schema, self.area, shuffle=True)

    def records(self) -> DataFrame:
        """Return the cleansed records for all states ingested so far, including those not on the allowlist."""
        return self.area_records.read()

    def links(self, version: int | None = None) -> DataFrame:
        """Return the links as of ``version``, which defaults to the latest."""
        return self.area_links.read(version).select(self._link_columns)

    def apply(self, raw_df: DataFrame, version: int | None = None) -> int:
        """Ingest rows from ``union_feeds`` and return the number of areas relinked.

        The resulting links match a full run over all rows ingested so far. Replaying rows is idempotent.
        Each update builds on the previous version and commits the links last, so an interrupted update
        can safely be retried.
        """
        version = self.area_links.latest_version() + 1 if version is None else version
        with scratch_scope(self.spark):
            new_states = self._add_states(raw_df, version)
            affected_df = StateList(self.states.read()).restrict(
                self._merge_rows(raw_df, version)
            )
            if not new_states.is_empty:
                affected_df = affected_df.union(
                    new_states.restrict(self.records()).select(affected_df.columns)
                )
            areas_df = materialize(
                affected_df.select(*self.area).dropna().distinct(), "areas"
            )
            if num_areas := areas_df.count():
                self._relink(areas_df, version)
            else:
                self.area_links.commit(
                    literal_table(self.spark, [], self.area_links.schema),
                    version=version,
                )
        logger.info(
            "version %d of %s relinked %d areas", version, self.folder, num_areas
        )
        return num_areas

    def _add_states(self, raw_df: DataFrame, version: int) -> StateList:
        states_df = distinct_states(raw_df.filter(F.col("source") == self.state_source))
        new_states = StateList(
            states_df.join(self.states.read(version - 1), "state", "left_anti")
        )
        self.states.commit(new_states.frame, version=version)
        return new_states

    def _merge_rows(self, raw_df: DataFrame, version: int) -> DataFrame:
        """Upsert the changed records and return their area and record keys from before and after the change."""
        row_sql = f"struct({', '.join((*RECORD_KEY, *VALUE_ROLES, *ARRIVAL_COLUMNS))})"
        incoming_df = with_arrival_order(raw_df)
        existing_df = materialize(
            self.merged.lookup(incoming_df.select(*RECORD_KEY), version - 1), "stored"
        )
        merged_df = merge_duplicate_ids(
            union_all([incoming_df, existing_df.selectExpr("*", f"{row_sql} old")]),
            "old",
        )
        # Materializing compacts many small inputs into a few partitions, so fewer files are written per bucket.
        changes_df = materialize(
            merged_df.selectExpr(f"{row_sql} new", "old").filter("NOT new <=> old"),
            "changed",
        )
        self.merged.commit(changes_df.select("new.*"), version=version)

        upserts_df = cleanse(changes_df.select("new.*"), self.feeds)
        updates_df = changes_df.dropna(subset="old")
        keys = self.area_records.keys
        old_df, new_df = (
            cleanse(updates_df.select(f"{side}.*"), self.feeds).select(keys)
            for side in ("old", "new")
        )
        self.area_records.commit(
            upserts_df, deletes=old_df.subtract(new_df), version=version
        )
        return upserts_df.select(keys).union(old_df)

    def _relink(self, areas_df: DataFrame, version: int) -> None:
        """Recompute the links for the given areas and commit the diff against the previous version."""
        keys = self.area_links.keys
        area_columns = [key for key in keys if key not in RECORD_KEY]
        new_df = Cascade(
            self.area_records.lookup(areas_df), self.matchers, keep=area_columns
        ).links
        old_df = self.area_links.lookup(areas_df, version - 1)
        link = F.struct(
            *(column for column in self._link_columns if column not in keys)
        )
        joined_df = new_df.select(*keys, link.alias("new")).join(
            old_df.select(*keys, link.alias("old")), keys, "full"
        )
        changes_df = materialize(
            joined_df.filter("NOT new <=> old").drop("old"), "relinked"
        )
        self.area_links.commit(
            upserts=changes_df.filter("new IS NOT NULL").select(*keys, "new.*"),
            deletes=changes_df.filter("new IS NULL"),
            version=version,
        )
