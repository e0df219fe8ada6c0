"""Queries that run the metadata job or rebuild its individual tables from recorded responses."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array_join, lit

from cliplake.collection import metadata
from cliplake.collection.metadata import (
    DEFAULT_RULES,
    PARTS,
    DerivedColumn,
    PartRule,
    derive_list_length,
)
from cliplake.functions import documents
from cliplake.operators.combine import union_by_name
from cliplake.plans.context import load_hits, resolve_output_folder
from cliplake.sinks.topics import Outbox, table_to_messages
from cliplake.sources.catalog import Catalog
from cliplake.sources.recorded import RecordedResponses
from cliplake.sources.schemas import LINEAGE_FIELDS
from cliplake.storage import cached, write_table
from cliplake.streaming.enrichment import MetadataJob

# Rules that replace two large arrays with their lengths.
SLIMMING_RULES = {
    "contentDetails": PartRule(
        derive={"blocked_regions": derive_list_length("regionRestriction.blocked")},
        skip=("region_restriction", "content_rating"),
    ),
    "snippet": PartRule(
        derive={"tag_count": derive_list_length("tags")}, skip=("tags", "thumbnails")
    ),
}


def stream_metadata(
    spark: SparkSession, data_dir: str, out: str | None = None
) -> DataFrame:
    """Fan out the hit stream to six metadata tables; return one row per hit and table written."""
    catalog = Catalog(spark, data_dir)
    folder = resolve_output_folder(spark, out, "metadata")
    job = MetadataJob(spark, folder, RecordedResponses(catalog, "detail_pages", folder))
    job.run(catalog.stream("hit_events"))
    table_names = [metadata.table_name(part) for part in PARTS]
    output_df = union_by_name(
        job.table(name).withColumn("table_name", lit(name)) for name in table_names
    )
    return output_df.select(
        "table_name",
        "id",
        "search_id",
        "video_id",
        "message_key",
        "created_at",
        "duration_s",
        "view_count_num",
    )


def metadata_topic_messages(
    spark: SparkSession, data_dir: str, out: str | None = None
) -> DataFrame:
    """Publish each hit's metadata parts as keyed JSON messages, with one topic per part."""
    outbox = Outbox(spark, f"{resolve_output_folder(spark, out, 'metadata')}/outbox")
    with cached(_load_items(spark, data_dir)) as items_df:
        outbox.publish(
            union_by_name(
                table_to_messages(
                    metadata.build_part_table(items_df, part), metadata.table_name(part)
                )
                for part in PARTS
            )
        )
    return outbox.messages().selectExpr(
        "topic AS topic_name",
        "key AS message_key",
        "timestamp AS _timestamp",
        "value AS message_value",
    )


def _load_items(spark: SparkSession, data_dir: str) -> DataFrame:
    catalog = Catalog(spark, data_dir)
    return metadata.join_detail_pages(load_hits(catalog), catalog["detail_pages"])


def _table(
    spark: SparkSession, data_dir: str, part: str, rule: PartRule | None = None
) -> DataFrame:
    rule = rule or DEFAULT_RULES[part]
    part_df = metadata.build_part_table(_load_items(spark, data_dir), part, rule)
    return part_df.select(*metadata.get_part_field_types(part, rule))


def metadata_content_details(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each hit's content details and duration in seconds; drop rows with invalid durations."""
    details_df = _table(spark, data_dir, "contentDetails")
    detail_columns = [
        "duration",
        "duration_s",
        "definition",
        "caption",
        "licensed_content",
    ]
    return details_df.select(*LINEAGE_FIELDS, *detail_columns)


def metadata_statistics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each hit's four counts, raw and parsed; drop rows with a missing or invalid count."""
    return _table(spark, data_dir, "statistics")


def metadata_topic_details(spark: SparkSession, data_dir: str) -> DataFrame:
    """Explode each hit's category URLs into one row per URL."""
    return metadata.categories(_table(spark, data_dir, "topicDetails"))


def metadata_snippets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each hit's full description, channel and tags."""
    thumbnail_url = DerivedColumn(
        "string", lambda snippet: documents.text(snippet, "thumbnails.default.url")
    )
    snippets_df = _table(
        spark, data_dir, "snippet", PartRule({"default_thumbnail_url": thumbnail_url})
    )
    return snippets_df.withColumn("tags", array_join("tags", "|"))


def metadata_status(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each hit's privacy, licence and embedding flags."""
    return _table(spark, data_dir, "status")


def metadata_localizations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each hit's localized titles and descriptions, one row per language tag."""
    return metadata.localizations(_load_items(spark, data_dir))


def metadata_rejects(
    spark: SparkSession, data_dir: str, out: str | None = None
) -> DataFrame:
    """Quarantine rejected responses and parts, and return them with the rejection reason."""
    path = f"{resolve_output_folder(spark, out, 'metadata')}/quarantine"
    return write_table(metadata.rejects(_load_items(spark, data_dir)), path).drop(
        "msg_no", "raw"
    )


def metadata_open_fields(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each hit's metadata fields with snake_case names, including any not in the schema."""
    return metadata.explode_part_fields(_load_items(spark, data_dir))


def metadata_part_rules(
    spark: SparkSession, data_dir: str, rules: Mapping[str, PartRule] = SLIMMING_RULES
) -> DataFrame:
    """Preview the effect of custom derived fields and skip lists on each hit's metadata parts."""
    return metadata.preview_rules(_load_items(spark, data_dir), rules)
