"""Explicit schemas for all raw tables, so that reads never need schema inference."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql.types import StringType, StructField, StructType

SCHEMAS = {
    "interactions": "user_id bigint, item_id bigint, last_watch_dt date, total_dur bigint, watched_pct int",
    "users": "user_id bigint, age string, income string, sex string, kids_flg int",
    "items": (
        "item_id bigint, content_type string, title string, title_orig string, release_year int, "
        "genres string, countries string, for_kids int, age_rating int, studios string, "
        "directors string, actors string, description string, keywords string"
    ),
    "unused": "user_id bigint, item_id bigint",
    "target_users": "user_id bigint, item_id string",
    "candidates": "user_id bigint, model_name string, item_id bigint, score double",
    "user_factors": "user_id bigint, bias float, factors array<float>",
    "item_factors": "item_id bigint, bias float, factors array<float>",
    "action_log": "user_id bigint, event_timestamp timestamp_ntz, action string",
    "watch_lines": "line_id bigint, file_name string, received_at timestamp_ntz, line string",
}

# Alternative file names for a table in a data folder.
TABLE_ALIASES = {"users": ("viewers",), "items": ("titles",)}


@dataclass(frozen=True)
class RawKeyColumns:
    """The user, item and date column names in a folder's raw files, and whether the IDs are strings."""

    user: str = "user_id"
    item: str = "item_id"
    date: str = "last_watch_dt"
    text_ids: bool = False

    def raw_schema(self, table: str) -> StructType:
        """Return ``SCHEMAS[table]`` with the raw files' column names and ID types, preserving column order."""
        raw_names = {
            "user_id": self.user,
            "item_id": self.item,
            "last_watch_dt": self.date,
        }
        raw_types = (
            dict.fromkeys(["user_id", "item_id"], StringType()) if self.text_ids else {}
        )
        fields = StructType.fromDDL(SCHEMAS[table])
        return StructType(
            [
                StructField(
                    raw_names.get(f.name, f.name), raw_types.get(f.name, f.dataType)
                )
                for f in fields
            ]
        )
