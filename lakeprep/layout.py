"""Object key patterns and path filters for the landing store, the vendor store and the lake."""

from __future__ import annotations

from pyspark.sql import DataFrame

from lakeprep.functions.keys import KeyPattern

# Profile files at each stage: landed, partitioned by date, delivered for extraction, and extracted.
LANDING_FOLDER = "rni/"
LANDED_FILE = KeyPattern("rni/<keeper>/<plan_owner>/<tail...>")
DATED_FILE = KeyPattern(
    "rni_new_latest/<keeper>/<plan_owner>/datenum=<datenum>/<tail...>"
)
DELIVERY_FOLDER = "rni/"
KEEPER_FOLDER = KeyPattern("rni/recordkeeperid=<keeper>/")
OWNER_FOLDER_PREFIX = KeyPattern("rni/recordkeeperid=<keeper>/planownerid=<start...>")
DELIVERED_FILE = KeyPattern(
    "rni/recordkeeperid=<keeper>/planownerid=<plan_owner>/datenum=<datenum>/<file_name>"
)
EXTRACT_NAME = KeyPattern("<keeper>_<datenum>.csv")
EXTRACT = KeyPattern("raw/<datenum>/rni/rni_user/<keeper>_<datenum>.csv")
KEEPERLESS_EXTRACT = KeyPattern(
    "raw/<datenum>/rni/rni_user_without_keeper/<datenum>.csv"
)

# Vendor store: each sync has one folder and a manifest, which is written last.
MANIFEST = KeyPattern("manifests/<sync_id>.json")
SYNC_OBJECT = KeyPattern("<sync_id>/<tail...>")
SYNC_FILE = KeyPattern("<sync_id>/<table_name>/<rest...>")
PROPERTY_FILE_NAME = "property_definitions.json"

# Vendor data in the lake.
SYNC_DONE_MARKER = KeyPattern("heap/manifests/<sync_id>.json")
APPLICATION_FOLDER = KeyPattern("heap/<application>/")
APPLICATION_TABLE_PREFIX = KeyPattern("heap_<application>_")
SYNC_COPY = KeyPattern("heap/<application>/<table_name>/datenum=<datenum>/<rest...>")
LATEST_SYNC_COPY = KeyPattern("heap/<table_name>/datenum=<datenum>/<rest...>")

# Other lake folders, and the database for crawled tables.
RAW_FOLDERS = ("data-quality/", "enrollments/", "fees/", "rnl/")
HOUSEHOLD_JOB_FOLDER = "eventbus/household_job_updated/"
DATE_FOLDER_PATTERN = "(?:datenum|date)=[^/]*"
RAW_DATABASE = "datalake_raw"

# Folder markers and the vendor's per-folder _MANIFEST files (receipts) contain no data.
IS_NOT_RECEIPT = "NOT endswith(object_key, '/_MANIFEST')"
IS_FILE = "NOT endswith(object_key, '/')"
IS_DATA_FILE = f"{IS_FILE} AND {IS_NOT_RECEIPT}"
IS_OUTSIDE_MANIFESTS = f"NOT startswith(object_key, '{MANIFEST.prefix}')"


def filter_sync_data_files(df: DataFrame) -> DataFrame:
    """Keep rows from sync data files, adding ``sync_id``, ``table_name`` and ``rest``."""
    return SYNC_FILE.select(df.filter(IS_DATA_FILE))


def filter_sync_table(df: DataFrame, table: str) -> DataFrame:
    """Keep rows under the folder for ``table`` in any sync, adding ``sync_id``."""
    return KeyPattern(f"<sync_id>/{table}/<rest...>").select(df).drop("rest")


def filter_extracts(df: DataFrame) -> DataFrame:
    """Keep rows from published extracts (single files or folders of part files), adding ``datenum``."""
    pattern = r"r'\Araw/([^/]+)/rni/rni_user/[^/]+\.csv(/part-[^/]+\.csv)?\z'"
    published_df = df.filter(f"object_key RLIKE {pattern}")
    return published_df.selectExpr(
        "*", f"regexp_extract(object_key, {pattern}) AS datenum"
    )


def filter_raw_folders(df: DataFrame) -> DataFrame:
    """Keep rows under any raw folder, adding the folder name as ``raw_folder``."""
    in_raw_folder = " OR ".join(
        f"startswith(object_key, '{folder}')" for folder in RAW_FOLDERS
    )
    return df.filter(in_raw_folder).selectExpr(
        "*", "substring_index(object_key, '/', 1) AS raw_folder"
    )


def filter_date_folders(
    df: DataFrame, folder_pattern: str = DATE_FOLDER_PATTERN
) -> DataFrame:
    """Keep rows under a folder whose name matches the regular expression ``folder_pattern``.

    Adds the first matching folder name as ``date_folder`` and the key prefix before it as ``table_root``.
    """
    pattern = _folder_regex_sql(folder_pattern)
    return df.filter(f"object_key RLIKE {pattern}").selectExpr(
        "*",
        f"regexp_extract(object_key, {pattern}, 1) AS table_root",
        f"regexp_extract(object_key, {pattern}, 2) AS date_folder",
    )


def exclude_date_folders(df: DataFrame) -> DataFrame:
    """Drop rows under any date folder."""
    return df.filter(f"object_key NOT RLIKE {_folder_regex_sql(DATE_FOLDER_PATTERN)}")


def _folder_regex_sql(folder_pattern: str) -> str:
    return rf"r'(?s)\A(|.*?/)({folder_pattern})/'"
