"""Taxonomy documents: JSON objects that map categories to terms, loaded at runtime."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    col,
    collect_list,
    desc,
    explode,
    explode_outer,
    flatten,
    from_json,
    lit,
    unix_millis,
)

# from_json accepts numbers as terms and ignores trailing text, so validate the exact structure first.
_WHITESPACE = r"[ \t\n\r]*+"
_STRING = (
    _WHITESPACE
    + r'"(?:[^"\\\x00-\x1f]++|\\["\\/bfnrt]|\\u[0-9a-fA-F]{4})*+"'
    + _WHITESPACE
)
_MEMBER = rf"{_STRING}:{_WHITESPACE}\[(?:{_STRING}(?:,{_STRING})*+|{_WHITESPACE})\]{_WHITESPACE}"
_DOCUMENT = (
    rf"\A{_WHITESPACE}\{{(?:{_MEMBER}(?:,{_MEMBER})*+|{_WHITESPACE})\}}{_WHITESPACE}\z"
)


def read_taxonomy_files(spark: SparkSession, path: str) -> DataFrame:
    """Read a taxonomy JSON file or a folder of them, using each file's modification time as its version."""
    modified_at = col("_metadata.file_modification_time")
    return spark.read.text(path, wholetext=True).select(
        unix_millis(modified_at).alias("version_id"),
        modified_at.alias("published_at"),
        col("value").alias("json_text"),
    )


def filter_valid_versions(versions_df: DataFrame) -> DataFrame:
    return versions_df.where(_is_valid())


def extract_terms(valid_df: DataFrame) -> DataFrame:
    """Extract distinct (version_id, category, term) rows from valid versions. An empty category has a null term.

    If a category appears more than once in a document, its term lists are merged.
    """
    document = from_json("json_text", "map<string,array<string>>")
    entries_df = valid_df.select(
        "version_id", explode(document).alias("category", "terms")
    )
    categories_df = entries_df.groupBy("version_id", "category").agg(
        flatten(collect_list("terms")).alias("terms")
    )
    return categories_df.select(
        "version_id", "category", explode_outer(array_distinct("terms")).alias("term")
    )


def current_terms(versions_df: DataFrame) -> DataFrame:
    """Return (category, term) rows from the latest valid version, so a malformed upload has no effect."""
    return extract_terms(
        filter_valid_versions(versions_df).orderBy(desc("version_id")).limit(1)
    ).drop("version_id")


def all_terms(versions_df: DataFrame) -> DataFrame:
    """Return every version's terms with `valid` and `is_current` flags. Invalid versions get one placeholder row."""
    valid_df = filter_valid_versions(versions_df)
    is_current = col("version_id") == valid_df.agg(F.max("version_id")).scalar()
    terms_df = extract_terms(valid_df).withColumns(
        {"valid": lit(True), "is_current": is_current}
    )
    invalid_df = versions_df.where(~_is_valid()).select(
        "version_id", lit(False).alias("valid"), lit(False).alias("is_current")
    )
    return terms_df.unionByName(invalid_df, allowMissingColumns=True)


def _is_valid() -> Column:
    return col("json_text").rlike(_DOCUMENT)
