"""Deduplicate person records from a colon-delimited export."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tablemill.operators.cleaning import deduplicate
from tablemill.sources.files import read_delimited_lines
from tablemill.sources.layout import write_part_files
from tablemill.workspace import Workspace, materialize

PERSON_SCHEMA = "first_name string, middle_name string, last_name string, gender string, birth_date date, salary bigint, ssn string"


def deduplicate_people(
    spark: SparkSession, text_dir: str, output_dir: str | None = None, files: int = 8
) -> DataFrame:
    """Keep one record per person in its original formatting and write the result to a fixed number of Parquet files.

    Records are duplicates if all fields match, ignoring case in names and hyphens in the SSN.
    """
    people = read_delimited_lines(
        spark, text_dir, PERSON_SCHEMA, separator=":", header="firstName"
    )
    normalized_fields = F.array(
        *map(F.lower, ["first_name", "middle_name", "last_name"]),
        F.replace("ssn", F.lit("-")),
    )
    dedup_keys = {
        "person_key": F.array_join(normalized_fields, ":", null_replacement="")
    }
    dedup_keys |= {name: F.col(name) for name in ("gender", "birth_date", "salary")}
    deduplicated = materialize(deduplicate(people, dedup_keys))
    write_part_files(
        deduplicated.select(*people.columns),
        Workspace(spark, "people", output_dir).path("people"),
        files,
    )
    return deduplicated
