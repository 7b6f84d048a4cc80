"""Account roles and the dashboards they open."""

from __future__ import annotations

from pyspark.sql import Column, SparkSession, DataFrame
from pyspark.sql import functions as F

from .text import equals_ignore_case

# The three domain dashboards.
DOMAINS = ("Cybersecurity", "Data Science", "IT Operations")

# Lower-cased role -> dashboard it opens; admin opens all three.
ROLE_GRANTS = (
    ("admin", "Cybersecurity"),
    ("admin", "Data Science"),
    ("admin", "IT Operations"),
    ("cybersecurity", "Cybersecurity"),
    ("data science", "Data Science"),
    ("it operations", "IT Operations"),
)


def role_flags(role="role") -> dict[str, Column]:
    """is_cybersecurity, is_data_science, is_it_operations; no trimming, so a
    padded role is false, and Admin is false for all three."""
    return {
        "is_cybersecurity": equals_ignore_case(role, "cybersecurity"),
        "is_data_science": equals_ignore_case(role, "data science"),
        "is_it_operations": equals_ignore_case(role, "it operations"),
    }


def role_grants(spark: SparkSession) -> DataFrame:
    """The six-row grant table (fixed size, safe to broadcast)."""
    return spark.createDataFrame(list(ROLE_GRANTS), "role_key string, domain string")
