"""Synthetic incidents with known arrest probabilities, for running jobs without a real export."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    col,
    floor,
    format_string,
    greatest,
    least,
    lit,
    make_timestamp_ntz,
    map_from_arrays,
    when,
)

from beatbook.functions.draws import SEED, hash_uniform
from beatbook.sources.schemas import INCIDENT_TYPES

# Ground-truth base arrest probability for each incident type.
ARREST_PROBABILITIES = {
    "NARCOTICS": 0.85,
    "PROSTITUTION": 0.80,
    "WEAPONS VIOLATION": 0.60,
    "BATTERY": 0.30,
    "ASSAULT": 0.25,
    "ROBBERY": 0.15,
    "THEFT": 0.10,
    "BURGLARY": 0.08,
    "MOTOR VEHICLE THEFT": 0.06,
    "CRIMINAL DAMAGE": 0.05,
}
# The probability is raised for domestic incidents, lowered in the early morning, then clamped.
DOMESTIC_LIFT = 0.20
SMALL_HOURS, SMALL_HOURS_DROP = (2, 5), 0.10
MIN_CHANCE, MAX_CHANCE = 0.01, 0.99

# Uniformly sampled values for the other columns, and the fraction of domestic incidents.
LOCATIONS = (
    "STREET",
    "RESIDENCE",
    "APARTMENT",
    "SIDEWALK",
    "OTHER",
    "PARKING LOT",
    "SCHOOL",
    "ALLEY",
    "RESIDENCE-GARAGE",
)
YEARS = range(2020, 2026)
DISTRICTS = range(1, 26)
DOMESTIC_SHARE = 0.15


def true_arrest_probability(
    primary_type: Column, hour: Column, domestic: Column
) -> Column:
    """Return the ground-truth arrest probability used to generate an incident."""
    probability_by_type = map_from_arrays(
        lit(list(ARREST_PROBABILITIES)), lit(list(ARREST_PROBABILITIES.values()))
    )
    probability = (
        probability_by_type[primary_type]
        + domestic.cast("int") * DOMESTIC_LIFT
        - hour.between(*SMALL_HOURS).cast("int") * SMALL_HOURS_DROP
    )
    return least(greatest(probability, lit(MIN_CHANCE)), lit(MAX_CHANCE))


def generate_incidents(
    spark: SparkSession, n_rows: int = 10_000, seed: int = SEED
) -> DataFrame:
    """Generate ``n_rows`` incidents with the stored table's schema, leaving free-text fields and coordinates null.

    Each row depends only on its ID and the seed, so executors can generate any number of rows without a shuffle.
    """

    def sample_uniform(salt: str) -> Column:
        return hash_uniform(col("incident_id"), salt, seed)

    def sample_choice(salt: str, values: Sequence) -> Column:
        return lit(list(values))[floor(sample_uniform(salt) * len(values)).cast("int")]

    choices = {
        "primary_type": list(ARREST_PROBABILITIES),
        "location_description": LOCATIONS,
        "district": DISTRICTS,
        "incident_year": YEARS,
        "month": range(1, 13),
        "day": range(1, 29),
        "hour": range(24),
    }
    sampled_df = (
        spark.range(n_rows)
        .toDF("incident_id")
        .withColumn("domestic", sample_uniform("domestic") < DOMESTIC_SHARE)
    )
    sampled_df = sampled_df.withColumns(
        {name: sample_choice(name, values) for name, values in choices.items()}
    )
    hour = col("hour")
    time_12h = ((hour + 11) % 12 + 1, when(hour < 12, "AM").otherwise("PM"))
    incidents_df = sampled_df.withColumns(
        {
            "arrest": sample_uniform("arrest")
            < true_arrest_probability(col("primary_type"), hour, col("domestic")),
            "date_text": format_string(
                "%02d/%02d/%d %02d:00:00 %s", "month", "day", "incident_year", *time_12h
            ),
            "updated_at": make_timestamp_ntz(
                "incident_year", "month", "day", hour, lit(0), lit(0)
            ),
        }
    )
    return incidents_df.select(
        *[
            (col(name) if name in incidents_df.columns else lit(None))
            .cast(data_type)
            .alias(name)
            for name, data_type in INCIDENT_TYPES.items()
        ]
    )
