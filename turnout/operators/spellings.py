"""Canonicalise the spelling of class, class type, instructor and room names.

The report groups by exact string, so ``Yoga``, ``YOGA`` and ``Yoga`` with a trailing space are rated as three classes,
and a catalogue entry that excludes one variant does not match the others.
"""

import unicodedata

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from turnout.scale.joins import fits_broadcast, lookup_join
from turnout.scale.stacking import unpivot_columns
from turnout.scale.workspace import checkpoint

NAME_FIELDS = ("class_name", "class_type", "instructor", "classroom")


def normalise_name(spelling: Column | str) -> Column:
    """Normalise a name for matching: lower-case it, apply Unicode NFC, and collapse and trim whitespace."""

    @F.arrow_udf("string")
    def normalise_nfc(texts: pa.Array) -> pa.Array:
        return pa.array(
            [text and unicodedata.normalize("NFC", text) for text in texts.to_pylist()],
            pa.string(),
        )

    return F.trim(
        F.regexp_replace(
            normalise_nfc(F.lower(F.make_valid_utf8(spelling))),
            r"\p{IsWhite_Space}+",
            " ",
        )
    )


def name_spellings(sessions: DataFrame, catalog: DataFrame) -> DataFrame:
    """Map each ``field`` and ``spelling`` to its ``canonical`` spelling.

    ``sessions`` counts the spelling's sessions, and ``spellings`` counts the variants of its normalised name. The
    canonical spelling is the most frequent one, with ties broken in ascending order. For class names, ``barred`` is
    ``exact`` if the catalogue excludes this spelling, and ``variant`` if it excludes only another variant.
    """
    occurrences = unpivot_columns(
        sessions, NAME_FIELDS, "field", "spelling"
    ).selectExpr("*", "1L AS sessions", "false AS bars")
    excluded_classes = catalog.filter("NOT cal_performance AND class_name IS NOT NULL")
    spelling_counts = (
        occurrences.union(
            excluded_classes.selectExpr("'class_name'", "class_name", "0L", "true")
        )
        .groupBy("field", "spelling")
        .agg(F.expr("sum(sessions) AS sessions"), F.expr("bool_or(bars) AS bars"))
    )
    spellings = checkpoint(
        spelling_counts.withColumn("name", normalise_name("spelling"))
    )
    canonical_names = spellings.groupBy("field", "name").agg(
        F.expr("count_if(sessions > 0) AS spellings"),
        F.expr("min(struct(-sessions, spelling)).spelling AS canonical"),
        F.expr("bool_or(bars) AS any_bars"),
    )
    return lookup_join(
        spellings.filter("sessions > 0"),
        canonical_names,
        ["field", "name"],
        "inner",
        ["spelling"],
    ).selectExpr(
        "field",
        "spelling",
        "sessions",
        "spellings",
        "canonical",
        "CASE WHEN bars THEN 'exact' WHEN any_bars THEN 'variant' END AS barred",
    )


def canonicalise_spellings(sessions: DataFrame, spellings: DataFrame) -> DataFrame:
    """Apply the canonical spellings from a materialised ``name_spellings`` result. Unknown spellings are unchanged."""
    replacements = spellings.filter("spelling != canonical")
    result = sessions
    can_broadcast = fits_broadcast(replacements)
    for field in NAME_FIELDS:
        lookup = replacements.filter(F.col("field") == field).selectExpr(
            f"spelling AS {field}", "canonical"
        )
        key_counts = sessions.groupBy(field).count()
        joined = lookup_join(
            result, lookup, [field], "left", key_counts=key_counts, small=can_broadcast
        )
        result = joined.withColumn(field, F.coalesce("canonical", field)).drop(
            "canonical"
        )
    return result.select(*sessions.columns)
