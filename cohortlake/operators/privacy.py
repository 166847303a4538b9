"""Preparing sample records for researchers outside the clinic."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cohortlake.functions import strip
from cohortlake.schemas import SAMPLE_KEY

_MONTH = r"(?:jan|feb|mar|apr|may|jun|jul|aug|sep|oct|nov|dec)[a-z]*"

# What a note may identify a person by, and what is written in its place. Ordered:
# specific forms come before the plain long numbers.
IDENTIFYING_DETAILS = [
    (r"[\w.%+-]+@[\w-]+(?:\.[\w-]+)+", "[email]"),
    (r"(?i)\b(?:mrn|nhs|hospital|record)(?:\s*(?:no|number|id))?[\s.:#]*\d[\d -]*\d", "[record number]"),
    (r"\b[SP]-\d+\b", "[id]"),
    (r"\b\d{4}[-/.]\d{1,2}[-/.]\d{1,2}\b|\b\d{1,2}[-/.]\d{1,2}[-/.]\d{2,4}\b", "[date]"),
    (rf"(?i)\b\d{{1,2}}[ -]{_MONTH}[ -]\d{{4}}\b|\b{_MONTH} \d{{1,2}},? \d{{4}}\b", "[date]"),
    (r"(?i)\bward\s+\w*\d\w*", "[ward]"),
    (r"\b(?:Dr|Mr|Mrs|Ms|Prof)\b\.?\s+\p{Lu}[\p{L}'-]+(?:\s+\p{Lu}[\p{L}'-]+)?", "[name]"),
    (r"\+?\d(?:[ ()-]{0,2}\d){6,}", "[number]"),
]


def scrub_notes(samples: DataFrame) -> DataFrame:
    """Each sample's notes with identifying details replaced by what kind they were.

    Replaced are e-mail addresses, record numbers, sample and patient ids, dates, wards,
    titled names, and telephone and other numbers of seven digits or more. The
    rest stays as written. ``changed`` tells whether anything was replaced; NULL
    notes stay NULL and are unchanged.
    """
    notes = F.col("notes")
    for pattern, kind in IDENTIFYING_DETAILS:
        notes = F.regexp_replace(notes, pattern, kind)
    return samples.select(*SAMPLE_KEY, F.col("notes").alias("written"), notes.alias("notes")).select(
        *SAMPLE_KEY, "notes", (~F.col("notes").eqNullSafe(F.col("written"))).alias("changed"))


def with_patients_alike(rows: DataFrame, facts: list[str]) -> DataFrame:
    """``rows`` with ``n_patients``, the number of patients that agree with a row in all ``facts``.

    NULL agrees with NULL only. Each row without a patient id counts as a patient of its own.
    """
    patients = (rows.groupBy(*facts, "patient_id").agg(F.count(F.lit(1)).alias("n"))
                .groupBy(*facts).agg(F.sum(F.when(F.col("patient_id").isNull(), F.col("n"))
                                           .otherwise(1)).alias("n_patients")))
    patients = patients.select(*[F.col(c).alias("of_" + c) for c in facts], "n_patients")
    same = [F.col(c).eqNullSafe(F.col("of_" + c)) for c in facts]
    return rows.join(patients, same).select(*rows.columns, "n_patients")


def reidentification_risk(samples: DataFrame) -> DataFrame:
    """Per sample row, how many patients share its tissue, diagnosis and month of collection.

    One means that the three facts single the patient out. Diagnoses are compared
    without regard to case and outer white space.
    """
    rows = samples.select(*SAMPLE_KEY, "patient_id", "tissue",
                          F.lower(strip(F.col("diagnosis"))).alias("diagnosis"),
                          F.trunc("collection_date", "month").alias("month"))
    return with_patients_alike(rows, ["tissue", "diagnosis", "month"]).select(*SAMPLE_KEY, "n_patients")
