"""Spark-native ingest and cohort analytics for tumour sequencing landing zones.

Raw sample manifests (CSV) and per-sample somatic VCF files are cleaned, decoded
and loaded idempotently into two Parquet tables, ``samples`` and ``variants``;
cohort questions are answered with DataFrame queries over those tables.
"""

__all__ = ["schemas"]
